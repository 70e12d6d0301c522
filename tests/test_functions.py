"""Tests for scalar functions against hand-computed results. Malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stocktake.functions import names, nested, parsing, products, text
from stocktake.functions.warehouse_types import warehouse_type
from stocktake.operators.sheets.sites import clean_site_name
from tests.support import table

CASES = {
    parsing.cell_number: {
        " 1,250 ": 1250.0,
        "+7": 7.0,
        "12.": 12.0,
        "-.5": -0.5,
        "4.5e3": 4500.0,
        "\xa08\u3000": 8.0,
        **dict.fromkeys(
            ["(120)", "12d", "1_000", "inf", "NaN", "1e999", ".", "", "1 2", None]
        ),
        "9" * 50_000 + "x": None,
    },
    parsing.header_date: {
        "Sep-05-25": date(2025, 9, 5),
        "mAR-1-24": date(2024, 3, 1),
        "Jan-01-68": date(2068, 1, 1),
        "Jan-01-69": date(1969, 1, 1),
        "Feb-29-00": date(2000, 2, 29),
        **dict.fromkeys(
            ["Feb-29-25", " Sep-05-25", "Sep-05-25\n", "Sep-05-2025", "Abc-01-25"]
        ),
    },
    parsing.iso_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(
            ["0000-01-01", "2025-02-30", "2025-1-7", "2025", "\t2025-01-01"]
        ),
    },
    parsing.whole_number: {
        "+4": 4,
        " -007 ": -7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "12.5", "1e2", ""]),
    },
    clean_site_name: {
        "12b Oak Mart | ": "Oak Mart",
        "9th Depot": "9th Depot",
        "76 Station": "Station",
        "7 a b": "b",
        "Elm\xa0\xa0Stop -\n": "Elm Stop",
        "42": "42",
        "| -": "",
    },
    products.is_fuel: {"87": True, "reduced": True, "DSL": False, "3 WK AVG": False},
    products.main_fuel: {"91/87": "87", "Red 91": "91", "DSL total": "dsl", "88": None},
    products.base_product: {"Red Total": "red", "Red": "Red", "total 87 TOTAL": "87"},
    names.safe_column_name: {
        "Amount ($)": "amount_",
        "% of Plan": "_of_plan",
        " Größe_2 ": "größe_2",
    },
    names.safe_file_part: {" P&L / Lines ": "PL__Lines", "../a-b": "a-b"},
    names.is_real_table: {
        "Sales": True,
        "d1": True,
        "d": False,
        "😀": False,
        "SRC": False,
    },
    names.table_of: {"'Sales'[Key]": "Sales", "'Bob's'[Key]": "Bob", "[Key]": None},
    names.field_of: {
        "'Sales'[Weight [kg]]": "Weight [kg",
        "'Bob's'[Key]": "s",
        "'x": None,
    },
    names.bracketed: {"Weight [kg]": "[Weight [kg]]]"},
    warehouse_type: {
        " Int64 ": "BIGINT",
        "int64": "INT",
        "Double": "NUMERIC(18,2)",
        "double": "FLOAT",
        "Decimal Number": "NUMERIC(18, 2)",
        "Time and Date": "DATETIME2",
        **dict.fromkeys(["Decimal", "Numeric", "", None], "VARCHAR(255)"),
    },
    text.snippet: {"😀" * 200: "😀" * 200, "😀" * 201: "😀" * 200 + "...", None: None},
    text.error_brief: {
        "Failed\r\nCaused by:\r\n  No access.\r\nat x": "No access.",
        "Failed\n at x\nCaused by\nToo late": "Failed",
        "Failed\nCaused by\n\nCaused by\nSecond": "Second",
        "Failed\nCaused by\nTechnical Details: id\nCaused by\nx": "Failed",
        "\nOnly later": "",
        "Failed\n" + "noise\n" * 50_000 + "Caused by\nDeep": "Deep",
        None: None,
    },
    nested.is_json: {
        **dict.fromkeys(["{}", " [1] ", "null", '"x"', '{"a": 1, "a": 2}'], True),
        **dict.fromkeys(
            ["", "{", "{} x", "{}{}", "{}}", "1,2", "{'a': 1}", "[1,]", None], False
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_function_returns_expected_values(spark, function):
    inputs = table(spark, "text string", [(value,) for value in CASES[function]])
    assert (
        dict(inputs.select("text", function(F.col("text"))).collect())
        == CASES[function]
    )
