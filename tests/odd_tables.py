"""Seeded random generators for small tables of edge-case rows.

All data is synthetic, and much of it is deliberately malformed.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

SITE_NAMES = [
    "12b Oak Mart | ",
    "Oak  Mart",
    "oak mart",
    "9th Depot",
    "76 Station",
    "7 a b",
    "٣٤ Souk -",
    "\xa0Elm\u2003Stop\n",
    " | ",
    " ",
    None,
    "42",
    "Ünï 🚚",
    'Say "hi", Al',
    "inv setting",
    "5 5x y",
]
PRODUCTS = [
    "87",
    "87",
    "87",
    " 87\xa0",
    "91",
    "91",
    "dsl",
    "dsl",
    "DSL",
    "88",
    "87 total",
    "87 Total",
    "TOTAL 91",
    "Red total",
    "red",
    "reduced",
    "racing",
    "Racing 91",
    "87/91",
    "dsl total total",
    "3 WK AVG",
    "3 wk avg",
    "2 MO AVG",
    "87 2 MO AVG",
    "reading",
    "kerosene",
    "",
    None,
]
HEADINGS = [
    "READINGS",
    "am readings",
    "ULLAGE",
    "ullage",
    "LOADS",
    "Loads",
    "ULLAGE LOADS",
    "CARRIER",
    "NOTES",
    "SALES",
    "PROJECTED",
    "ACTUAL",
    "tank size",
    "INV SETTING",
]
TITLES = [
    "TANK SIZE",
    "tank size",
    "SALES (actual)",
    "Sales",
    "SALES (projected)",
    "carrier",
]
NUMERIC_STRINGS = [
    "0",
    "-5",
    "+7",
    "12.",
    ".5",
    "4.5e3",
    " 1,250 ",
    "\xa09\u3000",
    "1,,2",
    "(120)",
    "12d",
    "1_000",
    "inf",
    "NaN",
    "1e999",
    "#REF!",
    ".",
    ",",
    "",
    "1 2",
    "٣",
    "0x1p3",
    "5\n",
    None,
]
HEADERS = [
    "Sep-05-25",
    "sEP-5-25",
    "Sep-31-25",
    "Feb-29-24",
    "Feb-29-25",
    "Feb-29-00",
    "Jan-01-69",
    "Jan-01-68",
    " Sep-06-25",
    "Sep-07-25\n",
    "Sept-08-25",
    "Sep-09-2025",
    "Sep-00-25",
    "Abc-01-25",
    "Oct-31-25",
    "Nov-01-25",
    "",
    None,
]


def _generate_grid(rng: Random, sites: int) -> dict[tuple[int, int], str | None]:
    days = [
        f"{date(2025, 9, 24) + timedelta(day):%b-%d-%y}"
        for day in range(rng.randint(3, 32))
    ]
    headers = days + rng.sample(HEADERS, 9) + rng.sample(days, 2)
    grid = {(0, 4 + i): text for i, text in enumerate(headers)}
    row = rng.choice([0, 1, 3])
    for _ in range(sites):
        grid[row, 1] = rng.choice(SITE_NAMES)
        grid[row + 1, 1] = rng.choice(["INV. SETTING", "inv setting (gal)"])
        grid[row + 1, 3] = rng.choice(["READINGS"] * 4 + [None])
        for row in range(row + 2, row + rng.choice([4, 20, 35, 50])):
            if rng.random() < 0.1:
                continue
            is_title = rng.random() < 0.15
            grid[row, 1] = rng.choice(
                TITLES if is_title else ["9,000"] * 40 + ["700"] * 9 + NUMERIC_STRINGS
            )
            grid[row, 3] = rng.choice(HEADINGS) if rng.random() < 0.3 else None
            grid[row, 4] = rng.choice(PRODUCTS)
            for column in range(5, 4 + len(headers)):
                if rng.random() < 0.9:
                    is_edge_case = rng.random() < 0.2
                    grid[row, column] = (
                        rng.choice(NUMERIC_STRINGS)
                        if is_edge_case
                        else f"{rng.randint(0, 9000):,}"
                    )
        row += rng.choice([1, 1, 1, 5, 170])
    if rng.random() < 0.5:
        grid[row, 8] = None
    return grid


def _generate_sheet_cells(rng: Random) -> list[tuple]:
    """Generate `sheet_cells` rows. Large row offsets make some sites span a row-band boundary."""
    cells = [("No Sites", 0, 6, "Sep-01-25"), ("Only Nulls", 7, 2, None)]
    for sheet_index, offset in enumerate([0, 0, 0, 3950, 4050, 4085, 2**40 - 60]):
        for (row, column), text in _generate_grid(rng, sites=9).items():
            is_header = row == 0 and column > 4
            if not (is_header and sheet_index == 1):
                cells.append(
                    (
                        f"City {sheet_index}",
                        row if is_header else row + offset,
                        column,
                        text,
                    )
                )
    return cells


def csv_text(
    grid: dict[tuple[int, int], str | None], line_terminator: str = "\n"
) -> str:
    """Serialize a grid of cells to CSV text."""
    rows, columns = (range(max(indices) + 1) for indices in zip(*grid))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [grid.get((row, column)) for column in columns] for row in rows
    )
    return buffer.getvalue()


def _generate_sheet_downloads(rng: Random) -> list[tuple]:
    edge_case_bodies = [
        None,
        "",
        " \n\t\r\n",
        "<html>\n<p>Busy, sorry</p>",
        'a,"b\n',
        "a,b\n\n,\n",
        "just words",
    ]
    ids = iter(rng.sample(range(1000), 200))
    downloads = []
    for city in ["Ash", "ash", "Birch", "Cedar", "Never"]:
        grid = _generate_grid(rng, sites=4)
        for _ in range(9):
            for position in rng.sample(sorted(grid), len(grid) // 25):
                grid[position] = rng.choice(["9000", "9,000", "#N/A", "700", None])
            body = csv_text(grid, rng.choice(["\n", "\r\n"]))
            downloaded_at = datetime(2025, 10, 5) + timedelta(
                minutes=rng.choice([0, 130, 150, 359, 360, 2000])
            )
            status = 429 if city == "Never" else rng.choice([200] * 9 + [None, 500])
            download = (
                next(ids),
                city,
                downloaded_at,
                status,
                rng.choice([body] * 20 + edge_case_bodies),
            )
            downloads += [download] * rng.choice([1, 1, 2])
    return downloads


TABLES = [
    "Sales",
    "sales",
    "Calendar",
    "Bob's",
    "Dim.Date",
    "Größe",
    "Odd]One",
    "t",
    "Temp",
    "😀x",
    "ｚz",
]
FIELDS = [
    "Key",
    "Amount ($)",
    "amount_",
    "Amount ",
    "% of Plan",
    "It's",
    "Weight [kg]",
    "a.b",
    "Ünit²",
]
DATA_TYPES = [
    "Int64",
    " String\xa0",
    "Double",
    "NUMERIC",
    "Numeric",
    "Large Text",
    "Point",
    "timedate",
    "Dated",
    "float32",
    "BOOL",
    "Decimal Number",
    "Guid",
    "",
    None,
]
COLUMN_TYPES = ["Data", "CALCULATED", "Calculated ", None]
MESSAGE_LINES = [
    "Boom",
    "",
    " Caused by: x\r",
    "Caused by",
    "at a.b()",
    "at ",
    "Technical Details: y",
    "see Technical Details:",
    "at Caused by",
    "\xa0The cause.\r",
    "caused by",
]


def _some(rng: Random, **members) -> dict:
    """Return a dict containing a random subset of `members`."""
    return {name: value for name, value in members.items() if rng.random() < 0.85}


def _generate_field_node(rng: Random) -> dict:
    table = rng.choice([*TABLES, "SRC", ""])
    field = rng.choice([*FIELDS, ""])
    source = rng.choice(
        [{"Entity": table}, {"Source": table}, {"Source": "xx", "Entity": table}]
    )
    body = _some(rng, Expression=_some(rng, SourceRef=source), Property=field)
    node = rng.choice(
        [{"Column": body}] * 4 + [{"Measure": body}, {"Measure": body, "Column": {}}]
    )
    return node | rng.choice(
        [{}, {}, {"Name": "plain"}, {"Name": f"{rng.choice(TABLES)}.{field}"}]
    )


def _generate_nested_node(rng: Random, depth: int) -> dict:
    node = _generate_field_node(rng)
    for _ in range(depth):
        node = rng.choice(
            [
                {"a": node},
                {"b": [1, node, None]},
                {"c": node, "d": [[_generate_field_node(rng)]]},
            ]
        )
    return node


def _generate_layout(rng: Random) -> str | None:
    def generate_list(factory, max_size=3):
        return [factory() for _ in range(rng.randint(0, max_size))]

    def maybe_serialize(value):
        malformed_json = rng.choice(["", "{", "[] x", "{'a': 1}", "{}{}"])
        return (
            malformed_json
            if rng.random() < 0.01
            else rng.choice([value, json.dumps(value)])
        )

    def generate_sources():
        return generate_list(
            lambda: _some(rng, Entity=rng.choice([*TABLES, "alias", "", "😀"]))
        )

    def generate_filter():
        condition = {
            "In": _some(
                rng, Expressions=generate_list(lambda: _generate_field_node(rng))
            )
        }
        where = generate_list(
            lambda: _some(rng, Condition=rng.choice([condition, {"Not": condition}])), 2
        )
        definition = rng.choice(
            [
                {},
                {"Version": 2},
                *[_some(rng, From=generate_sources(), Where=where)] * 3,
            ]
        )
        expression = rng.choice([{}, _generate_field_node(rng)])
        return _some(
            rng, name=rng.choice(["f", ""]), expression=expression, filter=definition
        )

    def generate_container():
        refs = [
            "Sum(Trips.Cost)",
            "nodot",
            ".x",
            "",
            "Sales.Key",
            "Dim.Date.Key",
            "TGT.x",
        ]
        roles = {
            role: generate_list(lambda: _some(rng, queryRef=rng.choice(refs)))
            for role in "YAM"
        }
        select = generate_list(lambda: _generate_nested_node(rng, rng.randint(0, 2)))
        visual = _some(
            rng,
            visualType="card",
            projections=roles,
            prototypeQuery=rng.choice(
                [{}, {"Version": 2}, _some(rng, From=generate_sources(), Select=select)]
            ),
            objects=_generate_nested_node(rng, rng.choice([0, 2, 60])),
        )
        visual = rng.choice([visual] * 5 + [{}, {"other": None}, {"VisualType": "pie"}])
        config = _some(rng, name="v", singleVisual=visual)
        return _some(
            rng,
            config=maybe_serialize(config),
            filters=maybe_serialize(generate_list(generate_filter, 2)),
        )

    def generate_page():
        filters = maybe_serialize(generate_list(generate_filter, 1))
        name = rng.choice(["Overview", ""])
        return _some(
            rng,
            displayName=name,
            filters=filters,
            visualContainers=generate_list(generate_container, 2),
        )

    text = json.dumps(
        _some(rng, sections=generate_list(generate_page, 2), filters="{"),
        indent=rng.choice([None, 1]),
    )
    return rng.choice(
        [text] * 30
        + [None, "", "{}", "[1]", "null", text[:-1], text + "}", f" {text} "]
    )


def _generate_datasource_json(rng: Random) -> str | None:
    def generate_datasource():
        names = "server database loginServer classInfo path url emailAddress kind account domain"
        details = _some(
            rng, **{name: rng.choice([name, name, "", None]) for name in names.split()}
        )
        source_types = "Sql sql Oracle Salesforce File OData Exchange Extension AzureBlobs ODBC".split()
        element = _some(
            rng,
            datasourceType=rng.choice([*source_types, None]),
            connectionDetails=rng.choice([details] * 6 + [None]),
            datasourceId=rng.choice(["id", None]),
            gatewayId=rng.choice(["gate", None]),
        )
        return rng.choice([element] * 40 + [None, 7, "{}", [element], {}])

    text = json.dumps([generate_datasource() for _ in range(rng.randint(1, 6))])
    return rng.choice(
        [text] * 12
        + [
            None,
            "",
            " ",
            "[]",
            "null",
            "3",
            text[:-2],
            json.dumps(generate_datasource()),
        ]
    )


def _generate_script(rng: Random) -> str:
    lines = [
        "```sql",
        "```sql -- x",
        "```",
        "``` \t",
        "```SQL",
        "Here you are:",
        "",
        "\xa0",
        "-- note;",
        ");",
        ") ; ",
        "(",
        "CREATE TABLE",
        "CREATE TABLEAU",
        "CREATE",
        "create\ttable[Sales](",
        "CREATE TABLE plain ([a] INT);",
        "x\u2028CREATE TABLE [hidden] (",
        "-- " + "long " * 50,
        *[f"  CREATE TABLE [{table}] (\n[Key] BIGINT\n);" for table in TABLES[:7]],
        *[f"CREATE  TABLE [{table}] (" for table in TABLES[:4]],
        *[
            f"[{field.replace(']', ']]')}] {sql_type},"
            for field in FIELDS
            for sql_type in ("INT", "numeric(18, 2)")
        ],
    ]
    return rng.choice(["\n", "\r\n", "\r"]).join(
        rng.choices(lines, k=rng.choice([0, 2, 8, 30]))
    )


def _generate_estate(rng: Random) -> dict[str, list[tuple]]:
    workspace_types = ["Workspace", "Personal", None, "AdminInsights", "admininsights"]
    workspaces = [
        (f"w{i}", "Team", workspace_type)
        for i, workspace_type in enumerate(workspace_types)
    ]
    workspace_ids = [*[row[0] for row in workspaces], "w0", "w0", "gone"]
    dataset_ids = [f"d{i}" for i in range(30)]
    populated_ids = [*dataset_ids[:20], "unlisted"]
    clone_ids = dataset_ids[20:26]

    def generate_error_message():
        return "\n".join(rng.choices(MESSAGE_LINES, k=rng.randint(0, 6)))

    def generate_object_name():
        qualified_name = f"'{rng.choice(TABLES)}'[{rng.choice([*FIELDS, 'Step 0'])}]"
        return rng.choice([qualified_name] * 20 + ["", None, "Sales"])

    def generate_listed_objects():
        entries = [
            (
                rng.choice([*TABLES, None]),
                rng.choice([*FIELDS, None]),
                rng.choice(["Column", "Measure", "column", None]),
            )
            for _ in range(4)
        ]
        return rng.choice([None, [], [None], entries, entries * 2])

    def choose_workspace_id(dataset_id):
        return "w1" if dataset_id in clone_ids else rng.choice(workspace_ids)

    def generate_scan_errors():
        errors = [("columns", generate_error_message()) for _ in range(9)]
        return rng.choice([None, [], [None, ("tables", None)], errors, errors, errors])

    property_choices = [
        COLUMN_TYPES,
        DATA_TYPES,
        [True, False, None],
        ["", None, "1 +\n1"],
    ]
    fields = [
        (
            dataset_id,
            table,
            field,
            rng.random() < 0.3,
            *map(rng.choice, property_choices),
        )
        for dataset_id in populated_ids
        for table in rng.sample(TABLES, rng.randint(0, 8))
        for field in rng.sample(
            [*FIELDS, "Step 0", "Step 25", "Spare"], rng.randint(1, 9)
        )
    ]
    source_fields = [row[1:] for row in fields if row[0] == fields[len(fields) // 2][0]]
    fields += [
        (dataset_id, *row)
        for dataset_id, offset in zip(clone_ids, [0, 0, 0, 1, 2, 6])
        for row in source_fields[offset:]
    ]
    target_types = [
        "Table",
        "Column",
        "Column",
        "Measure",
        "Measure",
        "Calc Column",
        "measure",
        None,
    ]
    dependencies = [
        (
            dataset_id,
            rng.choice(["Measure", "Calc Column", None]),
            rng.choice([*FIELDS, None]),
            generate_object_name(),
            rng.choice(target_types),
            rng.choice([*TABLES, "", None]),
            generate_object_name(),
        )
        for dataset_id in populated_ids
        for _ in range(rng.choice([0, 10, 220]))
    ]
    dependency_chain = [
        (
            dataset_id,
            "Measure",
            "Step",
            f"'Sales'[Step {step}]",
            "Measure",
            "Sales",
            f"'Sales'[Step {step + 1}]",
        )
        for dataset_id in dataset_ids[:4]
        for step in range(25)
    ]
    m_expressions = [
        None,
        "",
        "Table.Group (x) Table.Group(y) table.Skip(",
        '"p" meta [a=1]',
        "😀" * 201,
    ]
    paths = [
        f"sql_scripts/{dataset_id}/{dataset_id}_create_tables.sql"
        for dataset_id in populated_ids
    ]
    paths += [
        "sql_scripts//_create_tables.sql",
        "sql_scripts/d25/d26_create_tables.sql",
        f"x/{paths[0]}",
    ]
    return {
        "workspaces": workspaces,
        "datasets": [
            (
                dataset_id,
                "Model",
                choose_workspace_id(dataset_id),
                _generate_datasource_json(rng),
                generate_scan_errors(),
            )
            for dataset_id in dataset_ids
        ],
        "reports": [
            (
                f"r{i}",
                "Report",
                rng.choice(["PowerBIReport"] * 6 + ["PaginatedReport", None]),
                rng.choice(workspace_ids),
                rng.choice([*dataset_ids, None, None, "unlisted", "gone"]),
                rng.choice(["PBIR", "PBIR-Legacy", None]),
                generate_listed_objects(),
                _generate_layout(rng),
            )
            for i in range(70)
        ],
        "model_tables": [
            (dataset_id, table, None)
            for dataset_id in populated_ids
            for table in rng.sample(TABLES, rng.choice([0, 3, 8]))
        ],
        "model_fields": fields,
        "model_relationships": [
            (
                relationship_id,
                rng.choice(populated_ids[:12]),
                *[rng.choice(names) for names in (TABLES[:8], FIELDS[:3]) * 2],
                None,
            )
            for relationship_id in rng.sample(range(999), 80)
        ],
        "model_dependencies": dependencies + dependencies[:50] + dependency_chain,
        "model_expressions": [
            (
                rng.choice(populated_ids),
                rng.choice(TABLES),
                rng.choice([None, "table", "../x", ""]),
                rng.choice([None, "", " a b! ", "?"]),
                rng.choice(m_expressions),
            )
            for _ in range(60)
        ]
        * 2,
        "script_files": [(path, _generate_script(rng)) for path in paths],
    }


def _generate_stg_mobility(rng: Random) -> list[tuple]:
    regions = [
        None,
        "",
        " ",
        "North Province",
        "A Province Province",
        " Province",
        "a province",
    ]
    days = [
        "2025-10-17",
        " 2024-02-29 ",
        "2025-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2025-1-7",
        "2025-10-17\n",
        "2025-10-17 00:00",
        "2025",
        "",
        None,
    ]
    values = [
        "+4",
        "-0",
        "007",
        " 5 ",
        "\t5",
        "12.5",
        "1e2",
        "n/a",
        "",
        None,
        "٣",
        "0" * 30 + "1",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]
    rows = [
        (
            "XX",
            rng.choice(["Land", None]),
            rng.choice(regions),
            "",
            None,
            "i",
            "f",
            "p",
            rng.choice(days),
            *rng.choices(values, k=6),
        )
        for _ in range(150)
    ]
    return rows + rows[:9]


def _generate_staging(rng: Random) -> dict[str, list[tuple]]:
    table_keys = [
        (f"d{i}", name) for i in range(12) for name in rng.sample(TABLES[:8], 7)
    ]
    values = ["1", "1", "2", "3", "a", "A", " a", "", None]
    rows = [
        (
            *rng.choice(table_keys),
            rng.choice([None, *[rng.choices(values, k=k) for k in range(7)]]),
        )
        for _ in range(400)
    ]
    return {
        "staging_columns": [
            (*key, *column)
            for key in table_keys
            for column in enumerate(rng.choices(FIELDS[:3], k=4))
        ],
        "staging_rows": [(row_id, *row) for row_id, row in enumerate(rows)],
    }


def generate_all_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all fourteen input tables, keyed by table name."""
    rng = Random(seed)
    return {
        "sheet_cells": _generate_sheet_cells(rng),
        "sheet_downloads": _generate_sheet_downloads(rng),
        "stg_mobility": _generate_stg_mobility(rng),
        **_generate_estate(rng),
        **_generate_staging(rng),
    }
