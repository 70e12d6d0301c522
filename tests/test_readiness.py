"""Warehouse pre-load checks, tested on synthetic tables against hand-computed results."""

import pytest

from stocktake.operators.migration import staging_profile
from stocktake.plans import readiness
from stocktake.plans.estate_analysis import Estate
from tests.support import (
    assert_rows,
    assert_same_rows,
    write_input_tables,
    run_reference_query,
    table,
)

GUID = "0123abcd-0123-ABCD-0123-0123456789ab"

# Column values and their profile: blank count, distinct count, length, top value, top count, type.
PROFILE_CASES = [
    ((" 7", "+7", "7", "7"), (0, 3, 2, "7", 2, "BIGINT")),
    (("1", "0", "  ", None), (2, 2, 1, "0", 1, "BIGINT")),
    (("1,200", "9" * 19, "1e2", ""), (1, 3, 19, "1,200", 1, "FLOAT")),
    (("2024-02-29", "", "", ""), (3, 1, 10, "2024-02-29", 1, "DATE")),
    (
        ("2024-02-29 08:30:00", "2024-02-29", "", ""),
        (2, 2, 19, "2024-02-29", 1, "DATETIME2"),
    ),
    (("23:59:59", "23:59:59", "", ""), (2, 1, 8, "23:59:59", 2, "TIME")),
    (("TRUE", "0", "true", ""), (1, 3, 4, "0", 1, "BIT")),
    ((GUID, "", "", ""), (3, 1, 36, GUID, 1, "UNIQUEIDENTIFIER")),
    (("2", "true", "\t", ""), (1, 3, 4, "\t", 1, "VARCHAR(255)")),
    (("😀" * 255, "ｚ" * 255, "", ""), (2, 2, 255, "ｚ" * 255, 1, "VARCHAR(255)")),
    (("a" + " " * 255, "A", "", ""), (2, 2, 256, "A", 1, "VARCHAR(8000)")),
    (("b" * 8001, "a", "", ""), (2, 2, 8001, "a", 1, "VARCHAR(MAX)")),
    (("", " ", None, ""), (4, 0, None, None, 0, None)),
]


def test_profiles_staging_columns(spark, tmp_path, output):
    rows = zip(*[values for values, _ in PROFILE_CASES], ["unlisted"] * 4)
    folder = write_input_tables(
        tmp_path / "landed",
        staging_columns=[
            *[("d", "T", position, "Same") for position in range(len(PROFILE_CASES))],
            ("d", "Empty", 0, "A"),
            ("e", "T", 1, "Short"),
        ],
        staging_rows=[
            *[(row_id, "d", "T", cells) for row_id, cells in enumerate(rows)],
            *[(8, "e", "T", None), (9, "e", "T", ["x"]), (10, "e", "t", ["x", "y"])],
        ],
    )
    estate = Estate.from_folder(spark, folder)
    short_profile = ("e", "T", 1, "Short", 2, 2, 0, None, None, 0, None)

    profile = readiness.profile_staging(estate, output)
    assert_rows(
        profile,
        [
            *[
                ("d", "T", i, "Same", 4, *stats)
                for i, (_, stats) in enumerate(PROFILE_CASES)
            ],
            ("d", "Empty", 0, "A", 0, 0, 0, None, None, 0, None),
            short_profile,
        ],
    )
    assert_same_rows(
        profile.toArrow(), run_reference_query("staging_profile_run", folder)
    )
    assert_rows(readiness.profile_staging(estate, output, ["e"]), [short_profile])


@pytest.mark.parametrize(
    "small_rows", [0, 2, 100], ids=["all large", "mixed", "all small"]
)
def test_edge_case_profiles_match_for_small_and_large_tables(
    spark, monkeypatch, small_rows
):
    monkeypatch.setattr(staging_profile, "SMALL_TABLE_ROWS", small_rows)
    columns = [
        *[("d", "T", 0, "Twice")] * 2,
        *[("d", "T", 1, None), ("d", "T", None, "Nowhere"), ("d", "U", 0, "A")],
        *[("d", None, 0, "A"), (None, "T", 0, "A")],
    ]
    rows = [
        *[(1, "d", "T", ["7", " "])] * 2,
        *[
            (2, "d", "T", None),
            (3, "d", "T", []),
            (None, "d", "T", [None, "x", "unlisted"]),
        ],
        *[(4, "d", "U", ["8"]), (5, "d", None, ["8"]), *[(6, None, "T", ["8"])] * 3],
    ]
    columns, empty_stats = table(spark, "staging_columns", columns), (
        0,
        None,
        None,
        0,
        None,
    )
    assert_rows(
        staging_profile.profile_columns(columns, table(spark, "staging_rows", rows)),
        [
            *[("d", "T", 0, "Twice", 5, 3, 1, 1, "7", 2, "BIGINT")] * 2,
            ("d", "T", 1, None, 5, 4, 1, 1, "x", 1, "VARCHAR(255)"),
            ("d", "T", None, "Nowhere", 5, 5, *empty_stats),
            ("d", "U", 0, "A", 1, 0, 1, 1, "8", 1, "BIGINT"),
            ("d", None, 0, "A", 0, 0, *empty_stats),
            (None, "T", 0, "A", 0, 0, *empty_stats),
        ],
    )
    empty_profile = staging_profile.profile_columns(
        columns, table(spark, "staging_rows", [])
    )
    assert_rows(
        empty_profile, [(*column, 0, 0, *empty_stats) for column in columns.collect()]
    )


def test_cutover_check_returns_report_statuses_and_blockers(spark, tmp_path, output):
    def make_report(report_id, dataset_id, *fields, report_type="PowerBIReport"):
        field_refs = [
            dict(zip(["table_name", "object_name", "object_type"], f)) for f in fields
        ]
        return report_id, report_id, report_type, "w", dataset_id, "PBIR", field_refs

    def make_dependency(source, target_type, target, dataset_id="d"):
        return dataset_id, "Measure", source, f"'S'[{source}]", target_type, "S", target

    # No dependency references a field of Lone, so it is not migrated even though reports use it.
    # The analysis does not follow references of type Calc Column, so Cost counts as unused.
    cycle = [
        make_dependency(f"M{i}", "Measure", f"'S'[M{(i + 1) % 30}]") for i in range(30)
    ]
    root_measure = ("S", "M0", "Measure")
    net_column = ("S", "Net", "Column")
    folder = write_input_tables(
        tmp_path / "landed",
        workspaces=[("w", "Team"), ("x", "Admin", "AdminInsights")],
        datasets=[("d", "D", "w"), ("e", "E", "w"), ("hidden", "H", "x")],
        model_tables=[("d", "S"), ("d", "Lone")],
        model_fields=[
            *[("d", "S", name, False, "Data") for name in ("Net", "Cost", "Elsewhere")],
            ("d", "S", "Margin", False, "Calculated"),
            ("d", "S", "M0", True),
            ("d", "Lone", "Note", False, "Data"),
        ],
        model_dependencies=[
            *cycle * 2,
            make_dependency("M29", "Column", "'S'[Net]"),
            make_dependency("M29", "Calc Column", "'S'[Margin]"),
            make_dependency("Margin", "Column", "'S'[Cost]"),
            make_dependency("M0", "Column", "'S'[Elsewhere]", "e"),
        ],
        reports=[
            make_report(
                "plain", "d", net_column, net_column, ("S", "Deleted", "Column")
            ),
            make_report("deep", "d", root_measure, net_column),
            make_report("both", "d", root_measure, ("Lone", "Note", "Column")),
            make_report("other", "e", root_measure),
            make_report("blank", "d"),
            make_report("orphan", None, net_column),
            make_report("unscanned", "hidden", net_column),
            make_report("paginated", "d", net_column, report_type="PaginatedReport"),
        ],
    )
    statuses, blockers = readiness.check_cutover(
        Estate.from_folder(spark, folder), output
    )
    assert_rows(
        statuses,
        [
            ("plain", "d", "ready", 1, (), 0),
            ("deep", "d", "blocked", 2, ("'S'[Cost]",), 1),
            ("both", "d", "blocked", 3, ("'Lone'[Note]", "'S'[Cost]"), 1),
            ("other", "e", "ready", 0, (), 0),
            ("blank", "d", "no_fields", None, None, None),
            ("orphan", None, "no_dataset", None, None, None),
            ("unscanned", "hidden", "no_dataset", None, None, None),
        ],
    )
    assert_rows(blockers, [("d", "'S'[Cost]", 2, 0, 1), ("d", "'Lone'[Note]", 1, 1, 0)])
