"""Tests for load query row counts, lost values and lineage, using synthetic tables and queries."""

import pytest
from pyspark.sql import functions as F

from stocktake.cli import main
from stocktake.operators.migration.staged_loads import QUERY_KEY
from stocktake.plans import load_review, warehouse_load
from stocktake.plans.estate_analysis import Estate
from stocktake.sources.sinks import OutputFolder
from tests.plain_loads import VALUES, RandomQuery, staged_rows
from tests.support import assert_rows, write_input_tables, get_sorted_rows, settings

STAGED_ROWS = staged_rows(80)
SEEDS_BY_CODE = {RandomQuery(seed, STAGED_ROWS).code: seed for seed in range(66)}
# Query numbers follow the sort order of the M code.
SEEDS_BY_QUERY_NUMBER = {
    query_no: SEEDS_BY_CODE[m_code]
    for query_no, m_code in enumerate(sorted(SEEDS_BY_CODE), 1)
}

ORDERS_QUERY = """let
    Source = Csv.Document("made-up.csv"),
    Typed = Table.TransformColumnTypes(Source, {{"Qty", Int64.Type}}),
    Renamed = Table.RenameColumns(Typed, {{"Qty", "Units"}}),
    Open = Table.SelectRows(Renamed, each [State] <> "void"),
    Daily = Table.Group(
        Open, {"Day"}, {{"Total", each List.Sum([Units])}, {"N", each Table.RowCount(_)}}),
    Dated = Table.TransformColumnTypes(Daily, {{"Day", type date}})
in Dated"""
ORDER_ROWS = {
    1001: ["2025-01-02", "3", "open", "note", "shadowed"],
    1002: ["2025-01-02", "1,200", "open"],
    1003: ["2025-02-30", " ", "open"],
    1004: ["2025-02-30", "n/k", "void"],
    1005: None,
}
SELECT_COLUMN_TEMPLATE = (
    'let S = Csv.Document("made-up.csv"), R = Table.SelectColumns(S, {"%s"}) in R'
)

# (dataset ID, table name) -> (columns, rows, M queries).
TABLES = {
    ("random", "T"): (list(VALUES), STAGED_ROWS, list(SEEDS_BY_CODE)),
    ("shop", "Orders"): (
        ["Day", "Qty", "State", "Note", "Qty"],
        ORDER_ROWS,
        [ORDERS_QUERY, ORDERS_QUERY],
    ),
    ("shop", "Empty"): (
        ["A", "B"],
        {},
        [SELECT_COLUMN_TEMPLATE % "A", SELECT_COLUMN_TEMPLATE % "Gone"],
    ),
    ("shop", "Idle"): (["A"], {1006: ["a"]}, [None]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    expressions, columns, rows = [], [], []
    for table_key, (column_names, rows_by_id, m_queries) in TABLES.items():
        expressions += [(*table_key, None, None, m_code) for m_code in m_queries]
        columns += [(*table_key, *column) for column in enumerate(column_names)]
        rows += [(row_id, *table_key, cells) for row_id, cells in rows_by_id.items()]
    path = tmp_path_factory.mktemp("staged")
    return write_input_tables(
        path, model_expressions=expressions, staging_columns=columns, staging_rows=rows
    )


@pytest.fixture(scope="module")
def saved(spark, folder, tmp_path_factory):
    """Run the audit and lineage jobs with auto-broadcast disabled; return a per-dataset output reader."""
    output = OutputFolder(spark, str(tmp_path_factory.mktemp("review")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for job in (load_review.audit_loads, load_review.trace_loads):
            job(Estate.from_folder(spark, folder), output)

    def read_output(name, dataset_id):
        df = spark.read.parquet(output.path(name))
        return df.filter(df.dataset_id == dataset_id).drop("dataset_id")

    return read_output


def test_row_counts_cover_every_step_even_for_empty_tables(saved):
    assert_rows(
        saved(load_review.STEP_COUNTS, "shop").drop("query_no"),
        [
            ("Orders", 1, "Source", "Source", 5, 5, 0),
            ("Orders", 2, "Typed", "TransformColumnTypes", 5, 5, 2),
            ("Orders", 3, "Renamed", "RenameColumns", 5, 5, 0),
            ("Orders", 4, "Open", "SelectRows", 5, 4, 0),
            ("Orders", 5, "Daily", "Group", 4, 3, 0),
            ("Orders", 6, "Dated", "TransformColumnTypes", 3, 3, 1),
            ("Empty", 1, "S", "Source", 0, 0, 0),
            ("Empty", 2, "R", "SelectColumns", 0, 0, 0),
        ],
    )


def test_lost_values_exclude_blanks_but_include_failed_casts_in_dropped_rows(saved):
    assert_rows(
        saved(load_review.LOST_VALUES, "shop").select(
            "row_id", "step_name", "column_name", "text"
        ),
        [
            (1002, "Typed", "Qty", "1,200"),
            (1004, "Typed", "Qty", "n/k"),
            (1003, "Dated", "Day", "2025-02-30"),
        ],
    )


def test_random_query_audit_matches_python_reference(saved):
    expected_counts, expected_losses = [], []
    for query_no, seed in SEEDS_BY_QUERY_NUMBER.items():
        query = RandomQuery(seed, STAGED_ROWS)
        expected_losses += [(query_no, *loss) for loss in query.lost]
        for step_no, row_counts in enumerate(
            zip([len(STAGED_ROWS), *query.sizes], query.sizes), 1
        ):
            expected_counts.append(
                (
                    query_no,
                    step_no,
                    *row_counts,
                    sum(loss[1] == step_no for loss in query.lost),
                )
            )

    ignored_columns = ("table_name", "step_name", "function")
    assert len(expected_losses) > 500
    assert_rows(
        saved(load_review.STEP_COUNTS, "random").drop(*ignored_columns), expected_counts
    )
    assert_rows(
        saved(load_review.LOST_VALUES, "random").drop(*ignored_columns), expected_losses
    )


def test_final_step_count_matches_loaded_row_count(spark, sample_folder, output):
    estate = Estate.from_folder(spark, sample_folder)
    step_counts_df, lost_values_df = load_review.audit_loads(estate, output)
    loaded_df, _ = warehouse_load.run_load_queries(estate, output)

    final_counts_df = step_counts_df.groupBy(*QUERY_KEY).agg(
        F.max_by("rows_out", "step_no").alias("count")
    )
    assert_rows(
        final_counts_df.filter("count > 0"),
        get_sorted_rows(loaded_df.groupBy(*QUERY_KEY).count()),
    )
    assert (
        step_counts_df.agg(F.sum("values_lost")).first()[0]
        == lost_values_df.count()
        > 0
    )


def test_lineage_tracks_columns_through_renames_and_aggregations(saved):
    assert_rows(
        saved(load_review.LINEAGE, "shop").drop("query_no"),
        [
            ("Orders", 0, "Day", "date", ("Day",), ("Day", "State")),
            ("Orders", 1, "Total", "number", ("Qty",), ("Day", "State")),
            ("Orders", 2, "N", "integer", (), ("Day", "State")),
            ("Empty", 0, "A", "text", ("A",), ()),
        ],
    )


def test_column_is_marked_unused_only_if_all_table_queries_run(saved):
    assert_rows(
        saved(load_review.COLUMN_USAGE, "shop"),
        [
            ("Orders", 0, "Day", 1, 1, "loaded"),
            ("Orders", 1, "Qty", 1, 0, "loaded"),
            ("Orders", 2, "State", 0, 1, "deciding"),
            ("Orders", 3, "Note", 0, 0, "unused"),
            ("Orders", 4, "Qty", 0, 0, "unused"),
            ("Empty", 0, "A", 1, 0, "loaded"),
            ("Empty", 1, "B", 0, 0, "unknown"),
            ("Idle", 0, "A", 0, 0, "no_query"),
        ],
    )


def test_output_values_depend_only_on_lineage_columns(saved):
    def evaluate_column(lineage, input_rows):
        rows = RandomQuery(SEEDS_BY_QUERY_NUMBER[lineage.query_no], input_rows).result()
        return {row_id: row[lineage.position] for row_id, row in rows.items()}

    lineage_rows = saved(load_review.LINEAGE, "random").collect()
    pruned_count = 0
    assert {lineage.query_no for lineage in lineage_rows} == set(SEEDS_BY_QUERY_NUMBER)
    for lineage in lineage_rows:
        required_columns = {*lineage.source_columns, *lineage.deciding_columns}
        pruned_count += len(required_columns) < len(VALUES)
        masked_rows = {
            row_id: [
                cell if name in required_columns else None
                for name, cell in zip(VALUES, cells)
            ]
            for row_id, cells in STAGED_ROWS.items()
        }
        assert evaluate_column(lineage, masked_rows) == evaluate_column(
            lineage, STAGED_ROWS
        ), lineage
    assert pruned_count > len(lineage_rows) / 2


@pytest.mark.parametrize(
    "command, names",
    [
        ("audit-loads", [load_review.STEP_COUNTS, load_review.LOST_VALUES]),
        ("trace-loads", [load_review.LINEAGE, load_review.COLUMN_USAGE]),
    ],
)
def test_unknown_dataset_produces_empty_outputs(spark, folder, output, command, names):
    main([command, "--data", folder, "--datasets", "nobody", "--output", output.root])
    assert all(spark.read.parquet(output.path(name)).isEmpty() for name in names)
