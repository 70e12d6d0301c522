"""Tests for join shuffle volume when lookup tables are too large to broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import build_qualified_name
from stocktake.operators import common, key_filters
from stocktake.operators.estate import catalog, features, usage
from stocktake.operators.graphs import algorithms
from stocktake.operators.migration import (
    cutover,
    key_checks,
    selection,
    staged_loads,
    staging_profile,
)
from stocktake.plans.estate_analysis import Estate
from stocktake.queries.registry import QUERIES
from stocktake.sources.scratch import materialize
from tests.support import (
    assert_rows,
    write_input_tables,
    get_sorted_rows,
    settings,
    table,
)

ROW_COUNT = 200

ESTATE_QUERIES = [
    "ddl_documentation",
    "script_spec_drift",
    "migration_columns",
    "generated_script_run",
    "create_table_scripts",
    "object_features",
    "unused_field_prediction",
]


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_dataset_rows(spark, *columns: str) -> DataFrame:
    return spark.range(ROW_COUNT).selectExpr("string(id) AS dataset_id", *columns)


def measure_max_shuffle_rows(df: DataFrame, expected_rows: int = ROW_COUNT) -> int:
    """Execute the plan and return the maximum number of rows written by any one shuffle."""
    assert len(df.collect()) == expected_rows
    max_rows = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return max_rows


def test_aqe_splits_hot_key_without_replicating_lookup(spark):
    facts = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    large_data_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, large_data_conf):
        joined = common.splittable_join(facts, facts.groupBy("key").count(), ["key"])
        totals = joined.selectExpr("count(*)", "sum(id)", "max(count)")
        assert totals.collect()[0][:2] == (300_000, sum(range(300_000)))
        assert "skew=true" in totals._jdf.queryExecution().executedPlan().toString()


def test_used_names_are_shuffled_once(spark):
    tables = make_dataset_rows(spark, "string(id) AS table_name")
    closure = spark.range(ROW_COUNT).selectExpr(
        "'Table' AS object_type", "string(id) AS full_name"
    )
    flags = usage.flag_objects(tables, table(spark, "model_fields", []), closure)
    assert measure_max_shuffle_rows(flags.filter("is_used")) == ROW_COUNT


def test_usage_flagging_does_not_shuffle_unused_fields(spark):
    fields = table(
        spark, "model_fields", [("d", "T", f"c{i}", False) for i in range(ROW_COUNT)]
    )
    closure = table(
        spark, "object_type string, full_name string", [("Column", "'T'[c7]")]
    )
    flags = usage.flag_objects(table(spark, "model_tables", []), fields, closure)

    assert measure_max_shuffle_rows(flags) == 1
    assert get_sorted_rows(flags.groupBy("is_used").count()) == [
        (False, ROW_COUNT - 1),
        (True, 1),
    ]
    assert get_sorted_rows(flags.filter("is_used").select("object_name")) == [("c7",)]


@pytest.mark.parametrize("known", [0, 3000], ids=["no keys", "crowded filter"])
def test_sparse_join_matches_left_join(spark, monkeypatch, known):
    monkeypatch.setattr(key_filters, "MAX_FILTER_BYTES", 512)
    facts = spark.range(6000).selectExpr("id", "nullif(id % 5000, 9) AS key")
    lookup = spark.range(known).selectExpr("nullif(id % 2000, 9) AS key", "id AS value")
    joined = common.sparse_left_join(facts, lookup, ["key"])
    assert get_sorted_rows(joined) == get_sorted_rows(facts.join(lookup, "key", "left"))


def test_reference_counting_does_not_shuffle_unreferenced_fields(spark):
    dependency = ("d", "Measure", "m", "'T'[m]", "Column", "T", "'T'[c7]")
    reference_counts = features.count_references(
        table(
            spark,
            "model_fields",
            [("d", "T", f"c{i}", False) for i in range(ROW_COUNT)],
        ),
        table(spark, "model_relationships", [(1, "d", "T", "c8", "T", "c9")]),
        table(spark, "model_dependencies", [dependency]),
    )
    assert measure_max_shuffle_rows(reference_counts) < ROW_COUNT / 10

    metrics = reference_counts.select(
        "field_name", *features.REFERENCE_METRICS, "referenced_by_list"
    )
    referenced = {"c7": (1, 0, 1, ["m"]), "c8": (0, 1, 0, []), "c9": (0, 1, 0, [])}
    unreferenced = {f"c{i}": (0, 0, 0, []) for i in range(ROW_COUNT)}
    assert {row[0]: row[1:] for row in metrics.collect()} == unreferenced | referenced


def test_table_metrics_are_shuffled_once(spark):
    fields = table(
        spark, "model_fields", [(str(i), "T", "c", False) for i in range(ROW_COUNT)]
    )
    references = [
        table(spark, name, []) for name in ("model_relationships", "model_dependencies")
    ]
    profiles = features.build_field_profiles(
        make_dataset_rows(spark, "'T' AS table_name"), fields, *references
    )
    assert measure_max_shuffle_rows(profiles) == ROW_COUNT


def test_required_report_columns_are_shuffled_once(spark):
    reports = make_dataset_rows(
        spark, "string(id) AS report_id", "array('c') AS fields"
    )
    columns = make_dataset_rows(spark, "'c' AS column_name", "true AS keeps")
    required_columns = cutover.get_required_columns(
        reports, table(spark, "model_dependencies", []), columns
    )
    assert measure_max_shuffle_rows(required_columns) == ROW_COUNT


def test_migrated_tables_and_foreign_key_targets_are_shuffled_once(spark):
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in selection.FEATURE_TYPES.items()
    )
    columns = [
        ("d", f"T{i}", "c", "column", "Int64", True, 1.0) for i in range(ROW_COUNT)
    ]
    relationships = [(i, "d", f"T{i}", "c", "Lookup", "c") for i in range(ROW_COUNT)]
    migrated = selection.select_migrated_columns(
        table(spark, schema, columns),
        table(spark, "model_relationships", relationships),
    )
    assert (
        measure_max_shuffle_rows(migrated.filter("referenced_table = 'Lookup'"))
        == ROW_COUNT
    )


def test_only_foreign_key_candidates_are_shuffled_by_name(spark):
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in selection.FEATURE_TYPES.items()
    )
    columns = [
        ("d", "T", f"c{i}", "column", "Int64", True, 1.0) for i in range(ROW_COUNT)
    ]
    tables = selection.tables_with_columns(
        materialize(table(spark, schema, columns).coalesce(1)),
        table(spark, "model_relationships", [(1, "d", "T", "c7", "Lookup", "c")]),
    )
    assert measure_max_shuffle_rows(tables, expected_rows=1) < ROW_COUNT / 10

    targets = {
        column.column_name: column.referenced_table for column in tables.first().columns
    }
    assert targets == {f"c{i}": None for i in range(ROW_COUNT)} | {"c7": "Lookup"}


def test_key_check_does_not_replicate_staged_columns(spark, monkeypatch):
    monkeypatch.setattr(key_checks, "materialize", lambda df, label: df)
    results = key_checks.check_keys(
        table(spark, "model_relationships", [(1, "d", "T", "c0", "T", "c1")]),
        table(
            spark, "staging_columns", [("d", "T", i, f"c{i}") for i in range(ROW_COUNT)]
        ),
        table(spark, "staging_rows", [(1, "d", "T", ["7", "7"])]),
    )
    assert (
        measure_max_shuffle_rows(results.filter("status = 'sound'"), expected_rows=1)
        == ROW_COUNT
    )


def test_load_plans_are_replicated_only_for_largest_tables(spark, monkeypatch):
    monkeypatch.setattr(common, "HOT_KEYS", 1)
    salted_row_count = ROW_COUNT + common.NUM_SALTS - 1
    name_expr = "'T' AS table_name"
    m_code = 'let Source = Sql.Database("s", "d"), Kept = Table.SelectColumns(Source, {"c"}) in Kept'
    plans = staged_loads.plan_queries(
        materialize(make_dataset_rows(spark, name_expr, f"'{m_code}' AS m_code")),
        make_dataset_rows(spark, name_expr, "0L AS column_no", "'c' AS column_name"),
    )
    assert measure_max_shuffle_rows(plans) == salted_row_count

    plans = materialize(plans)
    staged = make_dataset_rows(spark, name_expr, "id AS row_id", "array('7') AS cells")
    results = staged_loads.run_queries(plans, staged)
    assert measure_max_shuffle_rows(results) == salted_row_count

    columns = make_dataset_rows(
        spark, name_expr, "'c' AS column_name", "'BIGINT' AS sql_type"
    )
    conformed = staged_loads.conform_to_target_schema(
        materialize(results), plans, columns
    )
    assert (
        measure_max_shuffle_rows(conformed.filter("status = 'loaded'").select("row_id"))
        == salted_row_count
    )


def build_load_plans(spark, *steps: tuple[str | None, str]) -> DataFrame:
    """Build load plans from (table name, M step) pairs. Each table has a single column, `c`."""
    m_template = 'let Source = Sql.Database("s", "d"), Last = Table.{} in Last'
    expressions = [
        ("d", name, None, None, m_template.format(step)) for name, step in steps
    ]
    plans = staged_loads.plan_queries(
        table(spark, "model_expressions", expressions),
        table(spark, "staging_columns", [("d", name, 0, "c") for name, _ in steps]),
    )
    return materialize(plans)


def test_staged_rows_are_shuffled_only_for_queries_that_read_them(spark, monkeypatch):
    grouping_shuffle_rows = []

    def materialize_spy(df, label):
        grouping_shuffle_rows.append(measure_max_shuffle_rows(df, expected_rows=1))
        return materialize(df, label)

    monkeypatch.setattr(staged_loads, "materialize", materialize_spy)
    plans = build_load_plans(
        spark,
        ("Plain", "PromoteHeaders(Source)"),
        ("Grouped", "Distinct(Source)"),
        ("Not run", 'SelectColumns(Source, {"missing"})'),
    )
    names = ["Plain", "Grouped"] * 3 + ["Not run", "No query"] * ROW_COUNT
    staged = table(
        spark, "staging_rows", [(i, "d", name, ["7"]) for i, name in enumerate(names)]
    )
    results = staged_loads.run_queries(plans, staged.repartition(4, "row_id"))

    assert measure_max_shuffle_rows(results, expected_rows=4) < ROW_COUNT / 10
    assert len(grouping_shuffle_rows) == 1 and grouping_shuffle_rows[0] < ROW_COUNT / 10


def test_run_queries_handles_null_empty_and_duplicate_staged_rows(spark):
    passthrough_step = "PromoteHeaders(Source)"
    distinct_step = "Distinct(Source)"
    plans = build_load_plans(
        spark, ("T", distinct_step), ("T", passthrough_step), (None, passthrough_step)
    )
    staged = [
        *[(1, "d", "T", ["7"])] * 2,
        *[(2, "d", "T", None), (3, "d", "T", []), (None, "d", "T", [""])],
        *[(4, "d", None, ["8"]), (5, None, "T", ["8"]), (6, "d", "t", ["8"])],
    ]
    results = staged_loads.run_queries(plans, table(spark, "staging_rows", staged))
    assert_rows(
        results.select("query_no", "row_id", "cell_values"),
        [
            *[(1, 1, ("7",)), (1, 2, (None,)), (1, None, ("",))],
            *[
                (2, 1, ("7",)),
                (2, 1, ("7",)),
                (2, 2, (None,)),
                (2, 3, (None,)),
                (2, None, ("",)),
            ],
        ],
    )


@pytest.mark.parametrize("known", [0, 3000], ids=["no keys", "crowded filter"])
def test_prefilter_respects_size_limit_and_has_no_false_negatives(
    spark, monkeypatch, known
):
    monkeypatch.setattr(key_filters, "MAX_PREFILTER_BYTES", 512)
    facts = spark.range(6000).selectExpr("id", "nullif(id % 5000, 9) AS key")
    keys = spark.range(known).selectExpr("nullif(id % 2000, 9) AS key")
    prefiltered = key_filters.KeySet(keys).prefilter(facts)

    assert get_sorted_rows(prefiltered.join(keys, "key")) == get_sorted_rows(
        facts.join(keys, "key")
    )
    assert spark.read.parquet(*prefiltered.inputFiles()).count() <= 1


def profile_staging_table(spark, rows: list[list[str]]) -> DataFrame:
    """Profile the columns of a single staging table containing the given rows."""
    return staging_profile.profile_columns(
        table(
            spark,
            "staging_columns",
            [("d", "T", i, f"c{i}") for i in range(len(rows[0]))],
        ),
        table(
            spark,
            "staging_rows",
            [(i, "d", "T", cells) for i, cells in enumerate(rows)],
        ),
    )


def test_small_table_values_are_not_shuffled_individually(spark):
    profile = profile_staging_table(spark, [[str(i)] * 10 for i in range(ROW_COUNT)])
    assert measure_max_shuffle_rows(profile, expected_rows=10) == ROW_COUNT


def test_large_table_values_are_aggregated_before_shuffle(spark):
    row_count = staging_profile.SMALL_TABLE_ROWS + 1
    assert (
        measure_max_shuffle_rows(
            profile_staging_table(spark, [["7"]] * row_count), expected_rows=1
        )
        < row_count / 2
    )


def test_small_table_partition_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(staging_profile, "CELLS_PER_TASK", 2)
    plan = (
        profile_staging_table(spark, [["7"] * 10] * ROW_COUNT)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert f", {5 * ROW_COUNT}), REPARTITION_BY_NUM" in plan.toString()


def make_report_references(spark, rows: list[tuple]) -> DataFrame:
    """Build report references from (report, dataset, object type, table, object name) tuples."""
    names = ("report_id", "dataset_id", "object_type", "table_name", "object_name")
    references = table(spark, ", ".join(f"{name} string" for name in names), rows)
    return references.withColumn(
        "full_reference", build_qualified_name("table_name", "object_name")
    )


def test_catalog_rows_are_replicated_only_for_hot_reference_keys(spark, monkeypatch):
    monkeypatch.setattr(common, "HOT_KEYS", 1)
    references = [(f"r{i}", str(i), "Measure", "T", "c") for i in range(ROW_COUNT)]
    fields = make_dataset_rows(
        spark, "'T' AS table_name", "'c' AS field_name", "false AS is_measure"
    )
    broken_references = usage.find_broken_references(
        make_report_references(spark, references),
        make_dataset_rows(spark),
        make_dataset_rows(spark, "'T' AS table_name"),
        fields,
    )
    assert (
        measure_max_shuffle_rows(broken_references.filter("reason = 'wrong_kind'"))
        == ROW_COUNT + common.NUM_SALTS - 1
    )


def test_fields_unused_by_reports_are_not_shuffled(spark):
    broken_references = usage.find_broken_references(
        make_report_references(
            spark, [("r", "d", "Column", "T", name) for name in ("c7", "gone")]
        ),
        table(spark, "datasets", [("d",)]),
        table(spark, "model_tables", [("d", "T")]),
        table(
            spark,
            "model_fields",
            [("d", "T", f"c{i}", False) for i in range(ROW_COUNT)],
        ),
    )
    assert measure_max_shuffle_rows(broken_references, expected_rows=1) < ROW_COUNT / 10


@pytest.mark.parametrize(
    "hot_keys", [1, 100], ids=["one key salted", "all keys salted"]
)
def test_salting_preserves_broken_reference_reasons_for_edge_cases(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr(common, "HOT_KEYS", hot_keys)
    fields = [
        ("d", "T", "c", None),
        *[("d", "T", "m", True)] * 2,
        ("d", None, "c", False),
    ]
    catalog_tables = (
        table(spark, "datasets", [("d",), ("twice",), ("twice",), (None,)]),
        table(spark, "model_tables", [("d", "T"), ("d", None)]),
        table(
            spark,
            "model_fields",
            [*fields, ("d", "T", None, False), (None, "T", "c", False)],
        ),
    )
    references = [
        *[(f"sound {i}", "d", "Column", "T", "c") for i in range(30)],
        *[("r1", "d", "Column", "T", "m"), ("r1", "d", "Table", None, "Lost")],
        *[("r2", "d", "Column", None, "c"), ("r2", "d", "Column", "T", None)],
        *[("r3", "d", "Column", "T", "")] * 2,
        *[("r4", "twice", "Column", "T", "c"), (None, None, "Column", "T", "c")],
    ]
    assert_rows(
        usage.find_broken_references(
            make_report_references(spark, references), *catalog_tables
        ),
        [
            *[("r1", "Column", "'T'[m]", "d", "wrong_kind")] * 2,
            *[
                ("r2", "Column", "''[c]", "d", "no_table"),
                ("r2", "Column", None, "d", "no_field"),
            ],
            *[("r3", "Column", "'T'[]", "d", "no_field")] * 2,
            *[("r4", "Column", "'T'[c]", "twice", "no_table")] * 2,
            (None, "Column", "'T'[c]", None, "no_dataset"),
        ],
    )
    assert_rows(
        usage.find_broken_references(
            make_report_references(spark, []), *catalog_tables
        ),
        [],
    )


def test_salting_only_hot_keys_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr(common, "HOT_KEYS", 1)
    keys = ["hot"] * 50 + ["rare"] * 9 + ["unknown", None]
    facts = table(spark, "id bigint, key string", enumerate(keys))
    lookup = table(spark, "key string, value int", [("hot", 1), ("rare", 2), (None, 3)])
    is_hot = common.build_hot_key_condition(facts, ["key"])
    joined = common.salted_join(facts, lookup, ["key"], ["id"], "left", is_hot)

    assert [row.key for row in lookup.filter(is_hot).collect()] == ["hot"]
    assert get_sorted_rows(joined) == get_sorted_rows(facts.join(lookup, "key", "left"))


def test_filter_by_datasets_does_not_replicate_datasets(spark):
    tables = make_dataset_rows(spark, "string(id) AS table_name")
    datasets = make_dataset_rows(spark)
    assert (
        measure_max_shuffle_rows(catalog.filter_by_datasets(tables, datasets))
        == ROW_COUNT
    )


def test_dataset_metrics_are_shuffled_once(spark):
    context_exprs = [
        f"'x' AS {name}" for name in ("dataset_name", "workspace_id", "workspace_name")
    ]
    metric_exprs = [
        "1 AS total_tables",
        "1D AS relationship_health",
        "1D AS usage_efficiency",
    ]
    tables = make_dataset_rows(spark, "string(id) AS table_name")
    context = make_dataset_rows(spark, *context_exprs, *metric_exprs)
    assert (
        measure_max_shuffle_rows(features.with_dataset_metrics(tables, context))
        == ROW_COUNT
    )


def test_materialized_flags_exclude_formula_column(spark, tmp_path):
    formulas = {"empty": "", "null": None, "sum": "1 + 1"}
    fields = [
        ("d", "T", name, True, None, None, False, text)
        for name, text in formulas.items()
    ]
    scope = {"workspaces": [("w", "W")], "datasets": [("d", "D", "w")]}
    estate = Estate.from_folder(
        spark, write_input_tables(tmp_path, model_fields=fields, **scope)
    )

    assert "formula" not in spark.read.parquet(*estate.flags.inputFiles()).columns
    has_dax = estate.flagged_profiles.select("object_name", "has_dax")
    assert get_sorted_rows(has_dax) == [("empty", False), ("null", True), ("sum", True)]


def test_closure_evaluates_dependencies_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    edge = ("d", "Measure", "m", "'T'[m]", "Column", "T", "'T'[c]")
    dependencies = table(spark, "model_dependencies", [edge]).filter(count_reads_udf())
    direct_usage = table(
        spark, "object_type string, full_name string", [("Measure", "'T'[m]")]
    )

    closure = usage.estate_closure(direct_usage, dependencies)
    assert get_sorted_rows(closure) == [
        ("Column", "'T'[c]", False),
        ("Measure", "'T'[m]", True),
    ]
    assert read_count.value == 1


def test_reachability_passes_do_not_shuffle_unvisited_blocks(spark, monkeypatch):
    max_shuffle_rows = []

    def materialize_spy(df, *args):
        max_shuffle_rows.append(measure_max_shuffle_rows(df, df.count()))
        return materialize(df, *args)

    monkeypatch.setattr(algorithms, "TASK_LINKS", 20)
    monkeypatch.setattr(algorithms, "materialize", materialize_spy)
    cross_graph_path = [("az"[i % 2], f"n{i}", f"n{i + 1}") for i in range(3)]
    unreachable_edges = [("m", f"from {i}", f"to {i}") for i in range(ROW_COUNT)]
    edges = table(
        spark,
        "graph string, source string, target string",
        cross_graph_path + unreachable_edges,
    )

    reachable = algorithms.reachable_across_graphs(
        edges, table(spark, "node string", [("n0",)])
    )
    assert get_sorted_rows(reachable) == [(f"n{i}",) for i in range(4)]
    # Skip the first two materialized tables: the blocks and the start nodes' entry points.
    assert len(max_shuffle_rows) > 4 and max(max_shuffle_rows[2:]) < ROW_COUNT / 4


@pytest.mark.parametrize("name", ESTATE_QUERIES)
def test_salting_replicates_only_datasets_and_workspaces(
    spark, tmp_path, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    replicated_columns = set()
    original_unpivot = dataframe_cls.unpivot

    def unpivot_spy(lookup, *args):
        replicated_columns.update(lookup.columns)
        return original_unpivot(lookup, *args)

    monkeypatch.setattr(dataframe_cls, "unpivot", unpivot_spy)
    QUERIES[name](spark, write_input_tables(tmp_path))
    assert replicated_columns and replicated_columns <= set(catalog.CONTEXT)
