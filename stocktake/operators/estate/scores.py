"""Size, usage and health metrics for datasets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.operators.estate.catalog import CONTEXT

# Weight of each ratio in the optimization score, in points out of 100.
CONNECTED_TABLE_POINTS = 30
NOT_ISOLATED_POINTS = 20
USED_COLUMN_POINTS = 40
USED_TABLE_POINTS = 10

# Number of relationships and measures per table at which model complexity reaches its maximum.
FULL_COMPLEXITY = 10

_OBJECT_TYPE_PLURALS = {"Table": "tables", "Column": "columns", "Measure": "measures"}


def _round_half_up_sql(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL that rounds a fraction half up, using integer arithmetic to handle ties exactly."""
    dividend, divisor = (
        f"cast({operand} AS decimal(30, 0))" for operand in (numerator, denominator)
    )
    return f"((2 * {10**digits} * {dividend} + {divisor}) div (2 * {divisor})) / {10**digits}"


def _score_expressions() -> list[str]:
    """Build SQL for the four scores.

    The optimization score sums its ratios over a common denominator to avoid precision loss.
    """
    table_count = "cast(greatest(total_tables, 1) AS decimal(14, 0))"
    column_count = "cast(greatest(total_columns, 1) AS decimal(14, 0))"
    connected_count = "if(total_tables = 0, 0, connected_tables)"
    used_column_count = f"({column_count} - unused_columns)"
    weighted_sum = f"""
        ({CONNECTED_TABLE_POINTS} * {connected_count}
         + {NOT_ISOLATED_POINTS} * connected_tables
         + {USED_TABLE_POINTS} * ({table_count} - unused_tables)) * {column_count}
        + {USED_COLUMN_POINTS} * {used_column_count} * {table_count}"""
    complexity = "total_relationships + total_measures"
    max_complexity = f"{FULL_COMPLEXITY} * {table_count}"
    return [
        f"{_round_half_up_sql(connected_count, table_count, 3)} AS relationship_health",
        f"{_round_half_up_sql(used_column_count, column_count, 3)} AS usage_efficiency",
        f"least({_round_half_up_sql(complexity, max_complexity, 3)}, 1) AS model_complexity",
        f"{_round_half_up_sql(weighted_sum, f'{table_count} * {column_count}', 2)} AS optimization_score",
    ]


def build_dataset_context(
    datasets_df: DataFrame,
    flags_df: DataFrame,
    relationships_df: DataFrame,
    reports_df: DataFrame,
) -> DataFrame:
    """Return one row per dataset with its counts and four scores.

    `flags_df` is the output of `usage.flag_objects`. Relationships may reference tables missing
    from the catalog, so `isolated_tables` can be negative.
    """
    object_counts_df = flags_df.groupBy("dataset_id").agg(
        *[
            F.expr(
                f"count_if(object_type = '{object_type}' AND {condition}) AS {prefix}_{plural}"
            )
            for prefix, condition in (("total", "true"), ("unused", "NOT is_used"))
            for object_type, plural in _OBJECT_TYPE_PLURALS.items()
        ]
    )
    relationship_counts_df = (
        relationships_df.selectExpr(
            "*", "posexplode(array(from_table, to_table)) AS (side, name)"
        )
        .groupBy("dataset_id")
        .agg(
            F.expr("count_if(side = 0) AS total_relationships"),
            F.expr("count(DISTINCT name) AS connected_tables"),
            F.expr("count_if(side = 0 AND from_table = to_table) AS circular_chains"),
        )
    )
    report_counts_df = reports_df.groupBy("dataset_id").agg(
        F.count("*").alias("report_count")
    )
    return (
        datasets_df.select(*CONTEXT, "datasource_json")
        .join(object_counts_df, "dataset_id", "left")
        .join(relationship_counts_df, "dataset_id", "left")
        .join(report_counts_df, "dataset_id", "left")
        .fillna(0)
        .selectExpr(
            *CONTEXT,
            "datasource_json",
            *[f"total_{plural}" for plural in _OBJECT_TYPE_PLURALS.values()],
            "total_relationships",
            "report_count",
            "0L AS dataflow_count",
            "connected_tables",
            "total_tables - connected_tables AS isolated_tables",
            *[f"unused_{plural}" for plural in _OBJECT_TYPE_PLURALS.values()],
            "circular_chains",
            *_score_expressions(),
        )
    )


def object_totals(context_df: DataFrame) -> DataFrame:
    """Return overall, used and unused table, column and measure counts as (metric, total) rows."""
    sum_exprs = []
    for plural in _OBJECT_TYPE_PLURALS.values():
        sum_exprs += [
            f"sum(total_{plural}) AS {plural}",
            f"sum(total_{plural} - unused_{plural}) AS used_{plural}",
            f"sum(unused_{plural}) AS unused_{plural}",
        ]
    return (
        context_df.selectExpr(*sum_exprs).fillna(0).unpivot([], None, "metric", "total")
    )


def lowest_scoring_datasets(context_df: DataFrame, per_workspace: int = 3) -> DataFrame:
    """Return the lowest-scoring datasets in each workspace, with the workspace's mean score.

    Spark pushes the rank limit below the shuffle, so a large workspace is not sorted in a single
    task. Workspace metrics use a separate aggregation instead of the window to preserve this.
    """
    score_window = Window.partitionBy("workspace_id").orderBy(
        "optimization_score", "dataset_id"
    )
    workspace_stats_df = context_df.groupBy("workspace_id").agg(
        F.count("*").alias("workspace_datasets"),
        F.avg("optimization_score").alias("workspace_mean_score"),
    )
    return (
        context_df.select(
            "workspace_id",
            F.row_number().over(score_window).alias("score_rank"),
            "dataset_id",
            "optimization_score",
            F.expr(
                "unused_tables + unused_columns + unused_measures AS unused_objects"
            ),
        )
        .filter(f"score_rank <= {per_workspace}")
        .join(workspace_stats_df, "workspace_id")
    )
