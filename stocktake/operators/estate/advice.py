"""Recommend the changes that would improve each dataset most."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.operators.estate import scores

# Action -> (affected object count, total object count, maximum points).
_ACTIONS = {
    "connect_isolated_tables": (
        "greatest(isolated_tables, 0)",
        "total_tables",
        scores.CONNECTED_TABLE_POINTS + scores.NOT_ISOLATED_POINTS,
    ),
    "remove_unused_columns": (
        "unused_columns",
        "total_columns",
        scores.USED_COLUMN_POINTS,
    ),
    "check_unused_tables": ("unused_tables", "total_tables", scores.USED_TABLE_POINTS),
    "remove_unused_measures": ("unused_measures", "total_measures", 0),
}


def rank_recommendations(context: DataFrame, features: DataFrame) -> DataFrame:
    """Rank each dataset's recommended actions by expected score gain.

    No real model is perfect, so targets are benchmarked against peers in the estate: `peer_share`
    is the 25th percentile of the share of affected objects among datasets of similar size.
    `expected_gain` is the score gain from reaching it, and `full_gain` from fixing every issue.
    `start_with_table` is the table with the most affected fields. Unused tables are only flagged
    for review, since a table that is never referenced by name may still have fields in use.
    """
    stack_args = ", ".join(
        f"'{action}', {', '.join(map(str, rule))}" for action, rule in _ACTIONS.items()
    )
    issues = (
        context.selectExpr(
            "dataset_id",
            "optimization_score",
            "int(log2(1 + total_columns + total_measures)) AS size_class",
            f"stack({len(_ACTIONS)}, {stack_args}) AS (action, affected_objects, objects, points)",
        )
        .filter("objects > 0")
        .withColumn("share", F.expr("affected_objects / objects"))
    )
    # Safe to broadcast: at most 64 size classes x 4 actions, regardless of the size of the estate.
    peer_benchmarks = issues.groupBy("size_class", "action").agg(
        F.percentile_approx("share", 0.25).alias("peer_share")
    )
    rank_window = Window.partitionBy("dataset_id").orderBy(
        F.desc("expected_gain"), F.desc("full_gain"), "action"
    )
    return (
        issues.filter("affected_objects > 0")
        .join(F.broadcast(peer_benchmarks), ["size_class", "action"])
        .join(_worst_tables(features), ["dataset_id", "action"], "left")
        .withColumn("expected_gain", F.expr("points * greatest(share - peer_share, 0)"))
        .withColumn("full_gain", F.expr("points * share"))
        .select(
            "dataset_id",
            F.row_number().over(rank_window).alias("advice_rank"),
            "action",
            "affected_objects",
            "share",
            "peer_share",
            "expected_gain",
            "full_gain",
            "start_with_table",
            "optimization_score",
        )
    )


def _worst_tables(features: DataFrame) -> DataFrame:
    table_counts = features.groupBy("dataset_id", "table_name").agg(
        F.expr("count_if(table_is_isolated) AS connect_isolated_tables"),
        F.expr(
            "count_if(NOT is_used AND object_type <> 'measure') AS remove_unused_columns"
        ),
        F.expr("if(bool_or(is_used), 0, count(*)) AS check_unused_tables"),
        F.expr(
            "count_if(NOT is_used AND object_type = 'measure') AS remove_unused_measures"
        ),
    )
    return (
        table_counts.unpivot(
            ["dataset_id", "table_name"], list(_ACTIONS), "action", "fields"
        )
        .filter("fields > 0")
        .groupBy("dataset_id", "action")
        .agg(F.expr("min(struct(-fields, table_name)).table_name AS start_with_table"))
    )
