"""Run all datasets' load queries on their staged rows and conform the results to target schemas.

Thousands of different queries run as one job by joining each row to its query's steps. Most steps
are row-level. Steps run in waves, each ending at a grouping step, and all queries share one shuffle
per wave. To handle skew in table size, the largest tables are salted and groups are pre-aggregated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions import m_rows
from stocktake.functions.m_formulas import index_of
from stocktake.functions.m_steps import GROUPING_FUNCTIONS
from stocktake.functions.nested import bind
from stocktake.functions.warehouse_values import normalize_value, to_warehouse_value
from stocktake.operators.common import (
    build_hot_key_condition,
    salted_join,
    with_column_computed_once,
)
from stocktake.operators.estate.features import TABLE_KEY
from stocktake.operators.key_filters import KeySet
from stocktake.operators.migration.load_queries import parse_steps, with_staged_columns
from stocktake.sources.scratch import materialize

QUERY_KEY = [*TABLE_KEY, "query_no"]
ROW_KEY = [*QUERY_KEY, "row_id"]


def plan_queries(
    expressions: DataFrame, staging_columns: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Return distinct load queries with their `status`, `query_no`, `output_columns` and `actions`.

    Each table's translated queries are numbered from 1 in `m_code` order and get the status "run".
    Other queries keep their status from `parse_steps`. `extra_columns` are computed only for
    runnable queries, from their `steps` and `staged` columns.
    """
    distinct_queries = expressions.select(*TABLE_KEY, "m_code").distinct()
    parsed = parse_steps(with_staged_columns(distinct_queries, staging_columns))
    is_runnable = F.col("status") == "run"
    is_translated = F.col("status") == "translated"
    extra_columns = {"actions": m_rows.get_row_actions(F.col("steps")), **extra_columns}
    plans = parsed.select(
        *TABLE_KEY,
        "m_code",
        F.expr("if(status = 'translated', 'run', status) AS status"),
        "output_columns",
        F.col("staged.column_no").alias("column_nos"),
        *[
            F.when(is_translated, value).alias(name)
            for name, value in extra_columns.items()
        ],
    )
    query_no = F.row_number().over(
        Window.partitionBy(*TABLE_KEY, "status").orderBy("m_code")
    )
    return plans.select(
        *TABLE_KEY, F.when(is_runnable, query_no).alias("query_no"), *plans.columns[2:]
    )


def _split_into_waves(runnable_plans: DataFrame) -> DataFrame:
    """Return one row per query and `wave`, with its row-level `actions` and trailing `grouping`."""
    grouping_indices = f"transform(actions, (one, at) -> if(one.function IN {GROUPING_FUNCTIONS}, at, NULL))"
    return (
        runnable_plans.withColumn(
            "ends",
            F.expr(f"array_append(array_compact({grouping_indices}), size(actions))"),
        )
        .selectExpr("*", "posexplode(ends) AS (wave, stop)")
        .withColumn("start", F.expr("coalesce(get(ends, wave - 1) + 1, 0)"))
        .selectExpr(
            *QUERY_KEY,
            "wave",
            "start",
            "column_nos",
            "slice(actions, start + 1, stop - start) AS actions",
            "get(actions, stop) AS grouping",
        )
    )


def _collect_plan_requirements(runnable_plans: DataFrame) -> tuple[int, int, list[int]]:
    """Collect the max groupings per query, the max aggregates per grouping and the rules in use."""
    query_stats = runnable_plans.selectExpr(
        f"size(filter(actions, one -> one.function IN {GROUPING_FUNCTIONS})) AS groupings",
        "array_max(transform(actions, one -> if(one.function = 'Group', size(one.programs), 0)))"
        " AS aggregates",
        "explode_outer(array_distinct(flatten(flatten(actions.programs)).rule)) AS rule",
    )
    requirements = query_stats.selectExpr(
        "max(groupings)", "max(aggregates)", "collect_set(rule)"
    )
    max_groupings, max_aggregates, rules = requirements.first()
    return max_groupings or 0, max_aggregates or 0, sorted(rules)


def _apply_grouping(df: DataFrame, max_aggregates: int, rules: list[int]) -> DataFrame:
    """Deduplicate to the first row per key, or compute up to `max_aggregates` aggregates per key."""
    keyed = df.select(
        *ROW_KEY,
        m_rows.select_cells("cells", "grouping.places").alias("key"),
        F.expr("if(grouping.function = 'Distinct', cells, NULL) AS whole"),
        F.expr(
            "transform(grouping.programs, one -> element_at(one, -1).rule) AS aggregates"
        ),
        F.expr(
            "transform(grouping.programs, one -> get(cells, one[0].place)) AS operands"
        ),
    )
    agg_exprs = [
        m_rows.evaluate_aggregate(i, "aggregates", "operands", rules)
        for i in range(max_aggregates)
    ]
    groups = keyed.groupBy(*QUERY_KEY, "key", "aggregates").agg(
        F.min(F.struct("row_id", "whole")).alias("first"),
        F.array(*agg_exprs).alias("summary"),
    )
    cells_expr = "coalesce(first.whole, concat(key, slice(summary, 1, size(aggregates)))) AS cells"
    return groups.selectExpr(*QUERY_KEY, "first.row_id", cells_expr)


def _with_actions(
    df: DataFrame, waves: DataFrame, wave: int, is_hot: Column
) -> DataFrame:
    """Join rows to their queries' actions for the given wave.

    The first wave reads staged rows. Tables with no matching query are filtered out in the scan.
    """
    join_keys, cells = (
        (QUERY_KEY, F.col("cells"))
        if wave
        else (TABLE_KEY, m_rows.select_cells("cells", "column_nos"))
    )
    queries = waves.filter(F.col("wave") == wave)
    df = df if wave else KeySet(queries.select(*TABLE_KEY)).prefilter(df)
    joined = salted_join(df, queries, join_keys, ["row_id"], is_hot=is_hot)
    return joined.select(*ROW_KEY, cells.alias("cells"), "start", "actions", "grouping")


def _apply_actions(df: DataFrame, rules: list[int]) -> DataFrame:
    """Apply each row's `actions` to its `cells`, dropping rows that are filtered out."""
    transformed = with_column_computed_once(
        df, "result", m_rows.apply_actions("actions", "cells", rules)
    )
    return transformed.filter("result IS NOT NULL").selectExpr(
        *ROW_KEY, "result AS cells", "grouping"
    )


def _run_groupings(
    plans: DataFrame, staging_rows: DataFrame, is_hot: Column
) -> tuple[DataFrame, list[DataFrame], list[int]]:
    """Run the grouping steps and return the waves, each wave's input rows and the rules in use."""
    runnable_plans = plans.filter("status = 'run'")
    waves, (last_wave, max_aggregates, rules) = _split_into_waves(
        runnable_plans
    ), _collect_plan_requirements(runnable_plans)
    grouping_waves = waves.filter("grouping IS NOT NULL")
    inputs = [staging_rows]
    for wave in range(last_wave):
        transformed = _apply_actions(
            _with_actions(inputs[wave], grouping_waves, wave, is_hot), rules
        )
        inputs.append(
            materialize(_apply_grouping(transformed, max_aggregates, rules), "wave")
        )
    return waves, inputs, rules


def run_queries(plans: DataFrame, staging_rows: DataFrame) -> DataFrame:
    """Run the planned queries, returning each output row's `cell_values` and lowest source `row_id`.

    Only grouping output is materialized between waves. Queries with no grouping step compute their
    results directly from the staging table.
    """
    is_hot = build_hot_key_condition(staging_rows, TABLE_KEY)
    waves, inputs, rules = _run_groupings(plans, staging_rows, is_hot)
    final_waves = waves.filter("grouping IS NULL")
    final_inputs = [
        _with_actions(df, final_waves, wave, is_hot) for wave, df in enumerate(inputs)
    ]
    return _apply_actions(reduce(DataFrame.union, final_inputs), rules).selectExpr(
        *ROW_KEY, "cells AS cell_values"
    )


def trace_queries(plans: DataFrame, staging_rows: DataFrame) -> DataFrame:
    """Return each wave's input rows with their `actions` and `states` before and after each action.

    `start` is the number of query actions, including groupings, that precede the wave.
    """
    is_hot = build_hot_key_condition(staging_rows, TABLE_KEY)
    waves, inputs, rules = _run_groupings(plans, staging_rows, is_hot)
    joined_inputs = [
        _with_actions(df, waves, wave, is_hot) for wave, df in enumerate(inputs)
    ]
    states = m_rows.trace_actions("actions", "cells", rules)
    traced = with_column_computed_once(
        reduce(DataFrame.union, joined_inputs), "states", states
    )
    return traced.select(*ROW_KEY, "start", "actions", "states")


def conform_to_target_schema(
    results: DataFrame, queries: DataFrame, migrated_columns: DataFrame
) -> DataFrame:
    """Cast the results for migrated tables to their target types, matching columns by name.

    A row is "loaded" if all its values convert, otherwise "quarantined" with the failures listed in
    `bad_columns`. `converted` is a variant object of typed values; `unconverted` maps column names
    to raw strings.
    """
    target_schemas = migrated_columns.groupBy(*TABLE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("column_name", "sql_type"))).alias(
            "targets"
        )
    )
    indexed_targets = F.transform(
        "targets",
        lambda target: target.withField(
            "place", index_of(target["column_name"], F.col("output_columns"))
        ),
    )
    targets = queries.join(target_schemas, TABLE_KEY).select(
        *QUERY_KEY, indexed_targets.alias("targets")
    )

    def convert_field(target: Column, text: Column) -> Column:
        return bind(
            normalize_value(text, target["sql_type"]),
            lambda normalized: F.struct(
                target["column_name"].alias("name"),
                text.alias("text"),
                normalized.isNotNull().alias("is_stated"),
                to_warehouse_value(normalized, target["sql_type"]).alias("value"),
            ),
        )

    is_hot = build_hot_key_condition(results, TABLE_KEY)
    joined = salted_join(
        results, targets, QUERY_KEY, spread_by=["row_id"], is_hot=is_hot
    )
    fields = F.zip_with(
        "targets", m_rows.select_cells("cell_values", "targets.place"), convert_field
    )
    return (
        with_column_computed_once(joined, "fields", fields)
        .withColumn(
            "bad",
            F.expr("filter(fields, one -> one.is_stated AND one.value IS NULL).name"),
        )
        .selectExpr(
            *ROW_KEY,
            "if(size(bad) = 0, 'loaded', 'quarantined') AS status",
            "bad AS bad_columns",
            "size(array_compact(fields.value)) AS filled_count",
            "to_variant_object(map_from_arrays(fields.name, fields.value)) AS converted",
            "map_from_arrays(fields.name, fields.text) AS unconverted",
        )
    )
