"""Audit the effect of load queries on staged rows.

Filters silently drop rows, and type conversions silently turn invalid values into null. This module
traces every row through every step, using the same rules as the load itself. Rows with the same
outcome are aggregated before the shuffle, so a large clean table reduces to a few counts per step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions import m_rows
from stocktake.functions.nested import make_struct
from stocktake.operators.common import salted_join, with_column_computed_once
from stocktake.operators.migration.staged_loads import QUERY_KEY, ROW_KEY, trace_queries

_CONVERSION_STEP = "TransformColumnTypes"

# Values in a traced row that are non-blank before a type conversion and null after it.
_FAILED_CONVERSIONS = f"""
    flatten(transform(actions, (action, at) -> filter(
        transform(
            if(action.function = '{_CONVERSION_STEP}', coalesce(states[at], array()), array()),
            (text, place) -> named_struct('done', start + at + 1, 'place', place, 'text', text)),
        one -> trim(one.text) <> '' AND states[at + 1][one.place] IS NULL)))"""


def build_step_outline(steps: Column) -> Column:
    """Return each step's name, function, outputs and cumulative action count (`done`)."""

    def summarize_step(step: Column, index: Column) -> Column:
        action_count = F.size(
            F.filter(F.slice(steps["function"], 1, index + 1), m_rows.changes_rows)
        )
        return make_struct(
            step_no=index + 1,
            step_name=step["name"],
            function=step["function"],
            outputs=step["outputs"],
            done=action_count,
        )

    return F.transform(steps, summarize_step)


def compute_row_outcomes(plans: DataFrame, staging_rows: DataFrame) -> DataFrame:
    """Count rows by the action range they exist in (`start` to `reached`) and their `lost` values.

    A grouping step replaces its input rows with new ones. Only rows with a failed conversion retain
    their `row_id`.
    """
    traced = with_column_computed_once(
        trace_queries(plans, staging_rows), "lost", F.expr(_FAILED_CONVERSIONS)
    )
    return traced.groupBy(
        *QUERY_KEY,
        "start",
        F.expr("start + size(array_compact(states)) - 1 AS reached"),
        F.expr("if(size(lost) > 0, row_id, NULL) AS row_id"),
        "lost",
    ).count()


def step_counts(plans: DataFrame, row_outcomes: DataFrame) -> DataFrame:
    """Compute `rows_in`, `rows_out` and `values_lost` for each step in each plan's `outline`.

    Steps are numbered from 1, starting with the source. Steps that receive no rows report zeros.
    """
    failure_count_expr = "size(filter(lost, one -> one.done = done))"
    counts = (
        row_outcomes.withColumn("done", F.explode(F.sequence("start", "reached")))
        .groupBy(*QUERY_KEY, "done")
        .agg(
            F.sum("count").alias("rows_out"),
            F.expr(f"sum(count * {failure_count_expr}) AS lost"),
        )
    )
    previous_rows_out = F.lag("rows_out").over(
        Window.partitionBy(*QUERY_KEY).orderBy("step_no")
    )
    return (
        plans.select(*QUERY_KEY, F.inline("outline"))
        .join(counts, [*QUERY_KEY, "done"], "left")
        .fillna(0, ["rows_out", "lost"])
        .select(
            *QUERY_KEY,
            "step_no",
            "step_name",
            "function",
            F.coalesce(previous_rows_out, "rows_out").alias("rows_in"),
            "rows_out",
            F.expr(f"if(function = '{_CONVERSION_STEP}', lost, 0) AS values_lost"),
        )
    )


def find_failed_conversions(plans: DataFrame, row_outcomes: DataFrame) -> DataFrame:
    """Return each `text` value that failed type conversion, with its row, step and `column_name`.

    Empty and space-only strings are not failures. A failure is reported even if a later step drops
    its row or column. After a grouping step, a row takes the lowest row ID in its group.
    """
    conversions = plans.select(*QUERY_KEY, F.inline("outline")).filter(
        F.col("function") == _CONVERSION_STEP
    )
    failures = row_outcomes.select(*ROW_KEY, F.inline("lost"))
    return salted_join(
        failures, conversions, [*QUERY_KEY, "done"], spread_by=["row_id"]
    ).selectExpr(
        *ROW_KEY, "step_no", "step_name", "outputs[place] AS column_name", "text"
    )
