"""Trace column lineage from load query outputs to staged columns, without reading any rows.

A staged column can affect a result in two ways. It is a source of the columns derived from it
(direct lineage). It is "deciding" if a filter or grouping key depends on it (indirect lineage): it
then determines which rows exist, even if a later step drops it. Other columns have no effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.m_formulas import index_of
from stocktake.functions.m_rows import select_cells
from stocktake.functions.m_steps import GROUPING_FUNCTIONS, get_grouping_keys
from stocktake.functions.nested import bind, make_struct
from stocktake.operators.estate.features import TABLE_KEY
from stocktake.operators.migration.staged_loads import QUERY_KEY

_STAGED_COLUMNS_SCHEMA = "array<struct<column_no: bigint, column_name: string>>"
_ORIGINS_SCHEMA = f"struct<sources: array<{_STAGED_COLUMNS_SCHEMA}>, deciding: {_STAGED_COLUMNS_SCHEMA}, kinds: array<string>>"


def trace_origins(steps: Column, staged_columns: Column) -> Column:
    """Return the `sources` and `kinds` of the final outputs, and the `deciding` staged columns."""

    def apply_step(lineage: Column, step: Column) -> Column:
        def get_sources(positions: Column) -> Column:
            return F.array_distinct(
                F.flatten(select_cells(lineage["sources"], F.array_compact(positions)))
            )

        def update_lineage(program_sources: Column) -> Column:
            key_positions = F.transform(
                get_grouping_keys(step), lambda name: index_of(name, step["inputs"])
            )
            indirect_sources = (
                F.when(step["function"] == "SelectRows", F.flatten(program_sources))
                .when(
                    step["function"].isin(*GROUPING_FUNCTIONS),
                    get_sources(key_positions),
                )
                .otherwise(F.array())
            )
            return make_struct(
                sources=select_cells(
                    F.concat(lineage["sources"], program_sources), step["places"]
                ),
                deciding=F.array_union(lineage["deciding"], indirect_sources),
                kinds=step["kinds"],
            )

        return bind(
            F.transform(step["programs"], lambda terms: get_sources(terms["place"])),
            update_lineage,
        )

    initial_sources = F.transform(staged_columns, lambda column: F.array(column))
    initial_lineage = make_struct(
        sources=initial_sources, deciding=F.array(), kinds=F.array()
    ).cast(_ORIGINS_SCHEMA)
    return F.aggregate(steps, initial_lineage, apply_step)


def column_lineage(plans: DataFrame) -> DataFrame:
    """Return one row per output column, with its zero-based `position` and `kind`.

    `plans` must include `origins`. `source_columns` and `deciding_columns` list staged column names
    in table order. Constants and row counts have no source columns.
    """
    return plans.selectExpr(
        "*", "posexplode(output_columns) AS (position, name)"
    ).selectExpr(
        *QUERY_KEY,
        "position",
        "name AS column_name",
        "origins.kinds[position] AS kind",
        "sort_array(origins.sources[position]).column_name AS source_columns",
        "sort_array(origins.deciding).column_name AS deciding_columns",
    )


def column_usage(plans: DataFrame, staging_columns: DataFrame) -> DataFrame:
    """Count queries using each staged column directly (`source_of`) or indirectly (`deciding_in`).

    `usage` is the first match among "loaded", "deciding", "unknown" (the table has a query that
    cannot be run), "unused" and "no_query". Only an "unused" column is safe to leave empty.
    """
    usage_counts = (
        plans.selectExpr(
            *TABLE_KEY,
            "flatten(origins.sources).column_no AS sources",
            "origins.deciding.column_no AS deciding",
        )
        .withColumn("column_no", F.explode(F.array_union("sources", "deciding")))
        .groupBy(*TABLE_KEY, "column_no")
        .agg(
            F.expr("count_if(array_contains(sources, column_no)) AS source_of"),
            F.expr("count_if(array_contains(deciding, column_no)) AS deciding_in"),
        )
    )
    table_statuses = (
        plans.filter("status <> 'no_query'")
        .groupBy(*TABLE_KEY)
        .agg(F.expr("every(status = 'run') AS all_run"))
    )
    return (
        staging_columns.join(usage_counts, [*TABLE_KEY, "column_no"], "left")
        .join(table_statuses, TABLE_KEY, "left")
        .fillna(0, ["source_of", "deciding_in"])
        .selectExpr(
            *TABLE_KEY,
            "column_no",
            "column_name",
            "source_of",
            "deciding_in",
            """CASE WHEN source_of > 0 THEN 'loaded'
                    WHEN deciding_in > 0 THEN 'deciding'
                    WHEN NOT all_run THEN 'unknown'
                    WHEN all_run THEN 'unused'
                    ELSE 'no_query' END AS usage""",
        )
    )
