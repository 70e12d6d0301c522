"""Parse and summarize the data sources used by datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.nested import decode_json, is_json
from stocktake.operators.common import with_column_computed_once
from stocktake.operators.estate.catalog import CONTEXT

# SQL expressions that extract (server, source) from the connection details, by data source type.
_DATABASE_ENDPOINT = ("details.server", "details.database")
_URL_ENDPOINT = ("NULL", "details.url")
ENDPOINTS = {
    "Sql": _DATABASE_ENDPOINT,
    "Oracle": _DATABASE_ENDPOINT,
    "SAPHana": _DATABASE_ENDPOINT,
    "AnalysisServices": _DATABASE_ENDPOINT,
    "Salesforce": ("details.loginServer", "details.classInfo"),
    "File": ("NULL", "details.path"),
    "Web": _URL_ENDPOINT,
    "SharePointList": _URL_ENDPOINT,
    "OData": _URL_ENDPOINT,
    "Exchange": ("NULL", "details.emailAddress"),
    "Extension": (
        "NULL",
        "coalesce(nullif(details.path, ''), nullif(details.kind, ''))",
    ),
    "AzureBlobs": (
        "NULL",
        "nullif(concat_ws('.', nullif(details.account, ''), nullif(details.domain, '')), '')",
    ),
}

SOURCE_COLUMNS = ["datasource_type", "server_name", "source_name"]

_PROPERTIES_SCHEMA = "map<string, string>"

# The list is truncated at the first element that is not an object, or whose type requires
# connection details that are explicitly null.
_IS_MALFORMED = f"""
    source IS NULL OR coalesce(
        source.datasourceType IN {tuple(ENDPOINTS)}
        AND map_contains_key(source, 'connectionDetails') AND source.connectionDetails IS NULL,
        false)"""


def _property_sql(name: str, default: str) -> str:
    """Build SQL to read a source property. The default applies to missing keys, not to nulls."""
    return f"if(NOT map_contains_key(source, '{name}'), '{default}', source.{name})"


def _endpoint_sql(index: int) -> str:
    cases = [f"WHEN '{kind}' THEN {exprs[index]}" for kind, exprs in ENDPOINTS.items()]
    return f"CASE source.datasourceType {' '.join(cases)} END"


def normalize_datasources(datasets: DataFrame) -> DataFrame:
    """Explode each dataset's `datasource_json` into one row per data source.

    A dataset with missing or invalid JSON gets a single row with `has_datasource` set to false.
    For invalid JSON, that row has the type "ERROR".
    """
    text = F.col("datasource_json")
    json_array = F.when(text.rlike(r"\A\s*\["), text).otherwise(
        F.format_string("[%s]", text)
    )
    # Parse as variants to preserve JSON types; as text, objects and strings are indistinguishable.
    elements = F.when(is_json(text), decode_json(json_array, "array<variant>"))
    source_maps = F.transform(
        "elements", lambda x: decode_json(F.to_json(x), _PROPERTIES_SCHEMA)
    )
    malformed_flags = (
        f"array_append(transform(sources, source -> {_IS_MALFORMED}), true)"
    )
    valid_prefix = (
        f"slice(sources, 1, int(array_position({malformed_flags}, true)) - 1)"
    )
    return (
        with_column_computed_once(datasets, "elements", elements)
        .withColumn("sources", source_maps)
        .selectExpr(
            *CONTEXT,
            "datasource_json <> '' AND sources IS NULL AS is_invalid",
            "sources IS NULL AS has_no_list",
            f"posexplode_outer({valid_prefix}) AS (position, source)",
        )
        .filter("has_no_list OR position IS NOT NULL")
        .withColumn(
            "details", decode_json("source.connectionDetails", _PROPERTIES_SCHEMA)
        )
        .selectExpr(
            "dataset_id",
            "coalesce(position, 0) AS source_no",
            *CONTEXT[1:],
            "NOT has_no_list AS has_datasource",
            f"if(is_invalid, 'ERROR', {_property_sql('datasourceType', 'Unknown')}) AS datasource_type",
            f"{_endpoint_sql(0)} AS server_name",
            f"{_endpoint_sql(1)} AS source_name",
            f"{_property_sql('datasourceId', '')} AS datasource_id",
            f"{_property_sql('gatewayId', '')} AS gateway_id",
        )
    )


def count_by_type(sources: DataFrame) -> DataFrame:
    """Count data sources by type, most frequent first. Ties share a rank."""
    counts = (
        sources.filter("has_datasource AND datasource_type IS NOT NULL")
        .groupBy("datasource_type")
        .agg(
            F.count("*").alias("source_count"),
            F.count_distinct("dataset_id").alias("dataset_count"),
        )
    )
    # Derive ranks from a histogram of the counts, which has at most sqrt(2 * sources) entries.
    histogram = (
        counts.groupBy(F.expr("source_count AS sources"))
        .agg(F.count("*").alias("types"))
        .agg(F.collect_list(F.struct("sources", "types")))
    )
    higher_bin_sizes = "filter(histogram, bar -> bar.sources > source_count).types"
    num_higher_ranked = (
        f"aggregate({higher_bin_sizes}, 0L, (sum, types) -> sum + types)"
    )
    return (
        counts.withColumn("histogram", histogram.scalar())
        .selectExpr(*counts.columns, f"int(1 + {num_higher_ranked}) AS frequency_rank")
        .orderBy("frequency_rank", "datasource_type")
    )


def reach(sources: DataFrame, reports: DataFrame) -> DataFrame:
    """Count the datasets, workspaces and reports that depend on each data source.

    Each report has one dataset, so reports can be pre-aggregated by dataset and then summed.
    """
    return (
        sources.filter(
            "has_datasource AND (server_name IS NOT NULL OR source_name IS NOT NULL)"
        )
        .select(*SOURCE_COLUMNS, "dataset_id", "workspace_id")
        .distinct()
        .join(reports.groupBy("dataset_id").count(), "dataset_id", "left")
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.count("*").alias("dataset_count"),
            F.count_distinct("workspace_id").alias("workspace_count"),
            F.expr("coalesce(sum(count), 0) AS report_count"),
        )
    )
