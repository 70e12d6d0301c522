"""Parse report layouts to extract visuals, filters, and the tables and fields they reference.

Each layout is parsed once, within its own row, into a `containers` array: one entry per visual
container, plus one per page (`visual_no` -1) for page-level filters. Everything else is derived
from that array, so no shuffle is needed to reassemble a report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.field_mentions import extract_field_mentions
from stocktake.functions.names import build_qualified_name, is_real_table
from stocktake.functions.nested import (
    bind,
    decode_json,
    flat_map,
    is_non_empty_object,
    is_json,
)
from stocktake.operators.common import with_column_computed_once

# `config` and `filters` may be JSON values or JSON-encoded strings; the string type handles both.
_LAYOUT_SCHEMA = """
    sections array<struct<
        displayName: string, filters: string,
        visualContainers: array<struct<config: string, filters: string>>>>,
    _corrupt_record string"""
_CONFIG_SCHEMA = "name string, singleVisual string"
_VISUAL_SCHEMA = """
    visualType string, projections map<string, array<struct<queryRef: string>>>,
    prototypeQuery map<string, string>, objects string"""
_FROM_SCHEMA = "array<struct<Entity: string>>"
_RAW_FILTERS_SCHEMA = "array<struct<name: string, expression: string, filter: string>>"
_SOURCE_SCHEMA = "struct<SourceRef: struct<Entity: string>>"
_COLUMN_SCHEMA = (
    f"struct<Column: struct<Expression: {_SOURCE_SCHEMA}, Property: string>>"
)
_FILTERS_SCHEMA = f"""
    array<struct<
        expression: {_COLUMN_SCHEMA},
        filter: struct<
            From: {_FROM_SCHEMA},
            Where: array<struct<Condition: struct<In: struct<Expressions: array<{_COLUMN_SCHEMA}>>>>>>>>"""

_RAW_CONTAINERS = """
    flatten(transform(coalesce(layout.sections, array()), (page, section_no) -> transform(
        array_prepend(coalesce(page.visualContainers, array()),
                      named_struct('config', string(NULL), 'filters', page.filters)),
        (container, position) -> named_struct(
            'section_no', section_no,
            'section_name', coalesce(page.displayName, concat('Section_', section_no)),
            'visual_no', position - 1,
            'config', container.config,
            'filters', container.filters))))"""


def _is_malformed(container: Column) -> Column:
    config = container["config"]
    filters = container["filters"]
    return (config.isNotNull() & ~is_json(config)) | (
        filters.isNotNull() & ~is_json(filters)
    )


def _decode_container(container: Column) -> Column:
    def with_config(config: Column) -> Column:
        name = F.coalesce(
            config["name"], F.concat(F.lit("Visual_"), container["visual_no"])
        )
        visual_json = config["singleVisual"]
        visual = F.when(
            is_non_empty_object(visual_json), decode_json(visual_json, _VISUAL_SCHEMA)
        )
        return container.withField("visual_name", name).withField("visual", visual)

    return bind(decode_json(container["config"], _CONFIG_SCHEMA), with_config)


def decode_layouts(reports: DataFrame) -> DataFrame:
    """Replace `layout_json` with parsed `containers`, setting `layout_problem` on failure.

    A single malformed nested JSON string invalidates the whole layout, since a partial parse
    would make the objects in the malformed part appear unused.
    """
    text = F.col("layout_json")
    layout = F.when(
        is_non_empty_object(text) & is_json(text), decode_json(text, _LAYOUT_SCHEMA)
    )
    df = with_column_computed_once(reports, "layout", layout)
    df = with_column_computed_once(df, "raw", F.expr(_RAW_CONTAINERS))
    parse_error = (
        F.when(F.expr("coalesce(layout_json, '') = ''"), "The report has no layout")
        .when(F.isnull("layout"), "The layout is not a JSON object with members")
        .when(
            F.isnotnull("layout._corrupt_record"),
            "A page or container is of the wrong type",
        )
        .when(
            F.exists("raw", _is_malformed), "A config or filter list is not valid JSON"
        )
    )
    df = with_column_computed_once(df, "layout_problem", parse_error)
    containers = F.when(
        F.isnull("layout_problem"), F.transform("raw", _decode_container)
    )
    return with_column_computed_once(df, "containers", containers).drop(
        "layout_json", "layout", "raw"
    )


def filter_heads(filters: Column | str) -> Column:
    """Parse a filter list into structs of `name` and the raw JSON of `expression` and `filter`."""
    return decode_json(filters, _RAW_FILTERS_SCHEMA)


def _projection_refs(visual: Column) -> Column:
    refs = flat_map(F.map_values(visual["projections"]), lambda role: role["queryRef"])
    return F.filter(refs, lambda ref: ref != "")


def tables_in_from() -> Column:
    """Return the real tables in the `From` clauses of a report's visuals, including duplicates."""
    clauses = F.expr(
        "transform(containers, container -> container.visual.prototypeQuery['From'])"
    )
    tables = flat_map(
        clauses, lambda clause: decode_json(clause, _FROM_SCHEMA)["Entity"]
    )
    return F.filter(tables, lambda table: is_real_table(table))


def tables_in_projections() -> Column:
    """Return the real tables named before each projection's first dot, including duplicates."""
    refs = flat_map("containers.visual", _projection_refs)
    tables = F.transform(refs, lambda ref: F.left(ref, F.instr(ref, ".") - 1))
    return F.filter(tables, lambda table: is_real_table(table))


def object_ref_struct(object_type: Column, table: Column, field: Column) -> Column:
    """Build a struct describing a column or measure referenced by a report."""
    return F.struct(
        object_type.alias("object_type"),
        build_qualified_name(table, field).alias("full_reference"),
        table.alias("table_name"),
        field.alias("object_name"),
    )


def table_ref_struct(table: Column) -> Column:
    """Build a table reference with the same schema as `object_ref_struct`."""
    return F.struct(
        F.lit("Table").alias("object_type"),
        table.alias("full_reference"),
        F.lit(None).cast("string").alias("table_name"),
        table.alias("object_name"),
    )


def _resolve_field_ref(mention: Column) -> Column:
    """Resolve the table and field, preferring a dotted name since the entity is then an alias."""
    kind = mention["object_type"]
    name = mention["name"]
    dot = F.instr(name, ".")
    return F.when(
        dot > 0, object_ref_struct(kind, F.left(name, dot - 1), F.substr(name, dot + 1))
    ).when(
        mention["property"] != "",
        object_ref_struct(kind, mention["entity"], mention["property"]),
    )


def fields_in_visuals() -> Column:
    """Return the fields in a report's visual queries and formatting rules, including duplicates."""
    documents = F.expr("""
        flatten(transform(containers.visual, visual -> array(
            visual.prototypeQuery['Select'], visual.objects)))""")
    fields = F.transform(extract_field_mentions(documents), _resolve_field_ref)
    return F.filter(fields, lambda field: is_real_table(field["table_name"]))


def _objects_in_filter(one: Column) -> Column:
    in_exprs = flat_map(
        one["filter"]["Where"], lambda where: where["Condition"]["In"]["Expressions"]
    )

    def build_refs(column: Column) -> Column:
        table = column["Expression"]["SourceRef"]["Entity"]
        field = column["Property"]
        column_ref = F.when(
            field != "", object_ref_struct(F.lit("Column"), table, field)
        )
        return F.when(table != "", F.array(table_ref_struct(table), column_ref))

    return F.concat(
        flat_map(F.concat(F.array(one["expression"]), in_exprs)["Column"], build_refs),
        flat_map(
            one["filter"]["From"]["Entity"],
            lambda table: F.array(table_ref_struct(table)),
        ),
    )


def objects_in_filters() -> Column:
    """Return the tables and columns in a report's page and visual filters, including duplicates."""
    filters = flat_map(
        "containers.filters", lambda text: decode_json(text, _FILTERS_SCHEMA)
    )
    return F.filter(
        flat_map(filters, _objects_in_filter), lambda one: one["full_reference"] != ""
    )


def extract_visuals(reports: DataFrame) -> DataFrame:
    """Return one row per visual in each valid layout."""
    return (
        decode_layouts(reports)
        .selectExpr("report_id", "inline(containers)")
        .filter("visual IS NOT NULL")
        .withColumn("projection_refs", _projection_refs(F.col("visual")))
        .selectExpr(
            "report_id",
            "section_no",
            "visual_no",
            "section_name",
            "visual_name",
            "coalesce(visual.visualType, 'unknown') AS visual_type",
            "projection_refs",
            "(size(visual.prototypeQuery) > 0) IS TRUE AS has_prototype_query",
        )
    )


def extract_filters(reports: DataFrame) -> DataFrame:
    """Return one row per page-level or visual-level filter in each valid layout."""
    return (
        decode_layouts(reports)
        .selectExpr("report_id", "inline(containers)")
        .select("*", F.posexplode(filter_heads("filters")).alias("filter_no", "head"))
        .select(
            "report_id",
            "section_no",
            "visual_no",
            "filter_no",
            F.expr("if(visual_no < 0, 'section', 'visual') AS filter_type"),
            F.expr(
                "section_name || if(visual_no < 0, '', '->' || visual_name) AS filter_context"
            ),
            F.expr("coalesce(head.name, concat('Filter_', filter_no)) AS filter_name"),
            is_non_empty_object("head.expression").alias("has_expression"),
            is_non_empty_object("head.filter").alias("has_filter_def"),
        )
    )


def extract_query_tables(reports: DataFrame) -> DataFrame:
    """Return the tables in each report's visuals, flagged by use in `From` and in projections."""
    return (
        decode_layouts(reports)
        .select(
            "report_id",
            tables_in_from().alias("queried"),
            tables_in_projections().alias("shown"),
        )
        .selectExpr(
            "report_id",
            """stack(3, array_intersect(queried, shown), true, true,
                        array_except(queried, shown), true, false,
                        array_except(shown, queried), false, true)
               AS (tables, in_from, in_projection)""",
        )
        .selectExpr(
            "report_id", "explode(tables) AS table_name", "in_from", "in_projection"
        )
    )


def count_field_refs(reports: DataFrame) -> DataFrame:
    """Count the references to each column and measure in each report's visuals."""
    return (
        decode_layouts(reports)
        .select("report_id", F.inline(fields_in_visuals()))
        .groupBy(
            "report_id",
            "object_type",
            "table_name",
            F.expr("object_name AS field_name"),
        )
        .agg(F.count("*").alias("mention_count"))
    )


def extract_filter_refs(reports: DataFrame) -> DataFrame:
    """Return the distinct tables and columns referenced by each report's filters."""
    return (
        decode_layouts(reports)
        .select("report_id", F.inline(objects_in_filters()))
        .select("report_id", "object_type", "full_reference")
        .distinct()
    )
