"""Find the sites of each sheet and the bounds of their sections.

Every rule has a bounded lookahead from the site name, so sheets are partitioned into overlapping
bands of rows, each including a copy of the first rows of the next. One window pass per band then
resolves all its sites, and no task has to hold a whole sheet.

`key` lists the columns that identify a sheet.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.text import WHITE_SPACE, strip
from stocktake.operators.common import salted_join
from stocktake.operators.sheets.sections import (
    ALL_SECTIONS,
    LABEL_COLUMNS,
    SITE_MARKER,
    Section,
    contains_any_sql,
)

CITY_KEY = ("city",)
BAND_ROWS = 4096


def clean_site_name(text: Column | str) -> Column:
    """Strip the leading store number and trailing separators: "12b Oak Mart | " -> "Oak Mart"."""
    without_store_number = F.regexp_replace(
        strip(text), r"(?U)\A[\d\s]+[A-Za-z]?\s+", ""
    )
    return F.regexp_replace(
        F.rtrim(without_store_number, F.lit(WHITE_SPACE + "|-")), r"(?U)\s+", " "
    )


def _filter_label_cells(cells: DataFrame) -> DataFrame:
    """Keep the non-null cells of the label columns."""
    return cells.filter(
        f"col_idx IN {tuple(LABEL_COLUMNS.values())} AND cell_text IS NOT NULL"
    )


def _pivot_labels(labels: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pivot the label cells of each sheet row into columns."""
    return labels.groupBy(*key, "row_idx").agg(
        *[
            F.expr(f"max(if(col_idx = {col_idx}, cell_text, NULL)) AS {name}")
            for name, col_idx in LABEL_COLUMNS.items()
        ]
    )


def extract_label_rows(cells: DataFrame, key: Sequence[str] = CITY_KEY) -> DataFrame:
    """Return one row per sheet row that has a label, with a column for each of `LABEL_COLUMNS`."""
    return _pivot_labels(_filter_label_cells(cells), key)


def _replicate_to_bands(
    rows: DataFrame, key: Sequence[str], lookahead: int
) -> DataFrame:
    """Repartition by band, replicating each row to bands ending at most `lookahead` rows above it."""
    bands_sql = f"explode(sequence((row_idx - {lookahead}) div {BAND_ROWS}, row_idx div {BAND_ROWS}))"
    return rows.withColumn("band", F.expr(bands_sql)).repartition(*key, "band")


def _drop_band_overlap(rows: DataFrame) -> DataFrame:
    return rows.filter(f"band = row_idx div {BAND_ROWS}")


def _next_match_sql(
    value: str, condition: str, key: Sequence[str], own_row: bool
) -> str:
    """Build SQL that returns `value` from the next row matching `condition`.

    The current row can match if `own_row` is true. The band is sorted in descending row order,
    which makes this a running aggregate with linear cost.
    """
    return f"""
        last(if({condition}, {value}, NULL), true) OVER (
            PARTITION BY {", ".join(key)}, band ORDER BY row_idx DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND {"CURRENT ROW" if own_row else "1 PRECEDING"})"""


def _next_closing_row_sql(section: Section, key: Sequence[str]) -> str:
    """Build SQL for the section's closing row index, treating the current row as its anchor."""
    return _next_match_sql(
        "row_idx", section.closing, key, own_row=section.closes_at_anchor
    )


def _next_section_sql(section: Section, key: Sequence[str]) -> str:
    """Build SQL for the bounds of the section that starts at the next anchor."""
    has_closing_row = f"({section.name} <= row_idx + {section.closing_within}) IS TRUE"
    bounds_sql = f"""
        named_struct(
            'anchor_row', row_idx,
            'end_row', if({has_closing_row}, {section.name}, row_idx + {section.default_length}),
            'default_end', NOT ({has_closing_row}))"""
    return _next_match_sql(
        bounds_sql, section.anchor, key, own_row=section.follows is None
    )


def _section_within_range_sql(section: Section) -> str:
    """Build SQL that returns the next section's bounds, or null if its anchor is out of range."""
    max_anchor_row_sql = f"row_idx + {section.anchor_within}"
    return (
        f"if({section.name}.anchor_row <= {max_anchor_row_sql}, {section.name}, NULL)"
    )


def _site_section_sql(section: Section, key: Sequence[str]) -> str:
    """Build SQL for the section's bounds, treating the current row as the site name row."""
    predecessor = section.follows
    if predecessor is None:
        return _section_within_range_sql(section)
    start_row_sql = _next_match_sql("row_idx", predecessor.anchor, key, own_row=True)
    bounds_sql = _next_match_sql(
        f"array({_section_within_range_sql(section)})",
        predecessor.anchor,
        key,
        own_row=True,
    )
    return f"if({start_row_sql} <= row_idx + {predecessor.anchor_within}, get({bounds_sql}, 0), NULL)"


def find_sites(
    cells: DataFrame, sections: Sequence[Section] = (), key: Sequence[str] = CITY_KEY
) -> DataFrame:
    """Return one row per sheet and site name, with the `site_row` of its first occurrence.

    Each of `sections` adds a column named after it: a struct of `anchor_row`, `end_row` (exclusive)
    and `default_end`, or null if the site has no such section.
    """
    lookahead = max((section.reach for section in sections), default=1)
    rows = _pivot_labels(
        _replicate_to_bands(_filter_label_cells(cells), key, lookahead), [*key, "band"]
    )
    marker_row_sql = _next_match_sql("row_idx", SITE_MARKER, key, own_row=False)
    rows = rows.selectExpr("*", f"{marker_row_sql} AS marker_row")

    # Each pass builds on the section columns from the previous pass and replaces them.
    base_columns = rows.columns
    for build_sql in (_next_closing_row_sql, _next_section_sql, _site_section_sql):
        rows = rows.selectExpr(
            *base_columns,
            *[f"{build_sql(section, key)} AS {section.name}" for section in sections],
        )

    block = F.struct(
        F.expr("row_idx AS site_row"), *[section.name for section in sections]
    )
    return (
        _drop_band_overlap(rows)
        .filter(
            F.expr("marker_row = row_idx + 1 AND marker_row >= 1")
            & (strip("setting") != "")
        )
        .groupBy(*key, clean_site_name("setting").alias("site"))
        .agg(F.min(block).alias("block"))
        .select(*key, "site", "block.*")
    )


def unpivot_sections(sites: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Unpivot the section columns from `find_sites` into rows, including missing sections."""
    section_names = [section.name for section in sections]
    id_columns = [name for name in sites.columns if name not in section_names]
    return sites.unpivot(id_columns, section_names, "section_name", "bounds").select(
        *id_columns, "section_name", "bounds.*"
    )


def section_bounds(cells: DataFrame, key: Sequence[str] = CITY_KEY) -> DataFrame:
    """Locate all sections of every site; `overruns` flags those that extend into the next site."""
    sites = find_sites(cells, ALL_SECTIONS, key).withColumnRenamed(
        "site_row", "row_idx"
    )
    banded = _replicate_to_bands(
        sites, key, max(section.reach for section in ALL_SECTIONS)
    )
    sites = _drop_band_overlap(
        banded.selectExpr(
            "*",
            f"{_next_match_sql('row_idx', 'true', key, own_row=False)} AS next_site",
        )
    )
    return unpivot_sections(sites, ALL_SECTIONS).selectExpr(
        *key,
        "site",
        "section_name",
        "anchor_row",
        "end_row",
        "default_end",
        "coalesce(next_site, end_row) < end_row AS overruns",
    )


def _either_column_contains_sql(*words: str, unless: str | None = None) -> str:
    return " OR ".join(
        contains_any_sql(column, *words)
        + (f" AND NOT {contains_any_sql(column, unless)}" if unless else "")
        for column in ("setting", "heading")
    )


# Validation is more lenient than extraction: a title may appear in either column, within 40 rows.
_REQUIRED_TITLES = (
    Section(
        "has_readings", _either_column_contains_sql("READINGS", unless="AM READING"), 39
    ),
    Section("has_tank_sizes", _either_column_contains_sql("TANK SIZE"), 39),
    Section(
        "has_inv_settings",
        _either_column_contains_sql("INV. SETTING", "INV SETTING"),
        39,
    ),
)


def validate_sites(cells: DataFrame) -> DataFrame:
    """Flag which of the three required section titles are present for each site."""
    flags = [title.name for title in _REQUIRED_TITLES]
    return (
        find_sites(cells, _REQUIRED_TITLES)
        .selectExpr(
            "city",
            "site",
            "site_row",
            *[f"{flag} IS NOT NULL AS {flag}" for flag in flags],
        )
        .selectExpr("*", " AND ".join(flags) + " AS is_complete")
    )


def compute_completeness_by_city(
    cells: DataFrame, validated_sites: DataFrame
) -> DataFrame:
    """Count total and complete sites per city, including cities with no sites."""
    counts = validated_sites.groupBy("city").agg(
        F.count("*").alias("city_sites"),
        F.count_if("is_complete").alias("city_complete_sites"),
    )
    return cells.select("city").distinct().join(counts, "city", "left").fillna(0)


def with_city_counts(validated_sites: DataFrame, completeness: DataFrame) -> DataFrame:
    """Join each city's completeness counts onto its site rows."""
    return salted_join(validated_sites, completeness, CITY_KEY, spread_by=["site_row"])
