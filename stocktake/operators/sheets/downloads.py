"""Validate, select and order the downloads of each city's sheet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.operators.common import (
    greatest_per_key,
    salted_join,
    with_column_computed_once,
)
from stocktake.operators.key_filters import KeySet
from stocktake.sources.scratch import materialize
from stocktake.sources.sheet_csv import download_error
from stocktake.sources.tables import repartition_for_parsing

# Sorts oldest first. Download IDs are not chronological and only break ties.
RECENCY_ORDER = ("fetched_at", "download_id")


def assess(downloads: DataFrame) -> DataFrame:
    """Return one metadata row per download, with its `problem`, if any, and minimum `origin`.

    The CSV text is validated during the scan and then dropped, so selection runs on narrow rows.
    """
    validated = with_column_computed_once(downloads, "problem", download_error())
    grouped = validated.groupBy(
        "download_id", "city", "fetched_at", "http_status", "problem"
    )
    min_origin = F.min("origin" if "origin" in downloads.columns else F.lit(0))
    return materialize(grouped.agg(min_origin.alias("origin")), "assessed")


def readable(assessed: DataFrame) -> DataFrame:
    """Filter the assessed downloads to those with well-formed CSV text."""
    return assessed.filter("problem IS NULL")


def newest_per_city(assessed: DataFrame) -> DataFrame:
    """Return the latest readable download for each city."""
    return materialize(
        greatest_per_key(readable(assessed), ["city"], RECENCY_ORDER), "newest"
    )


def fetch_download_texts(selected: DataFrame, downloads: DataFrame) -> DataFrame:
    """Fetch one CSV text per selected download in a single filtered scan.

    Downloads read `with_origin` need no shuffle to deduplicate, because the filter matches only one
    copy. Otherwise, the selected downloads are shuffled to drop duplicates.
    """
    columns = ["download_id", "city", "fetched_at"]
    if "origin" not in downloads.columns:
        texts = KeySet(selected.select("download_id")).keep(
            downloads.select(*columns, "csv_text")
        )
        return texts.dropDuplicates(columns)
    texts = KeySet(selected.select("download_id", "origin")).keep(downloads)
    return repartition_for_parsing(
        texts.select(*columns, "csv_text"), "download_id", scan=downloads
    )


def city_status(assessed: DataFrame, sites: DataFrame, dates: DataFrame) -> DataFrame:
    """Report whether each city is ready for extraction, with its download, site and date counts."""
    download_stats = assessed.groupBy("city").agg(
        F.expr("count(*) AS attempts"),
        F.expr("count_if(http_status IS DISTINCT FROM 200) AS failed_attempts"),
        F.expr("count_if(http_status = 200 AND problem IS NOT NULL) AS malformed"),
        F.expr(
            f"""max_by(download_id, struct({", ".join(RECENCY_ORDER)})) FILTER (WHERE problem IS NULL)
                   AS chosen_download_id"""
        ),
    )
    return (
        download_stats.join(
            sites.groupBy("city").agg(F.count("*").alias("site_count")), "city", "left"
        )
        .join(
            dates.groupBy("city").agg(F.count("*").alias("date_columns")),
            "city",
            "left",
        )
        .fillna(0, ["site_count", "date_columns"])
        .selectExpr(
            "*",
            """CASE WHEN chosen_download_id IS NULL THEN 'unreadable'
                    WHEN site_count = 0 THEN 'no_sites'
                    ELSE 'ready' END AS outcome""",
        )
    )


def with_next_download(downloads: DataFrame) -> DataFrame:
    """Add the `next_download_id` and `next_fetched_at` of the city's next download, if any.

    Downloads are sorted within hourly buckets, and only the first of each bucket is sorted across
    hours. This avoids sorting all downloads of a frequently polled city in a single task.
    """
    bucketed = downloads.selectExpr(
        "city",
        "download_id",
        "fetched_at",
        f"struct({', '.join(RECENCY_ORDER)}) AS age",
        "unix_date(date(fetched_at)) * 24 + hour(fetched_at) AS hour",
    )
    next_across_hours = (
        bucketed.groupBy("city", "hour")
        .agg(F.min("age").alias("age"))
        .withColumn(
            "next_hour", F.lead("age").over(Window.partitionBy("city").orderBy("hour"))
        )
        .drop("age")
    )
    next_within_hour = bucketed.withColumn(
        "next_in_hour",
        F.lead("age").over(Window.partitionBy("city", "hour").orderBy(*RECENCY_ORDER)),
    )
    return salted_join(
        next_within_hour, next_across_hours, ["city", "hour"], spread_by=["download_id"]
    ).selectExpr(
        "city",
        "download_id",
        "fetched_at",
        "coalesce(next_in_hour, next_hour).download_id AS next_download_id",
        "coalesce(next_in_hour, next_hour).fetched_at AS next_fetched_at",
    )
