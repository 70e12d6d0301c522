"""Persistent tables that retain history across sheet downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.sheets import history
from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.downloads import (
    RECENCY_ORDER,
    assess,
    readable,
    fetch_download_texts,
)
from stocktake.plans.running import log_findings
from stocktake.sources.merged_table import MergedTable
from stocktake.sources.scratch import materialize
from stocktake.sources.sinks import OutputFolder

OBSERVATION_SCHEMA = """
    city string, site string, product string, tank_number int, sheet_date date, reading double,
    download_id bigint, fetched_at timestamp_ntz"""

UNREADABLE_DOWNLOADS_TABLE = "unreadable_downloads"

# Bucketing by site avoids skew from large cities, while a small download touches few buckets.
SITE_KEY = ("city", "site")
NUM_BUCKETS = 8


def quarantine_unreadable_downloads(
    downloads: DataFrame, output: OutputFolder
) -> DataFrame:
    """Append new unreadable downloads to `unreadable_downloads`; return the rest, deduplicated."""
    assessed = assess(downloads)
    unreadable = assessed.filter("problem IS NOT NULL").select(
        "city", "download_id", "problem"
    )
    quarantined_ids = output.read(UNREADABLE_DOWNLOADS_TABLE, "download_id bigint")
    new_unreadable = unreadable.join(quarantined_ids, "download_id", "left_anti")
    new_unreadable.write.mode("append").parquet(output.path(UNREADABLE_DOWNLOADS_TABLE))
    log_findings(unreadable, "downloads are unreadable")
    return fetch_download_texts(readable(assessed), downloads)


def get_readings_table(output: OutputFolder, buckets: int = NUM_BUCKETS) -> MergedTable:
    """Return the table that stores the last known reading per tank and day."""
    keys = ["city", *history.TANK_KEY, "sheet_date"]
    path = output.path("readings")
    partitioning = {"buckets": buckets, "bucket_by": SITE_KEY, "month_of": "sheet_date"}
    return MergedTable(
        output.spark, path, OBSERVATION_SCHEMA, keys, RECENCY_ORDER, **partitioning
    )


def upsert_readings(
    downloads: DataFrame,
    output: OutputFolder,
    period: Period,
    batches: int = 3,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Upsert downloaded readings into the readings table and return the updated table.

    Corrections overwrite stored values; cleared cells and dropped columns leave them unchanged.
    Downloads are split into `batches` equal time intervals, each committed separately, oldest
    first. The job is idempotent, even after an interrupted run. Each month is stored and
    compacted in `buckets` buckets.
    """
    table = get_readings_table(output, buckets)
    readable_downloads = quarantine_unreadable_downloads(downloads, output)
    observations = materialize(
        history.extract_observations(readable_downloads, period), "observed"
    )
    epoch_seconds = F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', fetched_at)"
    )
    min_seconds, max_seconds = observations.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is not None:
        batch_expr = F.width_bucket(
            epoch_seconds, F.lit(min_seconds), F.lit(max_seconds + 1), F.lit(batches)
        )
        for batch_no in range(1, batches + 1):
            table.merge(observations.filter(batch_expr == batch_no))
    return table.read().drop("fetched_at")


def save_size_history(downloads: DataFrame, output: OutputFolder) -> DataFrame:
    """Save `tank_size_history`, which records the validity period of each tank capacity."""
    versions = history.build_capacity_history(
        quarantine_unreadable_downloads(downloads, output)
    )
    return output.save("tank_size_history", versions)
