"""Download each city's published sheet, retrying on rate limits and timeouts."""

import json
import urllib.error
import urllib.request
from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce
from time import sleep

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.sources.remote import Client, execute_requests
from stocktake.sources.scratch import checkpoint

# Executes requests (city, attempt, ...) and adds download_id, fetched_at, http_status, csv_text.
Transport = Callable[[DataFrame], DataFrame]

MAX_ATTEMPTS = 3
RETRY_SECONDS = 60.0
TIMEOUT_SECONDS = 30.0

_RETRY_CONDITION = "http_status IS NULL OR http_status = 429"


def http_get(url: str) -> str:
    """Fetch a URL and return its status and body as JSON; raise if there is no response."""
    if not url.startswith(("http://", "https://")):
        raise ValueError(f"Not a web address: {url}")
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            status, body = response.status, response.read().decode(
                "utf-8-sig", "replace"
            )
    except urllib.error.HTTPError as error:
        status, body = error.code, None
    return json.dumps({"http_status": status, "csv_text": body})


def make_http_transport(connections: int = 8, client: Client = http_get) -> Transport:
    """Create a transport that fetches each request's `url`."""

    def transport(requests: DataFrame) -> DataFrame:
        started_at = f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}'"
        return execute_requests(
            requests, ["url"], lambda: client, connections
        ).selectExpr(
            *requests.columns,
            f"xxhash64(city, url, attempt, {started_at}) AS download_id",
            f"{started_at} AS fetched_at",
            "inline_outer(array(from_json(response, 'http_status int, csv_text string')))",
        )

    return transport


def make_replay_transport(
    downloads: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> Transport:
    """Create a transport that replays a city's n-th recorded download for its n-th attempt.

    This simulates a retry policy without network access. Attempts beyond the recorded downloads
    get no response.
    """
    city_window = Window.partitionBy("city").orderBy("fetched_at", "download_id")
    recorded_df = checkpoint(
        downloads.dropDuplicates(["download_id"])
        .withColumn("attempt", F.row_number().over(city_window))
        .filter(f"attempt <= {max_attempts}")
    )
    return lambda requests: checkpoint(
        requests.join(recorded_df, ["city", "attempt"], "left")
    )


def fetch_sheets(
    locations: DataFrame,
    transport: Transport,
    max_attempts: int = MAX_ATTEMPTS,
    retry_seconds: float = RETRY_SECONDS,
) -> DataFrame:
    """Fetch the sheets and return one row per attempt, with its `attempt` number and `outcome`.

    All cities are requested in one batch, and each round of retries shares a single delay on the
    driver. The job therefore sleeps at most `max_attempts - 1` times regardless of the number of
    cities, and no executor task blocks waiting to retry.
    """
    attempt_dfs, pending = [], locations
    for attempt in range(1, max_attempts + 1):
        attempt_dfs.append(transport(pending.withColumn("attempt", F.lit(attempt))))
        pending = attempt_dfs[-1].filter(_RETRY_CONDITION).select(*locations.columns)
        if attempt == max_attempts or pending.isEmpty():
            break
        sleep(retry_seconds)
    return reduce(DataFrame.unionByName, attempt_dfs).selectExpr(
        "download_id",
        "city",
        "fetched_at",
        "http_status",
        "csv_text",
        "attempt",
        f"""CASE WHEN http_status = 200 THEN 'fetched'
                 WHEN NOT ({_RETRY_CONDITION}) THEN 'refused'
                 WHEN attempt < {max_attempts} THEN 'retried'
                 ELSE 'gave_up' END AS outcome""",
    )
