"""Helpers for running job steps and logging their results."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MAX_WARNING_EXAMPLES = 10


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_timestamp() -> Column:
    """Return the current time as a literal, so it is stable across a run's outputs and retries."""
    return F.lit(datetime.now(UTC))


def log_findings(findings: DataFrame, description: str) -> None:
    """Warn with the count and examples of any findings. The caller saves the full set."""
    sample_rows = findings.orderBy(*findings.columns).take(MAX_WARNING_EXAMPLES)
    if sample_rows:
        total = (
            len(sample_rows)
            if len(sample_rows) < MAX_WARNING_EXAMPLES
            else findings.count()
        )
        examples = "; ".join(" / ".join(map(str, row)) for row in sample_rows)
        log.warning(
            "%d %s: %s%s",
            total,
            description,
            examples,
            "; ..." if total > len(sample_rows) else "",
        )


def log_totals(df: DataFrame, title: str, **aggregates: str) -> dict[str, int]:
    """Log and return the given SQL aggregates over all rows of `df`."""
    totals_df = df.selectExpr(
        *[f"coalesce({sql}, 0) AS {name}" for name, sql in aggregates.items()]
    )
    totals = totals_df.first().asDict()
    log.info(
        "%s: %s", title, ", ".join(f"{count} {name}" for name, count in totals.items())
    )
    return totals
