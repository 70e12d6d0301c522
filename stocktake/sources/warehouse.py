"""Execute table scripts in a warehouse through any DB-API connection."""

from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from stocktake.sources.scratch import checkpoint

# Warehouse table that records the digest of every executed statement.
JOURNAL_TABLE = "deployed_statements"


def _try_transaction(connection: Any, *statements: str) -> str | None:
    """Run the statements as one transaction; return the error message if that fails."""
    try:
        for statement in statements:
            connection.cursor().execute(statement)
        connection.commit()
    except Exception as error:
        connection.rollback()
        return str(error) or type(error).__name__
    return None


def _in_journal(connection: Any, digest: str) -> bool:
    cursor = connection.cursor()
    cursor.execute(f"SELECT 1 FROM {JOURNAL_TABLE} WHERE digest = '{digest}'")
    return bool(cursor.fetchall())


def _run_in_order(
    connect: Callable[[], Any], halt: bool, batches: Iterator
) -> Iterator:
    with closing(connect()) as connection:
        _try_transaction(connection, f"CREATE TABLE {JOURNAL_TABLE} (digest CHAR(64))")
        failed_dataset_id = None
        for batch in batches:
            outcomes, errors = [], []
            for statement in batch.to_pylist():
                digest, outcome, error = statement["digest"], "executed", None
                should_skip = failed_dataset_id and (
                    halt or failed_dataset_id == statement["dataset_id"]
                )
                if not _in_journal(connection, digest):
                    journal_sql = f"INSERT INTO {JOURNAL_TABLE} VALUES ('{digest}')"
                    if should_skip:
                        outcome = "skipped"
                    elif error := _try_transaction(
                        connection, journal_sql, statement["statement_text"]
                    ):
                        outcome, failed_dataset_id = "rejected", statement["dataset_id"]
                outcomes.append(outcome)
                errors.append(error)
            yield (
                batch.drop_columns(["digest"])
                .append_column("outcome", pa.array(outcomes, pa.string()))
                .append_column("error_message", pa.array(errors, pa.string()))
            )


def deploy(
    statements_df: DataFrame,
    connect: Callable[[], Any],
    connections: int = 8,
    halt: bool = True,
) -> DataFrame:
    """Execute each script in order up to its first error; add `outcome` and `error_message`.

    With `halt`, the first error stops the deployment. This requires a deterministic order, so the
    statements run on a single connection, sorted by dataset ID. Otherwise, scripts run in parallel
    on `connections` connections. Each statement commits in the same transaction as its journal
    entry, so task retries and reruns are idempotent.
    """
    result_fields = [
        StructField(name, StringType()) for name in ("outcome", "error_message")
    ]
    digest_expr = (
        "sha2(to_json(struct(dataset_id, statement_no, statement_text)), 256) AS digest"
    )
    return checkpoint(
        statements_df.selectExpr("*", digest_expr)
        .repartition(1 if halt else connections, "dataset_id")
        .sortWithinPartitions("dataset_id", "statement_no")
        .mapInArrow(
            partial(_run_in_order, connect, halt),
            StructType([*statements_df.schema, *result_fields]),
        )
    )
