"""Call an external service once per row from the executors."""

import time
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from stocktake.sources.scratch import checkpoint

# Takes the selected columns of one row as arguments and returns the service's response as text.
Client = Callable[..., str]

_ROWS_PER_BATCH = 16


def _call_batches(
    connect: Callable[[], Client], arguments: list[str], pause: float, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    client = None
    for batch in batches:
        client = client or connect()
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
            chunk = batch.slice(offset, _ROWS_PER_BATCH)
            results = []
            for request in chunk.select(arguments).to_pylist():
                try:
                    results.append((client(*request.values()), None))
                except Exception as error:
                    results.append((None, str(error) or type(error).__name__))
                time.sleep(pause)
            responses, errors = (
                pa.array(column, pa.string()) for column in zip(*results)
            )
            yield chunk.append_column("response", responses).append_column(
                "error_text", errors
            )


def execute_requests(
    requests: DataFrame,
    arguments: list[str],
    connect: Callable[[], Client],
    connections: int = 8,
    pause: float = 0.0,
) -> DataFrame:
    """Execute each request and add its `response`, or `error_text` if the call raised.

    `connect` runs once in each of the `connections` tasks, and each task sleeps `pause` seconds
    after every call; together, `connections` and `pause` limit the request rate. Responses are
    checkpointed eagerly so that downstream steps never repeat a call. A retried task does repeat
    its calls, so they should be read-only.
    """
    result_fields = [
        StructField(name, StringType()) for name in ("response", "error_text")
    ]
    return checkpoint(
        requests.repartition(connections).mapInArrow(
            partial(_call_batches, connect, arguments, pause),
            StructType([*requests.schema.fields, *result_fields]),
        )
    )
