"""Limit Python worker memory use outside the JVM heap, regardless of which tasks ran on the executor earlier."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# A task's memory use is a small multiple of this, or of its longest text, since texts are never split.
BATCH_BYTES = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark flushes a batch only after it exceeds the limit, so leave headroom for the last row.
_ARROW_BATCH_BYTES = BATCH_BYTES - BATCH_BYTES // 16


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, unless the session already sets a limit.

    Each batch is copied several times in transit. Spark reads the setting at execution time, so it is not restored.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Return memory freed by this worker's earlier tasks to the OS. Arrow and NumPy do not share freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` over large rows, such as texts, in small batches, releasing unused worker memory first."""

    def process_batches(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)
