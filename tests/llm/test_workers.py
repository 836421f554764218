"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from ridetally.llm.workers import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    limit_arrow_batch_size,
    map_batches,
)
from tests.builders import setting


def rows_per_batch(spark, num_rows: int, row_bytes: int) -> list[int]:
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = spark.range(num_rows, numPartitions=1).select(
        F.repeat(F.lit("x"), row_bytes).alias("text")
    )
    return [
        batch.rows
        for batch in map_batches(texts_df, count_rows, "rows bigint").collect()
    ]


def test_batches_respect_byte_limit(spark):
    counts = rows_per_batch(spark, 1000, 20_000)
    assert sum(counts) == 1000
    assert BATCH_BYTES / 2 < max(counts) * 20_000 <= BATCH_BYTES


def test_oversized_row_gets_its_own_batch(spark):
    assert rows_per_batch(spark, 2, BATCH_BYTES + 1) == [1, 1]


def test_preserves_existing_session_batch_limit(spark):
    with setting(spark, ARROW_BATCH_BYTES_KEY, "1000"):
        original_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
        limit_arrow_batch_size(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == original_limit
