"""Pass whole texts to NumPy in size-bounded batches and split them into words."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridetally.llm.arrays import run_sums, slice_by_weight
from ridetally.llm.workers import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    map_batches,
    release_memory,
)

# Maps a batch of texts to one array per output column.
BatchFunc = Callable[[pa.Array], Sequence[np.ndarray | pa.Array]]


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch. `codes` index into `distinct`; `lengths` holds each text's word count."""

    distinct: pa.StringArray
    codes: np.ndarray
    lengths: np.ndarray


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    lengths = word_lists.value_lengths().to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    if (empty_code := pc.index(distinct, "").as_py()) >= 0:
        is_word = codes != empty_code
        codes = (codes - (codes > empty_code))[is_word]
        lengths = run_sums(is_word, lengths)
        distinct = pa.concat_arrays([distinct[:empty_code], distinct[empty_code + 1 :]])
    return WordBatch(distinct, codes, lengths.astype(np.int64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    ).view(np.int64)


def with_batch_columns(
    df: DataFrame, source: Column, schema: str, make_batch_func: Callable[[], BatchFunc]
) -> DataFrame:
    """Add the columns in `schema`, computed from a non-null text or binary column.

    Each task calls `make_batch_func` once and applies the returned function to every batch. Only `source`
    is sent to Python. Existing columns with the same names as the new ones are replaced.
    """
    output_schema = StructType.fromDDL(schema)
    limit_arrow_batch_size(df.sparkSession)

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        batch_func = make_batch_func()
        for batch in batches:
            for chunk in _slice_by_bytes(batch):
                yield pa.StructArray.from_arrays(
                    batch_func(batch[chunk]), output_schema.names
                )

    # Mark the UDF non-deterministic so that a filter on its result does not evaluate it twice.
    result_col = f"outcome_{uuid4().hex}"
    result_df = df.withColumn(result_col, compute.asNondeterministic()(source))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def map_texts(
    texts: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to size-bounded batches of a DataFrame with a non-null `text` column.

    Each partition is sorted first, so a retried task sees identical batches.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_by_bytes(batch["text"]):
                yield func(batch[chunk])

    return map_batches(
        texts.sortWithinPartitions(*texts.columns), process_partition, schema
    )


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
