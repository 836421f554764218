"""Input sources that streaming jobs read from a landing directory."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridetally.sources.tables import SCHEMAS
from ridetally.sources.text_files import with_source_file


@dataclass(frozen=True)
class Input:
    """A streaming file source for a standard `table`, read as Parquet rows or raw text lines."""

    table: str
    arrival_column: str
    as_text: bool = False
    columns: tuple[str, ...] = ()

    def only(self, *columns: str) -> "Input":
        """Return a copy of this input projected to the given columns."""
        return replace(self, columns=columns)

    def schema(self) -> StructType:
        full_schema = StructType.fromDDL(SCHEMAS[self.table])
        return StructType(
            [full_schema[name] for name in self.columns or full_schema.names]
        )

    def stream(
        self, spark: SparkSession, input_dir: str, max_batch_bytes: int = 2**38
    ) -> DataFrame:
        """Stream files recursively from `input_dir`. A large backlog is split across micro-batches."""
        # By default, Spark ignores files more than a week older than the newest file.
        reader = spark.readStream.options(
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxBytesPerTrigger=max_batch_bytes,
        )
        if self.as_text:
            return with_source_file(reader.text(input_dir))
        return reader.schema(self.schema()).parquet(input_dir)


TEXT_FILES = Input("ride_lines", "received_at", as_text=True)
LINES = Input("ride_lines", "received_at")
MESSAGES = Input("ride_readings", "received_at")
COUNTS = MESSAGES.only("reading_id", "station_id", "ts", "cnt")
CORRECTIONS = Input("count_corrections", "issued_at")


def deduplicate_message_stream(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by `reading_id`, with no time limit. Only the id is stored as state.

    Streaming `dropDuplicates` shuffles every duplicate to the single task that holds the key's state.
    Deduplicating locally within each Arrow batch first reduces that shuffle when duplicates are frequent.
    """
    return messages.mapInArrow(
        _deduplicate_within_batches, messages.schema
    ).dropDuplicates(["reading_id"])


def _deduplicate_within_batches(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        _, first_indices = np.unique(chunk["reading_id"].to_numpy(), return_index=True)
        yield chunk.take(first_indices)
