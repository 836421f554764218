"""Base class and helpers for streaming jobs: checkpointing and idempotent micro-batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ridetally.sources import folders
from ridetally.sources.versioned import VersionedTable
from ridetally.sources.workspace import is_local_mode, concurrent_output_writers
from ridetally.streaming.inputs import Input

Publisher = Callable[[DataFrame, int], None]

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MIN_CLUSTER_PARTITIONS = 200


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoints under `output_dir`.

    Restarting with the same directory resumes from the checkpoints, after either a clean stop or a crash.
    """

    # The input streams passed to `writers`, in argument order.
    inputs: ClassVar[tuple[Input, ...]]

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Process all available data and return, or keep running if `every` is an interval such as `"1 minute"`.

        The streams may come from any source. If one query fails, the others are stopped too.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = _state_settings(self.spark, keeps_running=bool(every))
        active_queries: list[StreamingQuery] = []
        try:
            # A file sink reads this session's config on every batch, not the copy taken when its query started.
            with concurrent_output_writers(self.spark):
                with _apply_default_conf(self.spark, settings):
                    for name, writer in self.writers(*streams).items():
                        checkpoint = f"{self.output_dir}/checkpoints/{name}"
                        active_queries.append(
                            writer.trigger(**trigger)
                            .option("checkpointLocation", checkpoint)
                            .start()
                        )
                while active_queries:
                    active_queries = [
                        query
                        for query in active_queries
                        if not query.awaitTermination(1)
                    ]
        finally:
            for query in active_queries:
                query.stop()

    def _read_appended(self, path: str, schema: StructType | str) -> DataFrame:
        """Read an append-only Parquet output, returning an empty DataFrame before the first batch."""
        existing_paths = [path] if folders.exists(self.spark, path) else []
        return self.spark.read.schema(schema).parquet(*existing_paths)


def publish_changes(
    changes: DataFrame, table: VersionedTable, publish: Publisher
) -> DataStreamWriter:
    """Return a writer that passes new or updated rows to `publish`, which must commit the batch id to `table`.

    Spark retries a batch if the query stopped before checkpointing its completion. An already published
    batch is still evaluated, because that persists the query's state, but it is not published again.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.batch_id is None or batch_id > table.batch_id:
            publish(batch_df, batch_id)
        elif batch_id == table.batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{table.path} is ahead of the stream's checkpoint; use a new output folder"
            )

    return changes.writeStream.outputMode("update").foreachBatch(write_batch)


def _state_settings(
    spark: SparkSession, keeps_running: bool
) -> dict[str, str | int | bool]:
    cores = spark.sparkContext.defaultParallelism
    return {
        # No watermark evicts state, so it grows without bound and must be stored on disk.
        f"{_STATE_STORE}.providerClass": _ROCKS_DB,
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": False,
        # A changelog makes commits cheap but must be replayed on restart. One-off runs save snapshots instead.
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": keeps_running,
        # The partition count is fixed on a query's first run and each partition opens a state store, so match
        # the core count. Enforce a minimum on clusters, where executors may not have started yet.
        "spark.sql.shuffle.partitions": (
            cores if is_local_mode(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
        ),
    }


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. Queries copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
