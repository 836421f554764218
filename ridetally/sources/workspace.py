"""Working space in the shared folder that `spark.checkpoint.dir` names."""

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ridetally.sources import folders

# Environment variable that sets the working folder of a local session with no checkpoint folder.
LOCAL_FOLDER_VARIABLE = "RIDETALLY_LOCAL_WORK_DIR"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Enough for ten years of monthly partitions in both a table and its quarantine.
_MAX_OPEN_FILES = 256
_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_folder(spark: SparkSession) -> str | None:
    """Return the session's checkpoint folder, falling back to `LOCAL_FOLDER_VARIABLE` in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return folder or (
        os.environ.get(LOCAL_FOLDER_VARIABLE) if is_local_mode(spark) else None
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the current run's working folder if set, otherwise the library's checkpoint subfolder."""
    if folder := _run_folder.get():
        return folder
    if root := checkpoint_folder(spark):
        return f"{root.rstrip('/')}/ridetally"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for files that must outlive the call because a returned DataFrame reads them."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a unique temporary path that is deleted on exit."""
    return folders.temporary(spark, shared_folder(spark), prefix)


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """Run the block's jobs in a dedicated working folder, and delete it on exit.

    Their result DataFrames read from that folder, so save them inside the block.
    """
    with scratch_folder(spark, "run") as folder:
        token = _run_folder.set(folder)
        try:
            yield
        finally:
            _run_folder.reset(token)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each write in the block as soon as that write finishes."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let partitioned writes in the block skip sorting by keeping one file open per output partition.

    By default, a task buffers all its rows to sort them by partition. A task that reaches
    `_MAX_OPEN_FILES` partitions falls back to sorting its remaining rows.
    """
    return _override_conf(spark, _MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint a DataFrame to Parquet, so that it is computed once and survives executor loss."""
    return write_table(df, new_folder(df.sparkSession, prefix))
