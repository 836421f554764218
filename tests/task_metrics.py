"""Collect per-task input, shuffle, output and memory metrics from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    rows_read: int
    rows_fetched: int
    rows_written: int
    # Peak execution memory used by the task's sorts and aggregations.
    peak_bytes: int


@contextmanager
def finished_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the metrics of the tasks run in the block."""
    tasks = []
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            yield tasks
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open(encoding="utf-8") as lines:
            tasks += [
                _parse_task_metrics(event["Task Metrics"])
                for event in map(json.loads, lines)
                if "Task Metrics" in event
            ]


def _parse_task_metrics(metrics: dict) -> Task:
    return Task(
        metrics["Input Metrics"]["Records Read"],
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Peak Execution Memory"],
    )
