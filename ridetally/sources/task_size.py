"""Limit the input size of tasks whose memory use grows with nearly every row they read."""

from pyspark.sql import SparkSession

# Maximum input per task, from files or from a shuffle, as a size string like `64m`.
TASK_BYTES = "spark.ridetally.taskBytes"

# About a million messages, which expand to roughly 20 times this size during aggregation.
_DEFAULT_TASK_BYTES = "16m"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def limit_task_size(spark: SparkSession) -> None:
    """Cap the session's partition sizes at `TASK_BYTES`, so that more input means more tasks, not larger ones.

    Smaller values are left unchanged. The settings are not restored, because Spark reads them at execution time.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limit = spark.conf.get(TASK_BYTES, _DEFAULT_TASK_BYTES)
    for key in _PARTITION_SIZE_KEYS:
        if parse_bytes(spark.conf.get(key)) > parse_bytes(limit):
            spark.conf.set(key, limit)
