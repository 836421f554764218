"""Compact the live feed to the latest message per station and hour, partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.operators.messages import HOUR_KEY, load_messages, latest_values
from ridetally.sources.tables import SCHEMAS
from ridetally.sources.task_size import limit_task_size
from ridetally.sources.versioned import MonthlyTable, VersionedTable
from ridetally.sources.workspace import new_folder

_MESSAGE_SCHEMA = SCHEMAS["ride_readings"]
_HISTORY_SCHEMA = "first_received_at timestamp_ntz, versions bigint, deliveries bigint"


def compact(messages: DataFrame) -> DataFrame:
    """Keep the latest message per station and hour, regardless of `cnt`, and add version and delivery counts."""
    limit_task_size(messages.sparkSession)
    return (
        messages.filter(F.col("ts").isNotNull())
        .groupBy(*messages.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*HOUR_KEY)
        .agg(
            *latest_values(messages),
            F.min("received_at").alias("first_received_at"),
            F.count("*").alias("versions"),
            F.sum("copies").alias("deliveries"),
        )
    )


class CompactedFeed:
    """Tables for the latest messages (`newest`) and for messages with a null timestamp (`quarantine`)."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.newest = MonthlyTable(
            spark, f"{store_dir}/newest", f"{_MESSAGE_SCHEMA}, {_HISTORY_SCHEMA}", "ts"
        )
        self.quarantine = VersionedTable(
            spark, f"{store_dir}/quarantine", _MESSAGE_SCHEMA
        )

    def rebuild(self, messages: DataFrame) -> None:
        self.quarantine.replace(messages.filter(F.col("ts").isNull()).hint("rebalance"))
        self.newest.replace(compact(messages))

    def redo_month(self, messages: DataFrame, month: date) -> None:
        """Recompact the monthly partition containing the given date, leaving other partitions untouched."""
        start = F.lit(month.replace(day=1)).cast("timestamp_ntz")
        in_month = (F.col("ts") >= start) & (
            F.col("ts") < start + F.expr("INTERVAL 1 MONTH")
        )
        self.newest.replace_months(compact(messages.filter(in_month)), [month])


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the latest message per station and hour, partitioned so single months can be reprocessed."""
    feed = CompactedFeed(spark, new_folder(spark, "compact_readings"))
    feed.rebuild(load_messages(spark, data_dir))
    return feed.newest.read().select(
        *HOUR_KEY,
        "reading_id",
        "network_id",
        "cnt",
        "received_at",
        "first_received_at",
        "versions",
        "deliveries",
    )
