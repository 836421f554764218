"""Message arrival latency, which determines how long a day must stay open for late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import month_start
from ridetally.operators.messages import is_late, load_messages

LATENCY_THRESHOLDS = {
    "within_1_hour": timedelta(hours=1),
    "within_6_hours": timedelta(hours=6),
    "within_1_day": timedelta(days=1),
    "within_7_days": timedelta(days=7),
}


def measure_latency(messages: DataFrame) -> DataFrame:
    """Compute the share of messages within each of `LATENCY_THRESHOLDS`, per network and arrival month.

    Latency is measured from the end of the event hour, over deduplicated messages with a non-null `ts`. A message
    is `early` if it arrived before that hour ended, indicating clock skew, and `late` if its day had already closed.
    """
    latency = F.col("received_at") - F.col("ts") - F.lit(timedelta(hours=1))
    return (
        messages.filter(F.col("ts").isNotNull())
        .select("reading_id", "network_id", "ts", "received_at")
        .distinct()
        .groupBy("network_id", month_start(F.col("received_at")).alias("month_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(latency < F.lit(timedelta(0))).alias("early_messages"),
            F.count_if(is_late()).alias("late_messages"),
            *(
                (F.count_if(latency <= F.lit(threshold)) / F.count("*")).alias(name)
                for name, threshold in LATENCY_THRESHOLDS.items()
            ),
        )
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly arrival latency and late-message counts for each network."""
    return measure_latency(load_messages(spark, data_dir))
