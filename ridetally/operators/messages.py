"""Load, deduplicate and label the live feed.

A *message* is a raw row delivered by the feed. A *reading* is the deduplicated record for a station
and hour: its latest message, provided that message has a valid count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import pad_two_digits, weekday_name
from ridetally.functions.classes import season_class, temp_class, wind_class
from ridetally.sources.tables import read_table
from ridetally.sources.task_size import limit_task_size

HOUR_KEY = ("station_id", "ts")
# A day is closed this many days after it starts; messages received from then on are late.
DAYS_UNTIL_CLOSED = 2


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_readings")


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_readings(load_messages(spark, data_dir))


def latest_values(messages: DataFrame) -> list[Column]:
    """Return aggregate expressions that select the latest message per station and hour.

    Unlike a window or a struct, one `max_by` per column combines duplicates before the shuffle,
    needs no sort and lets Spark prune unused columns.
    """
    value_columns = [
        name for name in messages.columns if name not in (*HOUR_KEY, "reading_id")
    ]
    return [
        F.max("reading_id").alias("reading_id"),
        *(F.max_by(name, "reading_id").alias(name) for name in value_columns),
    ]


def latest_count_per_slot(num_slots: int) -> Column:
    """Aggregate the latest `cnt` of each zero-based `slot` into a fixed-size array, with null for empty slots."""
    slot_reading_ids = (
        F.when(F.col("slot") == slot, F.col("reading_id")) for slot in range(num_slots)
    )
    return F.array(*(F.max_by("cnt", reading_id) for reading_id in slot_reading_ids))


def current_readings(messages: DataFrame) -> DataFrame:
    """Deduplicate to the latest message per station and hour, dropping hours whose latest count is null or negative.

    A task holds aggregation state for every hour it reads, so `limit_task_size` caps the session's task size.
    """
    limit_task_size(messages.sparkSession)
    return (
        messages.filter(F.col("ts").isNotNull())
        .groupBy(*HOUR_KEY)
        .agg(*latest_values(messages))
        .filter(F.col("cnt") >= 0)
    )


def filter_complete_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with non-null `ts` and `cnt`, including duplicates and negative counts."""
    return messages.filter(F.col("ts").isNotNull() & F.col("cnt").isNotNull())


def ride_date() -> Column:
    """Return the date of the event time `ts`."""
    return F.col("ts").cast("date").alias("ride_date")


def is_late() -> Column:
    """Check whether a message arrived after its day was closed; null if `ts` is null."""
    return (
        F.datediff(F.col("received_at").cast("date"), F.col("ts").cast("date"))
        >= DAYS_UNTIL_CLOSED
    )


def weather_classes() -> dict[str, Column]:
    """Return the temperature and wind category columns for any DataFrame with `t1` and `wind_speed`."""
    return {
        "temp_category": temp_class(F.col("t1")),
        "wind_category": wind_class(F.col("wind_speed")),
    }


def labelled_messages(messages: DataFrame) -> DataFrame:
    """Return the complete messages with the same label columns that `lines.with_labels` adds to text lines."""
    return filter_complete_messages(messages).withColumns(
        {
            "hour": pad_two_digits(F.hour("ts")),
            "month": pad_two_digits(F.month("ts")),
            "day_of_week": weekday_name(F.col("ts")),
            **weather_classes(),
            "season": season_class(F.col("season")),
            "is_holiday": F.col("is_holiday").cast("string"),
            "is_weekend": F.col("is_weekend").cast("string"),
        }
    )
