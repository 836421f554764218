"""Validate feed messages against the calendar and the station register.

Both audits count distinct messages, including superseded ones, and aggregate by day before joining.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import is_weekend
from ridetally.operators.messages import load_messages
from ridetally.sources.tables import read_table


def audit_calendar_flags(messages: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count messages with incorrect or null values per network, date and calendar field, omitting clean groups."""
    day = F.col("ride_date")
    expected = {
        "is_weekend": is_weekend(day).cast("int"),
        "is_holiday": F.col("listed").isNotNull().cast("int"),
        # Seasons are three whole months each, and spring begins in March.
        "season": F.floor(F.pmod(F.month(day) - 3, 12) / 3).cast("int"),
    }
    holiday_dates = holidays.select(
        "network_id",
        F.col("holiday_on").alias("ride_date"),
        F.lit(True).alias("listed"),
    )
    field_checks = [
        F.struct(
            F.lit(field).alias("field"),
            value.alias("expected"),
            F.col(field).alias("claimed"),
        )
        for field, value in expected.items()
    ]
    return (
        _count_daily_messages(
            messages.filter(F.col("ts").isNotNull()), "network_id", *expected
        )
        .join(holiday_dates.distinct(), ["network_id", "ride_date"], "left")
        .select("network_id", "ride_date", "sent", F.inline(F.array(*field_checks)))
        .groupBy("network_id", "ride_date", "field", "expected")
        .agg(
            F.sum("sent").alias("messages"),
            _count_messages_where(F.col("claimed") != F.col("expected")).alias(
                "wrong_count"
            ),
            _count_messages_where(F.col("claimed").isNull()).alias("null_count"),
        )
        .filter((F.col("wrong_count") > 0) | (F.col("null_count") > 0))
    )


def audit_register(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Check whether each reporting station is registered, and count messages that conflict with its entry."""
    register = stations.select(
        "station_id",
        F.col("network_id").alias("home_network"),
        "opened_on",
        "closed_on",
    )
    violations = {
        "before_opening": F.col("ride_date") < F.col("opened_on"),
        "after_closing": F.col("ride_date") > F.col("closed_on"),
        "other_network": F.col("network_id") != F.col("home_network"),
    }
    return (
        _count_daily_messages(messages, "station_id", "network_id")
        .join(register, "station_id", "left")
        .groupBy("station_id")
        .agg(
            F.sum("sent").alias("messages"),
            (F.count("home_network") > 0).alias("registered"),
            *(
                _count_messages_where(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .withColumn("is_clean", F.col("registered") & (F.greatest(*violations) == 0))
    )


def _count_daily_messages(messages: DataFrame, *keys: str) -> DataFrame:
    daily_groups = messages.groupBy(*keys, F.col("ts").cast("date").alias("ride_date"))
    return daily_groups.agg(F.count_distinct("reading_id").alias("sent"))


def _count_messages_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("sent")).otherwise(0))


def calendar_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which the holiday, weekend or season fields do not match the calendar."""
    return audit_calendar_flags(
        load_messages(spark, data_dir), read_table(spark, data_dir, "holidays")
    )


def station_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feed for unregistered stations, network mismatches and counts outside a station's service period."""
    return audit_register(
        load_messages(spark, data_dir), read_table(spark, data_dir, "stations")
    )
