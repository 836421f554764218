"""Detect faults in the stations' hourly series: gaps, stuck counters and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.functions.calendar import hour_at, is_weekend
from ridetally.operators.messages import load_readings
from ridetally.operators.series import (
    find_constant_runs,
    gaps,
    to_hourly_series,
    assign_overlapping_blocks,
    span_hours,
)

# Longer gaps are treated as outages because linear interpolation would misrepresent them.
SHORT_GAP_HOURS = 6
STUCK_HOURS = 8


def find_gaps(readings: DataFrame) -> DataFrame:
    """Return every gap between a station's consecutive readings, regardless of length."""
    return gaps(to_hourly_series(readings)).select(
        "station_id",
        hour_at(F.col("first_hour")).alias("gap_start"),
        hour_at(F.col("last_hour")).alias("gap_end"),
        span_hours().alias("gap_hours"),
        "cnt_before",
        "cnt_after",
    )


def interpolate_gaps(
    readings: DataFrame, max_gap_hours: int = SHORT_GAP_HOURS
) -> DataFrame:
    """Return the readings with gaps of up to `max_gap_hours` missing hours filled by linear interpolation."""
    lookahead = max_gap_hours + 1
    block_window = Window.partitionBy("station_id", "block").orderBy("hour_no")
    hours_to_next = F.lead("hour_no").over(block_window) - F.col("hour_no")
    step, steps = F.col("step"), F.col("steps")
    return (
        assign_overlapping_blocks(to_hourly_series(readings), lookahead)
        .withColumns(
            {
                "steps": F.when(hours_to_next <= lookahead, hours_to_next).otherwise(1),
                "rise": F.lead("cnt", default=0).over(block_window) - F.col("cnt"),
            }
        )
        .filter("is_own")
        .withColumn("step", F.explode(F.sequence(F.lit(0), steps - 1)))
        .select(
            "station_id",
            hour_at(F.col("hour_no") + step).alias("ts"),
            (F.col("cnt") + F.col("rise") * step / steps).alias("rides"),
            (step > 0).alias("is_filled"),
        )
    )


def find_stuck_counters(readings: DataFrame, min_hours: int = STUCK_HOURS) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours with the same count. A missing hour ends a run."""
    return find_constant_runs(to_hourly_series(readings), min_hours).select(
        "station_id",
        hour_at(F.col("first_hour")).alias("run_start"),
        hour_at(F.col("last_hour")).alias("run_end"),
        span_hours().alias("run_hours"),
        "cnt",
        classify_counter_fault().alias("fault"),
    )


def classify_counter_fault() -> Column:
    """Label a constant run as `dead` if `cnt` is zero, and `stuck` otherwise."""
    return F.when(F.col("cnt") == 0, "dead").otherwise("stuck")


def find_outlier_hours(
    readings: DataFrame, min_readings: int = 8, threshold: float = 6
) -> DataFrame:
    """Find readings more than `threshold` median absolute deviations (MAD) from their group's median.

    Readings are partitioned by station, hour of day and weekend flag, so each group holds
    at most one reading per day. The MAD is floored at 1 when scoring.
    """
    window = Window.partitionBy("station_id", "hour", "weekend")
    deviation = F.col("cnt") - F.col("median_count")
    return (
        readings.select(
            "station_id",
            "ts",
            "cnt",
            F.hour("ts").alias("hour"),
            is_weekend(F.col("ts")).alias("weekend"),
        )
        .withColumns(
            {
                "group_size": F.count("*").over(window),
                "median_count": F.median("cnt").over(window),
            }
        )
        .filter(F.col("group_size") >= min_readings)
        .withColumn("median_deviation", F.median(F.abs(deviation)).over(window))
        .withColumn("score", deviation / F.greatest("median_deviation", F.lit(1.0)))
        .filter(F.abs("score") > threshold)
        .drop("hour", "weekend", "group_size")
    )


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps in each station's hourly series, which bias totals and means."""
    return find_gaps(load_readings(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly series with gaps of up to six hours interpolated."""
    return interpolate_gaps(load_readings(spark, data_dir))


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of consecutive hours in which a station's count does not change."""
    return find_stuck_counters(load_readings(spark, data_dir))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts that are outliers for their station and hour of day, using a robust MAD score."""
    return find_outlier_hours(load_readings(spark, data_dir))
