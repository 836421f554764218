"""Exponential smoothing and change point detection for each station's daily demand.

Both methods process a station's days sequentially, so the days are collected into one array. The array
holds at most 366 values per year, regardless of how many messages the station sent.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import DAYS_PER_WEEK, epoch_day
from ridetally.functions.numbers import array_sum
from ridetally.operators.messages import load_readings

# Days with fewer readings miss too much of the daily cycle for their means to be comparable.
MIN_DAY_READINGS = 20


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Return each station's nearly complete `days`, as ascending epoch days, and their `means`."""
    series = F.sort_array(F.collect_list(F.struct("day", "mean")))
    return (
        readings.groupBy("station_id", epoch_day(F.col("ts")).alias("day"))
        .agg(F.count("*").alias("readings"), F.avg("cnt").alias("mean"))
        .where(F.col("readings") >= MIN_DAY_READINGS)
        .groupBy("station_id")
        .agg(series["day"].alias("days"), series["mean"].alias("means"))
    )


def smooth_daily_means(
    readings: DataFrame, level_gain: float = 0.3, weekday_gain: float = 0.2
) -> DataFrame:
    """Apply exponential smoothing with additive weekday seasonality.

    Returns each day's one-step-ahead forecast (`expected`) and updated level (`smoothed`).
    """

    @F.pandas_udf("expected array<double>, smoothed array<double>")
    def smooth_batch(days: pd.Series, means: pd.Series) -> pd.DataFrame:
        """Smooth one time step at a time, vectorized across all stations in the batch."""
        lengths = means.map(len).to_numpy()
        starts = np.cumsum(lengths) - lengths
        values = np.concatenate(means.tolist())
        weekdays = np.concatenate(days.tolist()) % DAYS_PER_WEEK
        levels = values[starts]
        offsets = np.zeros((len(lengths), DAYS_PER_WEEK))
        expected, smoothed = np.empty((2, len(values)))
        for step in range(lengths.max()):
            stations = np.flatnonzero(lengths > step)
            indices = starts[stations] + step
            expected[indices] = levels[stations] + offsets[stations, weekdays[indices]]
            errors = values[indices] - expected[indices]
            smoothed[indices] = levels[stations] = (
                levels[stations] + level_gain * errors
            )
            offsets[stations, weekdays[indices]] += weekday_gain * errors
        return pd.DataFrame(
            {
                "expected": np.split(expected, starts[1:]),
                "smoothed": np.split(smoothed, starts[1:]),
            }
        )

    return (
        compute_daily_means(readings)
        .withColumn("fit", smooth_batch("days", "means"))
        .select(
            "station_id",
            F.inline(F.arrays_zip("days", "means", "fit.expected", "fit.smoothed")),
        )
        .toDF("station_id", "ride_date", "avg_count", "expected", "smoothed")
        .withColumn("ride_date", F.date_from_unix_date("ride_date"))
    )


def segment_at_change_points(
    readings: DataFrame, min_days: int = 7, max_cost_ratio: float = 0.7
) -> DataFrame:
    """Apply binary segmentation to each station's daily means and return one row per final segment.

    A segment is split at the point that minimizes the sum of squared deviations, provided the cost falls
    below `max_cost_ratio` times the unsplit cost and both sides have at least `min_days`.
    """

    @F.pandas_udf("array<int>")
    def find_bounds(means: pd.Series) -> pd.Series:
        return means.map(
            lambda values: _find_segment_bounds(values, min_days, max_cost_ratio)
        )

    start = F.col("start")
    end = F.get("bounds", F.col("segment") + 1)
    total = array_sum(F.slice("means", start + 1, end - start))
    return (
        compute_daily_means(readings)
        .withColumn("bounds", find_bounds("means"))
        .select(
            "*",
            F.posexplode(F.slice("bounds", 1, F.size("bounds") - 1)).alias(
                "segment", "start"
            ),
        )
        .select(
            "station_id",
            F.date_from_unix_date(F.get("days", start)).alias("first_date"),
            F.date_from_unix_date(F.get("days", end - 1)).alias("last_date"),
            (end - start).alias("day_count"),
            (total / (end - start)).alias("avg_count"),
        )
    )


def _find_segment_bounds(
    values: np.ndarray, min_length: int, max_cost_ratio: float
) -> list[int]:
    """Return the start index of each segment, followed by the length of the series."""
    bounds = [0, len(values)]
    pending_segments = [(0, len(values))]
    while pending_segments:
        start, end = pending_segments.pop()
        left_sizes = np.arange(min_length, end - start - min_length + 1)
        if not len(left_sizes):
            continue
        # Subtract the first value so that a constant segment becomes exactly zero.
        centred = values[start:end] - values[start]
        centred -= centred.mean()
        cost = centred @ centred
        split_costs = cost - np.cumsum(centred)[left_sizes - 1] ** 2 * (
            1 / left_sizes + 1 / (end - start - left_sizes)
        )
        tolerance = 1e-12 * cost
        if split_costs.min() < max_cost_ratio * cost - tolerance:
            change_point = start + int(
                left_sizes[np.argmax(split_costs <= split_costs.min() + tolerance)]
            )
            bounds.append(change_point)
            pending_segments += [(start, change_point), (change_point, end)]
    return sorted(bounds)


def smoothed_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's smoothed daily demand, adjusted for weekday seasonality."""
    return smooth_daily_means(load_readings(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each station's history at sustained level shifts in demand."""
    return segment_at_change_points(load_readings(spark, data_dir))
