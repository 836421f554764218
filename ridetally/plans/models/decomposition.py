"""Decompose each station's hourly counts into trend + daily seasonality + weekly seasonality + remainder.

Similar to STL (Cleveland et al., 1990), each component is fitted in turn as a weighted moving mean of
the residuals of the others, so seasonality can drift. Missing hours have zero weight and outliers are
downweighted, which leaves spikes in the remainder.

Each step uses only a few weeks on either side, so a series is processed in ten-year blocks. The blocks
have margins covering the combined radius of all steps, so block boundaries do not affect the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    hour_at,
)
from ridetally.operators.messages import load_readings
from ridetally.operators.series import to_hourly_series, assign_overlapping_blocks

# Window radius of each component's moving mean.
TREND_DAYS, DAILY_DAYS, WEEKLY_WEEKS = 7, 14, 6

_REFITS = 6
# Window radius for smoothing the residual scale.
_SCALE_WEEKS = 3
# A moving mean gives zero weight to the week at its radius. The initial trend estimate adds one week of margin.
_REFIT_WEEKS = (
    (DAILY_DAYS + TREND_DAYS) // DAYS_PER_WEEK + (WEEKLY_WEEKS - 1) + (_SCALE_WEEKS - 1)
)
_BLOCK_WEEKS = 520
_MARGIN_WEEKS = _REFITS * _REFIT_WEEKS + 1
# The weekly component has few readings per hour, so shrink it toward 0 with this many pseudo-observations.
_WEEKLY_SHRINKAGE = 0.5
# A reading's weight is effectively zero once its absolute residual reaches this multiple of the median.
_OUTLIER_MAD_THRESHOLD = 8

_READING_COLUMNS = ("station_id", "hour_no", "cnt")
_COMPONENTS = ("trend", "daily", "weekly", "remainder", "weight")


def decompose(readings: DataFrame, block_weeks: int = _BLOCK_WEEKS) -> DataFrame:
    """Return the four components that sum to each reading's `cnt`, and its robustness `weight` (near 0 for outliers)."""
    component_schema = ", ".join(f"{name} double" for name in _COMPONENTS)
    return (
        assign_overlapping_blocks(
            to_hourly_series(readings),
            _MARGIN_WEEKS * HOURS_PER_WEEK,
            block_weeks * HOURS_PER_WEEK,
        )
        .groupBy("station_id", "block")
        .applyInArrow(
            _decompose_block,
            f"station_id bigint, hour_no bigint, cnt int, {component_schema}",
        )
        .withColumn("hour_no", hour_at(F.col("hour_no")))
        .withColumnRenamed("hour_no", "ts")
    )


def _decompose_block(block: pa.Table) -> pa.Table:
    in_block = block["is_own"].to_numpy()
    if in_block.any():
        components = _decompose_series(
            block["hour_no"].to_numpy(), block["cnt"].to_numpy()
        )[:, in_block]
    else:
        components = np.empty((len(_COMPONENTS), 0))
    return pa.table(
        [*block.select(_READING_COLUMNS).filter(in_block).columns, *components],
        [*_READING_COLUMNS, *_COMPONENTS],
    )


def _decompose_series(hours: np.ndarray, observed_counts: np.ndarray) -> np.ndarray:
    """Return an array with one row per entry in `_COMPONENTS` and one column per reading."""
    # Pad both ends with an empty week so that series boundaries are handled the same way as gaps.
    indices = hours - (hours.min() // HOURS_PER_WEEK - 1) * HOURS_PER_WEEK
    num_days = (indices.max() // HOURS_PER_WEEK + 2) * DAYS_PER_WEEK
    counts, observed_mask = np.zeros((2, num_days, HOURS_PER_DAY))
    counts.flat[indices], observed_mask.flat[indices] = observed_counts, 1
    return np.array(
        [
            component.ravel()[indices]
            for component in _fit_components(counts, observed_mask)
        ]
    )


def _fit_components(
    counts: np.ndarray, observed_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Estimate `_COMPONENTS` by backfitting. All arrays have shape (days, 24) and cover whole weeks."""
    weight, weekly = observed_mask, np.zeros_like(counts)
    trend = _estimate_trend(counts, observed_mask)
    for _ in range(_REFITS):
        daily = _moving_mean(counts - trend - weekly, weight, DAILY_DAYS)
        daily -= daily.mean(axis=1, keepdims=True)
        trend = _estimate_trend(counts - daily - weekly, weight)
        by_week = (
            values.reshape(-1, HOURS_PER_WEEK)
            for values in (counts - trend - daily, weight)
        )
        weekly = _moving_mean(*by_week, WEEKLY_WEEKS, _WEEKLY_SHRINKAGE).reshape(
            -1, DAYS_PER_WEEK, HOURS_PER_DAY
        )
        weekly = (weekly - weekly.mean(axis=1, keepdims=True)).reshape(counts.shape)

        fitted = trend + daily + weekly
        # Variance grows with the count, so scale residuals by the square root of the fitted value.
        residuals = np.abs(counts - fitted) / np.sqrt(1 + np.abs(fitted))
        threshold = _OUTLIER_MAD_THRESHOLD * np.maximum(
            _residual_scale(residuals, observed_mask), 0.5
        )
        weight = observed_mask * np.maximum(1 - (residuals / threshold) ** 2, 1e-3) ** 2
    return trend, daily, weekly, counts - fitted, weight


def _moving_mean(
    values: np.ndarray, weight: np.ndarray, radius: int, shrinkage: float = 1e-12
) -> np.ndarray:
    """Return the weighted moving mean of each column, using a triangular kernel of the given `radius`."""
    terms = np.stack([values * weight, weight], axis=-1)
    sums = terms.copy()
    for distance in range(1, radius):
        weighted_terms = (1 - distance / radius) * terms
        sums[distance:] += weighted_terms[:-distance]
        sums[:-distance] += weighted_terms[distance:]
    return sums[..., 0] / (sums[..., 1] + shrinkage)


def _residual_scale(residuals: np.ndarray, observed_mask: np.ndarray) -> np.ndarray:
    """Return the moving mean of the weekly median absolute residuals for each day."""
    by_week = np.sort(
        np.where(observed_mask > 0, residuals, residuals.max()).reshape(
            -1, HOURS_PER_WEEK
        )
    )
    num_readings = np.count_nonzero(observed_mask.reshape(by_week.shape), axis=1)
    medians = by_week[np.arange(len(by_week)), num_readings // 2]
    return np.repeat(_moving_mean(medians, num_readings, _SCALE_WEEKS), DAYS_PER_WEEK)[
        :, None
    ]


def _estimate_trend(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Return the moving mean of the daily means, linearly interpolated between day midpoints."""
    day_weight = weight.sum(axis=1)
    levels = _moving_mean(
        (values * weight).sum(axis=1) / np.maximum(day_weight, 1e-12),
        day_weight,
        TREND_DAYS,
    )
    midpoints = (np.arange(len(levels)) + 0.5) * HOURS_PER_DAY
    return np.interp(np.arange(values.size) + 0.5, midpoints, levels).reshape(
        values.shape
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's hourly series into trend, daily and weekly seasonality, and a remainder."""
    return decompose(load_readings(spark, data_dir))
