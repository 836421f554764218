"""Estimate effects that are confounded in simple means: shared factors and per-station regression slopes."""

from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import HOURS_PER_DAY, WEEKDAY_NAMES
from ridetally.functions.classes import (
    TEMP_CLASSES,
    WIND_CLASSES,
    temp_class,
    wind_class,
)
from ridetally.functions.numbers import finite_or_null
from ridetally.operators.factors import Dimension, fit_factors
from ridetally.operators.messages import load_messages, load_readings

SLOPE_COLUMNS = {"t1": "temp_slope", "hum": "hum_slope", "wind_speed": "wind_slope"}


def fit_multiplicative_effects(messages: DataFrame) -> DataFrame:
    """Fit station, hour, weekday, temperature and wind factors whose product matches every marginal total."""
    levels = {
        "hour": ([f"{hour:02d}" for hour in range(HOURS_PER_DAY)], F.hour("ts")),
        "weekday": (WEEKDAY_NAMES, F.weekday("ts")),
        "temp": (
            TEMP_CLASSES,
            F.array_position(F.lit(list(TEMP_CLASSES)), temp_class(F.col("t1"))) - 1,
        ),
        "wind": (
            WIND_CLASSES,
            F.array_position(F.lit(list(WIND_CLASSES)), wind_class(F.col("wind_speed")))
            - 1,
        ),
    }
    valid_messages = messages.filter(
        "ts IS NOT NULL AND t1 IS NOT NULL AND wind_speed IS NOT NULL AND cnt >= 0"
    )
    fit = fit_factors(
        valid_messages,
        {
            name: Dimension(level, len(labels))
            for name, (labels, level) in levels.items()
        },
    )
    station_effects = fit.stations().select(
        F.lit("station").alias("dimension"),
        F.col("station_id").cast("string").alias("level"),
        "row_count",
        "total_count",
        "factor",
        "fitted_total",
    )
    shared_effects = [
        (dimension, label, round(row_count), round(observed), factor, float(fitted))
        for dimension, (labels, _) in levels.items()
        for label, factor, row_count, observed, fitted in zip(
            labels, fit.factors[dimension], *fit.margins[dimension]
        )
        if row_count
    ]
    if not shared_effects:
        return station_effects
    return station_effects.union(
        messages.sparkSession.createDataFrame(
            pa.table(list(zip(*shared_effects)), station_effects.columns)
        )
    )


def regress_on_weather(
    readings: DataFrame, min_readings: int = 100, penalty: float = 1.0
) -> DataFrame:
    """Fit a per-station ridge regression of count on temperature, humidity and wind, with an intercept per hour.

    Centring within each hour eliminates the intercepts. The three remaining normal equations need ten
    sums of cross-products, which are partially aggregated before the shuffle. Spark then solves them row by row.
    """
    features = list(SLOPE_COLUMNS)
    pairs = list(combinations_with_replacement([*features, "cnt"], 2))
    station_moments = (
        readings.select(
            "station_id",
            "ts",
            "cnt",
            *(finite_or_null(F.col(name)).alias(name) for name in features),
        )
        .dropna()
        .groupBy("station_id", F.hour("ts"))
        .agg(
            F.count("*").alias("readings"),
            *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs),
        )
        .groupBy("station_id")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                F.sum(F.col("readings") * F.col(f"{a}_{b}")).alias(f"{a}_{b}")
                for a, b in pairs
            ),
        )
        .filter(F.col("readings") >= min_readings)
    )
    moment = {pair: F.col(f"{a}_{b}") for a, b in pairs for pair in ((a, b), (b, a))}
    matrix = [
        [moment[a, b] + penalty if a == b else moment[a, b] for b in features]
        for a in features
    ]
    slopes = dict(
        zip(
            SLOPE_COLUMNS.values(),
            _solve_linear_system(matrix, [moment[name, "cnt"] for name in features]),
        )
    )
    explained = sum(
        F.col(slope) * (moment[name, "cnt"] + penalty * F.col(slope))
        for name, slope in SLOPE_COLUMNS.items()
    )
    rmse = F.sqrt(
        F.greatest(moment["cnt", "cnt"] - explained, F.lit(0.0)) / F.col("readings")
    )
    return station_moments.withColumns(slopes).select(
        "station_id", "readings", *slopes, rmse.alias("rmse")
    )


def _solve_linear_system(matrix: list[list[Column]], rhs: list[Column]) -> list[Column]:
    """Solve a small positive definite system of column expressions by Gaussian elimination."""
    if not matrix:
        return []
    (pivot, *pivot_row), *lower_rows = matrix
    multipliers = [F.try_divide(row[0], pivot) for row in lower_rows]
    partial_solution = _solve_linear_system(
        [
            [
                entry - multiplier * pivot_entry
                for entry, pivot_entry in zip(row[1:], pivot_row)
            ]
            for row, multiplier in zip(lower_rows, multipliers)
        ],
        [
            entry - multiplier * rhs[0]
            for entry, multiplier in zip(rhs[1:], multipliers)
        ],
    )
    return [
        F.try_divide(
            rhs[0]
            - sum(entry * value for entry, value in zip(pivot_row, partial_solution)),
            pivot,
        ),
        *partial_solution,
    ]


def demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of station, hour, weekday, temperature and wind on demand."""
    return fit_multiplicative_effects(load_messages(spark, data_dir))


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's change in rides per unit of temperature, humidity and wind speed."""
    return regress_on_weather(load_readings(spark, data_dir))
