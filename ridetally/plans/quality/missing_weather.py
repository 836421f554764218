"""Impute missing temperature and wind speed so the weather reports do not drop or misclassify those hours."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.functions.calendar import hour_number
from ridetally.functions.numbers import finite_or_null
from ridetally.operators.lines import any_null
from ridetally.operators.messages import HOUR_KEY, load_readings
from ridetally.operators.series import assign_overlapping_blocks
from ridetally.sources.workspace import materialize

_READING_COLUMNS = (*HOUR_KEY, "network_id", "cnt")
_SOURCE_COLUMNS = {"t1": "t1_source", "wind_speed": "wind_source"}


def impute_weather(readings: DataFrame, max_span_hours: int = 12) -> DataFrame:
    """Impute `t1` and `wind_speed` from the first available source and record which source was used.

    In priority order: `measured` is the reading's own finite value, `network` is the median of the network's
    measurements for that hour, and `interpolated` is the linear interpolation between the station's nearest
    measurements, if they are at most `max_span_hours` apart. Otherwise the value is null and the source is `none`.

    Imputed values are never used to impute others. Medians are computed only for hours with incomplete
    readings and joined only to those readings.
    """
    measured = (finite_or_null(F.col(name)).alias(name) for name in _SOURCE_COLUMNS)
    series = readings.select(
        *_READING_COLUMNS, *measured, hour_number(F.col("ts")).alias("hour_no")
    )
    interpolated_cols = {
        f"{name}_interpolated": _interpolate_column(name, max_span_hours)
        for name in _SOURCE_COLUMNS
    }
    interpolated = (
        assign_overlapping_blocks(series, max_span_hours)
        .withColumns(interpolated_cols)
        .filter("is_own")
    )
    interpolated = materialize(
        interpolated.select(*_READING_COLUMNS, *_SOURCE_COLUMNS, *interpolated_cols),
        "weather",
    )

    join_keys = ["network_id", "ts"]
    is_incomplete = any_null(*_SOURCE_COLUMNS)
    medians = (
        interpolated.join(interpolated.filter(is_incomplete), join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(*(F.median(name).alias(f"{name}_network") for name in _SOURCE_COLUMNS))
    )
    with_medians = interpolated.filter(is_incomplete).join(medians, join_keys)
    combined = with_medians.unionByName(
        interpolated.filter(~is_incomplete), allowMissingColumns=True
    )
    return combined.select(
        *_READING_COLUMNS,
        *(column for name in _SOURCE_COLUMNS for column in _value_and_source(name)),
    )


def _interpolate_column(name: str, max_span_hours: int) -> Column:
    window = Window.partitionBy("station_id", "block").orderBy("hour_no")
    point_expr = f"CASE WHEN {name} IS NOT NULL THEN struct(hour_no, {name}) END"
    prev_point, next_point = (
        F.expr(f"{func}({point_expr}) IGNORE NULLS").over(window)
        for func in ("lag", "lead")
    )
    span = next_point["hour_no"] - prev_point["hour_no"]
    weight = (F.col("hour_no") - prev_point["hour_no"]) / span
    # The delta form is exact when the endpoints are equal; the weighted form cannot overflow.
    delta_form = prev_point[name] + (next_point[name] - prev_point[name]) * weight
    weighted_form = prev_point[name] * (1 - weight) + next_point[name] * weight
    return F.when(
        F.col(name).isNull() & (span <= max_span_hours),
        F.coalesce(finite_or_null(delta_form), weighted_form),
    )


def _value_and_source(name: str) -> tuple[Column, Column]:
    candidates = {
        "measured": name,
        "network": f"{name}_network",
        "interpolated": f"{name}_interpolated",
    }
    source = F.coalesce(
        *(F.when(F.isnotnull(column), label) for label, column in candidates.items()),
        F.lit("none"),
    )
    return F.coalesce(*candidates.values()).alias(name), source.alias(
        _SOURCE_COLUMNS[name]
    )


def fill_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, imputing missing temperature and wind speed by network median or interpolation."""
    return impute_weather(load_readings(spark, data_dir))
