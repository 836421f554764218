"""Hourly demand model used for predictions, forecasts and outage estimates.

    rides = the station's rate for that hour and day type
          x the station's level around that date
          x factors for sky, temperature and wind, shared by all stations

Every term is a ratio of sums, so training takes only a few aggregations. The input comes from
`pack_station_days`, which packs a day's readings into one row. Training writes these artifacts as it runs:

    MODEL/factors     the shared factors, about a hundred numbers
    MODEL/rates       48 rows per station
    MODEL/days        observed rides and rides expected from the rates, per station and day
    MODEL/levels      smoothed ratio of observed to expected rides, per station and day
"""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import HOURS_PER_DAY, epoch_day, hour_at, is_weekend
from ridetally.functions.numbers import array_sum, clamp, finite_or_null
from ridetally.operators.factors import Dimension, factor_product, fit_factors
from ridetally.sources import folders
from ridetally.sources.workspace import write_table

Factors = dict[str, list[float]]

# A slot is an hour of a working day (0 to 23) or of a weekend day or holiday (24 to 47).
_NUM_SLOTS = 2 * HOURS_PER_DAY
# Window radius and half-life of the exponential weights used to estimate levels.
_LEVEL_REACH_DAYS, _LEVEL_HALF_LIFE_DAYS = 14, 3

# Prior strengths for sparse data. Weather factors and levels shrink toward 1 (measured in rides). A slot
# shrinks toward its hour's rate across day types, and that toward the station rate (measured in readings).
_FACTOR_PRIOR, _LEVEL_PRIOR = 100.0, 20.0
_SLOT_PRIOR, _HOUR_PRIOR = 0.2, 0.01

_HOUR_FIELDS = ("slot", "sky", "temp_band", "wind_band", "cnt")
_RATES_SCHEMA = "station_id bigint, slot int, rate double"
_DAILY_TOTALS_SCHEMA = """
    station_id bigint, day int, network_id bigint, readings int, counted bigint, expected double, weather double"""
_LEVELS_SCHEMA = "station_id bigint, day int, level double, usual_weather double"


class DemandModel:
    """A trained demand model, loaded from the directory written by `train`."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self.factors: Factors = json.loads(
            folders.read_metadata_file(spark, f"{model_dir}/factors")
        )
        self.rates = spark.read.schema(_RATES_SCHEMA).parquet(f"{model_dir}/rates")
        self.days = spark.read.schema(_DAILY_TOTALS_SCHEMA).parquet(f"{model_dir}/days")
        self.levels = spark.read.schema(_LEVELS_SCHEMA).parquet(f"{model_dir}/levels")

    @classmethod
    def train(
        cls, days: DataFrame, model_dir: str, factors: Factors | None = None
    ) -> "DemandModel":
        """Train on materialized `pack_station_days` output, save the model to a new directory and load it.

        Pass `factors` to reuse those of another model. Factors are written last, so the output of an
        interrupted run cannot be loaded.
        """
        spark = days.sparkSession
        readings = explode_hours(days)
        folders.raise_if_exists(spark, model_dir)
        factors = factors or _fit_shared_factors(readings)
        readings_with_weather = readings.withColumn("weather", weather_factor(factors))
        rates = write_table(_fit_rates(readings_with_weather), f"{model_dir}/rates")
        daily_totals = write_table(
            _aggregate_daily_totals(days, rates, factors), f"{model_dir}/days"
        )
        _fit_levels(daily_totals).write.parquet(f"{model_dir}/levels")
        folders.write_note(spark, f"{model_dir}/factors", json.dumps(factors))
        return cls(spark, model_dir)

    def predict(self, features: DataFrame, weather: Column | None = None) -> DataFrame:
        """Add a `predicted` column to `with_features` rows. Unknown stations fall back to average rates.

        `weather` overrides the weather factor computed from each row. Where it is null, the station's
        mean weather factor around that date is used.
        """
        weather = weather_factor(self.factors) if weather is None else weather
        rate = F.coalesce("rate", F.lit(self.factors["slot"])[F.col("slot")])
        predicted = (
            rate
            * F.coalesce("level", F.lit(1.0))
            * F.coalesce(weather, "usual_weather", F.lit(1.0))
        )
        return (
            features.join(self.rates, ["station_id", "slot"], "left")
            .join(self.levels, ["station_id", "day"], "left")
            .select(*features.columns, predicted.alias("predicted"))
        )


def calendar_features(is_holiday: Column) -> dict[str, Column]:
    """Return the `day` and `slot` columns derived from `ts`."""
    is_non_working_day = is_weekend(F.col("ts")) | is_holiday
    return {
        "day": epoch_day(F.col("ts")),
        "slot": F.hour("ts") + is_non_working_day.cast("int") * HOURS_PER_DAY,
    }


def with_features(readings: DataFrame) -> DataFrame:
    """Return each reading's station, network, timestamp and count with its integer-encoded model features."""
    features = {
        **calendar_features(F.col("is_holiday").eqNullSafe(1)),
        **{name: dimension.level for name, dimension in _weather_dimensions().items()},
    }
    return readings.withColumns(features).select(
        "station_id", "network_id", "ts", "cnt", *features
    )


def pack_station_days(readings: DataFrame) -> DataFrame:
    """Return one row per station and `day`, with its latest network and an `hours` array of packed readings.

    Each reading is bit-packed into a bigint: one byte per feature, with the count in the high bits.
    Structs would take seven times as much space.
    """
    packed_hour = sum(
        F.shiftleft(F.col(name).cast("bigint"), 8 * index)
        for index, name in enumerate(_HOUR_FIELDS)
    )
    network = F.max_by("network_id", "ts").alias("network_id")
    return (
        with_features(readings)
        .groupBy("station_id", "day")
        .agg(network, F.collect_list(packed_hour).alias("hours"))
    )


def explode_hours(days: DataFrame) -> DataFrame:
    """Unpack `pack_station_days` output into `with_features` rows, preserving any extra columns."""
    hour = F.col("hours")
    fields = {name: _unpack_field(hour, name) for name in _HOUR_FIELDS} | {
        "ts": hour_at(number_of(hour))
    }
    return (
        days.withColumn("hours", F.explode("hours")).withColumns(fields).drop("hours")
    )


def filter_hours(days: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Keep the packed hours whose `hour_number` satisfies `predicate`, dropping days left empty."""
    return days.withColumn(
        "hours", F.filter("hours", lambda hour: predicate(number_of(hour)))
    ).filter(F.size("hours") > 0)


def number_of(hour: Column) -> Column:
    """Return the `hour_number` of a packed element of `hours`."""
    return (
        F.col("day").cast("bigint") * HOURS_PER_DAY
        + _unpack_field(hour, "slot") % HOURS_PER_DAY
    )


def _unpack_field(hour: Column, name: str) -> Column:
    shifted = F.shiftright(hour, 8 * _HOUR_FIELDS.index(name))
    return (shifted if name == "cnt" else shifted.bitwiseAND(255)).cast("int")


def weather_factor(
    factors: Factors, get_feature: Callable[[str], Column] = F.col
) -> Column:
    return factor_product(
        {name: by_level for name, by_level in factors.items() if name != "slot"},
        get_feature,
    )


def _weather_dimensions() -> dict[str, Dimension]:
    return {
        "sky": _bucketize(
            F.when(F.col("weather_code").between(1, 7), F.col("weather_code")), 1, 1, 7
        ),
        "temp_band": _bucketize(F.col("t1"), -9, 3, 16),
        "wind_band": _bucketize(F.col("wind_speed"), 0, 4, 12),
    }


def _bucketize(
    value: Column, lower_bound: int, width: int, num_buckets: int
) -> Dimension:
    """Assign values to equal-width buckets 1 to `num_buckets`, or to 0 if null or non-finite.

    The first and last buckets are open-ended.
    """
    bucket = clamp((value - lower_bound) / width, 0, num_buckets - 1)
    return Dimension(
        F.when(finite_or_null(value).isNotNull(), bucket.cast("int") + 1).otherwise(0),
        num_buckets + 1,
    )


def _fit_shared_factors(readings: DataFrame) -> Factors:
    """Fit the weather factors and, under the `slot` key, the rates of an average station."""
    sizes = {
        "slot": _NUM_SLOTS,
        **{name: dimension.size for name, dimension in _weather_dimensions().items()},
    }
    dimensions = {name: Dimension(F.col(name), size) for name, size in sizes.items()}
    fit = fit_factors(readings, dimensions, _FACTOR_PRIOR, tolerance=0.02)
    slot_margins = fit.margins["slot"]
    mean_count = float(slot_margins.counted.sum() / max(slot_margins.rows.sum(), 1))
    return {
        **fit.factors,
        "slot": [mean_count * factor for factor in fit.factors["slot"]],
    }


def _fit_rates(readings_with_weather: DataFrame) -> DataFrame:
    """Estimate rides per hour in average weather for every station and slot."""

    def get_slot_total(name: str, slot: Column) -> Column:
        return F.zeroifnull(F.try_element_at("by_slot", slot)[name])

    slot = F.col("slot")
    paired_slot = (F.col("slot") + HOURS_PER_DAY) % _NUM_SLOTS
    hour_rate = (
        get_slot_total("rides", slot)
        + get_slot_total("rides", paired_slot)
        + _HOUR_PRIOR * F.col("station_rate")
    ) / (
        get_slot_total("exposure", slot)
        + get_slot_total("exposure", paired_slot)
        + _HOUR_PRIOR
    )
    rate = (get_slot_total("rides", slot) + _SLOT_PRIOR * hour_rate) / (
        get_slot_total("exposure", slot) + _SLOT_PRIOR
    )
    return (
        readings_with_weather.groupBy("station_id", "slot")
        .agg(F.sum("cnt").alias("rides"), F.sum("weather").alias("exposure"))
        .groupBy("station_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("slot", F.struct("rides", "exposure")))
            ).alias("by_slot"),
            (F.sum("rides") / F.sum("exposure")).alias("station_rate"),
        )
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SLOTS - 1))))
        .select("station_id", "slot", rate.alias("rate"))
    )


def _aggregate_daily_totals(
    days: DataFrame, rates: DataFrame, factors: Factors
) -> DataFrame:
    station_rates = rates.groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "rate")))["rate"].alias("rates")
    )
    expected = F.zip_with(
        "hours",
        "weathers",
        lambda hour, weather: F.get("rates", _unpack_field(hour, "slot")) * weather,
    )
    return (
        days.join(station_rates, "station_id")
        .withColumn(
            "weathers",
            F.transform(
                "hours",
                lambda hour: weather_factor(factors, partial(_unpack_field, hour)),
            ),
        )
        .select(
            "station_id",
            "day",
            "network_id",
            F.size("hours").alias("readings"),
            array_sum(
                F.transform("hours", lambda hour: _unpack_field(hour, "cnt")), "bigint"
            ).alias("counted"),
            array_sum(expected).alias("expected"),
            array_sum("weathers").alias("weather"),
        )
    )


def _fit_levels(daily_totals: DataFrame) -> DataFrame:
    """Compute the weighted ratio of observed to expected rides and the mean weather factor around each day."""
    decay_weight = F.pow(0.5, F.abs("shift") / _LEVEL_HALF_LIFE_DAYS)
    observed, expected = (
        F.sum(decay_weight * F.col(name)) + _LEVEL_PRIOR
        for name in ("counted", "expected")
    )
    return (
        daily_totals
        # Partition by station and year so the exploded rows are partially aggregated before the shuffle.
        .repartition("station_id", F.year(F.date_from_unix_date("day")))
        .withColumn(
            "shift",
            F.explode(F.sequence(F.lit(-_LEVEL_REACH_DAYS), F.lit(_LEVEL_REACH_DAYS))),
        )
        .groupBy("station_id", (F.col("day") + F.col("shift")).alias("day"))
        .agg(
            (observed / expected).alias("level"),
            (F.sum("weather") / F.sum("readings")).alias("usual_weather"),
        )
    )
