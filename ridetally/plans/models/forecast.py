"""One-week demand forecast for each station, without weather features.

A station's *cutoff* is the last hour of data available to its forecast. The prediction interval
(`low` to `high`) is calibrated on the residuals of a backtest over the week before the cutoff.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.functions.calendar import HOURS_PER_DAY, HOURS_PER_WEEK, hour_at
from ridetally.operators.messages import HOUR_KEY, load_readings
from ridetally.plans.models.demand import (
    DemandModel,
    calendar_features,
    explode_hours,
    number_of,
    filter_hours,
    pack_station_days,
)
from ridetally.sources.tables import read_table
from ridetally.sources.workspace import materialize, new_folder

HORIZON_HOURS = HOURS_PER_WEEK
# Minimum readings up to the cutoff for a station to be included in backtesting and evaluation.
MIN_TEST_HISTORY = 2 * HOURS_PER_WEEK
# Number of readings at which a station's estimation variance equals the noise variance of an hourly count.
_SPARSE_HISTORY_HOURS = 2 * HOURS_PER_DAY


def forecast_next_week(
    readings: DataFrame, holidays: DataFrame | None = None, coverage: float = 0.8
) -> DataFrame:
    """Forecast the 168 hours after each station's latest reading, with prediction intervals targeting `coverage`.

    Intervals are wider for stations with fewer readings. The `holidays` of a station's latest network are days off.
    """
    days = _with_cutoffs(readings, held_back_hours=0)
    return _forecast(
        days, materialize(_compute_baselines(days), "baselines"), holidays, coverage
    )


def forecast_last_week(readings: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Hold out each station's last 168 hours from training and return their forecasts with the `actual` counts."""
    days = _with_cutoffs(readings, held_back_hours=HORIZON_HOURS)
    cutoff = F.col("cutoff")
    history = filter_hours(days, lambda hour: hour <= cutoff)
    holdout = filter_hours(days, lambda hour: hour > cutoff)
    stations = materialize(
        _compute_baselines(history).filter(F.col("readings") >= MIN_TEST_HISTORY),
        "baselines",
    )
    return (
        _forecast(history, stations, None, coverage)
        .join(
            explode_hours(holdout).select(*HOUR_KEY, F.col("cnt").alias("actual")),
            list(HOUR_KEY),
            "left",
        )
        .select(*HOUR_KEY, "actual", "baseline", "forecast", "low", "high")
    )


def _with_cutoffs(readings: DataFrame, held_back_hours: int) -> DataFrame:
    """Materialize `pack_station_days` with each station's `cutoff`. The window processes only one row per day."""
    latest_hour = F.max(F.array_max(F.transform("hours", number_of))).over(
        Window.partitionBy("station_id")
    )
    return materialize(
        pack_station_days(readings).withColumn("cutoff", latest_hour - held_back_hours),
        "days",
    )


def _forecast(
    history: DataFrame, stations: DataFrame, holidays: DataFrame | None, coverage: float
) -> DataFrame:
    spark = history.sparkSession
    unknown_weather = F.lit(None)
    model = DemandModel.train(history, new_folder(spark, "demand_model"))

    week_ago = F.col("cutoff") - HORIZON_HOURS
    training = filter_hours(history, lambda hour: hour <= week_ago)
    holdout = filter_hours(history, lambda hour: hour > week_ago)
    backtest_model = DemandModel.train(
        training, new_folder(spark, "rehearsal_model"), model.factors
    )
    eligible_stations = stations.select("station_id", "readings").filter(
        F.col("readings") >= MIN_TEST_HISTORY
    )
    backtest = backtest_model.predict(
        explode_hours(holdout.join(eligible_stations, "station_id")), unknown_weather
    )
    lower_quantile, upper_quantile = _error_quantiles(backtest, coverage)

    forecast = F.col("predicted")
    return model.predict(
        _build_forecast_horizon(stations, holidays), unknown_weather
    ).select(
        *HOUR_KEY,
        "baseline",
        forecast.alias("forecast"),
        F.greatest(
            forecast + lower_quantile * _error_scale(forecast), F.lit(0.0)
        ).alias("low"),
        (forecast + upper_quantile * _error_scale(forecast)).alias("high"),
    )


def _compute_baselines(history: DataFrame) -> DataFrame:
    """Return each station's latest network, reading count, hour-of-day means and overall mean."""
    latest_network = F.max_by("network_id", "day").alias("network_id")
    return (
        explode_hours(history)
        .groupBy("station_id", "cutoff", F.hour("ts").alias("hour"))
        .agg(
            latest_network,
            F.max("day").alias("day"),
            F.count("*").alias("readings"),
            F.sum("cnt").alias("total"),
        )
        .withColumn("mean", F.col("total") / F.col("readings"))
        .groupBy("station_id", "cutoff")
        .agg(
            latest_network,
            F.sum("readings").alias("readings"),
            F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias(
                "hourly_means"
            ),
            (F.sum("total") / F.sum("readings")).alias("overall_mean"),
        )
    )


def _build_forecast_horizon(
    stations: DataFrame, holidays: DataFrame | None
) -> DataFrame:
    if holidays is None:
        stations = stations.withColumn("days_off", F.lit(None).cast("array<date>"))
    else:
        network_holidays = holidays.groupBy("network_id").agg(
            F.collect_set("holiday_on").alias("days_off")
        )
        stations = stations.join(network_holidays, "network_id", "left")
    baseline = F.coalesce(
        F.try_element_at("hourly_means", F.hour("ts")), "overall_mean"
    )
    features = calendar_features(
        F.array_contains("days_off", F.col("ts").cast("date")).eqNullSafe(True)
    )
    return (
        stations.withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_HOURS)))
        )
        .withColumn("ts", hour_at(F.col("cutoff") + F.col("ahead")))
        .withColumns(features)
        .select(*HOUR_KEY, *features, "readings", baseline.alias("baseline"))
    )


def _error_scale(forecast: Column) -> Column:
    """Estimate the error scale from count noise, unknown weather (proportional to the forecast) and sparse history."""
    return F.sqrt(
        (0.1 + forecast + 0.1 * forecast * forecast)
        * (1 + _SPARSE_HISTORY_HOURS / F.col("readings"))
    )


def _error_quantiles(backtest: DataFrame, coverage: float) -> tuple[float, float]:
    """Return quantiles bounding the central `coverage` of scaled residuals, or normal quantiles if there are none."""
    probabilities = [(1 - coverage) / 2, (1 + coverage) / 2]
    scaled_residuals = (F.col("cnt") - F.col("predicted")) / _error_scale(
        F.col("predicted")
    )
    (quantiles,) = backtest.agg(
        F.percentile_approx(scaled_residuals, probabilities, 1000)
    ).first()
    lower_quantile, upper_quantile = quantiles or map(
        NormalDist().inv_cdf, probabilities
    )
    return min(lower_quantile, 0.0), max(upper_quantile, 0.0)


def week_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's held-out last week of hourly rides, with 80% prediction intervals and actuals."""
    return forecast_last_week(load_readings(spark, data_dir))


def next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's hourly rides for the week after its latest reading, with 80% prediction intervals."""
    return forecast_next_week(
        load_readings(spark, data_dir), read_table(spark, data_dir, "holidays")
    )
