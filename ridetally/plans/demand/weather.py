"""Weather effects on demand, and demand predictions from weather forecasts."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.functions.calendar import is_weekend
from ridetally.functions.numbers import finite_or_null
from ridetally.operators.messages import (
    filter_complete_messages,
    load_messages,
    weather_classes,
)
from ridetally.plans.reports.definitions import merge_count_and_total, count_and_total
from ridetally.sources.tables import read_table

CORRELATED = ("cnt", "t1", "t2", "hum", "wind_speed")
_WEATHER_CATEGORY_COLUMNS = ("temp_category", "wind_category")


def compare_rides_by_weather(messages: DataFrame) -> DataFrame:
    """Compare observed rides per weather condition with the baseline for the same stations and hours.

    The baseline is a station's mean for that hour of day, separately for weekends and weekdays. Messages
    are pre-aggregated by weather condition, so the baseline window runs over only a few rows.
    """
    baseline_keys = ("station_id", "hour", "weekend")
    weather_keys = (*_WEATHER_CATEGORY_COLUMNS, "weather_code")
    baseline_window = Window.partitionBy(*baseline_keys)
    baseline_mean = F.sum("total_count").over(baseline_window) / F.sum(
        "row_count"
    ).over(baseline_window)
    return (
        filter_complete_messages(messages)
        .withColumns(
            {
                "hour": F.hour("ts"),
                "weekend": is_weekend(F.col("ts")),
                **weather_classes(),
            }
        )
        .groupBy(*baseline_keys, *weather_keys)
        .agg(*count_and_total())
        .withColumn("usual", F.col("row_count") * baseline_mean)
        .dropna(subset=weather_keys)
        .groupBy(*weather_keys)
        .agg(*merge_count_and_total(), F.sum("usual").alias("usual_total"))
        .withColumn("effect", F.try_divide("total_count", "usual_total"))
    )


def correlate_weather(messages: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per network and pair of `CORRELATED` columns, where both are finite."""
    column_pairs = list(combinations(CORRELATED, 2))
    value_pairs = [F.array(first, second) for first, second in column_pairs]
    a, b = F.col("values")[0], F.col("values")[1]
    a, b = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    # Rounding error can give a constant column a tiny variance, so compare min and max instead.
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    pair_names = F.lit([list(pair) for pair in column_pairs])[F.col("pair")]
    return (
        messages.select(
            "network_id",
            *(
                finite_or_null(F.col(name).cast("double")).alias(name)
                for name in CORRELATED
            )
        )
        .select(
            "network_id", F.posexplode(F.array(*value_pairs)).alias("pair", "values")
        )
        .groupBy("network_id", "pair")
        .agg(
            F.count(a).alias("row_count"),
            F.when(has_variance, pearson).alias("pearson"),
        )
        .select(
            "network_id",
            pair_names[0].alias("variable_a"),
            pair_names[1].alias("variable_b"),
            "row_count",
            (F.col("pearson") / F.greatest(F.abs("pearson"), F.lit(1.0))).alias(
                "correlation"
            ),
        )
    )


def predict_rides_from_weather(
    messages: DataFrame, forecasts: DataFrame, min_rows: int = 5
) -> DataFrame:
    """Predict the count per network and forecast hour as the historical mean for that hour of day and weather.

    Uses the latest forecast. Falls back to the mean over all weather conditions if fewer than
    `min_rows` messages match; `basis` records which mean was used.
    """
    history = (
        filter_complete_messages(messages)
        .groupBy(
            "network_id",
            F.hour("ts").alias("hour"),
            F.array(*weather_classes().values()).alias("seen"),
        )
        .agg(*count_and_total())
    )
    latest_forecasts = (
        forecasts.groupBy("network_id", "ts")
        .agg(
            F.max(F.struct("issued_at", "forecast_id", "t1", "wind_speed")).alias(
                "latest"
            )
        )
        .select("network_id", "ts", F.hour("ts").alias("hour"), "latest.*")
        .withColumns(weather_classes())
    )
    matches_weather = (F.col("seen")[0] == F.col("temp_category")) & (
        F.col("seen")[1] == F.col("wind_category")
    )
    has_min_rows = F.sum(F.when(matches_weather, F.col("row_count"))) >= min_rows
    row_count, total_count = (
        F.when(has_min_rows, F.sum(F.when(matches_weather, F.col(name)))).otherwise(
            F.sum(name)
        )
        for name in ("row_count", "total_count")
    )
    return (
        latest_forecasts.join(history, ["network_id", "hour"], "left")
        .groupBy("network_id", "ts", *_WEATHER_CATEGORY_COLUMNS)
        .agg(
            F.when(has_min_rows, "weather")
            .when(row_count > 0, "hour")
            .otherwise("none")
            .alias("basis"),
            F.zeroifnull(row_count).alias("history_rows"),
            (total_count / row_count).alias("expected_count"),
        )
    )


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather condition's effect on demand, relative to the same station, hour and day type."""
    return compare_rides_by_weather(load_messages(spark, data_dir))


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's correlations between rides, temperature, feels-like temperature, humidity and wind."""
    return correlate_weather(load_messages(spark, data_dir))


def expected_rides_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected rides per station for each hour of the weather forecast."""
    return predict_rides_from_weather(
        load_messages(spark, data_dir), read_table(spark, data_dir, "weather_outlook")
    )
