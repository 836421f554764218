"""Backtest the report groupings to find which best predicts a station's future counts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.functions.calendar import DAYS_PER_WEEK
from ridetally.functions.classes import TEMP_CLASSES, WIND_CLASSES
from ridetally.operators.messages import load_readings, weather_classes


def backtest_groupings(readings: DataFrame) -> DataFrame:
    """Return MAE and RMSE per network and method, predicting each reading from its group's historical mean.

    Only readings that every method can predict are scored. The expanding means for all categories use
    one window partitioned by station and hour of day, with at most one reading per day, so all
    methods share a single shuffle and sort.
    """
    predictions = {
        "hour": _expanding_mean(F.col("cnt")),
        "hour_temp": _expanding_category_mean("temp_category", TEMP_CLASSES),
        "hour_wind": _expanding_category_mean("wind_category", WIND_CLASSES),
        "hour_weekday": _expanding_category_mean("weekday", range(DAYS_PER_WEEK)),
    }
    errors = [
        (predicted - F.col("cnt")).alias(method)
        for method, predicted in predictions.items()
    ]
    return (
        readings.filter(F.col("t1").isNotNull() & F.col("wind_speed").isNotNull())
        .withColumns(
            {
                "hour_of_day": F.hour("ts"),
                "weekday": F.weekday("ts"),
                **weather_classes(),
            }
        )
        .select("network_id", *errors)
        .dropna()
        .unpivot("network_id", list(predictions), "method", "error")
        .groupBy("network_id", "method")
        .agg(
            F.count("*").alias("readings"),
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        )
    )


def _expanding_mean(value: Column) -> Column:
    window = Window.partitionBy("station_id", "hour_of_day").orderBy("ts")
    return F.avg(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _expanding_category_mean(column: str, categories: Iterable[str | int]) -> Column:
    """Return the mean count of the preceding readings in the current row's category."""
    conditions = (F.col(column) == category for category in categories)
    return F.coalesce(
        *(
            F.when(matches, _expanding_mean(F.when(matches, F.col("cnt"))))
            for matches in conditions
        )
    )


def report_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the report groupings as predictors, using only earlier readings for each prediction."""
    return backtest_groupings(load_readings(spark, data_dir))
