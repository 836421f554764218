"""Detailed breakdowns of the report means: a demand cube, weekly profiles and distribution statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import HOURS_PER_DAY, WEEKDAY_NAMES, pad_two_digits
from ridetally.functions.numbers import sum_squared_deviations
from ridetally.operators.groups import with_cumulative_weight
from ridetally.operators.messages import (
    filter_complete_messages,
    labelled_messages,
    load_messages,
)
from ridetally.plans.reports.definitions import (
    ALL,
    AVG_PER_HOUR_TEMP,
    merge_count_and_total,
    count_and_total,
    mean_count,
)
from ridetally.sources.workspace import materialize

CUBE_DIMENSIONS = ("hour", "day_of_week", "season", "temp_category", "wind_category")
UNKNOWN = "unknown"
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def build_demand_cube(messages: DataFrame) -> DataFrame:
    """Compute the count, total and mean for every subset of the five dimensions.

    Pre-aggregating to the finest grain (at most 13,440 rows) avoids expanding each message 32 times.
    """
    return (
        labelled_messages(messages)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*count_and_total())
        .fillna(UNKNOWN)
        .cube(*CUBE_DIMENSIONS)
        .agg(*merge_count_and_total())
        .fillna(ALL)
        .select("*", mean_count())
    )


def build_weekly_profile(messages: DataFrame) -> DataFrame:
    """Pivot the mean count by weekday, with 24 rows per network, including hours without data."""
    hourly_totals = (
        filter_complete_messages(messages)
        .groupBy(
            "network_id", F.hour("ts").alias("hour"), F.weekday("ts").alias("weekday")
        )
        .agg(*count_and_total())
    )
    weekday_means = [
        F.max(F.when(F.col("weekday") == weekday, mean_count())).alias(name.lower())
        for weekday, name in enumerate(WEEKDAY_NAMES)
    ]
    return (
        hourly_totals.groupBy("network_id", "hour")
        .agg(
            F.struct(F.sum("row_count").alias("row_count"), *weekday_means).alias(
                "week"
            )
        )
        .groupBy("network_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "week"))).alias(
                "by_hour"
            )
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))))
        .withColumn("week", F.try_element_at("by_hour", "hour"))
        .select("network_id", pad_two_digits(F.col("hour")).alias("hour"), "week.*")
        .fillna({"row_count": 0})
    )


def compute_distribution_stats(messages: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and exact quartiles of `cnt` per hour and temperature category.

    All statistics are derived from a frequency table, which avoids sorting the messages.
    """
    keys = AVG_PER_HOUR_TEMP.keys
    count, frequency = F.col("cnt"), F.col("count")
    labelled = labelled_messages(messages.filter(F.col("t1").isNotNull()))
    frequencies = materialize(
        labelled.groupBy(*keys, "cnt").count(), "count_frequencies"
    )
    # Each half of a 32-bit count has at most 65,536 values, bounding the windows within and across buckets.
    cumulative_frequencies = with_cumulative_weight(
        frequencies, keys, count, F.shiftright(count, 16), frequency
    )
    row_count = F.sum(frequency)
    return cumulative_frequencies.groupBy(*keys).agg(
        row_count.alias("row_count"),
        (F.sum(count * frequency) / row_count).alias("avg_count"),
        F.sqrt(
            F.try_divide(sum_squared_deviations(count, frequency), row_count - 1)
        ).alias("std_dev"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
    )


def _quantile(probability: float) -> Column:
    """Aggregate cumulative frequencies into a linearly interpolated quantile of `cnt`."""
    position = probability * (F.col("weight_total") - 1)
    lower, upper = (
        F.max(F.when(F.col("weight_before") <= rank, F.col("cnt"))).cast("double")
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and means by hour, weekday, season, temperature and wind category, with all subtotals."""
    return build_demand_cube(load_messages(spark, data_dir))


def week_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's mean rides, with one row per hour and one column per weekday."""
    return build_weekly_profile(load_messages(spark, data_dir))


def count_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispersion of counts around each mean in the hour and temperature report."""
    return compute_distribution_stats(load_messages(spark, data_dir))
