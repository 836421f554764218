"""Approximate aggregates from sketches and samples, each with a stated error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import month_start, pad_two_digits
from ridetally.operators.messages import (
    filter_complete_messages,
    labelled_messages,
    load_messages,
)
from ridetally.plans.reports.definitions import ALL, AVG_PER_HOUR_TEMP
from ridetally.sources.workspace import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# 2^14 registers: a HyperLogLog sketch takes at most 16 KiB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_percentiles(messages: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate count percentiles per network and hour of day, with a relative rank error of at most `rank_error`."""
    estimates = F.percentile_approx(
        "cnt", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        filter_complete_messages(messages)
        .groupBy("network_id", F.hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES))
        )
        .withColumn("hour", pad_two_digits(F.col("hour")))
    )


def summarize_coverage(messages: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of stations and station-hours per network and month."""
    return (
        messages.filter(F.col("ts").isNotNull())
        .groupBy("network_id", month_start(F.col("ts")).alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("station_id", _SKETCH_BITS).alias("station_sketch"),
            F.hll_sketch_agg(F.xxhash64("station_id", "ts"), _SKETCH_BITS).alias(
                "hour_sketch"
            ),
        )
    )


def roll_up_coverage(summaries: DataFrame) -> DataFrame:
    """Merge the summaries into coverage estimates per network and month, per network, per month and overall."""
    month = F.concat_ws(
        "-",
        F.lpad(F.year("month_start").cast("string"), 4, "0"),
        pad_two_digits(F.month("month_start")),
    )
    estimates = []
    for sketch, name in (
        ("station_sketch", "station_count"),
        ("hour_sketch", "station_hours"),
    ):
        # Union the sketch with itself, because an unmerged sketch's estimate depends on insertion order.
        merged = F.hll_union(F.hll_union_agg(sketch), F.hll_union_agg(sketch))
        estimates.append(F.hll_sketch_estimate(merged).alias(name))
    return (
        summaries.withColumns(
            {"network": F.col("network_id").cast("string"), "month": month}
        )
        .cube("network", "month")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
        .fillna(ALL)
    )


def preview_temp_report(
    messages: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the hour and temperature report from a random `fraction` of the rows, with standard errors."""
    return (
        labelled_messages(
            messages.filter(F.col("t1").isNotNull()).sample(
                fraction=fraction, seed=seed
            )
        )
        .groupBy(*AVG_PER_HOUR_TEMP.keys)
        .agg(
            F.count("*").alias("sample_rows"),
            F.avg("cnt").alias("avg_estimate"),
            (F.stddev_samp("cnt") / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the count per network and hour, for sizing stations."""
    return estimate_percentiles(load_messages(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stations and station-hours covered by the reports, using materialized summaries."""
    return roll_up_coverage(
        materialize(
            summarize_coverage(load_messages(spark, data_dir)), "coverage_summaries"
        )
    )


def sampled_temp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the hour and temperature report on a 10% random sample, with standard errors."""
    return preview_temp_report(load_messages(spark, data_dir))
