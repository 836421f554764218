"""Compute the reports from the typed live feed instead of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.operators.messages import labelled_messages, load_messages, load_readings
from ridetally.plans.reports.definitions import (
    GROUP_COLUMNS,
    MEAN,
    REPORTS,
    TOTAL,
    mean_count,
    aggregate_reports,
)


def aggregate_messages(messages: DataFrame) -> DataFrame:
    """Compute the count, total and mean per report and group. A missing label only affects reports that use it."""
    return aggregate_reports(labelled_messages(messages), REPORTS).select(
        "*", mean_count()
    )


def report_with_standard_errors(readings: DataFrame) -> DataFrame:
    """Compute the five mean reports with a `std_error` per mean, which is null for single-station groups.

    Readings from the same station are correlated, so treating them as independent would greatly
    underestimate the error. Standard errors are instead clustered by station, using the residual
    between each station's total and the overall mean multiplied by its reading count.
    """
    # Repartition by station and month so readings are pre-aggregated before being exploded per report.
    labelled = labelled_messages(readings).repartition("station_id", "month")
    station_aggregates = aggregate_reports(
        labelled,
        [report for report in REPORTS if report.measure == MEAN],
        by=["station_id"],
    )
    total = F.col(TOTAL)
    row_count = F.col("row_count")
    mean = F.sum(total) / F.sum(row_count)
    variance = (
        F.var_pop(total)
        - 2 * mean * F.covar_pop(total, row_count)
        + mean * mean * F.var_pop(row_count)
    )
    std_error = F.sqrt(
        F.try_divide(F.greatest(variance, F.lit(0.0)), F.count("*") - 1)
    ) / F.avg(row_count)
    return station_aggregates.groupBy(*GROUP_COLUMNS).agg(
        F.count("*").alias("station_count"),
        F.sum(row_count).alias("readings"),
        mean.alias(MEAN),
        std_error.alias("std_error"),
    )


def feed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six reports from the live feed in a single pass."""
    return aggregate_messages(load_messages(spark, data_dir))


def report_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's mean reports with standard errors, to separate real differences from station-mix effects."""
    return report_with_standard_errors(load_readings(spark, data_dir))
