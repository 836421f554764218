"""Line-level report labels, for tracing a reported value back to its source lines.

A label is null if its source field is invalid. Only the requested labels are computed.
"""

from pyspark.sql import DataFrame, SparkSession

from ridetally.operators.lines import filter_data_lines, with_labels
from ridetally.sources.tables import read_table


def label_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count and six derived labels for each data line."""
    labels = (
        "cnt",
        "hour",
        "month",
        "day_of_week",
        "temp_category",
        "wind_category",
        "season",
    )
    return _read_line_labels(spark, data_dir, *labels)


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour for each data line, as it appears in the source."""
    return _read_line_labels(spark, data_dir, "hour")


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month for each data line, as it appears in the source."""
    return _read_line_labels(spark, data_dir, "month")


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English weekday name for each data line."""
    return _read_line_labels(spark, data_dir, "day_of_week")


def temp_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature class for each data line."""
    return _read_line_labels(spark, data_dir, "temp_category")


def wind_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind class for each data line."""
    return _read_line_labels(spark, data_dir, "wind_category")


def season_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season name for each data line."""
    return _read_line_labels(spark, data_dir, "season")


def _read_line_labels(spark: SparkSession, data_dir: str, *labels: str) -> DataFrame:
    lines = read_table(spark, data_dir, "ride_lines")
    return with_labels(filter_data_lines(lines), labels).select(
        "file_id", "line_no", *labels
    )
