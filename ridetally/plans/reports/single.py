"""Compute a single report from text files and write it to one result file.

OUTPUT/part-00000               key-value result lines
OUTPUT/_scan/kind=quarantine    rejected input lines
OUTPUT/_scan/kind=tallies       row count and total for each result line
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.plans.reports import definitions
from ridetally.plans.reports.definitions import Report
from ridetally.plans.reports.scan import SCAN_FOLDER, save_scan
from ridetally.sources.folders import publishing
from ridetally.sources.pair_files import (
    RESULT_FILE,
    parse_pair_line,
    read_numbered_lines,
    write_pair_file,
)
from ridetally.sources.tables import read_table
from ridetally.sources.text_files import read_lines, restored_files
from ridetally.sources.workspace import new_folder


def run_report(
    spark: SparkSession,
    report: Report,
    input_path: str,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Compute a report from text files, write it to the new directory `output_dir` and return its rows.

    Lines rejected by the report are quarantined. With `strict`, the first rejected line
    raises `BadLineError` instead, and nothing is saved.
    """
    save_report(read_lines(spark, input_path), report, output_dir, strict)
    return read_report(spark, report, output_dir).drop("line")


def save_report(
    lines: DataFrame, report: Report, output_dir: str, strict: bool = False
) -> None:
    """Write a report from any DataFrame with a `line` column. Quarantined rows retain the other columns."""
    with publishing(lines.sparkSession, output_dir) as staging_dir:
        aggregates = save_scan(
            lines, [report], f"{staging_dir}/{SCAN_FOLDER}", strict=strict
        )
        write_pair_file(
            report.result(aggregates), report.keys, report.measure, staging_dir
        )


def read_report(spark: SparkSession, report: Report, output_dir: str) -> DataFrame:
    """Read a saved report into typed columns, followed by the raw `line` each row was parsed from."""
    raw_lines = spark.read.text(f"{output_dir}/{RESULT_FILE}")
    columns = parse_pair_line(
        F.col("value"), report.keys, report.measure, report.measure_type
    )
    return raw_lines.select(*columns, F.col("value").alias("line"))


def count_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rides by hour of day."""
    return _run_on_restored_files(spark, data_dir, definitions.COUNT_PER_HOUR)


def avg_per_hour_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rides by hour of day and temperature class."""
    return _run_on_restored_files(spark, data_dir, definitions.AVG_PER_HOUR_TEMP)


def avg_per_hour_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rides by hour of day and wind class."""
    return _run_on_restored_files(spark, data_dir, definitions.AVG_PER_HOUR_WIND)


def avg_per_day_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hourly rides by weekday and raw holiday flag."""
    return _run_on_restored_files(spark, data_dir, definitions.AVG_PER_DAY_HOLIDAY)


def avg_per_day_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hourly rides by weekday and season."""
    return _run_on_restored_files(spark, data_dir, definitions.AVG_PER_DAY_SEASON)


def avg_per_month_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hourly rides by month of year and raw weekend flag."""
    return _run_on_restored_files(spark, data_dir, definitions.AVG_PER_MONTH_WEEKEND)


def pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly totals and return the result file's numbered lines in file order."""
    return read_numbered_lines(
        spark, _save_from_table(spark, data_dir, definitions.COUNT_PER_HOUR)
    )


def mean_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the means by month and weekend flag, and return each result line with its parsed values."""
    report = definitions.AVG_PER_MONTH_WEEKEND
    return read_report(spark, report, _save_from_table(spark, data_dir, report))


def _run_on_restored_files(
    spark: SparkSession, data_dir: str, report: Report
) -> DataFrame:
    with restored_files(read_table(spark, data_dir, "ride_lines")) as input_path:
        return run_report(spark, report, input_path, new_folder(spark, report.name))


def _save_from_table(spark: SparkSession, data_dir: str, report: Report) -> str:
    output_dir = new_folder(spark, report.name)
    lines = read_table(spark, data_dir, "ride_lines").select(
        "file_id", "line_no", "line"
    )
    save_report(lines, report, output_dir)
    return output_dir
