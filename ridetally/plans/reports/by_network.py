"""Compute a report for all networks at once, writing one result file per network to `OUTPUT/network_id=N/`."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.plans.reports.definitions import COUNT_PER_HOUR, Report
from ridetally.plans.reports.scan import SCAN_FOLDER, read_aggregates, save_scan
from ridetally.sources.folders import publishing
from ridetally.sources.pair_files import write_pair_files
from ridetally.sources.tables import read_table
from ridetally.sources.workspace import new_folder


def save_network_reports(
    lines: DataFrame, report: Report, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write `report`, partitioned by network, to the new directory `output_dir` and return the saved rows."""
    spark = lines.sparkSession
    partition_cols = ["network_id"]
    with publishing(spark, output_dir) as staging_dir:
        aggregates = save_scan(
            lines, [report], f"{staging_dir}/{SCAN_FOLDER}", partition_cols, strict
        )
        write_pair_files(
            report.result(aggregates, partition_cols),
            "network_id",
            report.keys,
            report.measure,
            staging_dir,
        )
    return report.result(
        read_aggregates(spark, output_dir, "network_id bigint"), partition_cols
    )


def count_per_hour_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total rides by network and hour of day, writing one result file per network."""
    lines = read_table(spark, data_dir, "ride_lines").select(
        "network_id", "file_id", "line_no", "line"
    )
    totals = save_network_reports(
        lines, COUNT_PER_HOUR, new_folder(spark, "count_per_hour_by_network")
    )
    return totals.join(
        read_table(spark, data_dir, "networks"), "network_id", "left"
    ).select("network_id", "hour", "network_name", "total_count")
