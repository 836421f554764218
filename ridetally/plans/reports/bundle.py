"""Compute all six reports in a restartable run that reads the input once.

    OUTPUT/_scan                  aggregates and quarantined lines for all reports
    OUTPUT/NAME/part-00000        key-value lines for each report

Each directory is published atomically, so its presence marks that step as complete.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.plans.reports.definitions import (
    GROUP_COLUMNS,
    REPORTS,
    TOTAL,
    mean_count,
)
from ridetally.plans.reports.scan import SCAN_FOLDER, read_aggregates, save_scan
from ridetally.sources import folders
from ridetally.sources.pair_files import write_pair_file
from ridetally.sources.tables import read_table
from ridetally.sources.text_files import read_lines, restored_files
from ridetally.sources.workspace import new_folder

_RUN_METADATA_FILE = "_run"


def run_all_reports(
    spark: SparkSession, input_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write any reports missing from `output_dir` and return the rows of all six.

    A restart resumes from the saved scan without rereading the input, so all reports cover the
    same lines even if more files have since arrived.
    """
    _ensure_scan(spark, input_path, f"{output_dir}/{SCAN_FOLDER}", strict)
    aggregates = read_aggregates(spark, output_dir)
    completed = folders.list_names(spark, output_dir)
    for report in REPORTS:
        if report.name not in completed:
            with folders.publishing(
                spark, f"{output_dir}/{report.name}"
            ) as staging_dir:
                write_pair_file(
                    report.result(aggregates), report.keys, report.measure, staging_dir
                )

    is_total = F.col("report").isin(
        [report.name for report in REPORTS if report.measure == TOTAL]
    )
    return aggregates.select(
        *GROUP_COLUMNS,
        F.col("row_count").alias("line_count"),
        F.when(is_total, F.col(TOTAL).cast("double"))
        .otherwise(mean_count())
        .alias("result"),
    )


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six reports in one restartable run, returning one row per report and group."""
    with restored_files(read_table(spark, data_dir, "ride_lines")) as input_path:
        return run_all_reports(spark, input_path, new_folder(spark, "all_reports"))


def _ensure_scan(
    spark: SparkSession, input_path: str, scan_dir: str, strict: bool
) -> None:
    run_metadata = f"{'strict' if strict else 'lenient'} run of {input_path}"
    if folders.exists(spark, scan_dir):
        saved_metadata = folders.read_metadata_file(
            spark, f"{scan_dir}/{_RUN_METADATA_FILE}"
        )
        if saved_metadata != run_metadata:
            raise FileExistsError(
                f"{scan_dir} belongs to a {saved_metadata}, not to a {run_metadata}"
            )
        return
    with folders.publishing(spark, scan_dir) as staging_dir:
        save_scan(read_lines(spark, input_path), REPORTS, staging_dir, strict=strict)
        folders.write_note(spark, f"{staging_dir}/{_RUN_METADATA_FILE}", run_metadata)
