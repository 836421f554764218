"""Update a report incrementally as files arrive, keeping a cumulative snapshot (edition) per arrival quarter.

STORE/ledger      aggregates per quarter and the IDs of the processed files
STORE/editions    report snapshots as of the end of each quarter
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.functions.calendar import quarter_start
from ridetally.operators.lines import filter_data_lines, where_parsed, with_labels
from ridetally.plans.reports.definitions import (
    AVG_PER_HOUR_TEMP,
    TOTAL,
    Report,
    merge_count_and_total,
    count_and_total,
    mean_count,
)
from ridetally.sources.tables import read_table
from ridetally.sources.versioned import VersionedTable
from ridetally.sources.workspace import new_folder


class IncrementalReport:
    """Adds complete files to a stored report without rereading earlier files.

    Updates are idempotent: aggregates and file IDs are appended to the ledger in one commit, and
    processed files are skipped. A run can be interrupted, retried or given old files without double-counting.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, report: Report = AVG_PER_HOUR_TEMP
    ):
        self.report = report
        key_schema = ", ".join(f"{key} string" for key in report.keys)
        self.ledger = VersionedTable(
            spark,
            f"{store_dir}/ledger",
            f"quarter date, file_id bigint, {key_schema}, row_count bigint, total_count bigint",
        )
        self.editions = VersionedTable(
            spark,
            f"{store_dir}/editions",
            f"edition date, {key_schema}, line_count bigint, avg_count double",
        )

    def add_files(self, lines: DataFrame) -> None:
        """Aggregate files not yet recorded in the ledger and republish all snapshots."""
        lines = lines.withColumn("quarter", quarter_start(F.col("received_at")))
        labelled = with_labels(filter_data_lines(lines), ["cnt", *self.report.keys])
        valid_lines = where_parsed(labelled, ~self.report.rejects())
        group_keys = ("quarter", *self.report.keys)
        files = lines.select("quarter", "file_id").distinct()
        processed = self.ledger.read()
        if (
            self.ledger.version
            and not files.join(processed, "file_id", "left_semi").isEmpty()
        ):
            # Only batches with already processed files need per-file aggregates, which keep the join small and avoid skew.
            file_aggregates = valid_lines.groupBy("file_id", *group_keys).agg(
                *count_and_total()
            )
            aggregates = (
                file_aggregates.join(processed, "file_id", "left_anti")
                .groupBy(*group_keys)
                .agg(*merge_count_and_total())
            )
            files = files.join(processed, "file_id", "left_anti")
        else:
            aggregates = valid_lines.groupBy(*group_keys).agg(*count_and_total())
        self.ledger.append(aggregates.unionByName(files, allowMissingColumns=True))
        self.editions.replace(self._accumulate())

    def _accumulate(self) -> DataFrame:
        """Compute running totals per group and forward-fill them across snapshots until the group's next update."""
        keys = self.report.keys
        ledger = self.ledger.read()
        quarters = ledger.agg(F.collect_set("quarter")).scalar()
        window = Window.partitionBy(*keys).orderBy("quarter")
        return (
            ledger.filter(F.col("file_id").isNull())
            .groupBy(*keys, "quarter")
            .agg(*merge_count_and_total())
            .withColumns(
                {
                    "row_count": F.sum("row_count").over(window),
                    TOTAL: F.sum(TOTAL).over(window),
                    "until": F.lead("quarter").over(window),
                }
            )
            .withColumn("edition", F.explode(quarters))
            .filter("edition >= quarter AND (until IS NULL OR edition < until)")
            .select(
                "edition", *keys, F.col("row_count").alias("line_count"), mean_count()
            )
        )


def incremental_temp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quarterly snapshots of the hour and temperature report, loading the last quarter as a separate batch."""
    lines = read_table(spark, data_dir, "ride_lines")
    (last_quarter,) = lines.agg(quarter_start(F.max("received_at"))).first()
    in_last_quarter = F.col("received_at") >= F.lit(last_quarter).cast("timestamp_ntz")
    report = IncrementalReport(spark, new_folder(spark, "incremental_temp_report"))
    report.add_files(lines.filter(~in_last_quarter))
    report.add_files(lines.filter(in_last_quarter))
    return report.editions.read()
