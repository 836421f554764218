"""Streaming jobs that process raw text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridetally.plans.ingest.typed_rides import OUTPUT_COLUMNS, RIDES, route_lines
from ridetally.plans.reports.definitions import (
    COUNT_PER_HOUR,
    GROUP_COLUMNS,
    AGGREGATE_SCHEMA,
    Report,
    merge_count_and_total,
)
from ridetally.plans.reports.scan import QUARANTINE_SCHEMA, AGGREGATES, save_scan
from ridetally.sources import folders
from ridetally.sources.routed import KIND, QUARANTINE, route_folder
from ridetally.sources.versioned import MONTH_COLUMNS, VersionedTable
from ridetally.streaming.inputs import LINES, TEXT_FILES
from ridetally.streaming.job import StreamJob, publish_changes
from ridetally.streaming.replay import replay


class LiveReport(StreamJob):
    """Updates a report as text files arrive by merging each batch's aggregates into the stored totals."""

    inputs = (TEXT_FILES,)

    def __init__(
        self, spark: SparkSession, output_dir: str, report: Report = COUNT_PER_HOUR
    ):
        super().__init__(spark, output_dir)
        self.report = report
        self.tallies = VersionedTable(
            spark, f"{output_dir}/{AGGREGATES}", AGGREGATE_SCHEMA
        )
        self._scans = f"{output_dir}/scans"

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {AGGREGATES: publish_changes(lines, self.tallies, self._publish)}

    def result(self) -> DataFrame:
        report_df = self.report.result(self.tallies.read(), by=["row_count"])
        return report_df.select(
            *self.report.keys,
            F.col("row_count").alias("line_count"),
            self.report.measure,
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines, each with the id of the `batch` it arrived in."""
        schema = f"source_file string, {QUARANTINE_SCHEMA}, batch bigint, {KIND} string"
        return (
            self._read_appended(self._scans, schema)
            .filter(F.col(KIND) == QUARANTINE)
            .drop(KIND)
        )

    def _publish(self, lines: DataFrame, batch_id: int) -> None:
        scan_dir = f"{self._scans}/batch={batch_id}"
        if not folders.exists(self.spark, scan_dir):
            with folders.publishing(self.spark, scan_dir) as staging_dir:
                save_scan(lines, [self.report], staging_dir)
        batch_agg_df = self.spark.read.schema(AGGREGATE_SCHEMA).parquet(
            route_folder(scan_dir, AGGREGATES)
        )
        self.tallies.replace(
            self.tallies.read()
            .union(batch_agg_df)
            .groupBy(*GROUP_COLUMNS)
            .agg(*merge_count_and_total()),
            batch_id,
        )


class LineIngest(StreamJob):
    """Validates incoming lines and routes them to `lines/kind=rides` or `lines/kind=quarantine`.

    Both are partitions of one file sink, whose metadata log commits each batch atomically and exactly once.
    """

    inputs = (LINES,)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.path = f"{output_dir}/lines"

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        routed_df = route_lines(lines).drop(*MONTH_COLUMNS)
        return {
            "lines": routed_df.writeStream.format("parquet")
            .partitionBy(KIND)
            .option("path", self.path)
        }

    def stored(self, kind: str) -> DataFrame:
        """Return the committed rows of the typed table (`rides`) or the `quarantine`."""
        schema = route_lines(self.spark.createDataFrame([], LINES.schema())).schema
        return (
            self._read_appended(self.path, schema)
            .filter(F.col(KIND) == kind)
            .select(*OUTPUT_COLUMNS[kind])
        )

    def result(self) -> DataFrame:
        """Return each file's accepted and rejected line counts and the sum of `cnt` over its accepted lines."""
        return (
            self.stored(RIDES)
            .unionByName(self.stored(QUARANTINE), allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                F.count("cnt").alias("accepted_lines"),
                F.count("bad_fields").alias("rejected_lines"),
                F.zeroifnull(F.sum("cnt")).alias("total_count"),
            )
        )


def stream_count_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals computed incrementally from a stream of text files."""
    return replay(spark, data_dir, LiveReport)


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines into the typed and quarantine tables and return reconciliation counts per file."""
    return replay(spark, data_dir, LineIngest)
