"""Upsert hourly station counts from text files, keeping the latest record for each station and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.operators.arrivals import BACKFILL_BATCHES, arrival_batch_index
from ridetally.operators.lines import ARRIVAL_ORDER, filter_data_lines, with_counts
from ridetally.operators.messages import HOUR_KEY
from ridetally.sources.routed import KIND, QUARANTINE, write_routed
from ridetally.sources.tables import read_table
from ridetally.sources.versioned import MonthlyTable
from ridetally.sources.workspace import new_folder, scratch_folder

_COUNTS_KIND = "counts"
_LINEAGE_SCHEMA = "file_id bigint, line_no int, received_at timestamp_ntz"


class FileCounts:
    """A `counts` table, plus a `quarantine` table for lines missing a timestamp or a count.

    Both merges are idempotent and order-independent, so files can arrive in any order and an
    interrupted load can be recovered by reloading its files.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.counts = MonthlyTable(
            spark,
            f"{store_dir}/{_COUNTS_KIND}",
            f"station_id bigint, ts timestamp_ntz, cnt int, {_LINEAGE_SCHEMA}",
            "ts",
        )
        self.quarantine = MonthlyTable(
            spark,
            f"{store_dir}/{QUARANTINE}",
            f"station_id bigint, line string, {_LINEAGE_SCHEMA}",
            "received_at",
        )

    def load(self, lines: DataFrame, batches: int = 1) -> None:
        """Parse the lines once and upsert them, rewriting only the affected monthly partitions.

        A backlog can be split into `batches` by arrival time. Each batch is merged and committed separately.
        """
        count_columns = self.counts.schema.names
        is_invalid = F.col("ts").isNull() | F.col("cnt").isNull()
        routed = with_counts(filter_data_lines(lines)).select(
            *count_columns,
            F.when(is_invalid, F.col("line")).alias("line"),
            F.when(is_invalid, QUARANTINE).otherwise(_COUNTS_KIND).alias(KIND),
            arrival_batch_index(lines, "received_at", batches).alias("batch"),
        )
        with scratch_folder(self.spark, "parsed_files") as staging_dir:
            parsed = write_routed(
                routed, staging_dir, [_COUNTS_KIND, QUARANTINE], partition_by=["batch"]
            )
            self.quarantine.merge(
                parsed.read(QUARANTINE, self.quarantine.schema.names), _merge_distinct
            )
            counts = parsed.read(_COUNTS_KIND, [*count_columns, "batch"])
            for batch in range(batches):
                self.counts.merge(
                    counts.filter(F.col("batch") == batch).drop("batch"),
                    _merge_latest_delivery,
                )


def _merge_distinct(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).distinct()


def _merge_latest_delivery(stored: DataFrame, new: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*ARRIVAL_ORDER, "cnt")).alias("latest")
    return (
        stored.unionByName(new)
        .groupBy(*HOUR_KEY)
        .agg(latest)
        .select(*HOUR_KEY, "latest.*")
    )


def upsert_ride_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ride files in batches by arrival time and return the latest count for each station and hour."""
    store = FileCounts(spark, new_folder(spark, "upsert_ride_files"))
    store.load(read_table(spark, data_dir, "ride_lines"), batches=BACKFILL_BATCHES)
    return store.counts.read()
