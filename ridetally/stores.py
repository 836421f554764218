"""Registry of the jobs that write or update persistent outputs.

Each job reads the standard tables in `data_dir`, which may contain only incremental data, and writes
its output to `store_dir`.
"""

from datetime import date

from pyspark.sql import SparkSession

from ridetally.operators.messages import load_messages, load_readings
from ridetally.plans.demand.estimates import summarize_coverage
from ridetally.plans.ingest.compaction import CompactedFeed
from ridetally.plans.ingest.corrected_counts import CorrectedCounts
from ridetally.plans.ingest.export import export_readings
from ridetally.plans.ingest.file_counts import FileCounts
from ridetally.plans.ingest.history import CountHistory
from ridetally.plans.ingest.typed_rides import save_typed_rides
from ridetally.plans.models.demand import DemandModel, pack_station_days
from ridetally.plans.models.outages import estimate_outages
from ridetally.plans.reports.by_network import save_network_reports
from ridetally.plans.reports.consolidated import SOURCE_TABLES, save_consolidated
from ridetally.plans.reports.definitions import COUNT_PER_HOUR
from ridetally.plans.reports.incremental import IncrementalReport
from ridetally.sources.tables import read_table
from ridetally.sources.workspace import materialize


def typed_rides(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Write valid lines to a typed table and quarantine invalid ones, in a new folder."""
    save_typed_rides(read_table(spark, data_dir, "ride_lines"), store_dir)


def network_reports(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Write hourly totals to a new folder, with one result file per network."""
    save_network_reports(
        read_table(spark, data_dir, "ride_lines"), COUNT_PER_HOUR, store_dir
    )


def text_export(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Export the feed as ride files to a new folder."""
    export_readings(load_readings(spark, data_dir), store_dir)


def coverage_summaries(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Write monthly sketches of each network's stations and hours to a new folder."""
    summarize_coverage(load_messages(spark, data_dir)).write.parquet(store_dir)


def trained_model(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Train the demand model on all readings and save it to a new folder."""
    DemandModel.train(
        materialize(pack_station_days(load_readings(spark, data_dir)), "days"),
        store_dir,
    )


def consolidated_hours(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Consolidate all sources into one count per station and hour, and quarantine the rest, in a new folder."""
    save_consolidated(
        *(read_table(spark, data_dir, name) for name in SOURCE_TABLES), store_dir
    )


def outages(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Write the estimated outages and the rejected candidate intervals to a new folder."""
    estimate_outages(
        load_readings(spark, data_dir), f"{store_dir}/set_aside"
    ).write.parquet(f"{store_dir}/outages")


def count_history(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Add messages and corrections to the change history of hourly counts."""
    corrections_df = read_table(spark, data_dir, "count_corrections")
    CountHistory(spark, store_dir).add(load_messages(spark, data_dir), corrections_df)


def file_counts(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Upsert counts from ride lines; later deliveries replace earlier ones."""
    FileCounts(spark, store_dir).load(read_table(spark, data_dir, "ride_lines"))


def temp_editions(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Incrementally update the quarterly hour and temperature reports with new files."""
    IncrementalReport(spark, store_dir).add_files(
        read_table(spark, data_dir, "ride_lines")
    )


def compacted_feed(
    spark: SparkSession, data_dir: str, store_dir: str, month: date | None = None
) -> None:
    """Compact the whole feed, or reprocess a single month."""
    feed = CompactedFeed(spark, store_dir)
    messages = load_messages(spark, data_dir)
    if month:
        feed.redo_month(messages, month)
    else:
        feed.rebuild(messages)


def feed_counts(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Store the whole feed's counts as the baseline for corrections."""
    CorrectedCounts(spark, store_dir).store_readings(load_readings(spark, data_dir))


def corrections(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Merge corrections into a store created by feed_counts."""
    CorrectedCounts(spark, store_dir).merge(
        read_table(spark, data_dir, "count_corrections")
    )


STORES = {
    job.__name__: job
    for job in (
        typed_rides,
        network_reports,
        text_export,
        coverage_summaries,
        trained_model,
        consolidated_hours,
        outages,
        count_history,
        file_counts,
        temp_editions,
        compacted_feed,
        feed_counts,
        corrections,
    )
}
