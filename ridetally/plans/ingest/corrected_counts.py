"""Apply staff corrections to the feed's hourly counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import month_start
from ridetally.operators.corrections import (
    DECISION_TYPE,
    corrected_count,
    get_latest_decisions,
    is_valid_correction,
)
from ridetally.operators.messages import HOUR_KEY, load_readings
from ridetally.sources.tables import SCHEMAS, read_table
from ridetally.sources.versioned import MonthlyTable, VersionedTable
from ridetally.sources.workspace import new_folder


class CorrectedCounts:
    """An hourly counts table supporting upserts and deletes, with a `quarantine` for invalid corrections.

    Each row stores the feed's count alongside the decision that overrides it, including deletes.
    Merges are therefore idempotent, and a stale correction never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        schema = f"station_id bigint, ts timestamp_ntz, feed_cnt int, decision {DECISION_TYPE}"
        self.hours = MonthlyTable(spark, f"{store_dir}/hours", schema, "ts")
        self.quarantine = VersionedTable(
            spark, f"{store_dir}/quarantine", SCHEMAS["count_corrections"]
        )

    def store_readings(self, readings: DataFrame) -> None:
        """Replace the feed counts with `readings`, preserving previously merged decisions."""
        existing_decisions = (
            self.hours.read().filter(F.col("decision").isNotNull()).drop("feed_cnt")
        )
        feed_counts = readings.select(*HOUR_KEY, F.col("cnt").alias("feed_cnt"))
        self.hours.replace(feed_counts.join(existing_decisions, list(HOUR_KEY), "full"))

    def merge(self, corrections: DataFrame) -> None:
        """Apply corrections in one commit, rewriting only the affected monthly partitions."""
        invalid = corrections.filter(~is_valid_correction())
        self.quarantine.replace(self.quarantine.read().unionByName(invalid).distinct())
        self.hours.merge(get_latest_decisions(corrections), _merge_latest_corrections)

    def read(self) -> DataFrame:
        """Return the effective counts, each with its `origin` and the ID of any applied correction."""
        feed_count = F.col("feed_cnt")
        decision = F.col("decision")
        origin = (
            F.when(decision.isNull(), "feed")
            .when(feed_count.isNull(), "inserted")
            .otherwise("updated")
        )
        return (
            self.hours.read()
            .select(
                *HOUR_KEY,
                corrected_count(feed_count, decision).alias("cnt"),
                origin.alias("origin"),
                "decision.correction_id",
            )
            .filter(F.col("cnt").isNotNull())
        )


def _merge_latest_corrections(stored: DataFrame, decided: DataFrame) -> DataFrame:
    merged = stored.join(
        decided.withColumnRenamed("decision", "incoming"), list(HOUR_KEY), "full"
    )
    return merged.withColumn("decision", F.greatest("decision", "incoming"))


def restate_monthly_totals(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute totals before and after corrections for each station and month with a changed count."""
    count_before = F.col("cnt")
    count_after = corrected_count(count_before, F.col("decision"))
    return (
        readings.join(get_latest_decisions(corrections), list(HOUR_KEY), "full")
        .groupBy("station_id", month_start(F.col("ts")).alias("month_start"))
        .agg(
            F.count_if(~count_before.eqNullSafe(count_after)).alias("changed_hours"),
            F.zeroifnull(F.sum(count_before)).alias("total_before"),
            F.zeroifnull(F.sum(count_after)).alias("total_after"),
        )
        .filter(F.col("changed_hours") > 0)
    )


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly counts, merge staff updates, inserts and deletes, and return the result."""
    counts = CorrectedCounts(spark, new_folder(spark, "merge_corrections"))
    counts.store_readings(load_readings(spark, data_dir))
    counts.merge(read_table(spark, data_dir, "count_corrections"))
    return counts.read()


def restated_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and restated totals for each station and month affected by corrections."""
    return restate_monthly_totals(
        load_readings(spark, data_dir), read_table(spark, data_dir, "count_corrections")
    )
