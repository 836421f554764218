"""SCD Type 2 history of hourly station counts, used to reproduce previously published figures."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.operators.arrivals import arrival_batch_index
from ridetally.operators.corrections import to_decisions
from ridetally.operators.messages import HOUR_KEY, load_messages
from ridetally.sources.tables import read_table
from ridetally.sources.versioned import MonthlyTable
from ridetally.sources.workspace import new_folder

_CHANGE_COLUMNS = (*HOUR_KEY, "valid_from", "origin", "claim_id", "cnt")
_BACKFILL_RUNS = 2


class CountHistory:
    """The validity periods of each count, partitioned by event month.

    Messages and valid corrections are change events for a station and hour. The `claims` table has a row
    for every event that took effect; those that start a period carry its `version` and `valid_to`. The rest,
    such as deletions, are retained because late-arriving events may fall between them. New input cannot make
    a discarded event effective, so `add` is idempotent and order-independent. Each call is a single commit.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        schema = """
            station_id bigint, ts timestamp_ntz, version int, cnt int, origin string,
            valid_from timestamp_ntz, valid_to timestamp_ntz, claim_id bigint"""
        self.claims = MonthlyTable(spark, store_dir, schema, "ts")

    def add(self, messages: DataFrame, corrections: DataFrame) -> None:
        """Merge messages and corrections into the affected monthly partitions."""
        self.claims.merge(
            _build_change_events(messages, corrections), _merge_effective_changes
        )

    def periods(self) -> DataFrame:
        """Return each maximal period with an unchanged count. `valid_to` is exclusive, and null for current rows."""
        return self.claims.read().filter(F.col("version").isNotNull()).drop("claim_id")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the counts that were valid at the given wall-clock timestamp."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        is_effective = (F.col("valid_from") <= as_of_ts) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
        )
        return self.periods().filter(is_effective).select(*HOUR_KEY, "cnt")


def _build_change_events(messages: DataFrame, corrections: DataFrame) -> DataFrame:
    valid_count = F.when(F.col("cnt") >= 0, F.col("cnt"))
    feed_events = messages.filter(F.col("ts").isNotNull()).select(
        *HOUR_KEY, "received_at", F.lit("feed"), "reading_id", valid_count
    )
    correction_events = to_decisions(corrections).select(
        *HOUR_KEY,
        "decision.issued_at",
        F.lit("correction"),
        "decision.correction_id",
        "decision.cnt",
    )
    return feed_events.union(correction_events).toDF(*_CHANGE_COLUMNS)


def _merge_effective_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge change events, keep those that took effect, and recompute their validity periods.

    Simultaneous events are combined before the shuffle, so each window scans only one row per `valid_from`.
    """
    window = Window.partitionBy(*HOUR_KEY).orderBy("valid_from")
    event = F.col("claim")
    previous_event = F.col("earlier")
    count_changed = ~event["cnt"].eqNullSafe(previous_event["cnt"])
    starts_period = count_changed & event["cnt"].isNotNull()
    next_changed_at = F.expr("lead(changed_at) IGNORE NULLS").over(window)
    return (
        stored.select(*_CHANGE_COLUMNS)
        .union(new)
        .groupBy(*HOUR_KEY, "valid_from")
        .agg(F.max(_precedence_key()).alias("claim"))
        .withColumn(
            "earlier",
            F.max(event).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(previous_event.isNull() | (event > previous_event))
        .withColumn("changed_at", F.when(count_changed, F.col("valid_from")))
        .select(
            *HOUR_KEY,
            "valid_from",
            "claim.*",
            F.when(starts_period, F.count_if(starts_period).over(window))
            .cast("int")
            .alias("version"),
            F.when(starts_period, next_changed_at).alias("valid_to"),
        )
    )


def _precedence_key() -> Column:
    """Return a struct that sorts events by ascending precedence.

    Messages have a null `issued_at` and nulls sort first, so corrections take precedence over messages.
    """
    issued_at = F.when(F.col("origin") == "correction", F.col("valid_from")).alias(
        "issued_at"
    )
    return F.struct(issued_at, "claim_id", "origin", "cnt")


def count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history in two runs by arrival time and return every count version with its validity period."""
    history = CountHistory(spark, new_folder(spark, "count_history"))
    messages = load_messages(spark, data_dir)
    corrections = read_table(spark, data_dir, "count_corrections")
    message_run = arrival_batch_index(messages, "received_at", _BACKFILL_RUNS)
    correction_run = arrival_batch_index(corrections, "issued_at", _BACKFILL_RUNS)
    for run in range(_BACKFILL_RUNS):
        history.add(
            messages.filter(message_run == run),
            corrections.filter(correction_run == run),
        )
    return history.periods()
