"""Streaming alerts on the live feed. Late and revised messages can raise or retract alerts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridetally.functions.calendar import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    epoch_day,
    hour_at,
    hour_number,
)
from ridetally.functions.numbers import array_sum
from ridetally.operators.messages import latest_count_per_slot
from ridetally.operators.series import block_index
from ridetally.sources.versioned import KeyedTable
from ridetally.streaming.inputs import COUNTS, MESSAGES
from ridetally.streaming.job import StreamJob, publish_changes
from ridetally.streaming.replay import replay

SILENCE_HOURS = 6
# Sentinel timestamps for the start of the gap before a station's first message and the end of an open gap.
_DAWN = "TIMESTAMP_NTZ '0001-01-01'"
_NEVER = "TIMESTAMP_NTZ '9999-12-31'"
_SESSION_COLUMNS = ("station_id", "first_heard_at", "last_heard_at")

# A surge is a count that is at least SURGE_MIN_COUNT and exceeds SURGE_FACTOR times the mean for the same
# hour over the previous seven days. At least SURGE_MIN_HISTORY of those days must have a reading.
SURGE_FACTOR = 3
SURGE_MIN_COUNT = 20
SURGE_MIN_HISTORY = 4


class SilentStations(StreamJob):
    """Alerts for inactivity gaps of more than six hours, measured by the feed's `received_at` timestamps.

    Only gaps are stored, not arrivals: those over the threshold, the one before a station's first message
    and the open one after its last. An arrival can only shorten or split the gap that contains it. Gaps are
    partitioned by end month, so a micro-batch prunes the partitions before its earliest arrival and
    upserts only the gaps that changed.
    """

    inputs = (MESSAGES.only("station_id", "received_at"),)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.alerts = KeyedTable(
            spark,
            f"{output_dir}/alerts",
            "station_id bigint, last_heard_at timestamp_ntz, heard_again_at timestamp_ntz",
            ["station_id", "heard_again_at"],
            live="last_heard_at IS NOT NULL",
            dated_by="heard_again_at",
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"alerts": publish_changes(messages, self.alerts, self._publish)}

    def result(self) -> DataFrame:
        """Return all alerts. Open ones have a null `heard_again_at` and are measured up to the latest arrival."""
        gaps = self.alerts.read().filter(F.col("last_heard_at") > F.expr(_DAWN))
        latest_arrival = (
            self.alerts.read(since=date.max).agg(F.max("last_heard_at")).scalar()
        )
        duration = F.coalesce(F.col("heard_again_at"), latest_arrival) - F.col(
            "last_heard_at"
        )
        return (
            gaps.withColumn(
                "heard_again_at", F.nullif("heard_again_at", F.expr(_NEVER))
            )
            .withColumn("silent_seconds", duration.cast("bigint"))
            .filter(_exceeds_inactivity_threshold(duration))
        )

    def _publish(self, arrivals: DataFrame, batch_id: int) -> None:
        (min_date,) = arrivals.agg(F.min(F.col("received_at").cast("date"))).first()
        # A six-hour bucket cannot contain a gap over the threshold, so reduce to at most four sessions per station-day.
        sessions = arrivals.groupBy(
            "station_id", block_index(hour_number(F.col("received_at")), SILENCE_HOURS)
        ).agg(
            F.min("received_at").alias("first_heard_at"),
            F.max("received_at").alias("last_heard_at"),
        )
        old_gaps = self.alerts.read(since=min_date or date.max).join(
            sessions, "station_id", "left_semi"
        )
        new_gaps = _sessions_to_gaps(
            _gaps_to_sessions(old_gaps).unionByName(sessions.select(*_SESSION_COLUMNS))
        )
        joined_df = new_gaps.join(
            old_gaps.withColumnRenamed("last_heard_at", "stored"),
            self.alerts.keys,
            "full",
        )
        self.alerts.upsert(
            joined_df.filter(~F.col("last_heard_at").eqNullSafe(F.col("stored"))),
            batch_id,
        )


def _exceeds_inactivity_threshold(duration: Column) -> Column:
    return duration > F.lit(timedelta(hours=SILENCE_HOURS))


def _gaps_to_sessions(gaps: DataFrame) -> DataFrame:
    """Return the activity session before each gap. A station's first session spans the pruned partitions."""
    resumed_at = F.lag("heard_again_at").over(
        Window.partitionBy("station_id").orderBy("heard_again_at")
    )
    return gaps.withColumn(
        "first_heard_at", F.coalesce(resumed_at, F.expr(_DAWN))
    ).select(*_SESSION_COLUMNS)


def _sessions_to_gaps(sessions: DataFrame) -> DataFrame:
    """Return the gaps over the threshold before, between and after each station's sessions. Sessions may overlap."""
    window = Window.partitionBy("station_id").orderBy("first_heard_at", "last_heard_at")
    active_until = F.max("last_heard_at").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    next_gap = F.array(
        active_until, F.coalesce(F.lead("first_heard_at").over(window), F.expr(_NEVER))
    )
    initial_gap = F.when(
        F.row_number().over(window) == 1, F.array(F.expr(_DAWN), "first_heard_at")
    )
    start = F.col("silence")[0]
    end = F.col("silence")[1]
    return (
        sessions.withColumn("around", F.array(initial_gap, next_gap))
        .withColumn("silence", F.explode("around"))
        .filter(_exceeds_inactivity_threshold(end - start))
        .select("station_id", start.alias("last_heard_at"), end.alias("heard_again_at"))
    )


class SurgeAlerts(StreamJob):
    """Alerts for counts far above a station's mean for the same hour over the previous seven days.

    State is keyed by station, hour of day and week, and holds the latest count for each day of that
    week and the previous one. Each message therefore updates two small state entries, each of which
    holds everything needed to compute its week's alerts.
    """

    inputs = (COUNTS,)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = """
            station_id bigint, hour int, week bigint,
            surges array<struct<ts: timestamp_ntz, cnt: int, history_days: int, usual_count: double>>"""
        self.weeks = KeyedTable(
            spark,
            f"{output_dir}/alerts",
            schema,
            ["station_id", "hour", "week"],
            live="size(surges) > 0",
            dated_by=f"date_from_unix_date(int(week * {DAYS_PER_WEEK}))",
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        day = epoch_day(F.col("ts"))
        event_week = F.floor(day / DAYS_PER_WEEK)
        current_week_count = F.when(F.col("slot") >= DAYS_PER_WEEK, F.col("cnt"))
        weekly_df = (
            messages.filter(F.col("ts").isNotNull())
            .withColumn("week", F.explode(F.array(event_week, event_week + 1)))
            .withColumn("slot", day - _first_slot_day())
            .groupBy("station_id", F.hour("ts").alias("hour"), "week")
            .agg(
                latest_count_per_slot(2 * DAYS_PER_WEEK).alias("counts"),
                F.max(current_week_count).alias("highest_ever"),
            )
            # A week whose counts never reached SURGE_MIN_COUNT has no alert to raise or retract.
            .filter(F.col("highest_ever") >= SURGE_MIN_COUNT)
        )
        current_week_slots = F.sequence(
            F.lit(DAYS_PER_WEEK), F.lit(2 * DAYS_PER_WEEK - 1)
        )
        surges = F.array_compact(F.transform(current_week_slots, _surge_at)).alias(
            "surges"
        )
        return {
            "alerts": publish_changes(
                weekly_df.select(*self.weeks.keys, surges),
                self.weeks,
                self.weeks.upsert,
            )
        }

    def result(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        return self.weeks.read().select("station_id", F.inline("surges"))


def _first_slot_day() -> Column:
    return (F.col("week") - 1) * DAYS_PER_WEEK


def _surge_at(slot: Column) -> Column:
    """Return the alert for the day at index `slot` of `counts`, or null if there is no surge."""
    count = F.get("counts", slot)
    trailing_counts = F.slice("counts", slot - DAYS_PER_WEEK + 1, DAYS_PER_WEEK)
    history = F.filter(trailing_counts, lambda cnt: cnt >= 0)
    days = F.size(history)
    total = array_sum(history, "bigint")
    exceeds_threshold = count.cast("bigint") * days > SURGE_FACTOR * total
    alert = F.struct(
        hour_at((_first_slot_day() + slot) * HOURS_PER_DAY + F.col("hour")).alias("ts"),
        count.alias("cnt"),
        days.alias("history_days"),
        (total / days).alias("usual_count"),
    )
    return F.when(
        (count >= SURGE_MIN_COUNT) & (days >= SURGE_MIN_HISTORY) & exceeds_threshold,
        alert,
    )


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alerts for stations that sent no messages for more than six hours."""
    return replay(spark, data_dir, SilentStations)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for counts above three times a station's recent mean for that hour."""
    return replay(spark, data_dir, SurgeAlerts)
