"""Time series operators for each station's hourly readings.

Series are partitioned into blocks of a few weeks, so a station with a very long history is spread over
many tasks. Block boundaries are handled with per-block summaries or overlapping margins.
Hours are indexed by `calendar.hour_number`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetally.functions.calendar import HOURS_PER_WEEK, hour_number

BLOCK_HOURS = 8 * HOURS_PER_WEEK


def to_hourly_series(readings: DataFrame) -> DataFrame:
    """Project readings to `station_id`, `hour_no` and `cnt`."""
    return readings.select(
        "station_id", hour_number(F.col("ts")).alias("hour_no"), "cnt"
    )


def block_index(hour_no: Column, block_hours: int = BLOCK_HOURS) -> Column:
    return F.floor(hour_no / block_hours)


def assign_overlapping_blocks(
    series: DataFrame, margin_hours: int, block_hours: int = BLOCK_HOURS
) -> DataFrame:
    """Replicate each row into every `block` within `margin_hours`; `is_own` flags its primary block."""
    hour_no = F.col("hour_no")
    blocks = F.sequence(
        block_index(hour_no - margin_hours, block_hours),
        block_index(hour_no + margin_hours, block_hours),
    )
    return series.withColumn("block", F.explode(blocks)).withColumn(
        "is_own", F.col("block") == block_index(hour_no, block_hours)
    )


def gaps(series: DataFrame) -> DataFrame:
    """Return each gap in the readings, with its `first_hour`, `last_hour` and the counts on either side.

    Each reading is compared with the previous one in its block. A second pass per station compares
    only the first and last readings of each block, to detect gaps that cross block boundaries.
    """
    reading = F.struct("hour_no", "cnt")
    previous = F.col("previous")
    follows_gap = F.col("hour_no") - previous["hour_no"] > 1
    block_window = Window.partitionBy("station_id", "block").orderBy("hour_no")
    return (
        series.withColumn("block", block_index(F.col("hour_no")))
        .withColumns(
            {
                "previous": F.lag(reading).over(block_window),
                "next_hour": F.lead("hour_no").over(block_window),
            }
        )
        .withColumn("at_edge", previous.isNull() | F.col("next_hour").isNull())
        .filter(F.col("at_edge") | follows_gap)
        .withColumn("block", F.when(~F.col("at_edge"), F.col("block")))
        .withColumn("previous", F.coalesce(previous, F.lag(reading).over(block_window)))
        .filter(follows_gap)
        .select(
            "station_id",
            (previous["hour_no"] + 1).alias("first_hour"),
            (F.col("hour_no") - 1).alias("last_hour"),
            previous["cnt"].alias("cnt_before"),
            F.col("cnt").alias("cnt_after"),
        )
    )


def find_constant_runs(series: DataFrame, min_hours: int) -> DataFrame:
    """Return `first_hour` and `last_hour` of each maximal run of constant `cnt` lasting at least `min_hours`.

    Segments of consecutive hours are found per block by comparing adjacent rows. Most last a single hour,
    so short interior segments are filtered out early. Only boundary segments are then merged across blocks,
    using gaps-and-islands: the hour minus the cumulative hours with that count is constant within a run
    and serves as its ID.
    """
    hour_no = F.col("hour_no")
    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")
    duration = span_hours()
    block_window = Window.partitionBy("station_id", "block").orderBy("hour_no")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def continues_run(offset: int) -> Column:
        is_adjacent = (
            F.lead(hour_no, offset).over(block_window).eqNullSafe(hour_no + offset)
        )
        return is_adjacent & F.lead("cnt", offset).over(block_window).eqNullSafe(
            F.col("cnt")
        )

    is_boundary = (block_index(first_hour - 1) != F.col("block")) | (
        block_index(last_hour + 1) != F.col("block")
    )
    segments = (
        series.withColumn("block", block_index(hour_no))
        .withColumns({"starts": ~continues_run(-1), "ends": ~continues_run(1)})
        .withColumns(
            {
                "first_hour": F.max(F.when(F.col("starts"), hour_no)).over(
                    cumulative_window
                ),
                "last_hour": hour_no,
            }
        )
        .filter(F.col("ends") & (is_boundary | (duration >= min_hours)))
        .withColumn("block", F.when(~is_boundary, F.col("block")))
    )
    segment_window = Window.partitionBy("station_id", "block", "cnt").orderBy(
        "first_hour"
    )
    return (
        segments.withColumn("run", last_hour - F.sum(duration).over(segment_window))
        .groupBy("station_id", "block", "cnt", "run")
        .agg(F.min(first_hour).alias("first_hour"), F.max(last_hour).alias("last_hour"))
        .filter(duration >= min_hours)
        .select("station_id", "first_hour", "last_hour", "cnt")
    )


def span_hours() -> Column:
    """Return the length of a gap or run in hours, including both endpoints."""
    return F.col("last_hour") - F.col("first_hour") + 1
