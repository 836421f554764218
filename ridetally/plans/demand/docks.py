"""Allocate each network's docks to minimize overflow: the rides per hour in excess of a station's docks.

A station's k-th dock reduces overflow by one in each hour with at least k rides, so its marginal benefit
never increases with k. A greedy allocation is therefore optimal: give each station one dock and assign the rest
by highest benefit. A *dock range* covers the docks between two of a station's counts, which have equal benefit.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.operators.groups import with_cumulative_weight
from ridetally.operators.messages import load_readings
from ridetally.sources.tables import read_table
from ridetally.sources.workspace import materialize

_STATION_COLUMNS = ("station_id", "network_id", "docks")
_BENEFIT_BUCKETS = 1024


def plan_docks(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return `planned_docks` and the current and planned mean overflow per open station with docks and readings.

    Ties are broken by fewest docks moved, then by lowest station ID. Marginal benefits (`worth`)
    are ratios of hour counts, so comparing them as doubles is exact.
    """
    dock_ranges = materialize(_build_dock_ranges(readings, stations), "dock_runs")
    length = F.col("length")
    benefit = F.col("worth")
    is_new = F.col("is_new")
    spare_docks = materialize(
        dock_ranges.filter(~is_new)
        .groupBy("network_id")
        .agg(F.sum(length).alias("spare")),
        "spare_docks",
    )
    sort_key = F.struct(-benefit, is_new, "station_id", "cnt")
    bucket = F.floor(-benefit * _BENEFIT_BUCKETS)
    ranked_ranges = with_cumulative_weight(
        dock_ranges, ["network_id"], sort_key, bucket, length
    ).join(spare_docks, "network_id")
    allocated_docks = F.least(
        length, F.greatest(F.col("spare") - F.col("weight_before"), F.lit(0))
    )
    return ranked_ranges.groupBy(*_STATION_COLUMNS).agg(
        (1 + F.sum(allocated_docks)).alias("planned_docks"),
        F.sum(F.when(is_new, length).otherwise(0) * benefit).alias("overflow_now"),
        F.sum((length - allocated_docks) * benefit).alias("overflow_planned"),
    )


def _build_dock_ranges(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the dock ranges ending at each `cnt`, excluding the first dock.

    A station's current dock count is also a range boundary.
    """
    active_stations = stations.filter(
        (F.col("docks") > 0) & F.col("closed_on").isNull()
    ).select(*_STATION_COLUMNS)
    counts = readings.select("station_id", "cnt", F.lit(1).alias("hours"))
    descending_window = Window.partitionBy("station_id").orderBy(F.desc("cnt"))
    station_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_bound = F.greatest(F.lead("cnt").over(descending_window), F.lit(1))
    return (
        counts.union(active_stations.select("station_id", "docks", F.lit(0)))
        .groupBy("station_id", "cnt")
        .agg(F.sum("hours").alias("hours"))
        .join(active_stations, "station_id")
        .select(
            *_STATION_COLUMNS,
            "cnt",
            F.greatest(F.col("cnt") - lower_bound, F.lit(0))
            .cast("bigint")
            .alias("length"),
            F.try_divide(
                F.sum("hours").over(descending_window),
                F.sum("hours").over(station_window),
            ).alias("worth"),
            (F.col("cnt") > F.col("docks")).alias("is_new"),
        )
        .filter(F.col("worth").isNotNull())
    )


def dock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each network's docks across its open stations to minimize overflow."""
    return plan_docks(
        load_readings(spark, data_dir), read_table(spark, data_dir, "stations")
    )
