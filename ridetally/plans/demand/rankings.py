"""Peak hours and station rankings for capacity planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.functions.calendar import month_start, is_weekend, pad_two_digits
from ridetally.functions.numbers import finite_or_null
from ridetally.operators.groups import with_rank
from ridetally.operators.messages import load_readings
from ridetally.sources.tables import read_table
from ridetally.sources.workspace import materialize

# Ranking uses log-scale usage buckets, each about 0.1% wide.
_BUCKETS_PER_LOG_UNIT = 1024


def find_peak_hours(readings: DataFrame) -> DataFrame:
    """Return the earliest hour with the highest mean and its share of daily demand, per station and day type."""
    day_type = F.when(is_weekend(F.col("ts")), "weekend").otherwise("weekday")
    return (
        readings.groupBy(
            "station_id", day_type.alias("day_type"), F.hour("ts").alias("hour")
        )
        .agg(F.avg("cnt").alias("mean"))
        .groupBy("station_id", "day_type")
        .agg(
            pad_two_digits(F.max_by("hour", F.struct("mean", -F.col("hour")))).alias(
                "peak_hour"
            ),
            F.max("mean").alias("peak_avg"),
            F.count("*").cast("int").alias("hours_seen"),
            F.try_divide(F.max("mean"), F.sum("mean")).alias("peak_share"),
        )
    )


def find_busiest_hours(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` hours by total rides per network and year, breaking ties by earliest timestamp."""
    rank_window = Window.partitionBy("network_id", "ride_year").orderBy(
        F.desc("total_count"), "ts"
    )
    return (
        readings.groupBy("network_id", "ts")
        .agg(
            F.sum("cnt").alias("total_count"),
            F.count("*").alias("station_count"),
            F.avg(finite_or_null(F.col("t1"))).alias("avg_t1"),
        )
        .withColumn("ride_year", F.year("ts"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "network_id",
            "ride_year",
            "place",
            "ts",
            "total_count",
            "station_count",
            "avg_t1",
        )
    )


def rank_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank registered stations that have docks by monthly usage, within the network listed in `stations`."""
    usage = F.col("rides_per_dock_hour")
    monthly_usage = (
        readings.groupBy("station_id", month_start(F.col("ts")).alias("month_start"))
        .agg(F.sum("cnt").alias("total_count"), F.count("*").alias("hours"))
        .join(stations.filter(F.col("docks") > 0), "station_id")
        .withColumn(
            "rides_per_dock_hour",
            F.col("total_count") / (F.col("docks") * F.col("hours")),
        )
    )
    columns = (
        "station_id",
        "month_start",
        "network_id",
        "station_name",
        "total_count",
        usage,
    )
    materialized_usage = materialize(monthly_usage.select(*columns), "station_months")
    bucket = -F.floor(F.log(usage + 1e-18) * _BUCKETS_PER_LOG_UNIT)
    ranked = with_rank(
        materialized_usage, ["network_id", "month_start"], "station_id", -usage, bucket
    )
    return ranked.select(*columns, F.col("place").cast("int"))


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's weekday and weekend peak hours and their share of daily demand."""
    return find_peak_hours(load_readings(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest hours per network and year, with their mean temperature."""
    return find_busiest_hours(load_readings(spark, data_dir))


def station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by rides per dock-hour within each network and month."""
    return rank_stations(
        load_readings(spark, data_dir), read_table(spark, data_dir, "stations")
    )
