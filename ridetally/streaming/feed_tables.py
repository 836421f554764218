"""Tables updated incrementally from the live feed. No micro-batch rereads messages from an earlier one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridetally.functions.calendar import HOURS_PER_DAY, pad_two_digits
from ridetally.functions.numbers import array_sum
from ridetally.operators.messages import (
    filter_complete_messages,
    is_late,
    latest_count_per_slot,
    ride_date,
    weather_classes,
)
from ridetally.plans.reports.definitions import (
    MEAN,
    Report,
    merge_count_and_total,
    mean_count,
    aggregate_reports,
)
from ridetally.sources.versioned import KeyedTable, VersionedTable
from ridetally.streaming.inputs import MESSAGES, deduplicate_message_stream
from ridetally.streaming.job import StreamJob, publish_changes
from ridetally.streaming.replay import replay

_WEATHER_REPORTS = (
    Report("temp", ("hour", "temp_category"), MEAN),
    Report("wind", ("hour", "wind_category"), MEAN),
)


class WeatherMeans(StreamJob):
    """Maintains each network's hourly mean count by temperature and by wind category, from deduplicated messages."""

    inputs = (
        MESSAGES.only("reading_id", "network_id", "ts", "cnt", "t1", "wind_speed"),
    )
    _KEYS = ("network_id", "report", "hour", "category")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = """
            network_id bigint, report string, hour string, category string,
            row_count bigint, total_count bigint, avg_count double"""
        self.means = VersionedTable(spark, f"{output_dir}/means", schema)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        complete_df = filter_complete_messages(messages).select(*self.inputs[0].columns)
        return {
            "means": publish_changes(
                deduplicate_message_stream(complete_df), self.means, self._add
            )
        }

    def result(self) -> DataFrame:
        return self.means.read().select(
            *self._KEYS, F.col("row_count").alias("messages"), MEAN
        )

    def _add(self, messages: DataFrame, batch_id: int) -> None:
        categorized_df = messages.withColumns(
            {"hour": pad_two_digits(F.hour("ts")), **weather_classes()}
        )
        batch_agg_df = aggregate_reports(
            categorized_df, _WEATHER_REPORTS, by=["network_id"]
        )
        totals_df = (
            self.means.read()
            .drop(MEAN)
            .union(batch_agg_df)
            .groupBy(*self._KEYS)
            .agg(*merge_count_and_total())
        )
        self.means.replace(totals_df.select("*", mean_count()), batch_id)


class DailyTotals(StreamJob):
    """Maintains daily totals per station, using each hour's latest message received before the day's cutoff.

    Messages received after the cutoff go to `late`. Lateness is based on each message's arrival time,
    because a watermark would make it depend on micro-batch boundaries.
    """

    inputs = (MESSAGES,)
    _KEYS = ("station_id", "ride_date")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "station_id bigint, ride_date date, hours_counted bigint, total_count bigint"
        self.totals = KeyedTable(
            spark, f"{output_dir}/totals", schema, self._KEYS, dated_by="ride_date"
        )
        self._late = f"{output_dir}/late"

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        valid_counts = F.filter("counts", lambda count: count >= 0)
        totals_df = (
            messages.filter(~is_late())
            .withColumn("slot", F.hour("ts"))
            .groupBy("station_id", ride_date())
            .agg(latest_count_per_slot(HOURS_PER_DAY).alias("counts"))
            .withColumns(
                {
                    "hours_counted": F.size(valid_counts),
                    "total_count": array_sum(valid_counts, "bigint"),
                }
            )
            .drop("counts")
        )
        late_df = deduplicate_message_stream(messages.filter(is_late()))
        return {
            "totals": publish_changes(totals_df, self.totals, self.totals.upsert),
            "late": late_df.writeStream.format("parquet").option("path", self._late),
        }

    def late(self) -> DataFrame:
        """Return the deduplicated messages that arrived after their day's cutoff."""
        return self._read_appended(self._late, MESSAGES.schema())

    def result(self) -> DataFrame:
        """Return the totals and late message count for each station and day with at least one message."""
        late_df = self.late().select("station_id", ride_date(), "reading_id")
        return (
            self.totals.read()
            .unionByName(late_df, allowMissingColumns=True)
            .groupBy(*self._KEYS)
            .agg(
                *(
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("hours_counted", "total_count")
                ),
                F.count("reading_id").alias("late_messages"),
            )
        )


class StationState(StreamJob):
    """Tracks the latest message for each station's most recent hour. Late messages for earlier hours are ignored."""

    inputs = (
        MESSAGES.only(
            "reading_id", "network_id", "station_id", "ts", "cnt", "t1", "wind_speed"
        ),
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = """
            station_id bigint, network_id bigint, reading_id bigint, ts timestamp_ntz, cnt int,
            temp_category string, wind_category string"""
        self.stations = KeyedTable(
            spark, f"{output_dir}/stations", schema, ["station_id"]
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        latest_df = (
            messages.filter(F.col("ts").isNotNull())
            .groupBy("station_id")
            .agg(
                F.max(
                    F.struct(
                        "ts", "reading_id", "network_id", "cnt", "t1", "wind_speed"
                    )
                ).alias("latest")
            )
            .select("station_id", "latest.*")
            .withColumns(weather_classes())
            .drop("t1", "wind_speed")
        )
        return {
            "stations": publish_changes(latest_df, self.stations, self.stations.upsert)
        }

    def result(self) -> DataFrame:
        return self.stations.read()


def stream_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's hourly means by temperature and wind category, ignoring redelivered messages."""
    return replay(spark, data_dir, WeatherMeans)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily station totals, finalized 24 hours after the day ends. Late messages are counted separately."""
    return replay(spark, data_dir, DailyTotals)


def stream_station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count and weather categories for each station."""
    return replay(spark, data_dir, StationState)
