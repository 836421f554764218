"""The standard input tables. Each is read from `NAME.parquet` in a data folder with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per line of a received text file.
    "ride_lines": """
        file_id bigint, line_no int, network_id bigint, station_id bigint,
        received_at timestamp_ntz, line string""",
    # The senders' delivery manifests, one row per expected file.
    "ride_files": """
        file_id bigint, station_id bigint, file_name string, period_start date, period_end date""",
    # The live feed, one row per delivered message. Rows with the same reading_id are duplicates, and
    # within a station a higher reading_id is newer.
    "ride_readings": """
        reading_id bigint, network_id bigint, station_id bigint, ts timestamp_ntz, cnt int,
        t1 double, t2 double, hum double, wind_speed double, weather_code int,
        is_holiday int, is_weekend int, season int, received_at timestamp_ntz""",
    # Staff corrections to the feed's counts, one row per delivered correction.
    "count_corrections": """
        correction_id bigint, station_id bigint, ts timestamp_ntz, kind string, cnt int,
        reason string, issued_at timestamp_ntz""",
    "stations": """
        station_id bigint, network_id bigint, station_name string, docks int,
        opened_on date, closed_on date""",
    "networks": "network_id bigint, network_name string",
    "holidays": "network_id bigint, holiday_on date, holiday_name string",
    "weather_outlook": """
        forecast_id bigint, network_id bigint, issued_at timestamp_ntz, ts timestamp_ntz,
        t1 double, wind_speed double""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
