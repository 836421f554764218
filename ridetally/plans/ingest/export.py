"""Export readings in the ten-field CSV format consumed by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.fields import FIELD_NAMES, SEPARATOR
from ridetally.functions.numbers import one_decimal
from ridetally.operators.messages import HOUR_KEY, load_readings
from ridetally.sources.text_files import write_ride_files
from ridetally.sources.workspace import materialize, new_folder

_INTEGER_COLUMNS = ("weather_code", "is_holiday", "is_weekend", "season")


def format_csv_lines(readings: DataFrame) -> DataFrame:
    """Return each reading's keys and its CSV `line`. Null, NaN and infinite values become empty fields.

    The rebalance hint coalesces a small network into one file and splits a large one across many tasks.
    """
    measures = (
        (
            F.concat(F.col(name).cast("string"), F.lit(".0"))
            if name in _INTEGER_COLUMNS
            else one_decimal(F.col(name))
        )
        for name in FIELD_NAMES[2:]
    )
    fields = F.array(F.col("ts").cast("string"), F.col("cnt").cast("string"), *measures)
    line = F.array_join(fields, SEPARATOR, null_replacement="")
    return readings.select(*HOUR_KEY, "network_id", line.alias("line")).hint(
        "rebalance", "network_id"
    )


def export_readings(readings: DataFrame, output_dir: str) -> None:
    """Write CSV files with a header to a new directory, partitioned by network."""
    write_ride_files(format_csv_lines(readings), "network_id", output_dir)


def export_ride_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live feed as ten-field CSV files, partitioned by network."""
    # The files omit the station ID, so materialize the lines with their keys and export from that copy.
    lines = materialize(
        format_csv_lines(load_readings(spark, data_dir)), "exported_lines"
    )
    write_ride_files(lines, "network_id", new_folder(spark, "export_ride_files"))
    return lines
