"""Parse raw lines into a validated, typed table of hourly counts and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.fields import field_count
from ridetally.operators.lines import RIDE_COLUMNS, get_rejected_lines, validate_lines
from ridetally.sources.folders import publishing
from ridetally.sources.routed import KIND, QUARANTINE, RoutedFolder, write_routed
from ridetally.sources.tables import read_table
from ridetally.sources.versioned import MONTH_COLUMNS, month_columns
from ridetally.sources.workspace import new_folder, write_table

RIDES = "rides"
LINEAGE_COLUMNS = ("file_id", "line_no", "network_id", "station_id")
OUTPUT_COLUMNS = {
    RIDES: (*LINEAGE_COLUMNS, *RIDE_COLUMNS),
    QUARANTINE: (*LINEAGE_COLUMNS, "line", "bad_fields"),
}


def route_lines(lines: DataFrame) -> DataFrame:
    """Route each data line to the typed table or, with its raw text, to quarantine.

    Valid rows are partitioned by event month and rejected lines by arrival month.
    """
    is_invalid = F.col("bad_fields").isNotNull()
    return (
        validate_lines(lines)
        .withColumns(
            {
                KIND: F.when(is_invalid, QUARANTINE).otherwise(RIDES),
                "line": F.when(is_invalid, F.col("line")),
                **month_columns(
                    F.when(is_invalid, F.col("received_at")).otherwise(F.col("ts"))
                ),
            }
        )
        .drop("received_at")
    )


def save_typed_rides(lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write `kind=rides` and `kind=quarantine`, each partitioned by year and month, and return both.

    Runs in a single pass with no shuffle. Files arrive roughly in order, so each task writes to few partitions.
    """
    spark = lines.sparkSession
    routed = route_lines(lines)
    with publishing(spark, output_dir) as staging_dir:
        write_routed(routed, staging_dir, OUTPUT_COLUMNS, MONTH_COLUMNS)
    output = RoutedFolder(spark, output_dir, routed.schema)
    return {
        kind: output.read(kind, columns) for kind, columns in OUTPUT_COLUMNS.items()
    }


def save_rejected_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write and return a table of the lines that fail validation, listing all invalid fields for each."""
    num_fields = field_count(F.col("line")).alias("field_count")
    rejected = get_rejected_lines(lines).select(
        "file_id", "line_no", "station_id", "line", num_fields, "bad_fields"
    )
    return write_table(rejected, output_dir)


def parse_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines as a typed table partitioned by month, and quarantine the rest."""
    lines = read_table(spark, data_dir, "ride_lines")
    return save_typed_rides(lines, new_folder(spark, "parse_rides"))[RIDES]


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that fails validation with its invalid fields, so the sender can fix it."""
    return save_rejected_lines(
        read_table(spark, data_dir, "ride_lines"), new_folder(spark, "rejected_lines")
    )
