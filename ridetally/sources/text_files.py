"""Read and write ride files: comma-separated text with ten fields.

Lines are read whole and split later. The CSV reader would lose the raw text needed for quarantined
records, and cannot distinguish an empty field from a missing one.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.fields import FIELD_NAMES, SEPARATOR
from ridetally.sources.folders import publishing
from ridetally.sources.workspace import scratch_folder, concurrent_output_writers

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Read a file, folder or glob as `source_file` and `line`, decompressing files as needed."""
    return with_source_file(spark.read.text(input_path))


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Select `source_file` and `line` from a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def write_ride_files(lines: DataFrame, partition_col: str, folder: str) -> None:
    """Write `line` to a new folder partitioned by `partition_col`, with a header in every file."""
    # Only the CSV writer adds headers, so write each line as a single column whose name is the header row.
    output_df = lines.select(
        partition_col, F.col("line").alias(SEPARATOR.join(FIELD_NAMES))
    )
    with publishing(
        lines.sparkSession, folder
    ) as staging_path, concurrent_output_writers(lines.sparkSession):
        output_df.write.partitionBy(partition_col).csv(
            staging_path, sep="\t", header=True
        )


def escape_leading_bom(line: Column) -> Column:
    """Prepend a newline to a line that starts with a byte order mark (BOM).

    Readers strip a BOM at the start of a file; the newline lets the line round-trip at any position.
    """
    return F.when(
        line.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
    ).otherwise(line)


@contextmanager
def restored_files(lines: DataFrame) -> Iterator[str]:
    """Yield a temporary folder containing the archived lines as text files, for jobs that read files."""
    with scratch_folder(lines.sparkSession, "restored") as folder:
        lines.select(escape_leading_bom(F.col("line"))).write.text(folder)
        yield folder
