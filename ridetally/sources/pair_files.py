"""Result files: one `(key,value)` or `((key1,key2),value)` per line, sorted lexicographically by key.

Keys come from comma-separated fields and so contain no commas, which makes the lines unambiguous.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ridetally.sources import folders

RESULT_FILE = "part-00000"


def format_pair_line(keys: Sequence[str], value: str) -> Column:
    template = "(%s,%s)" if len(keys) == 1 else "((%s,%s),%s)"
    return F.format_string(template, *keys, F.col(value).cast("string"))


def parse_pair_line(
    line: Column, keys: Sequence[str], value: str, value_type: str
) -> list[Column]:
    """Parse a line into key and value columns; the inverse of `format_pair_line`."""
    pattern = (
        r"^\(([^,]*),([^,]*)\)\z"
        if len(keys) == 1
        else r"^\(\(([^,]*),([^,]*)\),([^,]*)\)\z"
    )
    return [
        *(
            F.regexp_extract(line, pattern, group).alias(key)
            for group, key in enumerate(keys, start=1)
        ),
        F.regexp_extract(line, pattern, len(keys) + 1).cast(value_type).alias(value),
    ]


def write_pair_file(
    result: DataFrame, keys: Sequence[str], value: str, folder: str
) -> None:
    """Write an already aggregated result to `folder` as the single file `part-00000`."""
    spark = result.sparkSession
    lines = (
        result.coalesce(1)
        .sortWithinPartitions(*keys)
        .select(format_pair_line(keys, value))
    )
    _writer_without_row_limit(lines).mode("append").text(folder)
    (part_file,) = folders.list_names(spark, folder)
    folders.move(spark, f"{folder}/{part_file}", f"{folder}/{RESULT_FILE}")


def write_pair_files(
    result: DataFrame, partition_col: str, keys: Sequence[str], value: str, folder: str
) -> None:
    """Append to `folder` in a single job, partitioned by `partition_col` with one file per partition."""
    lines = (
        result.repartition(partition_col)
        .sortWithinPartitions(partition_col, *keys)
        .select(partition_col, format_pair_line(keys, value))
    )
    _writer_without_row_limit(lines).mode("append").partitionBy(partition_col).text(
        folder
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's result file as `line_no` (1-based) and `line`, in file order."""
    text_df = spark.read.text(f"{folder}/{RESULT_FILE}", wholetext=True)
    return (
        text_df.select(F.posexplode(F.split("value", "\n")).alias("index", "line"))
        .filter(F.col("line") != "")
        .select((F.col("index") + 1).cast("bigint").alias("line_no"), "line")
    )


def _writer_without_row_limit(lines: DataFrame) -> DataFrameWriter:
    """Return a writer that ignores the session's `maxRecordsPerFile` limit."""
    return lines.write.option("maxRecordsPerFile", 0)
