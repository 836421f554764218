"""Detect duplicate files resent by a station, which the reports would double-count.

Files are compared by their ordered data lines. Each file is processed in chunks (*pages*) of at
most 65,536 lines, so a whole file never has to be collected into one partition.

1. Compute a cheap, order-independent checksum using map-side aggregation. A file whose checksum is
   unique within its station has no duplicate, which rules out most files.
2. Compare the remaining files using a digest that combines the SHA-256 hashes of each line and
   its position.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.operators.groups import with_group_totals
from ridetally.operators.lines import filter_data_lines
from ridetally.sources.tables import read_table
from ridetally.sources.workspace import materialize

_LINES_PER_PAGE = 65_536
# A 240-bit digest is stored as four words of 15 hex digits, so each word always fits in a bigint.
_DIGEST_WORDS, _WORD_DIGITS = 4, 15
_FILE_COLUMNS = ("file_id", "station_id", "received_at")


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """For each file with data lines, return its station's earliest file with the same content and the copy count."""
    data_lines = filter_data_lines(lines).withColumn(
        "page", F.floor(F.col("line_no") / _LINES_PER_PAGE)
    )
    files = materialize(
        _with_checksum_match_count(
            materialize(_compute_checksums(data_lines), "file_checksums")
        ),
        "file_lookalikes",
    )
    candidates = files.filter(F.col("lookalikes") > 1)
    compared = with_group_totals(
        candidates.join(
            materialize(_compute_digests(data_lines, candidates), "file_digests"),
            "file_id",
        ),
        ["station_id", "data_lines", "digest"],
        "file_id",
        {
            "original": (F.min, F.struct("received_at", "file_id")),
            "copies": (F.sum, F.lit(1)),
        },
    )
    original_file_id = F.coalesce("original.file_id", "file_id")
    return compared.unionByName(
        files.filter(F.col("lookalikes") == 1), allowMissingColumns=True
    ).select(
        "file_id",
        "station_id",
        "data_lines",
        original_file_id.alias("original_file_id"),
        F.coalesce("copies", "lookalikes").alias("copies"),
        (original_file_id != F.col("file_id")).alias("is_resend"),
    )


def _compute_checksums(data_lines: DataFrame) -> DataFrame:
    """Compute each file's checksum and page sizes; 32-bit line numbers limit `pages` to 32,768 entries."""
    return (
        data_lines.groupBy(*_FILE_COLUMNS, "page")
        .agg(
            F.count("*").alias("page_lines"),
            F.bit_xor(F.xxhash64("line")).alias("checksum"),
        )
        .groupBy(*_FILE_COLUMNS)
        .agg(
            F.sum("page_lines").alias("data_lines"),
            F.bit_xor("checksum").alias("checksum"),
            F.collect_list(F.struct("page", "page_lines")).alias("pages"),
        )
    )


def _with_checksum_match_count(files: DataFrame) -> DataFrame:
    """Add the number of files with the same station, line count and checksum."""
    group_keys = ["station_id", "data_lines", "checksum"]
    return with_group_totals(
        files, group_keys, "file_id", {"lookalikes": (F.sum, F.lit(1))}
    )


def _compute_digests(data_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compute an order-sensitive `digest` of the data lines of each file in `files`."""
    page_offset = F.sum("page_lines").over(
        Window.partitionBy("file_id").orderBy("page")
    ) - F.col("page_lines")
    pages = files.select("file_id", F.inline("pages")).withColumn(
        "lines_before", page_offset
    )
    position = F.col("lines_before") + F.row_number().over(
        Window.partitionBy("file_id", "page").orderBy("line_no")
    )
    words = (
        F.conv(F.substring("sha", 1 + index * _WORD_DIGITS, _WORD_DIGITS), 16, 10).cast(
            "bigint"
        )
        for index in range(_DIGEST_WORDS)
    )
    return (
        data_lines.join(pages, ["file_id", "page"])
        .select("file_id", F.sha2(F.concat_ws(":", position, "line"), 256).alias("sha"))
        .groupBy("file_id")
        .agg(F.array(*(F.bit_xor(word) for word in words)).alias("digest"))
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file that has data, with the earlier file from the same station that it duplicates, if any."""
    return find_duplicate_files(read_table(spark, data_dir, "ride_lines"))
