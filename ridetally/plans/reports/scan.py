"""Single-pass scan of raw lines that produces the aggregates and quarantined lines for every saved report."""

from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.operators.lines import (
    any_null,
    filter_data_lines,
    concat_matching_names,
    with_labels,
)
from ridetally.plans.reports.definitions import (
    GROUP_COLUMNS,
    AGGREGATE_SCHEMA,
    TOTAL,
    Report,
    merge_count_and_total,
    count_and_total,
    group_struct,
    explode_groups,
    get_grouping_keys,
)
from ridetally.sources.routed import KIND, QUARANTINE, route_folder, write_routed

# Subdirectory for scan output. The leading underscore hides it from readers of the result directory.
SCAN_FOLDER = "_scan"
AGGREGATES = "tallies"
QUARANTINE_SCHEMA = "line string, failed_reports string, row_count bigint"


class BadLineError(ValueError):
    """Raised in strict mode when a report rejects a line."""


def scan_lines(
    lines: DataFrame,
    reports: Sequence[Report],
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return the aggregates for `reports` and the lines rejected by any of them, distinguished by `kind`.

    Each invalid line forms its own group in the same aggregation, so the input is read only once.
    Invalid lines keep their source columns and gain `failed_reports` and `row_count` (the number of
    occurrences). They still contribute to any reports that accept them.
    """
    keys = get_grouping_keys(reports)
    source_cols = [name for name in lines.columns if name not in by]
    quarantine_cols = {name: F.col(name) for name in source_cols}
    if strict:
        details = F.struct(
            _failed_reports(reports, "cnt").alias("failed_reports"), *lines.columns
        )
        quarantine_cols["line"] = F.raise_error(
            F.concat(F.lit("bad line: "), F.to_json(details))
        ).cast("string")
    is_invalid = any_null("cnt", *keys)
    partial_aggregates = (
        with_labels(filter_data_lines(lines), ["cnt", *keys])
        .groupBy(
            *by,
            *keys,
            *(
                F.when(is_invalid, value).alias(name)
                for name, value in quarantine_cols.items()
            ),
        )
        .agg(*count_and_total())
        .withColumn("failed_reports", _failed_reports(reports, TOTAL))
    )

    null_key = F.lit(None).cast("string")
    quarantine_group = F.when(
        F.isnotnull("failed_reports"), group_struct(QUARANTINE, null_key, null_key)
    )
    is_quarantined = F.col("report") == QUARANTINE
    group_cols = [
        *by,
        *GROUP_COLUMNS,
        *(
            F.when(is_quarantined, F.col(name)).alias(name)
            for name in (*source_cols, "failed_reports")
        ),
        F.when(is_quarantined, QUARANTINE).otherwise(AGGREGATES).alias(KIND),
    ]
    exploded = explode_groups(
        partial_aggregates, [*(report.group() for report in reports), quarantine_group]
    )
    if len(reports) == 1:
        # With a single report the partial aggregates are already final, so skip the second shuffle.
        return exploded.select(*group_cols, "row_count", TOTAL)
    return exploded.groupBy(*group_cols).agg(*merge_count_and_total())


def save_scan(
    lines: DataFrame,
    reports: Sequence[Report],
    scan_dir: str,
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Write the output of `scan_lines` to `scan_dir` and return the saved aggregates."""
    try:
        output = write_routed(
            scan_lines(lines, reports, by, strict), scan_dir, [AGGREGATES, QUARANTINE]
        )
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise BadLineError(error.getMessageParameters()["errorMessage"]) from None
    return output.read(AGGREGATES, [*by, *GROUP_COLUMNS, "row_count", TOTAL])


def read_aggregates(
    spark: SparkSession, output_dir: str, *extra_key_fields: str
) -> DataFrame:
    """Read the report aggregates in `output_dir`; `extra_key_fields` declares any extra grouping keys as DDL."""
    return _read_scan_partition(
        spark, output_dir, AGGREGATES, [*extra_key_fields, AGGREGATE_SCHEMA]
    )


def read_quarantine(
    spark: SparkSession, output_dir: str, source_schema: str = "source_file string"
) -> DataFrame:
    """Read the quarantined lines in `output_dir`; `source_schema` declares their other source columns as DDL."""
    return _read_scan_partition(
        spark, output_dir, QUARANTINE, [source_schema, QUARANTINE_SCHEMA]
    )


def _failed_reports(reports: Sequence[Report], count_col: str) -> Column:
    return concat_matching_names(
        {report.name: report.rejects(count_col) for report in reports}
    )


def _read_scan_partition(
    spark: SparkSession, output_dir: str, kind: str, schema_parts: Sequence[str]
) -> DataFrame:
    return spark.read.schema(", ".join(schema_parts)).parquet(
        route_folder(f"{output_dir}/{SCAN_FOLDER}", kind)
    )
