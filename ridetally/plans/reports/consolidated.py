"""Compute the six reports across all sources, deduplicated by station and hour.

The standard reports use the files as delivered, so they double-count resent files, treat `0` and
`0.0` as different flag values, and omit stations on the live feed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.fields import may_be_invalid, to_number
from ridetally.operators.corrections import (
    corrected_count,
    to_decisions,
    is_valid_correction,
)
from ridetally.operators.lines import (
    ARRIVAL_ORDER,
    RIDE_COLUMNS,
    any_null,
    where_parsed,
    with_counts,
    with_parsed_columns,
)
from ridetally.operators.messages import HOUR_KEY
from ridetally.plans.reports.feed import aggregate_messages
from ridetally.sources.routed import KIND, QUARANTINE, RoutedFolder, write_routed
from ridetally.sources.tables import read_table
from ridetally.sources.workspace import new_folder

SOURCE_TABLES = ("ride_lines", "ride_readings", "count_corrections")
HOURS = "hours"

# Sentinel value reported by a counter that has overflowed.
_MAX_COUNT = 2**31 - 1
_FLAG_COLUMNS = ("is_holiday", "is_weekend")
_VALUE_COLUMNS = ("cnt", "t1", "wind_speed", *_FLAG_COLUMNS, "season")


def consolidate_hours(
    lines: DataFrame, messages: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Merge the sources into one row per station and hour, with the message columns used by the reports.

    Corrections take precedence over feed readings, which take precedence over the last delivered line.
    A line requires only a timestamp and a count; other invalid fields become null. Hours that appear only
    in corrections have no weather or calendar fields.

    `reason` is null for valid hours; otherwise it is `deleted`, `no_count` (null or negative) or
    `saturated`. Manually corrected counts are always accepted. The sources are merged in a single shuffle.
    """
    values = F.struct(*_VALUE_COLUMNS).alias("values")
    file_records = (
        where_parsed(with_parsed_columns(lines, RIDE_COLUMNS), ~any_null("ts", "cnt"))
        .withColumns({name: _parse_flag(F.col(name)) for name in _FLAG_COLUMNS})
        .select(*HOUR_KEY, F.struct(*ARRIVAL_ORDER, values).alias("filed"))
    )
    feed_records = messages.filter(F.col("ts").isNotNull()).select(
        *HOUR_KEY, F.struct("reading_id", values).alias("fed")
    )
    reported = F.coalesce(
        F.when(F.col("fed.values.cnt") >= 0, F.col("fed.values")),
        "filed.values",
        "fed.values",
    )
    count, decision = F.col("cnt"), F.col("decision")
    reason = (
        F.when(decision.isNotNull(), F.when(count.isNull(), "deleted"))
        .when(count.isNull() | (count < 0), "no_count")
        .when(count == _MAX_COUNT, "saturated")
    )
    return (
        _union_by_name(file_records, feed_records, to_decisions(corrections))
        .groupBy(*HOUR_KEY)
        .agg(*(F.max(source).alias(source) for source in ("filed", "fed", "decision")))
        .withColumn("reported", reported)
        .select(*HOUR_KEY, "reported.*", "decision")
        .withColumn("cnt", corrected_count(count, decision))
        .select(*HOUR_KEY, *_VALUE_COLUMNS, reason.alias("reason"))
    )


def save_consolidated(
    lines: DataFrame, messages: DataFrame, corrections: DataFrame, output_dir: str
) -> RoutedFolder:
    """Write valid rows to `hours` and rejected rows, with a `reason`, to `quarantine` in a new directory.

    In addition to rejected hours, the quarantine holds source records with the reason `unusable_line`,
    `message_without_hour` or `invalid_correction`.
    """
    possibly_invalid = with_counts(lines.filter(may_be_invalid(F.col("line"))))
    rejected_by_reason = {
        "unusable_line": where_parsed(possibly_invalid, any_null("ts", "cnt")).select(
            *HOUR_KEY, "cnt", "line"
        ),
        "message_without_hour": messages.filter(F.col("ts").isNull()).select(
            *HOUR_KEY, *_VALUE_COLUMNS
        ),
        "invalid_correction": corrections.filter(~is_valid_correction()).select(
            *HOUR_KEY, "cnt"
        ),
    }
    rejected_dfs = (
        df.withColumn("reason", F.lit(reason))
        for reason, df in rejected_by_reason.items()
    )
    combined = _union_by_name(
        consolidate_hours(lines, messages, corrections), *rejected_dfs
    )
    kind = F.when(F.col("reason").isNull(), HOURS).otherwise(QUARANTINE)
    return write_routed(
        combined.withColumn(KIND, kind), output_dir, [HOURS, QUARANTINE]
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _parse_flag(text: Column) -> Column:
    """Parse any numeric representation of 0 or 1, returning null for other values."""
    return F.try_element_at(
        F.create_map(F.lit(0.0), F.lit(0), F.lit(1.0), F.lit(1)), to_number(text)
    )


def consolidated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six reports from files, the feed and corrections, deduplicated by station and hour."""
    sources = (read_table(spark, data_dir, name) for name in SOURCE_TABLES)
    output = save_consolidated(*sources, new_folder(spark, "consolidated"))
    return aggregate_messages(output.read(HOURS, ["ts", *_VALUE_COLUMNS]))
