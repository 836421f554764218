"""Repair lines that were rejected only because of formatting differences.

No values are imputed: lines with missing, out-of-range or unparseable values remain rejected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.classes import SEASON_NAMES
from ridetally.functions.fields import FIELD_NAMES, SEPARATOR, split_fields
from ridetally.operators.groups import with_group_totals
from ridetally.operators.lines import get_valid_lines, get_rejected_lines
from ridetally.sources.tables import read_table
from ridetally.sources.workspace import materialize

_SLASH_DATE_PATTERN = r'^([ "]*)(\d\d?)/(\d\d?)/(\d{4})'
_MONTHS_PER_YEAR = 12
# Each rule is a (pattern, replacement) pair. Rules are applied in order.
_TRIM_RULE = (r'^[ "]+|[ "]+\z', "")
_TIMESTAMP_RULES = (
    _TRIM_RULE,
    (r"T| +", " "),
    (r"(?<!\d)(\d)(?!\d)", "0$1"),
    (r"( \d\d:\d\d)\z", "$1:00"),
)
_NUMBER_RULES = (_TRIM_RULE, ("\N{MINUS SIGN}", "-"))
_TEMPERATURE_RULES = (*_NUMBER_RULES, (r"°C\z", ""))
_NORMALIZATION_RULES = {
    "timestamp": _TIMESTAMP_RULES,
    "cnt": _NUMBER_RULES,
    "t1": _TEMPERATURE_RULES,
    "t2": _TEMPERATURE_RULES,
    "season": (
        _TRIM_RULE,
        *((rf"^{name}\z", str(code)) for code, name in enumerate(SEASON_NAMES)),
    ),
}


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines that are valid after normalization, with the `original_line` and its `bad_fields`.

    Handles semicolon delimiters (with or without decimal commas), quoted or padded values, timestamps with
    a `T` separator, no zero padding or no seconds, slash-separated dates, the Unicode minus, `°C` and
    season names. All columns of `lines` are preserved, so the result can be passed to any job that reads lines.
    """
    line = F.col("line")
    parts = F.when(
        line.rlike("^[^,]*;"), F.split(line, ";", len(FIELD_NAMES) + 1)
    ).otherwise(split_fields(line))
    fields = (
        F.translate(F.get("parts", index), ",", ".")
        for index in range(len(FIELD_NAMES))
    )
    extra_fields = F.get("parts", len(FIELD_NAMES))
    rejected = get_rejected_lines(lines).select(
        *lines.columns, line.alias("original_line"), F.col("bad_fields").alias("faults")
    )
    normalized = (
        _normalize_slash_dates(materialize(rejected, "rejected"))
        .withColumn("parts", parts)
        .withColumn(
            "line",
            F.concat_ws(
                SEPARATOR, *map(_normalize_field, fields, FIELD_NAMES), extra_fields
            ),
        )
    )
    return get_valid_lines(normalized).select(
        *lines.columns, "original_line", F.col("faults").alias("bad_fields")
    )


def _normalize_slash_dates(lines: DataFrame) -> DataFrame:
    """Convert leading slash-separated dates to year-month-day, treating a component above 12 as the day.

    For ambiguous dates, the day/month order is inferred from other dates in the same file. They are
    left unchanged if those dates indicate neither order or both.
    """
    first, second = (
        F.regexp_extract("line", _SLASH_DATE_PATTERN, group).try_cast("int")
        for group in (2, 3)
    )
    date_order_aggs = {
        "day_first": (F.bool_or, first > _MONTHS_PER_YEAR),
        "month_first": (F.bool_or, second > _MONTHS_PER_YEAR),
    }
    is_day_first = (
        F.when((first > _MONTHS_PER_YEAR) | (first == second), True)
        .when(second > _MONTHS_PER_YEAR, False)
        .when(F.col("day_first") != F.col("month_first"), F.col("day_first"))
    )
    replacement = (
        F.when(is_day_first, "$1$4-$3-$2")
        .when(~is_day_first, "$1$4-$2-$3")
        .otherwise("$0")
    )
    with_date_order = with_group_totals(
        lines.withColumn("page", F.expr("line_no div 65536")),
        ["file_id"],
        "page",
        date_order_aggs,
    )
    return with_date_order.withColumn(
        "line", F.regexp_replace("line", _SLASH_DATE_PATTERN, replacement)
    )


def _normalize_field(text: Column, field: str) -> Column:
    for pattern, replacement in _NORMALIZATION_RULES.get(field, [_TRIM_RULE]):
        text = F.regexp_replace(text, pattern, replacement)
    return text


def repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines rejected only for their formatting, normalized so their counts can be loaded."""
    return repair_lines(read_table(spark, data_dir, "ride_lines"))
