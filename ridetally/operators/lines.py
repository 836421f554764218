"""Parse raw lines into fields, report labels and validated rows. All operators support streaming DataFrames."""

from collections.abc import Callable, Collection, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.functions import fields
from ridetally.functions.calendar import weekday_name
from ridetally.functions.classes import (
    season_class,
    season_code,
    temp_class,
    wind_class,
)


class ColumnSpec(NamedTuple):
    """A column derived from a line: its source `field`, its parser and an optional classifier for the parsed value."""

    field: str
    parse: Callable[[Column], Column]
    classify: Callable[[Column], Column] | None = None


# The count and the dimensions that reports group by.
LABELS = {
    "cnt": ColumnSpec("cnt", fields.to_integer),
    "hour": ColumnSpec("timestamp", fields.hour_text),
    "month": ColumnSpec("timestamp", fields.month_text),
    "day_of_week": ColumnSpec("timestamp", fields.leading_date, weekday_name),
    "temp_category": ColumnSpec("t1", fields.to_number, temp_class),
    "wind_category": ColumnSpec("wind_speed", fields.to_number, wind_class),
    "season": ColumnSpec("season", fields.to_number, season_class),
    "is_holiday": ColumnSpec("is_holiday", fields.non_empty),
    "is_weekend": ColumnSpec("is_weekend", fields.non_empty),
}

# Typed columns for all ten input fields.
RIDE_COLUMNS = {
    "ts": ColumnSpec("timestamp", fields.to_exact_time),
    "cnt": ColumnSpec("cnt", fields.to_integer),
    **{
        name: ColumnSpec(name, fields.to_number)
        for name in ("t1", "t2", "hum", "wind_speed", "weather_code")
    },
    "is_holiday": ColumnSpec("is_holiday", fields.non_empty),
    "is_weekend": ColumnSpec("is_weekend", fields.non_empty),
    "season": ColumnSpec("season", fields.to_number, season_code),
}
# A line is rejected if any of these is null. `bad_fields` lists failures in this order.
REQUIRED_COLUMNS = (
    "ts",
    "cnt",
    "t1",
    "wind_speed",
    "is_holiday",
    "is_weekend",
    "season",
)
# Sort order for deduplication: the last line per station and hour is kept.
ARRIVAL_ORDER = ("received_at", "file_id", "line_no")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines."""
    return lines.filter(fields.is_data_line(F.col("line")))


def with_parsed_columns(lines: DataFrame, specs: Mapping[str, ColumnSpec]) -> DataFrame:
    """Add a column for each spec, null where its field is missing or invalid.

    Each line is split once, and only up to the last field needed. Parsing is a separate projection
    so that it is not repeated for every threshold a classifier checks.
    """
    field_indices = {
        name: fields.FIELD_NAMES.index(spec.field) for name, spec in specs.items()
    }
    parsed = {
        name: spec.parse(F.get("parts", field_indices[name]))
        for name, spec in specs.items()
    }
    classified = {
        name: spec.classify(F.col(name))
        for name, spec in specs.items()
        if spec.classify
    }
    return (
        lines.withColumn(
            "parts", fields.split_fields(F.col("line"), max(field_indices.values()) + 1)
        )
        .withColumns(parsed)
        .withColumns(classified)
        .drop("parts")
    )


def with_labels(lines: DataFrame, names: Collection[str] = tuple(LABELS)) -> DataFrame:
    """Add the named columns from `LABELS`."""
    return with_parsed_columns(lines, {name: LABELS[name] for name in names})


def with_counts(lines: DataFrame) -> DataFrame:
    """Add only the parsed timestamp `ts` and count `cnt`."""
    return with_parsed_columns(
        lines, {name: RIDE_COLUMNS[name] for name in ("ts", "cnt")}
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines with all `RIDE_COLUMNS` and `bad_fields`, which is null for valid lines."""
    null_checks = {
        RIDE_COLUMNS[name].field: F.isnull(name) for name in REQUIRED_COLUMNS
    }
    return with_parsed_columns(filter_data_lines(lines), RIDE_COLUMNS).withColumn(
        "bad_fields", concat_matching_names(null_checks)
    )


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that pass validation, with all `RIDE_COLUMNS`."""
    return where_parsed(
        with_parsed_columns(lines, RIDE_COLUMNS), ~any_null(*REQUIRED_COLUMNS)
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that fail validation, with their `bad_fields`."""
    candidates = validate_lines(lines.filter(fields.may_be_invalid(F.col("line"))))
    return where_parsed(candidates, F.col("bad_fields").isNotNull()).select(
        *lines.columns, "bad_fields"
    )


def any_null(*columns: str) -> Column:
    return reduce(or_, map(F.isnull, columns))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or null if there are none."""
    return fields.non_empty(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in conditions.items())
        )
    )


def where_parsed(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns without triggering predicate pushdown.

    Spark would push a plain filter below the parsing and split the line again for every field
    reference. Filtering through a generator avoids this, as the optimizer leaves it in place.
    """
    return parsed.withColumn(
        "kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("kept")
