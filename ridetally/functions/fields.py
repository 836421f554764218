"""Schema and field parsers for the ten-field ride file format.

Every parser returns null for missing, empty or malformed input, regardless of the session's ANSI
mode, time zone or locale. Values are validated by regex before casting because Spark accepts more
than the format allows, such as padded integers, `inf` or a date without a day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names in file order. Any line starting with the first name is treated as a header.
FIELD_NAMES = (
    "timestamp",
    "cnt",
    "t1",
    "t2",
    "hum",
    "wind_speed",
    "weather_code",
    "is_holiday",
    "is_weekend",
    "season",
)
SEPARATOR = ","

_INTEGER = r"^[+-]?\d+\z"
_NUMBER = (
    r"^[ \t]*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity)[ \t]*\z"
)
_LEADING_DATE = r"^(?!0000)\d{4}-\d\d?-\d\d?(?:[ T]|\z)"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_EXACT_TIME = rf"^(?!0000)\d{{4}}-\d\d-\d\d {_TIME_OF_DAY}\z"

# Fast-path patterns for common formats. A match guarantees validity and is much cheaper than full validation.
_PLAIN_NUMBER = r"-?\d++\.?\d*+"
_PLAIN_DATE = r"[12]\d\d\d-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[012])-(?:0[1-9]|[12]\d|3[01])"
_PLAIN_FIELDS = {
    "timestamp": f"{_PLAIN_DATE} {_TIME_OF_DAY}",
    "cnt": r"\d{1,9}",
    "t1": _PLAIN_NUMBER,
    "wind_speed": _PLAIN_NUMBER,
    "is_holiday": "[^,]++",
    "is_weekend": "[^,]++",
    "season": r"[0-3](?:\.0)?",
}
_PLAIN_LINE = (
    "^"
    + SEPARATOR.join(_PLAIN_FIELDS.get(name, "[^,]*+") for name in FIELD_NAMES)
    + r"\z"
)


def is_data_line(line: Column) -> Column:
    """Return false for empty lines and for headers, which can appear anywhere in concatenated files."""
    return (line != "") & ~line.startswith(FIELD_NAMES[0])


def may_be_invalid(line: Column) -> Column:
    """Flag lines that need full validation. Skipped lines and fast-path matches don't need to be parsed."""
    return is_data_line(line) & ~line.rlike(_PLAIN_LINE)


def split_fields(line: Column, num_fields: int = len(FIELD_NAMES)) -> Column:
    """Split a line on commas, with no quote handling. Text after the first `num_fields` fields is left unsplit."""
    return F.split(line, SEPARATOR, num_fields + 1)


def field_count(line: Column) -> Column:
    """Count the fields in a line, including any extra fields."""
    return F.regexp_count(line, F.lit(SEPARATOR)) + 1


def non_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer written as ASCII digits with an optional sign."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def to_number(text: Column) -> Column:
    """Parse a decimal with an optional exponent, `NaN` or `Infinity`, allowing surrounding spaces and tabs."""
    return F.when(
        text.rlike(rf"^{_PLAIN_NUMBER}\z") | text.rlike(_NUMBER),
        text.try_cast("double"),
    )


def to_exact_time(text: Column) -> Column:
    """Parse a valid wall-clock timestamp in the exact format `yyyy-MM-dd HH:mm:ss`."""
    return F.when(text.rlike(_EXACT_TIME), text.try_cast("timestamp_ntz"))


def leading_date(text: Column) -> Column:
    """Parse a valid year-month-day prefix followed by a space, `T` or end of string. Zero-padding is optional."""
    return F.when(text.rlike(_LEADING_DATE), text.try_cast("date"))


def hour_text(text: Column) -> Column:
    """Extract the raw hour, from the first space to the next colon, space or end. `3` and `03` are distinct."""
    return non_empty(F.regexp_extract(text, "^[^ ]* ([^ :]*)", 1))


def month_text(text: Column) -> Column:
    """Extract the raw month, from the first dash to the next dash or end. `1` and `01` are distinct."""
    return non_empty(F.regexp_extract(text, "^[^-]*-([^-]*)", 1))
