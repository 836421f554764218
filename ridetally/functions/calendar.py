"""Date parts and hour arithmetic for wall-clock (`timestamp_ntz`) timestamps.

These helpers treat every day as 24 hours. They avoid `date_format`, `date_trunc` and `timestampdiff`,
which convert through the session time zone and shift hours on the day daylight saving time starts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK

# Weekday labels used in reports, independent of locale.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")


def weekday_name(time: Column) -> Column:
    """Return the full English weekday name of a date or timestamp."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(time))


def is_weekend(time: Column) -> Column:
    return F.weekday(time) >= WEEKDAY_NAMES.index("Saturday")


def month_start(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def quarter_start(time: Column) -> Column:
    return F.trunc(time.cast("date"), "quarter")


def epoch_day(time: Column) -> Column:
    """Return the number of days since 1970-01-01; `date_from_unix_date` is the inverse."""
    return F.unix_date(time.cast("date"))


def hour_number(time: Column) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00."""
    return epoch_day(time).cast("bigint") * HOURS_PER_DAY + F.hour(time)


def hour_at(number: Column) -> Column:
    """Convert an epoch hour from `hour_number` to the timestamp at the start of that hour."""
    return F.expr(_EPOCH) + F.make_dt_interval(hours=number.cast("int"))


def microsecond_number(time: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return ((time - F.expr(_EPOCH)).cast("decimal(20,6)") * 1_000_000).cast("bigint")
