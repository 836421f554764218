"""Numeric column expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the inclusive range from `lower_bound` to `upper_bound`."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def array_sum(values: Column | str, result_type: str = "double") -> Column:
    """Sum the elements of an array, which must not contain nulls."""
    return F.aggregate(
        values, F.lit(0).cast(result_type), lambda acc, value: acc + value
    )


def one_decimal(value: Column) -> Column:
    """Format a value to one decimal place, rounding half away from zero. Non-finite values return null.

    The output never contains an exponent or negative zero. The slower `format_string` is only used
    as a fallback for values that overflow the decimal type.
    """
    formatted = F.coalesce(
        value.try_cast("decimal(38,1)").cast("string"),
        F.format_string("%.1f", value.cast("double")),
    )
    return F.when(finite_or_null(value.cast("double")).isNotNull(), formatted)


def sum_squared_deviations(value: Column, frequency: Column) -> Column:
    """Aggregate 32-bit values into a frequency-weighted sum of squared deviations from the mean.

    The sum is computed exactly around the integer part of the mean, then corrected for the fractional
    part. This avoids catastrophic cancellation for large values with low variance.
    """
    count = F.sum(frequency)
    total = F.sum(value * frequency)
    sum_squares = F.sum(
        (value.cast("bigint") * value).cast("decimal(19,0)") * frequency
    )
    remainder = total % count
    integer_mean = ((total - remainder) / count).cast("decimal(10,0)")
    return (sum_squares - integer_mean * (total + remainder)).cast(
        "double"
    ) - remainder * (remainder / count)
