"""Edge case tests for column expressions. Malformed inputs are intentional."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from ridetally.functions import calendar, classes, fields, numbers
from tests.builders import setting

DST_GAP = datetime(2024, 3, 31, 1)

CASES = {
    fields.to_integer: (
        "string",
        {"+7": 7, "007": 7, "-2147483648": -(2**31)},
        ["2147483648", "182.0", " 5", "5 ", '"5"', "", "1e1", "٥"],
    ),
    fields.to_number: (
        "string",
        {
            "12": 12.0,
            "12.": 12.0,
            ".5": 0.5,
            "1e1": 10.0,
            " -3.5 ": -3.5,
            "-Infinity": -inf,
            "NaN": nan,
        },
        ["", " ", ".", "1e", "inf", "nan", "1.0d", "0x1p3", "7°C", "−3.0"],
    ),
    fields.to_exact_time: (
        "string",
        {"2024-03-31 01:00:00": DST_GAP},
        [
            "2023-02-29 08:00:00",
            "2024-03-05 24:00:00",
            "2024-3-5 07:00:00",
            "2024-03-05T07:00:00",
            "2024-03-05",
        ],
    ),
    fields.leading_date: (
        "string",
        dict.fromkeys(
            ["2015-1-4 3:00", "2015-01-04", "2015-01-04T", "2015-01-04 noon"],
            date(2015, 1, 4),
        ),
        [
            "2015-02-30",
            "2015-01",
            "15-01-04",
            " 2015-01-04",
            "2015-01-04x",
            "04/01/2015",
        ],
    ),
    fields.hour_text: (
        "string",
        {
            "2015-01-04 03:00:00": "03",
            "2015-1-4 3:00": "3",
            "2015-01-04 19": "19",
            "a b c": "b",
        },
        ["2015-01-04", "2015-01-04 ", "2015-01-04  03:00", "2015-01-04T03:00:00"],
    ),
    fields.month_text: (
        "string",
        {"2015-01-04": "01", "2015-1-4": "1", "2015-13": "13", "-1-": "1"},
        ["04/01/2015", "2015-", "a--b"],
    ),
    classes.temp_class: (
        "double",
        {
            -5.0: "cold",
            9.99: "cold",
            10.0: "normal",
            20.0: "normal",
            20.01: "warm",
            nan: "warm",
        },
        [],
    ),
    classes.wind_class: (
        "double",
        {
            0.0: "no_wind",
            12.0: "no_wind",
            12.01: "windy",
            18.0: "windy",
            18.01: "very_windy",
            nan: "very_windy",
        },
        [],
    ),
    classes.season_class: (
        "double",
        {-0.9: "spring", 0.9: "spring", 1.0: "summer", 2.0: "fall", 3.99: "winter"},
        [-1.0, 4.0, nan, inf],
    ),
    calendar.weekday_name: (
        "date",
        {date(2015, 1, 4): "Sunday", date(1969, 12, 29): "Monday"},
        [],
    ),
    calendar.hour_number: (
        "timestamp_ntz",
        {datetime(1969, 12, 31, 23): -1, DST_GAP: 475_513},
        [],
    ),
    calendar.hour_at: (
        "bigint",
        {-1: datetime(1969, 12, 31, 23), 475_513: DST_GAP},
        [],
    ),
    calendar.microsecond_number: (
        "timestamp_ntz",
        {DST_GAP.replace(microsecond=1): 1_711_846_800_000_001},
        [],
    ),
    numbers.one_decimal: (
        "double",
        {
            1.0: "1.0",
            0.25: "0.3",
            -0.25: "-0.3",
            -0.04: "0.0",
            1e7: "10000000.0",
            -1e40: f"-1{'0' * 40}.0",
        },
        [nan, inf, -inf],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_converts_valid_values_and_returns_null_for_invalid(spark, function, ansi):
    input_type, valid_cases, invalid_inputs = CASES[function]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        actual = [
            value for (value,) in input_df.select(function(F.col("value"))).collect()
        ]
    assert repr(actual) == repr(list(expected.values()))


def test_sum_squared_deviations_avoids_catastrophic_cancellation(spark):
    input_df = spark.createDataFrame(
        [(2**31 - 1, 3_000_000), (2**31 - 2, 1_000_000)], "value int, times bigint"
    )
    assert (
        input_df.agg(
            numbers.sum_squared_deviations(F.col("value"), F.col("times"))
        ).first()[0]
        == 750_000
    )
