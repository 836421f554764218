"""Fuzz tests comparing line parsing with full validation and plain Python on randomly corrupted synthetic lines."""

import re
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from ridetally.functions.fields import may_be_invalid
from ridetally.operators.lines import LABELS, any_null, validate_lines, with_labels
from tests.builders import make_file_rows, make_dataframe, ride_line, collect_sorted


@pytest.fixture(scope="module")
def texts():
    rng = Random(6)

    def corrupt_line(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *"0349 ,:-.+eT雨"])
                + text[index + rng.choice([0, 1, 1, 30]) :]
            )
        return text

    dates = product([0, 1582, 1900, 2023, 2024], range(14), range(33))
    return [
        *(
            ride_line(f"{year:04}-{month:02}-{day:02} 23:00:00")
            for year, month, day in dates
        ),
        *(
            corrupt_line(ride_line("2024-02-28 23:59:59", rng.choice([7, 999_999_999])))
            for _ in range(8000)
        ),
    ]


@pytest.fixture(scope="module")
def lines(spark, texts):
    return make_dataframe(spark, "ride_lines", make_file_rows(1, texts)).repartition(4)


def test_fast_path_lines_pass_full_validation(lines):
    fast_path_df = lines.filter(~may_be_invalid(F.col("line")) & (F.col("line") != ""))
    assert fast_path_df.count() > 2000
    assert (
        validate_lines(fast_path_df).filter(F.col("bad_fields").isNotNull()).collect()
        == []
    )
    assert with_labels(fast_path_df).filter(any_null(*LABELS)).collect() == []


@pytest.mark.parametrize(
    "labels",
    [("hour", "month", "cnt", "is_weekend"), LABELS],
    ids=["some labels", "all labels"],
)
def test_field_parsing_matches_python_reference(lines, texts, labels):
    def split_part(text: str, separator: str, index: int) -> str:
        return "".join(text.split(separator)[index : index + 1])

    def parse_expected_fields(text: str) -> tuple:
        timestamp = split_part(text, ",", 0)
        count = split_part(text, ",", 1)
        is_integer = (
            re.fullmatch("[+-]?[0-9]+", count) and -(2**31) <= int(count) < 2**31
        )
        hour = split_part(split_part(timestamp, " ", 1), ":", 0)
        month = split_part(timestamp, "-", 1)
        return (
            hour or None,
            month or None,
            int(count) if is_integer else None,
            split_part(text, ",", 8) or None,
        )

    actual = collect_sorted(
        with_labels(lines, labels), "line_no", "hour", "month", "cnt", "is_weekend"
    )
    assert [row[1:] for row in actual] == list(map(parse_expected_fields, texts))
