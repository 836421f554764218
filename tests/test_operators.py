"""Test operators that split large groups against reference implementations that process each group at once."""

from itertools import groupby, pairwise
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridetally.operators.groups import (
    with_group_totals,
    with_rank,
    with_cumulative_weight,
)
from ridetally.operators.neighbours import find_nearest_neighbours
from ridetally.operators.series import BLOCK_HOURS, find_constant_runs, gaps
from ridetally.plans.quality.counters import interpolate_gaps
from ridetally.plans.quality.resends import find_duplicate_files
from ridetally.sources.workspace import materialize
from tests.builders import (
    EPOCH,
    HEADER,
    HOUR,
    make_file_rows,
    make_dataframe,
    make_message,
    collect_sorted,
)


@pytest.fixture(scope="module")
def scores(spark):
    rng = Random(1)
    rows = [
        (row_id, rng.choice("aaab"), rng.choice([0, rng.randrange(-99, 99)]))
        for row_id in range(3000)
    ]
    return spark.createDataFrame(rows, "id int, team string, score int")


def test_group_totals_match_window_aggregates(scores):
    window = Window.partitionBy("team")
    result = with_group_totals(
        scores,
        ["team"],
        "id",
        {"low": (F.min, F.col("score")), "size": (F.sum, F.lit(1))},
    )
    expected = scores.select(
        "id",
        F.min("score").over(window).alias("low"),
        F.count("*").over(window).alias("size"),
    )
    assert collect_sorted(result, "id", "low", "size") == collect_sorted(expected)


def test_cumulative_weight_matches_window_sum(scores):
    result = with_cumulative_weight(
        scores, ["team"], F.col("id"), F.floor(F.col("id") / 7), F.col("score")
    )
    preceding_sum = F.sum("score").over(
        Window.partitionBy("team").orderBy("id")
    ) - F.col("score")
    assert collect_sorted(result, "id", "weight_before") == collect_sorted(
        scores.select("id", preceding_sum.alias("before"))
    )


def test_rank_matches_window_rank(scores):
    result = with_rank(
        scores, ["team"], "id", F.col("score"), F.floor(F.col("score") / 10)
    )
    expected_rank = F.rank().over(Window.partitionBy("team").orderBy("score"))
    assert collect_sorted(result, "id", "place") == collect_sorted(
        scores.select("id", expected_rank.alias("place"))
    )


@pytest.fixture(scope="module")
def long_series():
    """Return hourly rows with runs and gaps that end at, start at or cross one or more block boundaries."""
    rng, rows = Random(2), []
    for station_id in range(12):
        hour = -2 * BLOCK_HOURS - station_id
        while hour < 3 * BLOCK_HOURS:
            hours_to_boundary = -hour % BLOCK_HOURS
            length = rng.choice(
                [
                    1,
                    4,
                    7,
                    8,
                    hours_to_boundary,
                    max(hours_to_boundary - 4, 1),
                    2 * BLOCK_HOURS,
                ]
            )
            cnt = rng.randrange(2)
            rows += [(station_id, hour + offset, cnt) for offset in range(length)]
            hour += length + rng.choice([0, 0, 0, 1, 3, BLOCK_HOURS])
    return rows


def test_gaps_are_detected_across_blocks(spark, long_series):
    expected = [
        (station_id, hour + 1, next_hour - 1, cnt, next_cnt)
        for (station_id, hour, cnt), (next_station, next_hour, next_cnt) in pairwise(
            long_series
        )
        if station_id == next_station and next_hour > hour + 1
    ]
    assert (
        collect_sorted(
            gaps(
                spark.createDataFrame(
                    long_series, "station_id int, hour_no long, cnt int"
                )
            )
        )
        == expected
    )


def test_constant_runs_are_merged_across_blocks(spark, long_series):
    expected = []
    keyed = [
        ((station_id, hour - index, cnt), hour)
        for index, (station_id, hour, cnt) in enumerate(long_series)
    ]
    for (station_id, _, cnt), run in groupby(keyed, itemgetter(0)):
        hours = [hour for _, hour in run]
        if len(hours) >= 8:
            expected.append((station_id, hours[0], hours[-1], cnt))
    series = spark.createDataFrame(long_series, "station_id int, hour_no long, cnt int")
    assert collect_sorted(find_constant_runs(series, 8)) == expected


def test_short_gaps_are_interpolated_across_blocks(spark):
    counts = {-1: 0, 6: 14, 14: 1}
    readings = make_dataframe(
        spark,
        "ride_readings",
        [make_message(EPOCH + hour * HOUR, cnt) for hour, cnt in counts.items()],
    )
    assert collect_sorted(interpolate_gaps(readings), "ts", "rides", "is_filled") == [
        *(
            (EPOCH + hour * HOUR, 2.0 * (hour + 1), 0 <= hour < 6)
            for hour in range(-1, 7)
        ),
        (EPOCH + 14 * HOUR, 1.0, False),
    ]


def test_duplicate_files_are_detected_regardless_of_line_numbering(spark):
    text = ["a", "b", "c", "d"]
    renumbered = [
        row | {"line_no": row["line_no"] * 40_000}
        for row in make_file_rows(2, [HEADER, *text])
    ]
    lines = make_dataframe(
        spark,
        "ride_lines",
        make_file_rows(1, text) + renumbered + make_file_rows(3, ["a", "c", "b", "d"]),
    )
    assert collect_sorted(
        find_duplicate_files(lines), "file_id", "original_file_id", "copies"
    ) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]


def collect_neighbours(spark, vectors: np.ndarray, **options):
    points = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    return find_nearest_neighbours(
        materialize(points, "points"), 5, **options
    ).toPandas()


def test_nearest_neighbours_handles_many_cells_and_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4, 24))[rng.integers(4, size=3000)] + rng.normal(
        0, 0.2, size=(3000, 24)
    )
    vectors[::3] = vectors[0]
    result = collect_neighbours(spark, vectors, cell_size=256)

    fifth_nearest = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors]
    )
    assert (result.groupby("id").peer_id.nunique() == 5).all() and len(
        result
    ) == 5 * len(vectors)
    assert (result.id != result.peer_id).all()
    assert np.allclose(
        result.distance,
        np.linalg.norm(vectors[result.id] - vectors[result.peer_id], axis=1),
    )
    assert (result.distance <= fifth_nearest[result.id] + 1e-12).mean() >= 0.94


@pytest.mark.parametrize("size", [1, 2, 6])
def test_nearest_neighbours_returns_all_pairs_for_small_inputs(spark, size):
    assert len(collect_neighbours(spark, np.eye(6)[:size])) == size * (size - 1)
