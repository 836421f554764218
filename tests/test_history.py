"""Tests for the count history, with hand-computed expected results."""

from random import Random

import pyarrow.parquet as pq

from ridetally.plans.ingest.history import CountHistory
from tests.builders import (
    HOUR,
    MONDAY,
    make_correction,
    make_dataframe,
    make_message,
    stopping_at_commit,
    collect_sorted,
)
from tests.comparison import assert_matches_sql


def at(hour: int):
    return MONDAY + hour * HOUR


def test_history_merges_adjacent_equal_counts_and_supports_as_of_queries(
    spark, tmp_path
):
    stale_message, *messages = (
        make_message(MONDAY, cnt, received_at=at(hour))
        for hour, cnt in [(4, 9), (1, 5), (2, 5), (3, -1)]
    )
    messages += [
        make_message(MONDAY, cnt, received_at=at(hour))
        for hour, cnt in [(5, 1), (5, 6), (9, 7)]
    ]
    changes = [
        (6, "set", 6),
        (7, "set", 8),
        (8, "delete", 8),
        (10, "set", None),
        (11, "set", 8),
    ]
    corrections = [
        make_correction(MONDAY, kind, cnt, issued_at=at(hour))
        for hour, kind, cnt in changes
    ]
    history = CountHistory(spark, str(tmp_path))
    history.add(
        make_dataframe(spark, "ride_readings", [stale_message]),
        make_dataframe(spark, "count_corrections", corrections),
    )
    assert collect_sorted(history.as_of(at(4)), "cnt") == [(9,)]

    history.add(
        make_dataframe(spark, "ride_readings", messages * 2),
        make_dataframe(spark, "count_corrections", []),
    )
    assert collect_sorted(history.periods().drop("station_id", "ts")) == [
        (1, 5, "feed", at(1), at(3)),
        (2, 6, "feed", at(5), at(7)),
        (3, 8, "correction", at(7), at(8)),
        (4, 8, "correction", at(11), None),
    ]
    assert [
        collect_sorted(history.as_of(at(hour)), "cnt") for hour in (0, 3, 7, 99)
    ] == [[], [], [(8,)], [(8,)]]


def test_history_loads_are_order_independent_restartable_and_idempotent(
    spark, tmp_path, awkward_dir
):
    table_names = ("ride_readings", "count_corrections")
    tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    for rows in tables.values():
        Random(1).shuffle(rows)
    first_batch, second_batch = (
        [make_dataframe(spark, name, rows[start::2]) for name, rows in tables.items()]
        for start in (0, 1)
    )
    history = CountHistory(spark, str(tmp_path))
    history.add(*first_batch)
    with stopping_at_commit(history.claims):
        history.add(*second_batch)
    for batch in (second_batch, first_batch):
        CountHistory(spark, str(tmp_path)).add(*batch)
    assert_matches_sql(
        CountHistory(spark, str(tmp_path)).periods(), "count_history", awkward_dir
    )
