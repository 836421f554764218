"""Tests that higher message volume increases task count rather than task size."""

import pyarrow.parquet as pq
import pytest

from ridetally.jobs import JOBS
from ridetally.operators.messages import current_readings
from ridetally.plans.ingest.compaction import compact
from tests.builders import make_arrow_table, make_dataframe, make_hourly_messages
from tests.task_metrics import finished_tasks

FILE_BYTES = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def session(spark):
    """Return a Spark session whose configuration is isolated from other tests."""
    return spark.newSession()


@pytest.mark.parametrize("newest", [current_readings, compact])
@pytest.mark.parametrize(
    "own, expected",
    [
        ({}, ["16m", "16m"]),
        ({FILE_BYTES: "1g", SHUFFLE_BYTES: "64k"}, ["16m", "64k"]),
        ({"spark.ridetally.taskBytes": "100m", SHUFFLE_BYTES: "32m"}, ["100m", "32m"]),
    ],
)
def test_partition_sizes_are_lowered_but_never_raised(session, newest, own, expected):
    for key, value in own.items():
        session.conf.set(key, value)
    newest(make_dataframe(session, "ride_readings", make_hourly_messages([1])))
    assert [session.conf.get(key) for key in (FILE_BYTES, SHUFFLE_BYTES)] == expected


def test_single_core_export_is_split_into_small_tasks(session, tmp_path):
    messages = [
        row
        for station_id in range(20)
        for row in make_hourly_messages(range(1000), station_id=station_id)
    ]
    pq.write_table(
        make_arrow_table("ride_readings", messages),
        tmp_path / "ride_readings.parquet",
        row_group_size=500,
    )
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    session.conf.set("spark.ridetally.taskBytes", "64k")
    with finished_tasks(session) as tasks:
        lines_df = JOBS["export_ride_files"](session, str(tmp_path))
    assert lines_df.count() == len(messages)
    assert (
        max(task.rows_read + task.rows_fetched for task in tasks if task.peak_bytes)
        <= len(messages) / 5
    )
