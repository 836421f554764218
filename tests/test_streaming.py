"""Tests that streaming jobs match batch results regardless of input order or interruptions."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from ridetally.streaming.alerts import SilentStations, SurgeAlerts
from ridetally.streaming.corrected_totals import CorrectedTotals
from ridetally.streaming.feed_tables import DailyTotals, StationState, WeatherMeans
from ridetally.streaming.lines import LineIngest, LiveReport
from ridetally.streaming.replay import replay
from tests.builders import (
    DAY,
    HOUR,
    MONDAY,
    make_arrow_table,
    make_correction,
    make_file_rows,
    make_message,
    ride_line,
    stopping_at_commit,
    collect_sorted,
    write_tables,
)
from tests.task_metrics import finished_tasks

# Maps each job name to its class and the table whose commit completes a micro-batch.
STREAMING_JOBS = {
    "stream_count_per_hour": (LiveReport, "tallies"),
    "stream_weather_means": (WeatherMeans, "means"),
    "stream_daily_totals": (DailyTotals, "totals"),
    "stream_station_state": (StationState, "stations"),
    "stream_corrected_totals": (CorrectedTotals, "totals"),
    "stream_silent_stations": (SilentStations, "alerts"),
    "stream_surge_alerts": (SurgeAlerts, "weeks"),
}


class StreamingJobHarness:
    """Manage a job's landing and output directories, creating a new job instance per run by default."""

    def __init__(self, spark, base_dir: Path, job_type):
        self.spark = spark
        self.folder = base_dir
        self.job_type = job_type
        self.deliveries = 0

    def job(self):
        return self.job_type(self.spark, str(self.folder / "out"))

    def land(self, *rows_per_input: list[dict]) -> None:
        self.deliveries += 1
        for source, rows in zip(self.job_type.inputs, rows_per_input, strict=True):
            path = self.folder / source.table / str(self.deliveries)
            path.parent.mkdir(exist_ok=True)
            if source.as_text:
                path.write_text(
                    "".join(f"\n{row['line']}" for row in rows), encoding="utf-8"
                )
            else:
                pq.write_table(make_arrow_table(source.table, rows), path)
            # Backdate each file's modification time to months before that of the previous delivery.
            os.utime(path, (0, 10**9 - self.deliveries * 10**7))

    def run(self, job=None):
        job = job or self.job()
        job.run(
            *(
                source.stream(self.spark, str(self.folder / source.table))
                for source in job.inputs
            )
        )
        return job

    def deliver(self, *rows_per_input: list[dict]) -> list[tuple]:
        self.land(*rows_per_input)
        return collect_sorted(self.run().result())


def make_shuffled_batches(data_dir: str, job_type) -> list[tuple[list[dict], ...]]:
    batches_per_input = []
    for source in job_type.inputs:
        rows = pq.read_table(f"{data_dir}/{source.table}.parquet").to_pylist()
        Random(4).shuffle(rows)
        batches_per_input.append([rows[start::3] for start in range(3)])
    return list(zip(*batches_per_input))


def test_one_shot_and_long_running_queries_resume_from_same_checkpoint(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, WeatherMeans)
    first, second, third = (
        make_message(MONDAY, cnt, wind_speed=None) for cnt in (1, 2, 6)
    )
    harness.deliver([first])

    job = harness.job()
    with ThreadPoolExecutor() as pool:
        stream = job.inputs[0].stream(spark, str(tmp_path / "ride_readings"))
        harness.land([first, second])
        future = pool.submit(job.run, stream, every="200 milliseconds")
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "out/checkpoints/means/commits/1").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        kept_running = not future.done()
        for query in spark.streams.active:
            query.stop()
        future.result()

    assert kept_running and collect_sorted(job.result(), "messages", "avg_count") == [
        (2, 1.5)
    ]
    assert harness.deliver([first, second, third]) == [
        (100, "temp", "00", "normal", 3, 3.0)
    ]


def test_replayed_batch_does_not_duplicate_lines(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LineIngest)
    # The second line is intentionally malformed.
    assert harness.deliver(make_file_rows(1, [ride_line(cnt=4), " broken,"])) == [
        (1, 1, 1, 4)
    ]
    for commit_file in (tmp_path / "out/checkpoints/lines/commits").iterdir():
        commit_file.unlink()
    assert harness.deliver(make_file_rows(2, [ride_line(cnt=5)])) == [
        (1, 1, 1, 4),
        (2, 1, 0, 5),
    ]
    assert collect_sorted(harness.job().stored("quarantine"), "line") == [(" broken,",)]


def test_live_report_quarantines_malformed_lines_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LiveReport)
    # The second line is intentionally malformed.
    harness.land(make_file_rows(1, [ride_line(cnt=4), "broken"]))
    job = harness.job()
    with stopping_at_commit(job.tallies):
        harness.run(job)
    assert harness.deliver(make_file_rows(2, [ride_line(cnt=5)])) == [("08", 2, 9)]
    assert collect_sorted(harness.job().quarantine(), "line", "row_count") == [
        ("broken", 1)
    ]


def test_daily_window_closes_48_hours_after_start(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, DailyTotals)
    on_time = make_message(MONDAY, 2, received_at=MONDAY + 2 * DAY - HOUR / 3600)
    late = make_message(MONDAY, 50, received_at=MONDAY + 2 * DAY)
    assert harness.deliver([late]) == [(1, MONDAY.date(), 0, 0, 1)]
    assert harness.deliver([on_time, late]) == [(1, MONDAY.date(), 1, 2, 1)]
    assert collect_sorted(harness.job().late(), "cnt") == [(50,)]


def test_replaced_and_deleted_counts_are_retracted_from_totals(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, CorrectedTotals)
    assert harness.deliver(
        [make_message(MONDAY, 5), make_message(MONDAY + HOUR, 7)], []
    ) == [("00", 1, 5), ("01", 1, 7)]
    assert harness.deliver(
        [make_message(MONDAY, 6)], [make_correction(MONDAY + HOUR, "delete")]
    ) == [("00", 1, 6)]
    assert (
        harness.deliver(
            [make_message(MONDAY, None), make_message(MONDAY + HOUR, 8)], []
        )
        == []
    )


def test_inactivity_alert_is_opened_closed_and_retracted(spark, tmp_path):
    def make_station_messages(station_id: int, *hours: int) -> list[dict]:
        return [
            make_message(
                MONDAY, 0, station_id=station_id, received_at=MONDAY + hour * HOUR
            )
            for hour in hours
        ]

    harness = StreamingJobHarness(spark, tmp_path, SilentStations)
    assert harness.deliver(
        make_station_messages(1, 0) + make_station_messages(2, 1, 7)
    ) == [(1, MONDAY, None, 7 * 3600)]
    assert harness.deliver(make_station_messages(1, 12)) == [
        (1, MONDAY, MONDAY + 12 * HOUR, 12 * 3600)
    ]
    assert harness.deliver(make_station_messages(1, 6)) == []


def test_late_history_triggers_surge_alert_and_revision_retracts_it(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, SurgeAlerts)
    history = [make_message(MONDAY - days * DAY, 7) for days in (1, 2, 3, 8)]
    assert harness.deliver([make_message(MONDAY, 21), *history]) == []
    assert harness.deliver([make_message(MONDAY - 7 * DAY, 6)]) == [
        (1, MONDAY, 21, 4, 6.75)
    ]
    assert harness.deliver([make_message(MONDAY - 7 * DAY, 7)]) == []


@pytest.mark.parametrize("name", ["stream_daily_totals", "stream_silent_stations"])
def test_small_batch_and_compaction_do_not_rewrite_other_month_partitions(
    spark, tmp_path, name
):
    job_type, table_name = STREAMING_JOBS[name]
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    job = harness.job()
    table = getattr(job, table_name)
    table.max_changes = 2

    def ingest_and_list_paths(*days: int) -> tuple[set[Path], set[Path]]:
        """Ingest one message per day; return all January and February files and the active March directories."""
        harness.land([make_message(MONDAY + day * DAY, 1) for day in days])
        harness.run(job)
        files = {
            file
            for file in Path(table.path).rglob("*.parquet")
            if file.parent.name in ("month=1", "month=2")
        }
        return files, {
            Path(file).parent for file in table.read().inputFiles() if "month=3" in file
        }

    initial_files, _ = ingest_and_list_paths(0, 40, 70)
    files_after_batch, uncompacted_dirs = ingest_and_list_paths(71)
    files_after_compaction, compacted_dirs = ingest_and_list_paths(72)
    assert (
        initial_files and initial_files == files_after_batch == files_after_compaction
    )
    assert (len(uncompacted_dirs), len(compacted_dirs)) == (2, 1)
    assert job.result().count() == {"totals": 5, "alerts": 4}[table_name]


@pytest.mark.parametrize("job_type", [LiveReport, LineIngest])
def test_backfill_writes_lines_without_buffering_for_sort(spark, tmp_path, job_type):
    lines = [
        row
        for day in (2, 0, 1)
        for row in make_file_rows(day, [ride_line()] * 50, MONDAY + day * DAY)
    ]
    with finished_tasks(spark) as tasks:
        result_df = replay(spark, write_tables(tmp_path, ride_lines=lines), job_type)
    assert {task.peak_bytes for task in tasks if task.rows_written >= 50} == {0}
    assert sum(total for (total,) in collect_sorted(result_df, "total_count")) == 1500
