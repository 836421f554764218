"""Tests for ingest job output, including interrupted runs and reruns. Invalid rows are intentional."""

from datetime import date, datetime
from itertools import permutations

import pytest

from ridetally.operators.messages import current_readings
from ridetally.plans.ingest.compaction import CompactedFeed
from ridetally.plans.ingest.corrected_counts import CorrectedCounts
from ridetally.plans.ingest.export import format_csv_lines, export_readings
from ridetally.plans.ingest.file_counts import FileCounts
from ridetally.plans.ingest.typed_rides import save_typed_rides
from ridetally.plans.reports.definitions import COUNT_PER_HOUR
from ridetally.plans.reports.single import run_report
from ridetally.sources.text_files import write_ride_files
from tests.builders import (
    DAY,
    HEADER,
    HOUR,
    MONDAY,
    make_correction,
    make_file_rows,
    make_dataframe,
    make_hourly_messages,
    make_message,
    ride_line,
    setting,
    stopping_at_commit,
    collect_sorted,
)
from tests.task_metrics import finished_tasks

FEBRUARY = datetime(2024, 2, 1)


def list_month_files(table, month: int) -> set[str]:
    return {
        file
        for file in table.read().inputFiles()
        if f"/year=2024/month={month}/" in file
    }


def test_typed_rides_are_partitioned_by_month_and_invalid_lines_quarantined_unchanged(
    spark, tmp_path
):
    invalid_line = ride_line("2024-1-1 8:00", " 5", season="NaN")
    lines = make_file_rows(
        1, [HEADER, ride_line(MONDAY), "", invalid_line, ride_line(FEBRUARY, hum="n/a")]
    )
    outputs = save_typed_rides(
        make_dataframe(spark, "ride_lines", lines), str(tmp_path / "out")
    )
    assert collect_sorted(outputs["rides"], "line_no", "ts", "hum") == [
        (2, MONDAY, 70.0),
        (5, FEBRUARY, None),
    ]
    assert collect_sorted(outputs["quarantine"], "line", "bad_fields") == [
        (invalid_line, "timestamp,cnt,season")
    ]
    assert {path.name for path in tmp_path.glob("out/kind=rides/year=2024/*")} == {
        "month=1",
        "month=2",
    }


def make_monthly_lines(spark, num_years: int):
    """Build a single-partition DataFrame with two widely separated lines per month and one malformed line."""
    months = [
        datetime(2000 + year, month, 1)
        for year in range(num_years)
        for month in range(1, 13)
    ]
    return make_dataframe(
        spark,
        "ride_lines",
        make_file_rows(1, [*map(ride_line, months * 2), "cut short"]),
    ).coalesce(1)


def test_typed_rides_are_written_without_sorting(spark, tmp_path):
    with finished_tasks(spark) as tasks:
        save_typed_rides(make_monthly_lines(spark, 3), str(tmp_path / "out"))
    assert [
        (task.rows_written, task.peak_bytes) for task in tasks if task.rows_written
    ] == [(73, 0)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_writes_all_partitions_when_months_exceed_concurrent_writer_limit(
    spark, tmp_path
):
    outputs = save_typed_rides(make_monthly_lines(spark, 22), str(tmp_path / "out"))
    assert collect_sorted(outputs["rides"], "line_no") == [
        (line_no,) for line_no in range(1, 529)
    ]
    assert collect_sorted(outputs["quarantine"], "line_no") == [(529,)]
    assert len(list(tmp_path.glob("out/kind=rides/year=*/month=*"))) == 264


def test_file_loads_are_order_independent_restartable_and_idempotent(spark, tmp_path):
    original_rows = make_file_rows(
        9, [ride_line(MONDAY, 1), ride_line(MONDAY + HOUR, 2), ride_line(FEBRUARY, 3)]
    )
    revised_rows = make_file_rows(
        2,
        [ride_line(MONDAY, 7), ride_line(MONDAY, -8), ride_line(MONDAY + HOUR, "")],
        MONDAY + DAY,
    )
    for index, (first_batch, second_batch) in enumerate(
        permutations([original_rows, revised_rows])
    ):
        store = FileCounts(spark, str(tmp_path / str(index)))
        store.load(make_dataframe(spark, "ride_lines", first_batch))
        committed_rows = collect_sorted(store.counts.read())
        with stopping_at_commit(store.counts):
            store.load(make_dataframe(spark, "ride_lines", second_batch))

        store = FileCounts(spark, str(tmp_path / str(index)))
        assert collect_sorted(store.counts.read()) == committed_rows
        store.load(make_dataframe(spark, "ride_lines", second_batch))
        february_files = list_month_files(store.counts, 2)
        store.load(make_dataframe(spark, "ride_lines", revised_rows))
        assert collect_sorted(store.counts.read(), "ts", "cnt") == [
            (MONDAY, -8),
            (MONDAY + HOUR, 2),
            (FEBRUARY, 3),
        ]
        assert collect_sorted(store.quarantine.read(), "file_id", "line_no") == [(2, 3)]
        assert february_files and list_month_files(store.counts, 2) == february_files


def test_reprocessing_month_overwrites_only_its_partition(spark, tmp_path):
    last_hour = FEBRUARY - HOUR
    initial_messages = [
        make_message(last_hour, 1),
        make_message(FEBRUARY, 2),
        make_message(None, 3),
    ]
    feed = CompactedFeed(spark, str(tmp_path))
    feed.rebuild(make_dataframe(spark, "ride_readings", initial_messages))
    february_files = list_month_files(feed.newest, 2)

    updates = [make_message(last_hour, None, hum=12.5), make_message(FEBRUARY, 20)]
    feed.redo_month(
        make_dataframe(
            spark, "ride_readings", initial_messages + initial_messages + updates
        ),
        date(2024, 1, 15),
    )
    assert collect_sorted(
        feed.newest.read(), "ts", "cnt", "hum", "versions", "deliveries"
    ) == [
        (last_hour, None, 12.5, 2, 3),
        (FEBRUARY, 2, 70.0, 1, 1),
    ]
    assert february_files and list_month_files(feed.newest, 2) == february_files
    assert collect_sorted(feed.quarantine.read(), "cnt") == [(3,)]


def test_correction_merges_are_order_independent_restartable_and_idempotent(
    spark, tmp_path
):
    newer_batch = [
        make_correction(MONDAY, "delete", issued_at=FEBRUARY),
        make_correction(MONDAY + HOUR, "set", 2, issued_at=FEBRUARY),
        make_correction(MONDAY + 9 * HOUR, "set", 9, issued_at=FEBRUARY),
        make_correction(MONDAY + 2 * HOUR, "SET", 50, issued_at=FEBRUARY),
    ]
    older_batch = [
        make_correction(MONDAY, "set", 60),
        make_correction(MONDAY + HOUR, "delete"),
        make_correction(MONDAY, None),
    ]
    readings_df = current_readings(
        make_dataframe(
            spark,
            "ride_readings",
            make_hourly_messages([1, 2, 3]) + [make_message(FEBRUARY, 4)],
        )
    )
    store = CorrectedCounts(spark, str(tmp_path))
    store.store_readings(readings_df)
    february_files = list_month_files(store.hours, 2)
    with stopping_at_commit(store.hours):
        store.merge(make_dataframe(spark, "count_corrections", newer_batch))

    store = CorrectedCounts(spark, str(tmp_path))
    assert collect_sorted(store.read(), "cnt", "origin") == [
        (cnt, "feed") for cnt in (1, 2, 3, 4)
    ]
    expected = [(2, "updated"), (3, "feed"), (4, "feed"), (9, "inserted")]
    for batch in (newer_batch, older_batch, newer_batch):
        store.merge(make_dataframe(spark, "count_corrections", batch))
        assert collect_sorted(store.read(), "cnt", "origin") == expected
    assert collect_sorted(store.quarantine.read(), "kind") == [(None,), ("SET",)]
    assert february_files and list_month_files(store.hours, 2) == february_files

    store.store_readings(readings_df)
    assert collect_sorted(store.read(), "cnt", "origin") == expected


def test_exported_files_have_headers_and_are_valid_report_input(spark, tmp_path):
    dst_gap_hour = datetime(2024, 3, 31, 1)
    edge_case_message = make_message(
        dst_gap_hour,
        5,
        station_id=2,
        network_id=7,
        t1=-0.04,
        t2=-3.45,
        hum=float("nan"),
        season=None,
    )
    readings_df = current_readings(
        make_dataframe(
            spark,
            "ride_readings",
            [*make_hourly_messages([1, 2, 3]), edge_case_message],
        )
    )
    output_dir = tmp_path / "export"
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "2"):
        export_readings(readings_df, str(output_dir))

    lines_by_file = {
        path: path.read_text().splitlines()
        for path in output_dir.glob("network_id=*/part-*")
    }
    assert len(lines_by_file) == 3 and {
        lines[0] for lines in lines_by_file.values()
    } == {HEADER}
    exported_rows = sorted(
        (int(path.parent.name[11:]), line)
        for path, lines in lines_by_file.items()
        for line in lines[1:]
    )
    assert exported_rows == collect_sorted(
        format_csv_lines(readings_df), "network_id", "line"
    )
    assert exported_rows[0] == (7, "2024-03-31 01:00:00,5,0.0,-3.5,,5.0,1.0,0.0,0.0,")

    totals_df = run_report(
        spark, COUNT_PER_HOUR, str(output_dir), str(tmp_path / "report"), strict=True
    )
    assert collect_sorted(totals_df) == [("00", 1), ("01", 7), ("02", 3)]
    with pytest.raises(FileExistsError):
        export_readings(readings_df, str(output_dir))


def test_ride_files_are_written_without_sorting(spark, tmp_path):
    rows = [(index % 3, ride_line(cnt=index)) for index in range(12)]
    lines_df = spark.createDataFrame(rows, "network_id bigint, line string").coalesce(1)
    with finished_tasks(spark) as tasks:
        write_ride_files(lines_df, "network_id", str(tmp_path / "export"))
    assert [(task.rows_written, task.peak_bytes) for task in tasks] == [(12, 0)]
    for network_id in range(3):
        (file,) = tmp_path.glob(f"export/network_id={network_id}/part-*")
        assert file.read_text().splitlines() == [
            HEADER,
            *(line for _, line in rows[network_id::3]),
        ]
