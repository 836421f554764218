from pathlib import Path

import pytest

from ridetally.cli import main
from ridetally.jobs import JOBS
from ridetally.plans.ingest.compaction import CompactedFeed
from ridetally.plans.ingest.corrected_counts import CorrectedCounts
from ridetally.stores import STORES
from ridetally.streaming.lines import LiveReport
from tests.builders import (
    DAY,
    MONDAY,
    make_correction,
    make_file_rows,
    make_hourly_messages,
    make_message,
    ride_line,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path / "tables",
        ride_lines=make_file_rows(1, [ride_line()]),
        ride_readings=[
            *make_hourly_messages([4, None, 6]),
            make_message(MONDAY + 40 * DAY, 9, station_id=2),
        ],
        count_corrections=[make_correction(MONDAY, "set", 5)],
    )


def test_report_requires_input_and_output(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["report", "count_per_hour", "rides.csv"])
    assert capsys.readouterr().err.endswith("required: output\n")


def test_report_ignores_extra_arguments_and_rejects_existing_output(spark, tmp_path):
    (tmp_path / "rides.csv").write_text(ride_line(cnt=3))
    command = [
        "report",
        "avg_per_hour_wind",
        str(tmp_path / "rides.csv"),
        str(tmp_path / "out"),
        "surplus",
    ]
    main(command)
    assert (tmp_path / "out/part-00000").read_text() == "((08,no_wind),3.0)\n"
    with pytest.raises(SystemExit, match="already exists"):
        main(command)


def test_strict_mode_exits_on_malformed_line(spark, tmp_path):
    (tmp_path / "rides.csv").write_text(ride_line(season="4.0"))
    with pytest.raises(SystemExit, match="bad line.*avg_per_day_season"):
        main(
            [
                "report",
                "all_reports",
                str(tmp_path / "rides.csv"),
                str(tmp_path / "out"),
                "--strict",
            ]
        )
    assert not list(tmp_path.glob("out/*"))


def test_list_prints_one_line_per_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_readme_lists_every_job_and_store():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in (*JOBS, *STORES) if f"`{name}`" not in readme] == []


def test_run_writes_job_output(spark, tables, tmp_path):
    main(["run", "missing_hours", tables, str(tmp_path / "out")])
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out")),
        "gap_hours",
        "cnt_before",
        "cnt_after",
    ) == [(1, 4, 6)]


@pytest.mark.parametrize("name", STORES)
def test_store_writes_to_output_directory(spark, tables, tmp_path, name):
    main(["store", name, tables, str(tmp_path / "store")])
    assert list(tmp_path.glob("store/**/part-*"))


def test_subsequent_commands_update_existing_store(spark, tables, tmp_path):
    store_dir = str(tmp_path / "store")
    main(["store", "feed_counts", tables, store_dir])
    main(["store", "corrections", tables, store_dir])
    assert collect_sorted(CorrectedCounts(spark, store_dir).read(), "cnt") == [
        (5,),
        (6,),
        (9,),
    ]


def test_store_compacts_single_month(spark, tables, tmp_path):
    main(
        [
            "store",
            "compacted_feed",
            tables,
            str(tmp_path / "store"),
            "--month",
            "2024-02",
        ]
    )
    assert collect_sorted(
        CompactedFeed(spark, str(tmp_path / "store")).newest.read(), "cnt"
    ) == [(9,)]


def test_stream_resumes_from_output_directory(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for cnt in (1, 2):
        (tmp_path / f"landing/{cnt}.csv").write_text(ride_line(cnt=cnt))
        main(
            [
                "stream",
                "count_per_hour",
                str(tmp_path / "landing"),
                str(tmp_path / "out"),
            ]
        )
    assert collect_sorted(LiveReport(spark, str(tmp_path / "out")).result()) == [
        ("08", 2, 3)
    ]
