"""Test reports on text files against hand-computed results. Malformed lines are intentional test data."""

import gzip
from datetime import date, datetime
from pathlib import Path

import pytest

from ridetally.plans.reports import bundle
from ridetally.plans.reports.by_network import save_network_reports
from ridetally.plans.reports.definitions import (
    AVG_PER_DAY_HOLIDAY,
    AVG_PER_MONTH_WEEKEND,
    COUNT_PER_HOUR,
    REPORTS,
)
from ridetally.plans.reports.incremental import IncrementalReport
from ridetally.plans.reports.scan import BadLineError, read_quarantine, read_aggregates
from ridetally.plans.reports.single import mean_pair_lines, run_report
from tests.builders import (
    HEADER,
    SimulatedCrash,
    make_file_rows,
    make_dataframe,
    ride_line,
    setting,
    stopping_at_commit,
    collect_sorted,
)
from tests.comparison import assert_matches_sql

HOURLY_REPORTS = "count_per_hour,avg_per_hour_temp,avg_per_hour_wind"
DAILY_REPORTS = "avg_per_day_holiday,avg_per_day_season"
ALL_REPORTS = f"{HOURLY_REPORTS},{DAILY_REPORTS},avg_per_month_weekend"


def write_input(tmp_path: Path, *lines: str) -> str:
    path = tmp_path / "rides.csv"
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    (result_file,) = output_dir.glob("[!_.]*")
    return result_file.read_text(encoding="utf-8").splitlines()


def test_totals_are_written_to_one_file_in_lexicographic_order(spark, tmp_path):
    source = write_input(
        tmp_path,
        HEADER,
        ride_line("2024-01-01 9:00", 1),
        ride_line("2024-01-01 10:00:00", 2147483647),
        HEADER,
        "",
        ride_line("2024-01-02 10:00:00", 2147483647),
        ride_line("2024-03-31 01:30:00", -4),
    )
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "1"):
        result = run_report(
            spark, COUNT_PER_HOUR, source, str(tmp_path / "out"), strict=True
        )
    assert (
        tmp_path / "out/part-00000"
    ).read_text() == "(01,-4)\n(10,4294967294)\n(9,1)\n"
    assert (tmp_path / "out/_SUCCESS").exists()
    assert len(read_output_lines(tmp_path / "out")) == 3
    assert result.collect() == [("01", -4), ("10", 4294967294), ("9", 1)]


def test_means_are_written_as_nested_pairs_with_raw_flag_values(spark, tmp_path):
    sunday = "2015-01-04 00:00:00"
    lines = [
        ride_line(sunday, 1165),
        ride_line(sunday, 1166),
        ride_line(sunday, 3, is_holiday="0"),
    ]
    run_report(
        spark, AVG_PER_DAY_HOLIDAY, write_input(tmp_path, *lines), str(tmp_path / "out")
    )
    assert read_output_lines(tmp_path / "out") == [
        "((Sunday,0),3.0)",
        "((Sunday,0.0),1165.5)",
    ]


def test_input_supports_globs_gzip_bom_and_crlf(spark, tmp_path):
    content = (
        f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}\r\n{ride_line(cnt=2)}\r\n".encode()
    )
    (tmp_path / "a.csv").write_bytes(content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    result = run_report(
        spark, COUNT_PER_HOUR, f"{tmp_path}/*.csv*", str(tmp_path / "out"), strict=True
    )
    assert result.collect() == [("08", 4)]


def test_header_only_input_produces_empty_output_file(spark, tmp_path):
    run_report(
        spark,
        COUNT_PER_HOUR,
        write_input(tmp_path, HEADER),
        str(tmp_path / "out"),
        strict=True,
    )
    assert read_output_lines(tmp_path / "out") == []


def test_existing_output_dir_raises_and_is_not_overwritten(spark, tmp_path):
    source = write_input(tmp_path, ride_line())
    with pytest.raises(FileExistsError):
        run_report(spark, COUNT_PER_HOUR, source, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["rides.csv"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_mode_fails_on_malformed_line_without_writing_output(
    spark, tmp_path, ansi
):
    source = write_input(tmp_path, ride_line(), ride_line(cnt="182.0"))
    with setting(spark, "spark.sql.ansi.enabled", ansi), pytest.raises(
        BadLineError, match=r"rides\.csv.*182\.0"
    ):
        run_report(spark, COUNT_PER_HOUR, source, str(tmp_path / "out"), strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["rides.csv"]


def test_strict_mode_ignores_unused_fields(spark, tmp_path):
    source = write_input(
        tmp_path, "2024-01-01 08:00:00,5", ride_line(cnt=1, t1="cold", season="4.0")
    )
    assert run_report(
        spark, COUNT_PER_HOUR, source, str(tmp_path / "out"), strict=True
    ).collect() == [("08", 6)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_quarantine_lists_failed_reports_for_each_line(spark, tmp_path, ansi):
    failures = {
        ride_line(cnt="182.0"): ALL_REPORTS,
        ride_line(cnt='"5"'): ALL_REPORTS,
        ride_line(cnt=""): ALL_REPORTS,
        ride_line(""): ALL_REPORTS,
        HEADER.capitalize(): ALL_REPORTS,
        ride_line("2015-01-04"): HOURLY_REPORTS,
        ride_line("04/01/2015 00:00"): f"{DAILY_REPORTS},avg_per_month_weekend",
        ride_line("2015-02-30 00:00:00"): DAILY_REPORTS,
        ride_line(t1=""): "avg_per_hour_temp",
        ride_line(is_holiday=""): "avg_per_day_holiday",
        ride_line(season="4.0"): "avg_per_day_season",
        "2015-01-04 00:00:00,5,3.0": f"avg_per_hour_wind,{DAILY_REPORTS},avg_per_month_weekend",
    }
    output = str(tmp_path / "out")
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        bundle.run_all_reports(
            spark, write_input(tmp_path, ride_line(), *failures, *failures), output
        )
    quarantine = read_quarantine(spark, output).collect()
    assert {row.line: row.failed_reports for row in quarantine} == failures
    assert {(row.row_count, Path(row.source_file).name) for row in quarantine} == {
        (2, "rides.csv")
    }

    valid_counts = dict(
        read_aggregates(spark, output).groupBy("report").sum("row_count").collect()
    )
    for report in REPORTS:
        quarantined_count = sum(
            row.row_count for row in quarantine if report.name in row.failed_reports
        )
        assert valid_counts[report.name] + quarantined_count == 1 + 2 * len(failures)


def test_restart_writes_only_missing_reports(spark, tmp_path, monkeypatch):
    source = write_input(tmp_path, ride_line(cnt=1), ride_line(cnt=2), "broken")
    expected = collect_sorted(
        bundle.run_all_reports(spark, source, str(tmp_path / "unbroken"))
    )

    write_pair_file = bundle.write_pair_file

    def crash_on_third_report(result, keys, value, folder):
        write_pair_file(result, keys, value, folder)
        if keys == REPORTS[2].keys:
            raise SimulatedCrash

    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(bundle, "write_pair_file", crash_on_third_report)
        bundle.run_all_reports(spark, source, str(output))
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in output.glob("*/part-00000")
    }
    assert {path.parent.name for path in completed_mtimes} == {
        report.name for report in REPORTS[:2]
    }

    write_input(tmp_path, ride_line(cnt=999))
    assert (
        collect_sorted(bundle.run_all_reports(spark, source, str(output))) == expected
    )
    assert {
        path: path.stat().st_mtime_ns for path in completed_mtimes
    } == completed_mtimes
    for report in REPORTS:
        assert read_output_lines(output / report.name) == read_output_lines(
            tmp_path / "unbroken" / report.name
        )
    with pytest.raises(FileExistsError, match="belongs to"):
        bundle.run_all_reports(spark, str(tmp_path / "other.csv"), str(output))


def test_serialized_means_round_trip(spark, data_dir):
    result = mean_pair_lines(spark, data_dir)
    assert_matches_sql(result.drop("line"), AVG_PER_MONTH_WEEKEND.name, data_dir)
    for row in result.collect():
        key, _, mean = row.line.rpartition(",")
        assert key == f"(({row.month},{row.is_weekend})"
        assert "." in mean and float(mean.removesuffix(")")) == row.avg_count


def test_writes_one_sorted_file_per_network(spark, tmp_path):
    hours = [str(hour) for hour in range(24)]
    lines = [ride_line(f"2024-01-01 {hour}:00", hour) for hour in hours]
    rows = make_file_rows(1, [*lines, "broken"], network_id=7) + make_file_rows(
        2, lines[5:6], network_id=8
    )
    output = tmp_path / "out"
    save_network_reports(
        make_dataframe(spark, "ride_lines", rows).repartition(5),
        COUNT_PER_HOUR,
        str(output),
    )
    assert read_output_lines(output / "network_id=7") == [
        f"({hour},{hour})" for hour in sorted(hours)
    ]
    assert read_output_lines(output / "network_id=8") == ["(5,5)"]
    quarantine = read_quarantine(spark, str(output), "network_id bigint, line_no int")
    assert collect_sorted(quarantine) == [(7, 25, "broken", "count_per_hour", 1)]


def test_incremental_report_counts_each_file_exactly_once(spark, tmp_path):
    q1_rows = make_file_rows(1, [ride_line(cnt=10)], datetime(2024, 3, 31, 23, 59))
    q2_rows = make_file_rows(2, [HEADER], datetime(2024, 4, 1))
    q4_rows = make_file_rows(3, [ride_line(cnt=20)], datetime(2024, 10, 1))
    IncrementalReport(spark, str(tmp_path)).add_files(
        make_dataframe(spark, "ride_lines", q1_rows + q2_rows)
    )

    interrupted_report = IncrementalReport(spark, str(tmp_path))
    with stopping_at_commit(interrupted_report.editions):
        interrupted_report.add_files(make_dataframe(spark, "ride_lines", q4_rows))

    report = IncrementalReport(spark, str(tmp_path))
    report.add_files(make_dataframe(spark, "ride_lines", q1_rows + q4_rows))
    assert collect_sorted(report.editions.read()) == [
        (date(2024, 1, 1), "08", "normal", 1, 10.0),
        (date(2024, 4, 1), "08", "normal", 1, 10.0),
        (date(2024, 10, 1), "08", "normal", 2, 15.0),
    ]
