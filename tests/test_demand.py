"""Tests for count consolidation and demand analysis, with hand-computed expected results."""

from datetime import date, datetime
from fractions import Fraction
from itertools import product
from operator import sub
from random import Random

from ridetally.plans.demand.docks import dock_plan
from ridetally.plans.demand.trends import decompose_monthly_changes
from ridetally.plans.reports.consolidated import (
    consolidate_hours,
    consolidated_reports,
    save_consolidated,
)
from ridetally.plans.reports.feed import report_with_standard_errors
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
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_has_rows, load_current_readings


def test_source_precedence_is_corrections_then_feed_then_latest_file(spark):
    hours = [MONDAY + hour * HOUR for hour in range(7)]
    original_rows = make_file_rows(2, [ride_line(hour, 1) for hour in hours[:6]])
    revised_lines = [
        ride_line(hours[0], 2, is_holiday="1"),
        ride_line(hours[4], 2**31 - 1),
        ride_line(hours[5], -1),
    ]
    corrections = [
        make_correction(hours[2], "set", 4),
        make_correction(hours[3], "delete"),
        make_correction(hours[6], "set", 5),
    ]
    result_df = consolidate_hours(
        make_dataframe(
            spark,
            "ride_lines",
            original_rows + make_file_rows(1, revised_lines, MONDAY + DAY),
        ),
        make_dataframe(
            spark,
            "ride_readings",
            [make_message(hours[1], 3), make_message(hours[2], 3)],
        ),
        make_dataframe(spark, "count_corrections", corrections),
    )
    assert collect_sorted(
        result_df.where("reason IS NULL"), "ts", "cnt", "is_holiday"
    ) == [
        (hours[0], 2, 1),
        (hours[1], 3, 0),
        (hours[2], 4, 0),
        (hours[6], 5, None),
    ]


def test_line_with_invalid_wind_supersedes_older_line_in_non_wind_reports(
    spark, tmp_path
):
    # The wind speed is intentionally malformed.
    lines = make_file_rows(1, [ride_line(cnt=1)]) + make_file_rows(
        2, [ride_line(cnt=7, wind_speed="calm")], MONDAY + DAY
    )
    result_df = consolidated_reports(spark, write_tables(tmp_path, ride_lines=lines))
    totals = dict(collect_sorted(result_df, "report", "total_count"))
    assert list(totals.values()) == [7] * 5 and "avg_per_hour_wind" not in totals


def test_consolidation_quarantines_all_excluded_records(spark, tmp_path):
    hours = [MONDAY + hour * HOUR for hour in range(5)]
    saturated_count = 2**31 - 1
    # The last line is intentionally malformed.
    lines = [
        HEADER,
        *map(ride_line, hours, [saturated_count, saturated_count, -1, 3]),
        ride_line(hours[0], "many"),
    ]
    corrections = [
        make_correction(hours[1], "set", saturated_count),
        make_correction(hours[3], "delete"),
        make_correction(hours[0], "SET"),
    ]
    output = save_consolidated(
        make_dataframe(spark, "ride_lines", make_file_rows(1, lines)),
        make_dataframe(
            spark,
            "ride_readings",
            [make_message(None, 5), make_message(hours[4], None)],
        ),
        make_dataframe(spark, "count_corrections", corrections),
        str(tmp_path / "out"),
    )
    assert collect_sorted(output.read("hours", ["ts", "cnt"])) == [
        (hours[1], saturated_count)
    ]
    assert collect_sorted(
        output.read("quarantine", ["reason", "ts", "cnt", "line"])
    ) == [
        ("deleted", hours[3], None, None),
        ("invalid_correction", hours[0], None, None),
        ("message_without_hour", None, 5, None),
        ("no_count", hours[2], -1, None),
        ("no_count", hours[4], None, None),
        ("saturated", hours[0], saturated_count, None),
        ("unusable_line", hours[0], None, lines[-1]),
    ]


def test_more_hours_from_same_stations_do_not_reduce_standard_error(spark):
    for num_hours in (1, 20):
        readings_df = make_dataframe(
            spark,
            "ride_readings",
            make_hourly_messages([10] * num_hours)
            + make_hourly_messages([30] * num_hours, station_id=2),
        )
        result_df = (
            report_with_standard_errors(readings_df)
            .where("report = 'avg_per_day_season'")
            .drop("report")
        )
        assert_has_rows(result_df, [("Monday", "winter", 2, 2 * num_hours, 20.0, 10.0)])


def test_decomposes_monthly_change_into_components(spark):
    february = datetime(2024, 2, 1)
    retained = make_hourly_messages([4, 6]) + make_hourly_messages([7, 7, 7], february)
    lost = make_hourly_messages([100], station_id=2)
    new = make_hourly_messages([30], february, station_id=3)
    after_gap = make_hourly_messages([1], datetime(2024, 4, 1))
    result_df = decompose_monthly_changes(
        make_dataframe(spark, "ride_readings", retained + lost + new + after_gap)
    )
    expected = [
        (100, date(2024, 1, 1), 0, 110, 110, 0, 0.0, 0.0),
        (100, date(2024, 2, 1), 110, 51, 30, -100, 5.0, 6.0),
        (100, date(2024, 3, 1), 51, 0, 0, -51, 0.0, 0.0),
        (100, date(2024, 4, 1), 0, 1, 1, 0, 0.0, 0.0),
    ]
    assert_has_rows(result_df, expected)
    assert sum(sum(row[4:]) for row in result_df.collect()) == 1


def overflow(counts: list[int], docks: int) -> Fraction:
    return Fraction(sum(max(cnt - docks, 0) for cnt in counts), len(counts))


def test_dock_plan_matches_brute_force_optimum(spark, tmp_path):
    rng = Random(1)
    messages = []
    stations = []
    expected = []
    for network_id in range(60):
        station_ids = [10 * network_id + offset for offset in range(rng.randint(1, 3))]
        counts = [
            rng.choices([0, 1, 2, 4, 7], k=rng.randint(1, 4)) for _ in station_ids
        ]
        docks = [rng.randint(1, 5) for _ in station_ids]
        plans = (
            plan
            for plan in product(range(sum(docks), 0, -1), repeat=len(station_ids))
            if sum(plan) == sum(docks)
        )
        best_plan = min(
            plans,
            key=lambda plan: (
                sum(map(overflow, counts, plan)),
                sum(map(abs, map(sub, plan, docks))),
            ),
        )
        for station_id, station_counts, current_docks, planned_docks in zip(
            station_ids, counts, docks, best_plan
        ):
            messages += make_hourly_messages(station_counts, station_id=station_id)
            stations.append(
                dict(station_id=station_id, network_id=network_id, docks=current_docks)
            )
            expected.append(
                (
                    station_id,
                    network_id,
                    current_docks,
                    planned_docks,
                    *(
                        float(overflow(station_counts, n))
                        for n in (current_docks, planned_docks)
                    ),
                )
            )
    excluded_stations = {
        -1: dict(docks=0),
        -2: dict(docks=None),
        -3: dict(docks=9, closed_on=date.max),
        -4: dict(docks=9),
    }
    stations += [
        dict(station_id=station_id, network_id=0, **columns)
        for station_id, columns in excluded_stations.items()
    ]
    messages += [
        make_message(MONDAY, 50, station_id=station_id)
        for station_id in (-1, -2, -3, -5)
    ]
    assert_has_rows(
        dock_plan(
            spark, write_tables(tmp_path, ride_readings=messages, stations=stations)
        ),
        expected,
    )


def test_dock_plan_is_locally_optimal(spark, data_dir):
    counts = load_current_readings(data_dir).groupby("station_id").cnt.agg(list)
    plan = dock_plan(spark, data_dir).toPandas()
    for _, stations in plan.groupby("network_id"):
        assert stations.planned_docks.sum() == stations.docks.sum()
        allocations = list(zip(counts[stations.station_id], stations.planned_docks))
        best_gain = max(
            overflow(station_counts, docks) - overflow(station_counts, docks + 1)
            for station_counts, docks in allocations
        )
        assert all(
            overflow(station_counts, docks - 1) - overflow(station_counts, docks)
            >= best_gain
            for station_counts, docks in allocations
            if docks != 1
        )
