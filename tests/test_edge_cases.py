"""Tests for ties, nulls, NaN and inclusive bounds, with hand-computed results. Malformed lines are intentional."""

from datetime import date, datetime

import pytest

from ridetally.jobs import JOBS
from tests.builders import (
    DAY,
    HEADER,
    HOUR,
    MONDAY,
    make_correction,
    make_file_rows,
    make_hourly_messages,
    make_message,
    ride_line,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_has_rows

NAN, INFINITY = float("nan"), float("inf")
SATURDAY = MONDAY + 5 * DAY
NEW_YEAR = MONDAY.date()


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, messages=(), **tables):
        return JOBS[name](
            spark, write_tables(tmp_path, ride_readings=messages, **tables)
        )

    return run_job


def weekly(counts: list[int], start=MONDAY, **columns) -> list[dict]:
    return [
        make_message(start + 7 * week * DAY, cnt, **columns)
        for week, cnt in enumerate(counts)
    ]


def test_feed_reports_classify_boundary_values_and_filter_rows_per_report(run):
    weather = {
        1: (9.99, 12.0),
        2: (10.0, 12.01),
        4: (20.0, 18.0),
        8: (20.01, 18.01),
        16: (NAN, NAN),
    }
    messages = [
        make_message(MONDAY, cnt, t1=t1, wind_speed=wind)
        for cnt, (t1, wind) in weather.items()
    ]
    unlabelled = make_message(
        MONDAY, -1, t1=None, wind_speed=None, season=4, is_holiday=None
    )
    result_df = run(
        "feed_reports",
        [
            *messages,
            unlabelled,
            unlabelled,
            make_message(None, 99),
            make_message(MONDAY, None),
        ],
    )
    assert collect_sorted(result_df.drop("avg_count")) == [
        ("avg_per_day_holiday", "Monday", "0", 5, 31),
        ("avg_per_day_season", "Monday", "winter", 5, 31),
        ("avg_per_hour_temp", "00", "cold", 1, 1),
        ("avg_per_hour_temp", "00", "normal", 2, 6),
        ("avg_per_hour_temp", "00", "warm", 2, 24),
        ("avg_per_hour_wind", "00", "no_wind", 1, 1),
        ("avg_per_hour_wind", "00", "very_windy", 2, 24),
        ("avg_per_hour_wind", "00", "windy", 2, 6),
        ("avg_per_month_weekend", "01", "0", 7, 29),
        ("count_per_hour", "00", "all", 7, 29),
    ]


def test_restated_totals_ignore_noop_corrections(run):
    february = datetime(2024, 2, 1)
    march = datetime(2024, 3, 1)
    tied_corrections = [
        make_correction(MONDAY, "set", 50),
        make_correction(MONDAY, "delete"),
    ]
    noop_corrections = [
        make_correction(february, "set", 7),
        make_correction(february + HOUR, "delete"),
        make_correction(february, "set", -1),
    ]
    corrections = (
        tied_corrections + noop_corrections + [make_correction(march, "set", 0)] * 2
    )
    result_df = run(
        "restated_monthly_totals",
        [*make_hourly_messages([3, 4]), make_message(february, 7)],
        count_corrections=corrections,
    )
    assert collect_sorted(result_df) == [
        (1, NEW_YEAR, 1, 7, 4),
        (1, march.date(), 1, 0, 0),
    ]


def test_strict_mode_fails_only_jobs_that_require_the_invalid_field(run):
    lines = [
        HEADER,
        ride_line(t1="NaN", season="-0.9"),
        ride_line(wind_speed=""),
        *[ride_line(season="4.0")] * 2,
    ]
    lines.append(ride_line("2024-02-30 08:00:00"))
    result_df = run(
        "strict_run_verdicts",
        ride_lines=make_file_rows(1, lines) + make_file_rows(2, [HEADER, ""]),
    )
    assert collect_sorted(result_df.filter("NOT passes").drop("passes")) == [
        (1, "avg_per_day_holiday", 1, 6),
        (1, "avg_per_day_season", 3, 4),
        (1, "avg_per_hour_wind", 1, 3),
    ]
    assert (
        collect_sorted(result_df.filter("passes").drop("job"))
        == [(1, True, 0, None)] * 3 + [(2, True, 0, None)] * 6
    )


def test_field_profile_distinguishes_missing_from_empty_and_breaks_ties_by_code_point(
    run,
):
    result_df = run(
        "field_profile",
        ride_lines=make_file_rows(1, [HEADER, "", "a,🚲🚲,", "B, ", "a,", "B"]),
    )
    assert collect_sorted(result_df.drop("network_id")) == [
        (0, 4, 0, 0, 2, "B", 2, 1),
        (1, 4, 1, 1, 2, " ", 1, 2),
        (2, 4, 3, 1, 0, None, None, None),
        *((field_no, 4, 4, 0, 0, None, None, None) for field_no in range(3, 10)),
    ]


def test_delivery_audit_assigns_first_matching_status(run):
    full_day = [ride_line(MONDAY + hour * HOUR) for hour in range(24)]
    incomplete_day = [
        full_day[0],
        ride_line("2024-01-01 00:30:00"),
        ride_line("2024-01-01 1:00:00"),
        *[ride_line(MONDAY + DAY)] * 2,
    ]
    period_ends = {1: NEW_YEAR, 2: NEW_YEAR, 3: NEW_YEAR - DAY, 4: NEW_YEAR + DAY}
    base_entry = dict(station_id=1, file_name="a", period_start=NEW_YEAR)
    manifest = [
        dict(base_entry, file_id=file_id, period_end=end)
        for file_id, end in period_ends.items()
    ]
    lines = (
        make_file_rows(1, [HEADER, *full_day])
        + make_file_rows(2, incomplete_day)
        + make_file_rows(3, full_day[:1])
        + make_file_rows(5, [""])
    )
    assert collect_sorted(
        run("delivery_audit", ride_lines=lines, ride_files=manifest)
    ) == [
        (1, "complete", 25, 24, 24, 0),
        (2, "incomplete", 5, 24, 1, 2),
        (3, "no_period", 1, None, None, None),
        (4, "missing", 0, 48, 0, 0),
        (5, "unannounced", 1, None, None, None),
    ]


def test_calendar_flags_are_validated_against_network_calendar(run):
    leap_day = datetime(2024, 2, 29)
    spring_start = datetime(2024, 3, 1)
    messages = [
        make_message(leap_day, 1),
        *[make_message(spring_start, 1)] * 2,
        make_message(spring_start, None, season=0, is_weekend=None),
    ]
    holidays = [dict(network_id=100, holiday_on=spring_start.date())] * 2 + [
        dict(network_id=101, holiday_on=leap_day.date())
    ]
    assert collect_sorted(run("calendar_flag_audit", messages, holidays=holidays)) == [
        (100, spring_start.date(), "is_holiday", 1, 2, 2, 0),
        (100, spring_start.date(), "is_weekend", 0, 2, 0, 1),
        (100, spring_start.date(), "season", 0, 2, 1, 0),
    ]


def test_service_period_includes_opening_and_closing_dates(run):
    service_dates = dict(opened_on=NEW_YEAR, closed_on=NEW_YEAR)
    stations = [
        dict(station_id=station_id, network_id=100, **service_dates)
        for station_id in (1, 2)
    ] + [dict(station_id=3, network_id=101)]
    messages = [make_message(ts, None) for ts in (MONDAY, MONDAY + 23 * HOUR, None)] * 2
    messages += [
        make_message(ts, 1, station_id=station_id)
        for ts in (MONDAY - HOUR, MONDAY + DAY)
        for station_id in (2, 3, 4)
    ]
    assert collect_sorted(
        run("station_register_audit", messages, stations=stations)
    ) == [
        (1, 3, True, 0, 0, 0, True),
        (2, 2, True, 1, 1, 0, False),
        (3, 2, True, 0, 0, 2, False),
        (4, 2, False, 0, 0, 0, False),
    ]


def test_unusual_hours_require_eight_readings_and_absolute_score_above_six(run):
    at_threshold = weekly([10] * 6 + [16, 3])
    too_few_readings = weekly([10] * 6 + [99], SATURDAY)
    high_variance = weekly([10, 10, 12, 14, 15, 17, 19, 40], station_id=2)
    expected = [
        (1, MONDAY + 49 * DAY, 3, 10.0, 0.0, -7.0),
        (2, MONDAY + 49 * DAY, 40, 14.5, 3.5, 25.5 / 3.5),
    ]
    assert_has_rows(
        run("unusual_hours", at_threshold + too_few_readings + high_variance), expected
    )


def test_demand_cube_distinguishes_unknown_values_from_subtotals(run):
    result_df = run(
        "demand_cube",
        [make_message(MONDAY, 6, t1=NAN), make_message(MONDAY, -2, t1=None, season=4)],
    )
    assert result_df.count() == 8 * 7
    slice_df = result_df.filter(
        "hour = 'all' AND day_of_week = 'Monday' AND wind_category = 'no_wind'"
    )
    assert collect_sorted(
        slice_df, "season", "temp_category", "row_count", "avg_count"
    ) == [
        ("all", "all", 2, 2.0),
        ("all", "unknown", 1, -2.0),
        ("all", "warm", 1, 6.0),
        ("unknown", "all", 1, -2.0),
        ("unknown", "unknown", 1, -2.0),
        ("winter", "all", 1, 6.0),
        ("winter", "warm", 1, 6.0),
    ]


def test_week_profile_includes_all_hours_for_networks_with_counts(run):
    messages = [
        *weekly([4, -1]),
        make_message(SATURDAY + DAY, 7),
        make_message(MONDAY, None, network_id=101),
    ]
    empty_hours = [(100, f"{hour:02}", 0, *[None] * 7) for hour in range(1, 24)]
    assert collect_sorted(run("week_hour_profile", messages)) == [
        (100, "00", 3, 1.5, *[None] * 5, 7.0),
        *empty_hours,
    ]


def test_quartiles_are_interpolated_and_stddev_is_null_for_single_row(run):
    messages = [
        *weekly([-1, 3, 3, 11], t1=20.0),
        make_message(MONDAY, 5, t1=NAN),
        make_message(MONDAY, 9, t1=None),
    ]
    expected = [
        ("00", "normal", 4, 4.0, (76 / 3) ** 0.5, 2.0, 3.0, 5.0),
        ("00", "warm", 1, 5.0, None, 5.0, 5.0, 5.0),
    ]
    assert_has_rows(run("count_spread", messages), expected)


def test_baseline_includes_rows_with_missing_weather(run):
    messages = [
        make_message(MONDAY, 2, t1=10.0),
        make_message(MONDAY + DAY, 6, weather_code=None),
        make_message(SATURDAY, 0, t1=NAN),
    ]
    expected = [
        ("normal", "no_wind", 1, 1, 2, 4.0, 0.5),
        ("warm", "no_wind", 1, 1, 0, 0.0, None),
    ]
    assert_has_rows(run("weather_effect", messages), expected)


def test_correlations_exclude_non_finite_values_pairwise(run):
    values = [(1, 3.0, 1.0), (2, 1.0, NAN), (3, 2.0, None), (4, INFINITY, NAN)]
    result_df = run(
        "weather_correlations",
        [
            make_message(None, cnt, t1=t1, t2=t2, wind_speed=None)
            for cnt, t1, t2 in values
        ],
    )
    assert result_df.count() == 10
    count_correlations_df = result_df.filter("variable_a = 'cnt'").drop(
        "network_id", "variable_a"
    )
    assert_has_rows(
        count_correlations_df,
        [("t1", 3, -0.5), ("t2", 1, None), ("hum", 4, None), ("wind_speed", 0, None)],
    )


def test_weather_based_forecast_requires_five_hours_of_matching_weather(run):
    start_ts = datetime(2025, 1, 1)
    forecasts = [
        (9, 0, start_ts, 0.0),
        (1, 1, start_ts, 0.0),
        (2, 1, start_ts, 10.0),
        (3, 0, start_ts + DAY, 0.0),
    ]
    forecasts += [(4, 0, start_ts + 2 * DAY, None), (5, 0, start_ts + HOUR, NAN)]
    outlook_rows = [
        dict(
            forecast_id=forecast_id,
            network_id=100,
            issued_at=MONDAY + days * DAY,
            ts=ts,
            t1=t1,
            wind_speed=12.0,
        )
        for forecast_id, days, ts, t1 in forecasts
    ]
    result_df = run(
        "expected_rides_outlook",
        weekly([10] * 5) + weekly([1] * 4, t1=0.0),
        weather_outlook=outlook_rows,
    )
    assert collect_sorted(result_df.drop("network_id", "wind_category")) == [
        (start_ts, "normal", "weather", 5, 10.0),
        (start_ts + HOUR, "warm", "none", 0, None),
        (start_ts + DAY, "cold", "hour", 9, 6.0),
        (start_ts + 2 * DAY, None, "hour", 9, 6.0),
    ]


def test_moving_average_skips_missing_days_and_running_total_resets_yearly(run):
    messages = [
        make_message(MONDAY + days * DAY, cnt)
        for days, cnt in [(-1, 10), (0, 99), (0, 2), (6, 20), (7, 30)]
    ]
    assert collect_sorted(
        run(
            "daily_totals", messages + make_hourly_messages([1, 1, -1], station_id=2)
        ).drop("network_id")
    ) == [
        (date(2023, 12, 31), 10, 1, 1, 10.0, 10),
        (date(2024, 1, 1), 4, 2, 3, 7.0, 4),
        (date(2024, 1, 7), 20, 1, 1, 12.0, 24),
        (date(2024, 1, 8), 30, 1, 1, 25.0, 54),
    ]


def test_year_on_year_compares_with_exactly_twelve_months_earlier(run):
    messages = [
        make_message(datetime(year, 5, 9), cnt)
        for year, cnt in [(2020, 9), (2022, 0), (2023, 4), (2024, 6)]
    ]
    messages += [
        make_message(datetime(2024, 5, 9), 8, is_weekend=flag) for flag in (1, None)
    ]
    assert collect_sorted(
        run("monthly_year_on_year", messages).drop("network_id", "row_count")
    ) == [
        (date(2020, 5, 1), 0, 9.0, None, None),
        (date(2022, 5, 1), 0, 0.0, None, None),
        (date(2023, 5, 1), 0, 4.0, 0.0, None),
        (date(2024, 5, 1), 0, 6.0, 4.0, 1.5),
        (date(2024, 5, 1), 1, 8.0, None, None),
    ]


def test_holiday_effect_uses_non_holidays_within_two_weeks_as_controls(run):
    first_holiday = NEW_YEAR + 21 * DAY
    second_holiday = NEW_YEAR + 28 * DAY
    holiday_names = [
        (first_holiday, "b"),
        (first_holiday, "Z"),
        (first_holiday, None),
        (second_holiday, None),
    ]
    holidays = [
        dict(network_id=100, holiday_on=day, holiday_name=name)
        for day, name in holiday_names
    ]
    without_controls = make_message(MONDAY + 21 * DAY + HOUR, 50)
    result_df = run(
        "holiday_effect",
        [*weekly([99, 12, 0, 2, 5, 0]), without_controls],
        holidays=holidays,
    )
    assert collect_sorted(result_df) == [
        (100, first_holiday, "Z", 1, 2, 4.0, 0.5),
        (100, second_holiday, None, 1, 5, 0.0, None),
    ]


def test_holiday_effect_keeps_control_days_when_station_changes_network(run):
    holidays = [dict(network_id=100, holiday_on=NEW_YEAR + 14 * DAY, holiday_name="a")]
    messages = [
        make_message(MONDAY, 8, network_id=101),
        make_message(MONDAY + 14 * DAY, 2),
    ]
    result_df = run("holiday_effect", messages, holidays=holidays)
    assert collect_sorted(result_df) == [
        (100, NEW_YEAR + 14 * DAY, "a", 1, 2, 8.0, 0.25)
    ]


def test_peak_hours_break_ties_by_earliest_hour(run):
    result_df = run(
        "station_peak_hours",
        make_hourly_messages([2, 6, 4])
        + make_hourly_messages([None, 2], MONDAY + DAY)
        + make_hourly_messages([0], SATURDAY),
    )
    assert collect_sorted(result_df) == [
        (1, "weekday", "01", 4.0, 3, 0.4),
        (1, "weekend", "00", 0.0, 1, None),
    ]


def test_busiest_hours_ranks_top_ten_per_year_and_breaks_ties_by_earliest_hour(run):
    extra_messages = [
        make_message(MONDAY + 11 * HOUR, 1, station_id=2, t1=INFINITY),
        make_message(MONDAY - HOUR, 0, t1=NAN),
    ]
    assert collect_sorted(
        run("busiest_hours", make_hourly_messages([5] * 12) + extra_messages).drop(
            "network_id"
        )
    ) == [
        (2023, 1, MONDAY - HOUR, 0, 1, None),
        (2024, 1, MONDAY + 11 * HOUR, 6, 2, 15.0),
        *((2024, hour + 2, MONDAY + hour * HOUR, 5, 1, 15.0) for hour in range(9)),
    ]


def test_equal_rides_per_dock_share_rank_within_registered_network(run):
    docks_and_counts = {
        1: (3, [1]),
        2: (5, [2, 2, 1]),
        3: (4, [1]),
        4: (0, [9]),
        5: (None, [9]),
    }
    stations = [
        dict(station_id=station_id, network_id=7, docks=docks)
        for station_id, (docks, _) in docks_and_counts.items()
    ]
    messages = [
        row
        for station_id, (_, counts) in docks_and_counts.items()
        for row in make_hourly_messages(counts, station_id=station_id)
    ]
    result_df = run("station_ranking", messages, stations=stations).drop(
        "month_start", "station_name"
    )
    assert collect_sorted(result_df) == [
        (1, 7, 1, 1 / 3, 1),
        (2, 7, 5, 1 / 3, 1),
        (3, 7, 1, 0.25, 3),
    ]
