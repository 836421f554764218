"""Test data repairs and quality checks against hand-computed results. Malformed lines are intentional test data."""

from ridetally.plans.quality.latency import measure_latency
from ridetally.plans.quality.missing_weather import impute_weather
from ridetally.plans.quality.repairs import repair_lines
from ridetally.plans.quality.thermometers import compare_thermometers
from tests.builders import (
    DAY,
    HEADER,
    HOUR,
    MONDAY,
    make_file_rows,
    make_dataframe,
    make_message,
    ride_line,
    collect_sorted,
)
from tests.comparison import assert_has_rows


def test_repair_normalizes_formats_without_imputing_values(spark):
    canonical = ride_line("2024-03-05 07:00:00")
    repairs = {
        ride_line("05/03/2024 07:00"): canonical,
        ride_line("2024-3-5 7:00"): canonical,
        ride_line("2024-03-05T07:00:00")
        + ', "a note"; more,': canonical
        + ', "a note"; more,',
        canonical.replace(",", ";"): canonical,
        canonical.replace(",", ";").replace(".", ",") + ";a, b": canonical + ",a, b",
        ride_line(cnt=' "10"', t1="−3.0°C", season="fall"): ride_line(
            t1="-3.0", season="2"
        ),
    }
    unrepaired = [
        canonical,
        HEADER,
        HEADER.capitalize(),
        ride_line(cnt=""),
        ride_line(wind_speed="calm"),
        canonical[:30],
    ]
    unrepaired += map(
        ride_line, ["2024-03-05", "2024-03-05 24:00:00", "30/02/2024 07:00"]
    )
    result = repair_lines(
        make_dataframe(spark, "ride_lines", make_file_rows(1, [*repairs, *unrepaired]))
    )
    assert dict(collect_sorted(result, "original_line", "line")) == repairs


def test_ambiguous_date_uses_file_date_format_or_stays_rejected(spark):
    other_dates = {
        1: ["03/13/2024"],
        2: ["13/03/2024"],
        3: ["04/04/2024"],
        4: ["03/13/2024", "14/03/2024"],
    }
    files = (
        make_file_rows(
            file_id,
            [
                ride_line(f"{day} 07:00")
                for day in ["03/12/2024", *other_dates[file_id]]
            ],
        )
        for file_id in other_dates
    )
    result = repair_lines(make_dataframe(spark, "ride_lines", sum(files, [])))
    assert [
        (file_id, line[:10])
        for file_id, _, line in collect_sorted(result, "file_id", "line_no", "line")
    ] == [
        (1, "2024-03-12"),
        (1, "2024-03-13"),
        (2, "2024-12-03"),
        (2, "2024-03-13"),
        (3, "2024-04-04"),
        (4, "2024-03-13"),
        (4, "2024-03-14"),
    ]


def test_missing_weather_is_imputed_from_network_then_by_interpolation(spark):
    t1_by_hour = {0: 0.0, 1: None, 3: float("nan"), 12: 24.0, 13: float("inf"), 25: 1.0}
    readings = [
        make_message(MONDAY + hour * HOUR, 1, t1=t1) for hour, t1 in t1_by_hour.items()
    ]
    readings += [
        make_message(MONDAY + HOUR, 1, station_id=station_id, t1=t1, wind_speed=None)
        for station_id, t1 in [(2, 7.0), (3, 10.0)]
    ]
    result = impute_weather(make_dataframe(spark, "ride_readings", readings))
    assert [
        row[2:]
        for row in collect_sorted(
            result, "station_id", "ts", "t1", "t1_source", "wind_source"
        )
    ] == [
        (0.0, "measured", "measured"),
        (8.5, "network", "measured"),
        (6.0, "interpolated", "measured"),
        (24.0, "measured", "measured"),
        (None, "none", "measured"),
        (1.0, "measured", "measured"),
        (7.0, "measured", "network"),
        (10.0, "measured", "network"),
    ]


def test_latency_is_measured_from_end_of_hour_on_deduplicated_messages(spark):
    arrivals = [MONDAY, MONDAY + 2 * HOUR, MONDAY + 3 * HOUR, MONDAY + 2 * DAY]
    messages = [make_message(MONDAY, 1, received_at=arrival) for arrival in arrivals]
    result = measure_latency(
        make_dataframe(
            spark, "ride_readings", [*messages, messages[0], make_message(None, 1)]
        )
    )
    assert_has_rows(result, [(100, MONDAY.date(), 4, 1, 1, 0.5, 0.75, 0.75, 1.0)])


def test_thermometer_is_compared_with_network_peers(spark):
    temperatures = {1: 9.9, 2: 10.1, 3: 22.0, 4: float("nan"), 5: 999.0}
    readings = [
        make_message(MONDAY, 1, station_id=station_id, t1=t1)
        for station_id, t1 in temperatures.items()
    ]
    readings += [
        make_message(MONDAY, 1, station_id=station_id, network_id=101)
        for station_id in (6, 7)
    ]
    compared = [
        (1, 1, 1, -6.15, 6.15, 1),
        (2, 1, 1, -5.85, 5.85, 0),
        (3, 1, 1, 12.0, 12.0, 1),
    ]
    too_few_peers = [(station_id, 1, 0, None, None, 0) for station_id in (6, 7)]
    assert_has_rows(
        compare_thermometers(make_dataframe(spark, "ride_readings", readings)),
        compared + too_few_peers,
    )
