"""Small, deterministic versions of the standard tables, covering the edge cases their constraints allow.

All data is synthetic, and the malformed text is intentional.
"""

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from tests.builders import (
    DAY,
    HEADER,
    HOUR,
    make_correction,
    make_file_rows,
    make_message,
    ride_line,
    write_tables,
)

INT_MAX = 2**31 - 1
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"

# Pipe-delimited edge-case values for each field type.
_TIMESTAMPS = (
    "2024-03-31 01:30:00|2024-10-27 01:00:00|2024-3-5 7:00|2024-03-05T07:00:00|05/03/2024 07:00|2024-03-05|"
    "2024-03-05 |2024-03-05  07:00:00|2023-02-29 08:00:00|2024-02-29 08:00:00|2024-13-01 08:00:00|"
    "2024-03-05 24:00:00|2024-03-05 23:59:60|2024-03-05 07:00:00.5| 2024-03-05 07:00:00|2024-03-05 :00|2024--05 9|"
    "2024-03|12024-03-05 07:00:00|2024-03-05x|1500-03-01 00:00:00|0000-01-01 00:00:00|1969-12-31 23:00:00||"
    "unknown|a-(b (c)|x-é 雨|x-🚲 🚲|x-～ ～|Timestamp|"
    f"{BOM}2024-03-05 07:00:00|2024-03-05 07:00:00{LINE_SEPARATOR}"
).split("|")
_COUNTS = (
    f'0|+7|007|-1|-0|{INT_MAX}|{INT_MAX + 1}|{-INT_MAX - 1}|5.0| 5|5 |"5"||n/a|٥|1e1|+|5{LINE_SEPARATOR}'
).split("|")
_NUMBERS = (
    "9.99|10|20|20.01|12|12.|12.01|18|18.01|.5|.|1e1|1E+400|1e|-0.9|-1|0.9|3.99|4| 2.0 |NaN|-NaN|nan|Infinity|"
    "-Infinity|inf|1.0d|0x1p3|1_0|−3.0|| |calm"
).split("|")
_FLAGS = f"0|0.0|1.0| 0.0|0.0 |True|true|| |(1)|))|\0|é|e\N{COMBINING ACUTE ACCENT}|1{LINE_SEPARATOR}".split(
    "|"
)


def write_edge_case_tables(data_dir: Path) -> str:
    rng = Random(7)
    lines = _make_lines(rng)
    messages = _make_messages(rng)
    return write_tables(
        data_dir,
        ride_lines=lines,
        ride_files=_make_file_manifests(rng),
        ride_readings=messages,
        count_corrections=_make_corrections(rng, messages),
        stations=_make_stations(),
        networks=[
            dict(network_id=100, network_name="Twin"),
            dict(network_id=101, network_name="Twin"),
        ],
        holidays=_make_holidays(),
        weather_outlook=_make_weather_forecasts(rng),
    )


def _make_lines(rng: Random) -> list[dict]:
    def sample_value(edge_cases: list[str], default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.25 else default

    def make_random_line(hour: int) -> str:
        line = ride_line(
            sample_value(_TIMESTAMPS, datetime(2024, 3, 30) + hour * HOUR),
            sample_value(_COUNTS, rng.randrange(50)),
            **{
                name: sample_value(_NUMBERS, 1.0)
                for name in ("t1", "t2", "wind_speed", "weather_code", "season")
            },
            **{
                name: sample_value(_FLAGS, 0.0) for name in ("is_holiday", "is_weekend")
            },
        )
        malformed = [
            "",
            " ",
            HEADER,
            "timestamps",
            line[: rng.randrange(len(line))],
            f"{line},,{'雨,' * 900}",
        ]
        return rng.choice(malformed) if rng.random() < 0.1 else line

    arrival_times = [datetime(2023, 3, 31, 23, 59, 59), datetime(2023, 4, 1)]
    arrival_times += [datetime(2024, 3, 31, 1, 30), datetime(2024, 8, 1)]
    rows = []
    for file_id in range(1, 41):
        lines = [make_random_line(hour) for hour in range(rng.choice([1, 24, 72]))]
        rows += make_file_rows(
            file_id, lines, rng.choice(arrival_times), file_id % 4, 100 + file_id % 3
        )

    day_lines = [
        ride_line(datetime(2024, 3, 30) + hour * HOUR, hour) for hour in range(24)
    ]
    a, b = day_lines[:2]
    near_duplicates = [
        day_lines,
        [HEADER, *day_lines],
        [*day_lines[:5], "", HEADER, *day_lines[5:]],
        day_lines[::-1],
    ]
    near_duplicates += [[a, a], [b, b], [a, b], [b, a], [a, b]]
    for file_id, lines in enumerate(near_duplicates, start=41):
        rows += make_file_rows(file_id, lines, arrival_times[file_id % 2], station_id=9)
    rows += make_file_rows(50, day_lines, arrival_times[0], station_id=10)
    rows += make_file_rows(51, [HEADER, ""], datetime(2023, 11, 1), network_id=104)
    rows += make_file_rows(52, ["lonely"], arrival_times[0], network_id=105)
    rng.shuffle(rows)
    return make_file_rows(53, [BOM + a], arrival_times[0]) + rows


def _make_file_manifests(rng: Random) -> list[dict]:
    base_date = date(2024, 3, 30)
    periods = [
        (base_date, base_date),
        (base_date, base_date + 2 * DAY),
        (base_date + DAY, base_date + DAY),
    ]
    periods += [(base_date, base_date - DAY), (None, base_date)]
    return [
        dict(
            file_id=file_id,
            station_id=1,
            file_name="rides.csv",
            period_start=start,
            period_end=end,
        )
        for file_id in range(5, 65)
        for start, end in [periods[0] if file_id == 41 else rng.choice(periods)]
    ]


def _make_messages(rng: Random) -> list[dict]:
    def sample_value(edge_cases: list, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.04 else default

    def make_random_message(station_id: int, ts: datetime, cnt: int) -> dict:
        invalid_values = [None, nan, inf, -inf]
        midnight = datetime.combine(ts, datetime.min.time())
        arrival_times = [
            midnight + 2 * DAY,
            midnight + 2 * DAY - timedelta.resolution,
            ts + 30 * DAY,
            ts - DAY,
        ]
        return make_message(
            ts,
            cnt,
            station_id=station_id,
            network_id=sample_value([101, 102], 100 + station_id % 2),
            t1=sample_value(
                [*invalid_values, 10.0, 20.0, -0.04, -0.25, 0.15, 77.0, -30.0],
                rng.randrange(-10, 60) / 2,
            ),
            t2=sample_value(invalid_values, rng.uniform(-5, 30)),
            hum=sample_value(
                invalid_values, 70.1 if station_id % 2 else rng.uniform(30, 100)
            ),
            wind_speed=sample_value([*invalid_values, 12.0, 18.0], rng.uniform(0, 25)),
            weather_code=sample_value([None, 99, -INT_MAX - 1], rng.randrange(1, 8)),
            is_holiday=sample_value([None, 1, 2], 0),
            is_weekend=sample_value([None, 7], int(ts.weekday() >= 5)),
            season=sample_value([None, 4, -1], (ts.month - 3) % 12 // 3),
            received_at=sample_value(
                arrival_times,
                ts + HOUR + timedelta(microseconds=rng.choice([0, 0, 1, 750_000])),
            ),
        )

    # The series span a DST transition, a year boundary, the Unix epoch and two consecutive Januaries.
    start_times = [
        datetime(2024, 3, 10),
        datetime(2023, 12, 10),
        datetime(1969, 12, 12),
        datetime(2023, 1, 5),
    ]
    rows = []
    for station_id, start in enumerate(start_times * 2, start=-1):
        hour = 0
        while hour < 40 * 24:
            level = 4 if hour < 20 * 24 else 12
            cnt = sample_value([0, 300], rng.randrange(level * (1 + hour % 24 // 6)))
            for _ in range(rng.choice([7, 8, 30]) if rng.random() < 0.01 else 1):
                rows.append(make_random_message(station_id, start + hour * HOUR, cnt))
                hour += 1
            hour += rng.choice([1, 5, 6, 7, 50]) if rng.random() < 0.015 else 0
    for row in rng.sample(rows, 300):
        rows.append(
            make_random_message(
                row["station_id"], row["ts"], rng.choice([None, -1, 3, 90, row["cnt"]])
            )
        )
    rows += [
        make_random_message(20, datetime(2024, 1, 1) + hour * HOUR, INT_MAX - hour % 2)
        for hour in range(30)
    ]
    rows += [
        make_random_message(21, datetime(2024, 1, 1) + hour * HOUR, 0)
        for hour in range(200)
    ]
    rows += [
        make_random_message(22, datetime(2024, 1, 1), 0),
        make_random_message(1, datetime(2000, 1, 1), 4)
        | dict(received_at=datetime(2024, 1, 1)),
    ]
    rows += [make_message(None, 5, station_id=23, network_id=103)]
    rows += [make_message(datetime(2024, 1, 1), -1, station_id=24, network_id=104)]
    rows += rng.choices(rows, k=200)
    rng.shuffle(rows)
    return rows


def _make_corrections(rng: Random, messages: list[dict]) -> list[dict]:
    rows = []
    for target in rng.sample([row for row in messages if row["ts"]], 150):
        ts = target["ts"] + rng.choice([0, 0, 0, 200]) * DAY
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice(["set", "set", "set", "delete", "SET", "review", None])
            issued_at = (
                datetime(2024, rng.choice([1, 6, 12]), 1)
                + rng.choice([0, 1]) * timedelta.resolution
            )
            cnt = rng.choice([None, -1, 0, 17, INT_MAX, target["cnt"]])
            rows.append(
                make_correction(
                    ts, kind, cnt, station_id=target["station_id"], issued_at=issued_at
                )
            )
    return rows + rng.choices(rows, k=20)


def _make_stations() -> list[dict]:
    return [
        dict(
            station_id=station_id,
            network_id=100,
            station_name=name,
            docks=docks,
            opened_on=opened,
            closed_on=closed,
        )
        for station_id, name, docks, opened, closed in [
            (-1, " Quay ", 10, date(2024, 3, 15), date(2024, 4, 1)),
            (0, None, 3, None, None),
            (1, "Mill", 0, date(1970, 1, 1), None),
            (2, "Mill", None, None, date(2023, 1, 20)),
            (4, "Park", INT_MAX, date(2024, 1, 5), date(2023, 12, 20)),
            (20, "Hub", 1, None, None),
            (21, "Idle", 5, None, None),
            (22, "Idle too", 9, None, None),
            (99, "Never heard", 9, None, None),
        ]
    ]


def _make_holidays() -> list[dict]:
    days = [date(2023, 12, 25)] * 3 + [
        date(2024, 1, 1),
        date(2024, 3, 31),
        date(1970, 1, 1),
    ]
    names = ["Noël", "NOEL", None, None, "Spring", "New Year"]
    return [
        dict(network_id=network_id, holiday_on=day, holiday_name=name)
        for network_id in (100, 101)
        for day, name in zip(days, names)
    ]


def _make_weather_forecasts(rng: Random) -> list[dict]:
    return [
        dict(
            forecast_id=forecast_id,
            network_id=rng.choice([100, 101, 102, 999]),
            issued_at=datetime(2024, 12, rng.choice([30, 31])),
            ts=datetime(2025, 3, 30) + rng.randrange(30) * HOUR,
            t1=rng.choice([None, nan, 5.0, 10.0, 20.0, 25.0]),
            wind_speed=rng.choice([None, nan, 5.0, 12.0, 18.0]),
        )
        for forecast_id in rng.sample(range(1000), 250)
    ]
