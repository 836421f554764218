"""Builders for small synthetic test rows and tables."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ridetally.sources.tables import SCHEMAS
from ridetally.sources.versioned import VersionedTable

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
EPOCH = datetime(1970, 1, 1)
MONDAY = datetime(2024, 1, 1)
HEADER = "timestamp,cnt,t1,t2,hum,wind_speed,weather_code,is_holiday,is_weekend,season"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = count(1)


def ride_line(timestamp="2024-01-01 08:00:00", cnt="10", **fields) -> str:
    defaults = dict(
        t1="15.0", t2="14.0", hum="70.0", wind_speed="5.0", weather_code="1.0"
    )
    defaults |= dict(is_holiday="0.0", is_weekend="0.0", season="3.0")
    return ",".join(map(str, [timestamp, cnt, *(defaults | fields).values()]))


def make_file_rows(
    file_id: int, lines: Iterable[str], received_at=MONDAY, station_id=1, network_id=100
) -> list[dict]:
    file_metadata = dict(
        file_id=file_id,
        network_id=network_id,
        station_id=station_id,
        received_at=received_at,
    )
    return [
        dict(file_metadata, line_no=line_no, line=line)
        for line_no, line in enumerate(lines, start=1)
    ]


def make_message(ts: datetime | None, cnt: int | None, **columns) -> dict:
    """Build a message with an auto-incremented `reading_id`, so it is newer than any built before it."""
    defaults = dict(
        reading_id=next(_ids),
        network_id=100,
        station_id=1,
        t1=15.0,
        t2=14.0,
        hum=70.0,
        wind_speed=5.0,
    )
    defaults |= dict(
        weather_code=1,
        is_holiday=0,
        is_weekend=0,
        season=3,
        received_at=(ts or MONDAY) + HOUR,
    )
    return defaults | dict(ts=ts, cnt=cnt) | columns


def make_hourly_messages(
    counts: Iterable[int | None], start=MONDAY, **columns
) -> list[dict]:
    """Build one message per hour from `start`, skipping hours whose count is None."""
    return [
        make_message(start + hour * HOUR, int(cnt), **columns)
        for hour, cnt in enumerate(counts)
        if cnt is not None
    ]


def make_correction(
    ts: datetime, kind: str | None, cnt: int | None = None, **columns
) -> dict:
    defaults = dict(correction_id=next(_ids), station_id=1, reason="", issued_at=MONDAY)
    return defaults | dict(ts=ts, kind=kind, cnt=cnt) | columns


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write the standard tables to `data_dir` and return its path. Tables not given in `rows` are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns or ["*"])
    return [
        tuple(row)
        for row in selected_df.coalesce(1)
        .sortWithinPartitions(*selected_df.columns)
        .collect()
    ]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(table: VersionedTable, after: bool = False) -> Iterator[None]:
    """Inject a crash just before (or `after`) the first commit to `table` and assert that the block raises it."""
    original_commit = table._commit

    def crash_on_commit(*args):
        if after:
            original_commit(*args)
        raise SimulatedCrash("stopped by the test")

    with patch.object(table, "_commit", crash_on_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
