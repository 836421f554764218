"""Streaming totals per hour of day that account for counts retracted by revisions and corrections.

Messages and corrections are both change events keyed by station and hour. The state store holds the
highest-precedence event per key. Each micro-batch emits only deltas, which are added to the stored
totals, so its cost does not grow with history. No built-in aggregate can emit the value that it
replaces, which is why this step is implemented in NumPy.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridetally.functions.calendar import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    hour_number,
    microsecond_number,
    pad_two_digits,
)
from ridetally.operators.corrections import to_decisions
from ridetally.operators.series import block_index
from ridetally.sources.versioned import VersionedTable
from ridetally.streaming.inputs import CORRECTIONS, COUNTS
from ridetally.streaming.job import StreamJob, publish_changes
from ridetally.streaming.replay import replay

# Sorting by these columns orders a station-hour's events by precedence. Messages get an `issued` value
# below that of any correction, and a negative `cnt` means that the hour has no reading.
_CHANGE_COLUMNS = ("station_id", "hour_no", "issued", "claim_id", "cnt")
_HOUR_NO = _CHANGE_COLUMNS.index("hour_no")
_COUNT = _CHANGE_COLUMNS.index("cnt")
_BEFORE_ANY_CORRECTION = -(2**62)
# Each state entry covers this many hours for one station, which caps its size at 27 KB.
_STATE_HOURS = 4 * HOURS_PER_WEEK


class CorrectedTotals(StreamJob):
    """Maintains the number of readings and their total per hour of day, after revisions and corrections."""

    inputs = (COUNTS, CORRECTIONS)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.totals = VersionedTable(
            spark,
            f"{output_dir}/totals",
            "hour int, readings bigint, total_count bigint",
        )

    def writers(
        self, messages: DataFrame, corrections: DataFrame
    ) -> dict[str, DataStreamWriter]:
        events = _build_change_events(messages, corrections)
        deltas = (
            events.mapInPandas(_drop_superseded_changes, events.schema)
            .withColumn("block", block_index(F.col("hour_no"), _STATE_HOURS))
            .groupBy("station_id", "block")
            .applyInPandasWithState(
                _update_totals_state,
                self.totals.schema,
                "claims binary",
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
        return {"totals": publish_changes(deltas, self.totals, self._add)}

    def result(self) -> DataFrame:
        return self.totals.read().withColumn("hour", pad_two_digits(F.col("hour")))

    def _add(self, deltas: DataFrame, batch_id: int) -> None:
        sums = (F.sum(name).alias(name) for name in ("readings", "total_count"))
        totals = self.totals.read().union(deltas).groupBy("hour").agg(*sums)
        self.totals.replace(totals.where(F.col("readings") > 0), batch_id)


def _build_change_events(messages: DataFrame, corrections: DataFrame) -> DataFrame:
    hour_no = hour_number(F.col("ts"))
    message_events = messages.where(F.col("ts").isNotNull()).select(
        "station_id", hour_no, F.lit(_BEFORE_ANY_CORRECTION), "reading_id", "cnt"
    )
    correction_events = to_decisions(corrections).select(
        "station_id",
        hour_no,
        microsecond_number(F.col("decision.issued_at")),
        "decision.correction_id",
        "decision.cnt",
    )
    return (
        message_events.union(correction_events)
        .toDF(*_CHANGE_COLUMNS)
        .fillna({"cnt": -1})
    )


def _resolve_by_precedence(events: np.ndarray) -> np.ndarray:
    """Return the highest-precedence event for each station and hour."""
    sorted_events = events[np.lexsort(events.T[::-1])]
    keys = sorted_events[:, : _HOUR_NO + 1]
    is_last = np.ones(len(sorted_events), dtype=bool)
    is_last[:-1] = (keys[1:] != keys[:-1]).any(axis=1)
    return sorted_events[is_last]


def _drop_superseded_changes(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop superseded events before the shuffle, so that a hot station-hour key does not cause skew."""
    for chunk in chunks:
        yield pd.DataFrame(
            _resolve_by_precedence(chunk.to_numpy(np.int64)), columns=_CHANGE_COLUMNS
        )


def _aggregate_by_hour_of_day(events: np.ndarray) -> np.ndarray:
    """Return the number of readings and their total per hour of day, as an array of shape (2, 24)."""
    readings = events[events[:, _COUNT] >= 0]
    hours = readings[:, _HOUR_NO] % HOURS_PER_DAY
    return np.array(
        [
            np.bincount(hours, weights, HOURS_PER_DAY)
            for weights in (None, readings[:, _COUNT])
        ],
        np.int64,
    )


def _update_totals_state(
    _key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    num_cols = len(_CHANGE_COLUMNS)
    previous = current = np.frombuffer(
        state.get[0] if state.exists else b"", "<i8"
    ).reshape(-1, num_cols)
    for chunk in chunks:
        current = _resolve_by_precedence(
            np.vstack([current, chunk.to_numpy(np.int64)[:, :num_cols]])
        )
    state.update((current.astype("<i8").tobytes(),))
    readings, total = _aggregate_by_hour_of_day(current) - _aggregate_by_hour_of_day(
        previous
    )
    yield pd.DataFrame(
        {
            "hour": np.arange(HOURS_PER_DAY, dtype=np.int32),
            "readings": readings,
            "total_count": total,
        }
    )


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total rides per hour of day, with message revisions and staff corrections applied."""
    return replay(spark, data_dir, CorrectedTotals)
