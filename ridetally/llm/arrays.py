"""Vectorised helpers for the numpy and Arrow arrays inside a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

# Equally long integer arrays, read as the columns of a table.
Columns = Sequence[np.ndarray]

# Odd multipliers that spread bits well: those of SplitMix64.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)
_SMALL_VALUE_LIMIT = 2**20
# Below this mean length, runs are summed faster as differences of a running total.
_SHORT_RUN_LENGTH = 8


def hash_rows(columns: Columns, seed: int = 0) -> np.ndarray:
    """A non-negative 63-bit hash of each row."""
    state = np.full(len(columns[0]), int(_FINISH) * (seed + 1) % 2**64, np.uint64)
    for column in columns:
        state ^= column.astype(np.int64, copy=False).view(np.uint64)
        state *= _STEP
        state ^= state >> np.uint64(32)
    state *= _FINISH
    state ^= state >> np.uint64(29)
    return (state >> np.uint64(1)).view(np.int64)


class RowIndex:
    """Finds rows among distinct ones, by a hash that is not the one they were routed by and that tells all apart."""

    def __init__(self, columns: Columns):
        for seed in range(1, 10):
            self._seed = seed
            self._hashes = pd.Index(hash_rows(columns, seed))
            if self._hashes.is_unique:
                return
        raise ValueError("the rows are not distinct")

    def places(self, columns: Columns) -> np.ndarray:
        """-1 for a row that is not there."""
        return self._hashes.get_indexer(hash_rows(columns, self._seed))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive runs; 0 for an empty one."""
    offsets = lengths_to_offsets(lengths)
    if values.dtype.kind != "f" and len(values) < _SHORT_RUN_LENGTH * len(lengths):
        return np.diff(lengths_to_offsets(values)[offsets])
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal neighbours."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(values))


def sort_unique_rows(
    columns: Columns,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For non-negative columns: the distinct rows ascending, how often each occurs, and the order that sorts all."""
    key, key_range = 0, 1
    for ranks in map(_compress_values, columns):
        rank_range = int(ranks.max(initial=0)) + 1
        if key_range * rank_range >= 2**63:
            key = _compress_values(key)
            key_range = int(key.max()) + 1
        key = key * rank_range + ranks
        key_range = key_range * rank_range
    order = np.argsort(key)
    key.sort()
    starts, lengths = find_runs(key)
    firsts = order[starts]
    return [column[firsts] for column in columns], lengths, order


def _compress_values(values: np.ndarray) -> np.ndarray:
    """Small numbers in the same order. Those that are small already stay, which saves ranking most."""
    large = np.flatnonzero(values >= _SMALL_VALUE_LIMIT)
    ranks = values.copy()
    ranks[large] = _SMALL_VALUE_LIMIT + np.unique(values[large], return_inverse=True)[1]
    return ranks


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `limit`. A heavier element gets a slice of its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements, and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Consecutive runs of `values` as byte strings."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary(
    strings: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The content of texts or byte strings as numbers of one type, and how many each holds."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, content = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize
