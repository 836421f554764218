"""Shuffle and store large numbers of small integer rows, such as n-grams, as compressed cells.

A corpus has about as many n-grams as words, and as Spark rows they would take ten times the space of
its text. Each task therefore groups its rows by *shard* and compresses each group into a binary block
called a *cell*. Spark shuffles the cells, and each receiving task processes one shard at a time.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from ridetally.llm.arrays import Columns, run_sums, find_runs
from ridetally.llm.task_files import resolve_filesystem
from ridetally.llm.workers import map_batches
from ridetally.sources.workspace import eager_shuffle_cleanup

CELLS_SCHEMA = "shard int, task int, cell binary"
# Called with a shard id and an iterator over that shard's row batches.
ShardFunc = Callable[[int, Iterator[Columns]], Iterable[pa.RecordBatch]]

_CELL_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "task": pa.int32(), "cell": pa.binary()}
)
# Shards are sized to fit in memory, so a single one is too small to justify the overhead of a task.
_SHARDS_PER_TASK = 5
_BATCH_ROWS = 2**19
_BATCHES_PER_MERGE = 3
_MIN_HOT_ROWS = 1024
# Each section of a cell starts with a header holding its type and size.
_HEADER_FORMAT = "<BI"
_PLANE, _END, _END_OF_DIFFERENCES = range(3)


@dataclass(frozen=True)
class Shards:
    """Routes rows to `count` shards distributed across `tasks` Spark tasks.

    A task writes to at most `fan_out` destinations, which keeps cells large enough to compress. With more
    shards than that, rows are shuffled in multiple hops, each to a narrower range of shards.
    `spread_hot` mitigates skew by sending rows beyond twice a shard's even share to other tasks. The
    shard function may then run several times per shard, which is safe for lookups but not for counting.
    """

    count: int
    tasks: int
    fan_out: int = 256
    spread_hot: bool = False

    @classmethod
    def for_rows(cls, spark: SparkSession, rows: int, rows_per_shard: int) -> "Shards":
        cores = spark.sparkContext.defaultParallelism
        num_shards = max(cores, ceil(rows / rows_per_shard))
        return cls(num_shards, cores * ceil(num_shards / (cores * _SHARDS_PER_TASK)))

    def send(self, shard_ids: np.ndarray, columns: Columns) -> pa.RecordBatch:
        """Pack rows into a `CELLS_SCHEMA` batch. Cells preserve row order, and ascending columns compress best."""
        return self._cells(self._widths[0], shard_ids, columns)

    def carry(self, kind: int, columns: Columns) -> pa.RecordBatch:
        """Build a pass-through cell with the negative `kind` as its shard id.

        A `receive` call that outputs `CELLS_SCHEMA` forwards it unprocessed.
        """
        cell = pack_columns(columns)
        return _cells_to_record_batch([(kind, crc32(cell) % self.tasks, cell)])

    def receive(
        self, cells: DataFrame, shard_func: ShardFunc, schema: str
    ) -> DataFrame:
        """Shuffle the cells and apply `shard_func` to each non-empty shard."""
        for width in self._widths[1:]:
            cells = self._deliver(cells, partial(self._relay, width), CELLS_SCHEMA)
        return self._deliver(cells, shard_func, schema)

    def map(
        self, spark: SparkSession, func: Callable[[int], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `func` to every shard id."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                func(shard) for batch in batches for shard in batch["id"].to_pylist()
            )

        return spark.range(self.count, numPartitions=self.tasks).mapInArrow(
            process_partition, schema
        )

    @property
    def _widths(self) -> list[int]:
        """The number of shards a cell covers at each hop."""
        hops = 1
        while self.fan_out**hops < self.count:
            hops += 1
        return [ceil(self.count ** (1 / hops)) ** hop for hop in reversed(range(hops))]

    def _cells(
        self, width: int, shard_ids: np.ndarray, columns: Columns
    ) -> pa.RecordBatch:
        if width > 1:
            shard_ids, columns = shard_ids - shard_ids % width, [
                *columns,
                shard_ids % width,
            ]
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        shard_ids, columns = shard_ids[order], [column[order] for column in columns]
        num_targets = ceil(self.count ** (1 / len(self._widths)))
        max_rows = max(
            _MIN_HOT_ROWS,
            (
                2 * len(shard_ids) // num_targets
                if self.spread_hot or width > 1
                else len(shard_ids)
            ),
        )
        cells = []
        for start, length in zip(*find_runs(shard_ids)):
            for offset in range(0, length, max_rows):
                cell = pack_columns(
                    [
                        column[start + offset : start + min(offset + max_rows, length)]
                        for column in columns
                    ]
                )
                salt_range = self.tasks if offset else width
                cells.append(
                    (
                        shard_ids[start],
                        (shard_ids[start] + crc32(cell) % salt_range) % self.tasks,
                        cell,
                    )
                )
        return _cells_to_record_batch(cells)

    def _relay(
        self, width: int, first_shard: int, batches: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        for *columns, shard_offsets in batches:
            yield self._cells(width, first_shard + shard_offsets, columns)

    def _deliver(
        self, cells: DataFrame, shard_func: ShardFunc, schema: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["shard"].to_pylist(), batch["cell"])
            )
            for shard, shard_rows in groupby(rows, itemgetter(0)):
                shard_batches = rebatch(
                    unpack_columns(cell.as_py()) for _, cell in shard_rows
                )
                yield from (
                    shard_func(shard, shard_batches)
                    if shard >= 0
                    else map(partial(self.carry, shard), shard_batches)
                )

        # Also sort by cell content so that a retried task sees the same batches.
        shuffled = cells.repartitionById(self.tasks, "task").sortWithinPartitions(
            "shard", "cell"
        )
        return map_batches(shuffled, process_partition, schema)


def _cells_to_record_batch(cells: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(_CELL_ARROW_SCHEMA.names, cell)) for cell in cells],
        _CELL_ARROW_SCHEMA,
    )


def concat_batches(batches: Iterable[Columns]) -> list[np.ndarray]:
    return [np.concatenate(chunks) for chunks in zip(*batches)]


def rebatch(
    batches: Iterable[Columns], batch_size: int = _BATCH_ROWS
) -> Iterator[Columns]:
    buffer, num_rows = [], 0
    for columns in batches:
        buffer.append(columns)
        num_rows += len(columns[0])
        if num_rows >= batch_size:
            batch = concat_batches(buffer)
            buffer = []
            num_rows = 0
            yield batch
    if buffer:
        yield concat_batches(buffer)


def merge_batches(
    batches: Iterable[Columns], merge: Callable[[Columns], Columns]
) -> Columns:
    """Merge all batches incrementally, so that duplicate rows from many senders do not accumulate in memory."""
    buffer = []
    for batch in batches:
        buffer = (
            [*buffer, batch]
            if len(buffer) < _BATCHES_PER_MERGE
            else [merge(concat_batches(buffer)), batch]
        )
    return merge(concat_batches(buffer))


def add_by_key(rows: Columns) -> Columns:
    """Sum the second column grouped by the first, returning the sorted keys and their sums."""
    keys, values = rows
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    return keys[order[starts]], run_sums(values[order], lengths)


def pack_columns(columns: Columns) -> bytes:
    """Compress 64-bit integer columns with zstandard, delta-encoding those that are mostly ascending.

    Each column is split into byte *planes* of seven data bits and a continuation bit, as in a varint, so
    small values take little space. Once few values continue, their remaining bits are stored at full width.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = []
    for column in columns:
        values = column.astype(np.int64, copy=False)
        use_delta = 64 * np.count_nonzero(values[1:] < values[:-1]) < len(values)
        remaining = (
            np.ediff1d(values, to_begin=values[:1]) if use_delta else values
        ).view(np.uint64)
        planes = []
        while 16 * len(remaining) > len(values):
            has_more = remaining > 127
            planes.append(
                (
                    _PLANE,
                    remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) * 128,
                )
            )
            remaining = remaining.compress(has_more) >> np.uint64(7)
        for kind, payload in [
            *planes,
            (_END_OF_DIFFERENCES if use_delta else _END, remaining),
        ]:
            compressed = compress(np.ascontiguousarray(payload))
            parts += [struct.pack(_HEADER_FORMAT, kind, len(compressed)), compressed]
    return b"".join(parts)


def unpack_columns(cell: bytes) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    columns = []
    planes = []
    end = 0
    while end < len(cell):
        kind, size = struct.unpack_from(_HEADER_FORMAT, cell, end)
        end += struct.calcsize(_HEADER_FORMAT) + size
        payload = decompress(cell[end - size : end])
        if kind == _PLANE:
            planes.append(np.frombuffer(payload, np.uint8))
            continue
        values = np.frombuffer(payload, np.int64)
        while planes:
            plane = planes.pop()
            high_bits = values
            values = np.zeros(len(plane), np.int64)
            values[
                slice(None) if len(high_bits) == len(plane) else (plane > 127).nonzero()
            ] = (high_bits << 7)
            values |= plane & 127
        columns.append(values.cumsum() if kind == _END_OF_DIFFERENCES else values)
    return columns


def cells_to_rows(cells: DataFrame, schema: str) -> DataFrame:
    """Unpack cells into a DataFrame of `bigint` and `double` columns. Doubles must be packed as their raw bits."""
    dtypes = {
        field.name: np.int64 if field.dataType == LongType() else float
        for field in StructType.fromDDL(schema)
    }

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in (
            unpack_columns(cell.as_py()) for batch in batches for cell in batch["cell"]
        ):
            yield pa.record_batch(
                {
                    name: column.view(dtypes[name])
                    for name, column in zip(dtypes, columns)
                }
            )

    return cells.mapInArrow(unpack_partition, schema)


def write_sharded(rows: DataFrame, path: str) -> None:
    """Write a DataFrame with one `cell` row per `shard` as a Parquet table partitioned by shard."""
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.partitionBy("shard").parquet(path)


def read_cell(table_path: str, shard: int) -> bytes | None:
    """Read a shard's cell from a `write_sharded` table, or return None if the shard has no row.

    Tasks call this to read the partition directly and avoid a shuffle.
    """
    fs, folder = resolve_filesystem(table_path)
    if fs.get_file_info(folder).type != FileType.Directory:
        raise FileNotFoundError(f"this executor cannot see {table_path}")
    for file in fs.get_file_info(
        FileSelector(f"{folder}/shard={shard}", allow_not_found=True)
    ):
        if file.extension == "parquet":
            with pq.ParquetFile(file.path, filesystem=fs) as partition:
                return partition.read(["cell"], use_threads=False)["cell"][0].as_py()
    return None
