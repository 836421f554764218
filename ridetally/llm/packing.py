"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing."""

from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_run_ids,
    slice_by_weight,
    spans,
    to_binary,
)
from ridetally.llm.broadcasts import broadcast
from ridetally.llm.texts import sanitize_text
from ridetally.llm.token_ids import TOKEN_DTYPE, CachingEncoder
from ridetally.llm.workers import BATCH_BYTES, map_batches

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACED_SCHEMA = (
    f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint, padded_length bigint"
)
# Per-row overhead added to the text size, so that a pool of empty texts is still bounded.
_ROW_BYTES = 256


class ItemSlice(NamedTuple):
    """A slice of `length` token ids from an item, starting at offset `skipped`."""

    item: int
    skipped: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.01,
    pool_bytes: int = 12 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences of at most `capacity` tokens.

    Documents longer than `capacity` are split into full sequences and a remainder. A single shuffle
    hash-partitions the pieces into pools of about `pool_bytes` of text. Each pool is packed into as few
    balanced sequences as differencing allows. If the sequence count exceeds the minimum by more than the
    fraction `max_padding`, the last sequences are split to fill the others; a value of 1 keeps all pieces whole.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`, the `ids`
    as little-endian unsigned 32-bit integers, and the assigned `sequence_id` and gapless `offset`.
    Sequence ids are unique but not consecutive. A sequence's `padded_length` is `capacity`, or its own
    length if that is a power of two. With unique document ids, the result is independent of input partitioning.

    Null or empty text produces just `end_id`. All rows are packed, including those with null or duplicate
    ids, and pieces of equal length are ordered by id. Empty input returns no rows. Other columns
    are ignored.
    """
    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    total_bytes = texts.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + _ROW_BYTES))
    ).first()[0]
    num_pools = max(1, ceil(total_bytes / pool_bytes))
    encoder = broadcast(
        documents.sparkSession,
        CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )
    split_documents = partial(_split_into_pieces, encoder, end_id, capacity)
    pieces = map_batches(
        texts.sortWithinPartitions("doc_id", "text"),
        split_documents,
        f"{_PIECES_SCHEMA}, copy bigint",
    )
    pooled = pieces.withColumn(
        "pool",
        F.pmod(F.xxhash64("doc_id", "start", "copy"), F.lit(num_pools)).cast("int"),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _place_pieces(pool, num_pools, capacity, max_padding)

    return (
        pooled.drop("copy")
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACED_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Group `pack_documents` output into one row per sequence: padded `ids`, unpadded `n_tokens`, and `pieces`."""
    sequences = pieces.groupBy("sequence_id", "padded_length").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
        ).alias("pieces"),
    )
    num_pad_tokens = (F.col("padded_length") - F.col("n_tokens")).cast("int")
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), num_pad_tokens)
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, padding).alias("ids"),
        piece_metadata.alias("pieces"),
    )


def partition_balanced(
    lengths: list[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most `num_windows` balanced windows, returned as (load, item indices) pairs.

    Each item starts as a partial partition with one non-empty window. The two partitions with the largest
    difference between their maximum and minimum load are merged, pairing the fullest windows of one with
    the emptiest of the other, until one partition remains (Karmarkar and Karp, 1982).
    """
    # Each entry is (negated load difference, tie-breaker, maximum load, heap of non-empty windows).
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        pair = heappop(partitions), heappop(partitions)
        (_, _, _, smaller), (_, tie_breaker, max_load, larger) = sorted(
            pair, key=lambda partition: len(partition[3])
        )
        empty_windows = [
            (0, []) for _ in range(min(num_windows - len(larger), len(smaller)))
        ]
        least_loaded = empty_windows + [
            heappop(larger) for _ in range(len(smaller) - len(empty_windows))
        ]
        for (load, items), (other_load, other_items) in zip(
            least_loaded, sorted(smaller, reverse=True)
        ):
            items.extend(other_items)
            heappush(larger, (load + other_load, items))
            max_load = max(max_load, load + other_load)
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heappush(partitions, (min_load - max_load, tie_breaker, max_load, larger))
    return partitions[0][3] if partitions else []


def pack_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced windows of at most `capacity` and return each window's item indices.

    The window count starts at the lower bound for the total length and grows in doubling steps until
    no window overflows. A binary search then narrows down the last step.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError("an item is longer than a window")
    infeasible_count, step, best_packing = ceil(sum(lengths) / capacity) - 1, 1, None
    while best_packing is None or len(best_packing) > infeasible_count + 1:
        num_windows = (
            infeasible_count + step
            if best_packing is None
            else (infeasible_count + len(best_packing)) // 2
        )
        windows = partition_balanced(lengths, num_windows)
        if all(load <= capacity for load, _ in windows):
            best_packing = windows
        else:
            infeasible_count, step = num_windows, 2 * step
    return [sorted(items) for _, items in best_packing]


def fill_window_gaps(
    windows: list[list[int]], lengths: list[int], capacity: int, num_windows: int
) -> list[list[ItemSlice]]:
    """Keep the first `num_windows` windows and fill their gaps with slices of the remaining windows' items."""
    overflow = [
        ItemSlice(item, 0, lengths[item])
        for window in windows[num_windows:]
        for item in window
    ]
    filled_windows = [
        [ItemSlice(item, 0, lengths[item]) for item in window]
        for window in windows[:num_windows]
    ]
    for slices in sorted(
        filled_windows,
        key=lambda slices: sum(item_slice.length for item_slice in slices),
    ):
        gap = capacity - sum(item_slice.length for item_slice in slices)
        while gap and overflow:
            item, offset, length = overflow.pop()
            if length > gap:
                overflow.append(ItemSlice(item, offset + gap, length - gap))
            slices.append(ItemSlice(item, offset, min(length, gap)))
            gap -= slices[-1].length
    return filled_windows


def _split_into_pieces(
    encoder: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split rows sorted by id. `copy` is 0 for an id's first row and distinguishes its duplicates."""
    row_offset, last_id = 0, None
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            doc_ids = batch["doc_id"][row_slice]
            token_ids, doc_lengths = from_binary(
                encoder.value.encode(batch["text"][row_slice]), TOKEN_DTYPE
            )
            token_ids = np.insert(
                token_ids, lengths_to_offsets(doc_lengths)[1:], end_id
            )
            doc_lengths = doc_lengths + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = lengths_to_run_ids(piece_counts)
            starts = spans(0, piece_counts) * capacity
            piece_lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)

            doc_keys = np.array([last_id, *doc_ids.to_pylist()], object)
            copy_ids = (doc_keys[1:] == doc_keys[:-1]) * (
                row_offset + np.arange(len(doc_lengths))
            )
            row_offset = row_offset + len(doc_lengths)
            last_id = doc_keys[-1]
            columns = [
                doc_ids.take(doc_indices),
                starts,
                piece_lengths,
                doc_lengths[doc_indices],
                to_binary(token_ids, piece_lengths),
                copy_ids[doc_indices],
            ]
            yield pa.record_batch(
                columns,
                names=["doc_id", "start", "length", "doc_tokens", "ids", "copy"],
            )


def _place_pieces(
    pool: pa.Table, num_pools: int, capacity: int, max_padding: float
) -> pa.Table:
    pool = pool.sort_by(
        [
            (name, "ascending")
            for name in ("length", "doc_id", "start", "doc_tokens", "ids")
        ]
    )
    lengths = pool["length"].to_pylist()
    num_partial = len(lengths) - lengths.count(capacity)
    windows = [[item] for item in range(num_partial, len(lengths))] + pack_windows(
        lengths[:num_partial], capacity
    )
    windows = fill_window_gaps(
        windows,
        lengths,
        capacity,
        int(ceil(sum(lengths) / capacity) * (1 + max_padding)),
    )

    slice_counts = np.array([len(slices) for slices in windows])
    item_indices, slice_starts, slice_lengths = np.array(
        [item_slice for slices in windows for item_slice in slices]
    ).T
    pool_offsets = lengths_to_offsets(slice_lengths)
    window_indices = lengths_to_run_ids(slice_counts)
    window_offsets = pool_offsets[lengths_to_offsets(slice_counts)]
    loads = np.diff(window_offsets)
    token_ids = [
        np.frombuffer(buffer, TOKEN_DTYPE) for buffer in pool["ids"].to_pylist()
    ]
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(item_indices),
            "start": pool["start"].to_numpy()[item_indices] + slice_starts,
            "length": slice_lengths,
            "doc_tokens": pool["doc_tokens"].take(item_indices),
            "ids": [
                token_ids[item_slice.item][item_slice.skipped :][
                    : item_slice.length
                ].tobytes()
                for slices in windows
                for item_slice in slices
            ],
            "sequence_id": window_indices * num_pools + pool["pool"][0].as_py(),
            "offset": pool_offsets[:-1] - window_offsets[window_indices],
            "padded_length": np.where(loads & (loads - 1), capacity, loads)[
                window_indices
            ],
        }
    )
