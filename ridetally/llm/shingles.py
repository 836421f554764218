"""Represent documents as sets of word shingles, ordered by document frequency."""

from collections.abc import Iterator
from dataclasses import replace
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    Columns,
    hash_rows,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_runs,
    spans,
    to_lists,
)
from ridetally.llm.shards import (
    CELLS_SCHEMA,
    Shards,
    add_by_key,
    merge_batches,
    concat_batches,
    pack_columns,
    read_cell,
    unpack_columns,
    write_sharded,
)
from ridetally.llm.texts import hash_strings, map_texts, split_words
from ridetally.llm.workers import Batches
from ridetally.sources import folders
from ridetally.sources.workspace import materialize, scratch_folder

# A *token* is a shingle's frequency bucket followed by its hash, so tokens sort from rare to frequent.
HASH_BITS = 56
_BYTES_PER_WORD = 6
# Sentinel token for all shingles that occur in only one document.
_UNSHARED = 0


def frequency_bucket(doc_freq: np.ndarray | int) -> np.ndarray:
    """Map a document frequency to a log-scale bucket that fits in seven bits."""
    return np.minimum(3 * np.log2(doc_freq), 127).astype(np.int64)


def build_shingle_sets(
    texts: DataFrame, shingle_size: int, min_shared: Fraction, shingles_per_shard: int
) -> DataFrame:
    """Build the shingle set of each document that has at least one word.

    Returns `node` (the `doc_id`), the set's `size`, and the sorted `tokens` shared with other documents.
    `tokens` is empty unless they make up at least `min_shared` of the set. The first pass computes document
    frequencies, pre-aggregating within each batch, and stores those above 1. The second looks up each
    document's shingles in that table and shuffles only the matches back to their document.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    shards = Shards.for_rows(spark, total_bytes // _BYTES_PER_WORD, shingles_per_shard)
    lookup_shards = replace(shards, spread_hot=True)

    def assign_shards(hashes: np.ndarray) -> np.ndarray:
        return hashes // (2**HASH_BITS // shards.count + 1)

    def send_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, _ = _hash_shingles(batch["text"], shingle_size)
        starts, counts = find_runs(hashes)
        return shards.send(assign_shards(hashes[starts]), [hashes[starts], counts])

    def send_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, doc_indices = _hash_shingles(batch["text"], shingle_size)
        return lookup_shards.send(
            assign_shards(hashes), [hashes, batch["doc_id"].to_numpy()[doc_indices]]
        )

    with scratch_folder(spark, "shingle-counts") as folder:
        counts = shards.receive(
            map_texts(texts, send_counts, CELLS_SCHEMA),
            _filter_shared_shingles,
            "shard int, cell binary",
        )
        write_sharded(counts, folder)
        lookup_tokens = partial(
            _lookup_shared_tokens, folders.qualify_path(spark, folder), shards
        )
        token_cells = lookup_shards.receive(
            map_texts(texts, send_shingles, CELLS_SCHEMA), lookup_tokens, CELLS_SCHEMA
        )
        sets = shards.receive(
            token_cells,
            partial(_assemble_sets, min_shared),
            "node bigint, size bigint, tokens array<bigint>",
        )
        return materialize(sets, "shingle-sets")


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, and the text index of each hash."""
    words, codes, lengths = split_words(pc.ascii_lower(texts))
    # Pad non-empty texts shorter than `shingle_size` so that they produce one shingle.
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, shingle_size), 0)
    text_starts = lengths_to_offsets(padded_lengths)[:-1]
    word_hashes = np.zeros(padded_lengths.sum(), np.int64)
    word_hashes[spans(text_starts, lengths)] = hash_strings(words)[codes]
    counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    starts = spans(text_starts, counts)
    hashes = (
        hash_rows([word_hashes[starts + shift] for shift in range(shingle_size)])
        % 2**HASH_BITS
    )
    return _distinct_pairs(hashes, lengths_to_run_ids(counts))


def _distinct_pairs(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort (hash, document index) pairs. `doc_indices` must fit in 32 bits."""
    order = np.argsort(hashes)
    starts, lengths = find_runs(hashes[order])
    keys = np.sort(lengths_to_run_ids(lengths) << 32 | doc_indices[order])
    keys = keys[find_runs(keys)[0]]
    return hashes[order[starts]][keys >> 32], keys % 2**32


def _filter_shared_shingles(shard: int, batches: Iterator[Columns]) -> Batches:
    hashes, counts = merge_batches(batches, add_by_key)
    cell = pack_columns([hashes[counts > 1], frequency_bucket(counts[counts > 1])])
    yield pa.record_batch({"shard": np.int32([shard]), "cell": [cell]})


def _lookup_shared_tokens(
    counts_table: str, shards: Shards, shard: int, batches: Iterator[Columns]
) -> Batches:
    """Send each document's shared tokens and its count of unshared shingles to the document's shard."""
    shared_hashes, buckets = unpack_columns(read_cell(counts_table, shard))
    index = pd.Index(shared_hashes)
    tokens = np.append(buckets << HASH_BITS | shared_hashes, _UNSHARED)
    for hashes, doc_ids in batches:
        token_indices = index.get_indexer(hashes) % len(tokens)
        doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
        keys, counts = np.unique(doc_indices << 32 | token_indices, return_counts=True)
        doc_ids = doc_ids[keys >> 32]
        yield shards.send(
            hash_rows([doc_ids]) % shards.count, [doc_ids, tokens[keys % 2**32], counts]
        )


def _assemble_sets(min_shared: Fraction, _: int, batches: Iterator[Columns]) -> Batches:
    doc_ids, tokens, counts = concat_batches(batches)
    nodes, doc_indices = np.unique(doc_ids, return_inverse=True)
    is_shared = tokens != _UNSHARED
    sizes = np.bincount(doc_indices[~is_shared], counts[~is_shared], len(nodes)).astype(
        np.int64
    )
    tokens, doc_indices = _distinct_pairs(tokens[is_shared], doc_indices[is_shared])
    shared_counts = np.bincount(doc_indices, minlength=len(nodes))
    sizes += shared_counts
    is_candidate = (
        shared_counts * min_shared.denominator >= sizes * min_shared.numerator
    )
    order = np.argsort(doc_indices, kind="stable")
    tokens = tokens[order[is_candidate[doc_indices[order]]]]
    yield pa.record_batch(
        {
            "node": nodes,
            "size": sizes,
            "tokens": to_lists(tokens, shared_counts * is_candidate),
        }
    )
