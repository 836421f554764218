"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: similar sets must share one of their rarest tokens, so only that *prefix* is
indexed. A single frequent token would generate too many candidates, so tokens are grouped into frequency
classes, and class k is indexed by combinations of k tokens. The prefix is extended to compensate: in each
class, the first k - 1 tokens do not count towards its length (Wang et al., "Local similarity search for
unstructured text", 2016). Sets that share a signature are then compared exactly, one tile at a time.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetally.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_sums,
    slice_by_weight,
    spans,
)
from ridetally.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    star_edges,
    with_component,
)
from ridetally.llm.crowds import (
    assign_chunk,
    replicate_to_tiles,
    join_summary,
    build_cross_group_tiles,
    with_pivot,
)
from ridetally.llm.shingles import HASH_BITS, frequency_bucket, build_shingle_sets
from ridetally.llm.texts import sanitize_text
from ridetally.sources.workspace import materialize, new_folder, tidy_run, write_table

# Shingles are indexed in pairs once their document frequency reaches the first bound, and in triples from the second.
_FREQUENCY_CLASS_BOUNDS = frequency_bucket(np.array([32, 1024])) << HASH_BITS
# Fixed overhead added to each set's token count, so that chunks of very small sets are also bounded.
_SET_WEIGHT = 64
_CELLS_PER_BATCH = 2**20


class JaccardJoin:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Letters A-Z are lowercased, and shingles are identified by a 56-bit hash. Text shorter than `width` words
    is one shingle; text that is null or has no words has no shingles and no links. Text is not truncated. Rows
    with the same id form one document with the union of their shingles, rows with a null id have no links, and
    other columns are ignored. Empty input returns no rows. The threshold is inclusive.

    Documents with identical sets are collapsed to the smallest id, their *representative*. Bucket size is
    not capped. `shingles_per_shard` and `chunk_tokens` bound per-task memory and do not affect the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        shingles_per_shard: int = 1_000_000,
        chunk_tokens: int = 2**18,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._chunk_tokens = chunk_tokens
        texts = documents.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        sets = build_shingle_sets(
            texts.filter(F.col("doc_id").isNotNull()),
            width,
            self._threshold,
            shingles_per_shard,
        )
        self._ids = texts.select(F.col("doc_id").alias("node")).distinct()
        self._sizes = sets.select("node", "size")
        self._copies = materialize(_exact_duplicate_edges(sets), "copies")
        candidates = sets.filter(F.size("tokens") > 0).join(
            self._copies, "node", "left_anti"
        )
        self._sets = materialize(
            _with_signatures(candidates, self._threshold), "candidates"
        )
        postings = self._sets.select(
            "node", F.explode("signatures").alias("signature"), "weight"
        )
        self._crowds = materialize(
            with_pivot(postings, ["signature"]).drop("signature").distinct(), "crowds"
        )

    def members(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `representative_id`."""
        return self._per_document(
            self._copies.withColumnRenamed("parent", "component"), "representative_id"
        )

    def pairs(self) -> DataFrame:
        """Return all linked pairs of representatives, with `left_id` < `right_id`, and their `similarity`."""
        tiles = replicate_to_tiles(self._chunked(), F.col("chunks"))
        return self._compare(
            tiles,
            _collect_similar_pairs,
            "left_id bigint, right_id bigint, similarity double",
        ).distinct()

    def components(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `component_id` (the smallest id in its component).

        Pairs are never materialized. The first pass compares only adjacent chunks of each pivot's candidates,
        which connects large near-duplicate clusters at linear cost. The second compares candidates outside the
        pivot's largest component with all of that pivot's candidates, so no link affecting connectivity is missed.
        """
        chunked = self._chunked()
        last_tile = F.greatest(F.col("chunks") - 2, F.lit(0))
        adjacent_tiles = F.array(
            F.greatest(F.col("chunk") - 1, F.lit(0)), F.least("chunk", last_tile)
        )
        components = self._connect(
            chunked.withColumn("tile", F.explode(F.array_distinct(adjacent_tiles))),
            self._copies,
        )

        pending = chunked.filter(F.col("chunks") > 2).select(*self._crowds.columns)
        if pending.count():
            grouped = with_component(pending, components).withColumnRenamed(
                "component", "group"
            )
            tiles = build_cross_group_tiles(
                materialize(grouped, "unfinished"), self._chunk_tokens
            )
            components = self._connect(tiles, components)
        return self._per_document(components, "component_id")

    def _per_document(self, components: DataFrame, output_col: str) -> DataFrame:
        labelled = with_component(
            self._ids.join(self._sizes, "node", "left"), components
        )
        return labelled.select("node", F.zeroifnull("size"), "component").toDF(
            "doc_id", "n_shingles", output_col
        )

    def _chunked(self) -> DataFrame:
        chunk_counts = self._crowds.groupBy("pivot").agg(
            F.ceil(F.sum("weight") / self._chunk_tokens).alias("chunks")
        )
        return join_summary(self._crowds, chunk_counts, ["pivot"]).withColumn(
            "chunk", assign_chunk("chunks")
        )

    def _connect(self, tiles: DataFrame, known_edges: DataFrame) -> DataFrame:
        edges = materialize(
            self._compare(tiles, _spanning_edges, EDGES_SCHEMA), "edges"
        )
        return connected_components(edges.union(known_edges))

    def _compare(
        self,
        tiles: DataFrame,
        tile_fn: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = self._threshold

        def compare(tile: pa.Table) -> pa.Table:
            return tile_fn(tile, threshold)

        tile_sets = tiles.select("pivot", "tile", "node").join(
            self._sets.select("node", "size", "tokens"), "node"
        )
        return tile_sets.groupBy("pivot", "tile").applyInArrow(compare, schema)


def find_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the connected components of a `JaccardJoin` with the given options. Only the result is kept on disk."""
    output_dir = new_folder(documents.sparkSession, "near-duplicates")
    with tidy_run(documents.sparkSession):
        return write_table(JaccardJoin(documents, **options).components(), output_dir)


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    components = find_near_duplicates(
        documents, id_col=id_col, text_col=text_col, **options
    )
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    rows = documents.select(F.col(id_col).alias("doc_id"), F.struct("*").alias("row"))
    is_first = (
        F.row_number().over(
            Window.partitionBy("doc_id").orderBy(
                F.col("row")[text_col].asc_nulls_last()
            )
        )
        == 1
    )
    deduped = (
        rows.filter(F.col("doc_id").isNotNull())
        .withColumn("first", is_first)
        .filter("first")
    )
    return (
        deduped.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(documents.filter(F.col(id_col).isNull()))
    )


def compute_signatures(tokens: np.ndarray, size: int, threshold: Fraction) -> set[int]:
    """Compute signatures for a set of `size` shingles, given the ascending `tokens` it shares with other documents.

    Unshared shingles come first in the prefix and need no signature. To limit the number of combinations, each
    frequency class is split into more subclasses as the set size grows. Two sets are matched using the smaller
    set's split, so signatures are generated for every power-of-two size range that set could fall into.
    """
    min_overlap = ceil(threshold * size)
    frequency_classes = np.searchsorted(_FREQUENCY_CLASS_BOUNDS, tokens, "right") + 1
    signatures = set()
    for size_bits in range(min_overlap.bit_length(), size.bit_length() + 1):
        # Limit subclasses so that uncounted tokens leave room for a full prefix. Very small sets get no subclasses.
        num_subclasses = int(
            2 ** (size_bits - 1) * min((1 - threshold) / 2, threshold / 4)
        )
        prefix_remaining = len(tokens) - min_overlap + 1
        tokens_by_subclass = defaultdict(list)
        for token, k in zip(tokens.tolist(), frequency_classes.tolist()):
            if prefix_remaining <= 0:
                break
            if k == 1 or not num_subclasses:
                signatures.add(token)
                prefix_remaining -= 1
                continue
            subclass_tokens = tokens_by_subclass[k, token % num_subclasses]
            signatures.update(
                (token + sum(others)) % 2**63
                for others in combinations(subclass_tokens, k - 1)
            )
            prefix_remaining -= len(subclass_tokens) >= k - 1
            subclass_tokens.append(token)
    return signatures


def _exact_duplicate_edges(sets: DataFrame) -> DataFrame:
    """Return `EDGES_SCHEMA` edges from each document to the smallest id with the same set, excluding self-loops."""
    fingerprint = F.struct(F.xxhash64("tokens"), F.xxhash64("size", "tokens")).alias(
        "fingerprint"
    )
    fully_shared = sets.filter(F.size("tokens") == F.col("size")).select(
        "node", fingerprint
    )
    parents = fully_shared.groupBy("fingerprint").agg(F.min("node").alias("parent"))
    return (
        join_summary(fully_shared, parents, ["fingerprint"])
        .filter(F.col("node") != F.col("parent"))
        .select("node", "parent")
    )


def _with_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["size"].to_numpy(), _CELLS_PER_BATCH
            ):
                tokens, lengths = from_lists(batch["tokens"][row_slice])
                rows = zip(
                    np.split(tokens, lengths_to_offsets(lengths)[1:-1]),
                    batch["size"][row_slice].to_pylist(),
                )
                signatures = [
                    np.fromiter(
                        compute_signatures(row_tokens, size, threshold), np.int64
                    )
                    for row_tokens, size in rows
                ]
                yield batch[row_slice].append_column(
                    "signatures", pa.array(signatures, pa.list_(pa.int64()))
                )

    result = sets.mapInArrow(
        add_signatures,
        "node bigint, size bigint, tokens array<bigint>, signatures array<bigint>",
    )
    return result.withColumn("weight", F.size("tokens") + _SET_WEIGHT)


def _spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    leaves = roots = np.empty(0, np.int64)
    for left, right, _ in _iter_similar_pairs(tile, threshold):
        leaves, roots = star_edges(np.append(leaves, left), np.append(roots, right))
    return pa.table({"node": leaves, "parent": roots})


def _collect_similar_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    column_names = ["left_id", "right_id", "similarity"]
    return pa.concat_tables(
        pa.table(list(pairs), column_names)
        for pairs in _iter_similar_pairs(tile, threshold)
    )


def _iter_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile's linked pairs and their exact similarities, processing the sets in batches.

    Each set is encoded as its symmetric difference from the tokens present in most of the tile's sets. Near
    duplicates have small differences, so intersecting those is much cheaper than intersecting the full sets.
    """
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    set_ids, diff_tokens, majority_counts, majority_size = _diff_from_majority(
        *from_lists(tile["tokens"])
    )
    posting_lengths = np.bincount(diff_tokens)
    postings = set_ids[np.argsort(diff_tokens, kind="stable")]
    posting_starts = lengths_to_offsets(posting_lengths)
    diff_counts = np.bincount(set_ids, minlength=len(nodes))
    diff_offsets = lengths_to_offsets(diff_counts)
    for probes in slice_by_weight(
        run_sums(posting_lengths[diff_tokens], diff_counts) + len(nodes),
        _CELLS_PER_BATCH,
    ):
        diff_slice = slice(diff_offsets[probes.start], diff_offsets[probes.stop])
        repeats = posting_lengths[diff_tokens[diff_slice]]
        candidate_ids = postings[
            spans(posting_starts[diff_tokens[diff_slice]], repeats)
        ]
        pair_indices = (
            np.repeat(set_ids[diff_slice] - probes.start, repeats) * len(nodes)
            + candidate_ids
        )
        diff_overlaps = np.bincount(
            pair_indices, minlength=len(nodes[probes]) * len(nodes)
        ).reshape(-1, len(nodes))
        overlaps = (
            diff_overlaps
            + majority_counts[probes, None]
            + majority_counts
            - majority_size
        )
        unions = sizes[probes, None] + sizes - overlaps
        is_match = (
            overlaps * threshold.denominator >= unions * threshold.numerator
        ) & (nodes[probes, None] < nodes)
        left, right = np.nonzero(is_match)
        yield nodes[probes][left], nodes[right], overlaps[is_match] / unions[is_match]


def _diff_from_majority(
    tokens: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Compute each set's symmetric difference from the majority tokens (those in more than half of the sets).

    Return the set ids and token codes of the differences, sorted by set, followed by the number of majority
    tokens in each set and the total number of majority tokens.
    """
    set_ids = lengths_to_run_ids(lengths)
    _, codes, frequencies = np.unique(tokens, return_inverse=True, return_counts=True)
    majority_codes = np.flatnonzero(2 * frequencies > len(lengths))
    is_majority = (2 * frequencies > len(lengths))[codes]
    has_token = np.zeros((len(lengths), len(majority_codes)), bool)
    has_token[
        set_ids[is_majority], np.searchsorted(majority_codes, codes[is_majority])
    ] = True
    missing_rows, missing_cols = np.nonzero(~has_token)
    set_ids = np.append(set_ids[~is_majority], missing_rows)
    diff_tokens = np.append(codes[~is_majority], majority_codes[missing_cols])
    order = np.argsort(set_ids, kind="stable")
    return (
        set_ids[order],
        diff_tokens[order],
        has_token.sum(axis=1),
        len(majority_codes),
    )
