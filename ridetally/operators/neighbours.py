"""Approximate k-nearest-neighbour search over large vector sets, without an all-pairs comparison.

Random hyperplanes hash each vector to a key, one bit per plane, and sorting by that key co-locates
similar vectors (an LSH forest: Bawa, Condie and Ganesan, 2005). The sorted rows are split into fixed-size
cells, which are searched exactly. Splitting by position rather than by key bounds the cell size even
if most vectors are identical. Each set of planes is a *tree*, and trees are added until the target
recall is reached, measured against an exact search for a sample of the vectors.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetally.sources.workspace import materialize

Batches = Iterator[pa.RecordBatch]
Points = pa.Table | pa.RecordBatch

_PAIRS_SCHEMA = "id bigint, peer_id bigint, distance double"
_SAMPLE_SIZE = 1024
_PLANES_PER_TREE = 128
_TREES_PER_PASS = 8
_MAX_PASSES = 64
_CELLS_PER_TASK = 1024
# Small enough for a batch's distance matrix to fit in the CPU cache.
_QUERIES_PER_BATCH = 32


def find_nearest_neighbours(
    points: DataFrame, k: int, min_recall: float = 0.96, cell_size: int = 512
) -> DataFrame:
    """Return `k` approximate neighbours per `id`, with rank (`place`), `peer_id` and exact `distance`.

    `points` must be a materialized DataFrame of `id` and `vector`. Recall on the sample is at least
    `min_recall`. If there are too few vectors, each is paired with all the others.
    """
    num_points = points.count()
    k = min(k, num_points - 1)
    if k < 1:
        return _select_top_k(points.sparkSession.createDataFrame([], _PAIRS_SCHEMA), k)

    sample = points.orderBy(F.xxhash64("id")).limit(_SAMPLE_SIZE).toArrow()
    exact_top_k = _select_top_k(
        points.mapInArrow(partial(_search_sample, sample, k, cell_size), _PAIRS_SCHEMA),
        k,
    )
    radii = materialize(
        exact_top_k.groupBy("id").agg(F.max("distance").alias("radius")), "radii"
    )

    # Use enough tasks to occupy every core, but avoid partitions too small to fill their cells.
    num_cells = _TREES_PER_PASS * ceil(num_points / cell_size)
    num_tasks = max(
        ceil(num_cells / _CELLS_PER_TASK),
        min(num_cells // 2, points.sparkSession.sparkContext.defaultParallelism),
    )
    top_k = None
    for seed in range(_MAX_PASSES):
        candidates = _sort_by_tree_key(points, sample, seed, num_tasks).mapInArrow(
            partial(_search_sorted, k, cell_size), _PAIRS_SCHEMA
        )
        top_k = materialize(
            _select_top_k(
                candidates if top_k is None else candidates.union(top_k.drop("place")),
                k,
            ),
            "neighbours",
        )
        hits = (
            top_k.join(radii, "id")
            .where(F.col("distance") <= F.col("radius") * (1 + 1e-9))
            .count()
        )
        if hits >= min_recall * k * len(sample) and top_k.count() == k * num_points:
            return top_k
    raise RuntimeError(
        f"a recall of {min_recall} was not reached; try a larger cell_size"
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("id").orderBy("distance", "peer_id")
    return (
        pairs.repartition("id")
        .dropDuplicates(["id", "peer_id"])
        .withColumn("place", F.row_number().over(distance_window))
        .where(F.col("place") <= k)
    )


def _sort_by_tree_key(
    points: DataFrame, sample: pa.Table, seed: int, num_tasks: int
) -> DataFrame:
    """Replicate the points once per tree and sort them by tree and LSH key.

    Each hyperplane bisects two sampled vectors, so the splits adapt to the data distribution.
    """
    sample_indices = np.random.default_rng(seed).integers(
        len(sample), size=(2, _TREES_PER_PASS, _PLANES_PER_TREE)
    )
    left, right = _to_matrix(sample)[sample_indices]
    normals = left - right
    offsets = (normals * (left + right)).sum(axis=-1) / 2

    def add_hash_keys(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _to_matrix(batch)
            for tree in range(_TREES_PER_PASS):
                keys = [
                    key.tobytes()
                    for key in np.packbits(
                        vectors @ normals[tree].T > offsets[tree], axis=1
                    )
                ]
                trees = np.full(len(keys), tree, np.int32)
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "vector": batch["vector"],
                        "tree": trees,
                        "key": keys,
                    }
                )

    return (
        points.mapInArrow(
            add_hash_keys, "id bigint, vector array<double>, tree int, key binary"
        )
        .repartitionByRange(num_tasks, "tree", "key", "id")
        .sortWithinPartitions("tree", "key", "id")
    )


def _search_sorted(k: int, cell_size: int, batches: Batches) -> Batches:
    for batch in batches:
        trees = batch["tree"].to_numpy()
        for tree in np.unique(trees):
            for cell in _cells(batch.filter(trees == tree), cell_size):
                yield _search_cell(cell, cell, k)


def _search_sample(
    sample: pa.Table, k: int, cell_size: int, batches: Batches
) -> Batches:
    """Yield each sampled vector's exact nearest neighbours within one partition."""
    pairs = None
    for batch in batches:
        candidates = [
            _search_cell(sample, cell, k).to_pandas()
            for cell in _cells(batch, cell_size)
        ]
        pairs = (
            pd.concat([pairs, *candidates])
            .sort_values("distance")
            .groupby("id")
            .head(k)
        )
    if pairs is not None:
        yield pa.RecordBatch.from_pandas(pairs, preserve_index=False)


def _cells(batch: pa.RecordBatch, cell_size: int) -> list[pa.RecordBatch]:
    return [
        batch.take(indices)
        for indices in np.array_split(
            np.arange(len(batch)), ceil(len(batch) / cell_size)
        )
    ]


def _search_cell(queries: Points, cell: Points, k: int) -> pa.RecordBatch:
    """Find each query's `k + 1` nearest vectors in the cell, then drop self-matches."""
    query_ids = queries["id"].to_numpy()
    peer_ids = cell["id"].to_numpy()
    query_vectors = _to_matrix(queries)
    peer_vectors = _to_matrix(cell)
    centroid = peer_vectors.mean(axis=0)
    centred_peers = peer_vectors - centroid
    half_sq_norms = (centred_peers**2).sum(axis=1) / 2
    count = min(k + 1, len(peer_vectors))
    # Rank by half the squared distance, omitting a term that is constant for each query.
    chunks = np.array_split(
        query_vectors - centroid, ceil(len(query_vectors) / _QUERIES_PER_BATCH)
    )
    peer_idx = np.concatenate(
        [
            _smallest_indices(half_sq_norms - chunk @ centred_peers.T, count)
            for chunk in chunks
        ]
    ).ravel()
    query_idx = np.repeat(np.arange(len(query_ids)), count)
    distance = np.linalg.norm(query_vectors[query_idx] - peer_vectors[peer_idx], axis=1)
    pairs = pa.record_batch(
        {
            "id": query_ids[query_idx],
            "peer_id": peer_ids[peer_idx],
            "distance": distance,
        }
    )
    return pairs.filter(query_ids[query_idx] != peer_ids[peer_idx])


def _smallest_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's `count` lowest scores, overwriting those scores in place."""
    rows, columns = np.arange(len(scores)), []
    for _ in range(count):
        columns.append(scores.argmin(axis=1))
        scores[rows, columns[-1]] = np.inf
    return np.column_stack(columns)


def _to_matrix(points: Points) -> np.ndarray:
    return pc.list_flatten(points["vector"]).to_numpy().reshape(len(points), -1)
