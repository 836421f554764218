"""Tests for embedding deduplication on synthetic vectors against a brute-force reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridetally.llm import queries
from ridetally.llm.embedding_dedup import find_near_duplicates, plan_lsh_tables
from ridetally.llm.tables import SCHEMAS
from tests.builders import collect_sorted
from tests.llm.corpus import reference_components, table


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum() - 1, root, node == root)
        for node, root in components.items()
    ]


def test_query_matches_brute_force(spark, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    expected = brute_force_dedup(
        np.stack(embeddings.embedding), embeddings.label.to_numpy()
    )
    assert collect_sorted(queries.embedding_duplicates(spark, sample_dir)) == expected


def test_duplicates_dense_cluster_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 32))
    dense_cluster = centroids[0] + rng.normal(size=(150, 32)) * rng.choice(
        [0.01, 0.05, 0.12], (150, 1)
    )
    small_clusters = centroids[rng.integers(1, 60, 200)] + rng.normal(
        0, 0.13, (200, 32)
    )
    angles = 0.19 * np.arange(30)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    vectors = np.vstack(
        [dense_cluster, [dense_cluster[0]] * 200, small_clusters, chain]
    ).astype(np.float32)
    labels = np.where(np.arange(len(vectors)) < 550, rng.random(len(vectors)) < 0.2, 0)
    order = rng.permutation(len(vectors))
    rows = [
        (node, vectors[index].tolist(), int(labels[index]))
        for node, index in enumerate(order)
    ]
    result_df = find_near_duplicates(
        table(spark, SCHEMAS["embeddings"], rows), miss_rate=1e-7, chunk_size=32
    )
    assert collect_sorted(result_df) == brute_force_dedup(vectors[order], labels[order])


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(10 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)]
    rows += [(node, [1.0, 0.0], None) for node in (30, 31)] + [
        (None, [1.0, 0.0], 1),
        (32, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (1, [3e38, 0.0], 1),
        (2, [1e-40, 0.0], 1),
        (2, [1e-40, 0.0], 1),
        (2, None, 1),
    ]
    result_df = find_near_duplicates(
        table(spark, SCHEMAS["embeddings"], rows).withColumn("node", F.lit(0))
    )
    singletons = [(node, 0, node, True) for node in [*range(10, 22), 30, 31, 32]]
    assert collect_sorted(result_df) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        *singletons,
    ]


@pytest.mark.parametrize("vectors", [0, 10**4, 10**11])
def test_lsh_plan_meets_target_miss_rate(vectors):
    num_bits, num_tables = plan_lsh_tables(vectors, 0.98, 1e-4)
    assert (
        2**num_bits > vectors
        and (1 - (1 - np.arccos(0.98) / np.pi) ** num_bits) ** num_tables <= 1e-4
    )
