"""Tests for primitives shared by several operators: compressed-row shuffle, connected components and tiling."""

from collections import Counter
from itertools import pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridetally.llm import arrays, components
from ridetally.llm.crowds import build_cross_group_tiles
from ridetally.llm.shards import (
    CELLS_SCHEMA,
    Shards,
    merge_batches,
    concat_batches,
    pack_columns,
    unpack_columns,
)
from tests.builders import setting, collect_sorted
from tests.llm.corpus import reference_components, table


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_packed_integer_columns_round_trip(values):
    columns = [values, sorted(values), sorted(values) * 70 + values[:1]]
    assert [
        column.tolist()
        for column in unpack_columns(
            pack_columns([np.array(column, np.int64) for column in columns])
        )
    ] == columns


@pytest.mark.parametrize(
    "shards", [Shards(11, 5), Shards(11, 5, fan_out=3), Shards(11, 5, spread_hot=True)]
)
def test_routes_each_row_to_its_shard_exactly_once(spark, shards):
    def send(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield shards.send(np.where(ids % 2, ids % 11, 4), [ids])

    def receive(shard, batches):
        yield pa.record_batch(
            {"shard": [shard], "numbers": [concat_batches(batches)[0]]}
        )

    cells_df = spark.range(40_000, numPartitions=3).mapInArrow(send, CELLS_SCHEMA)
    received = shards.receive(
        cells_df, receive, "shard bigint, numbers array<bigint>"
    ).collect()
    assignments = sorted((row_id, shard) for shard, ids in received for row_id in ids)
    assert assignments == [
        (row_id, row_id % 11 if row_id % 2 else 4) for row_id in range(40_000)
    ]
    split_shards = [
        shard
        for shard, num_tasks in Counter(shard for shard, _ in received).items()
        if num_tasks > 1
    ]
    assert split_shards == ([4] if shards.spread_hot else [])


def test_batches_with_shared_keys_are_merged_incrementally():
    input_sizes = []

    def merge(columns):
        input_sizes.append(len(columns[0]))
        return np.arange(10), np.bincount(*columns)

    assert (
        merge_batches([(np.arange(10), np.ones(10))] * 100, merge)[1].tolist()
        == [100] * 10
    )
    assert max(input_sizes) <= 30


def test_row_index_handles_hash_collisions():
    with patch.object(
        arrays, "hash_rows", lambda columns, seed: columns[0] % (2 * seed)
    ):
        assert arrays.RowIndex([np.array([1, 3])]).places(
            [np.array([3, 2, 1])]
        ).tolist() == [1, -1, 0]


def test_connects_path_and_star_graphs_across_partitions(spark):
    rng = Random(1)
    nodes = rng.sample(range(-500, 500), 1000)
    edges = [
        *pairwise(nodes[:150]),
        *pairwise(sorted(nodes[150:300])),
        (nodes[999], nodes[999]),
    ]
    edges += [(max(nodes[300:700]), node) for node in nodes[300:700]] * 2
    edges += [tuple(rng.sample(nodes[700:999], 2)) for _ in range(150)]
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"),
        patch.object(components, "_EDGES_AT_ONCE", 50),
    ):
        result_df = components.connected_components(
            table(spark, components.EDGES_SCHEMA, rng.sample(edges, len(edges)))
        )
    assert collect_sorted(result_df) == sorted(
        (node, root)
        for node, root in reference_components(nodes, edges).items()
        if node != root
    )


def test_tiles_pair_dominant_group_only_with_other_groups(spark):
    rows = [(0, node, 0 if node < 990 else node, 1) for node in range(1000)] + [
        (1, node, 1, 1) for node in range(500)
    ]
    members_df = table(
        spark, "pivot bigint, node bigint, group bigint, weight int", rows
    )
    tiles_df = (
        build_cross_group_tiles(members_df, 50)
        .groupBy("tile")
        .agg(F.collect_list("node"))
    )
    tiles = [nodes for _, nodes in tiles_df.collect()]
    assert max(map(len, tiles)) < 100 and sum(map(len, tiles)) < 1300
    assert all(set(range(990, 1000)) <= set(nodes) for nodes in tiles) and set().union(
        *tiles
    ) == set(range(1000))
