"""Distributed connected components for graphs too large for a single machine.

Two steps alternate until every component is a star rooted at its smallest node (Kiveris et al.,
"Connected components in MapReduce and beyond"): each edge is rewired to the smallest neighbour of its
lower endpoint, and then each task contracts its local edges into stars. Neither step adds edges, and
the number of iterations is logarithmic in the component diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.sources.workspace import materialize

EDGES_SCHEMA = "node bigint, parent bigint"
_EDGES_AT_ONCE = 2**19


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root `node` with its smallest reachable node as `component`. Input follows `EDGES_SCHEMA`."""
    stars = materialize(
        _contract_edges(
            edges.select("node", "parent").mapInArrow(_to_stars, EDGES_SCHEMA)
        ),
        "stars",
    )
    while not _has_converged(stars):
        # Materialize first so that Spark can split join partitions skewed by a hot parent key.
        min_parents = materialize(
            stars.groupBy(F.col("node").alias("parent")).agg(
                F.min("parent").alias("next")
            ),
            "onward",
        )
        rewired = stars.join(min_parents, "parent", "left").select(
            "node", F.coalesce("next", "parent").alias("parent")
        )
        stars = materialize(_contract_edges(rewired), "stars")
    return stars.withColumnRenamed("parent", "component")


def with_component(
    rows: DataFrame, components: DataFrame, node: str = "node"
) -> DataFrame:
    """Add each row's `component`, defaulting to the node itself if it is missing from `components`."""
    joined = rows.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component", F.coalesce("component", node))


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a star forest, with one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots, left, right = (
        np.arange(len(nodes)),
        endpoints[: len(left)],
        endpoints[len(left) :],
    )
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.repartition("node")
        .sortWithinPartitions("node", "parent")
        .mapInArrow(_to_stars, EDGES_SCHEMA)
    )


def _to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        if buffer.shape[1] >= _EDGES_AT_ONCE:
            # Keep the last node's edge buffered, since the next batch may contain more edges for that node.
            (nodes, parents), buffer = np.hsplit(np.stack(star_edges(*buffer)), [-1])
            yield pa.record_batch({"node": nodes, "parent": parents})
    yield pa.record_batch(list(star_edges(*buffer)), names=["node", "parent"])


def _has_converged(stars: DataFrame) -> bool:
    """Return True if no node has multiple parents or is both a child and a parent."""
    endpoints = stars.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("is_child") + 1 - F.min("is_child")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).count() == 0
