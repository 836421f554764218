"""Find near-duplicate embeddings using random-hyperplane LSH, exact cosine similarity and connected components.

Each LSH table hashes a vector to the signs of its dot products with random hyperplanes, and only vectors
that share a bucket are compared (Charikar, 2002). Bucket size is not capped: large buckets are compared in
tiles, which return counts and spanning edges instead of pairs. Two optimizations keep the cost linear on
heavily duplicated data. Exact duplicates are collapsed into one *node* before hashing. Nodes within half the
threshold angle of the same centre form a *group*: by the triangle inequality they are all linked, so their
links are counted without pairwise comparison.
"""

from collections.abc import Iterator
from functools import partial
from math import acos, ceil, cos, log, log1p, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.functions.numbers import array_sum
from ridetally.llm.arrays import from_lists, hash_rows, lengths_to_run_ids, to_lists
from ridetally.llm.components import connected_components, star_edges, with_component
from ridetally.llm.crowds import join_summary, build_cross_group_tiles, with_pivot
from ridetally.sources.workspace import materialize, new_folder, tidy_run, write_table

_HASHED_SCHEMA = (
    "node bigint, copies bigint, label string, unit array<double>, keys array<bigint>"
)
_MATCHES_SCHEMA = "node bigint, parent bigint, links bigint"
# Key bits beyond those needed to index the vectors, so that unrelated vectors rarely collide.
_EXTRA_KEY_BITS = 4
_MAX_TABLES = 256
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-4,
    chunk_size: int = 512,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return each `vec_id` with its `n_links`, `component_id` (the smallest id in its component) and `kept` flag.

    Two vectors are linked if their labels match and their double-precision cosine similarity is at least
    `threshold`. Key length grows with the corpus, and the number of tables is chosen so that the false negative
    rate is at most `miss_rate` for pairs exactly at the threshold, and lower for more similar pairs. Each task
    holds about twice `chunk_size` vectors.

    A vector has no links if its label or id is null, or if it is null, empty, zero, or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Rows are deduplicated by id, keeping
    the valid row with the lowest hash. Empty input returns no rows. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    output_dir = new_folder(spark, "embedding-duplicates")
    with tidy_run(spark):
        members, nodes = _deduplicate_vectors(vectors.filter(_is_valid_embedding()))
        hasher = partial(
            _hash_vectors, *plan_lsh_tables(members.count(), threshold, miss_rate), seed
        )
        linked = _link_nodes(
            materialize(nodes.mapInArrow(hasher, _HASHED_SCHEMA), "hashed"),
            threshold,
            chunk_size,
        )
        all_ids = (
            vectors.select("vec_id")
            .distinct()
            .join(join_summary(members, linked, ["node"]), "vec_id", "left")
        )
        component = F.coalesce("component", "vec_id")
        result = all_ids.select(
            "vec_id",
            F.zeroifnull("links"),
            component,
            component.eqNullSafe(F.col("vec_id")),
        )
        return write_table(
            result.toDF("vec_id", "n_links", "component_id", "kept"), output_dir
        )


def plan_lsh_tables(
    num_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the bits per key and the number of tables, shortening keys that would require too many tables."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    bit_collision_prob = 1 - acos(threshold) / pi
    for num_bits in range(num_vectors.bit_length() + _EXTRA_KEY_BITS, 0, -1):
        if (
            num_tables := ceil(log(miss_rate) / log1p(-(bit_collision_prob**num_bits)))
        ) <= _MAX_TABLES:
            break
    return num_bits, num_tables


def _is_valid_embedding() -> Column:
    # NaN sorts above infinity, so the upper bound rejects it. array_max and array_min both skip nulls.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = ~F.exists("vector", lambda x: x.isNull())
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & has_no_nulls
    )


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each `vec_id` with its `node` (smallest exact duplicate id), and each node's vector and `copies` count."""
    df = df.withColumn(
        "fingerprint",
        F.struct(F.xxhash64("label", "vector"), F.xxhash64("vector", "label")),
    )
    fingerprints = materialize(
        df.groupBy("vec_id").agg(F.min("fingerprint").alias("fingerprint")),
        "fingerprints",
    )
    duplicate_groups = fingerprints.groupBy("fingerprint").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    members = join_summary(fingerprints, duplicate_groups, ["fingerprint"])
    join_keys = ["vec_id", "fingerprint"]
    nodes = df.dropDuplicates(join_keys).join(
        duplicate_groups.withColumn("vec_id", F.col("node")), join_keys
    )
    return members.select("vec_id", "node"), nodes.select(
        "node", "copies", "label", "vector"
    )


def _hash_vectors(
    bits: int, tables: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            sub_batch, rng = batch.filter(dims == dim), np.random.default_rng(seed)
            unit_vectors = from_lists(sub_batch["vector"])[0].reshape(-1, dim)
            unit_vectors = unit_vectors / np.abs(unit_vectors).max(
                axis=1, keepdims=True
            )
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            signs_by_table = (
                unit_vectors @ rng.standard_normal((dim, bits)) > 0
                for _ in range(tables)
            )
            keys = np.column_stack(
                [signs @ (1 << np.arange(bits)) for signs in signs_by_table]
            ).ravel()
            keys = hash_rows([keys, np.full_like(keys, dim)])
            yield (
                sub_batch.drop_columns("vector")
                .append_column(
                    "unit", to_lists(unit_vectors.ravel(), np.full(len(sub_batch), dim))
                )
                .append_column("keys", to_lists(keys, np.full(len(sub_batch), tables)))
            )


def _link_nodes(hashed: DataFrame, threshold: float, chunk_size: int) -> DataFrame:
    """Return each `node` with its per-vector link count (`links`) and its `component`."""
    postings = hashed.select(
        "node", "label", F.posexplode("keys").alias("table", "key")
    )
    candidates = with_pivot(postings, ["label", "table", "key"]).groupBy(
        "pivot", "node"
    )
    candidates = materialize(
        candidates.agg(F.collect_list("table").alias("tables")), "crowds"
    )
    groups = materialize(_assign_pivot_groups(hashed, candidates, threshold), "groups")

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    members = candidates.join(groups.select("node", "group"), "node").withColumn(
        "weight", F.lit(1)
    )
    tiles = build_cross_group_tiles(members, chunk_size).join(
        hashed.drop("label"), "node"
    )
    matches = materialize(
        tiles.groupBy("pivot", "tile").applyInArrow(compare, _MATCHES_SCHEMA), "found"
    )
    components = connected_components(
        matches.select("node", "parent").union(groups.select("node", "group"))
    )

    group_links = groups.groupBy("group").agg((F.sum("copies") - 1).alias("links"))
    links = (
        join_summary(groups, group_links, ["group"])
        .select("node", "links")
        .union(matches.select("node", "links"))
    )
    return with_component(
        links.groupBy("node").agg(F.sum("links").alias("links")), components
    )


def _assign_pivot_groups(
    hashed: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Set each node's `group` to its most frequent pivot if within half the threshold angle, otherwise to itself."""
    top_pivots = candidates.groupBy("node").agg(
        F.min(F.struct(-F.size("tables"), "pivot"))["pivot"].alias("pivot")
    )
    centres = top_pivots.join(
        hashed.select(F.col("node").alias("pivot"), F.col("unit").alias("centre")),
        "pivot",
    )
    cosine = array_sum(F.zip_with("unit", "centre", lambda x, y: x * y))
    group = F.when(
        cosine >= cos(acos(threshold) / 2) + _ROUNDING_TOLERANCE, F.col("pivot")
    ).otherwise(F.col("node"))
    return hashed.join(centres, "node", "left").select(
        "node", "copies", group.alias("group")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the linked vector count and a spanning edge for each node with cross-group links in the tile."""
    nodes, copies, groups, chunks = (
        tile[name].to_numpy() for name in ("node", "copies", "group", "chunk")
    )
    unit_vectors = from_lists(tile["unit"])[0].reshape(len(tile), -1)
    low, high = tile["tile"][0].as_py().values()
    left = np.flatnonzero(chunks == low)
    right = np.flatnonzero(chunks == high)
    is_match = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        groups[left, None] != groups[right]
    )
    if not is_match.any():
        return pa.table(dict.fromkeys(("node", "parent", "links"), nodes[:0]))
    rows, columns = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    left, right = _filter_first_collisions(tile, left[rows], right[columns])

    links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    leaves, roots = star_edges(left, right)
    parents = nodes.copy()
    parents[leaves] = nodes[roots]
    return pa.table(
        {"node": nodes, "parent": parents, "links": links.astype(np.int64)}
    ).filter(links > 0)


def _filter_first_collisions(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose first shared bucket has this tile's pivot, to avoid double counting across pivots."""
    keys = from_lists(tile["keys"])[0].reshape(len(tile), -1)
    tables, counts = from_lists(tile["tables"])
    has_pivot = np.zeros(keys.shape, bool)
    has_pivot[lengths_to_run_ids(counts), tables] = True
    keep_mask = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    for table_keys, table_has_pivot in zip(keys.T, has_pivot.T):
        if not len(pending):
            break
        is_collision = table_keys[left[pending]] == table_keys[right[pending]]
        keep_mask[pending[is_collision]] = table_has_pivot[left[pending[is_collision]]]
        pending = pending[~is_collision]
    return left[keep_mask], right[keep_mask]
