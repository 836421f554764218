"""Partition candidate buckets into bounded comparison tasks without enumerating pairs.

A bucket's *pivot* is its smallest node, and a *crowd* is the union of all buckets with the same pivot. Similar
items share many buckets but few pivots, so an item's data is shuffled once per crowd instead of once per bucket.
Large crowds are split into *chunks*, and a task compares one pair of chunks, called a *tile*, at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.sources.workspace import materialize


def with_pivot(postings: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Add each bucket's `pivot` to its postings, dropping buckets with only one distinct `node`."""
    bounds = postings.groupBy(*bucket_cols).agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return join_summary(
        postings,
        bounds.filter(F.col("pivot") < F.col("last")).drop("last"),
        bucket_cols,
    )


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join `df` to a summary with one row per key.

    The summary is materialized first because Spark cannot split a skewed key that is aggregated in the same stage.
    """
    return df.join(materialize(summary, "summary"), list(join_keys))


def assign_chunk(num_chunks: Column | str) -> Column:
    """Hash a member to one of `num_chunks` chunks, salting with the pivot so assignments differ between crowds."""
    return F.pmod(F.xxhash64("pivot", "node"), num_chunks)


def replicate_to_tiles(members: DataFrame, num_partner_chunks: Column) -> DataFrame:
    """Replicate each member to every `tile` that pairs its `chunk` with one of the first `num_partner_chunks`."""
    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partner_chunks - 1))
    )
    tile = F.struct(
        F.least("chunk", "partner").alias("low"),
        F.greatest("chunk", "partner").alias("high"),
    )
    return paired.withColumn("tile", tile).drop("partner")


def build_cross_group_tiles(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Build tiles that cover each pair in a crowd once, except pairs within its largest `group` by `weight`.

    Members of the other groups fill the first chunks, which are paired with every chunk. A single-group crowd
    produces no tiles, and one with few members outside its largest group costs one pass, measured by `weight`.
    """
    group_weights = members.groupBy("pivot", "group").agg(
        F.sum("weight").alias("weight")
    )
    chunk_counts = group_weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "group"))["group"].alias("main"),
        F.ceil(F.max("weight") / chunk_weight).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / chunk_weight).alias("outer"),
    )
    in_main_group = F.col("group") == F.col("main")
    num_outer = F.col("outer")
    chunk = F.when(in_main_group, num_outer + assign_chunk("inner")).otherwise(
        assign_chunk("outer")
    )
    chunked = join_summary(
        members, chunk_counts.filter(num_outer > 0), ["pivot"]
    ).withColumn("chunk", chunk)
    return replicate_to_tiles(
        chunked, F.when(in_main_group, num_outer).otherwise(num_outer + F.col("inner"))
    ).drop("main", "inner", "outer")
