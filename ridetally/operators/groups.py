"""Group totals and running totals that stay parallel under heavy data skew.

A plain window sends a whole group to one task. These operators split each group into buckets, run
the window over one aggregated row per bucket, and join the result back by bucket. They read their
input more than once, so it should be materialized.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 4096


def salt(salt_by: str) -> Column:
    """Hash a column that varies within a group into a salt bucket. Deterministic across task retries."""
    return F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALT_BUCKETS))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add group-level aggregates to each row, grouping by the non-null `keys`.

    `aggregations` maps each output column to `(agg_func, value)`. The function must be able to merge
    its own partial results, as `sum`, `min` and `max` can.
    """
    salted = df.withColumn("salt", salt(salt_by))
    group_window = Window.partitionBy(*keys)
    group_totals = salted.groupBy(*keys, "salt").agg(
        *(
            agg_func(agg_func(value)).over(group_window).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    return salted.join(group_totals, [*keys, "salt"]).drop("salt")


def with_cumulative_weight(
    df: DataFrame, keys: Sequence[str], order: Column, bucket: Column, weight: Column
) -> DataFrame:
    """Add the group's `weight_total`, and `weight_before`, the running total of the preceding rows in `order`.

    `order` must be unique within a group, and `bucket` must be a coarser, non-decreasing function of it.
    Each window partition holds only one bucket's rows, or one row per bucket.
    """
    bucketed = df.withColumn("band", bucket)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_in_bucket = (
        Window.partitionBy(*keys, "band")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = bucketed.groupBy(*keys, "band").agg(
        F.sum(F.sum(weight)).over(preceding_buckets).alias("offset"),
        F.sum(F.sum(weight)).over(Window.partitionBy(*keys)).alias("weight_total"),
    )
    return (
        bucketed.withColumn("weight_before", F.sum(weight).over(preceding_in_bucket))
        .join(offsets, [*keys, "band"])
        .withColumn(
            "weight_before", F.zeroifnull("offset") + F.zeroifnull("weight_before")
        )
        .drop("band", "offset")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], salt_by: str, order: Column, bucket: Column
) -> DataFrame:
    """Add the rank as `place`: 1 plus the number of rows in the group with a lower `order`, so ties share a rank.

    See `with_cumulative_weight` for `bucket`. Tied rows are counted, then joined on a salted key to avoid skew.
    """
    salted = df.withColumns(
        {"order": order, "order_band": bucket, "salt": salt(salt_by)}
    )
    tie_counts = salted.groupBy(*keys, "order", "order_band").agg(
        F.count("*").alias("tied"), F.collect_set("salt").alias("salts")
    )
    ranks = with_cumulative_weight(
        tie_counts, keys, F.col("order"), F.col("order_band"), F.col("tied")
    ).select(
        *keys,
        "order",
        F.explode("salts").alias("salt"),
        (F.col("weight_before") + 1).alias("place")
    )
    return salted.join(ranks, [*keys, "order", "salt"]).drop(
        "order", "order_band", "salt"
    )
