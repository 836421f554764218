"""Validate staff corrections and resolve the latest one for each station and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.operators.messages import HOUR_KEY

# An override for one hour. The greater struct takes precedence, and a null `cnt` deletes the hour.
DECISION_TYPE = "struct<issued_at: timestamp_ntz, correction_id: bigint, cnt: int>"


def is_valid_correction() -> Column:
    """Check that `kind` is exactly `delete`, or exactly `set` with a non-negative count. The result is never null."""
    kind = F.col("kind")
    return ((kind == "delete") | ((kind == "set") & (F.col("cnt") >= 0))).eqNullSafe(
        True
    )


def to_decisions(corrections: DataFrame) -> DataFrame:
    """Convert valid corrections to `station_id`, `ts` and `decision`. Supports streaming DataFrames."""
    new_count = F.when(F.col("kind") == "set", F.col("cnt")).alias("cnt")
    decision = F.struct("issued_at", "correction_id", new_count).alias("decision")
    return corrections.filter(is_valid_correction()).select(*HOUR_KEY, decision)


def get_latest_decisions(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued valid correction per station and hour; the highest id breaks ties."""
    return (
        to_decisions(corrections)
        .groupBy(*HOUR_KEY)
        .agg(F.max("decision").alias("decision"))
    )


def corrected_count(feed_count: Column, decision: Column) -> Column:
    """Return the effective count, or null if there is none. A decision always overrides the feed count."""
    return F.when(decision.isNull(), feed_count).otherwise(decision["cnt"])
