"""Reconcile received files against the senders' delivery manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import HOURS_PER_DAY
from ridetally.functions.fields import SEPARATOR, to_exact_time
from ridetally.sources.tables import read_table


def audit_deliveries(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the status of each received or announced file and its coverage of the manifest period.

    Lines are pre-aggregated to one row per file and day, using a bitmask to count distinct hours,
    before the join to the manifests. This keeps the join small and avoids skew from large files.
    """
    daily_counts = (
        lines.select(
            "file_id",
            to_exact_time(F.substring_index("line", SEPARATOR, 1)).alias("ts"),
        )
        .groupBy("file_id", F.col("ts").cast("date").alias("day"))
        .agg(
            F.count("*").alias("lines"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(ts))"))).alias("hours"),
        )
    )
    start = F.col("period_start")
    end = F.col("period_end")
    period_hours = F.when(
        end >= start, (F.datediff(end, start) + 1).cast("bigint") * HOURS_PER_DAY
    )
    periods = manifests.select(
        "file_id",
        start,
        end,
        F.lit(True).alias("announced"),
        period_hours.alias("expected_hours"),
    )
    in_period = F.col("day").between(start, end)
    file_stats = (
        daily_counts.join(periods, "file_id", "full")
        .groupBy("file_id", "announced", "expected_hours")
        .agg(
            F.zeroifnull(F.sum("lines")).alias("line_count"),
            F.sum(F.when(in_period, F.col("hours")).otherwise(0)).alias("found_hours"),
            F.sum(F.when(~in_period, F.col("lines")).otherwise(0)).alias(
                "outside_lines"
            ),
        )
    )
    has_period = F.col("expected_hours").isNotNull()
    status = (
        F.when(F.col("line_count") == 0, "missing")
        .when(F.col("announced").isNull(), "unannounced")
        .when(~has_period, "no_period")
        .when(F.col("found_hours") < F.col("expected_hours"), "incomplete")
        .otherwise("complete")
    )
    return file_stats.select(
        "file_id",
        status.alias("status"),
        "line_count",
        "expected_hours",
        *(
            F.when(has_period, F.col(name)).alias(name)
            for name in ("found_hours", "outside_lines")
        ),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit deliveries for missing, unannounced and incomplete files."""
    return audit_deliveries(
        read_table(spark, data_dir, "ride_lines"),
        read_table(spark, data_dir, "ride_files"),
    )
