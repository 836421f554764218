"""Validate and profile raw lines before running reports on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.fields import FIELD_NAMES, may_be_invalid, split_fields
from ridetally.operators.lines import filter_data_lines, with_labels
from ridetally.plans.reports.definitions import REPORTS
from ridetally.sources.tables import read_table


def validate_files(lines: DataFrame) -> DataFrame:
    """Return the strict-mode result, invalid line count and first invalid line number per file and report."""
    report_checks = []
    for report in REPORTS:
        invalid_line_no = F.when(
            F.col("line").isNotNull() & report.rejects(), F.col("line_no")
        )
        report_checks.append(
            F.struct(
                F.lit(report.name).alias("job"),
                (F.count(invalid_line_no) == 0).alias("passes"),
                F.count(invalid_line_no).alias("bad_lines"),
                F.min(invalid_line_no).alias("first_bad_line"),
            )
        )
    # Null out known-valid lines instead of filtering them, so that fully valid files still appear in the output.
    masked_lines = lines.withColumn(
        "line", F.when(may_be_invalid(F.col("line")), F.col("line"))
    )
    file_results = (
        with_labels(masked_lines)
        .groupBy("file_id")
        .agg(F.array(*report_checks).alias("verdicts"))
    )
    return file_results.select("file_id", F.inline("verdicts"))


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute missing and empty counts, cardinality, mode and maximum length per network and field.

    Pre-aggregating by value avoids skew from large networks and keeps every statistic exact.
    """
    value, frequency = F.col("value"), F.col("count")
    is_non_empty = value != ""
    padded_fields = F.array(
        *(F.get("parts", index) for index in range(len(FIELD_NAMES)))
    )
    value_counts = (
        filter_data_lines(lines)
        .withColumn("parts", split_fields(F.col("line")))
        .select("network_id", F.posexplode(padded_fields).alias("field_no", "value"))
        .groupBy("network_id", "field_no", "value")
        .count()
    )
    mode = F.min(F.when(is_non_empty, F.struct((-frequency).alias("rarity"), value)))
    return value_counts.groupBy("network_id", "field_no").agg(
        F.sum(frequency).alias("line_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("absent_count"),
        F.sum(F.when(value == "", frequency).otherwise(0)).alias("empty_count"),
        F.count_if(is_non_empty).alias("distinct_values"),
        mode["value"].alias("top_value"),
        (-mode["rarity"]).alias("top_count"),
        F.max(F.when(is_non_empty, F.length(value))).alias("max_length"),
    )


def strict_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which reports would fail on each file in strict mode, and at which line."""
    return validate_files(read_table(spark, data_dir, "ride_lines"))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ten raw fields per network to reveal format differences and malformed columns."""
    return profile_fields(read_table(spark, data_dir, "ride_lines"))
