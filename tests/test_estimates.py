"""Tests comparing sketch-based and sampled estimates with exact results."""

import numpy as np
from pyspark.sql import functions as F

from ridetally.plans.demand import estimates
from ridetally.sql import build_sql
from tests.builders import collect_sorted
from tests.comparison import run_sql


def load_labelled_messages(data_dir: str):
    return run_sql(build_sql("labelled_messages"), data_dir).to_pandas()


def test_approx_percentiles_are_observed_counts_within_rank_tolerance(spark, data_dir):
    actual = (
        estimates.approx_count_quantiles(spark, data_dir)
        .toPandas()
        .set_index(["network_id", "hour"])
    )
    groups = load_labelled_messages(data_dir).groupby(["network_id", "hour"]).cnt
    assert actual.row_count.to_dict() == groups.size().to_dict()
    for key, counts in groups:
        tolerance = 0.005 * len(counts) + 1
        for name, quantile in estimates.PERCENTILES.items():
            value = actual.at[key, name]
            min_rank = (counts < value).sum() + 1
            max_rank = (counts <= value).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(counts)
                <= max_rank + tolerance
            )


def test_approx_coverage_is_within_tolerance_at_every_rollup_level(spark, data_dir):
    exact_sql = build_sql("exact_coverage")
    expected, actual = (
        table.to_pandas().set_index(["network", "month"]).sort_index()
        for table in (
            run_sql(exact_sql, data_dir),
            estimates.approx_coverage(spark, data_dir).toArrow(),
        )
    )
    assert actual.row_count.equals(expected.row_count)
    assert ((actual - expected).abs() <= np.maximum(0.05 * expected, 2)).all(axis=None)


def test_sketches_have_bounded_size_and_ignore_duplicates(spark):
    messages_df = spark.range(200_000, numPartitions=1).select(
        F.lit(1).alias("network_id"),
        F.col("id").alias("station_id"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("ts"),
    )
    sketches_df = estimates.summarize_coverage(messages_df)
    assert len(sketches_df.first().hour_sketch) < 17_000
    baseline = collect_sorted(
        estimates.roll_up_coverage(sketches_df), "station_count", "station_hours"
    )
    assert np.allclose(baseline, 200_000, rtol=0.03)
    with_duplicates_df = estimates.summarize_coverage(
        messages_df.limit(50_000).union(messages_df).repartition(5)
    )
    assert (
        collect_sorted(
            estimates.roll_up_coverage(with_duplicates_df),
            "station_count",
            "station_hours",
        )
        == baseline
    )


def test_sampled_report_uses_unbiased_ten_percent_sample(spark, sample_dir):
    group_keys = ["hour", "temp_category"]
    population_stats = (
        load_labelled_messages(sample_dir)
        .groupby(group_keys)
        .cnt.agg(rows="size", true_mean="mean", deviation="std")
    )
    joined = population_stats.join(
        estimates.sampled_temp_report(spark, sample_dir)
        .toPandas()
        .set_index(group_keys)
    )
    assert abs(joined.sample_rows.sum() - joined.rows.sum() / 10) <= 1.5 * np.sqrt(
        joined.rows.sum()
    )

    large_groups = joined[joined.rows >= 200]
    true_std_error = large_groups.deviation / np.sqrt(large_groups.sample_rows)
    assert large_groups.sample_rows.notna().all()
    assert (
        (large_groups.avg_estimate - large_groups.true_mean).abs() <= 4 * true_std_error
    ).mean() >= 0.95
    assert 0.7 < (large_groups.std_error / true_std_error).median() < 1.3
