"""Test fitted models against NumPy reference implementations and synthetic series with known ground truth."""

from fractions import Fraction
from itertools import permutations
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from ridetally.operators.messages import load_readings
from ridetally.plans.models import (
    daily_levels,
    day_shapes,
    decomposition,
    effects,
    rhythms,
    temperature_bands,
)
from ridetally.sql import build_sql
from tests.builders import (
    DAY,
    HOUR,
    MONDAY,
    make_dataframe,
    make_hourly_messages,
    make_message,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_has_rows, load_current_readings, run_sql


def assert_factors_fit(spark, data_dir: str) -> None:
    rows = run_sql(build_sql("labelled_messages"), data_dir).to_pandas()
    rows = rows[
        (rows.cnt >= 0) & rows.temp_category.notna() & rows.wind_category.notna()
    ]
    levels = dict(
        station=rows.station_id.astype(str),
        hour=rows.hour,
        weekday=rows.day_of_week,
        temp=rows.temp_category,
        wind=rows.wind_category,
    )
    result = (
        effects.demand_factors(spark, data_dir)
        .toPandas()
        .set_index(["dimension", "level"])
        .sort_index()
    )
    assert (result.factor >= 0).all()
    rows = rows.assign(
        fitted=np.prod(
            [level.map(result.factor[name]) for name, level in levels.items()], axis=0
        )
    )
    for name, level in levels.items():
        groups = rows.astype({"cnt": "int64"}).groupby(level)
        dimension = result.loc[name]
        assert dimension.row_count.to_dict() == groups.size().to_dict()
        assert dimension.total_count.to_dict() == groups.cnt.sum().to_dict()
        assert np.allclose(
            dimension.fitted_total, groups.fitted.sum(), rtol=1e-9, atol=0
        )
        assert np.allclose(
            dimension.fitted_total, dimension.total_count, rtol=1e-3, atol=0
        )
        if name != "station":
            assert np.average(
                dimension.factor, weights=dimension.row_count
            ) == pytest.approx(1)


def test_demand_factors_reproduce_marginal_totals(spark, data_dir):
    assert_factors_fit(spark, data_dir)


@pytest.mark.parametrize(
    "messages",
    [
        make_hourly_messages([0, 0, 0]),
        make_hourly_messages([5]),
        make_hourly_messages([0, 4, 9]) + make_hourly_messages([0, 0], station_id=2),
        make_hourly_messages([0, 8]) + make_hourly_messages([3], station_id=2),
    ],
    ids=["no rides", "one row", "idle hour and station", "fit only in the limit"],
)
def test_demand_factors_fit_degenerate_data(spark, tmp_path, messages):
    assert_factors_fit(spark, write_tables(tmp_path, ride_readings=messages))


def test_weather_regression_matches_reference_ridge_fit(spark, data_dir):
    features = list(effects.SLOPE_COLUMNS)
    readings = load_current_readings(data_dir)
    expected = []
    for station_id, rows in readings[
        np.isfinite(readings[features]).all(axis=1)
    ].groupby("station_id"):
        if len(rows) >= 100:
            design = np.hstack([rows[features], np.eye(24)[rows.ts.dt.hour]])
            coefs = np.linalg.lstsq(
                np.vstack([design, np.eye(3, 27)]), [*rows.cnt, 0, 0, 0]
            )[0]
            expected.append(
                (
                    station_id,
                    len(rows),
                    *coefs[:3],
                    np.sqrt(np.mean((design @ coefs - rows.cnt) ** 2)),
                )
            )
    assert_has_rows(effects.weather_regression(spark, data_dir), expected)


def test_temperature_bands_break_ties_by_lowest_threshold(spark):
    steps = [
        make_message(MONDAY, cnt, t1=t1)
        for t1, cnt in [(2.5, 1), (4.0, 1), (9.0, 7), (12.0, 7), (15.5, 3)]
    ]
    constant = [
        make_message(MONDAY, 5, t1=t1, network_id=101) for t1 in (-40.0, 0.0, 1.0, 2.0)
    ]
    two_values = [make_message(MONDAY, 5, t1=t1, network_id=102) for t1 in (0.0, 30.0)]
    bands = temperature_bands.learn_temperature_bands(
        make_dataframe(spark, "ride_readings", steps + constant + two_values)
    )
    assert_has_rows(bands, [(100, 5, 5, 12, 0.0, 6.4), (101, 4, -30, 0, 0.0, 0.0)])


def load_daily_series(data_dir: str):
    """Yield each station's ID, its dates with at least 20 hourly readings, and their exact mean counts."""
    readings = load_current_readings(data_dir).astype({"cnt": "int64"})
    days = (
        readings.groupby(["station_id", readings.ts.dt.date])
        .cnt.agg(total="sum", hours="size")
        .reset_index()
    )
    for station_id, rows in days[days.hours >= 20].groupby("station_id"):
        yield station_id, list(rows.ts), list(map(Fraction, rows.total, rows.hours))


def test_exponential_smoothing_matches_reference_loop(spark, data_dir):
    expected = []
    for station_id, dates, means in load_daily_series(data_dir):
        level = means[0]
        offsets = dict.fromkeys(range(7), 0)
        for day, value in zip(dates, means):
            forecast = level + offsets[day.weekday()]
            level += (value - forecast) * Fraction(3, 10)
            offsets[day.weekday()] += (value - forecast) * Fraction(2, 10)
            expected.append(
                (station_id, day, float(value), float(forecast), float(level))
            )
    assert_has_rows(daily_levels.smoothed_daily_demand(spark, data_dir), expected)


def test_level_shifts_match_exact_binary_segmentation(spark, data_dir):
    def sse(values):
        return sum(value * value for value in values) - sum(values) ** 2 / len(values)

    def find_segments(dates, values):
        candidates = [
            (sse(values[:split]) + sse(values[split:]), split)
            for split in range(7, len(values) - 6)
        ]
        best_sse, split = min(candidates, default=(0, 0))
        if split and best_sse < Fraction(7, 10) * sse(values):
            return find_segments(dates[:split], values[:split]) + find_segments(
                dates[split:], values[split:]
            )
        return [(dates[0], dates[-1], len(values), float(mean(values)))]

    expected = [
        (station_id, *segment)
        for station_id, *series in load_daily_series(data_dir)
        for segment in find_segments(*series)
    ]
    assert_has_rows(daily_levels.level_shifts(spark, data_dir), expected)


def test_level_shifts_prefer_earliest_tied_split_and_do_not_split_constant_series(
    spark,
):
    tied = make_hourly_messages(np.repeat([0] * 7 + [5] + [10] * 7, 24))
    constant = make_hourly_messages([1, 0, 0] * 8 * 30, station_id=2)
    result = daily_levels.segment_at_change_points(
        make_dataframe(spark, "ride_readings", tied + constant)
    )
    assert collect_sorted(result, "station_id", "first_date", "day_count") == [
        (1, MONDAY.date(), 7),
        (1, (MONDAY + 7 * DAY).date(), 8),
        (2, MONDAY.date(), 30),
    ]


def test_decomposition_components_sum_to_observed_counts(spark, data_dir):
    result = (
        decomposition.seasonal_decomposition(spark, data_dir)
        .toPandas()
        .sort_values(["station_id", "ts"])
    )
    columns = ["station_id", "ts", "cnt"]
    assert (
        result[columns].values.tolist()
        == load_current_readings(data_dir)[columns].values.tolist()
    )
    assert np.allclose(
        result.trend + result.daily + result.weekly + result.remainder, result.cnt
    )


def test_decomposition_recovers_components_despite_outliers_gaps_and_block_boundaries(
    spark,
):
    rng = np.random.default_rng(5)
    hours = np.arange(40 * 168)
    wave = np.sin(hours * 2 * np.pi / 24)
    expected = pd.DataFrame(
        dict(
            trend=60 + hours / 200,
            daily=(20 + hours / 400) * wave,
            weekly=np.where(hours % 168 < 120, 4.0, -10.0),
        )
    )
    is_outlier = rng.random(len(hours)) < 0.01
    counts = expected.sum(axis=1) + rng.normal(0, 2, len(hours)) + 900 * is_outlier
    is_observed = (rng.random(len(hours)) > 0.05) & ~((hours > 3000) & (hours < 3200))
    readings = make_dataframe(
        spark,
        "ride_readings",
        make_hourly_messages(np.where(is_observed, counts.round(), None)),
    )

    single_block, multi_block = (
        decomposition.decompose(readings, weeks).orderBy("ts").toPandas()
        for weeks in (1000, 10)
    )
    for component in expected:
        assert (
            np.abs(
                single_block[component] - expected[component][is_observed].to_numpy()
            ).mean()
            < 1.2
        )
        assert np.abs(single_block[component] - multi_block[component]).max() < 1e-9
    assert (single_block.remainder[is_outlier[is_observed]] > 880).all()
    assert ((single_block.weight < 0.1) == is_outlier[is_observed]).all()


def test_long_series_decomposition_is_independent_of_block_size(spark, larger_dir):
    readings = load_readings(spark, larger_dir)
    longest = (
        readings.groupBy("station_id").count().orderBy("count", ascending=False).first()
    )
    series = readings.where(readings.station_id == longest.station_id)
    single_block, multi_block = (
        decomposition.decompose(series, weeks).orderBy("ts").toPandas()
        for weeks in (520, 9)
    )
    assert len(single_block) > 80 * 168
    assert np.allclose(
        single_block.drop(columns="ts"),
        multi_block.drop(columns="ts"),
        rtol=0,
        atol=1e-9,
    )


def test_day_shape_components_match_reference_svd(spark, data_dir):
    readings = load_current_readings(data_dir).astype({"cnt": "int64"})
    days = (
        readings.set_index(["station_id", readings.ts.dt.date, readings.ts.dt.hour])
        .cnt.unstack()
        .dropna()
    )
    days = days[days.sum(axis=1) > 0]
    profiles = days.div(days.sum(axis=1), axis=0).to_numpy()
    deviations = profiles - profiles.mean(axis=0)
    components = np.linalg.svd(deviations, full_matrices=False).Vh[:3]
    projected = deviations @ components.T @ components
    metrics = zip(
        days.sum(axis=1).astype(int),
        *np.linalg.norm([projected, deviations - projected], axis=2)
    )
    expected = [(*key, *day_metrics) for key, day_metrics in zip(days.index, metrics)]
    assert_has_rows(day_shapes.day_shape_components(spark, data_dir), expected)


def reference_hourly_profiles(data_dir: str) -> pd.DataFrame:
    readings = load_current_readings(data_dir)
    means = readings.groupby(["station_id", readings.ts.dt.hour]).cnt.mean().unstack()
    return means.div(means.sum(axis=1), axis=0).dropna()


def test_similar_stations_returns_five_nearest_neighbours(spark, data_dir):
    profiles = reference_hourly_profiles(data_dir)
    expected = []
    for station_id, profile in profiles.iterrows():
        candidates = profiles.drop(station_id)
        nearest = sorted(
            zip(np.linalg.norm(candidates - profile, axis=1), candidates.index)
        )[:5]
        expected += [
            (station_id, rank, peer_id, distance)
            for rank, (distance, peer_id) in enumerate(nearest, start=1)
        ]
    assert_has_rows(rhythms.similar_stations(spark, data_dir), expected)


def test_similar_stations_reaches_90_percent_recall_with_multiple_cells(
    spark, larger_dir
):
    profiles = reference_hourly_profiles(larger_dir)
    result = rhythms.similar_stations(spark, larger_dir).toPandas()
    fifth_nearest = profiles.apply(
        lambda profile: np.sort(np.linalg.norm(profiles - profile, axis=1))[5], axis=1
    )
    assert len(profiles) > 512
    assert result.groupby("station_id").peer_id.nunique().to_dict() == dict.fromkeys(
        profiles.index, 5
    )
    assert (
        result.distance <= result.station_id.map(fifth_nearest) + 1e-12
    ).mean() >= 0.9


@pytest.mark.parametrize("size", [1, 2, 6])
def test_similar_stations_returns_all_pairs_for_small_inputs(spark, tmp_path, size):
    messages = [
        row
        for station in range(size)
        for row in make_hourly_messages([station] + [1] * 23, station_id=station)
    ]
    result = rhythms.similar_stations(
        spark, write_tables(tmp_path, ride_readings=messages)
    )
    assert collect_sorted(result, "station_id", "peer_id") == list(
        permutations(range(size), 2)
    )


def test_clusters_are_compact_converged_and_numbered_in_station_order(
    spark, sample_dir
):
    profiles = reference_hourly_profiles(sample_dir)
    result = (
        rhythms.station_usage_clusters(spark, sample_dir)
        .toPandas()
        .set_index("station_id")
        .sort_index()
    )
    assert (
        result.readings.to_dict()
        == load_current_readings(sample_dir)
        .groupby("station_id")
        .size()[profiles.index]
        .to_dict()
    )
    assert list(result.cluster_no.unique()) == [1, 2, 3, 4]
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) + 1 == result.cluster_no).all()
    assert np.allclose(result.distance, distances.min(axis=1))
    assert (result.distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    station_counts = {5: range(24), 3: [1] * 24, 8: [4] * 24, 9: [0] * 24, 10: [1] * 23}
    messages = [
        row
        for station, counts in station_counts.items()
        for row in make_hourly_messages(counts, MONDAY + HOUR, station_id=station)
    ]
    result = rhythms.cluster_stations(make_dataframe(spark, "ride_readings", messages))
    assert_has_rows(result, [(3, 24, 1, 0.0), (5, 24, 2, 0.0), (8, 24, 1, 0.0)])
