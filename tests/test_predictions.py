"""Test prediction accuracy on held-out counts and check for target leakage."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridetally.operators.messages import load_readings
from ridetally.plans.models import forecast, outages, prediction
from ridetally.plans.models.demand import DemandModel, with_features
from tests.builders import (
    DAY,
    HOUR,
    MONDAY,
    make_dataframe,
    make_hourly_messages,
    make_message,
    collect_sorted,
)
from tests.comparison import load_current_readings

KEY_COLUMNS = ["station_id", "ts"]


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values(KEY_COLUMNS, ignore_index=True)


def split_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    readings = (
        load_current_readings(data_dir)
        .astype({"cnt": "int64"})
        .assign(hour=lambda df: df.ts.dt.hour)
    )
    is_held_out = readings.ts.dt.day % 5 == 0
    return readings[~is_held_out], readings[is_held_out].reset_index()


def overwrite_counts(readings, condition):
    return readings.withColumn(
        "cnt", F.when(condition, F.lit(5000)).otherwise(F.col("cnt"))
    )


def test_every_held_out_reading_is_predicted(spark, awkward_dir):
    training, held_out = split_train_test(awkward_dir)
    result = to_sorted_pandas(prediction.demand_model(spark, awkward_dir))
    hourly_means = training.groupby(["station_id", "hour"]).cnt.mean().rename("usual")
    baseline = held_out.join(hourly_means, ["station_id", "hour"])
    assert (
        result[[*KEY_COLUMNS, "cnt"]].values.tolist()
        == held_out[[*KEY_COLUMNS, "cnt"]].values.tolist()
    )
    assert np.allclose(result.baseline, baseline.usual.fillna(training.cnt.mean()))
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()


def test_predictions_beat_baseline_without_target_leakage(spark, sample_dir, tmp_path):
    result = to_sorted_pandas(prediction.demand_model(spark, sample_dir))
    assert (result.predicted - result.cnt).abs().mean() <= 0.85 * (
        result.baseline - result.cnt
    ).abs().mean()

    perturbed = overwrite_counts(
        load_readings(spark, sample_dir), F.dayofmonth("ts") % 5 == 0
    )
    perturbed_result = to_sorted_pandas(
        prediction.predict_held_out(perturbed, str(tmp_path / "model"))
    )
    assert np.allclose(perturbed_result.predicted, result.predicted)

    unseen_station_row = make_message(
        MONDAY + 8 * HOUR, 0, station_id=-1, t1=float("nan"), wind_speed=None
    )
    unseen_df = make_dataframe(spark, "ride_readings", [unseen_station_row])
    assert (
        5
        < DemandModel(spark, str(tmp_path / "model"))
        .predict(with_features(unseen_df))
        .first()
        .predicted
        < 200
    )


def test_predicts_zero_without_training_data(spark, tmp_path):
    readings = make_dataframe(
        spark, "ride_readings", [make_message(datetime(2024, 1, 5), 7)]
    )
    assert prediction.predict_held_out(readings, str(tmp_path / "model")).first()[
        2:
    ] == (7, 0.0, 0.0)


def test_every_held_out_reading_gets_a_probability(spark, awkward_dir):
    training, held_out = split_train_test(awkward_dir)
    result = to_sorted_pandas(prediction.busy_hour_classifier(spark, awkward_dir))
    expected = held_out.join(
        training.groupby("station_id").cnt.mean().rename("usual"), "station_id", "inner"
    )
    assert result[KEY_COLUMNS].values.tolist() == expected[KEY_COLUMNS].values.tolist()
    assert list(result.is_busy) == list(expected.cnt > 2 * expected.usual)
    assert result.probability.between(0, 1).all()


def test_busy_hour_classifier_has_high_auc_without_target_leakage(
    spark, sample_dir, tmp_path
):
    result = to_sorted_pandas(prediction.busy_hour_classifier(spark, sample_dir))
    n_pos = result.is_busy.sum()
    n_neg = (~result.is_busy).sum()
    roc_auc = (
        result.probability.rank()[result.is_busy].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.9
    assert result.probability.mean() == pytest.approx(result.is_busy.mean(), abs=0.02)

    perturbed = overwrite_counts(
        load_readings(spark, sample_dir), F.dayofmonth("ts") % 5 == 0
    )
    perturbed_result = to_sorted_pandas(
        prediction.classify_held_out(perturbed, str(tmp_path / "model"))
    )
    assert np.allclose(perturbed_result.probability, result.probability)


def test_forecast_covers_full_week_for_stations_with_enough_history(spark, awkward_dir):
    expected = []
    for station_id, rows in load_current_readings(awkward_dir).groupby("station_id"):
        cutoff = rows.ts.max() - 168 * HOUR
        counts = dict(zip(rows.ts, rows.cnt))
        history = rows[rows.ts <= cutoff]
        hourly_means = history.groupby(history.ts.dt.hour).cnt.mean()
        for ts in pd.date_range(
            cutoff + HOUR, periods=168 if len(history) >= 336 else 0, freq="h"
        ):
            expected.append(
                [
                    station_id,
                    ts,
                    counts.get(ts, -1),
                    pytest.approx(hourly_means.get(ts.hour, history.cnt.mean())),
                ]
            )
    result = to_sorted_pandas(forecast.week_ahead_forecast(spark, awkward_dir))
    assert (
        result[[*KEY_COLUMNS, "actual", "baseline"]].fillna(-1).values.tolist()
        == expected
    )
    assert (
        (result.low >= 0)
        & result.forecast.between(result.low, result.high)
        & np.isfinite(result.high)
    ).all()


def test_forecasts_beat_baseline_without_leakage_from_last_week(spark, sample_dir):
    result = to_sorted_pandas(forecast.week_ahead_forecast(spark, sample_dir))
    scored = result.dropna()
    assert (scored.forecast - scored.actual).abs().mean() <= 0.95 * (
        scored.baseline - scored.actual
    ).abs().mean()
    assert 0.72 <= scored.actual.between(scored.low, scored.high).mean() <= 0.88

    is_last_week = F.col("ts") > F.max("ts").over(
        Window.partitionBy("station_id")
    ) - F.lit(168 * HOUR)
    perturbed = overwrite_counts(load_readings(spark, sample_dir), is_last_week)
    perturbed_result = to_sorted_pandas(
        forecast.forecast_last_week(
            perturbed.withColumn("t1", F.when(~is_last_week, F.col("t1")))
        )
    )
    assert np.allclose(
        perturbed_result[["low", "forecast", "high"]],
        result[["low", "forecast", "high"]],
    )


def test_next_week_forecast_follows_known_seasonality(spark):
    hours = np.arange(5 * 168)
    true_rates = (5 + hours % 24 * 4) * np.where(hours % 168 < 120, 1.0, 0.4)
    counts = np.random.default_rng(8).poisson(true_rates)
    result = to_sorted_pandas(
        forecast.forecast_next_week(
            make_dataframe(spark, "ride_readings", make_hourly_messages(counts[:-168]))
        )
    )
    assert result[KEY_COLUMNS].values.tolist() == [
        [1, MONDAY + hour * HOUR] for hour in hours[-168:].tolist()
    ]
    assert (result.forecast - true_rates[-168:]).abs().mean() < 0.25 * (
        result.baseline - true_rates[-168:]
    ).abs().mean()
    assert (
        0.7 <= pd.Series(counts[-168:]).between(result.low, result.high).mean() <= 0.9
    )


def test_next_week_forecast_covers_every_station(spark, larger_dir):
    latest_ts = load_current_readings(larger_dir).groupby("station_id").ts.max()
    result = forecast.next_week_forecast(spark, larger_dir).toPandas()
    horizons = result.groupby("station_id").ts.agg(["size", "min", "max"])
    assert horizons.reset_index().values.tolist() == [
        [station_id, 168, ts + HOUR, ts + 7 * DAY]
        for station_id, ts in latest_ts.items()
    ]
    assert (
        (result.low >= 0)
        & result.forecast.between(result.low, result.high)
        & np.isfinite(result.high)
    ).all()


def test_forecast_treats_holidays_as_weekends_and_widens_interval_for_short_history(
    spark,
):
    counts = ([50] * 120 + [10] * 48) * 3
    messages = [
        *make_hourly_messages(counts),
        *make_hourly_messages(counts, station_id=2, network_id=101),
        make_message(MONDAY, 50, station_id=3),
    ]
    holidays = make_dataframe(
        spark,
        "holidays",
        [dict(network_id=100, holiday_on=(MONDAY + 22 * DAY).date())] * 2,
    )
    result = to_sorted_pandas(
        forecast.forecast_next_week(
            make_dataframe(spark, "ride_readings", messages), holidays
        )
    )
    assert len(result) == 3 * 168
    assert list(result.forecast[result.ts == MONDAY + 22 * DAY]) == pytest.approx(
        [10, 50], rel=0.15
    )
    relative_widths = (
        ((result.high - result.low) / result.forecast)
        .groupby(result.station_id)
        .first()
    )
    assert relative_widths[3] > 3 * relative_widths[2]


def test_outage_estimates_beat_hourly_mean_baseline_on_held_out_days(spark, sample_dir):
    readings = load_current_readings(sample_dir).assign(hour=lambda df: df.ts.dt.hour)
    training = readings[(readings.ts.dt.day + readings.station_id) % 10 != 0]
    baseline = (
        training.groupby(["station_id", "hour"]).cnt.mean().groupby("station_id").sum()
    )
    days = readings.groupby(["station_id", readings.ts.dt.floor("D")]).cnt.agg(
        rides="sum", hours="size"
    )

    is_training = (F.dayofmonth("ts") + F.col("station_id")) % 10 != 0
    result = outages.estimate_outages(
        load_readings(spark, sample_dir).where(is_training)
    ).toPandas()
    result = result[result.outage_hours == 24].join(
        days[days.hours == 24], ["station_id", "outage_start"], "inner"
    )
    estimates = pd.DataFrame(
        dict(model=result.uncounted_rides, plain=result.station_id.map(baseline))
    )
    errors = estimates.sub(result.rides, axis=0).abs()
    assert len(result) > 40 and result.uncounted_rides.sum() == pytest.approx(
        result.rides.sum(), rel=0.1
    )
    assert errors.model.sum() < errors.plain.sum()
    assert (
        errors.model[result.peer_hours > 0].sum()
        < 0.7 * errors.plain[result.peer_hours > 0].sum()
    )


def test_outage_detection_excludes_short_gaps_quiet_nights_and_clock_resets(
    spark, tmp_path
):
    counts = [20, 22] * 12 * 21
    counts[30:36], counts[50:60], counts[100:110], counts[200:210] = (
        [None] * 6,
        [None] * 10,
        [3] * 10,
        [0] * 10,
    )
    quiet_nights = make_hourly_messages(
        ([0] * 9 + [1, 2, 3] * 5) * 21, station_id=2, network_id=101
    )
    clock_reset = make_message(datetime(2000, 1, 1), 5, received_at=MONDAY + DAY)
    readings = make_dataframe(
        spark,
        "ride_readings",
        [*make_hourly_messages(counts), *quiet_nights, clock_reset],
    )
    result = (
        outages.estimate_outages(readings, str(tmp_path / "aside"))
        .orderBy("outage_start")
        .collect()
    )
    assert [
        (row.outage_start, row.outage_hours, row.cause, row.counted_rides)
        for row in result
    ] == [
        (MONDAY + 50 * HOUR, 10, "gap", 0),
        (MONDAY + 100 * HOUR, 10, "stuck", 30),
        (MONDAY + 200 * HOUR, 10, "dead", 0),
    ]
    assert [row.uncounted_rides for row in result] == pytest.approx(
        [210, 180, 210], rel=0.02
    )
    excluded_counts = (
        spark.read.parquet(str(tmp_path / "aside"))
        .groupBy("station_id", "cause")
        .count()
    )
    assert collect_sorted(excluded_counts) == [(1, "clock_reset", 1), (2, "quiet", 21)]


@pytest.fixture(scope="module")
def outages_by_station(spark):
    healthy_counts = [20, 22] * 12 * 21
    backfilled_at = MONDAY + 400 * DAY
    counts_with_gap = [*healthy_counts[:50], *[None] * 10, *healthy_counts[60:]]
    partly_backfilled = make_hourly_messages(healthy_counts, station_id=1)
    partly_backfilled[100:148] = [
        row | {"received_at": backfilled_at} for row in partly_backfilled[100:148]
    ]
    messages = [
        *partly_backfilled,
        *make_hourly_messages(counts_with_gap, station_id=2, received_at=backfilled_at),
        *make_hourly_messages(counts_with_gap, station_id=3, network_id=103),
        *make_hourly_messages([0] * 504, station_id=4),
        *make_hourly_messages([0] * 504, station_id=5, network_id=105),
        *make_hourly_messages(
            [*healthy_counts, *[None] * 9000, 20], station_id=6, network_id=106
        ),
        *make_hourly_messages(
            [5, *[None] * 12, 5], datetime(2000, 1, 1), station_id=7, network_id=107
        ),
        *make_hourly_messages(counts_with_gap[:70], station_id=7, network_id=107),
    ]
    result = outages.estimate_outages(
        make_dataframe(spark, "ride_readings", messages)
    ).collect()
    return {
        station_id: [row for row in result if row.station_id == station_id]
        for station_id in range(1, 8)
    }


def test_late_backfill_is_not_reported_as_gap(outages_by_station):
    assert outages_by_station[1] == []


def test_real_gap_is_reported_for_backfilled_station(outages_by_station):
    (gap,) = outages_by_station[2]
    assert (gap.outage_start, gap.outage_hours, gap.peer_hours) == (
        MONDAY + 50 * HOUR,
        10,
        10,
    )
    assert gap.uncounted_rides == pytest.approx(210, rel=0.02)


def test_station_is_not_its_own_peer(outages_by_station):
    assert [(gap.outage_hours, gap.peer_hours) for gap in outages_by_station[3]] == [
        (10, 0)
    ]


def test_all_zero_counter_is_reported_as_dead(outages_by_station):
    (with_peers,), (no_peers,) = outages_by_station[4], outages_by_station[5]
    assert (
        (with_peers.cause, with_peers.outage_hours)
        == (no_peers.cause, no_peers.outage_hours)
        == ("dead", 504)
    )
    assert with_peers.uncounted_rides == pytest.approx(504 * 21, rel=0.02)


def test_gap_is_ignored_between_clock_resets_but_reported_in_short_series(
    outages_by_station,
):
    assert [gap.outage_start for gap in outages_by_station[7]] == [MONDAY + 50 * HOUR]


def test_gap_of_over_a_year_between_valid_readings_is_an_outage(outages_by_station):
    assert [(gap.cause, gap.outage_hours) for gap in outages_by_station[6]] == [
        ("gap", 9000)
    ]
