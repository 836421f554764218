"""Estimate the rides missed while a station was not reporting or its counter was stuck."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.functions.calendar import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    hour_at,
    hour_number,
)
from ridetally.functions.numbers import array_sum
from ridetally.operators.messages import load_readings
from ridetally.operators.series import (
    block_index,
    find_constant_runs,
    gaps,
    to_hourly_series,
    span_hours,
)
from ridetally.plans.models.demand import (
    DemandModel,
    calendar_features,
    explode_hours,
    filter_hours,
    pack_station_days,
    weather_factor,
)
from ridetally.plans.quality.counters import (
    SHORT_GAP_HOURS,
    STUCK_HOURS,
    classify_counter_fault,
)
from ridetally.sources.workspace import materialize, new_folder

# Up to a week of readings followed by a gap of over a year is attributed to a clock reset.
MAX_RESET_HOURS = HOURS_PER_WEEK
ISOLATION_HOURS = 366 * HOURS_PER_DAY
# A run of zeros with fewer baseline rides than this is treated as low demand, not a fault.
MIN_DEAD_COUNTER_BASELINE = 8
# Peer stations only partly explain a station's daily demand, so their factor is shrunk toward 1.
# It gets 50% weight when the peers have this many readings on that day.
_PEER_PRIOR_READINGS = 72

_EXCLUDED_CAUSES = ("clock_reset", "quiet")
_OUTAGE_COLUMNS = ("station_id", "network_id", "first_hour", "last_hour", "cause")


def estimate_outages(readings: DataFrame, excluded_dir: str | None = None) -> DataFrame:
    """Return each outage with its `cause`, counted rides and estimated rides.

    An outage is a `gap` too long to interpolate, or a `stuck` or `dead` counter; arrival time is
    ignored. Each outage hour is predicted by a demand model trained on valid readings, using the
    weather that the network reported for that hour, and scaled by that day's demand at the network's
    other stations. `peer_hours` counts the outage hours on days when those peers had readings. A
    station with no valid readings falls back to its network's average.

    False-positive spans are written to the new directory `excluded_dir`, with the cause
    `clock_reset` or `quiet`.
    """
    days = materialize(pack_station_days(readings), "days")
    spans = materialize(_find_candidate_outages(days), "spans")
    if excluded_dir:
        spans.filter(F.col("cause").isin(*_EXCLUDED_CAUSES)).select(
            *_outage_output_columns()
        ).write.parquet(excluded_dir)
    outage_days = _explode_span_days(
        spans.filter(~F.col("cause").isin(*_EXCLUDED_CAUSES))
    )
    model = DemandModel.train(
        _exclude_span_hours(days, outage_days),
        new_folder(readings.sparkSession, "demand_model"),
    )

    conditions = (
        explode_hours(days.join(outage_days, ["network_id", "day"], "left_semi"))
        .groupBy("network_id", "ts")
        .agg(
            F.avg(weather_factor(model.factors)).alias("weather"),
            (F.avg((F.col("slot") >= HOURS_PER_DAY).cast("int")) > 0.5).alias(
                "day_off"
            ),
        )
    )
    hours = _explode_span_hours(_with_peer_factor(outage_days, model)).join(
        conditions, ["network_id", "ts"], "left"
    )
    base_estimate = F.when(F.col("has_sound"), F.col("predicted")).otherwise(
        F.coalesce("usual", "predicted")
    )
    return (
        model.predict(
            hours.withColumns(calendar_features(F.col("day_off").eqNullSafe(True))),
            F.col("weather"),
        )
        .groupBy(*_OUTAGE_COLUMNS)
        .agg(
            F.count("peer_factor").alias("peer_hours"),
            F.sum("cnt").alias("counted_rides"),
            F.sum(base_estimate * F.coalesce("peer_factor", F.lit(1.0))).alias(
                "estimated_rides"
            ),
        )
        .select(
            *_outage_output_columns(),
            "peer_hours",
            "counted_rides",
            "estimated_rides",
            F.greatest(
                F.col("estimated_rides") - F.col("counted_rides"), F.lit(0.0)
            ).alias("uncounted_rides"),
        )
    )


def _outage_output_columns() -> list[Column | str]:
    start = hour_at(F.col("first_hour")).alias("outage_start")
    end = hour_at(F.col("last_hour")).alias("outage_end")
    return [
        "station_id",
        "network_id",
        start,
        end,
        span_hours().alias("outage_hours"),
        "cause",
    ]


def _find_candidate_outages(days: DataFrame) -> DataFrame:
    """Return long gaps and constant runs with their `cause` and hourly `cnt`, joined to `_compute_hourly_baselines`."""
    series = to_hourly_series(explode_hours(days))
    cause = F.col("cause")
    long_gaps = (
        gaps(series)
        .filter(span_hours() > SHORT_GAP_HOURS)
        .withColumns({"cnt": F.lit(0), "cause": F.lit("gap")})
    )
    constant_runs = find_constant_runs(series, STUCK_HOURS).withColumn(
        "cause", classify_counter_fault()
    )
    spans = materialize(
        constant_runs.union(long_gaps.select(*constant_runs.columns)), "suspects"
    )
    is_low_demand = (
        (cause == "dead")
        & F.col("has_sound")
        & (_baseline_rides() < MIN_DEAD_COUNTER_BASELINE)
    )
    final_cause = (
        F.when(_is_clock_reset(), "clock_reset")
        .when(is_low_demand, "quiet")
        .otherwise(cause)
    )
    return spans.join(
        _compute_hourly_baselines(_with_spans(days, _explode_span_days(spans))),
        "station_id",
    ).withColumn("cause", final_cause)


def _is_clock_reset() -> Column:
    """Split a series into segments at very long gaps, and flag spans within a short segment and the gap after it.

    Clocks reset to the past, so a station's last segment is never flagged, however short it is.
    """
    is_boundary = (F.col("cause") == "gap") & (span_hours() > ISOLATION_HOURS)
    station_window = Window.partitionBy("station_id")
    preceding_window = station_window.orderBy("first_hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.coalesce(
        F.max(F.when(is_boundary, F.col("last_hour") + 1)).over(preceding_window),
        "series_start",
    )
    end = F.min(F.when(is_boundary, F.col("first_hour"))).over(
        station_window.orderBy(F.desc("first_hour"))
    )
    return end - start <= MAX_RESET_HOURS


def _compute_hourly_baselines(days: DataFrame) -> DataFrame:
    """Return each station's latest network, series bounds and baseline count by hour of day (`usual`).

    The baseline is the mean of the readings outside `spans`. An hour of day with no such readings is
    imputed from the network mean, scaled by the station-to-network ratio over the other hours.
    """
    hour_no = hour_number(F.col("ts"))
    station_means = materialize(
        explode_hours(days)
        .groupBy("station_id", F.hour("ts").alias("hour"))
        .agg(
            F.max_by("network_id", hour_no).alias("network_id"),
            F.min(hour_no).alias("series_start"),
            F.max(hour_no).alias("series_end"),
            F.avg(F.when(_is_outside_spans(hour_no), F.col("cnt"))).alias("own"),
        ),
        "hourly_means",
    )
    network_means = station_means.groupBy("network_id", "hour").agg(
        F.avg("own").alias("typical")
    )
    scale_factor = F.try_divide(
        F.sum("own"), F.sum(F.when(F.col("own").isNotNull(), F.col("typical")))
    )

    def impute_baseline(means: Column) -> Column:
        return F.struct(
            means["hour"],
            F.coalesce(means["own"], means["typical"] * F.coalesce("size", F.lit(1.0))),
        )

    return (
        station_means.join(network_means, ["network_id", "hour"])
        .groupBy("station_id")
        .agg(
            F.max_by("network_id", "series_end").alias("network_id"),
            F.min("series_start").alias("series_start"),
            F.max("series_end").alias("series_end"),
            (F.count("own") > 0).alias("has_sound"),
            scale_factor.alias("size"),
            F.collect_list(F.struct("hour", "own", "typical")).alias("usual"),
        )
        .withColumn("usual", F.map_from_entries(F.transform("usual", impute_baseline)))
    )


def _baseline_rides() -> Column:
    """Sum the hour-of-day baselines, weighted by how often each hour occurs in the span."""

    def compute_hour_total(hour: Column, baseline: Column) -> Column:
        previous_block = block_index(F.col("first_hour") - 1 - hour, HOURS_PER_DAY)
        return F.zeroifnull(baseline) * (
            block_index(F.col("last_hour") - hour, HOURS_PER_DAY) - previous_block
        )

    return array_sum(F.map_values(F.transform_values("usual", compute_hour_total)))


def _explode_span_days(spans: DataFrame) -> DataFrame:
    first, last = (
        block_index(F.col(name), HOURS_PER_DAY).cast("int")
        for name in ("first_hour", "last_hour")
    )
    return spans.withColumn("day", F.explode(F.sequence(first, last)))


def _explode_span_hours(span_days: DataFrame) -> DataFrame:
    midnight = F.col("day").cast("bigint") * HOURS_PER_DAY
    hours = F.sequence(
        F.greatest("first_hour", midnight),
        F.least("last_hour", midnight + HOURS_PER_DAY - 1),
    )
    hourly_rows = span_days.withColumn("hour_no", F.explode(hours)).withColumn(
        "ts", hour_at(F.col("hour_no"))
    )
    return hourly_rows.withColumn("usual", F.try_element_at("usual", F.hour("ts")))


def _with_spans(days: DataFrame, span_days: DataFrame) -> DataFrame:
    """Add a `spans` array of the spans that overlap each station-day's readings."""
    grouped_spans = span_days.filter(F.col("cause") != "gap").groupBy(
        "station_id", "day"
    )
    spans = grouped_spans.agg(
        F.collect_list(F.struct("first_hour", "last_hour")).alias("spans")
    )
    return days.join(spans, ["station_id", "day"], "left")


def _is_outside_spans(hour_no: Column) -> Column:
    return ~F.exists(
        "spans", lambda span: hour_no.between(span["first_hour"], span["last_hour"])
    ).eqNullSafe(True)


def _exclude_span_hours(days: DataFrame, span_days: DataFrame) -> DataFrame:
    return filter_hours(_with_spans(days, span_days), _is_outside_spans)


def _with_peer_factor(outage_days: DataFrame, model: DemandModel) -> DataFrame:
    """Add the network peers' daily actual-to-predicted ratio, shrunk toward 1; null if they have no readings."""
    metrics = ("readings", "counted", "predicted")
    join_keys = ["network_id", "day"]
    station_totals = model.days.join(model.levels, ["station_id", "day"]).withColumn(
        "predicted", F.expr("expected * level")
    )
    network_totals = station_totals.groupBy(join_keys).agg(
        *(F.sum(name).alias(f"all_{name}") for name in metrics)
    )
    readings, counted, predicted = (
        F.col(f"all_{name}") - F.zeroifnull(name) for name in metrics
    )
    factor = 1 + readings / (readings + _PEER_PRIOR_READINGS) * (
        (counted + 1) / (predicted + 1) - 1
    )
    return (
        outage_days.join(network_totals, join_keys, "left")
        .join(
            station_totals.select("station_id", *join_keys, *metrics),
            ["station_id", *join_keys],
            "left",
        )
        .select(*outage_days.columns, F.when(readings > 0, factor).alias("peer_factor"))
    )


def estimate_outage_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncounted rides for each long outage and stuck counter."""
    return estimate_outages(
        load_readings(spark, data_dir), new_folder(spark, "outages_set_aside")
    )
