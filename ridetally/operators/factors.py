"""Multiplicative model: a count is its station's factor times one factor per dimension.

This is a Poisson regression with a fixed effect per station, and there are far too many stations
to encode as features. Given the other factors, however, a station's factor is its total divided by
its exposure, so it can be profiled out locally within a partition. Only a few dozen parameters
remain: each pass aggregates their gradient and curvature (negative Hessian) across the cluster,
and Newton's method converges in a few passes.

The NumPy code concatenates the levels of all dimensions into a single vector.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.sources.workspace import materialize

_MAX_PASSES = 200
_MAX_LOG_STEP = 3.0
_STATIONS_PER_CHUNK = 256


class Dimension(NamedTuple):
    """A categorical feature whose non-null `level` ranges from 0 to `size - 1`."""

    level: Column
    size: int


class Margins(NamedTuple):
    """Row count, observed total and fitted total for each level of one dimension."""

    rows: np.ndarray
    counted: np.ndarray
    fitted: np.ndarray


@dataclass(frozen=True)
class FactorFit:
    """A fitted model. Each dimension's `factors` have a row-weighted mean of 1; station factors absorb the scale."""

    factors: dict[str, list[float]]
    margins: dict[str, Margins]
    station_cells: DataFrame

    def stations(self) -> DataFrame:
        """Return `row_count`, `total_count`, `factor` and `fitted_total` for each station."""
        exposure = F.sum(F.col("rows") * factor_product(self.factors))
        factor = F.zeroifnull(F.try_divide(F.sum("total"), exposure))
        return (
            self.station_cells.select("station_id", F.inline("cells"))
            .groupBy("station_id")
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum("total").alias("total_count"),
                factor.alias("factor"),
                (factor * exposure).alias("fitted_total"),
            )
        )


class _PassStats(NamedTuple):
    """Statistics aggregated in one pass: the log-likelihood, three per-level vectors and the curvature matrix."""

    likelihood: float
    rows: np.ndarray
    counted: np.ndarray
    fitted: np.ndarray
    curvature: np.ndarray


def factor_product(
    factors: Mapping[str, list[float]], get_level: Callable[[str], Column] = F.col
) -> Column:
    """Return the product of a row's factors. By default, levels are read from columns named after the dimensions."""
    return prod(
        F.lit(level_factors)[get_level(name)] for name, level_factors in factors.items()
    )


def fit_factors(
    df: DataFrame,
    dimensions: Mapping[str, Dimension],
    penalty: float = 0.0,
    tolerance: float = 1e-4,
) -> FactorFit:
    """Fit the non-negative `cnt` until each level's fitted total is within a relative `tolerance` of its target.

    Without `penalty` the target is the observed total. With it, L2 regularization shrinks factors
    toward 1 with roughly the weight of that many rides, which stabilizes predictions for rare levels.
    """
    end_offsets = list(accumulate(dimension.size for dimension in dimensions.values()))
    spans = {
        name: slice(end - dimensions[name].size, end)
        for name, end in zip(dimensions, end_offsets)
    }
    station_cells = materialize(
        _aggregate_station_cells(df, dimensions), "station_cells"
    )
    logs, stats = _maximize(
        partial(_run_pass, station_cells, spans), end_offsets[-1], penalty, tolerance
    )
    return FactorFit(
        {
            name: _normalize_factors(np.exp(logs[span]), stats.rows[span])
            for name, span in spans.items()
        },
        {
            name: Margins(stats.rows[span], stats.counted[span], stats.fitted[span])
            for name, span in spans.items()
        },
        station_cells,
    )


def _aggregate_station_cells(
    df: DataFrame, dimensions: Mapping[str, Dimension]
) -> DataFrame:
    """Aggregate to one row per station, with one cell per combination of levels regardless of the input row count."""
    levels = (
        dimension.level.cast("smallint").alias(name)
        for name, dimension in dimensions.items()
    )
    return (
        df.groupBy("station_id", *levels)
        .agg(F.count("*").alias("rows"), F.sum("cnt").alias("total"))
        .groupBy("station_id")
        .agg(F.collect_list(F.struct(*dimensions, "rows", "total")).alias("cells"))
    )


def _normalize_factors(factors: np.ndarray, row_counts: np.ndarray) -> list[float]:
    exposure = factors @ row_counts
    return (
        factors * row_counts.sum() / exposure if exposure else np.ones_like(factors)
    ).tolist()


def _maximize(
    run_pass: Callable[[np.ndarray], _PassStats],
    num_levels: int,
    penalty: float,
    tolerance: float,
) -> tuple[np.ndarray, _PassStats]:
    """Run Newton's method on the log factors, halving any step that decreases the objective."""
    initial_stats = run_pass(np.zeros(num_levels))
    # Without regularization, a level with no rides gets factor 0 and is excluded from the optimization.
    is_free = initial_stats.counted + penalty > 0
    logs = np.full(num_levels, -np.inf)
    logs[is_free] = np.log(
        (initial_stats.counted[is_free] + penalty)
        / (initial_stats.fitted[is_free] + penalty)
    )
    best_objective = -np.inf
    step = np.zeros(is_free.sum())
    for _ in range(_MAX_PASSES):
        stats = run_pass(logs)
        gradient = (stats.counted - stats.fitted)[is_free] - penalty * logs[is_free]
        if np.all(np.abs(gradient) <= tolerance * (stats.counted[is_free] + penalty)):
            return logs, stats
        objective = stats.likelihood - penalty / 2 * logs[is_free] @ logs[is_free]
        if objective < best_objective - 1e-12 * abs(best_objective):
            step /= 2
            logs[is_free] -= step
        else:
            curvature = stats.curvature[np.ix_(is_free, is_free)] + penalty * np.eye(
                len(step)
            )
            best_objective = objective
            step = _newton_step(
                gradient, curvature, np.sqrt(stats.fitted[is_free] + penalty)
            )
            logs[is_free] += step
    raise RuntimeError(f"the factors did not settle in {_MAX_PASSES} passes")


def _newton_step(
    gradient: np.ndarray, curvature: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Compute a Newton step, capped at `_MAX_LOG_STEP`.

    A small ridge term keeps the system non-singular, since station factors can absorb any rescaling of a dimension.
    """
    scaled = curvature / np.outer(scale, scale) + 1e-9 * np.eye(len(scale))
    step = np.linalg.solve(scaled, gradient / scale) / scale
    return step / max(1.0, np.abs(step).max() / _MAX_LOG_STEP)


def _run_pass(
    station_cells: DataFrame, spans: dict[str, slice], logs: np.ndarray
) -> _PassStats:
    """Compute `_PassStats` per partition, flattened to (index, value) rows, and sum them across partitions."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size)
        for batch in batches:
            for offset in range(0, batch.num_rows, _STATIONS_PER_CHUNK):
                stats = _compute_pass_stats(
                    batch["cells"].slice(offset, _STATIONS_PER_CHUNK), spans, logs
                )
                totals += np.concatenate(stats, axis=None)
        yield pa.record_batch({"entry": np.arange(size), "value": totals})

    num_levels = len(logs)
    size = 1 + (3 + num_levels) * num_levels
    flat_stats = np.zeros(size)
    partials = station_cells.select("cells").mapInArrow(
        aggregate_partition, "entry bigint, value double"
    )
    for index, value in partials.groupBy("entry").sum("value").collect():
        flat_stats[index] = value
    row_counts, observed, fitted, *curvature = flat_stats[1:].reshape(-1, num_levels)
    return _PassStats(flat_stats[0], row_counts, observed, fitted, np.array(curvature))


def _compute_pass_stats(
    stations: pa.ListArray, spans: dict[str, slice], logs: np.ndarray
) -> _PassStats:
    """Compute statistics for a chunk of stations, with each station's factor set to match its observed total."""
    num_levels, cells = len(logs), stations.flatten()
    station_index = np.repeat(np.arange(len(stations)), stations.value_lengths())
    row_counts, observed = (
        cells.field(name).to_numpy().astype(float) for name in ("rows", "total")
    )
    levels = [
        cells.field(name).to_numpy().astype(int) + span.start
        for name, span in spans.items()
    ]

    def sum_by_level(values: np.ndarray) -> np.ndarray:
        return sum(np.bincount(level, values, num_levels) for level in levels)

    def sum_fitted_by(group: np.ndarray, num_groups: int) -> np.ndarray:
        """Sum the fitted values into a matrix with one row per group and one column per level."""
        return sum(
            np.bincount(group * num_levels + level, fitted, num_groups * num_levels)
            for level in levels
        ).reshape(num_groups, -1)

    exposure = row_counts * prod(np.exp(logs)[level] for level in levels)
    station_totals = np.bincount(station_index, observed)
    fitted = (
        exposure
        * _safe_divide(station_totals, np.bincount(station_index, exposure))[
            station_index
        ]
    )
    fitted_by_station = sum_fitted_by(station_index, len(stations))
    fixed_effect_correction = (
        _safe_divide(fitted_by_station.T, station_totals) @ fitted_by_station
    )
    return _PassStats(
        likelihood=observed[observed > 0] @ np.log(fitted[observed > 0]),
        rows=sum_by_level(row_counts),
        counted=sum_by_level(observed),
        fitted=sum_by_level(fitted),
        curvature=sum(sum_fitted_by(level, num_levels) for level in levels)
        - fixed_effect_correction,
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, treating 0 / 0 as 0."""
    return numerator / np.where(denominator > 0, denominator, 1)
