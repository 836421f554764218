"""Principal component analysis (PCA) of daily demand profiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import HOURS_PER_DAY
from ridetally.operators.messages import load_readings, ride_date
from ridetally.sources.workspace import materialize


def score_daily_profiles(readings: DataFrame, num_components: int = 3) -> DataFrame:
    """Score each complete day with rides by its PCA projection (`explained`) and reconstruction error (`residual`).

    A profile is the day's 24 counts divided by their total, centred on the mean profile of all days.
    Both scores are Euclidean norms. Only the mean and a 24 x 24 scatter matrix are collected to the driver.
    """
    counts = F.array(
        *(
            F.max(F.when(F.col("hour") == hour, F.col("cnt")))
            for hour in range(HOURS_PER_DAY)
        )
    )
    # Repartition first: a day's readings are spread across tasks, so partial aggregation would widen each to 24 counts.
    complete_days = materialize(
        readings.select("station_id", ride_date(), F.hour("ts").alias("hour"), "cnt")
        .repartition("station_id", "ride_date")
        .groupBy("station_id", "ride_date")
        .agg(
            F.count("*").alias("readings"),
            F.sum("cnt").alias("total_count"),
            counts.alias("counts"),
        )
        .filter((F.col("readings") == HOURS_PER_DAY) & (F.col("total_count") > 0)),
        "whole_days",
    )
    shares = (
        F.col("counts")[hour] / F.col("total_count") for hour in range(HOURS_PER_DAY)
    )
    mean = np.array(
        complete_days.agg(*(F.zeroifnull(F.avg(share)) for share in shares)).first()
    )
    eigenvectors = np.linalg.eigh(_scatter_matrix(complete_days, mean))[1][:, ::-1]

    @F.arrow_udf("explained double, residual double")
    def compute_norms(batch: pa.Array) -> pa.Array:
        projections = np.hsplit(
            (_normalize_daily_counts(batch) - mean) @ eigenvectors, [num_components]
        )
        return pa.StructArray.from_arrays(
            [np.linalg.norm(proj, axis=1) for proj in projections],
            ["explained", "residual"],
        )

    return complete_days.withColumn("lengths", compute_norms("counts")).select(
        "station_id", "ride_date", "total_count", "lengths.*"
    )


def _normalize_daily_counts(counts: pa.ListArray) -> np.ndarray:
    rows = counts.flatten().to_numpy().reshape(-1, HOURS_PER_DAY).astype(float)
    return rows / rows.sum(axis=1, keepdims=True)


def _scatter_matrix(days: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Return the sum of the outer products of the mean-centred daily profiles."""

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((HOURS_PER_DAY, HOURS_PER_DAY))
        for batch in batches:
            deviations = _normalize_daily_counts(batch["counts"]) - mean
            sums += deviations.T @ deviations
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    cells = (
        days.select("counts")
        .mapInArrow(compute_partial_scatter, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    scatter = np.zeros((HOURS_PER_DAY, HOURS_PER_DAY))
    for cell, total in cells.collect():
        scatter.flat[cell] = total
    return scatter


def day_shape_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's complete days by reconstruction error using the top three principal components."""
    return score_daily_profiles(load_readings(spark, data_dir))
