"""Learn the temperature thresholds that best separate each network's demand.

Only a temperature's position relative to the candidate thresholds matters: equal to one, or between two.
Each network's rows are therefore pre-aggregated into at most 163 *bins*, where integer degree `d` is bin `2d`.
A grid search then scores all 3,240 threshold pairs from those bins alone.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.functions.classes import NORMAL_FROM, NORMAL_THROUGH
from ridetally.functions.numbers import array_sum, clamp, finite_or_null
from ridetally.operators.messages import load_messages

LOWEST_LIMIT, HIGHEST_LIMIT = -30, 50


def learn_temperature_bands(messages: DataFrame) -> DataFrame:
    """Find the two integer thresholds per network whose three band means minimize the MSE of the counts.

    Every band must be non-empty. Ties are broken by taking the lowest thresholds.
    """
    network_window = Window.partitionBy("network_id")
    is_standard = (F.col("low_limit") == NORMAL_FROM) & (
        F.col("high_limit") == NORMAL_THROUGH
    )
    eligible_mse = F.when(F.col("smallest_band") > 0, F.col("mse"))
    # Treat errors within floating-point tolerance as ties.
    tolerance = 1e-13 * F.col("scatter") / F.col("row_count")
    return (
        _score_thresholds(_bin_temperatures(messages))
        .withColumns(
            {
                "standard_mse": F.max(F.when(is_standard, F.col("mse"))).over(
                    network_window
                ),
                "is_best": eligible_mse
                <= F.min(eligible_mse).over(network_window) + tolerance,
            }
        )
        .filter("is_best")
        .groupBy("network_id", "row_count", "standard_mse")
        .agg(
            F.min(
                F.struct("low_limit", "high_limit", F.col("mse").alias("learned_mse"))
            ).alias("best")
        )
        .select("network_id", "row_count", "best.*", "standard_mse")
    )


def _bin_temperatures(messages: DataFrame) -> DataFrame:
    """Aggregate each network's ride counts into temperature `bins`.

    `excess` is a bin's summed deviation from the network mean; `scatter` is the network's total sum of squares.
    """
    celsius = clamp(F.col("t1"), LOWEST_LIMIT - 0.5, HIGHEST_LIMIT + 0.5)
    network_window = Window.partitionBy("network_id")
    bin_size = F.col("rows")
    deviation_sum = F.col("excess")
    overall_mean = F.sum("total").over(network_window) / F.sum(bin_size).over(
        network_window
    )
    return (
        messages.filter(
            F.col("cnt").isNotNull() & finite_or_null(F.col("t1")).isNotNull()
        )
        .groupBy("network_id", (F.floor(celsius) + F.ceil(celsius)).alias("bin"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("cnt").alias("total"),
            F.var_pop("cnt").alias("variance"),
        )
        .withColumn("excess", F.col("total") - bin_size * overall_mean)
        .groupBy("network_id")
        .agg(
            F.sum(bin_size).alias("row_count"),
            F.sum(
                bin_size * F.col("variance") + deviation_sum * deviation_sum / bin_size
            ).alias("scatter"),
            F.sort_array(F.collect_list(F.struct("bin", "rows", "excess"))).alias(
                "bins"
            ),
        )
    )


def _score_thresholds(network_bins: DataFrame) -> DataFrame:
    """Compute the mean squared error and `smallest_band` row count for each network and threshold pair."""
    thresholds = F.sequence(F.lit(LOWEST_LIMIT), F.lit(HIGHEST_LIMIT))
    low, high = F.col("low"), F.col("high")
    band_sizes = (
        low["rows"],
        high["rows"] - low["rows"],
        F.col("row_count") - high["rows"],
    )
    deviation_sums = (low["excess"], high["excess"] - low["excess"], -high["excess"])
    explained_ss = sum(
        F.zeroifnull(F.try_divide(total * total, size))
        for size, total in zip(band_sizes, deviation_sums)
    )
    return (
        network_bins.withColumn(
            "highs", F.transform(thresholds, lambda t: _cumulative_bin_sums(t, 2 * t))
        )
        .withColumn(
            "low",
            F.explode(
                F.transform(thresholds, lambda t: _cumulative_bin_sums(t, 2 * t - 1))
            ),
        )
        .withColumn("high", F.explode("highs"))
        .filter(low["limit"] < high["limit"])
        .select(
            "network_id",
            "row_count",
            "scatter",
            low["limit"].alias("low_limit"),
            high["limit"].alias("high_limit"),
            F.least(*band_sizes).alias("smallest_band"),
            (
                F.greatest(F.col("scatter") - explained_ss, F.lit(0.0))
                / F.col("row_count")
            ).alias("mse"),
        )
    )


def _cumulative_bin_sums(threshold: Column, last_bin: Column) -> Column:
    """Return a struct of the threshold (`limit`) and the cumulative `rows` and `excess` through `last_bin`."""
    included = F.filter("bins", lambda entry: entry["bin"] <= last_bin)
    return F.struct(
        threshold.alias("limit"),
        *(array_sum(included[name]).alias(name) for name in ("rows", "excess"))
    )


def learned_temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the two temperature thresholds that best separate each network's demand and compare with the fixed ones."""
    return learn_temperature_bands(load_messages(spark, data_dir))
