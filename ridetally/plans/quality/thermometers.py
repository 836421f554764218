"""Compare station and network temperatures to detect sensor bias, which puts rides in the wrong temperature class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.classes import temp_class
from ridetally.operators.messages import load_readings
from ridetally.sources.workspace import materialize

# Sum temperatures as integer millidegrees. Integer sums are exact, so a mean on a class
# boundary is classified consistently regardless of aggregation order.
_STEPS_PER_DEGREE = 1000
# Exclusive bound on the absolute value of a plausible air temperature.
_TEMPERATURE_LIMIT = 100


def compare_thermometers(readings: DataFrame, min_peers: int = 2) -> DataFrame:
    """Compare each station's temperatures with the mean of the other stations in its network.

    An hour counts as measured if its temperature is plausible, and as compared if at least `min_peers`
    other stations also measured it. `bias` is the mean difference and `mean_gap` the mean absolute
    difference; both are null if no hours were compared. `other_class_hours` counts the hours where
    the peer mean falls in a different temperature class.
    """
    measured = readings.filter(F.abs("t1") < _TEMPERATURE_LIMIT).select(
        "network_id",
        "ts",
        "station_id",
        F.floor(F.col("t1") * _STEPS_PER_DEGREE + 0.5).alias("steps"),
    )
    measured = materialize(measured, "temperatures")
    network_aggs = F.sum("steps").alias("network_steps"), F.count("*").alias("stations")
    with_network = measured.join(
        measured.groupBy("network_id", "ts").agg(*network_aggs), ["network_id", "ts"]
    )
    peer_count = F.col("stations") - 1
    station_temp = F.col("steps") / _STEPS_PER_DEGREE
    peer_mean = F.when(
        peer_count >= min_peers,
        (F.col("network_steps") - F.col("steps")) / (peer_count * _STEPS_PER_DEGREE),
    )
    return with_network.groupBy("station_id").agg(
        F.count("*").alias("measured_hours"),
        F.count(peer_mean).alias("compared_hours"),
        F.avg(station_temp - peer_mean).alias("bias"),
        F.avg(F.abs(station_temp - peer_mean)).alias("mean_gap"),
        F.count_if(temp_class(station_temp) != temp_class(peer_mean)).alias(
            "other_class_hours"
        ),
    )


def thermometer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's temperature deviation from its network and how often it changes the temperature class."""
    return compare_thermometers(load_readings(spark, data_dir))
