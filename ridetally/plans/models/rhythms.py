"""Station similarity and clustering by hourly profile (`rhythm`): each hour's share of daily rides."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.calendar import HOURS_PER_DAY
from ridetally.functions.numbers import array_sum
from ridetally.operators.messages import load_readings
from ridetally.operators.neighbours import find_nearest_neighbours
from ridetally.sources.workspace import materialize


def compute_hourly_profiles(readings: DataFrame) -> DataFrame:
    """Return 24 hourly means normalized to sum to 1, for each station with readings at all hours and nonzero rides."""
    means = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    return (
        readings.groupBy("station_id", F.hour("ts").alias("hour"))
        .agg(F.count("*").alias("readings"), F.avg("cnt").alias("mean"))
        .groupBy("station_id")
        .agg(F.sum("readings").alias("readings"), means.alias("means"))
        .withColumn("day", array_sum("means"))
        .filter((F.size("means") == HOURS_PER_DAY) & (F.col("day") > 0))
        .select(
            "station_id",
            "readings",
            F.transform("means", lambda mean: mean / F.col("day")).alias("rhythm"),
        )
    )


def find_similar_stations(readings: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each station's approximate nearest neighbours by profile, across networks. A few percent may be missed."""
    points = compute_hourly_profiles(readings).select(
        F.col("station_id").alias("id"), F.col("rhythm").alias("vector")
    )
    neighbours = find_nearest_neighbours(materialize(points, "rhythms"), num_neighbours)
    return neighbours.select(
        F.col("id").alias("station_id"), "place", "peer_id", "distance"
    )


def cluster_stations(
    readings: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each station's k-means cluster, numbered by lowest station id, and its distance to the centroid."""
    labelled = _with_cluster_labels(
        materialize(compute_hourly_profiles(readings), "rhythms"),
        num_clusters,
        num_runs,
    )
    centroid = F.array(*(F.avg(F.col("rhythm")[hour]) for hour in range(HOURS_PER_DAY)))
    clusters = (
        labelled.groupBy("label")
        .agg(F.min("station_id").alias("first_id"), centroid.alias("centre"))
        .collect()
    )
    clusters.sort(key=lambda cluster: cluster.first_id)
    cluster_no = F.array_position(
        F.lit([cluster.label for cluster in clusters]).cast("array<int>"),
        F.col("label"),
    )
    centroids = F.lit([cluster.centre for cluster in clusters]).cast(
        "array<array<double>>"
    )
    squared_diffs = F.zip_with(
        "rhythm",
        F.get(centroids, F.col("cluster_no") - 1),
        lambda a, b: (a - b) * (a - b),
    )
    distance = F.sqrt(array_sum(squared_diffs))
    return labelled.withColumn("cluster_no", cluster_no.cast("int")).select(
        "station_id", "readings", "cluster_no", distance.alias("distance")
    )


def _with_cluster_labels(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    """Add the cluster `label`. K-means can converge to a poor local optimum, so the lowest-cost run is used."""
    distinct_profiles = [
        profile
        for (profile,) in profiles.select("rhythm").distinct().take(num_clusters + 1)
    ]
    if len(distinct_profiles) <= num_clusters:
        position = F.array_position(
            F.lit(distinct_profiles).cast("array<array<double>>"), F.col("rhythm")
        )
        return profiles.withColumn("label", position.cast("int"))
    points = profiles.withColumn("features", array_to_vector(F.col("rhythm")))
    kmeans = KMeans(
        predictionCol="label",
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=100,
        tol=1e-5,
    )
    models = [kmeans.setSeed(seed).fit(points) for seed in range(num_runs)]
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five stations with the most similar hourly profile to each station, for peer comparison."""
    return find_similar_stations(load_readings(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by hourly profile into four usage types, such as morning, evening, midday and night."""
    return cluster_stations(load_readings(spark, data_dir))
