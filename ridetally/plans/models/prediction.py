"""Hourly demand prediction with known weather, evaluated on held-out days."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.functions.numbers import clamp
from ridetally.operators.messages import load_readings
from ridetally.plans.models.demand import DemandModel, explode_hours, pack_station_days
from ridetally.sources.workspace import materialize, new_folder

# Days are assigned to folds by day of month.
FOLDS, HELD_OUT_FOLD, CALIBRATION_FOLD = 5, 0, 2
# An hour is busy if its count exceeds this multiple of the station's mean.
BUSY_FACTOR = 2


def predict_held_out(readings: DataFrame, model_dir: str) -> DataFrame:
    """Train and save a model on the training folds, then predict each held-out reading.

    `baseline`, for comparison, is the station's mean for that hour of day, falling back to the overall mean.
    """
    days = materialize(pack_station_days(readings), "days")
    rows = explode_hours(days).withColumn("hour", F.hour("ts"))
    training = rows.filter(~_in_fold(HELD_OUT_FOLD))
    model = DemandModel.train(days.filter(~_in_fold(HELD_OUT_FOLD)), model_dir)
    hourly_means = training.groupBy("station_id", "hour").agg(
        F.avg("cnt").alias("hourly_mean")
    )
    baseline = F.coalesce(
        "hourly_mean", training.agg(F.avg("cnt")).scalar(), F.lit(0.0)
    )
    return (
        model.predict(rows.filter(_in_fold(HELD_OUT_FOLD)))
        .join(hourly_means, ["station_id", "hour"], "left")
        .select("station_id", "ts", "cnt", baseline.alias("baseline"), "predicted")
    )


def classify_held_out(readings: DataFrame, model_dir: str) -> DataFrame:
    """Return the `is_busy` label and predicted probability for held-out readings of stations with training data.

    A logistic regression maps the margin between predicted demand and the station's threshold to a
    probability. It is fitted on a calibration fold excluded from the demand model's training data,
    so that it accounts for out-of-sample error.
    """
    days = materialize(pack_station_days(readings), "days")
    rows = explode_hours(days)
    training = rows.filter(~_in_fold(HELD_OUT_FOLD))
    model = DemandModel.train(
        days.filter(~_in_fold(HELD_OUT_FOLD) & ~_in_fold(CALIBRATION_FOLD)), model_dir
    )
    # The highest count that is not busy. Integer division avoids rounding error in the mean.
    thresholds = training.groupBy("station_id").agg(
        F.expr(f"{BUSY_FACTOR} * sum(cnt) div count(*)").alias("calm_limit")
    )
    thresholds = materialize(thresholds, "calm_limits")

    def score_fold(fold: int) -> DataFrame:
        hours = rows.filter(_in_fold(fold)).join(thresholds, "station_id")
        return model.predict(hours).withColumn(
            "is_busy", F.col("cnt") > F.col("calm_limit")
        )

    predicted = F.col("predicted") + 0.5
    threshold = F.col("calm_limit") + 1
    # Noise scales with the square root of small counts, and linearly with large ones.
    margins = [F.sqrt(predicted) - F.sqrt(threshold), F.log(predicted / threshold)]
    probability = _fit_calibration(score_fold(CALIBRATION_FOLD), margins)
    return score_fold(HELD_OUT_FOLD).select(
        "station_id", "ts", "is_busy", probability.alias("probability")
    )


def _fit_calibration(
    examples: DataFrame, margins: list[Column], bound: float = 5.0
) -> Column:
    """Fit a logistic regression on `margins` and return the probability of `is_busy` as a column expression.

    Examples are binned first, so each optimizer pass reads only a few thousand weighted rows.
    One synthetic example per class keeps the fit well defined when there is little or no data.
    """
    features = [clamp(margin, -bound, bound) for margin in margins]
    binned = examples.groupBy(
        F.array(*(F.rint(feature * 10) / 10 for feature in features)).alias("features"),
        F.col("is_busy").cast("double").alias("label"),
    ).count()
    synthetic = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.col("id") * 2.0 - 1, len(features)),
        F.col("id").cast("double"),
        F.lit(1),
    )
    training = materialize(binned.union(synthetic), "calibration").withColumn(
        "features", array_to_vector(F.col("features"))
    )
    model = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-5).fit(
        training.coalesce(1)
    )
    logit = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-logit))


def _in_fold(fold: int) -> Column:
    return F.dayofmonth(F.date_from_unix_date("day")) % FOLDS == fold


def demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on time, calendar and weather features, and predict hourly rides on held-out days."""
    return predict_held_out(
        load_readings(spark, data_dir), new_folder(spark, "demand_model")
    )


def busy_hour_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out hour exceeds twice the station's mean demand."""
    return classify_held_out(
        load_readings(spark, data_dir), new_folder(spark, "demand_model")
    )
