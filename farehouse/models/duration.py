"""Predict trip duration from features known at pickup."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import MICROS_PER_MINUTE, elapsed_micros, is_weekend
from farehouse.models.additive import fit_additive


def _log_miles() -> Column:
    return F.log("trip_distance")


def _categorical_features() -> dict[str, Column]:
    return {
        "from_zone": F.col("pickup_location_id"),
        "to_zone": F.col("dropoff_location_id"),
        "traffic_hour": F.hour("pickup_datetime")
        + F.when(is_weekend("pickup_datetime"), 24).otherwise(0),
        "distance_band": F.floor(_log_miles()),
    }


def fit_duration_model(trips: DataFrame) -> PipelineModel | None:
    """Fit a log-log regression of duration on distance, with effects for both zones and the traffic hour.

    Outliers are not filtered out. A stuck meter's reading is aggregated in a separate duration bucket, and Huber loss
    limits its influence on the fit.
    """
    label = F.log(
        elapsed_micros("pickup_datetime", "dropoff_datetime") / MICROS_PER_MINUTE
    )
    numeric = {"log_miles": _log_miles()}
    estimator = LinearRegression(loss="huber")
    return fit_additive(
        trips,
        _categorical_features(),
        numeric,
        label,
        estimator,
        shrinkage=10.0,
        outcome=F.floor(label),
    )


def predict_durations(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    """Add `predicted_minutes`, which is null if `model` is None."""
    if model is None:
        return trips.withColumn("predicted_minutes", F.lit(None).cast("double"))
    scored = model.transform(
        trips.withColumns({**_categorical_features(), "log_miles": _log_miles()})
    )
    return scored.select(*trips.columns, F.exp("prediction").alias("predicted_minutes"))
