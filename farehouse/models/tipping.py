"""Predict whether a trip paid by card receives a generous tip."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.models.additive import fit_additive

CARD_PAYMENT_TYPE = 1


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a positive fare and a recorded tip, and add `is_generous` (tip >= 20% of the fare)."""
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    card_trips = trips.where(
        (F.col("payment_type_id") == CARD_PAYMENT_TYPE) & (fare > 0) & tip.isNotNull()
    )
    return card_trips.withColumn("is_generous", 5 * tip >= fare)


def _categorical_features() -> dict[str, Column]:
    return {
        "vendor": F.col("vendor_id"),
        "from_zone": F.col("pickup_location_id"),
        "time_of_day": F.floor(F.hour("pickup_datetime") / 2),
        "shared_ride": F.col("passenger_count") > 1,
        "fare_band": F.floor(F.log("fare_amount") * 2),
    }


def _numeric_features() -> dict[str, Column]:
    return {"log_fare": F.log("fare_amount")}


def fit_tip_model(trips: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to `label_card_trips` output, using fare, vendor, zone, hour and a shared-ride flag."""
    label = F.col("is_generous").cast("double")
    estimator = LogisticRegression(family="binomial")
    return fit_additive(
        trips,
        _categorical_features(),
        _numeric_features(),
        label,
        estimator,
        shrinkage=10.0,
        outcome=label,
    )


def predict_generous_tips(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    """Add the `probability` of a generous tip, which is null if `model` is None."""
    if model is None:
        return trips.withColumn("probability", F.lit(None).cast("double"))
    scored = model.transform(
        trips.withColumns({**_categorical_features(), **_numeric_features()})
    )
    return scored.select(
        *trips.columns, (1 - vector_to_array("probability")[0]).alias("probability")
    )
