"""Queries that fit models. Predictive models train on the first 24 days of the month and score the last week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.fingerprint import TRIP_KEY_COLUMNS
from farehouse.models import anomalies, duration, forecast, segments, tariff, tipping
from farehouse.models.additive import save_model
from farehouse.period import Period
from farehouse.queries.inputs import PERIOD, InputTables, create_scratch_store

TRAINING_PERIOD = Period(PERIOD.start, date(2024, 1, 25))
TEST_PERIOD = Period(TRAINING_PERIOD.end, PERIOD.end)


def _filter_by_pickup_period(trips: DataFrame, period: Period) -> DataFrame:
    return trips.where(period.contains(F.col("pickup_datetime")))


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate for each archived month to detect tariff changes."""
    return tariff.fit_tariffs(InputTables(spark, data_dir).archive_trips())


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a trip duration model, then return actual and predicted minutes for the test period's trips."""
    trips = InputTables(spark, data_dir).trips()
    model = duration.fit_duration_model(
        _filter_by_pickup_period(trips, TRAINING_PERIOD)
    )
    save_model(create_scratch_store(spark), "trip_duration", model)
    predictions = duration.predict_durations(
        model, _filter_by_pickup_period(trips, TEST_PERIOD)
    )
    actual_minutes = F.col("trip_duration_minutes").alias("actual_minutes")
    return predictions.select(
        *TRIP_KEY_COLUMNS, "trip_distance", actual_minutes, "predicted_minutes"
    )


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a generous-tip classifier, then return labels and probabilities for test period card trips."""
    trips = tipping.label_card_trips(InputTables(spark, data_dir).trips())
    model = tipping.fit_tip_model(_filter_by_pickup_period(trips, TRAINING_PERIOD))
    save_model(create_scratch_store(spark), "generous_tip", model)
    predictions = tipping.predict_generous_tips(
        model, _filter_by_pickup_period(trips, TEST_PERIOD)
    )
    return predictions.select(
        *TRIP_KEY_COLUMNS, "fare_amount", "is_generous", "probability"
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast pickups by zone and hour for the test period."""
    return forecast.forecast_zone_demand(
        InputTables(spark, data_dir).trips(), TRAINING_PERIOD, TEST_PERIOD
    )


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters on distance, duration and price, save the centroids and assign each valid trip a segment."""
    trips = (
        InputTables(spark, data_dir)
        .trips()
        .select(*TRIP_KEY_COLUMNS, *segments.FEATURE_COLUMNS.values())
    )
    centroids = create_scratch_store(spark).replace(
        segments.SEGMENT_CENTRES, segments.fit_segments(trips)
    )
    return segments.assign_segments(trips, centroids)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save peer group baselines, then save and return each valid trip's anomaly score and reason."""
    trips = InputTables(spark, data_dir).trips()
    store = create_scratch_store(spark)
    baselines = store.replace(
        anomalies.PEER_GROUP_BASELINES, anomalies.fit_baselines(trips)
    )
    return store.replace(
        anomalies.ANOMALY_SCORES, anomalies.score_trips(trips, baselines)
    )
