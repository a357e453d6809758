"""Tests that evaluate models against exact solutions and held-out trips."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.models import additive, anomalies, duration, segments, tipping
from farehouse.models.additive import load_model, save_model
from farehouse.models.forecast import forecast_zone_demand
from farehouse.queries import learning
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import InputTables
from tests import samples
from tests.comparing import assert_same_frames, rows, run_sql, values
from tests.samples import trip, write_tables

TRAINING_FILTER = "pickup_date < DATE '2024-01-25'"


def table(data_dir, query):
    return run_sql(
        data_dir, f"WITH {sql.FILE_CTES}, {sql.ARCHIVE_CTES} {query}"
    ).to_pandas()


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request, data):
    return str(data / request.param)


def test_tariff_fit_matches_least_squares_solution(spark, typical):
    metered_pdf = table(
        typical,
        """SELECT load_month, 1, trip_distance, trip_duration_minutes, fare_amount FROM archive_trips
        WHERE ratecode_id = 1 AND trip_distance <= 100 AND trip_duration_minutes BETWEEN 1 AND 180
            AND fare_amount > 0 AND fare_amount <= 300""",
    )
    fits_by_month = {
        month: fit for month, *fit in rows(learning.fare_tariff_fit(spark, typical))
    }
    assert set(fits_by_month) == set(metered_pdf.load_month)
    for month, trips_pdf in metered_pdf.groupby("load_month"):
        matrix = trips_pdf.iloc[:, 1:].to_numpy(float)
        coefficients, (rss,), *_ = np.linalg.lstsq(
            matrix[:, :3], matrix[:, 3], rcond=None
        )
        assert fits_by_month[month] == pytest.approx(
            [len(trips_pdf), *coefficients, np.sqrt(rss / len(trips_pdf))], rel=1e-9
        )


def test_tariff_fit_requires_ten_trips_and_non_collinear_features(spark, tmp_path):
    def make_monthly_trips(month, count, distance_fn):
        trip_specs = (
            (f"0{month}-01 10:00", f"0{month}-01 10:{n:02}", distance_fn(n))
            for n in range(1, count + 1)
        )
        return [
            trip(
                pickup, dropoff, trip_distance=distance, file_month=date(2024, month, 1)
            )
            for pickup, dropoff, distance in trip_specs
        ]

    archive = [
        *make_monthly_trips(1, 9, lambda n: n * n / 10),
        *make_monthly_trips(2, 10, lambda n: 0.3 * n + 0.1),
        *make_monthly_trips(3, 10, lambda n: 0.1),
        *make_monthly_trips(4, 10, lambda n: n * n / 10),
    ]
    assert rows(
        learning.fare_tariff_fit(spark, write_tables(tmp_path, trip_archive=archive))
    ) == [
        (date(2024, 2, 1), 10, None, None, None, None),
        (date(2024, 3, 1), 10, None, None, None, None),
        (date(2024, 4, 1), 10, 10.0, 0.0, 0.0, 0.0),
    ]


def test_duration_model_outperforms_median_baseline(spark, data_dir):
    scored_pdf = learning.trip_duration_model(spark, data_dir).toArrow().to_pandas()
    aggregates = f"median(trip_duration_minutes::DOUBLE) FILTER ({TRAINING_FILTER}), count(*) FILTER (NOT {TRAINING_FILTER})"
    median, holdout_count = table(data_dir, f"SELECT {aggregates} FROM trips").iloc[0]
    actual = scored_pdf.actual_minutes.astype(float)
    assert (
        len(scored_pdf) == holdout_count
        and scored_pdf.predicted_minutes.between(0, np.inf, "left").all()
    )
    assert (
        scored_pdf.predicted_minutes[scored_pdf.trip_distance <= 100] <= 1_000
    ).all()
    assert (scored_pdf.predicted_minutes - actual).abs().median() <= 0.4 * (
        median - actual
    ).abs().median()


def test_tip_model_meets_minimum_roc_auc(spark, data_dir):
    scored_pdf = learning.generous_tip_model(spark, data_dir).toArrow().to_pandas()
    num_positive = scored_pdf.is_generous.sum()
    num_negative = (~scored_pdf.is_generous).sum()
    u_statistic = (
        scored_pdf.probability.rank()[scored_pdf.is_generous].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert scored_pdf.probability.between(0, 1).all()
    assert u_statistic / (num_positive * num_negative) >= 0.66


def test_reloaded_models_give_same_predictions_without_label_columns(
    spark, store, awkward
):
    trips_df = tipping.label_card_trips(InputTables(spark, awkward).trips())
    feature_columns = [
        "vendor_id",
        "pickup_datetime",
        *sql.ROUTE.split(", "),
        "trip_distance",
        "passenger_count",
    ]
    for fit, predict, features_df in (
        (
            duration.fit_duration_model,
            duration.predict_durations,
            trips_df.select(feature_columns),
        ),
        (
            tipping.fit_tip_model,
            tipping.predict_generous_tips,
            trips_df.select(*feature_columns, "fare_amount"),
        ),
    ):
        model = fit(trips_df)
        save_model(store, "model", model)
        assert_same_frames(
            predict(load_model(store, "model"), features_df),
            predict(model, features_df),
        )


@pytest.mark.parametrize(
    ("history", "minutes", "probability"), [([], None, None), ([trip()], 10.0, 1.0)]
)
def test_predictions_with_empty_or_single_row_training_set(
    spark, tmp_path, history, minutes, probability
):
    data_dir = write_tables(
        tmp_path, raw_trips=[*history, trip("01-28 10:00", pulocationid=77)]
    )
    assert values(
        learning.trip_duration_model(spark, data_dir), "predicted_minutes"
    ) == [pytest.approx(minutes)]
    assert values(learning.generous_tip_model(spark, data_dir), "probability") == [
        pytest.approx(probability)
    ]


@pytest.mark.parametrize(
    ("scale", "bound"), [("sf0.001", 1.0), ("sf0.01", 1.0), ("sf0.1", 0.6)]
)
def test_forecast_outperforms_mean_baseline(spark, data, scale, bound):
    forecast_pdf = (
        learning.zone_demand_forecast(spark, str(data / scale)).toArrow().to_pandas()
    )
    baseline_sql = f"SELECT pickup_location_id, count(*) / 576 AS flat FROM trips WHERE {TRAINING_FILTER} GROUP BY ALL"
    baseline_pdf = table(data / scale, baseline_sql)
    assert (
        len(forecast_pdf)
        == len(forecast_pdf.merge(baseline_pdf))
        == 168 * len(baseline_pdf)
        and (forecast_pdf.forecast_trips >= 0).all()
    )
    squared_error_diffs = forecast_pdf.merge(baseline_pdf).eval(
        "(forecast_trips - actual_trips) ** 2 - @bound * (flat - actual_trips) ** 2"
    )
    assert squared_error_diffs.sum() <= 0


def test_forecast_reports_holdout_actuals_without_data_leakage(spark):
    training_trips = [trip("01-02 08:00"), trip("01-24 23:59")]
    holdout_trips = [
        trip("01-25 00:00"),
        trip("01-25 00:59"),
        trip("01-26 10:00", pulocationid=9),
    ]
    without_holdout_df, with_holdout_df = (
        forecast_zone_demand(
            samples.trips(spark, trips), learning.TRAINING_PERIOD, learning.TEST_PERIOD
        )
        for trips in (training_trips, training_trips + holdout_trips)
    )
    assert_same_frames(
        with_holdout_df.drop("actual_trips"), without_holdout_df.drop("actual_trips")
    )
    assert rows(with_holdout_df.where("actual_trips > 0").drop("forecast_trips")) == [
        (1, samples.at("01-25 00:00"), 2)
    ]


def test_forecast_counts_duplicate_trips(spark):
    trips_df = samples.trips(
        spark,
        [trip(f"01-{day:02} 08:00") for day in range(1, 25)]
        + [trip("01-10 08:00")] * 5_000,
    )
    weekly_total = sum(
        values(
            forecast_zone_demand(
                trips_df, learning.TRAINING_PERIOD, learning.TEST_PERIOD
            ),
            "forecast_trips",
        )
    )
    assert weekly_total == pytest.approx(5_024 * 7 / 24, rel=0.2)


def test_forecast_preserves_weekly_seasonal_peak(spark):
    background_trips = [
        trip(f"01-{day:02} {hour}:00", pulocationid=9)
        for day in range(1, 25)
        for hour in range(10, 23)
    ] * 20
    friday_trips = [trip(f"01-{day:02} 22:00") for day in (5, 12, 19)] * 200
    forecast_df = forecast_zone_demand(
        samples.trips(spark, background_trips + friday_trips),
        learning.TRAINING_PERIOD,
        learning.TEST_PERIOD,
    )
    peak = max(
        rows(
            forecast_df.where("pickup_location_id = 1"), "forecast_trips", "hour_start"
        )
    )
    assert peak == (pytest.approx(200), samples.at("01-26 22:00"))


def test_fit_converges_within_tolerance_and_raises_at_max_iterations(
    spark, data, monkeypatch
):
    trips_df = InputTables(spark, str(data / "sf0.1")).trips()
    for fit, training_df in (
        (duration.fit_duration_model, trips_df),
        (tipping.fit_tip_model, tipping.label_card_trips(trips_df)),
    ):
        *_, previous_loss, final_loss = losses = (
            fit(training_df).stages[-1].summary.objectiveHistory
        )
        assert (
            len(losses) < additive.SAFETY_STEPS
            and previous_loss - final_loss < additive.TOLERANCE * losses[0]
        )
    monkeypatch.setattr(additive, "SAFETY_STEPS", 2)
    with pytest.raises(additive.NotConverged):
        tipping.fit_tip_model(tipping.label_card_trips(trips_df))


def test_duration_model_does_not_clip_long_trips_and_is_robust_to_outliers(spark):
    def make_trip(miles, minutes):
        dropoff = samples.at("01-01 00:00") + timedelta(minutes=minutes)
        return trip(trip_distance=float(miles)) | {samples.DROPOFF: dropoff}

    normal_trips = [
        make_trip(miles, 2 * miles * pace)
        for miles in range(1, 301)
        for pace in (0.9, 1.1)
    ]
    outlier_trips = [make_trip(miles, 20_000) for miles in range(1, 301, 10)]
    model = duration.fit_duration_model(
        samples.trips(spark, normal_trips + outlier_trips)
    )
    predictions_df = duration.predict_durations(
        model, samples.trips(spark, [make_trip(100, 1), make_trip(250, 1)])
    )
    assert values(predictions_df, "predicted_minutes") == pytest.approx(
        [200, 500], rel=0.1
    )


def test_segments_have_low_within_cluster_variance_and_are_ordered_by_distance(
    spark, data_dir
):
    trips_pdf = learning.trip_segments(spark, data_dir).toArrow().to_pandas()
    features = np.log1p(
        trips_pdf[list(segments.FEATURE_COLUMNS.values())].astype(float)
    )
    by_segment = features.groupby(trips_pdf.segment)
    assert list(by_segment.mean().sort_values("trip_distance").index) == [1, 2, 3, 4, 5]
    within_ss, total_ss = (
        ((features - centroid) ** 2).sum().sum()
        for centroid in (by_segment.transform("mean"), features.mean())
    )
    assert within_ss <= 0.2 * total_ss


@pytest.mark.parametrize(("distinct_points", "expected"), [(1, 1), (3, 3), (200, 5)])
def test_segmentation_handles_few_or_nearly_identical_points(
    spark, distinct_points, expected
):
    trips_df = samples.trips(
        spark,
        [trip(trip_distance=2.5 + n / 10_000) for n in range(distinct_points)] * 2,
    )
    segmented_df = segments.assign_segments(trips_df, segments.fit_segments(trips_df))
    segment_ids = [
        segment for _, segment in rows(segmented_df, "trip_distance", "segment")
    ]
    assert segment_ids == sorted(segment_ids) and set(segment_ids) == set(
        range(1, expected + 1)
    )


def test_injected_anomalies_are_flagged_with_reason_and_few_false_positives(
    spark, store, typical
):
    trips_df = InputTables(spark, typical).trips()
    baselines_df = store.replace(
        anomalies.PEER_GROUP_BASELINES, anomalies.fit_baselines(trips_df)
    )

    def compute_anomaly_rate(df, reason="%"):
        is_flagged = F.col("is_anomaly") & F.col("reason").like(reason)
        return (
            anomalies.score_trips(df, baselines_df)
            .agg(F.avg(is_flagged.cast("int")))
            .first()[0]
        )

    fare = F.col("fare_amount")
    total = F.col("total_amount")
    overrides_by_reason = {
        "high_duration_for_distance": {"trip_duration_minutes": F.lit(1_400)},
        "high_fare_for_distance": {
            "fare_amount": fare * 4,
            "total_amount": total + fare * 3,
        },
        "high_surcharges_for_rate": {"total_amount": total + 50},
    }
    assert compute_anomaly_rate(trips_df) < 0.03
    for reason, overrides in overrides_by_reason.items():
        assert compute_anomaly_rate(trips_df.withColumns(overrides), reason) > 0.9
