"""Estimate the tariff from metered fares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METERED_RATE_CODE = 1
MIN_TRIPS = 10

# Distance and duration are treated as collinear when their squared correlation is within this tolerance of 1.
COLLINEARITY_TOLERANCE = 1e-11


def is_valid_metered_trip() -> Column:
    """Return a predicate for metered-rate trips with a plausible distance, duration and fare."""
    return (
        (F.col("ratecode_id") == METERED_RATE_CODE)
        & (F.col("trip_distance") <= 100)
        & F.col("trip_duration_minutes").between(1, 180)
        & (F.col("fare_amount") > 0)
        & (F.col("fare_amount") <= 300)
    )


def fit_tariffs(trips: DataFrame, group_col: str = "load_month") -> DataFrame:
    """Fit least-squares `base_fare`, `per_mile` and `per_minute` to each group's metered trips and report the `rmse`.

    The normal equations need only means and covariances, so all groups are fitted in a single aggregation. All four
    results are null when the solution is not unique.
    """
    miles, minutes, fare = (
        F.col(c).cast("double")
        for c in ("trip_distance", "trip_duration_minutes", "fare_amount")
    )
    variance_product = F.var_pop(miles) * F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    determinant = variance_product - cov_miles_minutes * cov_miles_minutes
    both_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    determinant = F.when(
        both_vary & (determinant > COLLINEARITY_TOLERANCE * variance_product),
        determinant,
    )

    cov_miles_fare = F.covar_pop(miles, fare)
    cov_minutes_fare = F.covar_pop(minutes, fare)
    per_mile = (
        F.var_pop(minutes) * cov_miles_fare - cov_miles_minutes * cov_minutes_fare
    ) / determinant
    per_minute = (
        F.var_pop(miles) * cov_minutes_fare - cov_miles_minutes * cov_miles_fare
    ) / determinant
    residual_variance = (
        F.var_pop(fare) - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    return (
        trips.where(is_valid_metered_trip())
        .groupBy(group_col)
        .agg(
            F.count("*").alias("trips_count"),
            (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
                "base_fare"
            ),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            F.sqrt(
                F.when(residual_variance < 0, 0.0).otherwise(residual_variance)
            ).alias("rmse"),
        )
        .where(F.col("trips_count") >= MIN_TRIPS)
    )
