"""Forecast hourly pickups per zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import at_hour, day_of_week, hour_start, is_weekend
from farehouse.operators.frames import materialize
from farehouse.period import Period

# Pseudocount that shrinks each seasonal factor towards 1, so sparse data has little effect on it.
PRIOR_TRIP_COUNT = 30.0

# A residual above this many Poisson standard deviations counts as a peak.
PEAK_DEVIATIONS = 3

_ZONE_COLUMN = "pickup_location_id"


def forecast_zone_demand(
    trips: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Return `actual_trips` and `forecast_trips` for each hour of `horizon` and each zone with trips in `history`.

    The baseline is the zone's mean hourly pickups. It is scaled by successive observed-to-expected ratios from
    `history`: citywide by time of day, citywide by weekday, then per zone by time of day. If a zone peaked at the
    same hour in every week of history, the minimum residual is added to the forecast for that hour of the week.
    All training trips are counted, including duplicates.
    """
    in_history = history.contains(F.col("hour_start"))
    observed = F.when(in_history, F.col("actual_trips"))
    forecast = F.col("forecast_trips")
    sums = {
        "observed": F.sum(observed),
        "expected": F.sum(F.when(in_history, forecast)),
    }
    scaled = (
        forecast
        * (F.zeroifnull("observed") + PRIOR_TRIP_COUNT)
        / (F.zeroifnull("expected") + PRIOR_TRIP_COUNT)
    )
    hourly = materialize(
        _count_hourly_pickups(trips, history, horizon).withColumns(
            {
                "time_of_day": F.hour("hour_start")
                + F.when(is_weekend("hour_start"), 24).otherwise(0),
                "weekday": day_of_week("hour_start"),
                "forecast_trips": F.avg(observed).over(
                    Window.partitionBy(_ZONE_COLUMN)
                ),
            }
        )
    )
    for season_col in ("time_of_day", "weekday"):
        # The citywide totals have at most 48 rows, so they are safe to broadcast.
        city_totals = hourly.groupBy(season_col).agg(
            *(total.alias(name) for name, total in sums.items())
        )
        hourly = (
            hourly.join(F.broadcast(city_totals), season_col)
            .withColumn("forecast_trips", scaled)
            .drop(*sums)
        )

    zone_time_window = Window.partitionBy(_ZONE_COLUMN, "time_of_day")
    hourly = hourly.withColumns(
        {name: total.over(zone_time_window) for name, total in sums.items()}
    )
    hourly = hourly.withColumn("forecast_trips", scaled)
    min_residual = F.min(observed - forecast).over(
        Window.partitionBy(_ZONE_COLUMN, "time_of_day", "weekday")
    )
    weekly_peak = F.when(
        min_residual > PEAK_DEVIATIONS * F.sqrt(forecast + 1), min_residual
    ).otherwise(0)
    hourly = hourly.select(
        _ZONE_COLUMN,
        "hour_start",
        "actual_trips",
        (forecast + weekly_peak).alias("forecast_trips"),
    )
    return hourly.where(horizon.contains(F.col("hour_start")))


def _count_hourly_pickups(
    trips: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Return zero-filled `actual_trips` for every hour of both periods, for zones with trips in `history`."""
    counts = materialize(
        trips.groupBy(
            _ZONE_COLUMN, hour_start("pickup_datetime").alias("hour_start")
        ).count()
    )
    time_spine = (
        counts.where(history.contains(F.col("hour_start")))
        .select(_ZONE_COLUMN)
        .distinct()
        .withColumn(
            "day", F.explode(F.array_union(history.calendar(), horizon.calendar()))
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(_ZONE_COLUMN, at_hour("day", "hour").alias("hour_start"))
    )
    hourly = time_spine.join(counts, [_ZONE_COLUMN, "hour_start"], "left")
    return hourly.select(
        _ZONE_COLUMN, "hour_start", F.zeroifnull("count").alias("actual_trips")
    )
