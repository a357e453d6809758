"""Detect anomalous trips by their deviation from peer group baselines.

Each signal defines its own peer groups and is scored as a robust z-score relative to the group median.
Medians and quartiles are computed over all trips because they are robust to the outliers being detected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.fingerprint import ROUTE_COLUMNS, TRIP_KEY_COLUMNS
from farehouse.operators.frames import explode_records, union_all
from farehouse.operators.joins import SkewAwareLookup
from farehouse.operators.running import compute_histogram_percentiles
from farehouse.schema import get_fact_columns
from farehouse.sources.tables import Table

# The row with a null `peer_group` holds a signal's global baseline.
PEER_GROUP_BASELINES = Table(
    "mart",
    "trip_norms",
    {
        "signal": "string",
        "peer_group": "bigint",
        "trips_count": "bigint",
        "median": "double",
        "spread": "double",
    },
)

ANOMALY_SCORES = Table(
    "mart",
    "trip_anomaly_scores",
    {
        **get_fact_columns(
            *TRIP_KEY_COLUMNS,
            "trip_distance",
            "trip_duration_minutes",
            "fare_amount",
            "total_amount",
        ),
        "anomaly_score": "double",
        "reason": "string",
        "is_anomaly": "boolean",
    },
)

MIN_PEER_GROUP_SIZE = 20
ANOMALY_THRESHOLD = 5.0

# Signals are log-scaled and binned in 1% increments. Each group's spread has a floor of 10%.
_BIN_WIDTH = 0.01
_MIN_SPREAD = 0.1
_IQR_PER_SIGMA = 1.349


class AnomalySignal(NamedTuple):
    """A trip metric and the hash key of the peer group it is compared against."""

    name: str
    value: Column
    peer_group: Column


def _anomaly_signals() -> list[AnomalySignal]:
    log_miles = F.log1p("trip_distance")
    log_minutes = F.log1p("trip_duration_minutes")
    fare = F.col("fare_amount")
    surcharges = (
        F.col("total_amount")
        - fare
        - F.zeroifnull("tip_amount")
        - F.zeroifnull("tolls_amount")
    )
    return [
        # A detour or a faulty odometer.
        AnomalySignal("distance_for_route", log_miles, F.xxhash64(*ROUTE_COLUMNS)),
        # A meter left running, or a clock jump.
        AnomalySignal(
            "duration_for_distance",
            log_minutes - log_miles,
            F.xxhash64(F.floor(log_miles * 3)),
        ),
        # Overcharging, or the wrong rate code.
        AnomalySignal(
            "fare_for_distance",
            F.asinh(fare) - log_miles,
            F.xxhash64("ratecode_id", F.floor(log_miles * 3)),
        ),
        # Charges not explained by the fare, tip and tolls, divided by 10 so that small amounts are not flagged.
        AnomalySignal(
            "surcharges_for_rate",
            F.asinh(surcharges.cast("double") / 10),
            F.xxhash64("ratecode_id"),
        ),
    ]


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Compute each signal's median and spread, globally and per peer group of at least `MIN_PEER_GROUP_SIZE` trips."""
    binned_signals = trips.select(
        explode_records(
            {
                "signal": s.name,
                "peer_group": s.peer_group,
                "steps": F.rint(s.value / _BIN_WIDTH),
            }
            for s in _anomaly_signals()
        )
    )
    group_counts = (
        binned_signals.dropna().groupBy("signal", "peer_group", "steps").count()
    )
    global_counts = group_counts.groupBy("signal", "steps").agg(
        F.sum("count").alias("count")
    )
    quartiles = compute_histogram_percentiles(
        union_all([group_counts, global_counts]),
        ["signal", "peer_group"],
        "steps",
        {"q1": 25, "q2": 50, "q3": 75},
        1_000,
    )
    spread = F.greatest(
        (F.col("q3") - F.col("q1")) * _BIN_WIDTH / _IQR_PER_SIGMA, F.lit(_MIN_SPREAD)
    )
    eligible = quartiles.where(
        F.col("peer_group").isNull() | (F.col("row_count") >= MIN_PEER_GROUP_SIZE)
    )
    return eligible.select(
        "signal", "peer_group", "row_count", F.col("q2") * _BIN_WIDTH, spread
    ).toDF(*PEER_GROUP_BASELINES.columns)


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each signal's z-score, the largest magnitude as `anomaly_score`, its signal as `reason`, and `is_anomaly`.

    Trips without enough peers fall back to the global baseline. A signal that cannot be computed scores 0.
    """
    signals = _anomaly_signals()
    baseline_lookup = SkewAwareLookup.measured(baselines)
    global_baselines = {
        row.signal: row
        for row in baselines.where(F.col("peer_group").isNull()).take(len(signals))
    }
    scored = trips
    for name, value, peer_group in signals:
        fallback = global_baselines.get(name, {"median": None, "spread": None})
        median, spread = (
            F.coalesce(column, F.lit(fallback[column]))
            for column in ("median", "spread")
        )
        keyed = scored.withColumns({"signal": F.lit(name), "peer_group": peer_group})
        z_score = F.zeroifnull((value - median) / spread).alias(name)
        scored = baseline_lookup.join(keyed, ["signal", "peer_group"]).select(
            *scored.columns, z_score
        )

    score = F.col("anomaly_score")
    tails = (("high", score), ("low", -score))
    reason = F.coalesce(
        *(
            F.when(F.col(s.name) == z, f"{tail}_{s.name}")
            for s in signals
            for tail, z in tails
        )
    )
    scored = scored.withColumn(
        "anomaly_score", F.greatest(*(F.abs(signal.name) for signal in signals))
    )
    return scored.withColumns(
        {"reason": reason, "is_anomaly": score >= ANOMALY_THRESHOLD}
    )
