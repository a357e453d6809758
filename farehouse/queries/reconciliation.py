"""Queries that reconcile layers and sources, and detect duplicate or reversed trips."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.clock import utc_now
from farehouse.jobs.staging import load_staging
from farehouse.jobs.star import POSITION_COLUMN, replace_fact
from farehouse.plans import reconciliation
from farehouse.plans.rules import filter_valid_trips
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import PERIOD, InputTables, create_scratch_store
from farehouse.schema import FACT, STAGING


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging row counts and amounts against the fact table and rejected rows, by pickup date."""
    store = create_scratch_store(spark)
    load_staging(store, InputTables(spark, data_dir).path("raw_trips"))
    with store.publishing() as txn:
        replace_fact(
            txn,
            filter_valid_trips(txn.read(STAGING, position=POSITION_COLUMN), PERIOD),
            utc_now(),
            POSITION_COLUMN,
        )
    return reconciliation.reconcile_layers(
        store.read(STAGING), store.read(FACT), PERIOD
    )


LAYER_RECONCILIATION_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    pickup_date,
    count(*) AS staged_rows,
    count(*) FILTER (valid) AS fact_rows,
    count(*) FILTER (NOT valid) AS rejected_rows,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 4) AS staged_total,
    coalesce(sum(total_amount) FILTER (valid), 0)::DECIMAL(28, 4) AS fact_total,
    coalesce(sum(total_amount) FILTER (NOT valid), 0)::DECIMAL(28, 4) AS rejected_total
FROM rows_of_file
GROUP BY ALL
"""


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched valid trips between the monthly file and the feed, by pickup date."""
    inputs = InputTables(spark, data_dir)
    return reconciliation.reconcile_feed(inputs.trips(), inputs.feed_trips())


FILE_AND_FEED_PAIRS_SQL = f"""
WITH {sql.FILE_CTES}, {sql.FEED_CTES},
filed AS (SELECT {sql.FINGERPRINT} FROM trips),
fed AS (SELECT {sql.FINGERPRINT} FROM feed_trips)
SELECT
    pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (side = 'both') AS matched_trips,
    count(*) FILTER (side = 'file') AS file_only_trips,
    count(*) FILTER (side = 'feed') AS feed_only_trips,
    sum(if(side = 'file', total_amount, 0))::DECIMAL(28, 4) AS file_only_revenue,
    sum(if(side = 'feed', total_amount, 0))::DECIMAL(28, 4) AS feed_only_revenue
FROM (
    SELECT *, 'both' AS side FROM (FROM filed INTERSECT ALL FROM fed)
    UNION ALL SELECT *, 'file' FROM (FROM filed EXCEPT ALL FROM fed)
    UNION ALL SELECT *, 'feed' FROM (FROM fed EXCEPT ALL FROM filed)
)
GROUP BY ALL
"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate fingerprints among valid trips, with their row counts and overstated revenue."""
    return reconciliation.duplicate_trips(InputTables(spark, data_dir).trips())


DUPLICATE_TRIPS_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    {sql.FINGERPRINT}, count(*) AS copies, count(DISTINCT tip_amount) AS distinct_tips,
    (sum(total_amount) - total_amount)::DECIMAL(28, 4) AS surplus_revenue
FROM trips
GROUP BY {sql.FINGERPRINT}
HAVING copies > 1
"""


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of trips resent with up to 15 seconds of clock skew, which fingerprint matching misses."""
    return reconciliation.near_duplicate_trips(InputTables(spark, data_dir).trips())


_MATCH_COLUMNS = f"vendor_id, {sql.ROUTE}, trip_distance, total_amount"

NEAR_DUPLICATE_TRIPS_SQL = f"""
WITH {sql.FILE_CTES},
marked AS (
    SELECT *, pickup_datetime > lag(pickup_datetime) OVER alike + INTERVAL 15 SECOND AS breaks
    FROM trips
    WINDOW alike AS (PARTITION BY {_MATCH_COLUMNS} ORDER BY pickup_datetime)
)
SELECT {_MATCH_COLUMNS}, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup, count(*) AS row_count
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY {_MATCH_COLUMNS} ORDER BY pickup_datetime) AS chain_no FROM marked)
GROUP BY {_MATCH_COLUMNS}, chain_no
HAVING first_pickup < last_pickup
"""


def net_revenue_after_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, gross and net of matching reversals (negative-amount rows that the rules reject)."""
    return reconciliation.net_revenue_after_reversals(
        InputTables(spark, data_dir).staged(), PERIOD
    )


NET_REVENUE_SQL = f"""
WITH {sql.FILE_CTES},
reversals AS (
    SELECT {sql.IDENTITY}, -total_amount AS total_amount, count(*) AS reversal_count
    FROM rows_of_file
    WHERE rows_of_file.total_amount < 0
    GROUP BY ALL
),
charges AS (
    SELECT *, row_number() OVER (PARTITION BY {sql.IDENTITY}, total_amount) <= coalesce(reversal_count, 0) AS cancelled
    FROM trips LEFT JOIN reversals USING ({sql.IDENTITY}, total_amount)
)
SELECT
    pickup_date AS report_date,
    count(*) AS trips_count,
    sum(total_amount)::DECIMAL(28, 4) AS gross_revenue,
    count(*) FILTER (cancelled) AS cancelled_trips,
    sum(if(cancelled, 0, total_amount))::DECIMAL(28, 4) AS net_revenue
FROM charges
GROUP BY ALL
"""
