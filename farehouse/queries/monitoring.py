"""Queries that monitor vendors, meters and source files for data quality issues that row-level checks miss."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans import monitoring
from farehouse.queries import shared_sql as sql
from farehouse.queries.inputs import InputTables


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find total amounts that differ from the sum of their charges by more than one cent.

    Results are grouped by vendor and difference to expose systematic errors.
    """
    return monitoring.amount_mismatches(InputTables(spark, data_dir).staged())


AMOUNT_MISMATCHES_SQL = f"""
WITH {sql.FILE_CTES}
SELECT
    vendor_id,
    (total_amount - list_sum([
        0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        airport_fee
    ]))::DECIMAL(28, 4) AS difference,
    count(*) AS row_count,
    min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup,
    count(*) / sum(count(*)) OVER (PARTITION BY vendor_id) AS vendor_share
FROM rows_of_file
WHERE total_amount IS NOT NULL
GROUP BY vendor_id, difference
QUALIFY abs(difference) > 0.01
"""


def route_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips whose total amount is an IQR outlier for their route, along with the route's quartiles."""
    return monitoring.find_route_amount_outliers(InputTables(spark, data_dir).trips())


ROUTE_OUTLIERS_SQL = f"""
WITH {sql.FILE_CTES},
routes AS (
    SELECT {sql.ROUTE}, count(*) AS n, list(total_amount ORDER BY total_amount) AS totals FROM trips GROUP BY ALL
),
quartiles AS (
    SELECT {sql.ROUTE}, totals[(n + 3) // 4] AS lower_quartile, totals[(3 * n + 3) // 4] AS upper_quartile,
        3 * (upper_quartile - lower_quartile)::DECIMAL(28, 4) AS reach
    FROM routes
    WHERE n >= 5
)
SELECT {sql.IDENTITY}, total_amount, lower_quartile, upper_quartile
FROM trips JOIN quartiles USING ({sql.ROUTE})
WHERE total_amount < lower_quartile - reach OR total_amount > upper_quartile + reach
"""


def monthly_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in total amounts between consecutive archive files using the population stability index."""
    return monitoring.compute_monthly_amount_drift(
        InputTables(spark, data_dir).archive()
    )


AMOUNT_DRIFT_SQL = f"""
WITH {sql.ARCHIVE_CTES},
months AS (
    SELECT
        load_month,
        count(*) AS row_count,
        histogram(len(list_filter([0, 10, 15, 20, 30, 50, 100], lambda edge: edge <= total_amount))) AS rows_by_bin
    FROM rows_of_archive
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT
        load_month, row_count, lag(load_month) OVER timeline AS previous_month,
        (coalesce(rows_by_bin[bin_no], 0) + 1) / (row_count + 8) AS p, lag(p) OVER timeline AS q
    FROM (SELECT *, unnest(range(8)) AS bin_no FROM months)
    WINDOW timeline AS (PARTITION BY bin_no ORDER BY load_month)
)
SELECT load_month, row_count, previous_month, sum((p - q) * ln(p / q)) AS stability_index FROM shares GROUP BY ALL
"""


def zone_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, conflicting or incomplete zone lookup entries, with trip counts to help prioritize fixes."""
    inputs = InputTables(spark, data_dir)
    return monitoring.find_zone_lookup_gaps(inputs.trips(), inputs.zones())


LOOKUP_GAPS_SQL = f"""
WITH {sql.FILE_CTES},
listed AS (
    SELECT
        locationid AS location_id,
        count(DISTINCT texts) AS descriptions,
        bool_and(list_count(texts) = 3) AS complete
    FROM (
        SELECT locationid, [if(t IN {sql.NULL_MARKERS}, NULL, t) FOR t IN [borough, zone, service_zone]] AS texts
        FROM zone_lookup
    )
    GROUP BY ALL
)
SELECT
    location_id,
    CASE WHEN descriptions > 1 THEN 'conflicting' WHEN NOT complete THEN 'incomplete' ELSE 'unlisted' END AS problem,
    count(revenue) AS pickups,
    count(*) - count(revenue) AS dropoffs,
    coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS pickup_revenue
FROM (SELECT unnest([{sql.ROUTE}]) AS location_id, unnest([total_amount, NULL]) AS revenue FROM trips)
LEFT JOIN listed USING (location_id)
WHERE (descriptions = 1 AND complete) IS NOT TRUE
GROUP BY ALL
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed latency per vendor to determine how long to wait for a day's late-arriving records."""
    return monitoring.compute_feed_lateness(InputTables(spark, data_dir).feed_records())


FEED_LATENESS_SQL = """
SELECT
    vendorid AS vendor_id,
    count(*) AS record_count,
    count(*) FILTER (delay < 0) AS early_records,
    count(*) FILTER (delay > 3600) AS over_hour_records,
    count(*) FILTER (delay > 86400) AS over_day_records,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_seconds,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_seconds
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(tpep_dropoff_datetime)) / 1e6)::BIGINT AS delay FROM trip_feed)
WHERE delay IS NOT NULL
GROUP BY vendorid
"""


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's ten longest gaps between valid pickups, which may indicate outages or missing files."""
    return monitoring.find_vendor_reporting_gaps(InputTables(spark, data_dir).trips())


REPORTING_GAPS_SQL = f"""
WITH {sql.FILE_CTES},
gaps AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY vendor_id ORDER BY gap_start) AS gap_end
    FROM (SELECT DISTINCT vendor_id, pickup_datetime AS gap_start FROM trips)
)
SELECT
    vendor_id,
    (row_number() OVER (PARTITION BY vendor_id ORDER BY gap_end - gap_start DESC, gap_start))::INTEGER AS gap_rank,
    gap_start,
    gap_end,
    ((epoch_us(gap_end) - epoch_us(gap_start)) * 0.000001)::DECIMAL(20, 6) AS gap_seconds
FROM gaps
WHERE gap_end IS NOT NULL
QUALIFY gap_rank <= 10
"""
