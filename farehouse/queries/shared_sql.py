"""Shared common table expressions for the DuckDB reference queries.

Staging and validation rules are implemented independently of the Spark code so that comparing results is a meaningful
check. `rows_of_*` CTEs contain all source rows with their validation results; `*_trips` CTEs contain only valid rows.
"""

_ROWS_TEMPLATE = """
SELECT
    *,
    NOT (bad_time_order OR bad_period OR bad_distance OR bad_total_amount OR bad_passengers OR bad_required_ids)
        AS valid,
    concat_ws(
        ',', if(bad_time_order, 'time_order', NULL), if(bad_period, 'period', NULL),
        if(bad_distance, 'distance', NULL), if(bad_total_amount, 'total_amount', NULL),
        if(bad_passengers, 'passengers', NULL), if(bad_required_ids, 'required_ids', NULL)
    ) AS failed_rules
FROM (
    SELECT
        *,
        pickup_datetime::DATE AS pickup_date,
        strftime(pickup_datetime, '%Y%m%d')::INTEGER AS pickup_date_id,
        strftime(dropoff_datetime, '%Y%m%d')::INTEGER AS dropoff_date_id,
        ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) + 300000) // 600000 * 0.01)::DECIMAL(17, 2)
            AS trip_duration_minutes,
        coalesce(pickup_datetime >= dropoff_datetime, true) AS bad_time_order,
        coalesce(date_trunc('month', pickup_datetime) <> load_month, false)
            OR coalesce(date_trunc('month', dropoff_datetime) <> load_month, false) AS bad_period,
        coalesce(trip_distance <= 0, true) AS bad_distance,
        coalesce(total_amount < 0, true) AS bad_total_amount,
        coalesce(passenger_count <= 0, true) AS bad_passengers,
        vendor_id IS NULL OR payment_type_id IS NULL OR pickup_location_id IS NULL OR dropoff_location_id IS NULL
            AS bad_required_ids
    FROM (
        SELECT
            vendorid AS vendor_id,
            tpep_pickup_datetime AS pickup_datetime,
            tpep_dropoff_datetime AS dropoff_datetime,
            store_and_fwd_flag,
            pulocationid AS pickup_location_id,
            dolocationid AS dropoff_location_id,
            payment_type AS payment_type_id,
            TRY_CAST(ratecodeid::VARCHAR AS DECIMAL(18, 4)) AS ratecode_id,
            TRY_CAST(COLUMNS('_count|_distance|_amount|extra|_tax|_surcharge|_fee')::VARCHAR AS DECIMAL(18, 4)),
            {more}
        FROM {table}
    )
)"""

_JANUARY_LOAD_MONTH = "DATE '2024-01-01' AS load_month"

FILE_CTES = f"""
rows_of_file AS ({_ROWS_TEMPLATE.format(table="raw_trips", more=_JANUARY_LOAD_MONTH)}),
trips AS (FROM rows_of_file WHERE valid)"""

FEED_CTES = f"""
rows_of_feed AS ({_ROWS_TEMPLATE.format(table="trip_feed", more=f"{_JANUARY_LOAD_MONTH}, record_id, received_at, source_file")}),
feed_trips AS (FROM rows_of_feed WHERE valid)"""

ARCHIVE_CTES = f"""
rows_of_archive AS ({_ROWS_TEMPLATE.format(table="trip_archive", more="date_trunc('month', file_month)::DATE AS load_month")}),
archive_trips AS (FROM rows_of_archive WHERE valid)"""

NULL_MARKERS = """(
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA',
    'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)"""

ZONE_ATTRIBUTES = ", ".join(
    f"if({column} NOT IN {NULL_MARKERS}, {column}, 'Unknown') AS {column}"
    for column in ("borough", "zone", "service_zone")
)

ZONES_CTE = f"""
zones AS (
    FROM (SELECT locationid AS location_id, {ZONE_ATTRIBUTES} FROM zone_lookup)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY borough, zone, service_zone) = 1
)"""

LOCATIONS_CTE = """
locations AS (
    SELECT location_id, coalesce(COLUMNS(['borough', 'zone', 'service_zone']), 'Unknown')
    FROM (SELECT DISTINCT unnest([pickup_location_id, dropoff_location_id]) AS location_id FROM rows_of_file)
    LEFT JOIN zones USING (location_id)
    WHERE location_id IS NOT NULL
)"""

STAGED_COLUMNS = """
    vendor_id, pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime, passenger_count,
    trip_distance, ratecode_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type_id,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, airport_fee"""

ROUTE = "pickup_location_id, dropoff_location_id"
IDENTITY = f"vendor_id, pickup_datetime, dropoff_datetime, {ROUTE}"
FINGERPRINT = f"{IDENTITY}, payment_type_id, passenger_count, trip_distance, fare_amount, total_amount"

TOTALS = "count(*) AS trips_count, sum(total_amount)::DECIMAL(28, 4) AS total_revenue"
AVERAGES = """
    avg(total_amount) AS avg_trip_amount, avg(trip_distance) AS avg_trip_distance,
    avg(trip_duration_minutes) AS avg_trip_duration_minutes"""

RULES = (
    "time_order",
    "period",
    "distance",
    "total_amount",
    "passengers",
    "required_ids",
)
FAILURE_COUNTS = ", ".join(
    f"count(*) FILTER (bad_{rule}) AS failed_{rule}" for rule in RULES
)

VENDOR_NAME = """
    CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
    ELSE 'Unknown vendor ' || vendor_id END AS vendor_name"""
PAYMENT_TYPE_NAME = """
    CASE payment_type_id WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute'
    WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Other' END AS payment_type_name"""

# Row counts and key ranges of a star schema built from `{rows}`.
STAR_KEY_RANGES = """
SELECT 'fact_trips' AS table_name, count(*) AS row_count, min(1::BIGINT) AS min_key, nullif(count(*), 0) AS max_key
FROM {rows} WHERE valid
UNION ALL
SELECT 'dim_date', count(DISTINCT id), min(id), max(id)
FROM (SELECT unnest([pickup_date_id, dropoff_date_id]) AS id FROM {rows} WHERE valid)
UNION ALL
SELECT 'dim_vendor', count(DISTINCT vendor_id), min(vendor_id), max(vendor_id) FROM {rows}
UNION ALL
SELECT 'dim_payment_type', count(DISTINCT payment_type_id), min(payment_type_id), max(payment_type_id) FROM {rows}
UNION ALL
SELECT 'dim_location', count(DISTINCT id), min(id), max(id)
FROM (SELECT unnest([pickup_location_id, dropoff_location_id]) AS id FROM {rows})"""
