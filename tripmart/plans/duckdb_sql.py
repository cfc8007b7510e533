"""Independent DuckDB SQL implementations of `queries` over the input tables, used as test oracles."""

from tripmart.sources.duckdb_sql import RAW_COLUMN_LIST

DURATION_MINUTES = """date_diff(
    'minute',
    date_trunc('minute', make_timestamp(tpep_pickup_datetime)),
    date_trunc('minute', make_timestamp(tpep_dropoff_datetime))
)"""


def judged(source: str) -> str:
    """Build SQL that adds each record's dedup rank, copy count, duration in minutes and first validation failure."""
    return f"""
    SELECT {RAW_COLUMN_LIST},
        row_number() OVER (copies ORDER BY
            total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
            pulocationid NULLS LAST, dolocationid NULLS LAST, payment_type NULLS LAST) AS place,
        count(*) OVER copies AS copies,
        {DURATION_MINUTES} AS minutes,
        CASE WHEN len(list_filter([vendorid, minutes, passenger_count, trip_distance, pulocationid,
                                   dolocationid, fare_amount, tip_amount, total_amount],
                                  lambda v: v IS NULL)) > 0 THEN 'missing_value'
             WHEN least(fare_amount, tip_amount, total_amount) < 0 THEN 'negative_amount'
             WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'bad_order'
             WHEN minutes > 599 THEN 'too_long'
             WHEN trip_distance NOT BETWEEN 0.1 AND 100 THEN 'bad_distance' END AS fault
    FROM {source}
    WINDOW copies AS (PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                                   passenger_count, trip_distance)
    """


_TYPED_COLUMNS = """
    md5(array_to_string(list_transform([vendorid, tpep_pickup_datetime, pulocationid, dolocationid],
        lambda v: coalesce(v::VARCHAR, '_surrogate_key_null_')), '-')) AS trip_id,
    vendorid AS vendor_id,
    make_timestamp(tpep_pickup_datetime) AS pickup_datetime,
    make_timestamp(tpep_dropoff_datetime) AS dropoff_datetime,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type
"""
_TIP_PERCENTAGE = "IF(total_amount - tip_amount > 0, 100 * tip_amount / (total_amount - tip_amount), 0)"
_SPEED_MPH = "IF(minutes > 0, trip_distance / (minutes / 60), 0)"


def build_staging_sql(source: str) -> str:
    return f"""
    SELECT {_TYPED_COLUMNS}, minutes AS trip_duration_minutes,
        hour(pickup_datetime) AS pickup_hour, day(pickup_datetime) AS pickup_day,
        month(pickup_datetime) AS pickup_month, year(pickup_datetime) AS pickup_year,
        {_TIP_PERCENTAGE} AS tip_percentage, {_SPEED_MPH} AS average_speed_mph
    FROM ({judged(source)}) WHERE place = 1 AND fault IS NULL
    """


def build_fact_sql(source: str) -> str:
    return f"""
    SELECT * EXCLUDE (pickup_hour, pickup_day, pickup_month, pickup_year, tip_percentage), tip_percentage,
        ['Court (< 1 mile)', 'Moyen (1-5 miles)', 'Long (5-10 miles)', 'Très Long (> 10 miles)']
            [1 + (trip_distance > 1)::INT + (trip_distance > 5)::INT + (trip_distance > 10)::INT]
            AS distance_category,
        ['Nuit', 'Rush Matinal', 'Journée', 'Rush Soir', 'Soirée']
            [1 + len(list_filter([6, 10, 16, 20], lambda opens: pickup_hour >= opens))] AS time_of_day,
        IF(dayname(pickup_datetime) IN ('Saturday', 'Sunday'), 'Weekend', 'Semaine') AS day_type
    FROM ({build_staging_sql(source)})
    """


def build_daily_summary_sql(source: str) -> str:
    return f"""
    SELECT pickup_datetime::DATE::TIMESTAMP AS trip_date, count(*) AS total_trips,
        avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue
    FROM ({build_staging_sql(source)}) GROUP BY ALL
    """


RAW_AND_REISSUED = "(FROM raw_trips UNION ALL FROM reissued_trips)"

STAGED_TRIPS = build_staging_sql("raw_trips")
FACT_TRIPS = build_fact_sql("raw_trips")
MERGED_FACT_TRIPS = build_fact_sql(RAW_AND_REISSUED)
DAILY_SUMMARY = build_daily_summary_sql("raw_trips")

HOURLY_PATTERNS = f"""
SELECT hour(pickup_datetime) AS pickup_hour, time_of_day, count(*) AS hourly_demand,
    avg(average_speed_mph) AS avg_speed, avg(total_amount) AS hourly_revenu,
    avg(fare_amount) AS avg_fare_per_trip
FROM ({FACT_TRIPS}) GROUP BY ALL
"""

ZONE_ANALYSIS = f"""
SELECT pickup_location_id AS pickup_zone, count(*) AS total_departures,
    avg(total_amount) AS avg_ticket_price, avg(tip_percentage) AS avg_tip_ptc,
    avg(trip_distance) AS avg_trip_distance
FROM ({STAGED_TRIPS}) GROUP BY ALL
"""

MONTHLY_TRIPS = f"SELECT pickup_year, pickup_month, count(*) AS total_trips FROM ({STAGED_TRIPS}) GROUP BY ALL"

MODEL_SIZES = f"""
WITH sizes AS (
    SELECT count(*) AS trips, count(DISTINCT pickup_datetime::DATE) AS days,
        count(DISTINCT pickup_hour) AS hours, count(DISTINCT pickup_location_id) AS zones
    FROM ({STAGED_TRIPS})
)
SELECT unnest(['stg_trips', 'fact_trips', 'daily_summary', 'hourly_patterns', 'zone_analysis']) AS model,
    IF(model = 'stg_trips', 'staging', 'final') AS layer,
    IF(model = 'stg_trips', 'view', 'table') AS stored_as,
    unnest([trips, trips, days, hours, zones]) AS row_count, trips
FROM sizes
"""

MART_SIZES = f"SELECT model, row_count FROM ({MODEL_SIZES}) WHERE layer = 'final'"

SUMMARY_POSITIONS = f"""
SELECT 'daily_summary' AS model, row_number() OVER (ORDER BY trip_date DESC) AS position,
    trip_date::VARCHAR AS row_key FROM ({DAILY_SUMMARY})
UNION ALL
SELECT 'hourly_patterns', row_number() OVER (ORDER BY pickup_hour), pickup_hour::VARCHAR
FROM ({HOURLY_PATTERNS})
UNION ALL
SELECT 'zone_analysis', row_number() OVER (ORDER BY -total_departures, pickup_zone), pickup_zone::VARCHAR
FROM ({ZONE_ANALYSIS})
"""

ASSERTION_FAILURES = f"""
WITH trips AS ({STAGED_TRIPS}), days AS ({DAILY_SUMMARY}), hours AS ({HOURLY_PATTERNS}),
    departures AS ({ZONE_ANALYSIS}),
    shared_ids AS (SELECT trip_id FROM trips GROUP BY ALL HAVING count(*) > 1)
SELECT *, IF(failures = 0, 'pass', 'fail') AS status FROM (VALUES
    ('stg_trips', 'trip_id', 'unique', (SELECT count(*) FROM shared_ids)),
    ('stg_trips', 'trip_id', 'not_null', (SELECT count(*) - count(trip_id) FROM trips)),
    ('stg_trips', 'vendor_id', 'not_null', (SELECT count(*) - count(vendor_id) FROM trips)),
    ('stg_trips', 'vendor_id', 'accepted_values',
        (SELECT count(DISTINCT vendor_id) FROM trips WHERE vendor_id NOT BETWEEN 1 AND 2)),
    ('stg_trips', 'payment_type', 'accepted_values',
        (SELECT count(DISTINCT payment_type) FROM trips WHERE payment_type NOT BETWEEN 1 AND 6)),
    ('stg_trips', 'pickup_datetime', 'not_null', (SELECT count(*) - count(pickup_datetime) FROM trips)),
    ('fact_trips', 'trip_id', 'unique', (SELECT count(*) FROM shared_ids)),
    ('fact_trips', 'trip_id', 'not_null', (SELECT count(*) - count(trip_id) FROM trips)),
    ('daily_summary', 'trip_date', 'unique', (SELECT count(*) - count(DISTINCT trip_date) FROM days)),
    ('daily_summary', 'trip_date', 'not_null', (SELECT count(*) - count(trip_date) FROM days)),
    ('zone_analysis', 'pickup_zone', 'unique',
        (SELECT count(*) - count(DISTINCT pickup_zone) FROM departures)),
    ('zone_analysis', 'pickup_zone', 'not_null', (SELECT count(*) - count(pickup_zone) FROM departures)),
    ('hourly_patterns', 'pickup_hour', 'not_null', (SELECT count(*) - count(pickup_hour) FROM hours)),
    ('hourly_patterns', 'pickup_hour', 'accepted_values',
        (SELECT count(*) FROM hours WHERE pickup_hour NOT BETWEEN 0 AND 23))
) AS assertions (model, column_name, check_name, failures)
"""

BUILDS_BY_POLICY = f"""
WITH graded AS (
    SELECT policy, model, count(*) FILTER (failures > 0) AS failed,
        bool_or(failures > 0 AND (policy = 'strict' OR check_name = 'not_null')) AS errs
    FROM (SELECT *, unnest(['strict', 'lenient']) AS policy FROM ({ASSERTION_FAILURES})) GROUP BY ALL
), gated AS (
    SELECT *, model != 'stg_trips' AND bool_or(errs AND model = 'stg_trips') OVER (PARTITION BY policy)
        AS skipped
    FROM graded JOIN ({MODEL_SIZES}) USING (model)
)
SELECT policy, model,
    CASE WHEN skipped THEN 'skipped' WHEN errs THEN 'error' WHEN failed > 0 THEN 'warn' ELSE 'pass' END
        AS status,
    IF(skipped, NULL, failed) AS failed_assertions, IF(skipped, NULL, row_count) AS row_count
FROM gated
"""

_VALIDATED_RECORDS = f"({judged('raw_trips')})"

REJECTED_RECORDS = f"""
SELECT {RAW_COLUMN_LIST}, IF(place > 1, 'duplicate', fault) AS reason FROM {_VALIDATED_RECORDS} WHERE reason IS NOT NULL
"""
TRIPS_WITH_COPY_COUNTS = (
    f"SELECT {RAW_COLUMN_LIST}, copies FROM {_VALIDATED_RECORDS} WHERE place = 1"
)
TYPED_TRIPS = f"SELECT {_TYPED_COLUMNS} FROM {_VALIDATED_RECORDS} WHERE place = 1"
VALID_RAW_RECORDS = (
    f"SELECT {RAW_COLUMN_LIST} FROM {_VALIDATED_RECORDS} WHERE fault IS NULL"
)

RECORD_DURATIONS = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {DURATION_MINUTES} AS trip_duration_minutes FROM raw_trips
"""
RECORD_CALENDAR_PARTS = """
SELECT tpep_pickup_datetime, hour(pickup) AS pickup_hour, day(pickup) AS pickup_day,
    month(pickup) AS pickup_month, year(pickup) AS pickup_year
FROM (SELECT *, make_timestamp(tpep_pickup_datetime) AS pickup FROM raw_trips)
"""
RECORD_TIP_PERCENTAGES = f"SELECT tip_amount, total_amount, {_TIP_PERCENTAGE} AS tip_percentage FROM raw_trips"
RECORD_SPEEDS = f"""
SELECT trip_distance, minutes AS trip_duration_minutes, {_SPEED_MPH} AS average_speed_mph FROM {_VALIDATED_RECORDS}
"""

TRIPS_BY_DISTANCE_CATEGORY = f"""
SELECT distance_category, count(*) AS total_trips,
    min(trip_distance) AS min_miles, max(trip_distance) AS max_miles
FROM ({FACT_TRIPS}) GROUP BY ALL
"""
TRIPS_BY_TIME_OF_DAY = f"""
SELECT time_of_day, count(*) AS total_trips,
    min(hour(pickup_datetime)) AS min_hour, max(hour(pickup_datetime)) AS max_hour
FROM ({FACT_TRIPS}) GROUP BY ALL
"""
TRIPS_BY_DAY_TYPE = f"""
SELECT day_type, count(*) AS total_trips,
    min(isodow(pickup_datetime)) AS min_weekday, max(isodow(pickup_datetime)) AS max_weekday
FROM ({FACT_TRIPS}) GROUP BY ALL
"""

_LATEST_EDITIONS = """(
    FROM reissued_trips UNION ALL FROM raw_trips WHERE source_month NOT IN (SELECT source_month FROM reissued_trips)
)"""
_TRIP_KEY = (
    "vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance"
)
_TRIP_COLUMNS = """trip_id, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type"""

REISSUE_CHANGES = f"""
WITH earlier AS (SELECT {_TRIP_COLUMNS} FROM ({STAGED_TRIPS})),
    later AS (SELECT {_TRIP_COLUMNS} FROM ({build_staging_sql(_LATEST_EDITIONS)}))
SELECT IF(earlier.trip_id IS NULL, 'insert', 'update') AS change_type, changed.*, earlier.total_amount AS total_before
FROM (FROM later EXCEPT FROM earlier) changed LEFT JOIN earlier USING ({_TRIP_KEY})
UNION ALL
SELECT 'delete', *, total_amount FROM earlier ANTI JOIN later USING ({_TRIP_KEY})
"""

STAR_TRIPS = f"""
SELECT {_TRIP_KEY}, total_amount,
    IF(year(pickup_datetime) IN (2024, 2025), strftime(pickup_datetime, '%Y%m%d')::BIGINT, -1) AS date_key,
    IF(date_key > 0, isodow(pickup_datetime), NULL) AS iso_weekday,
    md5(pickup_location_id::VARCHAR) AS pickup_zone_key, origin.borough AS pickup_borough,
    origin.location_id IS NULL AS pickup_zone_inferred,
    md5(dropoff_location_id::VARCHAR) AS dropoff_zone_key, destination.borough AS dropoff_borough,
    destination.location_id IS NULL AS dropoff_zone_inferred
FROM ({STAGED_TRIPS})
LEFT JOIN zones origin ON origin.location_id = pickup_location_id
LEFT JOIN zones destination ON destination.location_id = dropoff_location_id
"""

CAB_HISTORY = """
WITH counted AS (
    SELECT *, [plate, operator_name, licence_status, home_zone::VARCHAR] AS details
    FROM cab_records WHERE cab_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY cab_id, updated_at)
), starts AS (
    FROM counted QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY cab_id ORDER BY updated_at)
)
SELECT cab_id, row_number() OVER cab AS period_no, updated_at AS valid_from, lead(updated_at) OVER cab AS valid_to,
    record_id, plate, operator_name, licence_status, home_zone
FROM starts WINDOW cab AS (PARTITION BY cab_id ORDER BY updated_at)
"""

DAILY_NET_REVENUE = f"""
WITH clean AS ({STAGED_TRIPS}), refunds AS (
    SELECT vendorid AS vendor_id, make_timestamp(tpep_pickup_datetime) AS pickup_datetime,
        make_timestamp(tpep_dropoff_datetime) AS dropoff_datetime, passenger_count, trip_distance,
        max(abs(total_amount)) AS amount
    FROM raw_trips WHERE total_amount < 0 GROUP BY ALL
), entries AS (
    SELECT pickup_datetime, 'trip' AS kind, total_amount AS amount FROM clean
    UNION ALL SELECT pickup_datetime, 'matched', amount FROM refunds SEMI JOIN clean USING ({_TRIP_KEY})
    UNION ALL SELECT pickup_datetime, 'unmatched', amount FROM refunds ANTI JOIN clean USING ({_TRIP_KEY})
)
SELECT pickup_datetime::DATE::TIMESTAMP AS trip_date,
    count(*) FILTER (kind = 'trip') AS total_trips, sum(IF(kind = 'trip', amount, 0)) AS gross_revenue,
    count(*) FILTER (kind = 'matched') AS refunded_trips, sum(IF(kind = 'matched', amount, 0)) AS refunded_amount,
    gross_revenue - refunded_amount AS net_revenue,
    count(*) FILTER (kind = 'unmatched') AS unmatched_refunds,
    sum(IF(kind = 'unmatched', amount, 0)) AS unmatched_amount
FROM entries GROUP BY trip_date
"""

ROUTE_OUTLIERS = f"""
WITH measured AS (
    SELECT {_TRIP_KEY}, pickup_location_id, dropoff_location_id,
        unnest(['total_amount', 'trip_distance', 'average_speed_mph']) AS metric,
        unnest([total_amount, trip_distance, average_speed_mph]) AS value
    FROM ({STAGED_TRIPS})
), routes AS (
    SELECT pickup_location_id, dropoff_location_id, metric, count(*) AS route_values,
        list(value ORDER BY value)[(count(*) + 3) // 4] AS route_q1,
        list(value ORDER BY value)[(3 * count(*) + 3) // 4] AS route_q3
    FROM measured WHERE isfinite(value) GROUP BY ALL HAVING count(*) >= 10
)
SELECT measured.*, IF(value < route_q1, 'low', 'high') AS direction, route_values, route_q1, route_q3
FROM measured JOIN routes USING (pickup_location_id, dropoff_location_id, metric)
WHERE NOT isfinite(value) OR greatest(route_q1 - value, value - route_q3) > 3 * (route_q3 - route_q1) + 0.000001
"""
