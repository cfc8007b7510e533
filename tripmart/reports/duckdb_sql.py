"""Independent DuckDB SQL implementations of `queries` over the source tables, giving exact results for the tests."""

from tripmart.functions.duckdb_sql import (
    HOST_EXPR,
    haversine_miles_sql,
    url_parameter_sql,
)
from tripmart.operators.duckdb_sql import CURRENT_CAB_RECORDS
from tripmart.plans.duckdb_sql import (
    DAILY_SUMMARY,
    FACT_TRIPS,
    RAW_AND_REISSUED,
    STAGED_TRIPS,
    build_daily_summary_sql,
)
from tripmart.sources.datasets import CHARGE_COLUMNS, RAW_COLUMNS

DAILY_CALENDAR = f"""
SELECT trip_date::DATE AS calendar_date, ifnull(d.total_trips, 0) AS total_trips,
    ifnull(d.total_revenue, 0) AS total_revenue, avg_distance,
    avg(ifnull(d.total_trips, 0)) OVER (ORDER BY trip_date ROWS 6 PRECEDING) AS trips_7d_mean
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) calendar (trip_date)
LEFT JOIN ({DAILY_SUMMARY}) d USING (trip_date)
"""

SEGMENT_SUMMARY = f"""
SELECT distance_category, time_of_day, day_type, count(*) AS total_trips,
    count(*) / sum(count(*)) OVER () AS trip_share, sum(total_amount) AS total_revenue,
    avg(tip_percentage) AS avg_tip_percentage, avg(average_speed_mph) AS avg_speed
FROM ({FACT_TRIPS}) GROUP BY 1, 2, 3
"""

MONTHLY_ZONE_TREND = f"""
WITH months AS (
    SELECT pickup_location_id AS pickup_zone, make_date(pickup_year, pickup_month, 1) AS month_start,
        count(*) AS total_trips, sum(total_amount) AS total_revenue
    FROM ({STAGED_TRIPS}) GROUP BY ALL
)
SELECT m.*, m.total_revenue / nullif(p.total_revenue, 0) AS vs_previous_month,
    m.total_revenue / nullif(y.total_revenue, 0) AS vs_previous_year
FROM months m
LEFT JOIN months p ON p.pickup_zone = m.pickup_zone AND p.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN months y ON y.pickup_zone = m.pickup_zone AND y.month_start + INTERVAL 1 YEAR = m.month_start
"""

TOP_ROUTES = f"""
SELECT pickup_location_id AS pickup_zone,
    row_number() OVER (PARTITION BY pickup_location_id ORDER BY count(*) DESC, dropoff_location_id)
        AS route_rank,
    dropoff_location_id AS dropoff_zone, count(*) AS total_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS zone_share,
    median(trip_duration_minutes) AS median_minutes
FROM ({STAGED_TRIPS}) GROUP BY pickup_location_id, dropoff_location_id QUALIFY route_rank <= 3
"""

_TRIPS_WITH_ZONES = f"""
({STAGED_TRIPS}) LEFT JOIN zones p ON p.location_id = pickup_location_id
LEFT JOIN zones d ON d.location_id = dropoff_location_id
"""

BOROUGH_FLOWS = f"""
SELECT ifnull(p.borough, 'Unknown') AS pickup_borough, ifnull(d.borough, 'Unknown') AS dropoff_borough,
    count(*) AS total_trips, count(*) FILTER (payment_type = 1) AS card_trips,
    count(*) FILTER (payment_type = 2) AS cash_trips, sum(total_amount) AS total_revenue
FROM {_TRIPS_WITH_ZONES} GROUP BY ALL
"""

ROUTE_DETOURS = f"""
SELECT pickup_location_id AS pickup_zone, dropoff_location_id AS dropoff_zone, count(*) AS total_trips,
    avg(trip_distance) AS avg_distance,
    max({haversine_miles_sql("p.centre_lat", "p.centre_lon", "d.centre_lat", "d.centre_lon")}) AS straight_miles,
    avg_distance / nullif(straight_miles, 0) AS detour_ratio
FROM {_TRIPS_WITH_ZONES} WHERE pickup_location_id != dropoff_location_id GROUP BY 1, 2
"""

LATE_ARRIVALS = r"""
SELECT source_month,
    CASE WHEN regexp_full_match(source_month, '\d{4}-\d\d') THEN date_diff(
        'month', make_timestamp(tpep_pickup_datetime)::DATE, TRY_CAST(source_month || '-01' AS DATE))
    END AS months_late,
    count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS file_share
FROM raw_trips GROUP BY 1, 2
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT source_month, '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
            min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
        FROM raw_trips GROUP BY source_month""" for name in RAW_COLUMNS
)

CHARGE_BREAKDOWN = f"""
SELECT source_month, charge, count(*) FILTER (amount IS NULL) AS n_missing,
    count(*) FILTER (amount > 0) AS n_charged, count(*) FILTER (amount < 0) AS n_refunded,
    ifnull(sum(amount) FILTER (amount > 0), 0) AS charged,
    ifnull(sum(-amount) FILTER (amount < 0), 0) AS refunded, refunded / nullif(charged, 0) AS refund_ratio
FROM (SELECT source_month, charge, IF(isnan(value), NULL, value) AS amount
      FROM raw_trips UNPIVOT INCLUDE NULLS (value FOR charge IN ({", ".join(CHARGE_COLUMNS)})))
GROUP BY 1, 2
"""

RESTATED_DAYS_SQL = f"""
SELECT trip_date, ifnull(b.total_trips, 0) AS trips_before, ifnull(a.total_trips, 0) AS trips_after,
    ifnull(b.total_revenue, 0) AS revenue_before, ifnull(a.total_revenue, 0) AS revenue_after
FROM ({build_daily_summary_sql("(FROM raw_trips WHERE source_month <= '2024-12')")}) b
FULL JOIN ({build_daily_summary_sql(RAW_AND_REISSUED)}) a USING (trip_date)
WHERE trip_date < TIMESTAMP '2025-01-01' AND (trips_before != trips_after
    OR (abs(revenue_after - revenue_before) > 0.005 AND NOT isnan(revenue_after - revenue_before)))
"""

CAB_DIMENSION_SQL = f"""
SELECT cab_id, md5(cab_id || '-' || ifnull(c.plate, '')) AS cab_key, nullif(c.plate, '') AS plate,
    nullif(operator_name, '') AS operator_name, nullif(licence_status, '') AS licence_status,
    borough AS home_borough, (SELECT count(*) FROM cab_shifts s WHERE s.cab_id = c.cab_id) AS shift_count
FROM ({CURRENT_CAB_RECORDS}) c LEFT JOIN zones ON location_id = home_zone WHERE cab_id IS NOT NULL
"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
SELECT {HOST_EXPR} AS referrer_host, {url_parameter_sql("utm_source")} AS utm_source, count(*) AS n_requests,
    count(*) FILTER (outcome = 'completed') AS n_completed, n_completed / n_requests AS completion_rate,
    avg(quoted_fare) FILTER (outcome = 'completed') AS avg_quoted_fare
FROM (SELECT DISTINCT ON (request_id) * FROM ride_requests) GROUP BY 1, 2
"""

FREQUENT_ROUTES_SQL = """
SELECT pulocationid, dolocationid, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY 1, 2
QUALIFY estimated_rows * 1000 >= total_rows
"""

RIDE_FACTS_SQL = """
WITH rides AS (SELECT DISTINCT request_id, requested_at, cab_id, outcome FROM ride_requests),
versioned AS (
    SELECT rides.*, record_id, operator_name, licence_status
    FROM rides LEFT JOIN cab_records ON cab_records.cab_id = rides.cab_id AND updated_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, record_id DESC) = 1
)
SELECT versioned.*, first(shift_id ORDER BY started_at DESC, shift_id DESC) AS shift_id, count(shift_id) AS n_shifts
FROM versioned
LEFT JOIN cab_shifts ON cab_shifts.cab_id = versioned.cab_id AND started_at <= requested_at AND requested_at < ended_at
GROUP BY ALL
"""

HOURLY_TRAFFIC_SQL = f"""
WITH parts AS (
    SELECT hour_start, trip_distance, epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS duration,
        epoch_us(greatest(pickup_datetime, hour_start)) AS begins,
        epoch_us(least(dropoff_datetime, hour_start + INTERVAL 1 HOUR)) AS ends
    FROM (SELECT *, unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
          FROM ({STAGED_TRIPS}))
), peaks AS (
    SELECT hour_start, count(*) AS under_way
    FROM (SELECT DISTINCT hour_start, begins AS instant FROM parts) JOIN parts USING (hour_start)
    WHERE begins <= instant AND instant < ends GROUP BY hour_start, instant
)
SELECT hour_start, count(*) AS n_trips,
    (SELECT max(under_way) FROM peaks WHERE peaks.hour_start = parts.hour_start) AS peak_trips,
    sum(ends - begins) / 60e6 AS occupied_minutes, sum(trip_distance * (ends - begins) / duration) AS miles_driven
FROM parts GROUP BY hour_start
"""

DEMAND_INCIDENTS_SQL = f"""
WITH pickups AS (
    SELECT unnest([pickup_location_id, NULL]) AS zone, pickup_datetime::DATE AS day FROM ({STAGED_TRIPS})
), counts AS (
    SELECT series.zone, calendar.day::DATE AS day, count(pickups.day) AS actual
    FROM (SELECT DISTINCT zone FROM pickups) series
    CROSS JOIN range(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 DAY) calendar(day)
    LEFT JOIN pickups ON pickups.zone IS NOT DISTINCT FROM series.zone AND pickups.day = calendar.day::DATE
    GROUP BY ALL
), judged AS (
    SELECT *, median(actual) OVER (
            PARTITION BY zone, isodow(day) ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)::BIGINT AS expected,
        CASE WHEN day < DATE '2024-02-19' THEN NULL
             WHEN (actual - expected) ** 2 <= 9 * (expected + 1) OR 4 * abs(actual - expected) <= expected THEN NULL
             WHEN actual < expected THEN 'low' ELSE 'high' END AS direction
    FROM counts
), turns AS (
    SELECT *, direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY zone ORDER BY day) AS is_turn FROM judged
), runs AS (
    SELECT *, sum(is_turn::INT) OVER (PARTITION BY zone ORDER BY day) AS run FROM turns
)
SELECT zone AS pickup_zone, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, direction,
    sum(actual)::BIGINT AS actual_trips, sum(expected)::BIGINT AS expected_trips
FROM runs WHERE direction IS NOT NULL GROUP BY zone, run, direction
"""
