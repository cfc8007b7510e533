"""Independent DuckDB SQL reference implementations of `queries`, run against the input tables in tests."""


def haversine_miles_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (
        f"sin(radians({lat2} - {lat1}) / 2) ** 2"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2"
    )
    all_finite = " AND ".join(
        f"isfinite({coordinate})" for coordinate in (lat1, lon1, lat2, lon2)
    )
    return (
        f"CASE WHEN {all_finite} THEN 7922 * asin(sqrt(least(1, greatest(0, {h})))) END"
    )


def url_parameter_sql(name: str) -> str:
    return f"nullif(string_split(string_split(landing_url, '{name}=')[2], '&')[1], '')"


HOST_EXPR = """regexp_extract(
    replace(replace(replace(referrer_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '^[^/?]*'
)"""

RECORD_KEYS = """
SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid,
    md5(array_to_string([coalesce(v, '_surrogate_key_null_') FOR v IN fields], '-')) AS trip_key,
    md5(array_to_string([coalesce(v, '') FOR v IN fields], '-')) AS legacy_key
FROM (SELECT *, [vendorid, tpep_pickup_datetime, pulocationid, dolocationid]::VARCHAR[] AS fields
      FROM raw_trips)
"""

RECORD_TIMES = """
SELECT vendorid, tpep_pickup_datetime, make_timestamp(tpep_pickup_datetime) AS pickup_datetime,
    make_timestamp(tpep_dropoff_datetime) AS dropoff_datetime
FROM raw_trips
"""

SURCHARGES = """
SELECT vendorid, tpep_pickup_datetime,
    ifnull(extra, 0) + ifnull(mta_tax, 0) + ifnull(tolls_amount, 0) + ifnull(improvement_surcharge, 0)
        + ifnull(congestion_surcharge, 0) + ifnull(airport_fee, 0) AS surcharges
FROM raw_trips
"""

NET_AMOUNTS = """
SELECT vendorid, tpep_pickup_datetime,
    ifnull(total_amount, 0) - ifnull(tip_amount, 0) - ifnull(tolls_amount, 0) - ifnull(mta_tax, 0)
        AS net_amount
FROM raw_trips
"""

UNIT_FARES = """
SELECT vendorid, tpep_pickup_datetime, fare_amount / nullif(trip_distance, 0) AS fare_per_mile,
    fare_amount / nullif(passenger_count, 0) AS fare_per_passenger
FROM raw_trips
"""

FARE_HISTOGRAM = """
SELECT source_month,
    IF(NOT isnan(fare_amount), len(list_filter(range(3, 104, 5), lambda edge: fare_amount >= edge)), NULL)
        AS bucket,
    count(*) AS n_rows
FROM raw_trips GROUP BY ALL
"""

REQUEST_DISTANCES = f"""
SELECT request_id, {haversine_miles_sql("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")} AS distance_mi,
    distance_mi * 1.60934 AS distance_km
FROM ride_requests
"""

REFERRER_HOSTS = f"SELECT request_id, {HOST_EXPR} AS host FROM ride_requests"

LANDING_PATHS = """
SELECT request_id,
    CASE WHEN rest LIKE '%/%' THEN regexp_extract(rest, '/([^?]*)', 1)
         WHEN rest LIKE '%?%' THEN '' ELSE rest END AS path
FROM (SELECT *, replace(replace(landing_url, 'http://', ''), 'https://', '') AS rest FROM ride_requests)
"""

CAMPAIGN_PARAMETERS = f"""
SELECT request_id, {url_parameter_sql("utm_source")} AS utm_source, {url_parameter_sql("utm_campaign")} AS utm_campaign,
    {url_parameter_sql("source")} AS source
FROM ride_requests
"""
