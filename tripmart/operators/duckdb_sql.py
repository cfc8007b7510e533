"""Independent DuckDB SQL reference implementations of `queries`, used to compute expected results in tests."""

from tripmart.sources.duckdb_sql import round_to_integer_sql

RECORD_NUMBERS = "SELECT row_number() OVER () AS generated_number FROM raw_trips"

SHIFT_LOG_HOURS = """
SELECT earliest + to_hours(unnest(range(
    date_diff('hour', date_trunc('hour', earliest), date_trunc('hour', latest))))) AS date_hour
FROM (SELECT min(started_at) AS earliest, max(started_at) AS latest FROM cab_shifts)
"""

ANONYMOUS_REGISTRY = r"""
SELECT COLUMNS('(.*)') AS 'reg_\1_raw' FROM (SELECT * EXCLUDE (remarks, plate) FROM cab_records)
"""

REGISTRY_WITHOUT_EMPTY_TEXT = """
SELECT * REPLACE (
    nullif(plate, '') AS plate, nullif(operator_name, '') AS operator_name,
    nullif(licence_status, '') AS licence_status, nullif(fuel_type, '') AS fuel_type,
    nullif(remarks, '') AS remarks
) FROM cab_records
"""

CURRENT_CAB_RECORDS = """
SELECT DISTINCT ON (cab_id) * FROM cab_records ORDER BY cab_id, updated_at DESC NULLS LAST, record_id DESC
"""

COMMONEST_DROPOFF_ZONES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, dolocationid NULLS LAST) AS value_rank,
    dolocationid AS value, count(*) AS n_rows
FROM raw_trips WHERE total_amount > 0 GROUP BY dolocationid ORDER BY value_rank LIMIT 25
"""

PAYMENT_COUNTS = f"""
SELECT pulocationid,
    {", ".join(f"count(*) FILTER (payment_type = {code}) AS payment_{code}" for code in range(1, 7))}
FROM raw_trips GROUP BY ALL
"""

FLEET_BY_FUEL = """
SELECT model_year,
    count(DISTINCT cab_id) FILTER (lower(fuel_type) = 'hybrid') AS cabs_hybrid,
    count(DISTINCT cab_id) FILTER (lower(fuel_type) = 'plug-in hybrid') AS cabs_plug_in_hybrid,
    count(DISTINCT cab_id) FILTER (lower(fuel_type) = 'electric') AS cabs_electric,
    count(DISTINCT cab_id) FILTER (starts_with(lower(fuel_type), 'pet')) AS cabs_pet
FROM cab_records GROUP BY ALL
"""

TAKINGS_BY_VENDOR = """
SELECT source_month, ifnull(sum(total_amount) FILTER (vendorid = 1), 0) AS vendor_1_total,
    ifnull(sum(total_amount) FILTER (vendorid = 2), 0) AS vendor_2_total
FROM raw_trips GROUP BY ALL
"""

PAID_RECORDS_OF_ALL_SOURCES = f"""
SELECT source_relation, vendorid, passenger_count, payment_type::VARCHAR AS payment_type, total_amount,
    airport_fee, source_month, cordon_fee
FROM (
    SELECT 'raw_trips' AS source_relation, * FROM raw_trips
    UNION ALL BY NAME
    SELECT 'landing_typed' AS source_relation, vendorid, payment_type, total_amount, source_month, cordon_fee,
        {round_to_integer_sql("passenger_count")} AS passenger_count
    FROM landing_typed
    UNION ALL BY NAME
    SELECT 'reissued_trips' AS source_relation, * FROM reissued_trips
) WHERE total_amount > 0
"""

REGISTRY_FIELDS = """
FROM (SELECT record_id, cab_id, COLUMNS(* EXCLUDE (record_id, cab_id, updated_at, remarks))::VARCHAR
      FROM cab_records)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (
    plate, operator_name, licence_status, fuel_type, model_year, wheelchair_access, licensed_on, home_zone))
"""

SHIFT_COUNTERS = """
SELECT shift_id, counter, reading FROM cab_shifts
UNPIVOT INCLUDE NULLS (reading FOR counter IN (odometer_start, odometer_end, receipt_from, receipt_to))
"""
