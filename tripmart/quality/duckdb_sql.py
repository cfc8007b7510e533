"""Independent DuckDB SQL reference implementations of `queries` over the input tables, used by the tests."""

from tripmart.plans.duckdb_sql import STAGED_TRIPS

_ORIGINALS = "(FROM raw_trips SEMI JOIN reissued_trips USING (source_month))"

GRADED_SOURCE_CHECKS = """
SELECT check_name, failures::BIGINT AS failures,
    CASE WHEN failures > error_above THEN 'error' WHEN failures > warn_above THEN 'warn' ELSE 'pass' END
        AS status
FROM (VALUES
    ('card_tips', 0, 1000, (SELECT count(*) FROM raw_trips WHERE payment_type = 1 AND tip_amount < 0)),
    ('known_zones', 0, NULL, (SELECT count(dolocationid) FROM raw_trips
                              ANTI JOIN zones ON dolocationid = location_id)),
    ('open_shifts', 500, 5000, (SELECT count(*) - count(ended_at) FROM cab_shifts)),
    ('shift_ids', 0, 0, (SELECT count(*) FROM (SELECT 1 FROM cab_shifts GROUP BY shift_id HAVING count(*) > 1))),
    ('request_ids', 0, 0,
        (SELECT count(*) FROM (SELECT 1 FROM ride_requests GROUP BY request_id HAVING count(*) > 1))),
    ('reissue_counts', 0, 10, (SELECT ifnull(sum(abs(a.n - b.n)), 0)
        FROM (SELECT source_month, count(*) AS n FROM raw_trips GROUP BY ALL) a
        JOIN (SELECT source_month, count(*) AS n FROM reissued_trips GROUP BY ALL) b USING (source_month)))
) AS checks (check_name, warn_above, error_above, failures)
"""

SHARED_TRIP_IDS = f"""
SELECT trip_id AS unique_field, count(*) AS n_records FROM ({STAGED_TRIPS}) GROUP BY ALL HAVING n_records > 1
"""

UNKNOWN_CODES = f"""
SELECT column_name, value_field, count(*) AS n_records
FROM ({STAGED_TRIPS}) UNPIVOT (value_field FOR column_name IN (vendor_id, payment_type))
WHERE value_field NOT BETWEEN 1 AND IF(column_name = 'vendor_id', 2, 6) GROUP BY ALL
"""

RECORDS_WITHOUT_PICKUP_ZONE = "FROM raw_trips WHERE pulocationid IS NULL"

IMPOSSIBLE_TIPS = "FROM raw_trips WHERE tip_amount NOT BETWEEN 0 AND total_amount"

TOTALS_THAT_DO_NOT_ADD_UP = """
FROM raw_trips WHERE abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
    + improvement_surcharge + congestion_surcharge + airport_fee)) >= 0.005
"""

BLANK_OPERATOR_NAMES = """
SELECT record_id, length(operator_name) = 0 AS empty_untrimmed FROM cab_records
WHERE regexp_full_match(operator_name, ' *')
"""

FORBIDDEN_TARIFFS = "SELECT DISTINCT ratecodeid AS value_field FROM raw_trips WHERE ratecodeid IN (0, 6, 98, 99)"

REPEATED_TRIP_ID_FIELDS = """
SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid FROM raw_trips
GROUP BY ALL HAVING count(*) > 1
"""

RIDES_BY_UNLICENSED_CABS = """
SELECT cab_id AS id, NULL::BIGINT AS right_id
FROM ride_requests ANTI JOIN (FROM cab_records WHERE licence_status = 'active') USING (cab_id)
WHERE outcome = 'completed' AND cab_id IS NOT NULL
"""

VENDORS_WITHOUT_PASSENGER_COUNTS = """
SELECT source_month, vendorid, count(passenger_count) AS filler_column FROM raw_trips
GROUP BY ALL HAVING filler_column = 0
"""

CONSTANT_PASSENGER_COUNTS = """
SELECT vendorid, pulocationid, count(DISTINCT passenger_count) AS filler_column FROM raw_trips
GROUP BY ALL HAVING filler_column = 1
"""

SPARSE_PASSENGER_COUNTS = """
SELECT source_month, vendorid, count(passenger_count) / count(*) AS not_null_proportion FROM raw_trips
GROUP BY ALL HAVING 20 * count(passenger_count) < 19 * count(*)
"""

IDLE_CABS = """
SELECT *, most_recent < TIMESTAMP '2025-06-01' AS stale_by_date
FROM (SELECT cab_id, max(ended_at) AS most_recent, TIMESTAMP '2025-06-01 22:00:00' AS threshold
      FROM cab_shifts GROUP BY cab_id)
WHERE most_recent < threshold
"""


def _paired_counts_sql(
    table_a: str, table_b: str, zone_column: str, measures: str
) -> str:
    return f"""
    SELECT a.source_month AS source_month_a, b.source_month AS source_month_b,
        a.{zone_column} AS {zone_column}_a, b.{zone_column} AS {zone_column}_b, {measures}
    FROM (SELECT source_month, {zone_column}, count(*) AS n FROM {table_a} GROUP BY ALL) a
    FULL JOIN (SELECT source_month, {zone_column}, count(*) AS n FROM {table_b} GROUP BY ALL) b
        ON a.source_month = b.source_month AND a.{zone_column} = b.{zone_column}
    """


REISSUE_ROW_COUNTS = _paired_counts_sql(
    _ORIGINALS,
    "reissued_trips",
    "pulocationid",
    "a.n AS count_a, b.n AS count_b, abs(a.n - b.n) AS diff_count",
)

REISSUE_GROWTH = _paired_counts_sql(
    "reissued_trips",
    _ORIGINALS,
    "dolocationid",
    """a.n AS count_our_model, b.n AS count_comparison_model,
    CASE sign(a.n - b.n) WHEN 1 THEN a.n - b.n WHEN 0 THEN 1 ELSE 0 END AS row_count_delta""",
)


def _round_to_cents_sql(column: str) -> str:
    return f"ifnull(round(TRY_CAST({column}::VARCHAR AS DECIMAL(38, 6)), 2)::VARCHAR::DOUBLE, {column}) AS {column}"


_COMPARED_COLUMNS = f"""
    source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    {_round_to_cents_sql("trip_distance")}, pulocationid, dolocationid, payment_type,
    {_round_to_cents_sql("fare_amount")}, {_round_to_cents_sql("tip_amount")}, {_round_to_cents_sql("total_amount")}
"""

REISSUE_DIFFERENCES = f"""
WITH original AS (SELECT {_COMPARED_COLUMNS} FROM {_ORIGINALS}), reissue AS (SELECT {_COMPARED_COLUMNS} FROM reissued_trips)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM original EXCEPT FROM reissue)
UNION ALL SELECT 'b_minus_a', * FROM (FROM reissue EXCEPT FROM original)
"""

REISSUE_ZONE_FREQUENCIES = f"""
SELECT pulocationid, num_rows FROM (
    SELECT pulocationid, count(*) AS num_rows FROM {_ORIGINALS} GROUP BY ALL
    UNION ALL SELECT pulocationid, count(*) FROM reissued_trips GROUP BY ALL
) GROUP BY ALL HAVING count(*) = 1
"""

REQUEST_ID_BREAKS = """
SELECT request_id, lag(request_id) OVER (ORDER BY request_id) AS previous_request_id FROM ride_requests
QUALIFY request_id::HUGEINT - previous_request_id != 1
"""

ZONE_DAY_BREAKS = """
SELECT *, lag(pickup_date) OVER (PARTITION BY pulocationid ORDER BY pickup_date) AS previous_pickup_date
FROM (SELECT DISTINCT pulocationid, make_timestamp(tpep_pickup_datetime)::DATE AS pickup_date FROM raw_trips)
QUALIFY pickup_date - previous_pickup_date > 1
"""

_OPERATOR_NAMES = {"<": "less_than", "<=": "less_than_or_equal_to", "=": "equal_to"}


def _invalid_ranges_sql(
    lower_bound: str, upper_bound: str, per_cab: bool, length: str, gap: str
) -> str:
    length_check = f"lower_bound_{_OPERATOR_NAMES[length]}_upper_bound"
    gap_check = f"upper_bound_{_OPERATOR_NAMES[gap]}_next_lower_bound"
    return f"""
    SELECT {"cab_id AS partition_by_col," if per_cab else ""} {lower_bound} AS lower_bound, {upper_bound} AS upper_bound,
        lead({lower_bound}) OVER in_order AS next_lower_bound, lead(false, 1, true) OVER in_order AS is_last_record,
        ({lower_bound} {length} {upper_bound}) IS TRUE AS {length_check},
        ifnull({upper_bound} {gap} next_lower_bound, is_last_record) AS {gap_check}
    FROM cab_shifts
    WINDOW in_order AS ({"PARTITION BY cab_id" if per_cab else ""} ORDER BY {lower_bound} NULLS LAST, {upper_bound} NULLS LAST)
    QUALIFY NOT {length_check} OR NOT {gap_check}
    """


OVERLAPPING_SHIFTS = _invalid_ranges_sql(
    "started_at", "ended_at", per_cab=True, length="<", gap="<="
)
SHARED_RECEIPT_NUMBERS = _invalid_ranges_sql(
    "receipt_from", "receipt_to", per_cab=False, length="<=", gap="<"
)
ODOMETER_JUMPS = _invalid_ranges_sql(
    "odometer_start", "odometer_end", per_cab=True, length="<=", gap="="
)

# `known_zones` stores one row per unknown zone and `reissue_counts` one per compared month; the rest, one per failure.
STORED_SOURCE_FAILURES = f"""
SELECT 'failed_' || check_name AS table_name,
    CASE check_name
        WHEN 'known_zones' THEN (
            SELECT count(DISTINCT dolocationid) FROM raw_trips WHERE dolocationid NOT IN (SELECT location_id FROM zones)
        )
        WHEN 'reissue_counts' THEN (
            SELECT count(DISTINCT source_month) FROM (FROM raw_trips UNION ALL FROM reissued_trips)
        )
        ELSE failures END AS row_count
FROM ({GRADED_SOURCE_CHECKS}) WHERE failures > 0
"""
