"""Independent DuckDB SQL reference implementations of `queries` over the input tables, used by the tests."""

RAW_COLUMN_LIST = """
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    pulocationid, dolocationid, payment_type, fare_amount, tip_amount, total_amount
"""

_INTEGERS = ("vendorid", "passenger_count", "pulocationid", "dolocationid")
_DOUBLES = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def round_to_integer_sql(expr: str) -> str:
    return f"IF({expr} >= -(2 ** 63) AND {expr} < 2 ** 63, TRY_CAST(round({expr}) AS BIGINT), NULL)"


def _parse_text_sql(name: str) -> str:
    trimmed = f"trim({name}, ' ')"
    if name in _TIMES:
        pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        value = f"epoch_us(try_strptime({trimmed}, '%Y-%m-%d %H:%M:%S'))"
    elif name in _DOUBLES:
        pattern = r"-?\d+(\.\d+)?"
        value = f"TRY_CAST({trimmed} AS DOUBLE)"
    else:
        carry = rf"regexp_matches({trimmed}, '\.[5-9]')::INT * IF({trimmed} LIKE '-%', -1, 1)"
        pattern = r"-?\d+(\.\d+)?"
        value = f"TRY_CAST(TRY_CAST(split_part({trimmed}, '.', 1) AS HUGEINT) + {carry} AS BIGINT)"
    return f"IF(regexp_full_match({trimmed}, '{pattern}'), {value}, NULL)"


_TEXT_COLUMNS = (*_INTEGERS, *_DOUBLES, *_TIMES)
_REJECTION_CONDITIONS = {
    name: f"(t.{name} IS NOT NULL AND {_parse_text_sql(name)} IS NULL)"
    for name in _TEXT_COLUMNS
}

# Both landing tables conformed to the raw schema, with a flag on rows that fail type conversion.
FLAGGED_LANDING_ROWS_SQL = f"""
SELECT source_month, vendorid, pulocationid, dolocationid, payment_type::BIGINT AS payment_type,
    {", ".join(_DOUBLES)}, {", ".join(f"epoch_us({name}) AS {name}" for name in _TIMES)},
    t.passenger_count IS NOT NULL AND {round_to_integer_sql("t.passenger_count")} IS NULL AS rejected,
    {round_to_integer_sql("t.passenger_count")} AS passenger_count
FROM landing_typed t
UNION ALL BY NAME
SELECT source_month, {" OR ".join(_REJECTION_CONDITIONS.values())} AS rejected,
    {", ".join(f"{_parse_text_sql(name)} AS {name}" for name in _TEXT_COLUMNS)}
FROM landing_text t
"""

RAW_TRIP_RECORDS_SQL = f"SELECT {RAW_COLUMN_LIST}, source_month FROM raw_trips"

CONFORMED_LANDING_ROWS_SQL = f"SELECT {RAW_COLUMN_LIST}, source_month FROM ({FLAGGED_LANDING_ROWS_SQL}) WHERE NOT rejected"

REJECTED_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT source_month, '{name}' AS column_name, {name} AS raw_value, count(*) AS n_rows
        FROM landing_text t WHERE {condition} GROUP BY ALL"""
    for name, condition in _REJECTION_CONDITIONS.items()
)
