"""Input table schemas and helpers for reading the tables from a data directory.

A data directory holds one Parquet file or directory per table, named `<table>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

# The eleven columns used by loading and staging. Both timestamps are timezone-naive epoch microseconds.
RAW_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "bigint",
    "tpep_dropoff_datetime": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}
RAW_TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
RAW_SCHEMA = (
    ", ".join(f"{name} {dtype}" for name, dtype in RAW_COLUMNS.items())
    + ", source_month string"
)

# The components of a trip's total amount, in the order the meter sums them.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

TRIP_RECORD_SCHEMA = """
    vendorid bigint, tpep_pickup_datetime bigint, tpep_dropoff_datetime bigint, passenger_count bigint,
    trip_distance double, ratecodeid bigint, store_and_fwd_flag string, pulocationid bigint,
    dolocationid bigint, payment_type bigint, fare_amount double, extra double, mta_tax double,
    tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double,
    congestion_surcharge double, airport_fee double, source_month string
"""

SCHEMAS = {
    "raw_trips": TRIP_RECORD_SCHEMA,
    "reissued_trips": TRIP_RECORD_SCHEMA,
    "zones": "location_id bigint, borough string, zone_name string, centre_lat double, centre_lon double",
    "cab_shifts": """
        shift_id bigint, cab_id bigint, shift_no bigint, started_at timestamp_ntz, ended_at timestamp_ntz,
        odometer_start bigint, odometer_end bigint, receipt_from bigint, receipt_to bigint
    """,
    "ride_requests": """
        request_id bigint, requested_at timestamp_ntz, cab_id bigint, pickup_zone bigint,
        quoted_fare double, pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double,
        outcome string, referrer_url string, landing_url string
    """,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
