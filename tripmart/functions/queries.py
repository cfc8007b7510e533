"""Queries that apply the column functions to the tables in a data directory. Each takes (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.arithmetic import (
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from tripmart.functions.geo import haversine_distance
from tripmart.functions.keys import surrogate_key
from tripmart.functions.times import from_epoch_micros
from tripmart.functions.urls import url_host, url_parameter, url_path
from tripmart.sources.datasets import read_table

_RECORD_ID_COLUMNS = ("vendorid", "tpep_pickup_datetime")


def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each raw record's surrogate key and its legacy key, which treats nulls as empty strings."""
    fields = [*_RECORD_ID_COLUMNS, "pulocationid", "dolocationid"]
    return read_table(spark, data_dir, "raw_trips").select(
        *fields,
        surrogate_key(fields).alias("trip_key"),
        surrogate_key(fields, null_marker="").alias("legacy_key"),
    )


def record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw record's pickup and dropoff times to timezone-naive timestamps."""
    return read_table(spark, data_dir, "raw_trips").select(
        *_RECORD_ID_COLUMNS,
        from_epoch_micros("tpep_pickup_datetime").alias("pickup_datetime"),
        from_epoch_micros("tpep_dropoff_datetime").alias("dropoff_datetime"),
    )


def surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each raw record's charges, excluding fare and tip."""
    charges = [
        "extra",
        "mta_tax",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "airport_fee",
    ]
    return read_table(spark, data_dir, "raw_trips").select(
        *_RECORD_ID_COLUMNS, safe_add(charges).alias("surcharges")
    )


def net_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw record's total net of tip, tolls and tax."""
    net_amount = safe_subtract(
        ["total_amount", "tip_amount", "tolls_amount", "mta_tax"]
    )
    return read_table(spark, data_dir, "raw_trips").select(
        *_RECORD_ID_COLUMNS, net_amount.alias("net_amount")
    )


def unit_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw record's fare per mile and per passenger."""
    return read_table(spark, data_dir, "raw_trips").select(
        *_RECORD_ID_COLUMNS,
        safe_divide("fare_amount", "trip_distance").alias("fare_per_mile"),
        safe_divide("fare_amount", "passenger_count").alias("fare_per_passenger"),
    )


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw fares per source month in 20 buckets of width 5, from 3 to 103."""
    bucket = width_bucket("fare_amount", 3.0, 103.0, 20).alias("bucket")
    return (
        read_table(spark, data_dir, "raw_trips")
        .groupBy("source_month", bucket)
        .agg(F.count("*").alias("n_rows"))
    )


def request_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from pickup to dropoff for each ride request."""
    coordinates = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
    distances = (
        haversine_distance(*coordinates, unit).alias(f"distance_{unit}")
        for unit in ("mi", "km")
    )
    return read_table(spark, data_dir, "ride_requests").select("request_id", *distances)


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the referrer host (site or app) of each ride request."""
    return read_table(spark, data_dir, "ride_requests").select(
        "request_id", url_host("referrer_url").alias("host")
    )


def landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the path from each ride request's landing URL."""
    return read_table(spark, data_dir, "ride_requests").select(
        "request_id", url_path("landing_url").alias("path")
    )


def campaign_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the campaign parameters from each ride request's landing URL."""
    values = (
        url_parameter("landing_url", name).alias(name)
        for name in ("utm_source", "utm_campaign", "source")
    )
    return read_table(spark, data_dir, "ride_requests").select("request_id", *values)
