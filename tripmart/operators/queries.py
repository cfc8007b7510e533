"""Queries that apply the table operators to a data directory. Each function takes (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.columns import nullify_empty_strings, select_star
from tripmart.operators.deduplication import deduplicate
from tripmart.operators.reshaping import pivot, unpivot
from tripmart.operators.series import date_spine, generate_series
from tripmart.operators.unions import union_relations
from tripmart.operators.values import column_values, list_column_values
from tripmart.sources.datasets import read_table


def record_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the integers from 1 to the row count of `raw_trips`."""
    return generate_series(spark, read_table(spark, data_dir, "raw_trips").count())


def shift_log_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly date spine from the earliest shift start up to, but excluding, the hour of the latest."""
    start, end = (
        read_table(spark, data_dir, "cab_shifts")
        .agg(F.min("started_at"), F.max("started_at"))
        .first()
    )
    return date_spine(spark, "hour", start, end)


def anonymous_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cab registry without plates and remarks, with columns renamed to avoid name collisions."""
    records = read_table(spark, data_dir, "cab_records")
    return select_star(
        records,
        exclude=["REMARKS", "Plate", "no_such_column"],
        prefix="reg_",
        suffix="_raw",
    )


def registry_without_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cab registry with empty strings replaced by null."""
    return nullify_empty_strings(read_table(spark, data_dir, "cab_records"))


def current_cab_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each cab."""
    newest_first = [F.desc_nulls_last("updated_at"), F.desc("record_id")]
    return deduplicate(
        read_table(spark, data_dir, "cab_records"), ["cab_id"], newest_first
    )


def commonest_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 dropoff zones by number of paid raw trips."""
    return column_values(
        read_table(spark, data_dir, "raw_trips"),
        "dolocationid",
        where="total_amount > 0",
        limit=25,
    )


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per pickup zone, pivoted on the six standard payment types."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    return pivot(
        raw_trips, ["pulocationid"], "payment_type", range(1, 7), prefix="payment_"
    )


def discovered_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per pickup zone, pivoted on the payment types found in the data, most frequent first.

    Null payment types also get a column, so each zone's counts sum to its total number of trips.
    """
    raw_trips = read_table(spark, data_dir, "raw_trips")
    payment_types = list_column_values(spark, raw_trips, "payment_type")
    return pivot(
        raw_trips, ["pulocationid"], "payment_type", payment_types, prefix="payment_"
    )


def fleet_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cabs per model year, pivoted on fuel type."""
    return pivot(
        read_table(spark, data_dir, "cab_records"),
        ["model_year"],
        "fuel_type",
        ["Hybrid", "Plug-in Hybrid", "Electric", "Pet%"],
        comparison="ilike",
        aggregate="count",
        distinct=True,
        then_value=F.col("cab_id"),
        else_value=None,
        prefix="cabs ",
        clean_names=True,
    )


def takings_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the raw `total_amount` per source month, pivoted on the two standard vendors."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    amount = F.coalesce("total_amount", F.lit(0.0))
    return pivot(
        raw_trips,
        ["source_month"],
        "vendorid",
        [1, 2],
        then_value=amount,
        prefix="vendor_",
        suffix="_total",
    )


def paid_records_of_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union selected columns of paid trips from the raw, landing and reissued tables, whose schemas differ."""
    return union_relations(
        {
            name: read_table(spark, data_dir, name)
            for name in ("raw_trips", "landing_typed", "reissued_trips")
        },
        include=[
            "vendorid",
            "passenger_count",
            "payment_type",
            "total_amount",
            "airport_fee",
            "source_month",
            "cordon_fee",
        ],
        column_types={"payment_type": "string"},
        where="total_amount > 0",
    )


def registry_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cab registry to one row per record and field, with values cast to strings."""
    records = read_table(spark, data_dir, "cab_records")
    return unpivot(
        records, keep=["record_id", "cab_id"], remove=["updated_at", "remarks"]
    )


def shift_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the shift log's odometer and receipt counters to one row per shift and counter."""
    shifts = read_table(spark, data_dir, "cab_shifts")
    drop_cols = ["cab_id", "shift_no", "started_at", "ended_at"]
    return unpivot(
        shifts,
        ["shift_id"],
        drop_cols,
        cast_to="bigint",
        field_name="counter",
        value_name="reading",
    )
