"""Data quality queries over the tables in a data directory. Each function takes (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import from_epoch_micros
from tripmart.operators.values import filter_by_matching_values
from tripmart.plans.assertions import KNOWN_PAYMENT_TYPES, KNOWN_VENDORS
from tripmart.plans.queries import clean_trips
from tripmart.plans.staging import TRIP_ID_FIELDS
from tripmart.quality import comparisons, groups, keys, rows, sequences
from tripmart.quality.review import store_failures
from tripmart.quality.suite import Assertion, run_suite
from tripmart.session import create_small_df
from tripmart.sources.datasets import CHARGE_COLUMNS, RAW_COLUMNS, read_table
from tripmart.sources.warehouse import Warehouse

SOURCE_ASSERTIONS = (
    Assertion(
        model="raw_trips",
        check="accepted_range",
        column="tip_amount",
        arguments={"low": 0},
        name="card_tips",
        where="payment_type = 1",
        error_if="> 1000",
    ),
    Assertion(
        model="raw_trips",
        check="relationships",
        column="dolocationid",
        arguments={"other": "zones", "other_column": "location_id"},
        name="known_zones",
        severity="warn",
    ),
    Assertion(
        "cab_shifts",
        "not_null",
        "ended_at",
        name="open_shifts",
        warn_if="> 500",
        error_if="> 5000",
    ),
    Assertion("cab_shifts", "unique", "shift_id", name="shift_ids"),
    Assertion("ride_requests", "unique", "request_id", name="request_ids"),
    Assertion(
        model="raw_trips",
        check="equal_rowcount",
        arguments={"other": "reissued_trips", "group_by": ["source_month"]},
        name="reissue_counts",
        error_if="> 10",
    ),
)


def graded_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source table assertions, each with its own filter, severity and thresholds."""
    report = run_suite(_read_source_tables(spark, data_dir), SOURCE_ASSERTIONS)
    return report.to_frame(spark).select("check_name", "failures", "status")


def stored_source_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write source assertion failures to tables for review and return the row count of each table."""
    tables = _read_source_tables(spark, data_dir)
    failure_tables = store_failures(
        run_suite(tables, SOURCE_ASSERTIONS), tables, Warehouse.scratch(spark).staging
    )
    row_counts = [(name, df.count()) for name, df in failure_tables.items()]
    return create_small_df(spark, row_counts, "table_name string, row_count bigint")


def shared_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip IDs in the cleaned trips."""
    return keys.unique(clean_trips(spark, data_dir), "trip_id")


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor IDs and payment types in the cleaned trips that are not accepted values."""
    accepted_codes = {"vendor_id": KNOWN_VENDORS, "payment_type": KNOWN_PAYMENT_TYPES}
    return keys.accepted_values_by_column(clean_trips(spark, data_dir), accepted_codes)


def records_without_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with a null pickup zone."""
    return rows.not_null(read_table(spark, data_dir, "raw_trips"), "pulocationid")


def impossible_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records whose tip is negative or exceeds the total amount."""
    return rows.accepted_range(
        read_table(spark, data_dir, "raw_trips"),
        "tip_amount",
        low=0,
        high="total_amount",
    )


def totals_that_do_not_add_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records whose total differs from the sum of their charges by at least half a cent."""
    total_matches_charges = (
        f"abs(total_amount - ({' + '.join(CHARGE_COLUMNS)})) < 0.005D"
    )
    return rows.expression_is_true(
        read_table(spark, data_dir, "raw_trips"), total_matches_charges
    )


def blank_operator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry records with a blank operator name, flagging names that are empty before trimming."""
    blank = rows.not_empty_string(
        read_table(spark, data_dir, "cab_records"), "operator_name"
    )
    return blank.select(
        "record_id",
        rows.not_empty_string_fails("operator_name", trim=False).alias(
            "empty_untrimmed"
        ),
    )


def forbidden_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forbidden rate codes found in the raw records."""
    return keys.not_accepted_values(
        read_table(spark, data_dir, "raw_trips"), "ratecodeid", [0, 6, 98, 99]
    )


def repeated_trip_id_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate combinations of the trip ID's source columns in the raw records."""
    return keys.unique_combination(
        read_table(spark, data_dir, "raw_trips"), TRIP_ID_FIELDS
    )


def rides_by_unlicensed_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cab ID of each completed ride whose cab never had an active licence in the registry."""
    return keys.relationships(
        read_table(spark, data_dir, "ride_requests"),
        "cab_id",
        read_table(spark, data_dir, "cab_records"),
        "cab_id",
        where="outcome = 'completed'",
        other_where="licence_status = 'active'",
    )


def vendors_without_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors whose passenger counts are all null in a monthly file."""
    raw = read_table(spark, data_dir, "raw_trips")
    return groups.at_least_one(raw, "passenger_count", ["source_month", "vendorid"])


def constant_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor and pickup zone pairs with a constant passenger count."""
    raw = read_table(spark, data_dir, "raw_trips")
    return groups.not_constant(raw, "passenger_count", ["vendorid", "pulocationid"])


def sparse_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors whose passenger counts are less than 95% non-null in a monthly file."""
    raw = read_table(spark, data_dir, "raw_trips")
    return groups.not_null_proportion(
        raw, "passenger_count", at_least=0.95, group_by=["source_month", "vendorid"]
    )


def idle_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cabs with no shift ending in the 30 days before 2025-07-01 22:00, with a date-only staleness flag."""
    shifts = read_table(spark, data_dir, "cab_shifts")
    idle = groups.recency(
        shifts, "ended_at", "day", 30, as_of="2025-07-01 22:00:00", group_by=["cab_id"]
    )
    return idle.withColumn(
        "stale_by_date",
        F.col("most_recent").cast("date") < F.col("threshold").cast("date"),
    )


def reissue_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of the original and reissued files by month and pickup zone."""
    original, reissued = _read_original_and_reissued(spark, data_dir)
    return comparisons.equal_rowcount(
        original, reissued, ["source_month", "pulocationid"]
    )


def reissue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the reissued files have fewer rows than the originals, by month and dropoff zone."""
    original, reissued = _read_original_and_reissued(spark, data_dir)
    return comparisons.fewer_rows_than(
        reissued, original, ["source_month", "dolocationid"]
    )


def reissue_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of the original and reissued records, with amounts rounded to cents."""
    original, reissued = _read_original_and_reissued(spark, data_dir)
    return comparisons.equality(
        original, reissued, compare=["source_month", *RAW_COLUMNS], precision=2
    )


def reissue_zone_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup zones whose row counts differ between the original and reissued files."""
    original, reissued = _read_original_and_reissued(spark, data_dir)
    return comparisons.cardinality_equality(
        original, "pulocationid", reissued, "pulocationid"
    )


def request_id_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicates in the booking log's request ID sequence."""
    return sequences.sequential_values(
        read_table(spark, data_dir, "ride_requests"), "request_id"
    )


def zone_day_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first date after each gap in a zone's raw pickup dates."""
    pickup_date = (
        from_epoch_micros("tpep_pickup_datetime").cast("date").alias("pickup_date")
    )
    zone_dates = (
        read_table(spark, data_dir, "raw_trips")
        .select("pulocationid", pickup_date)
        .distinct()
    )
    return sequences.sequential_values(
        zone_dates, "pickup_date", step=1, unit="day", group_by=["pulocationid"]
    )


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shifts that lack a positive duration or overlap the same cab's next shift."""
    shifts = read_table(spark, data_dir, "cab_shifts")
    return sequences.mutually_exclusive_ranges(
        shifts, "started_at", "ended_at", "cab_id", gaps="allowed"
    )


def shared_receipt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt number ranges that are malformed or overlap the next range across the whole fleet."""
    shifts = read_table(spark, data_dir, "cab_shifts")
    return sequences.mutually_exclusive_ranges(
        shifts, "receipt_from", "receipt_to", gaps="required", zero_length_allowed=True
    )


def odometer_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shifts whose odometer decreases or whose end reading differs from the cab's next start reading."""
    shifts = read_table(spark, data_dir, "cab_shifts")
    return sequences.mutually_exclusive_ranges(
        shifts,
        "odometer_start",
        "odometer_end",
        "cab_id",
        gaps="not_allowed",
        zero_length_allowed=True,
    )


def _read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ("raw_trips", "reissued_trips", "zones", "ride_requests", "cab_shifts")
    return {name: read_table(spark, data_dir, name) for name in names}


def _read_original_and_reissued(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the original and reissued records for the months that were reissued."""
    reissued = read_table(spark, data_dir, "reissued_trips")
    return (
        filter_by_matching_values(
            read_table(spark, data_dir, "raw_trips"), "source_month", reissued
        ),
        reissued,
    )
