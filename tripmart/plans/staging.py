"""The staging model: deduplicate, validate and enrich raw records to produce clean trips.

A trip can appear multiple times, in any monthly file. Deduplication runs before validation, so a trip
is dropped if its top-ranked record is invalid, even when a valid duplicate exists.

The rules are SQL expressions so they can be used both in DataFrame transformations and in the definition
of a catalog view that other sessions can query. None depends on the session time zone.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import NULL_MARKER
from tripmart.functions.times import EPOCH, MICROS_PER_DAY
from tripmart.operators.deduplication import deduplicate
from tripmart.sources.datasets import RAW_COLUMNS

# Records that match on these columns are duplicates. Pickup time comes first because Spark's sort
# compares the first key fastest, and pickup time rarely ties.
DEDUP_KEY = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "vendorid",
    "passenger_count",
    "trip_distance",
)

# Deduplication keeps the record with the highest amounts, then the lowest codes. Nulls sort last.
DESC_SORT_COLUMNS = ("total_amount", "fare_amount", "tip_amount")
ASC_SORT_COLUMNS = ("pulocationid", "dolocationid", "payment_type")

# Validation thresholds for a plausible trip.
MAX_DURATION_MINUTES = 600
MIN_MILES, MAX_MILES = 0.1, 100


def _any_null_sql(columns: Iterable[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def _epoch_minute_sql(micros: str) -> str:
    return f"({micros} DIV 60000000 - IF({micros} % 60000000 < 0, 1, 0))"


def _timestamp_ntz_sql(micros: str) -> str:
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


# Duration is the number of minute boundaries crossed: 10:00:50 to 10:01:10 is 1.
DURATION_MINUTES = f"({_epoch_minute_sql('tpep_dropoff_datetime')} - {_epoch_minute_sql('tpep_pickup_datetime')})"

# Maps each rejection reason to the predicate that triggers it, most severe first.
REJECTION_RULES = {
    "missing_value": _any_null_sql(
        name for name in RAW_COLUMNS if name != "payment_type"
    ),
    "negative_amount": "fare_amount < 0 OR tip_amount < 0 OR total_amount < 0",
    "bad_order": "tpep_pickup_datetime >= tpep_dropoff_datetime",
    "too_long": f"{DURATION_MINUTES} >= {MAX_DURATION_MINUTES}",
    "bad_distance": f"trip_distance < {MIN_MILES}D OR trip_distance > {MAX_MILES}D",
}
IS_VALID = f"NOT ({' OR '.join(REJECTION_RULES.values())})"

# These rules depend only on the deduplication key, so if a record fails one, any later duplicate fails too.
_KEY_REJECTION_RULES = (
    _any_null_sql(DEDUP_KEY),
    REJECTION_RULES["bad_order"],
    REJECTION_RULES["too_long"],
    REJECTION_RULES["bad_distance"],
)
HAS_VALID_KEY = f"NOT ({' OR '.join(_KEY_REJECTION_RULES)})"

# Maps raw column names to staging column names.
RAW_TO_STAGED_NAMES = {name: name for name in RAW_COLUMNS} | {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

# The fields hashed into `trip_id` differ from the deduplication key, so two clean trips can share an ID.
TRIP_ID_FIELDS = ("vendorid", "tpep_pickup_datetime", "pulocationid", "dolocationid")
_TRIP_ID_EXPRS = (
    f"coalesce(string({name}), '{NULL_MARKER}')" for name in TRIP_ID_FIELDS
)

TYPED_COLUMNS = {
    "trip_id": f"md5(concat_ws('-', {', '.join(_TRIP_ID_EXPRS)}))",
    "vendor_id": "vendorid",
    "pickup_datetime": _timestamp_ntz_sql("tpep_pickup_datetime"),
    "dropoff_datetime": _timestamp_ntz_sql("tpep_dropoff_datetime"),
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
    "total_amount": "total_amount",
    "payment_type": "payment_type",
}
CALENDAR_COLUMNS = {
    f"pickup_{part}": f"bigint({part}({TYPED_COLUMNS['pickup_datetime']}))"
    for part in ("hour", "day", "month", "year")
}
STAGED_COLUMNS = {
    **TYPED_COLUMNS,
    "trip_duration_minutes": DURATION_MINUTES,
    **CALENDAR_COLUMNS,
    "tip_percentage": "IF(total_amount - tip_amount > 0, 100 * tip_amount / (total_amount - tip_amount), 0D)",
    "average_speed_mph": f"IF({DURATION_MINUTES} > 0, trip_distance / ({DURATION_MINUTES} / 60), 0D)",
}

_DEDUP_ORDER = [f"{name} DESC NULLS LAST" for name in DESC_SORT_COLUMNS] + [
    f"{name} ASC NULLS LAST" for name in ASC_SORT_COLUMNS
]


def dedup_order() -> list[Column]:
    """Return the sort order for a trip's duplicates, with the record to keep first."""
    desc_order = [F.desc_nulls_last(name) for name in DESC_SORT_COLUMNS]
    return desc_order + [F.asc_nulls_last(name) for name in ASC_SORT_COLUMNS]


def dedup_rank(staged_names: bool = False) -> Column:
    """Encode `dedup_order` as a struct whose maximum is the record to keep. Bitwise NOT inverts ascending columns."""
    columns = {
        name: F.col(RAW_TO_STAGED_NAMES[name] if staged_names else name)
        for name in RAW_COLUMNS
    }
    desc_columns = [columns[name].alias(name) for name in DESC_SORT_COLUMNS]
    return F.struct(
        *desc_columns,
        *(F.bitwise_not(columns[name]).alias(name) for name in ASC_SORT_COLUMNS),
    )


def unpack_dedup_rank(rank: Column) -> list[Column]:
    """Decode a `dedup_rank` struct into its six raw columns."""
    desc_columns = [rank[name].alias(name) for name in DESC_SORT_COLUMNS]
    return desc_columns + [
        F.bitwise_not(rank[name]).alias(name) for name in ASC_SORT_COLUMNS
    ]


def nullify_invalid_rank(trips: DataFrame, rank_column: str) -> DataFrame:
    """Set the `dedup_rank` struct in `rank_column` to null for invalid records. `trips` must include `DEDUP_KEY`."""
    unpacked = trips.select("*", *unpack_dedup_rank(F.col(rank_column)))
    return unpacked.withColumn(
        rank_column, F.when(F.expr(IS_VALID), F.col(rank_column))
    ).select(*trips.columns)


def filter_by_pickup_date(
    raw: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter raw records to pickup dates in [`start`, `end`), using predicate pushdown.

    A bound of None leaves that side unbounded. Duplicates share a pickup time, so it is safe to apply
    this filter before staging.
    """
    pickup = F.col("tpep_pickup_datetime")
    if start is not None:
        raw = raw.filter(pickup >= (start - EPOCH.date()).days * MICROS_PER_DAY)
    if end is not None:
        raw = raw.filter(pickup < (end - EPOCH.date()).days * MICROS_PER_DAY)
    return raw


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """Return the eleven raw columns of each trip's top-ranked record, valid or not."""
    return deduplicate(raw.select(*RAW_COLUMNS), DEDUP_KEY, dedup_order())


def deduplicate_trips_with_counts(raw: DataFrame) -> DataFrame:
    """Return `deduplicate_trips` plus each trip's record count in `copies`. Both use map-side aggregation."""
    trips = raw.groupBy(*DEDUP_KEY).agg(
        F.max(dedup_rank()).alias("best"), F.count("*").alias("copies")
    )
    return trips.select(*DEDUP_KEY, *unpack_dedup_rank(F.col("best")), "copies").select(
        *RAW_COLUMNS, "copies"
    )


def filter_valid_records(raw: DataFrame) -> DataFrame:
    return raw.filter(IS_VALID)


def select_staging_columns(
    raw: DataFrame, columns: Mapping[str, str] = STAGED_COLUMNS
) -> DataFrame:
    """Derive the staging columns, or other named expressions, for each raw record."""
    return raw.selectExpr(
        *(f"{expression} AS {name}" for name, expression in columns.items())
    )


def stage_trips(raw: DataFrame) -> DataFrame:
    """Return one typed and enriched row per clean trip.

    This takes a single shuffle. Before it, Spark filters out invalid keys at the scan and
    deduplicates within each task, so a heavily duplicated trip does not cause skew.
    """
    return select_staging_columns(filter_valid_records(deduplicate_trips(raw)))


def build_staging_query(raw_table: str) -> str:
    """Return the SQL equivalent of `stage_trips` for a catalog table."""
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(DEDUP_KEY)} ORDER BY {', '.join(_DEDUP_ORDER)})"
    ranked_sql = f"SELECT {', '.join(RAW_COLUMNS)}, {row_number_sql} AS copy_number FROM {raw_table}"
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in STAGED_COLUMNS.items()
    )
    return f"SELECT {columns} FROM ({ranked_sql}) WHERE copy_number = 1 AND {IS_VALID}"
