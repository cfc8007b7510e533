"""Reports on the raw records of each monthly file, for detecting drift before it reaches the marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripmart.functions.arithmetic import safe_divide
from tripmart.functions.times import (
    MICROS_PER_DAY,
    from_epoch_micros,
    start_of_day,
    month_index,
)
from tripmart.identifiers import named
from tripmart.operators.values import filter_by_matching_spans
from tripmart.plans.staging import (
    DEDUP_KEY,
    HAS_VALID_KEY,
    dedup_rank,
    nullify_invalid_rank,
    filter_by_pickup_date,
)
from tripmart.sources.datasets import CHARGE_COLUMNS, RAW_COLUMNS
from tripmart.sources.landing import MONTH_PATTERN


def summarize_late_arrivals(raw: DataFrame) -> DataFrame:
    """Return each file's row count and share of rows, grouped by months between pickup and the file's month.

    `months_late` is negative for a pickup after the file's month, and null if either is unknown.
    """
    pickup_month = month_index(from_epoch_micros("tpep_pickup_datetime")).alias(
        "pickup_month"
    )
    counts = raw.groupBy("source_month", pickup_month).agg(F.count("*").alias("n_rows"))
    file_start = F.when(
        F.col("source_month").rlike(rf"\A{MONTH_PATTERN}\z"),
        F.col("source_month").try_cast("date"),
    )
    months_late = (month_index(file_start) - F.col("pickup_month")).alias("months_late")
    delays = counts.groupBy("source_month", months_late).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return delays.withColumn(
        "file_share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source_month")),
    )


def profile_columns(
    df: DataFrame,
    columns: Sequence[str] = tuple(RAW_COLUMNS),
    group_by: str = "source_month",
) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min and max of each numeric column per group.

    A single scan builds a histogram of all columns, distributed by value rather than by group.
    """

    def to_stack_row(name: str) -> tuple[Column, ...]:
        # Large integers lose precision as doubles, so integers and doubles go in separate columns.
        is_integer = isinstance(df.schema[name].dataType, IntegralType)
        int_value, double_value = (
            (named(name), F.lit(None)) if is_integer else (F.lit(None), named(name))
        )
        return (
            F.lit(columns.index(name)),
            int_value.cast("bigint"),
            double_value.cast("double"),
        )

    stacked = F.stack(
        F.lit(len(columns)),
        *(field for name in columns for field in to_stack_row(name)),
    )
    unpivoted = df.select(group_by, stacked.alias("position", "integer", "fraction"))
    histogram = unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n_rows"))
    value = F.coalesce(F.col("integer").cast("double"), "fraction")
    profile = histogram.groupBy(group_by, "position").agg(
        F.sum("n_rows").alias("row_count"),
        F.sum(F.when(value.isNull(), F.col("n_rows")).otherwise(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    column_name = F.get(F.lit(list(columns)), "position").alias("column_name")
    return profile.select(group_by, column_name, *profile.columns[2:])


def summarize_charges(raw: DataFrame) -> DataFrame:
    """Count missing, charged and refunded values and sum the amounts, per file and charge type.

    All charge columns are aggregated in one pass, so only the few resulting rows are unpivoted.
    """

    def aggregate_charge(charge: str) -> Column:
        amount = F.when(~F.isnan(charge), F.col(charge))
        return F.struct(
            F.lit(charge).alias("charge"),
            F.count_if(amount.isNull()).alias("n_missing"),
            F.count_if(amount > 0).alias("n_charged"),
            F.count_if(amount < 0).alias("n_refunded"),
            F.sum(F.greatest(amount, F.lit(0.0))).alias("charged"),
            F.sum(F.greatest(-amount, F.lit(0.0))).alias("refunded"),
        )

    file_totals = raw.groupBy("source_month").agg(
        F.array(*map(aggregate_charge, CHARGE_COLUMNS)).alias("charges")
    )
    charges = file_totals.select("source_month", F.inline("charges"))
    return charges.withColumn("refund_ratio", safe_divide("refunded", "charged"))


def find_restated_days(
    published: DataFrame, late: DataFrame, before: date, tolerance: float = 0.005
) -> DataFrame:
    """Return the days prior to `before` whose trip count or revenue changes when `late` is merged into `published`.

    The trip count can also decrease, when a late invalid duplicate outranks a valid record. Only days with
    late records can change. For those, one shuffle finds each trip's top-ranked record with and without them.
    """

    def select_candidates(raw: DataFrame, was_published: bool) -> DataFrame:
        eligible = filter_by_pickup_date(raw, end=before).filter(HAS_VALID_KEY)
        return eligible.select(
            *RAW_COLUMNS, F.lit(was_published).alias("was_published")
        )

    incoming = select_candidates(late, was_published=False)
    existing = select_candidates(published, was_published=True)
    records = filter_by_matching_spans(
        existing, "tpep_pickup_datetime", incoming, MICROS_PER_DAY
    ).union(incoming)
    trips = records.groupBy(*DEDUP_KEY).agg(
        F.max(F.when(F.col("was_published"), dedup_rank())).alias("before"),
        F.max(dedup_rank()).alias("after"),
    )
    validated = nullify_invalid_rank(nullify_invalid_rank(trips, "before"), "after")
    daily = validated.groupBy(
        start_of_day(from_epoch_micros("tpep_pickup_datetime")).alias("trip_date")
    ).agg(
        F.count("before").alias("trips_before"),
        F.count("after").alias("trips_after"),
        F.coalesce(F.sum("before.total_amount"), F.lit(0.0)).alias("revenue_before"),
        F.coalesce(F.sum("after.total_amount"), F.lit(0.0)).alias("revenue_after"),
    )
    delta = F.abs(F.col("revenue_after") - F.col("revenue_before"))
    return daily.filter(
        (F.col("trips_before") != F.col("trips_after"))
        | (~F.isnan(delta) & (delta > tolerance))
    )
