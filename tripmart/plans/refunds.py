"""Reconcile the refunds dropped by staging with the clean trips they reverse.

A refund has the same deduplication key as its trip and a negative total. The shuffle that deduplicates
trips therefore also matches their refunds, so no join is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import from_epoch_micros, start_of_day
from tripmart.plans.staging import (
    DEDUP_KEY,
    HAS_VALID_KEY,
    dedup_rank,
    nullify_invalid_rank,
)
from tripmart.scratch import materialize
from tripmart.sources.warehouse import Warehouse

NET_REVENUE_TABLE = "daily_net_revenue"
UNMATCHED_TABLE = "unmatched_refunds"


def trips_with_refunds(raw: DataFrame) -> DataFrame:
    """Return one row per deduplication key that has a clean trip's `revenue`, a `refund`, or both.

    A missing amount is null. Multiple negative records for a key count as one refund of the largest absolute amount.
    """
    is_refund = F.col("total_amount") < 0
    grouped = raw.filter(F.expr(HAS_VALID_KEY) | is_refund).groupBy(*DEDUP_KEY)
    aggregated = grouped.agg(
        F.max(dedup_rank()).alias("best"),
        F.max(F.when(is_refund, -F.col("total_amount"))).alias("refund"),
    )
    validated = nullify_invalid_rank(aggregated, "best").select(
        *DEDUP_KEY, F.col("best.total_amount").alias("revenue"), "refund"
    )
    return validated.filter("revenue IS NOT NULL OR refund IS NOT NULL")


def reconcile_refunds(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the `daily_net_revenue` mart. Also overwrite `unmatched_refunds` in staging.

    Daily `net_revenue` is the clean trips' `gross_revenue` minus their refunds. Unmatched refunds are
    reported but not deducted; those without a pickup time are grouped under a null `trip_date`.
    """
    revenue = F.col("revenue")
    refund = F.col("refund")
    matched = F.when(revenue.isNotNull(), refund)
    unmatched = F.when(revenue.isNull(), refund)
    measures = {
        "total_trips": F.count(revenue),
        "gross_revenue": F.sum(revenue),
        "refunded_trips": F.count(matched),
        "refunded_amount": F.sum(matched),
        "unmatched_refunds": F.count(unmatched),
        "unmatched_amount": F.sum(unmatched),
    }
    # Keep each unmatched refund in its own group so both tables come from a single scan of the raw records.
    trip_date = start_of_day(from_epoch_micros("tpep_pickup_datetime")).alias(
        "trip_date"
    )
    grouped = trips_with_refunds(raw).groupBy(
        trip_date, F.when(revenue.isNull(), F.struct(*DEDUP_KEY)).alias("key")
    )
    subtotals = materialize(
        grouped.agg(*(measure.alias(name) for name, measure in measures.items())),
        "refunds",
    )
    unmatched_refunds = subtotals.filter("key IS NOT NULL").select(
        "key.*", "trip_date", F.col("unmatched_amount").alias("amount")
    )
    warehouse.staging.publish(UNMATCHED_TABLE, unmatched_refunds)

    daily_totals = subtotals.groupBy("trip_date").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures)
    )
    net_revenue = (F.col("gross_revenue") - F.col("refunded_amount")).alias(
        "net_revenue"
    )
    return warehouse.final.publish(
        NET_REVENUE_TABLE,
        daily_totals.select(
            *daily_totals.columns[:-2], net_revenue, *daily_totals.columns[-2:]
        ),
    )
