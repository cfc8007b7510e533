"""Low-cost summaries that shuffle only small, mergeable aggregation states instead of rows."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import fingerprint
from tripmart.plans.staging import DEDUP_KEY

TOTAL_AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_total_amount_quantiles(
    trips: DataFrame,
    quantiles: Mapping[str, float] = TOTAL_AMOUNT_QUANTILES,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate `total_amount` quantiles per pickup zone, as observed values within about `relative_error` in rank."""
    amount = F.col("total_amount")
    # The sketch cannot order NaN, so replace it with infinity and restore it afterwards based on its rank.
    sketch = F.percentile_approx(
        F.nanvl(amount, F.lit(math.inf)),
        list(quantiles.values()),
        round(1 / relative_error),
    )
    zone_stats = trips.groupBy(F.col("pickup_location_id").alias("pickup_zone")).agg(
        F.count("*").alias("total_trips"),
        F.count_if(~F.isnan(amount)).alias("numbers"),
        F.bool_or(amount == math.inf).alias("has_infinity"),
        sketch.alias("estimates"),
    )

    def get_estimate(index: int, quantile: float) -> Column:
        value = F.col("estimates")[index]
        is_nan_rank = ~F.col("has_infinity") | (
            quantile * F.col("total_trips") > F.col("numbers")
        )
        return F.when((value == math.inf) & is_nan_rank, math.nan).otherwise(value)

    estimates = (
        get_estimate(index, quantile).alias(name)
        for index, (name, quantile) in enumerate(quantiles.items())
    )
    return zone_stats.select("pickup_zone", "total_trips", *estimates)


def distinct_trips(raw: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Return the exact row count and estimated distinct trips per file, plus a grand total with a null month.

    The total merges the per-file HyperLogLog sketches. With `lg_config_k=16`, the average error is 0.4%.
    """
    by_file = raw.groupBy("source_month").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(fingerprint(DEDUP_KEY), lg_config_k).alias("sketch"),
    )
    total = by_file.agg(
        F.lit(None).cast("string"),
        F.coalesce(F.sum("row_count"), F.lit(0)),
        F.hll_union_agg("sketch"),
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), F.col("row_count"))
    return by_file.union(total).select(
        "source_month", "row_count", estimate.alias("distinct_trips")
    )


def find_frequent_routes(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the routes that account for at least `min_share` of all records with a non-null route.

    Route cardinality is so low that an exact count with map-side aggregation costs no more than a
    sketch, so `estimated_rows` is in fact exact.
    """
    route_key = ["pulocationid", "dolocationid"]
    counts = (
        raw.dropna(subset=route_key)
        .groupBy(*route_key)
        .agg(F.count("*").alias("estimated_rows"))
    )
    counts = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return counts.filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)
