"""Tests that approximate reports match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tests.support import connect_duckdb, collect_rows
from tripmart.plans.duckdb_sql import STAGED_TRIPS
from tripmart.reports import estimates, queries


def assert_near_quantiles(estimated_quantiles, amounts):
    """Assert that each estimate occurs in `amounts` with a rank error of at most 0.2% of the count plus one."""

    def sort_key(amount):
        return (True, 0) if math.isnan(amount) else (False, amount)

    sorted_keys = sorted(map(sort_key, amounts))
    tolerance = 0.002 * len(amounts) + 1
    for quantile, estimate in zip(
        estimates.TOTAL_AMOUNT_QUANTILES.values(), estimated_quantiles, strict=True
    ):
        min_rank = bisect_left(sorted_keys, sort_key(estimate)) + 1
        max_rank = bisect_right(sorted_keys, sort_key(estimate))
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
        )


def test_total_amount_quantiles_per_zone(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        sql = f"SELECT pickup_location_id, list(total_amount) FROM ({STAGED_TRIPS}) GROUP BY 1"
        amounts_by_zone = dict(conn.sql(sql).fetchall())
    actual = collect_rows(queries.ticket_quantiles(spark, data_dir))
    assert {zone: count for zone, count, *_ in actual} == {
        zone: len(amounts) for zone, amounts in amounts_by_zone.items()
    }
    for zone, _, *quantiles in actual:
        assert_near_quantiles(quantiles, amounts_by_zone[zone])


def test_total_amount_quantiles_for_large_zones_with_infinity_and_nan(spark):
    amount_expr = """CASE WHEN id % 50 = 1 OR id % 9 = 2 THEN double('NaN') WHEN id % 15 = 1 THEN double('inf')
                     ELSE double(pmod(xxhash64(id), 1000000)) END"""
    ids_df = spark.range(0, 150_000, numPartitions=12)
    trips_df = ids_df.selectExpr(
        "id % 3 AS pickup_location_id", f"{amount_expr} AS total_amount"
    )
    zone_amounts = collect_rows(trips_df)
    for zone, _, *quantiles in collect_rows(
        estimates.estimate_total_amount_quantiles(trips_df)
    ):
        assert_near_quantiles(
            quantiles,
            [amount for trip_zone, amount in zone_amounts if trip_zone == zone],
        )


def test_distinct_trips_per_source_month_and_overall(spark, data_dir):
    exact_sql = """
        SELECT source_month, count(*),
            count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance))
        FROM raw_trips GROUP BY ROLLUP (source_month)
    """
    with connect_duckdb(data_dir) as conn:
        exact_counts = {
            month: counts for month, *counts in conn.sql(exact_sql).fetchall()
        }
    actual = collect_rows(queries.distinct_trips(spark, data_dir))
    assert len(actual) == len(exact_counts)
    for month, row_count, estimate in actual:
        assert row_count == exact_counts[month][0]
        assert abs(estimate - exact_counts[month][1]) <= max(
            3, 0.02 * exact_counts[month][1]
        )


def test_distinct_trips_when_cardinality_exceeds_sketch_size(spark):
    # All 400,000 trips appear in both files. Half differ from another trip only in which column is null.
    raw_df = spark.range(800_000).selectExpr(
        "IF(id % 2 = 0, 1, NULL) AS vendorid",
        "id % 400000 DIV 2 AS tpep_pickup_datetime",
        "bigint(NULL) AS tpep_dropoff_datetime",
        "IF(id % 2 = 1, 1, NULL) AS passenger_count",
        "0D AS trip_distance",
        "string(id DIV 400000) AS source_month",
    )
    relative_errors_df = estimates.distinct_trips(raw_df).select(
        F.abs(F.col("distinct_trips") / 400_000 - 1)
    )
    assert [error < 0.02 for (error,) in collect_rows(relative_errors_df)] == [True] * 3
