"""Edge case tests for demand incident detection, refund reconciliation and outlier detection."""

import math
import random
from datetime import date, datetime, timedelta
from fractions import Fraction

from tests.records import make_raw_df, record
from tests.support import assert_same_rows, collect_column
from tripmart.operators.quantiles import exact_quantiles
from tripmart.plans.outliers import OUTLIERS_TABLE, publish_outliers
from tripmart.plans.refunds import NET_REVENUE_TABLE, UNMATCHED_TABLE, reconcile_refunds
from tripmart.plans.staging import stage_trips
from tripmart.reports.incidents import detect_demand_incidents


def test_adjacent_outage_and_surge_are_separate_incidents(frame):
    def day(offset):
        return date(2024, 1, 1) + timedelta(offset)

    # Day 10 has too little history to evaluate, and day 60 is exactly at the threshold of 15 + 3 * 4.
    counts = dict.fromkeys(range(70), 15) | {
        10: 0,
        50: 0,
        51: 2,
        52: 40,
        60: 27,
        69: 28,
    }
    pickups = [
        (7, datetime(2024, 1, 1, 2, 30) + timedelta(offset))
        for offset, n in counts.items()
        for _ in range(n)
    ]
    trips_df = frame(
        "pickup_location_id bigint, pickup_datetime timestamp_ntz", *pickups
    )
    incidents = [
        (day(50), day(51), 2, "low", 2, 30),
        (day(52), day(52), 1, "high", 40, 15),
    ]
    incidents.append((day(69), day(69), 1, "high", 28, 15))
    assert_same_rows(
        detect_demand_incidents(trips_df, day(0), day(70)),
        [(zone, *row) for zone in (7, None) for row in incidents],
    )


def test_refunds_are_counted_once_and_match_only_clean_trips(spark, warehouse):
    records = [
        *(record(total_amount=total) for total in (25.0, -25.0, -25.0, -30.0)),
        record(seconds=60, total_amount=10.0),
        *(
            record("2024-01-09", total_amount=total, tip_amount=None)
            for total in (25.0, -25.0)
        ),
        *[record(tpep_pickup_datetime=None, total_amount=-4.0)] * 2,
    ]
    assert_same_rows(
        reconcile_refunds(make_raw_df(spark, records), warehouse),
        [
            (datetime(2024, 1, 8), 2, 35.0, 1, 30.0, 5.0, 0, 0.0),
            (datetime(2024, 1, 9), 0, 0.0, 0, 0.0, 0.0, 1, 25.0),
            (None, 0, 0.0, 0, 0.0, 0.0, 1, 4.0),
        ],
    )
    unmatched_table = warehouse.staging.qualified(UNMATCHED_TABLE)
    assert sorted(collect_column(spark.table(unmatched_table), "amount")) == [4, 25]

    reconcile_refunds(make_raw_df(spark, records[:2]), warehouse)
    assert spark.table(unmatched_table).isEmpty()
    assert collect_column(
        spark.table(warehouse.final.qualified(NET_REVENUE_TABLE)), "net_revenue"
    ) == [0]


def test_outliers_require_ten_finite_values_and_deviation_above_tolerance(
    spark, warehouse
):
    flat_fare_totals = [70.0] * 8 + [70.0000005, 70.01, 3.0, math.nan, math.inf]
    records = [
        record(vendorid=i, total_amount=total)
        for i, total in enumerate(flat_fare_totals)
    ]
    sparse_totals = [20.0] * 8 + [900.0, math.nan]
    records += [
        record(seconds=900, vendorid=i, total_amount=total, dolocationid=10)
        for i, total in enumerate(sparse_totals)
    ]
    outliers_df = publish_outliers(
        stage_trips(make_raw_df(spark, records)), warehouse.staging
    )
    expected = [(70.01, "high"), (3.0, "low"), (math.nan, "high"), (math.inf, "high")]
    assert_same_rows(
        outliers_df.select(outliers_df.columns[7:]),
        [("total_amount", *row, 11, 70.0, 70.0) for row in expected],
    )

    publish_outliers(stage_trips(make_raw_df(spark, [])), warehouse.staging)
    assert spark.table(warehouse.staging.qualified(OUTLIERS_TABLE)).isEmpty()


def test_exact_quantiles_match_sorted_group_values(frame):
    rng = random.Random(1)
    quantiles = {"least": Fraction(0), "third": Fraction(1, 3), "most": Fraction(1)}
    groups = {
        key: [rng.randrange(400) for _ in range(size)]
        for key, size in ((None, 3000), (1, 1), (2, 6))
    }
    df = frame(
        "key int, value int",
        (1, None),
        (3, None),
        *((key, value) for key in groups for value in groups[key])
    )
    expected = [
        (
            key,
            len(vals),
            min(vals),
            sorted(vals)[math.ceil(len(vals) / 3) - 1],
            max(vals),
        )
        for key, vals in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "value", quantiles), expected)
