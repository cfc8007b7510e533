"""Boundary tests for the trip staging rules. Each case changes one aspect of a valid trip."""

import hashlib
import math
from datetime import date, datetime

import pytest

from tests.records import micros, make_raw_df, record
from tests.support import assert_same_rows, collect_rows, collect_column
from tripmart.plans.marts import fact_trips
from tripmart.plans.queries import clean_trips, rejected_table
from tripmart.plans.rejects import rejected_records
from tripmart.plans.staging import (
    deduplicate_trips_with_counts,
    filter_by_pickup_date,
    stage_trips,
)
from tripmart.sources.datasets import read_table


def build_fact_rows(spark, records):
    """Build fact rows in input order, using each record's index as its vendor ID to keep the records distinct."""
    indexed_records = [row | {"vendorid": i} for i, row in enumerate(records)]
    return fact_trips(stage_trips(make_raw_df(spark, indexed_records))).orderBy(
        "vendor_id"
    )


def test_stages_valid_trip(spark):
    (trip,) = stage_trips(make_raw_df(spark, [record()])).toArrow().to_pylist()
    assert trip == {
        "trip_id": hashlib.md5(
            f"1-{micros('2024-01-08 08:00:00')}-10-20".encode()
        ).hexdigest(),
        "vendor_id": 1,
        "pickup_datetime": datetime(2024, 1, 8, 8),
        "dropoff_datetime": datetime(2024, 1, 8, 8, 30),
        "pickup_location_id": 10,
        "dropoff_location_id": 20,
        "passenger_count": 1,
        "trip_distance": 3.0,
        "fare_amount": 18.0,
        "tip_amount": 5.0,
        "total_amount": 25.0,
        "payment_type": 1,
        "trip_duration_minutes": 30,
        "pickup_hour": 8,
        "pickup_day": 8,
        "pickup_month": 1,
        "pickup_year": 2024,
        "tip_percentage": 25.0,
        "average_speed_mph": 6.0,
    }


def test_validation_rules_accept_and_reject_at_boundaries(spark):
    cases = [
        (record(trip_distance=0.1), None),
        (record(trip_distance=100.0), None),
        (record(seconds=0.000001), None),
        (record(seconds=599 * 60 + 59), None),
        (record(passenger_count=0, payment_type=None), None),
        (record(fare_amount=0.0, tip_amount=-0.0, total_amount=math.nan), None),
        (record(trip_distance=0.09), "bad_distance"),
        (record(trip_distance=100.01), "bad_distance"),
        (record(trip_distance=math.nan), "bad_distance"),
        (record(seconds=0), "bad_order"),
        (record("2024-01-08 08:00:59", seconds=599 * 60 + 1), "too_long"),
        (record(tip_amount=-0.01, seconds=-1), "negative_amount"),
        (record(passenger_count=None, fare_amount=-1.0), "missing_value"),
        (record(dolocationid=None), "missing_value"),
    ]
    raw_df = make_raw_df(
        spark, [row | {"vendorid": i} for i, (row, _) in enumerate(cases)]
    )
    actual = [
        (vendor_id, None)
        for vendor_id in collect_column(stage_trips(raw_df), "vendor_id")
    ]
    actual += collect_rows(rejected_records(raw_df).select("vendorid", "reason"))
    assert_same_rows(actual, [(i, reason) for i, (_, reason) in enumerate(cases)])


def test_duration_counts_minute_boundaries_crossed(spark):
    trips = [
        record("2024-01-08 08:00:10", 40),
        record("2024-01-08 08:00:50", 20),
        record("1969-12-31 23:59:30", 40),
    ]
    result_df = build_fact_rows(spark, trips).select(
        "trip_duration_minutes", "average_speed_mph"
    )
    assert collect_rows(result_df) == [(0, 0.0), (1, 180.0), (1, 180.0)]


def test_tip_percentage_is_uncapped_and_zero_for_non_positive_base(spark):
    trips = [record(total_amount=total) for total in (5.0, 4.0, 6.0)]
    assert collect_column(build_fact_rows(spark, trips), "tip_percentage") == [
        0,
        0,
        500,
    ]


def test_category_labels_change_at_boundaries(spark):
    trips_df = build_fact_rows(
        spark,
        [record(trip_distance=miles) for miles in (1.0, 1.01, 5.0, 5.01, 10.0, 10.01)],
    )
    first_words = [
        label.split()[0] for label in collect_column(trips_df, "distance_category")
    ]
    assert first_words == ["Court", "Moyen", "Moyen", "Long", "Long", "Très"]

    trips_df = build_fact_rows(
        spark, [record(datetime(2024, 3, 10, hour, 59, 59)) for hour in range(24)]
    )
    hourly_labels = (
        ["Nuit"] * 6
        + ["Rush Matinal"] * 4
        + ["Journée"] * 6
        + ["Rush Soir"] * 4
        + ["Soirée"] * 4
    )
    assert collect_column(trips_df, "time_of_day") == hourly_labels

    monday_to_sunday_df = build_fact_rows(
        spark, [record(datetime(2024, 1, day, 23, 59)) for day in range(1, 8)]
    )
    assert (
        collect_column(monday_to_sunday_df, "day_type")
        == ["Semaine"] * 5 + ["Weekend"] * 2
    )


@pytest.mark.parametrize(
    ("better", "worse"),
    [
        ({"total_amount": 26.0, "fare_amount": 1.0}, {}),
        ({"total_amount": math.nan}, {"total_amount": math.inf}),
        ({}, {"total_amount": None}),
        ({"tip_amount": 6.0, "pulocationid": 99}, {}),
        ({"pulocationid": -(2**63)}, {"dolocationid": 1}),
        ({"payment_type": 2**63 - 1}, {"payment_type": None}),
    ],
)
def test_deduplication_keeps_whole_top_ranked_row_regardless_of_input_order(
    spark, better, worse
):
    expected_row = tuple(record(**better).values())[:-1]
    for duplicates in ([better, worse, worse], [worse, worse, better]):
        raw_df = make_raw_df(spark, [record(**overrides) for overrides in duplicates])
        assert_same_rows(deduplicate_trips_with_counts(raw_df), [(*expected_row, 3)])
        assert_same_rows(
            stage_trips(raw_df), stage_trips(make_raw_df(spark, [record(**better)]))
        )


def test_trip_is_dropped_when_top_ranked_duplicate_is_invalid(spark):
    raw_df = make_raw_df(
        spark,
        [record(), record(total_amount=30.0, tip_amount=-1.0, source_month="2024-04")],
    )
    assert stage_trips(raw_df).count() == 0
    assert sorted(collect_column(rejected_records(raw_df), "reason")) == [
        "duplicate",
        "negative_amount",
    ]


def test_two_clean_trips_can_share_a_trip_id(spark):
    first_id, second_id = collect_column(
        stage_trips(make_raw_df(spark, [record(), record(trip_distance=3.5)])),
        "trip_id",
    )
    assert first_id == second_id


def test_filter_by_pickup_date_includes_start_and_excludes_end(spark):
    timestamps = [
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "2024-01-01 23:59:59.999999",
        "2024-01-02 00:00:00",
    ]
    filtered_df = filter_by_pickup_date(
        make_raw_df(spark, map(record, timestamps)), date(2024, 1, 1), date(2024, 1, 2)
    )
    assert collect_column(filtered_df, "tpep_pickup_datetime") == [
        micros(ts) for ts in timestamps[1:3]
    ]


def test_clean_and_rejected_counts_sum_to_raw_count(spark, data_dir):
    total_count = (
        clean_trips(spark, data_dir).count() + rejected_table(spark, data_dir).count()
    )
    assert total_count == read_table(spark, data_dir, "raw_trips").count()
