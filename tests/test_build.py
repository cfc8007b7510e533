"""Tests for the jobs that publish models: full refreshes, assertion-gated builds, file loads and incremental merges."""

import random
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.records import make_raw_df, record, write_records
from tests.support import (
    assert_same_rows,
    executed_plans,
    collect_rows,
    stopping_at_commit,
    collect_column,
)
from tripmart.plans import build, editions, queries, star
from tripmart.plans.assertions import TRIP_ASSERTIONS, lenient
from tripmart.plans.history import Scd2HistoryTable
from tripmart.plans.incremental import IncrementalFact
from tripmart.plans.marts import daily_summary, fact_trips
from tripmart.plans.staging import stage_trips
from tripmart.quality.suite import Assertion
from tripmart.reports.files import find_restated_days
from tripmart.sources.datasets import RAW_SCHEMA, read_table

TRIPS = [
    record(),
    record(),
    record("2024-01-08 23:00:00", total_amount=35.0),
    record("2024-01-10", pulocationid=11),
]
DAYS = [(datetime(2024, 1, 10), 1, 3.0, 25.0), (datetime(2024, 1, 8), 2, 3.0, 60.0)]


@pytest.fixture
def raw_trips(spark, warehouse):
    """Provide a function that publishes records as the raw trips table and returns its qualified name."""

    def publish(records):
        warehouse.raw.publish("trips", make_raw_df(spark, records))
        return warehouse.raw.qualified("trips")

    return publish


def read_model_table(warehouse, model):
    return warehouse.final.spark.table(warehouse.final.qualified(model))


def test_summary_queries_return_sorted_rows(spark, data_dir):
    for query, column, descending in (
        (queries.daily_table, "trip_date", True),
        (queries.hourly_table, "pickup_hour", False),
        (queries.zone_table, "total_departures", True),
    ):
        values = [row[column] for row in query(spark, data_dir).toArrow().to_pylist()]
        assert len(values) > 1 and values == sorted(values, reverse=descending)


def test_staging_view_is_not_materialized_and_reflects_raw_table(
    spark, warehouse, raw_trips
):
    build.publish_staging(raw_trips(TRIPS[:1]), warehouse.staging)
    raw_trips(TRIPS)
    view = spark.newSession().table(warehouse.staging.qualified(build.STAGING_MODEL))
    assert_same_rows(view, stage_trips(make_raw_df(spark, TRIPS)))
    assert not list(Path(warehouse.staging.path).rglob("*.parquet"))


def test_crashed_refresh_preserves_old_mart_and_can_be_retried(warehouse, raw_trips):
    build.refresh(raw_trips(TRIPS[:1]), warehouse)
    with stopping_at_commit(1, "daily_summary"):
        build.refresh(raw_trips(TRIPS), warehouse)
    assert collect_column(
        read_model_table(warehouse, "daily_summary"), "total_trips"
    ) == [1]

    assert (
        collect_rows(build.refresh(raw_trips(TRIPS), warehouse)["daily_summary"])
        == DAYS
    )
    assert collect_column(build.describe_models(warehouse), "trips") == [3] * 5


def test_empty_raw_table_builds_empty_marts_that_pass_assertions(
    spark, warehouse, raw_trips
):
    report = build.build(raw_trips([]), warehouse)
    assert collect_rows(report.to_frame(spark)) == [
        (model, "pass", 0, 0) for model in build.MODELS
    ]


def test_extreme_timestamps_do_not_crash_build(warehouse, raw_trips):
    pickups = [-(2**63), 2**63 - 2]
    raw_table = raw_trips(
        [
            record(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + 1)
            for pickup in pickups
        ]
    )
    report = build.build(raw_table, warehouse)
    failed = [
        outcome.assertion for outcome in report.checks.outcomes if outcome.failures
    ]
    assert failed == [Assertion("daily_summary", "not_null", "trip_date")]
    assert collect_column(
        read_model_table(warehouse, "daily_summary"), "total_trips"
    ) == [1, 1]


def test_marts_are_skipped_on_staging_error_but_not_on_warning(
    spark, warehouse, raw_trips
):
    raw_table = raw_trips([*TRIPS, record(vendorid=6)])
    strict_report = build.build(raw_table, warehouse)
    assert strict_report.has_errors and warehouse.final.stored_tables() == []
    assert (
        collect_column(strict_report.to_frame(spark), "status")
        == ["error"] + ["skipped"] * 4
    )

    lenient_report = build.build(raw_table, warehouse, lenient(TRIP_ASSERTIONS))
    assert not lenient_report.has_errors and set(
        warehouse.final.stored_tables()
    ) == set(build.MARTS)
    assert (
        collect_column(lenient_report.to_frame(spark), "status")
        == ["warn"] + ["pass"] * 4
    )


def test_mart_with_failed_assertion_stays_published_and_does_not_block_others(
    spark, warehouse, raw_trips
):
    report = build.build(
        raw_trips(TRIPS), warehouse, [Assertion("fact_trips", "unique", "vendor_id")]
    )
    assert collect_column(report.to_frame(spark), "status") == [
        "pass",
        "error",
        "pass",
        "pass",
        "pass",
    ]
    assert report.has_errors and read_model_table(warehouse, "fact_trips").count() == 3


@pytest.mark.parametrize(
    ("commit", "table"), [(3, "raw"), (1, "fact_trips"), (1, "zone_analysis")]
)
def test_scheduled_run_recovers_from_crash_in_any_stage(
    tmp_path, warehouse, commit, table
):
    write_records(tmp_path / "trips_2024-01.parquet", TRIPS[:3])
    write_records(tmp_path / "trips_2024-02.parquet", TRIPS[1:])
    with stopping_at_commit(commit, table):
        build.run_from_files(str(tmp_path), warehouse)
    report = build.run_from_files(str(tmp_path), warehouse)
    assert collect_rows(report.models["daily_summary"]) == DAYS
    assert [file.rows_loaded for file in report.load.files] == [3, 3]
    assert len(report.checks.outcomes) == 14 and not report.checks.has_errors


def test_late_duplicate_updates_deletes_or_restores_trip_only_with_higher_total(
    spark, warehouse
):
    fact = IncrementalFact(warehouse.final)
    steps = [
        (record(), [25.0]),
        (record(total_amount=20.0), [25.0]),
        (record(total_amount=30.0), [30.0]),
        (record(total_amount=40.0, tip_amount=-1.0), []),
        (record(total_amount=35.0), []),
        (record(total_amount=45.0), [45.0]),
    ]
    for trip, expected_totals in steps:
        assert fact.merge(make_raw_df(spark, [trip])) == {"2024-01-08"}
        assert collect_column(fact.read(), "total_amount") == expected_totals
        assert (
            collect_column(read_model_table(warehouse, fact.name), "total_amount")
            == expected_totals
        )


def test_incremental_merge_matches_full_rebuild_after_each_batch(
    spark, frame, warehouse, odd_folder
):
    raw_df = read_table(spark, odd_folder, "raw_trips")
    records = collect_rows(raw_df.select(*frame(RAW_SCHEMA).columns))
    random.Random(3).shuffle(records)
    batches = [records[:900], [], records[900:1500], records[900:1500], records[1500:]]
    merged_records = []
    for batch, grain in zip(batches, ["week", "day", "month", "day", "day"]):
        fact = IncrementalFact(warehouse.final, grain=grain)
        fact.merge(frame(RAW_SCHEMA, *batch))
        merged_records += batch
        assert fact.grain == "week"
        assert_same_rows(
            fact.read(), fact_trips(stage_trips(frame(RAW_SCHEMA, *merged_records)))
        )


def test_merge_reads_only_affected_partitions(spark, warehouse):
    fact = IncrementalFact(warehouse.final)
    fact.merge(make_raw_df(spark, TRIPS))
    # Deliberately corrupt one day's partition so that any attempt to read it fails.
    for file in Path(fact.table.data_path.removeprefix("file:")).glob(
        "*/*2024-01-10/*.parquet"
    ):
        file.write_bytes(b"gone")
    fact.merge(make_raw_df(spark, [record(total_amount=30.0)]))
    assert sorted(collect_column(fact.read(["2024-01-08"]), "total_amount")) == [30, 35]


def test_late_duplicates_rewrite_only_their_partition_and_replay_writes_nothing(
    spark, warehouse
):
    def count_stored_rows():
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(fact.table.data_path)
            .count()
        )

    trips = [record(datetime(2024, 1, 1 + i % 10), seconds=60 + i) for i in range(2000)]
    late_trips = [trip | {"total_amount": 99.0} for trip in trips[:100:10]]
    fact = IncrementalFact(warehouse.final)
    for batch, expected_count in (
        (trips, 2000),
        (late_trips, 2200),
        (late_trips, 2200),
        (trips, 2200),
    ):
        fact.merge(make_raw_df(spark, batch))
        assert count_stored_rows() == expected_count
    for df in (fact.read(), read_model_table(warehouse, fact.name)):
        assert sorted(collect_column(df, "total_amount")) == [25] * 1990 + [99] * 10


def test_merge_does_not_shuffle_derived_columns(spark, warehouse):
    fact = IncrementalFact(warehouse.final)
    # 02:30 on 2024-03-10 falls in New York's DST gap.
    first_batch = [
        *TRIPS,
        record("2024-03-10 02:30:00.000001"),
        record("2024-03-10 09:00:00"),
    ]
    second_batch = [
        record("2024-03-10 09:00:00", total_amount=30.0),
        record("2024-02-01"),
    ]
    with executed_plans(spark) as plans:
        fact.merge(make_raw_df(spark, first_batch))
        fact.merge(make_raw_df(spark, second_batch))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "\n".join(plans))
    assert shuffle_inputs and not any(
        "trip_id" in columns or "day_type" in columns for columns in shuffle_inputs
    )
    assert_same_rows(
        fact.read(),
        fact_trips(stage_trips(make_raw_df(spark, first_batch + second_batch))),
    )


def test_restates_date_before_year_one(spark):
    bce_micros = -70_000_000_000_000_000
    late_df = make_raw_df(
        spark,
        [
            record(
                tpep_pickup_datetime=bce_micros,
                tpep_dropoff_datetime=bce_micros + 600_000_000,
            )
        ],
    )
    restated = find_restated_days(make_raw_df(spark, TRIPS), late_df, date(2025, 1, 1))
    expected = daily_summary(stage_trips(late_df)).selectExpr(
        "string(trip_date)", "0", "total_trips"
    )
    assert expected.count() == 1
    assert_same_rows(
        restated.selectExpr("string(trip_date)", "trips_before", "trips_after"),
        expected,
    )


def test_reissue_replaces_its_month_idempotently_after_crash(spark, warehouse):
    february = record("2024-02-01", source_month="2024-02")
    first_edition = [
        record(),
        record("2024-01-09"),
        february,
        record("2024-01-09", total_amount=20.0, source_month="2024-02"),
    ]
    reissue = make_raw_df(spark, [record(total_amount=24.0), record("2024-01-10")])
    editions.publish_edition(warehouse, "first", make_raw_df(spark, first_edition))
    with stopping_at_commit(1, "daily_summary"):
        editions.apply_reissue(warehouse, "second", reissue)
    for _ in range(2):
        changes = editions.apply_reissue(warehouse, "second", reissue)
        changes = changes.select("change_type", "total_before", "total_amount")
        assert_same_rows(
            changes,
            [("update", 25.0, 24.0), ("update", 25.0, 20.0), ("insert", None, 25.0)],
        )
    assert sorted(
        collect_column(read_model_table(warehouse, "daily_summary"), "total_revenue")
    ) == [20, 24, 25, 25]
    assert warehouse.raw.table(editions.EDITIONS_TABLE).read().count() == 6


def test_publish_star_raises_on_duplicate_zone_key(spark, frame, warehouse):
    zones = frame(
        "location_id bigint, borough string",
        (10, "North"),
        (10, "South"),
        (30, "Unvisited"),
    )
    with pytest.raises(ValueError, match="zone_key"):
        star.publish_star(
            stage_trips(make_raw_df(spark, TRIPS)),
            zones,
            warehouse.final,
            "2024-01-01",
            date(2024, 2, 1),
        )
    assert read_model_table(
        warehouse, star.DATES
    ).count() == 32 and 30 in collect_column(
        read_model_table(warehouse, star.ZONES), "location_id"
    )


def test_late_versions_merge_scd2_periods_idempotently_after_crash(frame, warehouse):
    def add_versions(*versions):
        history = Scd2HistoryTable(
            warehouse.final, "history", "cab", "day", ["plate"], "id desc", buckets=1
        )
        history.add(frame("id int, cab int, day int, plate string", *versions))
        return history

    late_versions = (5, 1, 20, "a"), (6, None, 1, "x")
    assert (
        add_versions(
            (1, 1, 10, "a"), (2, 1, 20, "b"), (3, 1, 30, "a"), (4, 2, 10, None)
        )
        .read()
        .count()
        == 4
    )
    with stopping_at_commit(1, "history_periods"):
        add_versions(*late_versions)
    add_versions(*late_versions)
    history = add_versions(*late_versions)
    assert_same_rows(
        read_model_table(warehouse, "history"),
        [(1, 1, 10, None, "a"), (2, 1, 10, None, None)],
    )
    assert collect_column(history.set_aside.read(), "id") == [6]
