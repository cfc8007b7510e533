"""Tests for streaming jobs, restarted for each new set of files. Some are interrupted between write and commit."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import count

import pytest

from tests.records import make_raw_df, record, write_records
from tests.support import (
    assert_same_rows,
    collect_rows,
    stopping_at_commit,
    collect_column,
)
from tripmart.plans.incremental import DAILY_TABLE, IncrementalFact
from tripmart.sources.datasets import RAW_SCHEMA, SCHEMAS
from tripmart.streaming.demand import (
    DEMAND_TABLE,
    maintain_zone_demand,
    read_zone_demand,
)
from tripmart.streaming.feeds import Feed
from tripmart.streaming.trips import (
    VIOLATIONS_TABLE,
    ingest_raw,
    maintain_trips,
    monitor_quality,
    read_ingested,
)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return Feed(
        str(tmp_path / "arrivals"), str(tmp_path / "checkpoint"), max_files_per_batch=1
    )


@pytest.fixture
def deliver(tmp_path):
    file_ids = count()

    def write_file(*records, schema=RAW_SCHEMA):
        write_records(
            tmp_path / "arrivals" / f"{next(file_ids)}.parquet", records, schema
        )

    return write_file


def test_ingest_appends_rows_exactly_once_across_restarts(
    spark, tmp_path, feed, deliver
):
    table_path, expected = str(tmp_path / "raw"), []
    null_record = dict.fromkeys(record()) | {"source_month": "007"}
    for files in (
        [],
        [[record(), record()], [null_record]],
        [[record(source_month="2023-01"), record(source_month="")]],
        [],
    ):
        for records in files:
            deliver(*records)
            expected += records
        ingest_raw(spark, feed, table_path).awaitTermination()
        assert_same_rows(read_ingested(spark, table_path), make_raw_df(spark, expected))


@pytest.mark.parametrize("stopped_table", ["fact_trips", DAILY_TABLE])
def test_late_duplicates_update_and_delete_daily_rows_after_interruption(
    spark, warehouse, feed, deliver, stopped_table
):
    layer = warehouse.final

    def run_stream():
        maintain_trips(feed, IncrementalFact(layer), DAILY_TABLE).awaitTermination()
        return spark.table(layer.qualified(DAILY_TABLE)).select(
            "trip_date", "total_trips", "total_revenue"
        )

    assert run_stream().count() == 0
    deliver(record("2024-01-08"), record("2024-01-09"), record("2025-06-30"))
    assert run_stream().count() == 3

    deliver(
        record("2024-01-08", total_amount=30.0),
        record("2024-01-09", total_amount=30.0, fare_amount=None),
    )
    with stopping_at_commit(1, stopped_table):
        run_stream()
    deliver(record("2024-01-09"), record("1970-01-01"))
    expected = [
        (datetime(1970, 1, 1), 1, 25.0),
        (datetime(2024, 1, 8), 1, 30.0),
        (datetime(2025, 6, 30), 1, 25.0),
    ]
    assert_same_rows(run_stream(), expected)
    assert sorted(collect_column(IncrementalFact(layer).read(), "total_amount")) == [
        25,
        25,
        30,
    ]


def test_violation_counts_accumulate_across_interruption(warehouse, feed, deliver):
    def run_stream():
        monitor_quality(feed, warehouse.final).awaitTermination()
        return warehouse.final.table(VIOLATIONS_TABLE).read()

    assert collect_rows(run_stream()) == []
    deliver(
        record(),
        record(vendorid=None, tip_amount=-1.0),
        record(seconds=0, payment_type=0),
    )
    assert collect_rows(run_stream()) == [("2024-01", 3, 1, 1, 1, 0, 0, 1)]

    deliver(
        record(vendorid=7, trip_distance=101.0),
        record(source_month="2023-12", payment_type=None),
    )
    with stopping_at_commit(1):
        run_stream()
    assert_same_rows(
        run_stream(),
        [("2024-01", 4, 1, 1, 1, 1, 1, 1), ("2023-12", 1, 0, 0, 0, 0, 0, 0)],
    )


def test_monitor_quality_does_not_modify_caller_session_config(
    spark, warehouse, feed, deliver, monkeypatch
):
    deliver(record())
    monkeypatch.setattr(
        spark.conf, "set", lambda *setting: pytest.fail(f"set {setting}")
    )
    query = monitor_quality(feed, warehouse.final)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 1


def reference_window_counts(requests):
    request_counts = Counter()
    unserved_counts = Counter()
    for request in {request["request_id"]: request for request in requests}.values():
        if requested_at := request["requested_at"]:
            latest_start = requested_at.replace(
                minute=requested_at.minute // 30 * 30, second=0, microsecond=0
            )
            for start in (latest_start, latest_start - timedelta(minutes=30)):
                request_counts[start, request["pickup_zone"]] += 1
                unserved_counts[start, request["pickup_zone"]] += (
                    request["outcome"] == "no_cab"
                )
    return [
        (*key, total, unserved_counts[key]) for key, total in request_counts.items()
    ]


@pytest.mark.parametrize(("grain", "stopped_commit"), [("day", 1), ("month", 2)])
def test_demand_counts_each_request_once_including_late_arrivals(
    warehouse, feed, deliver, grain, stopped_commit
):
    iso_strings = [
        "2024-02-29 23:45",
        "2024-03-01 00:00",
        "2024-03-01 00:29:59.9",
        "2024-03-10 02:30",
        "1969-12-31 23:59",
    ]
    timestamps = [*map(datetime.fromisoformat, iso_strings), None]
    requests = [
        {
            "request_id": i,
            "requested_at": timestamps[i % 6],
            "pickup_zone": zone,
            "outcome": outcome,
        }
        for i, (zone, outcome) in enumerate(
            [(1, "no_cab"), (None, None), (1, "No_cab"), (1, "completed")] * 6
        )
    ]

    def run_stream():
        maintain_zone_demand(feed, warehouse.final, grain=grain).awaitTermination()
        return read_zone_demand(warehouse.final)

    assert collect_rows(run_stream()) == []
    deliver(*requests[:10], *requests[:3], schema=SCHEMAS["ride_requests"])
    assert_same_rows(run_stream(), reference_window_counts(requests[:10]))

    deliver(*requests[5:], schema=SCHEMAS["ride_requests"])
    with stopping_at_commit(stopped_commit, DEMAND_TABLE):
        run_stream()
    deliver(requests[0], schema=SCHEMAS["ride_requests"])
    assert_same_rows(run_stream(), reference_window_counts(requests))
