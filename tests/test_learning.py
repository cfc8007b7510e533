"""Tests for the ML models against brute-force reference implementations and on held-out trips."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.records import make_raw_df, record
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    sample_data_dir,
    collect_column,
)
from tripmart.learning import queries
from tripmart.learning.demand import forecast_demand
from tripmart.learning.duration import predict_durations
from tripmart.learning.tariff import fit_tariff
from tripmart.learning.zone_types import cluster_zones
from tripmart.operators.repetition import repeat_rows
from tripmart.plans.duckdb_sql import STAGED_TRIPS
from tripmart.plans.queries import clean_trips
from tripmart.plans.staging import stage_trips


def load_staged_trips(data_dir: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(STAGED_TRIPS).df()


def stage_records(spark, records):
    return stage_trips(make_raw_df(spark, records))


def test_tariff_matches_least_squares_fit(spark, data_dir):
    trips_pdf = load_staged_trips(data_dir).query(
        "fare_amount <= 300 and trip_distance <= 50 and 1 <= trip_duration_minutes <= 180"
    )
    train_pdf, test_pdf = (
        trips_pdf[trips_pdf.pickup_year == year] for year in (2024, 2025)
    )

    def build_design_matrix(pdf):
        return np.column_stack(
            [np.ones(len(pdf)), pdf.trip_distance, pdf.trip_duration_minutes]
        )

    coefficients = np.linalg.lstsq(
        build_design_matrix(train_pdf), train_pdf.fare_amount
    )[0]
    rmse = math.sqrt(
        np.mean(
            (build_design_matrix(test_pdf) @ coefficients - test_pdf.fare_amount) ** 2
        )
    )
    assert_same_rows(
        queries.tariff(spark, data_dir),
        [(len(train_pdf), len(test_pdf), *coefficients.tolist(), rmse)],
    )


def test_tariff_is_null_when_collinear_and_rmse_is_null_without_test_data(spark):
    def make_trip(miles, minutes):
        return record(
            seconds=60 * minutes,
            trip_distance=miles,
            fare_amount=3 + 2 * miles + 0.5 * minutes,
        )

    collinear = [make_trip(1.0, 10), make_trip(2.0, 20), make_trip(3.0, 30)]
    assert collect_rows(fit_tariff(stage_records(spark, collinear), 2024, 2025)) == [
        (3, 0, None, None, None, None)
    ]
    assert_same_rows(
        fit_tariff(stage_records(spark, [*collinear, make_trip(1.0, 25)]), 2024, 2025),
        [(4, 0, 3, 2, 0.5, None)],
    )


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_duration_predictions_beat_median_baseline_on_holdout_year(spark, sample):
    trips_pdf = load_staged_trips(sample_data_dir(sample))
    median = trips_pdf[trips_pdf.pickup_year == 2024].trip_duration_minutes.median()
    predictions_pdf = (
        queries.predicted_durations(spark, sample_data_dir(sample))
        .toArrow()
        .to_pandas()
    )
    assert len(predictions_pdf) == (trips_pdf.pickup_year == 2025).sum()
    mae = (
        (predictions_pdf.predicted_minutes - predictions_pdf.trip_duration_minutes)
        .abs()
        .mean()
    )
    assert mae <= 0.6 * (median - predictions_pdf.trip_duration_minutes).abs().mean()


def test_duration_predictions_are_finite_on_edge_cases_and_null_without_training_data(
    spark, odd_folder
):
    predictions = collect_column(
        queries.predicted_durations(spark, odd_folder), "predicted_minutes"
    )
    assert predictions and all(0 <= minutes < math.inf for minutes in predictions)

    train_df = stage_records(spark, [record()])
    test_df = stage_records(spark, [record("2025-03-01 03:00", 60)])
    assert collect_column(
        predict_durations(train_df, test_df), "predicted_minutes"
    ) == [pytest.approx(30, rel=0.01)]
    assert collect_column(
        predict_durations(train_df.limit(0), test_df), "predicted_minutes"
    ) == [None]


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample):
    trips_pdf = load_staged_trips(sample_data_dir(sample))
    pickup_counts = (
        trips_pdf.groupby(["pickup_location_id", trips_pdf.pickup_datetime.dt.date])
        .size()
        .to_dict()
    )
    zones = {
        zone
        for zone, day in pickup_counts
        if date(2024, 1, 1) <= day < date(2025, 6, 1)
    }
    forecasts = collect_rows(queries.june_demand(spark, sample_data_dir(sample)))

    june_keys = [(zone, date(2025, 6, day)) for zone in zones for day in range(1, 31)]
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(*key, pickup_counts.get(key, 0)) for key in june_keys],
    )
    squared_error = sum(
        (actual - forecast) ** 2 for _, _, actual, forecast in forecasts
    )
    baseline = [
        pickup_counts.get((zone, date(2025, 5, 25 + (day.day - 1) % 7)), 0)
        for zone, day, _, _ in forecasts
    ]
    assert squared_error <= 0.8 * sum(
        (row[2] - prediction) ** 2 for row, prediction in zip(forecasts, baseline)
    )


def test_demand_forecast_captures_trend_and_weekly_seasonality_per_zone_despite_outage(
    frame,
):
    start, outage_day = datetime(2024, 1, 1), 80

    def get_pickup_count(zone, day):
        is_weekend = day % 7 >= 5
        return (
            0
            if day == outage_day
            else (100 + day) * (3 if is_weekend == (zone == 1) else 1)
        )

    counts = [
        (zone, start + timedelta(day), get_pickup_count(zone, day))
        for zone in (1, 2)
        for day in range(98)
    ]
    counts_df = frame(
        "pickup_location_id int, pickup_datetime timestamp_ntz, n int", *counts
    )
    trips_df = repeat_rows(counts_df.where("n > 0"), "n")
    forecasts = collect_rows(
        forecast_demand(
            trips_df, *((start + timedelta(day)).date() for day in (0, 84, 98))
        )
    )
    assert len(forecasts) == 28
    assert all(
        forecast == pytest.approx(actual, rel=0.04)
        for *_, actual, forecast in forecasts
    )


def test_demand_forecast_changes_smoothly_with_history_length(frame):
    start = datetime(2024, 1, 1)
    counts = [(1, start + timedelta(day), 100 + 2 * day) for day in range(60)]
    trips_df = repeat_rows(
        frame("pickup_location_id int, pickup_datetime timestamp_ntz, n int", *counts),
        "n",
    )
    dates = [(start + timedelta(day)).date() for day in (4, 5, 60, 61)]
    with_longer_history, with_shorter_history = (
        collect_column(
            forecast_demand(trips_df, history_start, *dates[2:]), "forecast_trips"
        )
        for history_start in dates[:2]
    )
    assert (
        with_shorter_history == pytest.approx(with_longer_history, rel=0.01)
        and with_shorter_history[0] > 200
    )


def test_demand_forecast_does_not_leak_future_data(spark, odd_folder):
    trips_df = clean_trips(spark, odd_folder)
    date_bounds = date(2024, 1, 1), date(2025, 6, 1), date(2025, 7, 1)
    history_df = trips_df.where(F.col("pickup_datetime").cast("date") < date_bounds[1])
    with_future, without_future = (
        collect_rows(forecast_demand(df, *date_bounds).drop("actual_trips"))
        for df in (trips_df, history_df)
    )
    assert_same_rows(with_future, without_future)
    assert with_future and all(0 <= forecast < math.inf for *_, forecast in with_future)


def test_zone_types_are_converged_k_means_clusters(spark, data_dir):
    trips_pdf = load_staged_trips(data_dir)
    counts = pd.crosstab(trips_pdf.pickup_location_id, trips_pdf.pickup_hour)
    clusters_pdf = (
        queries.zone_types(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("pickup_zone")
        .sort_index()
    )
    assert clusters_pdf.total_trips.to_dict() == counts.sum(axis=1).to_dict()
    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = clusters_pdf.cluster_id.to_numpy()
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(labels)), labels] <= distances.min(axis=1) + 1e-9
    ).all()


@pytest.mark.parametrize("hours", [[], [8, 8], [8, 8, 17, 3]])
def test_zone_cluster_count_is_capped_by_distinct_profiles(spark, hours):
    records = [
        record(datetime(2024, 1, 8, hour), pulocationid=zone, vendorid=zone)
        for zone, hour in enumerate(hours)
    ]
    cluster_ids = collect_column(
        cluster_zones(stage_records(spark, records)).orderBy("pickup_zone"),
        "cluster_id",
    )
    assert (
        len(set(zip(hours, cluster_ids, strict=True)))
        == len(set(hours))
        == len(set(cluster_ids))
    )
