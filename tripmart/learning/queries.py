"""ML queries over the tables in a data directory. Each function takes (spark, data_dir)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.learning.demand import forecast_demand
from tripmart.learning.duration import predict_durations
from tripmart.learning.tariff import fit_tariff
from tripmart.learning.zone_types import cluster_zones
from tripmart.plans.queries import clean_trips, clean_trips_between

TRAIN_YEAR, TEST_YEAR = 2024, 2025


def tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tariff on the training year's fares and report its error on the test year."""
    trips = clean_trips_between(
        spark, data_dir, date(TRAIN_YEAR, 1, 1), date(TEST_YEAR + 1, 1, 1)
    )
    return fit_tariff(trips, TRAIN_YEAR, TEST_YEAR)


def predicted_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each test-year trip, training on the previous year."""
    train, test = (
        clean_trips_between(spark, data_dir, date(year, 1, 1), date(year + 1, 1, 1))
        for year in (TRAIN_YEAR, TEST_YEAR)
    )
    trip_columns = [
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
    ]
    return predict_durations(train, test.select(*trip_columns, "trip_duration_minutes"))


def june_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily pickups per zone for June 2025, training on the previous 17 months."""
    train_start = date(2024, 1, 1)
    forecast_start = date(2025, 6, 1)
    forecast_end = date(2025, 7, 1)
    return forecast_demand(
        clean_trips_between(spark, data_dir, train_start, forecast_end),
        train_start,
        forecast_start,
        forecast_end,
    )


def zone_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return cluster_zones(clean_trips(spark, data_dir), types=4)
