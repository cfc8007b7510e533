"""Report queries over the tables in a data directory. Each function takes (spark, data_dir)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.marts import fact_trips
from tripmart.plans.queries import YEAR_END_MONTH, clean_trips, clean_trips_between
from tripmart.reports import (
    bookings,
    estimates,
    files,
    fleet,
    incidents,
    networks,
    traffic,
    trips,
)
from tripmart.sources.datasets import read_table
from tripmart.sources.warehouse import Warehouse


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary for every day from January 2024 through June 2025, with a 7-day moving average."""
    date_range = date(2024, 1, 1), date(2025, 7, 1)
    return trips.build_daily_calendar(
        clean_trips_between(spark, data_dir, *date_range), *date_range
    )


def demand_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-zone and citywide outages and surges from January 2024 through June 2025."""
    date_range = date(2024, 1, 1), date(2025, 7, 1)
    return incidents.detect_demand_incidents(
        clean_trips_between(spark, data_dir, *date_range), *date_range
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, revenue, tips and speed by distance category, time of day and day type."""
    return trips.summarize_segments(fact_trips(clean_trips(spark, data_dir)))


def monthly_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pickup zone's revenue month over month and year over year."""
    return trips.compute_monthly_zone_trend(clean_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each pickup zone."""
    return trips.find_top_routes(clean_trips(spark, data_dir), per_zone=3)


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by pickup and dropoff borough."""
    return trips.compute_borough_flows(
        clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's metered distance with its straight-line distance."""
    return trips.compute_route_detours(
        clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows by the number of months between pickup and the file's month."""
    return files.summarize_late_arrivals(read_table(spark, data_dir, "raw_trips"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, min and max of each raw column in each monthly file."""
    return files.profile_columns(read_table(spark, data_dir, "raw_trips"))


def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize charges and refunds by monthly file and charge type."""
    return files.summarize_charges(read_table(spark, data_dir, "raw_trips"))


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days published at the end of 2024 that are restated by later or reissued files."""
    raw, reissued = (
        read_table(spark, data_dir, name) for name in ("raw_trips", "reissued_trips")
    )
    is_published = F.col("source_month") <= YEAR_END_MONTH
    return files.find_restated_days(
        raw.filter(is_published),
        raw.filter(~is_published).union(reissued),
        before=date(2025, 1, 1),
    )


def cab_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored cab dimension."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("cab_records", "zones", "cab_shifts")
    )
    return Warehouse.scratch(spark).final.publish(
        "cab_dimension", fleet.cab_dimension(*tables)
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and completed rides by referrer and campaign source."""
    return bookings.campaign_attribution(read_table(spark, data_dir, "ride_requests"))


def ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of `total_amount` for each pickup zone."""
    return estimates.estimate_total_amount_quantiles(clean_trips(spark, data_dir))


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trip count for each monthly file and for the whole raw table."""
    return estimates.distinct_trips(read_table(spark, data_dir, "raw_trips"))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of the raw records."""
    return estimates.find_frequent_routes(
        read_table(spark, data_dir, "raw_trips"), min_share=0.001
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of raw records where the deduplication key and the trip id disagree."""
    return networks.find_duplicate_clusters(read_table(spark, data_dir, "raw_trips"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every zone in the graph of clean trips."""
    return networks.compute_zone_pagerank(clean_trips(spark, data_dir))


def ride_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ride requests enriched with the cab's registry version and shift as of the request time."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("ride_requests", "cab_records", "cab_shifts")
    )
    return Warehouse.scratch(spark).final.publish(
        "fact_rides", bookings.enrich_rides_as_of_request(*tables)
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active trips, peak concurrency, occupied minutes and miles driven for each clock hour."""
    return traffic.compute_hourly_traffic(clean_trips(spark, data_dir))
