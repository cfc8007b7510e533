"""The marts: a labelled fact table and its daily, hourly and pickup-zone summaries.

The labels and the column names `hourly_revenu` and `avg_tip_ptc` are spelled the way the dashboards
expect them.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import start_of_day
from tripmart.identifiers import as_column
from tripmart.plans.staging import TYPED_COLUMNS

# Distance labels keyed by inclusive upper bound in miles.
DISTANCE_LABELS = {
    1: "Court (< 1 mile)",
    5: "Moyen (1-5 miles)",
    10: "Long (5-10 miles)",
}
LONGEST_DISTANCE_LABEL = "Très Long (> 10 miles)"

# Time-of-day labels keyed by inclusive pickup hour range.
TIME_OF_DAY_LABELS = {
    (6, 9): "Rush Matinal",
    (10, 15): "Journée",
    (16, 19): "Rush Soir",
    (20, 23): "Soirée",
}
NIGHT_LABEL = "Nuit"

WEEKEND_LABEL = "Weekend"
WEEKDAY_LABEL = "Semaine"


def distance_category(miles: Column | str) -> Column:
    cases = (
        F.when(as_column(miles) <= max_miles, label)
        for max_miles, label in DISTANCE_LABELS.items()
    )
    return F.coalesce(*cases, F.lit(LONGEST_DISTANCE_LABEL))


def time_of_day(hour: Column | str) -> Column:
    cases = (
        F.when(as_column(hour).between(*hour_range), label)
        for hour_range, label in TIME_OF_DAY_LABELS.items()
    )
    return F.coalesce(*cases, F.lit(NIGHT_LABEL))


def day_type(timestamp: Column | str) -> Column:
    return F.when(F.weekday(as_column(timestamp)) >= 5, WEEKEND_LABEL).otherwise(
        WEEKDAY_LABEL
    )


def fact_trips(staged_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return every staged trip with its metrics and three category labels, followed by any `passthrough_cols`."""
    return staged_df.select(
        *TYPED_COLUMNS,
        "trip_duration_minutes",
        "average_speed_mph",
        "tip_percentage",
        distance_category("trip_distance").alias("distance_category"),
        time_of_day("pickup_hour").alias("time_of_day"),
        day_type("pickup_datetime").alias("day_type"),
        *passthrough_cols,
    )


def daily_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, average distance and total revenue by pickup day. Days without trips are omitted."""
    return trips.groupBy(start_of_day("pickup_datetime").alias("trip_date")).agg(
        F.count("*").alias("total_trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.sum("total_amount").alias("total_revenue"),
    )


def hourly_patterns(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and per-trip averages by pickup hour. `hourly_revenu` is an average, not a sum."""
    hourly_df = trips.groupBy(
        F.hour("pickup_datetime").cast("bigint").alias("pickup_hour")
    ).agg(
        F.count("*").alias("hourly_demand"),
        F.avg("average_speed_mph").alias("avg_speed"),
        F.avg("total_amount").alias("hourly_revenu"),
        F.avg("fare_amount").alias("avg_fare_per_trip"),
    )
    return hourly_df.select(
        "pickup_hour",
        time_of_day("pickup_hour").alias("time_of_day"),
        *hourly_df.columns[1:],
    )


def zone_analysis(trips: DataFrame) -> DataFrame:
    """Aggregate departure count and per-trip averages by pickup zone."""
    return trips.groupBy(F.col("pickup_location_id").alias("pickup_zone")).agg(
        F.count("*").alias("total_departures"),
        F.avg("total_amount").alias("avg_ticket_price"),
        F.avg("tip_percentage").alias("avg_tip_ptc"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


@dataclass(frozen=True)
class SummarySpec:
    """A summary's aggregation function, trip count column and sort order (True means ascending)."""

    compute: Callable[[DataFrame], DataFrame]
    trip_count: str
    order: dict[str, bool]

    def sort_keys(self) -> list[Column]:
        return [
            F.asc(name) if ascending else F.desc(name)
            for name, ascending in self.order.items()
        ]


SUMMARIES = {
    "daily_summary": SummarySpec(daily_summary, "total_trips", {"trip_date": False}),
    "hourly_patterns": SummarySpec(
        hourly_patterns, "hourly_demand", {"pickup_hour": True}
    ),
    "zone_analysis": SummarySpec(
        zone_analysis,
        "total_departures",
        {"total_departures": False, "pickup_zone": True},
    ),
}
