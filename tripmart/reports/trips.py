"""Dashboard reports on clean trips. All accept the fact table; those that need no labels also accept staged trips.

Trips are always aggregated first, so joins and windows process one row per day, zone or route.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.arithmetic import safe_divide
from tripmart.functions.geo import haversine_distance
from tripmart.functions.times import month_index, timestamp_ntz_literal
from tripmart.operators.series import date_spine
from tripmart.plans.marts import daily_summary

CARD_PAYMENT, CASH_PAYMENT = 1, 2
UNKNOWN_BOROUGH = "Unknown"


def route_columns() -> list[Column]:
    return [
        F.col("pickup_location_id").alias("pickup_zone"),
        F.col("dropoff_location_id").alias("dropoff_zone"),
    ]


def filter_by_pickup_date(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Return the trips with a pickup date in [`start`, `end`)."""
    pickup = F.col("pickup_datetime")
    return trips.filter(
        (pickup >= timestamp_ntz_literal(start)) & (pickup < timestamp_ntz_literal(end))
    )


def build_daily_calendar(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Build the daily summary for every day in [`start`, `end`), with a trailing 7-day average of trips.

    An empty day has 0 trips, 0 revenue and a null average distance. The first six averages use partial windows.
    """
    calendar = date_spine(trips.sparkSession, "day", start, end).toDF("calendar_date")
    daily = daily_summary(filter_by_pickup_date(trips, start, end))
    daily = calendar.join(
        daily, calendar.calendar_date == daily.trip_date.cast("date"), "left"
    )
    # An unpartitioned window is safe: there is one row per calendar day, regardless of trip volume.
    rolling_window = Window.orderBy("calendar_date").rowsBetween(-6, 0)
    total_trips = F.coalesce("total_trips", F.lit(0))
    return daily.select(
        "calendar_date",
        total_trips.alias("total_trips"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        "avg_distance",
        F.avg(total_trips).over(rolling_window).alias("trips_7d_mean"),
    )


def summarize_segments(fact_trips: DataFrame) -> DataFrame:
    """Summarize trip count, trip share, revenue, tips and speed by distance category, time of day and day type."""
    labels = ["distance_category", "time_of_day", "day_type"]
    segments = fact_trips.groupBy(*labels).agg(
        F.count("*").alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
        F.avg("average_speed_mph").alias("avg_speed"),
    )
    # An unpartitioned window is safe: the labels produce at most 40 segments.
    share = F.col("total_trips") / F.sum("total_trips").over(Window.partitionBy())
    return segments.select(
        *labels, "total_trips", share.alias("trip_share"), *segments.columns[-3:]
    )


def compute_monthly_zone_trend(trips: DataFrame) -> DataFrame:
    """Compute each zone's monthly revenue with month-over-month and year-over-year ratios.

    A ratio is null if the zone has no revenue in the exact comparison month.
    """
    monthly = trips.groupBy(
        F.col("pickup_location_id").alias("pickup_zone"),
        F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("month_start"),
    ).agg(
        F.count("*").alias("total_trips"), F.sum("total_amount").alias("total_revenue")
    )
    zone_window = Window.partitionBy("pickup_zone").orderBy(month_index("month_start"))

    def compute_ratio(lag_months: int) -> Column:
        prior_revenue = F.max("total_revenue").over(
            zone_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide("total_revenue", prior_revenue)

    return monthly.withColumns(
        {"vs_previous_month": compute_ratio(1), "vs_previous_year": compute_ratio(12)}
    )


def find_top_routes(trips: DataFrame, per_zone: int = 3) -> DataFrame:
    """Return each pickup zone's most frequent destinations, with their trip share and exact median duration.

    Clean trip durations are whole minutes below 600, so the median is computed from a small histogram
    without collecting all of a route's trips in one task.
    """
    histogram = trips.groupBy(*route_columns(), "trip_duration_minutes").agg(
        F.count("*").alias("trips")
    )
    routes = histogram.groupBy("pickup_zone", "dropoff_zone").agg(
        F.sum("trips").alias("total_trips"),
        F.percentile("trip_duration_minutes", 0.5, F.col("trips")).alias(
            "median_minutes"
        ),
    )
    zone_window = Window.partitionBy("pickup_zone")
    rank = F.row_number().over(
        zone_window.orderBy(F.desc("total_trips"), "dropoff_zone")
    )
    ranked = routes.select(
        "pickup_zone",
        rank.cast("bigint").alias("route_rank"),
        "dropoff_zone",
        "total_trips",
        (F.col("total_trips") / F.sum("total_trips").over(zone_window)).alias(
            "zone_share"
        ),
        "median_minutes",
    )
    return ranked.filter(F.col("route_rank") <= per_zone)


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate revenue and trip counts by payment type for each borough pair. Missing boroughs become 'Unknown'."""
    measures = {
        "total_trips": F.count("*"),
        "card_trips": F.count_if(F.col("payment_type") == CARD_PAYMENT),
        "cash_trips": F.count_if(F.col("payment_type") == CASH_PAYMENT),
        "total_revenue": F.sum("total_amount"),
    }
    routes = trips.groupBy(*route_columns()).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    borough_cols = ["pickup_borough", "dropoff_borough"]
    enriched = _with_zone_columns(routes, zones, "borough").fillna(
        UNKNOWN_BOROUGH, borough_cols
    )
    return enriched.groupBy(*borough_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def compute_route_detours(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare average metered distance with straight-line distance for each route between two different zones."""
    routes = (
        trips.filter("pickup_location_id != dropoff_location_id")
        .groupBy(*route_columns())
        .agg(
            F.count("*").alias("total_trips"),
            F.avg("trip_distance").alias("avg_distance"),
        )
    )
    enriched = _with_zone_columns(routes, zones, "centre_lat", "centre_lon")
    distance = haversine_distance(
        "pickup_centre_lat",
        "pickup_centre_lon",
        "dropoff_centre_lat",
        "dropoff_centre_lon",
    )
    route_distances = enriched.select(*routes.columns, distance.alias("straight_miles"))
    return route_distances.withColumn(
        "detour_ratio", safe_divide("avg_distance", "straight_miles")
    )


def _with_zone_columns(routes: DataFrame, zones: DataFrame, *names: str) -> DataFrame:
    """Left join the given zone columns to each route as `pickup_<name>` and `dropoff_<name>`."""
    for prefix in ("pickup", "dropoff"):
        lookup = zones.select("location_id", *names).toDF(
            f"{prefix}_zone", *(f"{prefix}_{name}" for name in names)
        )
        routes = routes.join(lookup, f"{prefix}_zone", "left")
    return routes
