"""Outage and surge detection: consecutive days on which demand deviates sharply from its weekday baseline."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def detect_demand_incidents(
    trips: DataFrame,
    start: date,
    end: date,
    weeks: int = 7,
    z_threshold: float = 3,
    rel_threshold: float = 0.25,
) -> DataFrame:
    """Return one row per run of consecutive anomalous 'low' or 'high' days in [`start`, `end`).

    Daily counts form one time series per `pickup_zone`, plus a citywide series with a null zone. A day's
    expected count is the (lower) median for its weekday over the previous `weeks` weeks, so the first weeks
    are never flagged. A day is anomalous if its absolute deviation exceeds both
    `z_threshold * sqrt(expected + 1)`, which random noise rarely does, and `rel_threshold * expected`.

    Trips are aggregated before any sort, so each series has at most one row per calendar day.
    """
    day = F.col("day")
    actual = F.col("actual")
    expected = F.col("expected")
    trip_days = trips.select(
        F.col("pickup_location_id").alias("pickup_zone"),
        F.datediff("pickup_datetime", F.lit(start)).alias("day"),
    )
    last_day = (end - start).days - 1
    grouping_sets = [["pickup_zone", "day"], ["day"]]
    counts = (
        trip_days.filter(day.between(0, last_day))
        .groupingSets(grouping_sets, "pickup_zone", "day")
        .count()
    )
    series = counts.groupBy("pickup_zone").agg(
        F.map_from_entries(F.collect_list(F.struct(day, "count"))).alias("on")
    )
    calendar = series.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(last_day)))
    )
    daily = calendar.select(
        "pickup_zone", day, F.coalesce(F.col("on")[day], F.lit(0)).alias("actual")
    )

    zone_window = Window.partitionBy("pickup_zone").orderBy(day)
    lagged_counts = F.array(
        *(F.lag(actual, 7 * week).over(zone_window) for week in range(1, weeks + 1))
    )
    baseline = daily.withColumn(
        "expected", F.sort_array(lagged_counts)[(weeks - 1) // 2]
    ).filter(day >= 7 * weeks)
    abs_diff = F.abs(actual - expected)
    anomalies = baseline.filter(
        (abs_diff > z_threshold * F.sqrt(expected + 1))
        & (abs_diff > rel_threshold * expected)
    )
    anomalies = anomalies.withColumn(
        "direction", F.when(actual < expected, "low").otherwise("high")
    )

    # Gaps and islands: the day offset minus the row number is constant across consecutive days.
    island_id = day - F.row_number().over(
        Window.partitionBy("pickup_zone", "direction").orderBy(day)
    )
    incidents = (
        anomalies.withColumn("run", island_id)
        .groupBy("pickup_zone", "direction", "run")
        .agg(
            F.date_add(F.lit(start), F.min(day)).alias("first_day"),
            F.date_add(F.lit(start), F.max(day)).alias("last_day"),
            F.count("*").alias("n_days"),
            F.sum(actual).alias("actual_trips"),
            F.sum(expected).alias("expected_trips"),
        )
    )
    return incidents.select(
        "pickup_zone",
        "first_day",
        "last_day",
        "n_days",
        "direction",
        "actual_trips",
        "expected_trips",
    )
