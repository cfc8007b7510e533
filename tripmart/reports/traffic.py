"""Hourly traffic metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.times import from_epoch_micros, to_epoch_micros

_MINUTE, _HOUR = 60_000_000, 3_600_000_000


def compute_hourly_traffic(trips: DataFrame) -> DataFrame:
    """Compute `n_trips`, `peak_trips`, `occupied_minutes` and `miles_driven` for each clock hour with an active trip.

    A trip is active over [pickup, dropoff), and its miles are prorated evenly across that interval. Peak
    concurrency uses a sweep line over start and end events. Events are pre-aggregated per timestamp before
    the shuffle and the sweep is partitioned by minute, so no single task sorts an entire rush hour.
    """
    pickup = to_epoch_micros("pickup_datetime")
    intervals = trips.select(
        (
            F.call_function("div", pickup, F.lit(_HOUR))
            - (pickup % _HOUR < 0).cast("int")
        ).alias("first_hour"),
        F.pmod(pickup, _HOUR).alias("start"),
        (to_epoch_micros("dropoff_datetime") - pickup).alias("duration"),
        "trip_distance",
    )
    hourly = intervals.withColumn(
        "later", F.expr(f"explode(sequence(0, (start + duration - 1) DIV {_HOUR}))")
    )
    segments = hourly.selectExpr(
        "first_hour + later AS hour",
        f"greatest(start - later * {_HOUR}, 0) AS begins",
        f"least(start + duration - later * {_HOUR}, {_HOUR}) AS ends",
        "trip_distance / duration AS speed",
    )
    start_event_sql = "struct(begins AS at, 1 AS change, ends - begins AS micros)"
    events_sql = f"inline(array({start_event_sql}, struct(ends AS at, -1 AS change, 0L AS micros)))"
    events = segments.selectExpr("hour", "speed", events_sql).groupBy("hour", "at")
    events = events.agg(
        F.sum("change").alias("change"),
        F.expr("count_if(change > 0) AS trips"),
        F.sum("micros").alias("micros"),
        F.expr("sum(micros * speed) AS miles"),
    ).withColumn("minute", F.expr(f"at DIV {_MINUTE}"))

    running_totals = events.withColumn(
        "rise", F.sum("change").over(Window.partitionBy("hour", "minute").orderBy("at"))
    )
    sums = [F.sum(name).alias(name) for name in ("change", "trips", "micros", "miles")]
    minute_totals = running_totals.groupBy("hour", "minute").agg(
        F.max("rise").alias("rise"), *sums
    )
    active_at_minute_start = F.sum("change").over(
        Window.partitionBy("hour").orderBy("minute")
    ) - F.col("change")
    hourly = minute_totals.withColumn(
        "peak", active_at_minute_start + F.col("rise")
    ).groupBy("hour")
    return hourly.agg(F.max("peak").alias("peak_trips"), *sums).select(
        from_epoch_micros(F.try_multiply("hour", F.lit(_HOUR))).alias("hour_start"),
        F.col("trips").alias("n_trips"),
        "peak_trips",
        (F.col("micros") / _MINUTE).alias("occupied_minutes"),
        F.col("miles").alias("miles_driven"),
    )
