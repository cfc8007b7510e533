"""Top-down forecasting of daily pickups: forecast the citywide total, then allocate it to zones."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.reports.trips import filter_by_pickup_date
from tripmart.scratch import materialize

_IRLS_ITERATIONS = 20


def forecast_demand(
    trips: DataFrame,
    history_start: date,
    forecast_start: date,
    forecast_end: date,
    half_life_days: float = 240.0,
    shrinkage: float = 200.0,
    trend_days: float = 28.0,
    outlier_scale: float = 0.5,
) -> DataFrame:
    """Return daily `forecast_trips` and `actual_trips` for each zone with history, up to `forecast_end` (exclusive).

    Each zone is allocated its historical share of citywide pickups for the weekday, exponentially weighted
    with a half-life of `half_life_days`. Most zones have too few trips to estimate their own weekly
    seasonality, so it is shrunk towards the citywide profile with a prior weight of `shrinkage` trips.
    Only days before `forecast_start` are used for training.

    The citywide model is the same for any history length: a linear trend times a weekday factor. The slope
    is regularized so that it is halved for a history of `trend_days`. Outliers are downweighted rather than
    dropped: a day with a relative error of `outlier_scale` has weight 0.25, and an outage has near-zero weight.
    """
    if (forecast_start - history_start).days < 7 or forecast_end <= forecast_start:
        raise ValueError(
            "a forecast needs a week of history and at least one day to forecast"
        )
    grouped_pickups = filter_by_pickup_date(trips, history_start, forecast_end).groupBy(
        F.col("pickup_location_id").alias("pickup_zone"),
        F.col("pickup_datetime").cast("date").alias("day"),
    )
    daily_counts = materialize(
        grouped_pickups.agg(F.count("*").alias("trips")), "zone-days"
    )
    history = daily_counts.filter(F.col("day") < forecast_start)

    city_counts_by_day = dict(history.groupBy("day").sum("trips").collect())
    history_dates = [
        history_start + timedelta(offset)
        for offset in range((forecast_start - history_start).days)
    ]
    counts = np.array(
        [city_counts_by_day.get(day, 0) for day in history_dates], dtype=float
    )
    city_forecast = _extrapolate_series(
        counts, (forecast_end - forecast_start).days, trend_days, outlier_scale
    )

    weighted_trips = F.col("trips") * F.pow(
        0.5, F.datediff(F.lit(forecast_start), "day") / half_life_days
    )
    by_weekday = F.array(
        *(
            F.sum(F.when(F.weekday("day") == day, weighted_trips).otherwise(0.0))
            for day in range(7)
        )
    )
    profile = F.struct(
        by_weekday.alias("weekdays"), F.sum(weighted_trips).alias("total")
    )
    zones = (
        history.groupBy("pickup_zone")
        .agg(profile.alias("own"))
        .withColumn("city", history.agg(profile).scalar())
    )

    grid = zones.select(
        "*", F.posexplode(F.lit(city_forecast)).alias("days_ahead", "city_forecast")
    )
    grid = grid.withColumn("day", F.date_add(F.lit(forecast_start), "days_ahead"))
    zone_trips, city_trips = (
        F.get(f"{scope}.weekdays", F.weekday("day")) for scope in ("own", "city")
    )
    weekday_share = (
        zone_trips + shrinkage * F.try_divide(city_trips, "city.total")
    ) / (F.col("own.total") + shrinkage)
    zone_share = F.coalesce(
        F.try_divide(F.col("own.total") * weekday_share, city_trips), F.lit(0.0)
    )
    return grid.join(daily_counts, ["pickup_zone", "day"], "left").select(
        "pickup_zone",
        F.col("day").alias("forecast_date"),
        F.coalesce("trips", F.lit(0)).alias("actual_trips"),
        (zone_share * F.col("city_forecast")).alias("forecast_trips"),
    )


def _extrapolate_series(
    counts: np.ndarray, days_ahead: int, trend_days: float, outlier_scale: float
) -> list[float]:
    """Forecast a daily series using iteratively reweighted least squares (IRLS) with Geman-McClure weights."""
    days = np.arange(len(counts) + days_ahead)
    train_days, weights, weekday_factors = (
        days[: len(counts)],
        np.ones(len(counts)),
        np.ones(7),
    )
    for _ in range(_IRLS_ITERATIONS):
        seasonality = weekday_factors[train_days % 7]
        effective_weights = weights * seasonality**2
        mean_day = np.average(train_days, weights=effective_weights)
        mean_level = (weights * seasonality * counts).sum() / effective_weights.sum()
        regularized_sum_squares = (
            effective_weights * (train_days - mean_day) ** 2
        ).sum() + trend_days**3 / 12
        slope = (
            weights * seasonality * counts * (train_days - mean_day)
        ).sum() / regularized_sum_squares
        trend = (mean_level + slope * (days - mean_day)).clip(min=0)

        observed, expected = (
            np.bincount(train_days % 7, weights * series, minlength=7)
            for series in (counts, trend[train_days])
        )
        weekday_factors = np.divide(
            observed, expected, out=np.ones(7), where=expected > 0
        )
        fitted = trend * weekday_factors[days % 7]
        weights = (
            1
            + (
                (counts - fitted[train_days])
                / (outlier_scale * (fitted[train_days] + 1))
            )
            ** 2
        ) ** -2
    return fitted[len(counts) :].tolist()
