"""Predict trip duration from features known at pickup time.

Duration is modelled as a power of distance, times an hourly factor that differs between weekdays and weekends.
Fitting in log space limits the influence of outliers such as stuck meters and keeps predictions near the median.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.plans.staging import MAX_DURATION_MINUTES

_NUM_TIME_SLOTS = 48


@dataclass(frozen=True)
class DurationModel:
    """Regression model: log(1 + minutes) = offsets[time slot] + slope * log(miles) + curve * log(miles)**2."""

    offsets: tuple[float, ...]
    slope: float
    curve: float

    def predicted_minutes(self) -> Column:
        log_distance = F.log("trip_distance")
        offset = F.get(F.lit(list(self.offsets)), _time_slot())
        log_duration = (
            offset
            + self.slope * log_distance
            + self.curve * log_distance * log_distance
        )
        return F.least(
            F.greatest(F.expm1(log_duration), F.lit(0.0)),
            F.lit(float(MAX_DURATION_MINUTES)),
        )


def fit_duration_model(
    trips: DataFrame, shrinkage: float = 5.0
) -> DurationModel | None:
    """Fit the model by ridge regression, or return None if there are no trips.

    Spark aggregates the normal equations per time slot, so at most 48 rows are collected and solved on the driver.
    `shrinkage` is the trip count at which a slot's offset is halfway between the global intercept and its own estimate.
    """
    log_distance = F.log("trip_distance")
    log_duration = F.log1p("trip_duration_minutes")
    powers = [F.pow(log_distance, exponent) for exponent in range(5)]
    slot_sums = trips.groupBy(_time_slot().alias("slot")).agg(
        F.array(*(F.sum(power) for power in powers)).alias("powers"),
        F.array(*(F.sum(power * log_duration) for power in powers[:3])).alias(
            "products"
        ),
    )
    slot_rows = slot_sums.collect()
    if not slot_rows:
        return None

    # Coefficient order: global intercept, linear term, quadratic term, then each slot's deviation from the intercept.
    gram = np.diag([0.0, 1e-6, 1e-3] + [shrinkage] * _NUM_TIME_SLOTS)
    moment = np.zeros(3 + _NUM_TIME_SLOTS)
    exponents = np.array([0, 1, 2, 0])
    for slot, power_sums, product_sums in slot_rows:
        coef_indices = [0, 1, 2, 3 + slot]
        gram[np.ix_(coef_indices, coef_indices)] += np.array(power_sums)[
            np.add.outer(exponents, exponents)
        ]
        moment[coef_indices] += np.array(product_sums)[exponents]
    intercept, slope, curve, *slot_effects = np.linalg.solve(gram, moment).tolist()
    return DurationModel(
        tuple(intercept + effect for effect in slot_effects), slope, curve
    )


def predict_durations(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `predicted_minutes` to `trips` using a model fitted only on `train_df`, or null if `train_df` is empty."""
    model = fit_duration_model(train_df)
    return trips.withColumn(
        "predicted_minutes",
        model.predicted_minutes() if model else F.lit(None).cast("double"),
    )


def _time_slot() -> Column:
    return F.hour("pickup_datetime") + F.when(
        F.weekday("pickup_datetime") >= 5, 24
    ).otherwise(0)
