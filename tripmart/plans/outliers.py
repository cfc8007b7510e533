"""Detect trip metrics that pass staging's fixed thresholds but are outliers for their route."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.lookups import look_up
from tripmart.operators.quantiles import exact_quantiles
from tripmart.scratch import materialize
from tripmart.sources.warehouse import Layer

OUTLIERS_TABLE = "trip_outliers"
METRICS = ("total_amount", "trip_distance", "average_speed_mph")
_TRIP_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
)
_ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
# Added to every threshold so that floating-point error on a flat-fare route is not flagged as an outlier.
_FLOAT_TOLERANCE = 0.000001


def route_outliers(
    trips_df: DataFrame,
    metrics: Sequence[str] = METRICS,
    iqr_multiplier: float = 3,
    min_samples: int = 10,
) -> DataFrame:
    """Return one row per staged trip and `metric` whose `value` is over `iqr_multiplier` IQRs below Q1 or above Q3.

    Exact quartiles are computed from the finite values on each route; routes with fewer than
    `min_samples` finite values are skipped. NaN and infinity are flagged with `direction` 'high'.
    """
    metrics_df = materialize(
        trips_df.select(*dict.fromkeys([*_TRIP_KEY, *_ROUTE_KEY, *metrics])),
        "screened-trips",
    )
    unpivoted_df = metrics_df.unpivot(
        [*_TRIP_KEY, *_ROUTE_KEY], list(metrics), "metric", "value"
    )
    value = F.col("value")
    group_cols = [*_ROUTE_KEY, "metric"]
    quartiles = {"route_q1": Fraction(1, 4), "route_q3": Fraction(3, 4)}
    quartiles_df = exact_quantiles(
        unpivoted_df.filter(F.abs(value) < math.inf), group_cols, "value", quartiles
    )
    quartiles_df = materialize(
        quartiles_df.filter(F.col("n_values") >= min_samples), "quartiles"
    )

    q1, q3 = map(F.col, quartiles)
    threshold = iqr_multiplier * (q3 - q1) + _FLOAT_TOLERANCE
    is_high = (value >= math.inf) | (value - q3 > threshold)
    direction = (
        F.when(is_high, "high").when(q1 - value > threshold, "low").alias("direction")
    )
    flagged_df = look_up(unpivoted_df, quartiles_df, group_cols, _TRIP_KEY)
    flagged_df = flagged_df.select(
        *unpivoted_df.columns,
        direction,
        F.col("n_values").alias("route_values"),
        q1,
        q3
    )
    return flagged_df.filter("direction IS NOT NULL")


def publish_outliers(trips_df: DataFrame, layer: Layer) -> DataFrame:
    """Overwrite the `trip_outliers` review table with the output of `route_outliers`, and return its rows."""
    return layer.publish(OUTLIERS_TABLE, route_outliers(trips_df))
