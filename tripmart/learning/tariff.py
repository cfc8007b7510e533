"""Estimate the tariff from observed fares using linear regression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trips outside these limits are treated as meter faults; such outliers would dominate a least-squares fit.
MAX_FARE = 300
MAX_MILES = 50
MINUTES_RANGE = (1, 180)

_VARIABLES = {
    "miles": "trip_distance",
    "minutes": "trip_duration_minutes",
    "fare": "fare_amount",
}


def fit_tariff(trips: DataFrame, train_year: int, test_year: int) -> DataFrame:
    """Fit fare = `intercept` + `per_mile` * miles + `per_minute` * minutes, and evaluate it on `test_year`.

    Both the least-squares coefficients and `test_rmse` are derived from means and covariances, so a single
    pass over the trips is enough. If there is no unique solution, the coefficients and `test_rmse` are null.
    """
    valid_trips = trips.filter(
        (F.col("fare_amount") <= MAX_FARE)
        & (F.col("trip_distance") <= MAX_MILES)
        & F.col("trip_duration_minutes").between(*MINUTES_RANGE)
    )
    moments = valid_trips.agg(
        _moments(train_year).alias("train"), _moments(test_year).alias("test")
    )

    train = F.col("train")
    variance_product = train.miles_miles * train.minutes_minutes
    determinant = variance_product - train.miles_minutes * train.miles_minutes
    has_unique_solution = (train.n > 2) & (determinant > 1e-12 * variance_product)
    per_mile_numerator = (
        train.miles_fare * train.minutes_minutes
        - train.minutes_fare * train.miles_minutes
    )
    per_minute_numerator = (
        train.minutes_fare * train.miles_miles - train.miles_fare * train.miles_minutes
    )
    coefficients = moments.withColumns(
        {
            "per_mile": F.when(has_unique_solution, per_mile_numerator / determinant),
            "per_minute": F.when(
                has_unique_solution, per_minute_numerator / determinant
            ),
        }
    ).withColumn(
        "intercept",
        train.fare
        - F.col("per_mile") * train.miles
        - F.col("per_minute") * train.minutes,
    )

    # A trip's residual is this weighted sum of its variables, minus the intercept.
    test = F.col("test")
    weights = {
        "miles": -F.col("per_mile"),
        "minutes": -F.col("per_minute"),
        "fare": F.lit(1.0),
    }
    bias = sum(weight * test[name] for name, weight in weights.items()) - F.col(
        "intercept"
    )
    variance = sum(
        weights[a] * weights[b] * test[f"{a}_{b}"] for a in weights for b in weights
    )
    return coefficients.select(
        train.n.alias("n_train"),
        test.n.alias("n_test"),
        "intercept",
        "per_mile",
        "per_minute",
        F.sqrt(F.abs(variance) + bias * bias).alias("test_rmse"),
    )


def _moments(year: int) -> Column:
    """Aggregate one year into a struct of row count `n`, variable means, and pairwise covariances `<a>_<b>`."""
    in_year = F.year("pickup_datetime") == year
    values = {
        name: F.when(in_year, F.col(column)) for name, column in _VARIABLES.items()
    }
    means = (F.avg(value).alias(name) for name, value in values.items())
    covariances = (
        F.covar_pop(*(values[name] for name in sorted((a, b)))).alias(f"{a}_{b}")
        for a in values
        for b in values
    )
    return F.struct(F.count_if(in_year).alias("n"), *means, *covariances)
