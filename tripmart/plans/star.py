"""Star schema for clean trips: a date dimension, a zone dimension and a fact table with referential integrity."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import surrogate_key
from tripmart.operators.series import date_spine
from tripmart.quality.suite import Assertion, run_suite
from tripmart.session import create_small_df
from tripmart.sources.warehouse import Layer

DATES = "dim_date"
ZONES = "dim_zone"
FACT = "star_trips"
OUT_OF_RANGE_DATE_KEY = -1
_ZONE_ROLES = ("pickup", "dropoff")
_FACT_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "total_amount",
)

STAR_ASSERTIONS = (
    Assertion(DATES, "unique", "date_key"),
    Assertion(DATES, "sequential_values", "unix_date(calendar_date)"),
    Assertion(ZONES, "unique", "zone_key"),
    Assertion(
        FACT, "relationships", "date_key", {"other": DATES, "other_column": "date_key"}
    ),
    Assertion(
        FACT,
        "relationships",
        "pickup_zone_key",
        {"other": ZONES, "other_column": "zone_key"},
    ),
    Assertion(
        FACT,
        "relationships",
        "dropoff_zone_key",
        {"other": ZONES, "other_column": "zone_key"},
    ),
)


def publish_star(
    trips: DataFrame, zones: DataFrame, layer: Layer, start: date | str, end: date | str
) -> None:
    """Overwrite the three tables from staged trips, then raise ValueError if any integrity check fails.

    The date dimension covers [`start`, `end`), plus one member for all out-of-range dates. Zones
    referenced by trips but missing from the lookup become inferred members. Foreign keys are computed
    from each trip's own columns, so building the fact table requires no join.
    """
    pickup_date = F.col("pickup_datetime").cast("date")
    in_date_range = (pickup_date >= F.lit(start).cast("date")) & (
        pickup_date < F.lit(end).cast("date")
    )
    foreign_keys = {
        "date_key": F.when(in_date_range, _date_key(pickup_date)).otherwise(
            OUT_OF_RANGE_DATE_KEY
        )
    }
    foreign_keys |= {
        f"{role}_zone_key": surrogate_key([f"{role}_location_id"])
        for role in _ZONE_ROLES
    }
    fact = layer.publish(
        FACT,
        trips.select(
            *_FACT_COLUMNS, *(f"{role}_location_id" for role in _ZONE_ROLES)
        ).withColumns(foreign_keys),
    )

    models = {
        FACT: fact,
        DATES: layer.publish(DATES, _build_date_dimension(layer, start, end)),
        ZONES: layer.publish(ZONES, _build_zone_dimension(fact, zones)),
    }
    if failed := [
        outcome
        for outcome in run_suite(models, STAR_ASSERTIONS).outcomes
        if outcome.status != "pass"
    ]:
        raise ValueError(f"the star schema does not hold together: {failed}")


def read_star(layer: Layer) -> DataFrame:
    """Read the fact table joined to its date, pickup zone and dropoff zone attributes."""
    trips = (
        layer.table(FACT)
        .read()
        .join(layer.table(DATES).read().select("date_key", "iso_weekday"), "date_key")
    )
    zones = layer.table(ZONES).read().select("zone_key", "borough", "is_inferred")
    columns_by_role = {
        role: [f"{role}_zone_key", f"{role}_borough", f"{role}_zone_inferred"]
        for role in _ZONE_ROLES
    }
    for columns in columns_by_role.values():
        trips = trips.join(zones.toDF(*columns), columns[0])
    return trips.select(
        *_FACT_COLUMNS,
        "date_key",
        "iso_weekday",
        *columns_by_role["pickup"],
        *columns_by_role["dropoff"],
    )


def _date_key(day: Column) -> Column:
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def _build_date_dimension(
    layer: Layer, start: date | str, end: date | str
) -> DataFrame:
    calendar_date = F.col("date_day").cast("date")
    dates = date_spine(layer.spark, "day", start, end).select(
        _date_key(calendar_date).alias("date_key"),
        calendar_date.alias("calendar_date"),
        (F.weekday(calendar_date) + 1).cast("bigint").alias("iso_weekday"),
    )
    out_of_range_member = create_small_df(
        layer.spark, [(OUT_OF_RANGE_DATE_KEY,)], "date_key bigint"
    )
    return dates.unionByName(out_of_range_member, allowMissingColumns=True).hint(
        "rebalance"
    )


def _build_zone_dimension(fact: DataFrame, zones: DataFrame) -> DataFrame:
    referenced_ids = fact.select(
        F.explode(F.array(*(f"{role}_location_id" for role in _ZONE_ROLES))).alias(
            "location_id"
        )
    ).distinct()
    inferred = referenced_ids.join(zones, "location_id", "anti").withColumn(
        "is_inferred", F.lit(True)
    )
    members = zones.withColumn("is_inferred", F.lit(False)).unionByName(
        inferred, allowMissingColumns=True
    )
    return members.select(surrogate_key(["location_id"]).alias("zone_key"), "*")
