"""Gapless integer series and date spines, generated in parallel and in ascending order."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import (
    add_time_units,
    normalize_time_unit,
    timestamp_ntz_literal,
)

_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return a DataFrame with `generated_number` from 1 to `upper_bound` inclusive."""
    if upper_bound < 1:
        raise ValueError(f"the upper bound must be positive, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession,
    unit: str,
    start: date | datetime | str,
    end: date | datetime | str,
) -> DataFrame:
    """Generate `date_<unit>` with one row per unit from `start` up to, but excluding, the unit containing `end`.

    Values preserve the start's offset within the unit. They are dates if `start` is a date and the unit
    is at least a day, and TIMESTAMP_NTZ otherwise. Bounds may be ISO strings, such as '2024-01-01'.
    """
    if start is None or end is None:
        raise ValueError("a calendar needs both a start and an end")
    unit = normalize_time_unit(unit)
    start = _parse_time_bound(start)
    end = _parse_time_bound(end)
    num_periods = count_unit_boundaries(unit, start, end)
    if num_periods < 1:
        raise ValueError(f"no {unit} begins between {start} and {end}")
    spine_col = add_time_units(timestamp_ntz_literal(start), unit, F.col("id"))
    if not isinstance(start, datetime) and unit in ("day", "week", *_MONTHS_PER_UNIT):
        spine_col = spine_col.cast("date")
    return spark.range(num_periods).select(spine_col.alias(f"date_{unit}"))


def count_unit_boundaries(
    unit: str, start: date | datetime, end: date | datetime
) -> int:
    """Count the `unit` boundaries crossed from `start` to `end`: 10:50 to 12:10 is 2 hours. Weeks begin on Monday."""
    unit = normalize_time_unit(unit)

    def to_unit_index(timestamp: date | datetime) -> int:
        if unit in _MONTHS_PER_UNIT:
            return (timestamp.year * 12 + timestamp.month - 1) // _MONTHS_PER_UNIT[unit]
        if not isinstance(timestamp, datetime):
            timestamp = datetime.combine(timestamp, time())
        return (timestamp - datetime.min) // timedelta(**{f"{unit}s": 1})

    return to_unit_index(end) - to_unit_index(start)


def _parse_time_bound(bound: date | datetime | str) -> date | datetime:
    if not isinstance(bound, str):
        return bound
    text = bound.strip()
    return (
        date.fromisoformat(text)
        if len(text) <= len("yyyy-mm-dd")
        else datetime.fromisoformat(text)
    )
