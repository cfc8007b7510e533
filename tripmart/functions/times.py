"""Functions for timezone-naive timestamps (`timestamp_ntz`).

Spark's `date_trunc`, `timestamp_diff` and `unix_micros` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These functions are independent of that time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.identifiers import as_column

EPOCH = datetime(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000
TIME_UNITS = (
    "microsecond",
    "millisecond",
    "second",
    "minute",
    "hour",
    "day",
    "week",
    "month",
    "quarter",
    "year",
)
GRAINS = ("day", "week", "month")


def timestamp_ntz_literal(value: date | datetime | str) -> Column:
    """Create a `timestamp_ntz` literal. `lit` would interpret a Python datetime in the system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to `timestamp_ntz`, preserving fractional seconds."""
    return F.timestamp_add(
        "microsecond", as_column(micros), timestamp_ntz_literal(EPOCH)
    )


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a `timestamp_ntz` to epoch microseconds."""
    return F.call_function(
        "div",
        as_column(timestamp) - timestamp_ntz_literal(EPOCH),
        F.expr("INTERVAL 1 MICROSECOND"),
    )


def start_of_day(timestamp: Column | str) -> Column:
    """Truncate to midnight as `timestamp_ntz`. Return null for the earliest day, whose midnight is out of range."""
    return as_column(timestamp).cast("date").try_cast("timestamp_ntz")


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Return the first date of the day, week or month containing `timestamp`. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    day = as_column(timestamp).cast("date")
    return day if grain == "day" else F.trunc(day, grain)


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential index in which consecutive calendar months differ by 1."""
    timestamp = as_column(timestamp)
    return F.year(timestamp).cast("bigint") * 12 + F.month(timestamp)


def add_time_units(timestamp: Column, unit: str, count: Column | int) -> Column:
    """Add `count` days, months or other `TIME_UNITS` to `timestamp`."""
    return F.timestamp_add(normalize_time_unit(unit), F.lit(count), timestamp)


def normalize_time_unit(unit: str) -> str:
    """Return the unit in lowercase, or raise ValueError if it is unsupported."""
    if unit.lower() not in TIME_UNITS:
        raise ValueError(f"unit must be one of {TIME_UNITS}, not {unit!r}")
    return unit.lower()
