"""Aggregate checks on a whole table or, with `group_by`, on each group. A null key forms its own group.

Each check is a single aggregation with a few fixed-size buffers, partially aggregated on the map side.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import add_time_units, timestamp_ntz_literal
from tripmart.identifiers import as_column


def at_least_one(
    rows: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the groups in which `column` is always null; `filler_column` holds the non-null count (0).

    Without `group_by`, an empty table fails, and the scan stops at the first non-null value.
    """
    if not group_by:
        rows = rows.filter(as_column(column).isNotNull()).limit(1)
    counts = rows.groupBy(*group_by).agg(
        F.count(as_column(column)).alias("filler_column")
    )
    return counts.filter("filler_column = 0")


def not_constant(
    rows: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the groups with exactly one distinct non-null value; `filler_column` holds that count (1).

    Comparing min and max avoids shuffling the distinct values.
    """
    value = as_column(column)
    groups = rows.groupBy(*group_by).agg(
        (F.min(value) == F.max(value)).alias("_constant")
    )
    return groups.filter("_constant").select(
        *group_by, F.lit(1).cast("bigint").alias("filler_column")
    )


def not_null_proportion(
    rows: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the groups whose proportion of non-null values, `not_null_proportion`, is outside the inclusive bounds."""
    proportion = F.try_divide(F.count(as_column(column)), F.count("*")).alias(
        "not_null_proportion"
    )
    proportions = rows.groupBy(*group_by).agg(proportion)
    return proportions.filter(~F.col("not_null_proportion").between(at_least, at_most))


def recency(
    rows: DataFrame,
    column: str,
    unit: str,
    count: int,
    as_of: datetime | str | None = None,
    ignore_time: bool = False,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the stale groups, whose `most_recent` value is older than `threshold` (`as_of` minus `count` units).

    `as_of` defaults to the current time in the session time zone. With `ignore_time`, only dates are compared.
    A group with no non-null values passes.
    """
    now = F.localtimestamp() if as_of is None else timestamp_ntz_literal(as_of)
    most_recent = F.max(as_column(column))
    threshold = add_time_units(now, unit, -count)
    if ignore_time:
        most_recent = most_recent.cast("date")
        threshold = threshold.cast("date")
    groups = (
        rows.groupBy(*group_by)
        .agg(most_recent.alias("most_recent"))
        .withColumn("threshold", threshold)
    )
    return groups.filter("most_recent < threshold")
