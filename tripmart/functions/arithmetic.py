"""Row-wise arithmetic that handles nulls and division by zero."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.identifiers import as_column


def safe_add(terms: Sequence[Column | str]) -> Column:
    """Add the terms from left to right, treating null as 0. The result is never null."""
    return reduce(operator.add, _nulls_as_zero(terms))


def safe_subtract(terms: Sequence[Column | str]) -> Column:
    """Subtract the remaining terms from the first, treating null as 0."""
    return reduce(operator.sub, _nulls_as_zero(terms))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is zero or either operand is null."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def width_bucket(
    value: Column | str, low: Column | float, high: Column | float, num_buckets: int
) -> Column:
    """Return the 1-based bucket number of `value` in an equal-width histogram from `low` to `high`.

    Each bucket includes its lower bound. Values below `low` map to 0, values at or above `high` map to
    `num_buckets + 1`, and null and NaN map to null.
    """
    if num_buckets < 1:
        raise ValueError(f"a histogram needs at least one bucket, not {num_buckets}")
    return F.width_bucket(as_column(value), F.lit(low), F.lit(high), F.lit(num_buckets))


def _nulls_as_zero(terms: Sequence[Column | str]) -> list[Column]:
    if isinstance(terms, (str, Column)) or not terms:
        raise ValueError("expected a list of one or more columns")
    return [F.coalesce(as_column(term), F.lit(0)) for term in terms]
