"""Row-level data quality checks. These are filters, so they are pushed down to the scan and need no shuffle.

Each check returns its failing rows; an empty result means it passed. The `..._fails` functions
expose the same conditions as predicates, so a suite can count failures for several checks in one scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import as_column

Bound = Column | str | float | None


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null."""
    return rows.filter(not_null_fails(column))


def accepted_range(
    rows: DataFrame,
    column: str,
    low: Bound = None,
    high: Bound = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows where `column` is out of range. Null values pass and null bounds are ignored.

    A bound can be a literal, a Column or a SQL expression string, such as another column's name.
    """
    return rows.filter(accepted_range_fails(column, low, high, inclusive))


def expression_is_true(
    rows: DataFrame, expression: Column | str, column: str | None = None
) -> DataFrame:
    """Return rows where `expression` is false. Rows where it evaluates to null pass.

    If `column` is given, `expression` is a SQL fragment appended to it, such as '>= 0'.
    """
    return rows.filter(expression_is_true_fails(expression, column))


def not_empty_string(rows: DataFrame, column: str, trim: bool = True) -> DataFrame:
    """Return rows where `column` is an empty string or, if `trim` is set, contains only spaces. Nulls pass."""
    return rows.filter(not_empty_string_fails(column, trim))


def not_null_fails(column: str) -> Column:
    return as_column(column).isNull()


def accepted_range_fails(
    column: str, low: Bound = None, high: Bound = None, inclusive: bool = True
) -> Column:
    value = as_column(column)
    is_out_of_range = F.lit(False)
    if low is not None:
        is_out_of_range |= (
            value < as_column(low) if inclusive else value <= as_column(low)
        )
    if high is not None:
        is_out_of_range |= (
            value > as_column(high) if inclusive else value >= as_column(high)
        )
    return is_out_of_range


def expression_is_true_fails(
    expression: Column | str, column: str | None = None
) -> Column:
    return ~as_column(expression if column is None else f"{column} {expression}")


def not_empty_string_fails(column: str, trim: bool = True) -> Column:
    return (F.trim(as_column(column)) if trim else as_column(column)) == ""
