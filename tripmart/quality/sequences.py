"""Data quality checks that compare adjacent rows in sort order, across a whole table or within groups.

They run in parallel even without grouping columns or with heavily skewed groups.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tripmart.functions.times import add_time_units, start_of_day
from tripmart.identifiers import filter_names, as_column, named, slugify
from tripmart.operators.neighbours import NEXT_ROW_COLUMN, with_next_row

# For each gap rule: the operator comparing an upper bound to the next lower bound, and its label in column names.
GAP_RULES = {
    "allowed": (operator.le, "less_than_or_equal_to"),
    "not_allowed": (operator.eq, "equal_to"),
    "required": (operator.lt, "less_than"),
}


def sequential_values(
    rows: DataFrame,
    column: Column | str,
    step: float = 1,
    unit: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return each value that is not one `step` after its predecessor, which is included as `previous_<column>`.

    `step` is a number, or a time interval if a `unit` such as 'day' is given. Nulls and the first value
    in each group pass; duplicates fail. If `column` is an expression, it is aliased as `value`.
    """
    is_column_name = isinstance(column, str) and filter_names(rows.columns, [column])
    source_expr, column = (
        (named(column), column) if is_column_name else (as_column(column), "value")
    )
    value = named(column)
    values = rows.select(*map(named, group_by), source_expr.alias(column)).filter(
        value.isNotNull()
    )
    previous = F.col(NEXT_ROW_COLUMN)[column]
    if unit is None:
        expected = F.try_add(previous, F.lit(step))
    elif isinstance(values.schema[-1].dataType, DateType):
        value = start_of_day(value)
        expected = add_time_units(start_of_day(previous), unit, step)
    else:
        expected = add_time_units(previous, unit, step)
    is_out_of_sequence = previous.isNotNull() & ~value.eqNullSafe(expected)
    invalid_rows = with_next_row(
        values, group_by, [named(column)], keep=is_out_of_sequence, descending=True
    )
    return invalid_rows.withColumn(f"previous_{slugify(column)}", previous).drop(
        NEXT_ROW_COLUMN
    )


def mutually_exclusive_ranges(
    rows: DataFrame,
    lower: str,
    upper: str,
    partition_by: str | Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Return ranges that have invalid bounds or violate the `gaps` rule, with a boolean column for each check.

    Ranges are ordered by lower, then upper bound, nulls last. A null bound fails, except that the
    last range in a partition needs no next lower bound. A `partition_by` string is aliased as
    `partition_by_col`; columns passed as a sequence keep their names.
    """
    if gaps.replace(" ", "_") not in GAP_RULES:
        raise ValueError(f"gaps must be one of {list(GAP_RULES)}, not {gaps!r}")
    gap_op, gap_label = GAP_RULES[gaps.replace(" ", "_")]
    bounds_op, bounds_label = GAP_RULES[
        "allowed" if zero_length_allowed else "required"
    ]

    keys = (
        {"partition_by_col": partition_by}
        if isinstance(partition_by, str)
        else {n: n for n in partition_by}
    )
    source_columns = keys | {"lower_bound": lower, "upper_bound": upper}
    ranges = rows.select(
        *(as_column(source).alias(name) for name, source in source_columns.items())
    )

    low = F.col("lower_bound")
    high = F.col("upper_bound")
    next_low = F.col(NEXT_ROW_COLUMN)["lower_bound"]
    is_last = F.col(NEXT_ROW_COLUMN).isNull()
    has_valid_bounds = F.coalesce(bounds_op(low, high), F.lit(False))
    has_valid_gap = F.coalesce(gap_op(high, next_low), is_last)
    return with_next_row(
        ranges, list(keys), [low, high], keep=~(has_valid_bounds & has_valid_gap)
    ).select(
        *map(named, source_columns),
        next_low.alias("next_lower_bound"),
        is_last.alias("is_last_record"),
        has_valid_bounds.alias(f"lower_bound_{bounds_label}_upper_bound"),
        has_valid_gap.alias(f"upper_bound_{gap_label}_next_lower_bound"),
    )
