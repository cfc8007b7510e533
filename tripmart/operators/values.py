"""Operators for listing a column's distinct values and filtering one table by the values in another."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.identifiers import as_column, named
from tripmart.ordering import Order, SortKey, sort_keys

# Default limit on the values collected to the driver for use as pivot columns or filter literals.
MAX_LISTED_VALUES = 10_000


def column_values(
    rows: DataFrame,
    column: Column | str,
    where: Column | str | None = None,
    order_by: Order = "count(*) desc",
    descending: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Return each distinct `value`, including null, with its count `n_rows`, sorted by aggregates or the column.

    `order_by` may be a string with several sort keys, such as 'max(seen) desc, count(*) asc'. Unless a key
    specifies otherwise, it sorts ascending (or descending if `descending` is set) with nulls last.
    Ties are broken by ascending value, nulls last. Setting `limit` also adds a 1-based `value_rank`.
    """
    if where is not None:
        rows = rows.filter(where)
    keys = {f"_key_{i}": key for i, key in enumerate(sort_keys(order_by))}
    value_counts = rows.groupBy(as_column(column).alias("value")).agg(
        F.count("*").alias("n_rows"),
        *(key.expression.alias(name) for name, key in keys.items()),
    )

    def build_sort_expr(name: str, key: SortKey) -> Column:
        is_descending = descending if key.descending is None else key.descending
        return key._replace(
            descending=is_descending, nulls_first=bool(key.nulls_first)
        ).applied_to(F.col(name))

    sort_order = [
        *(build_sort_expr(name, key) for name, key in keys.items()),
        F.asc_nulls_last("value"),
    ]
    if limit is None:
        return value_counts.orderBy(*sort_order).drop(*keys)
    rank = F.row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    return (
        value_counts.orderBy(*sort_order)
        .limit(limit)
        .select(rank.alias("value_rank"), "value", "n_rows")
    )


def list_column_values(
    spark: SparkSession,
    table: DataFrame | str,
    column: Column | str,
    default: Sequence | None = None,
    max_values: int = MAX_LISTED_VALUES,
    **choices: Any,
) -> list:
    """Collect a column's distinct values into a list, e.g. for a pivot. `choices` are passed to `column_values`.

    `table` may be a DataFrame or a table name. Returns `default` if the table is missing or yields no values;
    a missing table with no default raises LookupError. `max_values` bounds what is collected to the
    driver: exceeding it raises ValueError rather than truncating the list.
    """
    if isinstance(table, str):
        if not spark.catalog.tableExists(table):
            if default is None:
                raise LookupError(
                    f"table {table} does not exist and no default was given"
                )
            return list(default)
        table = spark.table(table)
    collected = column_values(table, column, **choices).take(max_values + 1)
    if len(collected) > max_values:
        raise ValueError(
            f"more than {max_values} distinct values; raise max_values or use column_values"
        )
    return [row.value for row in collected] or list(default or ())


def filter_by_matching_values(
    rows: DataFrame, column: str, other: DataFrame
) -> DataFrame:
    """Return the rows whose `column` value appears in the same column of `other`.

    A small set of strings or integers, such as months, becomes an IN filter that allows partition pruning
    and avoids a shuffle. Anything else falls back to a left semi join.
    """
    values = other.select(named(column)).dropna().distinct()
    collected = [row[0] for row in values.take(MAX_LISTED_VALUES + 1)]
    if len(collected) <= MAX_LISTED_VALUES and all(
        isinstance(value, (str, int)) for value in collected
    ):
        return rows.filter(named(column).isin(collected))
    return rows.join(
        values.toDF("_wanted"), named(column) == F.col("_wanted"), "left_semi"
    )


def filter_by_matching_spans(
    rows: DataFrame, column: str, other: DataFrame, width: int, ranges: int = 32
) -> DataFrame:
    """Bin the integer `column` into spans of `width`, e.g. a day, and return the rows whose span occurs in `other`.

    To allow predicate pushdown, the spans are also covered by up to `ranges` range filters on the column itself.
    """
    value = named(column)
    span = F.call_function("div", value, F.lit(width)) - (value % width < 0).cast("int")
    spans = other.select(span.alias("_span")).dropna().distinct()
    span_ids = sorted(row[0] for row in spans.take(MAX_LISTED_VALUES + 1))
    if len(span_ids) > MAX_LISTED_VALUES:
        return rows.join(spans, span == F.col("_span"), "left_semi")
    largest_gaps = sorted(
        sorted(pairwise(span_ids), key=lambda gap: gap[0] - gap[1])[: ranges - 1]
    )
    bounds = [
        *span_ids[:1],
        *(bound for gap in largest_gaps for bound in gap),
        *span_ids[-1:],
    ]
    range_filters = (
        value.between(max(first * width, -(2**63)), min((last + 1) * width, 2**63) - 1)
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return rows.filter(
        reduce(Column.__or__, range_filters, F.lit(False)) & span.isin(span_ids)
    )
