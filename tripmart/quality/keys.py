"""Data quality checks for key and code columns. All pre-aggregate before the shuffle, so skewed values are cheap."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import as_column
from tripmart.operators.repetition import repeat_rows


class KeyCountLimit(NamedTuple):
    """A check definition for shared scans, scored as the number of non-null keys with more than `most_rows` rows."""

    key: Column
    most_rows: int


def unique_limit(column: str) -> KeyCountLimit:
    return KeyCountLimit(as_column(column), 1)


def unique_combination_limit(columns: Sequence[str]) -> KeyCountLimit:
    if not columns:
        raise ValueError("name at least one column")
    return KeyCountLimit(F.struct(*map(as_column, columns)), 1)


def accepted_values_limit(column: str, values: Sequence) -> KeyCountLimit:
    return KeyCountLimit(F.when(is_unaccepted(column, values), as_column(column)), 0)


def not_accepted_values_limit(column: str, values: Sequence) -> KeyCountLimit:
    return KeyCountLimit(
        F.when(as_column(column).isin(list(values)), as_column(column)), 0
    )


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value (`unique_field`) with its row count (`n_records`)."""
    values = rows.select(as_column(column).alias("unique_field")).filter(
        "unique_field IS NOT NULL"
    )
    return _count_records(values).filter("n_records > 1")


def unique_combination(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicated combination of `columns`, treating nulls as equal."""
    if not columns:
        raise ValueError("name at least one column")
    key_counts = rows.groupBy(*map(as_column, columns)).agg(F.count("*").alias("_rows"))
    return key_counts.filter("_rows > 1").drop("_rows")


def accepted_values(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return each value (`value_field`) not in `values` with its row count (`n_records`). Nulls pass."""
    invalid_rows = rows.filter(is_unaccepted(column, values))
    return _count_records(invalid_rows.select(as_column(column).alias("value_field")))


def accepted_values_by_column(
    rows: DataFrame, accepted: Mapping[str, Sequence]
) -> DataFrame:
    """Run `accepted_values` on several columns of a common type in one pass, labelling results with `column_name`."""
    exprs = [
        F.when(is_unaccepted(name, values), as_column(name)).alias(name)
        for name, values in accepted.items()
    ]
    return _count_records(
        rows.unpivot([], exprs, "column_name", "value_field").filter(
            "value_field IS NOT NULL"
        )
    )


def not_accepted_values(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return the distinct forbidden `values` found in `column`, as `value_field`."""
    invalid_rows = rows.filter(as_column(column).isin(list(values)))
    return invalid_rows.select(as_column(column).alias("value_field")).distinct()


def is_unaccepted(column: str, values: Sequence) -> Column:
    """Return a predicate that is true when `column` is non-null and not in `values`."""
    non_null_values = [value for value in values if value is not None]
    return as_column(column).isNotNull() & ~as_column(column).isin(non_null_values)


def orphan_keys(
    rows: DataFrame,
    column: str,
    other: DataFrame,
    other_column: str,
    where: Column | str = "true",
    other_where: Column | str = "true",
) -> DataFrame:
    """Filter both sides and return each non-null key (`id`) missing from `other`, with its row count (`n_records`)."""
    child_keys = (
        rows.filter(where)
        .select(as_column(column).alias("id"))
        .filter("id IS NOT NULL")
    )
    parent_keys = (
        other.filter(other_where).select(as_column(other_column).alias("id")).distinct()
    )
    return _count_records(child_keys).join(parent_keys, "id", "left_anti")


def relationships(
    rows: DataFrame,
    column: str,
    other: DataFrame,
    other_column: str,
    where: Column | str = "true",
    other_where: Column | str = "true",
) -> DataFrame:
    """Expand `orphan_keys` to one row per orphaned record, with its key as `id` and a null `right_id`."""
    orphans = repeat_rows(
        orphan_keys(rows, column, other, other_column, where, other_where), "n_records"
    )
    parent_type = other.select(as_column(other_column)).schema[0].dataType
    return orphans.withColumn("right_id", F.lit(None).cast(parent_type))


def _count_records(values: DataFrame) -> DataFrame:
    return values.groupBy(*values.columns).agg(F.count("*").alias("n_records"))
