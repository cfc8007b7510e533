"""Pivot and unpivot operators."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripmart.functions.conversion import convert
from tripmart.identifiers import (
    filter_names,
    as_column,
    named,
    quoted,
    slugify,
    unique_column_name,
    without,
)

COMPARISONS = {
    "=": lambda column, value: column.eqNullSafe(value),
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": F.like,
    "ilike": F.ilike,
    "rlike": F.rlike,
}
_DISTINCT_AGGREGATES = {
    "count": F.count_distinct,
    "sum": F.sum_distinct,
    "avg": lambda col: F.try_divide(F.sum_distinct(col), F.count_distinct(col)),
    "min": F.min,
    "max": F.max,
}
# Up to this many pivot values, conditional aggregation is cheaper than two-phase aggregation.
MAX_TESTED_VALUES = 8


@dataclass(frozen=True, kw_only=True)
class PivotOptions:
    """Aggregation and column naming options for a pivot. By default, counts the rows matching each value.

    A row contributes `then_value` if `column <comparison> value` is true and `else_value` otherwise;
    both are literals or Columns. Unlike in Spark's built-in pivot, an empty cell defaults to 0 rather than null,
    a row can match several values, and values can be patterns. A pivot value of None matches nulls under '='.
    """

    aggregate: str = "sum"
    comparison: str = "="
    then_value: Any = 1
    else_value: Any = 0
    distinct: bool = False
    prefix: str = ""
    suffix: str = ""
    clean_names: bool = False

    def __post_init__(self) -> None:
        if self.comparison.lower() not in COMPARISONS:
            raise ValueError(
                f"comparison must be one of {list(COMPARISONS)}, not {self.comparison!r}"
            )
        if self.distinct and self.aggregate.lower() not in _DISTINCT_AGGREGATES:
            raise ValueError(
                f"distinct works with {list(_DISTINCT_AGGREGATES)}, not {self.aggregate!r}"
            )

    @property
    def are_separable(self) -> bool:
        """Whether a cell can be computed from its matching rows and just a count of the group's unmatched rows."""
        has_simple_else = self.else_value is None or not (
            self.distinct or isinstance(self.else_value, Column)
        )
        return (
            self.comparison == "="
            and self.aggregate.lower() in _DISTINCT_AGGREGATES
            and has_simple_else
        )

    def names(self, values: Sequence) -> list[str]:
        names = [
            f"{self.prefix}{'null' if value is None else value}{self.suffix}"
            for value in values
        ]
        if self.clean_names:
            names = [slugify(name) for name in names]
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(f"the values do not give distinct column names: {names}")
        return names

    def share(self, condition: Column) -> Column:
        return F.when(condition, self.then_value).otherwise(self.else_value)

    def total(self, agg_input: Column) -> Column:
        agg_name = self.aggregate.lower()
        return (
            _DISTINCT_AGGREGATES[agg_name](agg_input)
            if self.distinct
            else F.call_function(agg_name, agg_input)
        )

    def completed(
        self,
        partial: Column,
        n_non_null: Column,
        n_unmatched: Column,
        else_expr: Column,
    ) -> Column:
        """Merge a `partial` aggregate of `n_non_null` values with `n_unmatched` occurrences of `else_expr`."""
        agg_name = self.aggregate.lower()
        if agg_name == "count":
            return F.coalesce(partial, F.lit(0)) + (
                0 if self.else_value is None else n_unmatched
            )
        if self.else_value is None:
            return partial
        if agg_name == "sum":
            merged = F.coalesce(
                partial + else_expr * n_unmatched, else_expr * n_unmatched
            )
        elif agg_name == "avg":
            merged = F.coalesce(
                (partial * n_non_null + else_expr * n_unmatched)
                / (n_non_null + n_unmatched),
                else_expr,
            )
        else:
            merged = (F.least if agg_name == "min" else F.greatest)(partial, else_expr)
        return F.when(n_unmatched > 0, merged).otherwise(partial)


def pivot_columns(
    column: Column | str, values: Sequence, **choices: Any
) -> list[Column]:
    """Build one aggregate expression per pivot value, for use in `agg`. `choices` are `PivotOptions` fields."""
    options = PivotOptions(**choices)
    conditions = (
        COMPARISONS[options.comparison.lower()](as_column(column), F.lit(value))
        for value in values
    )
    return [
        options.total(options.share(cond)).alias(name)
        for cond, name in zip(conditions, options.names(values))
    ]


def pivot(
    rows: DataFrame,
    group_by: Sequence[str],
    column: Column | str,
    values: Sequence,
    **choices: Any,
) -> DataFrame:
    """Pivot to one row per group and one column per entry in `values`. `choices` are `PivotOptions` fields.

    With '=' and sum, count, avg, min or max, the per-row cost is independent of the number of pivot
    values. Other pivots compare each row with every value.
    """
    if (
        len(values) > MAX_TESTED_VALUES
        and (options := PivotOptions(**choices)).are_separable
    ):
        return _pivot_in_two_phases(rows, group_by, as_column(column), values, options)
    agg_exprs = pivot_columns(column, values, **choices)
    keys = [named(name) for name in group_by]
    return (
        rows.groupBy(*keys).agg(*agg_exprs)
        if agg_exprs
        else rows.select(*keys).distinct()
    )


def unpivot(
    rows: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and column in a single scan, preserving null values.

    Columns in `keep` are retained as identifiers and those in `remove` are dropped; both are case-insensitive.
    """
    if unknown_cols := without(keep, rows.columns):
        raise ValueError(f"cannot keep unknown columns {unknown_cols}")
    id_cols = [
        named(name)
        for requested in keep
        for name in filter_names(rows.columns, [requested])
    ]
    fields = without(rows.columns, [*keep, *remove])
    if not fields:
        raise ValueError("no column is left to unpivot")
    target_type = DataType.fromDDL(cast_to)
    values = [
        convert(named(name), rows.schema[name].dataType, target_type).alias(
            name.lower()
        )
        for name in fields
    ]
    return rows.unpivot(id_cols, values, field_name, value_name)


def _pivot_in_two_phases(
    rows: DataFrame,
    group_by: Sequence[str],
    column: Column,
    values: Sequence,
    options: PivotOptions,
) -> DataFrame:
    """Assign rows to pivot slots with a hash join, aggregate per group and slot, then project slots to columns.

    Rows matching no pivot value go to an extra slot, used only for its row count. Each group collects at most
    one partial aggregate per slot. Spark's built-in pivot is unsuitable because, for strings and dates, it
    compares each row with every value.
    """
    names = options.names(values)
    keys = [f"key_{i}" for i in range(len(group_by))]
    slot_col, value_col = (
        unique_column_name(rows.columns, name) for name in ("slot", "value")
    )
    slot_lookup = rows.sparkSession.range(1).select(
        F.posexplode(F.lit(list(values))).alias(slot_col, value_col)
    )
    joined = rows.join(
        F.broadcast(slot_lookup), column.eqNullSafe(F.col(value_col)), "left"
    )
    agg_inputs = joined.select(
        *map(named, group_by), slot_col, options.share(F.col(slot_col).isNotNull())
    )
    agg_inputs = agg_inputs.toDF(*keys, "slot", "share").fillna({"slot": len(values)})

    agg_exprs = {
        "own": options.total(F.col("share")),
        "filled": F.count("share"),
        "seen": F.count(F.lit(1)),
    }
    partials = agg_inputs.groupBy(*keys, "slot").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    groups = partials.groupBy(*keys).agg(
        F.collect_list(F.struct("slot", *agg_exprs)).alias("found"),
        F.expr("coalesce(sum(seen), 0) AS n_rows"),
    )
    cell_type = partials.schema["own"].dataType
    zero = F.lit(0).cast("bigint")

    def make_empty_partial(slot: Column) -> Column:
        typed_null = F.lit(None).cast(cell_type)
        return F.struct(
            slot.alias("slot"),
            typed_null.alias("own"),
            zero.alias("filled"),
            zero.alias("seen"),
        )

    def finalize_cell(partial: Column) -> Column:
        else_expr = F.lit(options.else_value).cast(agg_inputs.schema["share"].dataType)
        merged = options.completed(
            partial["own"],
            partial["filled"],
            F.col("n_rows") - partial["seen"],
            else_expr,
        )
        return merged.cast(cell_type)

    missing_slots = F.array_except(
        F.sequence(F.lit(0), F.lit(len(values))), "found.slot"
    )
    sorted_partials = F.sort_array(
        F.concat("found", F.transform(missing_slots, make_empty_partial))
    )
    finalized = groups.select(
        *keys, F.transform(sorted_partials, finalize_cell).alias("cells")
    )
    select_exprs = [*keys, *(f"cells[{i}]" for i in range(len(values)))]
    return finalized.selectExpr(
        *(
            f"{expr} AS {quoted(name)}"
            for expr, name in zip(select_exprs, [*group_by, *names])
        )
    )
