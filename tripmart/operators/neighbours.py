"""A skew-tolerant `lead` for comparing consecutive rows without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.operators.sampling import sample_rows
from tripmart.session import get_shuffle_partitions

NEXT_ROW_COLUMN = "next_row"
_BOUNDARY_MARKER = -1
_SAMPLES_PER_SLICE = 32


def with_next_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    keep: Column,
    num_slices: int | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add a `next_row` struct, null for the last row of each group, and filter by the predicate `keep`.

    Rows are sorted by `order_by`, nulls last, or in exactly the reverse order if `descending`.

    A window partitioned by group would send a skewed group, or the whole table if ungrouped, to one task.
    Instead, one shuffle splits the rows into `num_slices` balanced range partitions (by default, the shuffle
    partition count) regardless of group boundaries. `lead` runs within each partition, and a second pass over
    just their first and last rows links rows across partition boundaries. The order of ties is undefined.
    """
    sort_cols = [*(named(name) for name in group_by), *order_by]
    sort_order = [
        col.desc_nulls_first() if descending else col.asc_nulls_last()
        for col in sort_cols
    ]
    row_struct = F.struct(*(named(name) for name in df.columns))

    num_slices = num_slices or get_shuffle_partitions(df.sparkSession)
    sliced = _assign_range_slices(df, sort_cols, num_slices)
    if descending:
        sliced = sliced.withColumn("_slice", num_slices - 1 - F.col("_slice"))
    slice_window = Window.partitionBy("_slice").orderBy(*sort_order)
    paired = sliced.repartitionById(num_slices, "_slice").withColumns(
        {
            "_after": F.lead(row_struct).over(slice_window),
            "_place": F.row_number().over(slice_window),
        }
    )

    same_group = F.lit(True)
    for name in group_by:
        same_group &= F.col("_after")[name].eqNullSafe(named(name))
    next_in_group = F.when(same_group, F.col("_after"))
    is_boundary = (F.col("_place") == 1) | F.col("_after").isNull()
    candidates = paired.withColumn(NEXT_ROW_COLUMN, next_in_group).filter(
        is_boundary | keep
    )

    boundary_window = Window.partitionBy(
        F.when(is_boundary, _BOUNDARY_MARKER).otherwise(F.col("_slice"))
    ).orderBy("_slice", "_place")
    resolved = candidates.withColumn(
        "_after", F.coalesce("_after", F.lead(row_struct).over(boundary_window))
    )
    return resolved.select(
        *(named(name) for name in df.columns), next_in_group.alias(NEXT_ROW_COLUMN)
    ).filter(keep)


def _assign_range_slices(
    df: DataFrame, sort_cols: Sequence[Column], num_slices: int
) -> DataFrame:
    """Add `_slice`, a range partition ID ascending with `sort_cols`, by binary search over sampled bounds."""
    # Break ties by input partition ID, so that even identical rows are spread across slices.
    fields = [field for col in sort_cols for field in (col.isNull(), col)] + [
        F.spark_partition_id()
    ]
    keyed = df.withColumn(
        "_key", F.struct(*(field.alias(f"part_{i}") for i, field in enumerate(fields)))
    )
    sample = sample_rows(keyed.select("_key"), _SAMPLES_PER_SLICE * num_slices)
    sorted_sample = sample.agg(F.array_sort(F.collect_list("_key")).alias("drawn"))
    bound_indices = F.slice(
        F.sequence(F.lit(0), F.lit(num_slices - 1)), 2, num_slices - 1
    )
    bounds = F.transform(
        bound_indices,
        lambda i: F.get("drawn", (i / num_slices * F.size("drawn")).cast("int")),
    )
    sliced = keyed.withColumns(
        {"_bounds": sorted_sample.select(bounds).scalar(), "_slice": F.lit(0)}
    )
    # One projection per step keeps the search eligible for codegen, unlike a loop within a single expression.
    for bit in reversed(range((num_slices - 1).bit_length())):
        candidate = f"_slice + {1 << bit}"
        sliced = sliced.withColumn(
            "_slice",
            F.expr(f"IF(get(_bounds, {candidate} - 1) < _key, {candidate}, _slice)"),
        )
    return sliced.drop("_key", "_bounds")
