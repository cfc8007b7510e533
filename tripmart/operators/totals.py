"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.scratch import materialize
from tripmart.session import get_shuffle_partitions


def total_before(
    df: DataFrame,
    amount: Column,
    output_col: str,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the per-group running total of `amount`, starting at 0 and excluding the current row.

    To avoid processing a whole group in one task, the table is range-partitioned, materialized and summed
    per partition. A second window, over one row per partition and group, computes each partition's offset.
    Null keys form their own group, and the order of ties is undefined.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *group_by, *order_by
    )
    materialized = materialize(
        partitioned.withColumns({"_slice": F.spark_partition_id(), "_amount": amount}),
        "slices",
    )
    keyed = materialized.withColumn("_part", F.struct("_slice", *group_by))
    subtotals = keyed.groupBy("_part").agg(F.sum("_amount").alias("_amount"))
    offset_window = Window.partitionBy(
        F.col("_part").withField("_slice", F.lit(0))
    ).orderBy("_part._slice")
    offsets = subtotals.select(
        "_part", _exclusive_running_sum(offset_window).alias("_offset")
    )
    local_window = Window.partitionBy("_part").orderBy(*order_by)
    result = keyed.join(offsets, "_part").withColumn(
        output_col, F.col("_offset") + _exclusive_running_sum(local_window)
    )
    return result.drop("_slice", "_part", "_amount", "_offset")


def _exclusive_running_sum(window: Window) -> Column:
    return F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("_amount")
