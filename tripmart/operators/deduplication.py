"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.identifiers import as_column
from tripmart.operators.sampling import sample_rows
from tripmart.ordering import Order, to_sort_columns
from tripmart.session import get_shuffle_partitions

# A key is hot if it appears at least this many times in a sample of twice as many rows per shuffle partition.
_HOT_KEY_SAMPLE_HITS = 32


def deduplicate(
    df: DataFrame, key_cols: Sequence[Column | str], order_by: Order
) -> DataFrame:
    """Return the first row per key according to `order_by`, with all columns unchanged. Null keys form a group.

    `order_by` may be a string, such as 'effective_date desc nulls first, version desc'. Spark runs this as a
    top-1 before and after the shuffle, so each task shuffles at most one row per key regardless of
    group size.
    """
    return (
        df.withColumn("_place", _place([*map(as_column, key_cols)], order_by))
        .filter("_place = 1")
        .drop("_place")
    )


def mark_first(
    df: DataFrame, key_cols: Sequence[Column | str], order_by: Order, flag_col: str
) -> DataFrame:
    """Return all rows, with `flag_col` set to true on those that `deduplicate` would keep.

    A single window partitioned by key would send all rows of a skewed key to one task. Instead, hot keys
    are detected by sampling and ranked in two stages: first within each input partition, then across
    the top rows of those partitions. All other rows are shuffled once.
    """
    key_cols = [as_column(column) for column in key_cols]
    if not (hot_hashes := find_hot_key_hashes(df, key_cols)):
        return df.withColumn(flag_col, _is_first_row(key_cols, order_by))

    is_hot = F.xxhash64(*key_cols).isin(hot_hashes)
    salted_df = df.filter(is_hot).withColumn("_heat", F.spark_partition_id())
    locally_ranked_df = salted_df.withColumn(
        "_lane",
        F.when(_is_first_row([*key_cols, "_heat"], order_by), -1).otherwise(
            F.col("_heat")
        ),
    )
    flagged_df = locally_ranked_df.withColumn(
        flag_col, _is_first_row([*key_cols, "_lane"], order_by) & (F.col("_lane") == -1)
    ).drop("_heat", "_lane")
    return (
        df.filter(~is_hot)
        .withColumn(flag_col, _is_first_row(key_cols, order_by))
        .union(flagged_df)
    )


def find_hot_key_hashes(df: DataFrame, key_cols: Sequence[Column | str]) -> list[int]:
    """Return the `xxhash64` of each key estimated from a sample to fill at least half a shuffle partition."""
    hashes = df.select(F.xxhash64(*key_cols).alias("hash"))
    sample = sample_rows(
        hashes, 2 * _HOT_KEY_SAMPLE_HITS * get_shuffle_partitions(df.sparkSession)
    )
    hot_key_counts = (
        sample.groupBy("hash").count().filter(F.col("count") >= _HOT_KEY_SAMPLE_HITS)
    )
    return [row[0] for row in hot_key_counts.collect()]


def _is_first_row(key_cols: Sequence[Column | str], order_by: Order) -> Column:
    return _place(key_cols, order_by) == 1


def _place(key_cols: Sequence[Column | str], order_by: Order) -> Column:
    if not (sort_cols := to_sort_columns(order_by)):
        raise ValueError("an order is needed to choose between the rows of a key")
    return F.row_number().over(Window.partitionBy(*key_cols).orderBy(*sort_cols))
