"""Upserts into a partitioned table with one row per key, and change tracking for derived tables.

Rows with new keys are appended. A partition is rewritten only if it contains a superseded row.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.scratch import materialize
from tripmart.sources.tables import ParquetTable, can_broadcast

_SOURCE_WRITES_KEY = "built_from"


def repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files while splitting large partitions across tasks."""
    return df.hint("rebalance", partition_by).sortWithinPartitions(partition_by)


def count_rows_by_partition(df: DataFrame, partition_col: Column) -> dict[str, int]:
    """Return row counts keyed by the string value of `partition_col`."""
    return dict(df.groupBy(partition_col.cast("string")).count().collect())


def upsert_rows(
    table: ParquetTable,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    priority: Column | None = None,
    partition_counts: Mapping[str, int] | None = None,
    add_derived_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> set[str]:
    """Upsert rows with a new key or a higher `priority` than the existing row, and return the batch's partitions.

    Keys must be unique in `batch_df`, and a key must always map to the same partition. Ties keep the existing
    row, so the upsert is idempotent. Only the batch's partitions are scanned. Pass `partition_counts` (see
    `count_rows_by_partition`) if the counts, or upper bounds on them, are available more cheaply.

    `batch_df` may omit columns that `add_derived_columns` computes row by row from the others. These are
    added at write time, for both new and rewritten rows, so they are never shuffled.
    """
    partition_col = named(table.partition_by)
    key_cols = [*key_cols, table.partition_by]
    partition_counts = (
        count_rows_by_partition(batch_df, partition_col)
        if partition_counts is None
        else partition_counts
    )
    existing_partitions = {
        segment.partition for segment in table.pieces(partition_counts)
    }
    update_counts = dict.fromkeys(partition_counts.keys() - existing_partitions, 0)
    if existing_partitions:
        # Rows for new partitions cannot match an existing row, so they skip the join.
        in_existing_partition = (
            partition_col.cast("string").isin(existing_partitions).eqNullSafe(True)
            if update_counts
            else F.lit(True)
        )
        priority = F.lit(0) if priority is None else priority
        upserts_df = _select_rows_to_upsert(
            batch_df.filter(in_existing_partition),
            sum(map(partition_counts.get, existing_partitions)),
            table.read(existing_partitions),
            key_cols,
            priority,
        )
        update_counts |= dict(
            upserts_df.groupBy(partition_col.cast("string"))
            .agg(F.count("_beats"))
            .collect()
        )
        rewrite_df = table.read(
            {name for name, count in update_counts.items() if count}
        ).select(*map(named, batch_df.columns))
        unchanged_df = _join_on_key(
            rewrite_df,
            upserts_df.filter("_beats"),
            sum(update_counts.values()),
            key_cols,
            "anti",
        )
        batch_df = unchanged_df.unionByName(upserts_df.drop("_beats")).unionByName(
            batch_df.filter(~in_existing_partition)
        )
    if update_counts:
        replaced_segments = table.pieces(
            {name for name, count in update_counts.items() if count}
        )
        table.commit(
            table.write(
                add_derived_columns(repartition_for_write(batch_df, table.partition_by))
            ),
            replaced_segments,
        )
    return set(partition_counts)


def find_changed_partitions(
    source: ParquetTable, derived: ParquetTable
) -> tuple[set[str], dict]:
    """Return the `source` partitions that are stale in `derived`, and the notes to commit after refreshing them.

    The derived table records the last write ID of each source partition, so it also catches up after a failed run.
    """
    current_writes = {
        segment.partition: segment.write_id for segment in source.pieces()
    }
    processed_writes = derived.latest().notes.get(_SOURCE_WRITES_KEY, {})
    return {
        partition for partition, _ in current_writes.items() ^ processed_writes.items()
    }, {_SOURCE_WRITES_KEY: current_writes}


def _select_rows_to_upsert(
    batch_df: DataFrame,
    batch_size: int,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    priority: Column,
) -> DataFrame:
    """Return the batch rows to write. `_beats` is true for updates and null for inserts."""
    if can_broadcast(batch_size):
        # Prefilter with a broadcast semi join to avoid shuffling all the existing rows.
        existing_df = _join_on_key(existing_df, batch_df, batch_size, key_cols, "semi")
    existing_keys_df = existing_df.select(
        *_alias_join_keys(key_cols),
        priority.alias("_rank"),
        F.lit(True).alias("_beats"),
    )
    upserts_df = batch_df.join(
        existing_keys_df, _null_safe_join_condition(key_cols), "left"
    ).filter(F.col("_beats").isNull() | (priority > F.col("_rank")))
    return materialize(
        upserts_df.select(*map(named, batch_df.columns), "_beats"), "winners"
    )


def _join_on_key(
    left_df: DataFrame,
    right_df: DataFrame,
    right_count: int,
    key_cols: Sequence[str],
    how: str,
) -> DataFrame:
    keys_df = right_df.select(*_alias_join_keys(key_cols))
    return left_df.join(
        F.broadcast(keys_df) if can_broadcast(right_count) else keys_df,
        _null_safe_join_condition(key_cols),
        how,
    )


def _alias_join_keys(key_cols: Sequence[str]) -> list[Column]:
    return [named(name).alias(f"_other_{name}") for name in key_cols]


def _null_safe_join_condition(key_cols: Sequence[str]) -> Column:
    return reduce(
        Column.__and__,
        (named(name).eqNullSafe(named(f"_other_{name}")) for name in key_cols),
    )
