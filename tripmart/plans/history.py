"""Type 2 slowly changing dimension (SCD2): validity periods for an entity's tracked attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named, quoted
from tripmart.operators.deduplication import deduplicate
from tripmart.operators.neighbours import NEXT_ROW_COLUMN, with_next_row
from tripmart.operators.totals import total_before
from tripmart.ordering import Order
from tripmart.scratch import materialize
from tripmart.sources.merging import (
    find_changed_partitions,
    repartition_for_write,
    upsert_rows,
)
from tripmart.sources.warehouse import Layer

_BUCKET, _DIGEST = "key_bucket", "row_digest"


def build_scd2_history(
    versions_df: DataFrame,
    key: str,
    time_col: str,
    tracked: Sequence[str],
    tiebreaker: Order,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per period: `key`, 1-based `period_no`, `valid_from`, `valid_to`, then `carried` and `tracked`.

    Versions are deduplicated on key and timestamp, keeping the first in `tiebreaker` order. A period starts
    when a version differs from the previous one in a tracked column (null-safe comparison), and takes that
    version's values. The current period has a null `valid_to`. A key's versions need not fit in a single task.
    """
    columns = [named(name) for name in (key, time_col, *carried, *tracked)]
    deduped_df = materialize(
        deduplicate(versions_df, [named(key), named(time_col)], tiebreaker).select(
            columns
        ),
        "versions",
    )
    is_unchanged = F.struct(*map(named, tracked)).eqNullSafe(
        F.struct(*(F.col(NEXT_ROW_COLUMN)[name] for name in tracked))
    )
    starts_df = with_next_row(
        deduped_df,
        [key],
        [named(time_col)],
        keep=F.col(NEXT_ROW_COLUMN).isNull() | ~is_unchanged,
        descending=True,
    )
    periods_df = with_next_row(
        materialize(starts_df.drop(NEXT_ROW_COLUMN), "period-starts"),
        [key],
        [named(time_col)],
        keep=F.lit(True),
    )
    return total_before(
        periods_df, F.lit(1), "_earlier", [named(time_col)], [key]
    ).select(
        named(key),
        (F.col("_earlier") + 1).alias("period_no"),
        named(time_col).alias("valid_from"),
        F.col(NEXT_ROW_COLUMN)[time_col].alias("valid_to"),
        *columns[2:],
    )


class Scd2HistoryTable:
    """Incrementally maintains `build_scd2_history` output in the table `name`. Versions may arrive out of order.

    Every version is kept in `<name>_versions`, since late data can turn a redundant version into a change. Rows
    with a null key or timestamp are quarantined in `<name>_set_aside`. Tables are hash-partitioned into
    `buckets` buckets by key, or by row digest for quarantined rows.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        key: str,
        time_col: str,
        tracked: Sequence[str],
        tiebreaker: Order,
        carried: Sequence[str] = (),
        buckets: int = 64,
    ):
        self.layer = layer
        self.name = name
        self.key = key
        self.time = time_col
        self._periods_of = lambda versions_df: build_scd2_history(
            versions_df, key, time_col, tracked, tiebreaker, carried
        )
        self.versions, self.set_aside, self.periods = (
            layer.table(f"{name}_{suffix}", _BUCKET)
            for suffix in ("versions", "set_aside", "periods")
        )
        self.buckets = self.versions.latest().notes.get("buckets", buckets)

    def read(self) -> DataFrame:
        return self.periods.read().drop(_BUCKET)

    def add(self, batch_df: DataFrame) -> None:
        """Append new versions and rebuild their buckets' history. Idempotent and safe to retry if interrupted."""
        row_json = F.to_json(
            F.struct(
                *(named(name).cast("string").alias(name) for name in batch_df.columns)
            )
        )
        hashed_df = batch_df.distinct().withColumn(_DIGEST, F.sha2(row_json, 256))
        is_valid = named(self.key).isNotNull() & named(self.time).isNotNull()
        for table, updates_df in (
            (
                self.set_aside,
                hashed_df.filter(~is_valid).withColumn(_BUCKET, self._bucket(_DIGEST)),
            ),
            (
                self.versions,
                hashed_df.filter(is_valid).withColumn(_BUCKET, self._bucket(self.key)),
            ),
        ):
            table.create_if_missing(updates_df.schema, notes={"buckets": self.buckets})
            upsert_rows(table, updates_df, [_DIGEST])
        self._catch_up()

        columns = ", ".join(map(quoted, self.read().columns))
        backing_table = self.layer.register(f"{self.name}_periods")
        self.layer.publish_view(self.name, f"SELECT {columns} FROM {backing_table}")

    def _bucket(self, column: str) -> Column:
        return F.pmod(F.xxhash64(named(column)), F.lit(self.buckets)).cast("string")

    def _catch_up(self) -> None:
        changed_buckets, metadata = find_changed_partitions(self.versions, self.periods)
        if changed_buckets or not self.periods.exists():
            periods_df = self._periods_of(
                self.versions.read(changed_buckets)
            ).withColumn(_BUCKET, self._bucket(self.key))
            self.periods.replace(
                repartition_for_write(periods_df, _BUCKET), changed_buckets, metadata
            )
