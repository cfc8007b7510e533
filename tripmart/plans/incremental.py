"""Incremental fact table updates that produce the same result as a full rebuild.

Duplicates of a trip share the same pickup time, so the table is partitioned by pickup period and
a batch only needs to read the partitions it has records for. There is no watermark: late-arriving
duplicates are always matched to the existing row.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import from_epoch_micros, period_start, to_epoch_micros
from tripmart.plans.marts import daily_summary, fact_trips
from tripmart.plans.staging import (
    DEDUP_KEY,
    HAS_VALID_KEY,
    IS_VALID,
    STAGED_COLUMNS,
    RAW_TO_STAGED_NAMES,
    TYPED_COLUMNS,
    deduplicate_trips,
    dedup_rank,
    select_staging_columns,
)
from tripmart.session import create_small_df
from tripmart.sources.datasets import RAW_SCHEMA, RAW_TIME_COLUMNS
from tripmart.sources.merging import (
    find_changed_partitions,
    upsert_rows,
    count_rows_by_partition,
)
from tripmart.sources.warehouse import Layer

FACT_TABLE = "fact_trips_live"
DAILY_TABLE = "daily_summary_live"
PERIOD = "pickup_period"
WITHDRAWN = "is_withdrawn"


class IncrementalFact:
    """The incrementally updated fact table `name`, created empty if it does not exist.

    A trip whose top-ranked record is invalid is soft-deleted (marked as withdrawn), so that a valid but
    lower-ranked duplicate cannot reinsert it. `read` and the catalog view `name` exclude these rows.

    `grain` sets the partition granularity of a new table: a finer grain scans less data for a
    late-arriving record, but produces more files.
    """

    def __init__(self, layer: Layer, name: str = FACT_TABLE, grain: str = "day"):
        self.layer, self.name = layer, name
        self._stored_name = f"{name}_stored"
        self.table = layer.table(self._stored_name, PERIOD)
        self.grain = self.table.latest().notes.get("grain", grain)
        if not self.table.exists():
            empty_df = _add_derived_columns(
                self._candidates(create_small_df(layer.spark, [], RAW_SCHEMA))
            )
            self.table.create_if_missing(empty_df.schema, notes={"grain": grain})

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the cleaned trips, optionally limited to the periods that start on the given dates."""
        return (
            self.table.read(periods).filter(~F.col(WITHDRAWN)).drop(WITHDRAWN, PERIOD)
        )

    def merge(self, batch_df: DataFrame) -> set[str]:
        """Upsert raw records in a single commit, and return the partitions that may have changed.

        New trips are appended, and a partition is rewritten only if a higher-ranked duplicate replaces or
        soft-deletes one of its trips. This makes it safe to retry a batch after an interruption.
        """
        merge_key = [RAW_TO_STAGED_NAMES[name] for name in DEDUP_KEY]
        row_counts = count_rows_by_partition(
            batch_df.filter(HAS_VALID_KEY), self._period()
        )
        periods = upsert_rows(
            self.table,
            self._candidates(batch_df),
            merge_key,
            dedup_rank(staged_names=True),
            row_counts,
            _add_derived_columns,
        )
        self.register()
        return periods

    def register(self) -> None:
        """Register a catalog view of the cleaned trips as of the latest commit."""
        columns = ", ".join(
            name for name in self.table.schema().names if name != WITHDRAWN
        )
        backing_table = self.layer.register(self._stored_name)
        self.layer.publish_view(
            self.name, f"SELECT {columns} FROM {backing_table} WHERE NOT {WITHDRAWN}"
        )

    def _period(self) -> Column:
        return period_start(from_epoch_micros("tpep_pickup_datetime"), self.grain)

    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the records that have a valid key, and return their typed source columns and pickup period."""
        deduped_df = deduplicate_trips(batch_df.filter(HAS_VALID_KEY)).withColumn(
            PERIOD, self._period()
        )
        return select_staging_columns(
            deduped_df,
            {name: TYPED_COLUMNS[name] for name in RAW_TO_STAGED_NAMES.values()}
            | {PERIOD: PERIOD},
        )


def _add_derived_columns(trips: DataFrame) -> DataFrame:
    """Add the trip ID, metrics and labels to merge candidates. Deferred to avoid doubling the shuffled row size."""
    raw_columns = {
        name: F.col(staged_name) for name, staged_name in RAW_TO_STAGED_NAMES.items()
    }
    raw_df = trips.withColumns(
        raw_columns
        | {name: to_epoch_micros(raw_columns[name]) for name in RAW_TIME_COLUMNS}
    )
    staged_df = select_staging_columns(
        raw_df, STAGED_COLUMNS | {WITHDRAWN: f"NOT ({IS_VALID})", PERIOD: PERIOD}
    )
    return fact_trips(staged_df, WITHDRAWN, PERIOD)


def update_daily_summary(fact: IncrementalFact, name: str = DAILY_TABLE) -> None:
    """Recompute the daily summary for partitions changed since the last call. Days with no trips left are removed."""
    table = fact.layer.table(name)
    changed_periods, metadata = find_changed_partitions(fact.table, table)
    if changed_periods or not table.exists():
        daily_df = daily_summary(fact.read(changed_periods))
        if table.exists():
            # `trip_date` is null only for the earliest representable day, whose midnight is out of range.
            trip_date = F.coalesce("trip_date", from_epoch_micros(F.lit(-(2**63))))
            daily_df = daily_df.union(
                table.read().filter(
                    ~period_start(trip_date, fact.grain)
                    .cast("string")
                    .isin(changed_periods)
                )
            )
        table.replace(daily_df.hint("rebalance"), notes=metadata)
    fact.layer.register(name)
