"""Supersede earlier editions of monthly files with their reissues.

Unlike a merge, a reissue can delete a trip or lower its amounts. The raw layer keeps every edition
unchanged, and both the marts and the change log are derived from it, so jobs are idempotent.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import MICROS_PER_DAY
from tripmart.identifiers import slugify
from tripmart.operators.values import filter_by_matching_spans
from tripmart.plans.build import publish_marts
from tripmart.plans.staging import (
    DEDUP_KEY,
    HAS_VALID_KEY,
    TYPED_COLUMNS,
    dedup_rank,
    nullify_invalid_rank,
    unpack_dedup_rank,
    stage_trips,
    select_staging_columns,
)
from tripmart.sources.warehouse import Warehouse

EDITIONS_TABLE = "trip_editions"


def publish_edition(
    warehouse: Warehouse, edition_name: str, records_df: DataFrame
) -> None:
    """Append raw records as a new edition of the months they cover, and rebuild the four marts.

    The append is skipped if `edition_name` has already been ingested.
    """
    table = warehouse.raw.table(EDITIONS_TABLE, "edition")
    editions = table.latest().notes.get("editions", {})
    if edition_name not in editions:
        edition_df = records_df.withColumn("edition", F.lit(edition_name))
        table.create_if_missing(edition_df.schema)
        data_files = table.write(edition_df, partition=edition_name)
        months = [
            row[0]
            for row in table.read_pieces(data_files)
            .select("source_month")
            .distinct()
            .collect()
        ]
        editions = editions | {edition_name: months}
        table.commit(data_files, notes={"editions": editions})
    warehouse.raw.register(EDITIONS_TABLE)
    publish_marts(
        stage_trips(table.read().filter(_is_latest_edition(editions))), warehouse.final
    )


def apply_reissue(
    warehouse: Warehouse, edition_name: str, records_df: DataFrame
) -> DataFrame:
    """Run `publish_edition`, then save the fact table changes as `trip_changes_<edition_name>` and return them."""
    publish_edition(warehouse, edition_name, records_df)
    table = warehouse.raw.table(EDITIONS_TABLE)
    editions = list(table.latest().notes["editions"].items())
    index = [edition for edition, _ in editions].index(edition_name)
    changes_df = diff_trips(
        table.read(),
        _is_latest_edition(dict(editions[:index])),
        _is_latest_edition(dict(editions[: index + 1])),
    )
    return warehouse.final.publish(slugify(f"trip changes {edition_name}"), changes_df)


def diff_trips(raw: DataFrame, was_current: Column, is_current: Column) -> DataFrame:
    """Return the valid trips that differ between two snapshots of `raw`, as 'insert', 'update' or 'delete'.

    Columns hold the new values, or the old values for deletes; `total_before` is null for inserts. Only
    days with added or removed records are read, and both snapshots are deduplicated in a single shuffle.
    """
    valid_key_df = raw.filter(HAS_VALID_KEY)
    affected_df = filter_by_matching_spans(
        valid_key_df,
        "tpep_pickup_datetime",
        valid_key_df.filter(was_current != is_current),
        MICROS_PER_DAY,
    )
    trips_df = affected_df.groupBy(*DEDUP_KEY).agg(
        F.max(F.when(was_current, dedup_rank())).alias("before"),
        F.max(F.when(is_current, dedup_rank())).alias("after"),
    )
    changed_df = nullify_invalid_rank(
        nullify_invalid_rank(trips_df, "before"), "after"
    ).filter("NOT before <=> after")
    change_type = "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END"
    columns = {
        "change_type": change_type,
        **TYPED_COLUMNS,
        "total_before": "before.total_amount",
    }
    return select_staging_columns(
        changed_df.select("*", *unpack_dedup_rank(F.coalesce("after", "before"))),
        columns,
    )


def _is_latest_edition(editions: Mapping[str, list[str]]) -> Column:
    """Build a predicate matching records from the latest edition of their source month in `editions`."""
    latest_by_month = {
        month: edition_name
        for edition_name, months in editions.items()
        for month in months
    }
    is_latest = F.lit(False)
    for edition_name in editions:
        months = [
            month
            for month, edition in latest_by_month.items()
            if edition == edition_name
        ]
        matches_month = F.coalesce(
            F.col("source_month").isin(list(set(months) - {None})),
            F.lit(None in months),
        )
        is_latest |= (F.col("edition") == edition_name) & matches_month
    return is_latest
