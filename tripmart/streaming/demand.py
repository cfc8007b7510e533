"""Live demand per pickup zone, from a booking log with late-arriving and duplicate requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.times import add_time_units, period_start
from tripmart.sources.datasets import SCHEMAS
from tripmart.sources.merging import (
    find_changed_partitions,
    repartition_for_write,
    upsert_rows,
)
from tripmart.sources.warehouse import Layer
from tripmart.streaming.feeds import Feed

DEMAND_TABLE = "zone_demand"
PERIOD_COLUMN = "window_period"
WINDOW_MINUTES, STEP_MINUTES = 60, 30


def maintain_zone_demand(
    feed: Feed, layer: Layer, name: str = DEMAND_TABLE, grain: str = "day"
) -> StreamingQuery:
    """Maintain a table of total and unserved request counts per zone and one-hour sliding window.

    There is no watermark, so deduplication needs the full request history. Executors cannot hold that
    unbounded state, so requests are stored in a separate table, partitioned by period (`grain`). Each
    micro-batch upserts its requests, and only the affected partitions are re-aggregated. Both steps are
    idempotent, so replaying a batch after a restart is safe.
    """
    request_stream = feed.read(layer.spark, SCHEMAS["ride_requests"])
    requests_table = layer.table(f"{name}_requests", PERIOD_COLUMN)
    demand_table = layer.table(name, PERIOD_COLUMN)
    grain = requests_table.latest().notes.get("grain", grain)
    requests_table.create_if_missing(
        _deduplicate_requests(request_stream, grain).schema, notes={"grain": grain}
    )
    demand_table.create_if_missing(
        _count_requests_by_window(requests_table.read([]), grain).schema
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_rows(
            requests_table, _deduplicate_requests(batch_df, grain), ["request_id"]
        )
        changed_partitions, commit_metadata = find_changed_partitions(
            requests_table, demand_table
        )
        if changed_partitions:
            demand_table.replace(
                repartition_for_write(
                    _count_requests_by_window(
                        requests_table.read(changed_partitions), grain
                    ),
                    PERIOD_COLUMN,
                ),
                changed_partitions,
                commit_metadata,
            )
        layer.register(name)

    return feed.start(request_stream.writeStream.foreachBatch(process_batch))


def read_zone_demand(layer: Layer, name: str = DEMAND_TABLE) -> DataFrame:
    """Read the table written by `maintain_zone_demand`."""
    return layer.table(name).read().drop(PERIOD_COLUMN)


def _deduplicate_requests(events_df: DataFrame, grain: str) -> DataFrame:
    """Deduplicate requests, emitting one row per period in which a request's windows start (usually just one)."""
    is_unserved = F.col("outcome").eqNullSafe("no_cab").alias("is_unserved")
    timestamped_df = events_df.filter("requested_at IS NOT NULL")
    requests_df = timestamped_df.select(
        "request_id", "requested_at", "pickup_zone", is_unserved
    ).distinct()
    lookback_time = add_time_units(
        F.col("requested_at"), "minute", STEP_MINUTES - WINDOW_MINUTES
    )
    periods = F.array_distinct(
        F.array(period_start(lookback_time, grain), period_start("requested_at", grain))
    )
    return requests_df.withColumn(PERIOD_COLUMN, F.explode(periods))


def _count_requests_by_window(requests_df: DataFrame, grain: str) -> DataFrame:
    window = F.window(
        "requested_at", f"{WINDOW_MINUTES} minutes", f"{STEP_MINUTES} minutes"
    )
    counts_df = requests_df.groupBy(window, "pickup_zone", PERIOD_COLUMN).agg(
        F.count("*").alias("n_requests"), F.count_if("is_unserved").alias("n_unserved")
    )
    in_period_df = counts_df.filter(
        period_start("window.start", grain) == F.col(PERIOD_COLUMN)
    )
    return in_period_df.select(
        F.col("window.start").alias("window_start"),
        "pickup_zone",
        "n_requests",
        "n_unserved",
        PERIOD_COLUMN,
    )
