"""Streaming jobs for raw trips. Results are independent of order and batching, and late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.plans.assertions import KNOWN_PAYMENT_TYPES, KNOWN_VENDORS
from tripmart.plans.incremental import IncrementalFact, update_daily_summary
from tripmart.plans.staging import REJECTION_RULES
from tripmart.quality.keys import is_unaccepted
from tripmart.sources.datasets import RAW_SCHEMA
from tripmart.sources.warehouse import Layer
from tripmart.streaming.feeds import Feed, session_with_state_stores

VIOLATIONS_TABLE = "rule_violations"
MONTH_PARTITION_COLUMN = "month_folder"


def ingest_raw(spark: SparkSession, feed: Feed, path: str) -> StreamingQuery:
    """Append incoming records unchanged to the Parquet table at `path`, with exactly-once semantics.

    Spark's file sink logs the files of each committed batch, and readers see only those. The table is
    partitioned by a copy of `source_month`, since partition paths cannot distinguish empty strings from nulls.
    """
    raw_stream = feed.read(spark, RAW_SCHEMA).withColumn(
        MONTH_PARTITION_COLUMN, F.col("source_month")
    )
    return feed.start(
        raw_stream.writeStream.format("parquet")
        .partitionBy(MONTH_PARTITION_COLUMN)
        .option("path", path)
    )


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `ingest_raw`."""
    return (
        spark.read.schema(f"{RAW_SCHEMA}, {MONTH_PARTITION_COLUMN} string")
        .parquet(path)
        .drop(MONTH_PARTITION_COLUMN)
    )


def maintain_trips(
    feed: Feed, fact: IncrementalFact, daily_table: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the fact table of cleaned trips and update `daily_table`, if given.

    The stored trips are the job's only state, so state size is not limited by executor memory. Both
    steps are idempotent, so replaying a batch after a restart is safe.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        fact.merge(batch_df)
        if daily_table:
            update_daily_summary(fact, daily_table)

    if daily_table and not fact.layer.table(daily_table).exists():
        update_daily_summary(fact, daily_table)
    return feed.start(
        feed.read(fact.layer.spark, RAW_SCHEMA).writeStream.foreachBatch(merge_batch)
    )


def rule_violations(raw: DataFrame) -> DataFrame:
    """Count total records and violations of each rule per source month. A record can violate several rules."""
    rules = {
        "n_missing": F.expr(REJECTION_RULES["missing_value"]),
        "n_negative": F.expr(REJECTION_RULES["negative_amount"]),
        "n_bad_time": F.expr(REJECTION_RULES["bad_order"])
        | F.expr(REJECTION_RULES["too_long"]),
        "n_bad_distance": F.expr(REJECTION_RULES["bad_distance"]),
        "n_bad_vendor": is_unaccepted("vendorid", KNOWN_VENDORS),
        "n_bad_payment": is_unaccepted("payment_type", KNOWN_PAYMENT_TYPES),
    }
    violation_counts = (
        F.count_if(is_violated).alias(name) for name, is_violated in rules.items()
    )
    return raw.groupBy("source_month").agg(
        F.count("*").alias("n_rows"), *violation_counts
    )


def monitor_quality(
    feed: Feed, layer: Layer, name: str = VIOLATIONS_TABLE
) -> StreamingQuery:
    """Maintain a table of running `rule_violations` counts.

    Each task shuffles one partial aggregate per month and the state is no larger, so one state store is enough.
    """

    def publish_counts(counts_df: DataFrame, _: int) -> None:
        layer.publish(name, counts_df)

    counts_df = rule_violations(
        feed.read(session_with_state_stores(layer.spark, 1), RAW_SCHEMA)
    )
    layer.table(name).create_if_missing(counts_df.schema)
    return feed.start(
        counts_df.writeStream.outputMode("complete").foreachBatch(publish_counts)
    )
