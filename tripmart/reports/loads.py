"""Monthly summaries of the raw table, for reconciling it with the publisher's files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans.staging import DEDUP_KEY
from tripmart.sources.loading import read_load_history, read_rows_with_lineage
from tripmart.sources.tables import WRITE_ID, ParquetTable

_FILE_VERSION_KEY = [WRITE_ID, "file_name"]


def compute_control_totals(raw: ParquetTable) -> DataFrame:
    """Compute the row count, first and last raw pickup time, and `total_amount` sum per month and load run."""
    by_file = read_rows_with_lineage(raw).groupBy(*_FILE_VERSION_KEY)
    totals = by_file.agg(
        F.count("*").alias("row_count"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
        F.sum("total_amount").alias("amount_sum"),
    )
    by_run = totals.join(read_load_history(raw), _FILE_VERSION_KEY).groupBy(
        "source_month", F.col("run").alias("loaded_in_run")
    )
    return by_run.agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("amount_sum").alias("amount_sum"),
    )


def summarize_file_versions(raw: ParquetTable) -> DataFrame:
    """Count the file versions loaded for each month, and the rows and distinct trips across those versions."""
    df = read_rows_with_lineage(raw)
    version_counts = df.groupBy("source_month").agg(
        F.count_distinct(*_FILE_VERSION_KEY).alias("editions"),
        F.count("*").alias("row_count"),
    )
    trips_by_month = (
        df.select("source_month", *DEDUP_KEY).distinct().groupBy("source_month")
    )
    return version_counts.join(
        trips_by_month.agg(F.count("*").alias("distinct_trips")), "source_month"
    )
