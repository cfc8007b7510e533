"""Source queries over the tables in a data folder. Each query takes (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.conforming import conform
from tripmart.sources.datasets import RAW_SCHEMA, read_table, table_path
from tripmart.sources.loading import RAW_TRIPS
from tripmart.sources.quarantine import quarantine_rows
from tripmart.sources.warehouse import Warehouse


def register_raw_trips(warehouse: Warehouse, data_dir: str) -> str:
    """Register the folder's `raw_trips` as the warehouse's raw table, without copying it, and return its name."""
    return warehouse.raw.declare(
        RAW_TRIPS, table_path(data_dir, "raw_trips"), RAW_SCHEMA
    )


def raw_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table through the catalog: the eleven raw columns plus each row's source month."""
    return spark.table(register_raw_trips(Warehouse.scratch(spark), data_dir))


def conformed_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed and text landing rows for all months, conformed to the raw table's schema."""
    typed_df, text_df = (
        read_table(spark, data_dir, name) for name in ("landing_typed", "landing_text")
    )
    return conform(typed_df, "source_month").union(conform(text_df, "source_month"))


def quarantined_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the text rows that a load would reject, and count the invalid values by file and column."""
    text_df = read_table(spark, data_dir, "landing_text")
    return quarantine_rows(text_df, Warehouse.scratch(spark).raw, "quarantined_rows")
