"""Helpers for building raw test records by overriding the fields of a valid trip."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.session import create_small_df
from tripmart.sources.datasets import RAW_SCHEMA


def micros(timestamp: datetime | str) -> int:
    return (datetime.fromisoformat(str(timestamp)) - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    )


def record(
    pickup: datetime | str = "2024-01-08 08:00:00", seconds: float = 1800, **changes
) -> dict:
    """Build a raw trip record. Defaults to 3 miles in 30 minutes on a Monday morning, with tip 5 and total 25."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": micros(pickup),
        "tpep_dropoff_datetime": micros(pickup) + round(seconds * 1_000_000),
        "passenger_count": 1,
        "trip_distance": 3.0,
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 18.0,
        "tip_amount": 5.0,
        "total_amount": 25.0,
        "source_month": "2024-01",
    } | changes


def make_raw_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return create_small_df(spark, [tuple(row.values()) for row in records], RAW_SCHEMA)


def write_records(
    path: Path, records: Iterable[dict], schema: str = RAW_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(records), to_arrow_schema(StructType.fromDDL(schema))
        ),
        path,
    )
