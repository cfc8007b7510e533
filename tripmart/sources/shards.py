"""Reading sharded catalog tables, combining compatible tables into a single scan."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.identifiers import named, unique_column_name
from tripmart.session import create_small_df
from tripmart.sources.filesystem import Storage, escape_glob, source_uri_column
from tripmart.sources.tables import can_broadcast

# Tables in these formats can be read directly from the files at their location.
FILE_FORMATS = ("parquet", "orc", "json", "csv")


class Branch(NamedTuple):
    """The `rows` of one or more tables with the same `schema`. `label` identifies each row's source table."""

    rows: DataFrame
    schema: StructType
    label: Column

    @classmethod
    def of(cls, label: str, df: DataFrame) -> "Branch":
        return cls(df, df.schema, F.lit(label))


def read_shards(spark: SparkSession, tables: Mapping[str, str]) -> list[Branch]:
    """Read `tables` (label to qualified name), using one scan for all tables with the same format and schema.

    Views, and tables that are partitioned, have options or are not plain files, are read through the catalog.
    Branches are ordered by their first table.
    """
    metadata_by_label = {
        label: _describe_table(spark, name) for label, name in tables.items()
    }
    scan_groups = defaultdict(list)
    for label, metadata in metadata_by_label.items():
        scan_groups[_get_scan_group_key(metadata) or label].append(label)

    branches = []
    for labels in scan_groups.values():
        locations = [
            (label, metadata_by_label[label].get("location")) for label in labels
        ]
        first_df = spark.table(tables[labels[0]])
        provider = metadata_by_label[labels[0]].get("provider")
        combined = (
            _try_combined_scan(spark, locations, provider, first_df.schema)
            if len(labels) > 1
            else None
        )
        branches += (
            [combined]
            if combined
            else [Branch.of(label, spark.table(tables[label])) for label in labels]
        )
    return branches


def _describe_table(spark: SparkSession, table_name: str) -> dict:
    """Return the table's metadata, or an empty dict if the catalog cannot describe it as JSON."""
    with suppress(PySparkException):
        return json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} AS JSON").collect()[0][0]
        )
    return {}


def _get_scan_group_key(metadata: dict) -> tuple | None:
    options = metadata.get("storage_properties", {}).keys() - {"serialization.format"}
    if (
        metadata.get("provider", "").lower() not in FILE_FORMATS
        or options
        or metadata.get("partition_columns")
    ):
        return None
    # Locations of equal depth cannot be nested, so a file's path prefix identifies its table location.
    return (
        metadata["provider"].lower(),
        json.dumps(metadata["columns"]),
        metadata["location"].count("/"),
    )


def _try_combined_scan(
    spark: SparkSession,
    locations: Sequence[tuple[str, str]],
    provider: str,
    schema: StructType,
) -> Branch | None:
    """Read all locations in one scan, or return None if one is missing or has partition subfolders."""
    try:
        df = spark.read.load(
            sorted({escape_glob(path) for _, path in locations}), provider, schema
        )
    except PySparkException:
        return None
    if df.columns != schema.names or "_metadata" in schema.names:
        return None
    storage = Storage(spark, locations[0][1])
    uri_col, label_col = (
        unique_column_name(schema.names, name) for name in ("uri", "label")
    )
    label_rows = [(storage.uri(path), name) for name, path in locations]
    labels_df = create_small_df(
        spark, label_rows, f"{uri_col} string, {label_col} string"
    )
    with_uri_df = df.withColumn(uri_col, source_uri_column(label_rows[0][0]))
    return Branch(
        with_uri_df.join(
            F.broadcast(labels_df) if can_broadcast(len(label_rows)) else labels_df,
            uri_col,
        ),
        schema,
        named(label_col),
    )
