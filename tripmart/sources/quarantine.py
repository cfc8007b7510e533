"""Quarantine tables for rejected rows, with counts of the invalid values that caused the rejections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import slugify
from tripmart.operators.unions import union_all
from tripmart.sources.conforming import count_rejected_values, get_rejected_rows
from tripmart.sources.landing import (
    collect_landing_files,
    build_landing_manifest,
    scan_files,
)
from tripmart.sources.warehouse import Layer


def quarantine_rows(df: DataFrame, layer: Layer, table_name: str) -> DataFrame:
    """Overwrite `table_name` with the unmodified rejected rows and return counts of their invalid values."""
    return count_rejected_values(layer.publish(table_name, get_rejected_rows(df)))


def quarantine_month(landing_dir: str, month: str, layer: Layer) -> DataFrame:
    """Run `quarantine_rows` on a month's files, writing one table per file and schema.

    The invalid value counts for all files are also saved as `refused_values_<month>` and returned.
    """
    summary_dfs = []
    for file in collect_landing_files(
        build_landing_manifest(layer.spark, landing_dir).filter(
            F.col("source_month") == month
        )
    ):
        table_name = slugify(f"quarantined {file.file_name.removesuffix('.parquet')}")
        for index, source_df in enumerate(scan_files(layer.spark, [file])):
            df = source_df.withColumn("source_month", F.lit(month))
            summary_df = quarantine_rows(
                df, layer, f"{table_name}_layout_{index + 1}" if index else table_name
            )
            summary_dfs.append(
                summary_df.withColumn("file_name", F.lit(file.file_name))
            )
    if not summary_dfs:
        raise FileNotFoundError(f"{landing_dir} has no file for {month}")
    return layer.publish(slugify(f"refused values {month}"), union_all(summary_dfs))
