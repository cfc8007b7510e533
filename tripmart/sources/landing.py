"""Discovery of monthly files in a landing folder.

A monthly file is named `<anything>_<YYYY-MM>.parquet`. It may be a single Parquet file or a folder
of part files, and a month may have several monthly files.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime, timedelta
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.scratch import materialize
from tripmart.session import run_concurrently, get_shuffle_partitions
from tripmart.sources.filesystem import (
    FILE_MODIFIED,
    FILE_URI,
    Storage,
    list_input_files,
    escape_glob,
)

_FILE_NAME_PATTERN = r"^.*_([^_]+)\.parquet$"
MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"
# Prefix of the Spark error conditions raised when part files have conflicting column types.
SCHEMA_MERGE_ERROR_PREFIX = "CANNOT_MERGE_"


@dataclass(frozen=True, order=True)
class LandingFile:
    """A manifest row. `edition` changes when the file is replaced; `modified_ms` is the latest mtime of its parts."""

    source_month: str
    file_name: str
    edition: str
    path: str
    first_part: str
    parts: int
    empty_parts: int
    modified_ms: int


def build_landing_manifest(
    spark: SparkSession, landing_dir: str, quiet_period: timedelta | None = None
) -> DataFrame:
    """Return a materialized manifest of the folder's current monthly files, with the columns of `LandingFile`.

    Spark lists the part files and aggregates their metadata on the executors. The file version (`edition`)
    is a hash of their names, sizes and modification times, so no file is opened. Folders with no part files
    are skipped, as are files modified within `quiet_period`, to avoid loading an incomplete delivery.
    """
    storage = Storage(spark, landing_dir)
    if not storage.exists(storage.root):
        raise FileNotFoundError(f"there is no landing folder {landing_dir}")
    listing_df = _list_files(spark, storage.root)
    non_empty_df = listing_df.selectExpr(
        f"{FILE_URI} AS uri", FILE_MODIFIED, "length", "modificationTime"
    )
    # Scans skip the zero-byte files left by failed downloads, so add a null-length row per part to count them all.
    parts_df = non_empty_df.coalesce(get_shuffle_partitions(spark)).unionByName(
        list_input_files(listing_df), allowMissingColumns=True
    )
    parts_df = parts_df.withColumn(
        "part",
        _percent_decode(F.substr("uri", F.lit(len(storage.uri(storage.root)) + 2))),
    )

    part_count = F.count_if(F.col("length").isNull())
    root_prefix = F.lit(f"{storage.root}/")
    files_df = parts_df.groupBy(
        F.substring_index("part", "/", 1).alias("file_name")
    ).agg(
        F.hex(F.bit_xor(F.xxhash64("part", "length", "modificationTime"))).alias(
            "edition"
        ),
        F.concat(root_prefix, F.min("part")).alias("first_part"),
        part_count.alias("parts"),
        (part_count - F.count("length")).alias("empty_parts"),
        F.coalesce(F.max("modified_ms"), F.lit(0)).alias("modified_ms"),
    )
    if quiet_period:
        files_df = files_df.filter(
            F.timestamp_millis("modified_ms") <= datetime.now(UTC) - quiet_period
        )
    monthly_df = files_df.filter(
        F.col("file_name").rlike(_FILE_NAME_PATTERN)
    ).withColumns(
        {
            "source_month": _percent_decode(
                F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1)
            ),
            "path": F.concat(root_prefix, "file_name"),
        }
    )
    return materialize(
        monthly_df.select(*(column.name for column in fields(LandingFile))), "manifest"
    )


def collect_landing_files(manifest_df: DataFrame) -> list[LandingFile]:
    """Collect the manifest to the driver, sorted by month and file name."""
    return sorted(LandingFile(**row.asDict()) for row in manifest_df.collect())


def scan_files(spark: SparkSession, files: Sequence[LandingFile]) -> list[DataFrame]:
    """Read the files in a single scan, merging the schemas of all part files on the executors.

    If column types conflict, reading multiple files raises a `SCHEMA_MERGE_ERROR_PREFIX` error, while
    reading a single file returns one DataFrame per distinct schema among its parts.
    """
    # Fail on corrupt or missing parts regardless of session settings, so a partial read cannot look complete.
    reader = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False, mergeSchema=True
    )
    try:
        return [reader.parquet(*(escape_glob(file.path) for file in files))]
    except (PySparkException, Py4JJavaError) as error:
        if len(files) > 1 or SCHEMA_MERGE_ERROR_PREFIX not in str(error):
            raise
    storage = Storage(spark, files[0].path)
    paths_by_schema = defaultdict(list)

    def get_schema_key(part_path: str) -> str:
        """Return the part's schema, or its path if the footer is corrupt, so that its own scan reports the error."""
        try:
            return storage.parquet_schema(part_path)
        except Py4JJavaError:
            return part_path

    part_paths = sorted(map(unquote, _list_files(spark, storage.root).inputFiles()))
    for part_path, schema_key in zip(
        part_paths, run_concurrently(spark, get_schema_key, part_paths)
    ):
        paths_by_schema[schema_key].append(escape_glob(part_path))
    reader = reader.options(basePath=storage.root, mergeSchema=False)
    return [reader.parquet(*paths) for paths in paths_by_schema.values()]


def list_months(first_month: str, last_month: str | None = None) -> list[str]:
    """Return the months from `first_month` through `last_month` (default: the current month) as YYYY-MM."""
    ordinals = []
    for month in (first_month, last_month or f"{date.today():%Y-%m}"):
        if not re.fullmatch(MONTH_PATTERN, month):
            raise ValueError(f"a month is written YYYY-MM, not {month!r}")
        ordinals.append(int(month[:4]) * 12 + int(month[5:]) - 1)
    return [
        f"{ordinal // 12:04d}-{ordinal % 12 + 1:02d}"
        for ordinal in range(ordinals[0], ordinals[1] + 1)
    ]


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(folder))
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs. Text with a malformed escape is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
