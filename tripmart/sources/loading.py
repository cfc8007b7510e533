"""Incremental loading of monthly files into the raw table, exactly once per file version (`edition`).

Pending files are those in the landing manifest but not in the table's ledger. Files with the same schema
are read, conformed and written in one scan without a shuffle, so the job count scales with the number of
schemas rather than files. A ledger entry is written before its rows are committed and takes effect only
after the commit, so a failure at any point neither loses nor duplicates rows. Loaded rows are immutable.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import takewhile

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.identifiers import filter_names, named
from tripmart.operators.unions import union_all
from tripmart.session import run_concurrently, create_small_df
from tripmart.sources.conforming import conform
from tripmart.sources.datasets import RAW_COLUMNS, RAW_SCHEMA
from tripmart.sources.filesystem import FILE_MODIFIED, Storage, source_uri_column
from tripmart.sources.landing import (
    SCHEMA_MERGE_ERROR_PREFIX,
    LandingFile,
    collect_landing_files,
    build_landing_manifest,
    list_months,
    scan_files,
)
from tripmart.sources.tables import (
    WRITE_ID,
    ParquetTable,
    PartitionSegment,
    can_broadcast,
)
from tripmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FIRST_MONTH = "2024-01"
RAW_TRIPS = "trips"

# Spark error conditions for unreadable input. Other failures are not attributed to the file.
_UNREADABLE_FILE_ERRORS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "PARQUET_TYPE_",
    "COLUMN_ALREADY_EXISTS",
    SCHEMA_MERGE_ERROR_PREFIX,
)


@dataclass(frozen=True)
class FileLoad:
    """The load result for one file version: either committed by `run` or failed with an `error`."""

    file_name: str
    source_month: str
    edition: str
    run: str
    write_id: str | None = None
    rows_loaded: int = 0
    rows_rejected: int = 0
    error: str | None = None

    @classmethod
    def of(cls, file: LandingFile, run: str, **kwargs) -> "FileLoad":
        return cls(file.file_name, file.source_month, file.edition, run, **kwargs)


FILE_LOAD_SCHEMA = """
    file_name string, source_month string, edition string, run string, write_id string,
    rows_loaded bigint, rows_rejected bigint, error string
"""


@dataclass(frozen=True)
class LoadReport:
    """Results for a manifest: ledger entries of files `loaded` by this or an earlier run, and the `failed` loads."""

    loaded: DataFrame
    failed: Sequence[FileLoad]
    months: Sequence[str] = ()

    @property
    def has_errors(self) -> bool:
        return bool(self.failed)

    @property
    def files(self) -> list[FileLoad]:
        sorted_df = self.by_file(self.loaded.sparkSession).orderBy(
            "source_month", "file_name"
        )
        return [FileLoad(*row) for row in sorted_df.collect()]

    def by_file(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark, map(astuple, self.failed), FILE_LOAD_SCHEMA
        ).unionByName(self.loaded)

    def by_month(self, spark: SparkSession) -> DataFrame:
        """Return each month's status: loaded, partial (some rows rejected), failed, missing or not_reached."""
        rejected_count = F.sum("rows_rejected")
        status = (
            F.when(F.count("error") > 0, "failed")
            .when(rejected_count > 0, "partial")
            .otherwise("loaded")
        )
        totals_df = (
            self.by_file(spark)
            .groupBy("source_month")
            .agg(status, F.sum("rows_loaded"), rejected_count)
        )
        totals = {row.source_month: row for row in totals_df.collect()}
        first_missing = next(
            (month for month in self.months if month not in totals), None
        )
        rows = [
            totals.get(
                month,
                (month, "missing" if month == first_missing else "not_reached", 0, 0),
            )
            for month in self.months
        ]
        return create_small_df(
            spark,
            rows,
            "source_month string, status string, rows_loaded bigint, rows_rejected bigint",
        )


def raw_table(warehouse: Warehouse) -> ParquetTable:
    return warehouse.raw.table(RAW_TRIPS, partition_by="source_month")


def load_months(
    landing_dir: str,
    raw: ParquetTable,
    first_month: str = FIRST_MONTH,
    last_month: str | None = None,
    run: str | None = None,
    quiet: timedelta | None = None,
) -> LoadReport:
    """Load months in order, stopping at the first month with no file even if later months are available.

    If `quiet` is set, files modified within that period are ignored.
    """
    months = list_months(first_month, last_month)
    manifest_df = build_landing_manifest(raw.spark, landing_dir, quiet)
    available_months = set(manifest_df.agg(F.collect_set("source_month")).first()[0])
    contiguous_df = manifest_df.filter(
        F.col("source_month").isin(
            list(takewhile(available_months.__contains__, months))
        )
    )
    return replace(load_files(contiguous_df, raw, run), months=months)


def load_files(
    manifest_df: DataFrame, raw: ParquetTable, run: str | None = None
) -> LoadReport:
    """Append the new or replaced files in a landing manifest, without opening files that are already loaded.

    Rows that fail type conversion are rejected. An unreadable file loads no rows; its error is reported
    rather than raised, and the next run retries it. The same applies to a file modified after the manifest
    was built, since its rows would be recorded under the wrong version. `run` labels this run's loads.
    """
    run = run or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    raw.create_if_missing(StructType.fromDDL(RAW_SCHEMA))
    file_groups, failed = _group_files_by_schema(
        raw.spark, collect_landing_files(find_pending_files(manifest_df, raw)), run
    )

    written, segments = [], []
    for loads, group_segments in run_concurrently(
        raw.spark, partial(_write_readable_files, raw=raw, run=run), file_groups
    ):
        segments += group_segments
        for load in loads:
            (failed if load.error else written).append(load)
    for load in failed:
        log.warning("%s could not be read: %s", load.file_name, load.error)

    if written:
        ledger_df = create_small_df(raw.spark, map(astuple, written), FILE_LOAD_SCHEMA)
        ledger_df.coalesce(1).write.mode("append").parquet(_ledger_path(raw))
    for month in sorted({segment.partition for segment in segments}):
        raw.commit([segment for segment in segments if segment.partition == month])
        log.info(
            "%s: %d rows loaded",
            month,
            sum(entry.rows_loaded for entry in written if entry.source_month == month),
        )
    return LoadReport(
        read_load_history(raw).join(manifest_df, ["file_name", "edition"], "semi"),
        failed,
    )


def find_pending_files(manifest_df: DataFrame, raw: ParquetTable) -> DataFrame:
    """Return the manifest rows whose file version has not been loaded into the raw table."""
    return manifest_df.join(read_load_history(raw), ["file_name", "edition"], "anti")


def read_load_history(raw: ParquetTable) -> DataFrame:
    """Read the ledger: one `FileLoad` row per committed file version. See also `read_rows_with_lineage`."""
    spark = raw.spark
    segment_keys = [(segment.write_id, segment.partition) for segment in raw.pieces()]
    if not segment_keys:
        return create_small_df(spark, [], FILE_LOAD_SCHEMA)
    committed_df = create_small_df(
        spark, segment_keys, f"{WRITE_ID} string, source_month string"
    )
    ledger_df = spark.read.schema(FILE_LOAD_SCHEMA).parquet(_ledger_path(raw))
    return ledger_df.join(committed_df, committed_df.columns, "semi").select(
        ledger_df.columns
    )


def read_rows_with_lineage(
    raw: ParquetTable, segments: Sequence[PartitionSegment] | None = None
) -> DataFrame:
    """Read the raw table, or the given segments, with the `write_id` and `file_name` of each row's ledger entry."""
    return raw.read_pieces(
        raw.pieces() if segments is None else segments,
        f"{WRITE_ID} string, file_name string",
    )


def _ledger_path(raw: ParquetTable) -> str:
    return f"{raw.path}/ledger"


def _group_files_by_schema(
    spark: SparkSession, files: Sequence[LandingFile], run: str
) -> tuple[list[list[LandingFile]], list[FileLoad]]:
    """Return files grouped by schema, plus any read failures. Reads one footer per file and runs no Spark job."""
    storage = Storage(spark, files[0].path) if files else None

    def get_schema_key(file: LandingFile) -> str | FileLoad:
        if file.empty_parts:
            return FileLoad.of(
                file,
                run,
                error=f"{file.empty_parts} of its {file.parts} parts have no bytes",
            )
        # Subfolders encode partition columns, which Spark discovers only if the file is read on its own.
        if file.first_part.count("/") > file.path.count("/") + 1:
            return file.path
        try:
            return storage.parquet_schema(file.first_part)
        except Py4JJavaError as error:
            return FileLoad.of(
                file, run, error=error.java_exception.toString().splitlines()[0]
            )

    files_by_schema, failed = defaultdict(list), []
    for file, key_or_failure in zip(
        files, run_concurrently(spark, get_schema_key, files)
    ):
        if isinstance(key_or_failure, FileLoad):
            failed.append(key_or_failure)
        else:
            files_by_schema[key_or_failure].append(file)
    return list(files_by_schema.values()), failed


def _write_readable_files(
    files: Sequence[LandingFile], raw: ParquetTable, run: str
) -> tuple[list[FileLoad], list[PartitionSegment]]:
    """Call `_write_files`, bisecting the batch on read errors to isolate the unreadable files."""
    try:
        return _write_files(files, raw, run)
    except (PySparkException, Py4JJavaError) as error:
        read_error = next(
            (
                line
                for line in str(error).splitlines()
                if any(code in line for code in _UNREADABLE_FILE_ERRORS)
            ),
            None,
        )
        if read_error is None:
            raise
    if not (midpoint := len(files) // 2):
        return [FileLoad.of(files[0], run, error=read_error.strip())], []
    left, right = (
        _write_readable_files(half, raw, run)
        for half in (files[:midpoint], files[midpoint:])
    )
    return left[0] + right[0], left[1] + right[1]


def _write_files(
    files: Sequence[LandingFile], raw: ParquetTable, run: str
) -> tuple[list[FileLoad], list[PartitionSegment]]:
    """Write files that share a schema in one scan. The row counts before and after the write read no trip columns."""
    spark = raw.spark
    storage = Storage(raw.spark, files[0].path)
    uris = {file: storage.uri(file.path) for file in files}
    metadata_cols = source_uri_column(uris[files[0]]).alias("uri"), F.expr(
        FILE_MODIFIED
    )
    source_dfs = [
        df.select(*map(named, filter_names(df.columns, RAW_COLUMNS)), *metadata_cols)
        for df in scan_files(spark, files)
    ]
    by_file = union_all([df.select("uri", "modified_ms") for df in source_dfs]).groupBy(
        "uri"
    )
    file_stats = by_file.agg(F.count("*"), F.max("modified_ms")).collect()
    source_counts = {uri: count for uri, count, _ in file_stats}
    mtimes = {uri: mtime for uri, _, mtime in file_stats}
    if changed_files := {
        file for file, uri in uris.items() if mtimes.get(uri, 0) > file.modified_ms
    }:
        unchanged_files = [file for file in files if file not in changed_files]
        loads, segments = (
            _write_files(unchanged_files, raw, run) if unchanged_files else ([], [])
        )
        return (
            loads
            + [
                FileLoad.of(file, run, error="it changed after it was listed")
                for file in sorted(changed_files)
            ],
            segments,
        )

    file_lookup = [
        (uri, file.file_name, file.source_month) for file, uri in uris.items()
    ]
    file_lookup = create_small_df(
        spark, file_lookup, "uri string, file_name string, source_month string"
    )
    file_lookup = F.broadcast(file_lookup) if can_broadcast(len(files)) else file_lookup
    conformed_df = union_all(
        [
            conform(df.join(file_lookup, "uri"), "file_name", "source_month")
            for df in source_dfs
        ]
    )
    segments = raw.write(conformed_df, expected={file.source_month for file in files})
    loaded_counts = dict(
        read_rows_with_lineage(raw, segments).groupBy("file_name").count().collect()
    )

    def build_load_result(file: LandingFile) -> FileLoad:
        loaded_count = loaded_counts.get(file.file_name, 0)
        rejected_count = source_counts.get(uris[file], 0) - loaded_count
        return FileLoad.of(
            file,
            run,
            write_id=segments[0].write_id,
            rows_loaded=loaded_count,
            rows_rejected=rejected_count,
        )

    return list(map(build_load_result, files)), segments
