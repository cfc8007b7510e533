"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and an interrupted append
leaves partial data behind. To avoid both, every write goes to its own folder, and a small
commit file, written last, lists the folders that make up the table::

    <table>/data/write_id=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/commits/<number>.json

A job that fails before committing leaves the table unchanged. A table supports one writer at a time,
and all of its commit files must be retained, although only the latest is read.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.identifiers import named
from tripmart.session import create_small_df
from tripmart.sources.filesystem import Storage

WRITE_ID = "write_id"

# Broadcast threshold, roughly 30 MB. Larger key sets are shuffled.
MAX_BROADCAST_KEYS = 250_000


class PartitionSegment(NamedTuple):
    """The data that a single write added to a single partition."""

    write_id: str
    partition: str | None
    folder: str


@dataclass(frozen=True)
class Commit:
    """A table snapshot: active segments (`pieces`), segments this commit `replaced`, and writer metadata (`notes`)."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    pieces: Sequence[PartitionSegment] = ()
    replaced: Sequence[PartitionSegment] = ()
    notes: dict[str, Any] = field(default_factory=dict)


def can_broadcast(key_count: int) -> bool:
    """Return whether `key_count` is within the broadcast threshold."""
    return key_count <= MAX_BROADCAST_KEYS


class ParquetTable:
    """A table stored at `path`. A new table is partitioned by the string or date column `partition_by`, if given."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.storage = Storage(spark, path)
        self.path = self.storage.root
        self.data_path = f"{self.path}/data"
        self._seen = Commit(partition_by=partition_by)
        self.latest()

    def latest(self) -> Commit:
        """Return the latest commit. Commit numbers are contiguous, so exponential search avoids a folder listing."""
        number, step = self._seen.number, 1
        while step:
            if self.storage.exists(self._commit_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._seen.number:
            commit_data = json.loads(self.storage.read_text(self._commit_path(number)))
            segment_lists = {
                name: [PartitionSegment(*segment) for segment in commit_data[name]]
                for name in ("pieces", "replaced")
            }
            self._seen = Commit(**commit_data | segment_lists)
        return self._seen

    @property
    def partition_by(self) -> str | None:
        return self._seen.partition_by

    def exists(self) -> bool:
        return self.latest().number > 0

    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return StructType.fromJson(self._seen.schema)

    def pieces(
        self, partitions: Collection[str] | None = None
    ) -> list[PartitionSegment]:
        """Return the committed segments, optionally limited to `partitions`."""
        return [
            segment
            for segment in self.latest().pieces
            if partitions is None or segment.partition in partitions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to `partitions`. Later commits do not affect the result."""
        return self.read_pieces(self.pieces(partitions)).drop(WRITE_ID)

    def read_pieces(
        self,
        pieces: Sequence[PartitionSegment],
        extra_schema: str = f"{WRITE_ID} string",
    ) -> DataFrame:
        """Read the given segments, committed or not, including the `extra_schema` columns (default: `write_id`)."""
        schema = StructType([*self.schema(), *StructType.fromDDL(extra_schema)])
        if not pieces:
            return create_small_df(self.spark, [], schema)
        folders = (f"{self.data_path}/{segment.folder}" for segment in pieces)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.data_path)
            .parquet(*folders)
        )
        return df.select(*map(named, schema.names))

    def create_if_missing(self, schema: StructType, notes: dict | None = None) -> None:
        if not self.exists():
            self.commit([], schema=schema, notes=notes)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given `partitions`, with `rows`."""
        replaced_segments = self.pieces(partitions)
        self.commit(self.write(rows), replaced_segments, rows.schema, notes)

    def write(
        self,
        rows: DataFrame,
        partition: str | None = None,
        expected: Collection[str] = (),
    ) -> list[PartitionSegment]:
        """Stage rows, which are not visible to readers until `commit`.

        If all rows belong to one partition, pass it as `partition` to skip sorting by the partition column.
        Every `expected` partition gets a segment even if it has no rows.
        """
        write_id = uuid4().hex
        partition_col = self.partition_by
        folder = f"{WRITE_ID}={write_id}"
        if partition_col and partition is None:
            rows.write.partitionBy(partition_col).parquet(f"{self.data_path}/{folder}")
            dir_names = [
                entry.name
                for entry in self.storage.entries(f"{self.data_path}/{folder}")
            ]
            partition_dirs = {
                unquote(name.partition("=")[2]): name for name in dir_names
            }
            for value in sorted(set(expected) - partition_dirs.keys()):
                partition_dirs[value] = f"{partition_col}={quote(value, safe='')}"
                self.storage.make_folder(
                    f"{self.data_path}/{folder}/{partition_dirs[value]}"
                )
            return [
                PartitionSegment(write_id, value, f"{folder}/{name}")
                for value, name in partition_dirs.items()
            ]
        if partition_col:
            rows, folder = (
                rows.drop(partition_col),
                f"{folder}/{partition_col}={quote(partition, safe='')}",
            )
        rows.write.parquet(f"{self.data_path}/{folder}")
        return [PartitionSegment(write_id, partition, folder)]

    def commit(
        self,
        added: Sequence[PartitionSegment],
        removed: Collection[PartitionSegment] = (),
        schema: StructType | None = None,
        notes: dict | None = None,
    ) -> None:
        """Atomically add and remove segments and update the commit notes.

        Raises FileExistsError if another writer has committed since this object last read the table.
        """
        previous_commit, removed = self._seen, set(removed)
        new_commit = Commit(
            number=previous_commit.number + 1,
            schema=previous_commit.schema if schema is None else schema.jsonValue(),
            partition_by=previous_commit.partition_by,
            pieces=[
                segment for segment in previous_commit.pieces if segment not in removed
            ]
            + list(added),
            replaced=[
                segment for segment in previous_commit.pieces if segment in removed
            ],
            notes=previous_commit.notes | (notes or {}),
        )
        self.storage.create(
            self._commit_path(new_commit.number),
            json.dumps(asdict(new_commit)).encode(),
        )
        self._seen = new_commit

    def unused_folders(self) -> list[str]:
        """List folders of superseded or uncommitted writes for a retention job. Call only while no job is writing."""
        if not self.storage.exists(self.data_path):
            return []
        segments = self.latest().pieces
        active_paths = {f"{self.data_path}/{segment.folder}" for segment in segments}
        active_writes = {f"{WRITE_ID}={segment.write_id}" for segment in segments}
        unused_paths = []
        for write_dir in self.storage.entries(self.data_path):
            if write_dir.name not in active_writes:
                unused_paths.append(write_dir.path)
            elif write_dir.path not in active_paths:
                unused_paths += [
                    entry.path
                    for entry in self.storage.entries(write_dir.path)
                    if entry.path not in active_paths
                ]
        return unused_paths

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:010d}.json"
