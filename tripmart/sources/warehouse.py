"""The raw, staging and final layers: directories in storage, and catalog schemas for SQL users.

Storage is the source of truth. The catalog only references it through external tables, and can be
restored with `Warehouse.attach` in a session that has no persistent metastore.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.identifiers import quoted, string_literal
from tripmart.scratch import new_scratch_path
from tripmart.sources.filesystem import Storage
from tripmart.sources.tables import WRITE_ID, Commit, ParquetTable


@dataclass(frozen=True)
class Layer:
    """A catalog schema called `name` whose tables are stored under `path`."""

    spark: SparkSession
    name: str
    path: str

    def qualified(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"

    def table(self, name: str, partition_by: str | None = None) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{name}", partition_by)

    def publish(self, name: str, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Overwrite a table and return its stored rows. A failed write leaves the existing data intact."""
        table = self.table(name)
        table.replace(df, notes=notes)
        self.register(name)
        return table.read()

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a non-materialized view and return it as a DataFrame."""
        self._create_schema()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.spark.table(self.qualified(name))

    def declare(self, name: str, path: str, schema: str) -> str:
        """Register the Parquet files at `path` as an external table and return its qualified name."""
        self._point(name, StructType.fromDDL(schema), Storage(self.spark, path).root)
        return self.qualified(name)

    def register(self, name: str) -> str:
        """Sync the catalog with the table's latest commit and return the table's qualified name.

        Readers always see a consistent snapshot of one commit. An unpartitioned table with a single data
        directory is registered as an external table pointing at that directory. Any other table is
        registered as a view, with each row's write ID as an extra column.
        """
        table = self.table(name)
        commit = table.latest()
        if commit.partition_by is None and len(commit.pieces) == 1:
            if self._kind(name) == "VIEW" and self._kind(f"{name}_files"):
                self.spark.sql(f"DROP VIEW {self.qualified(name)}")
            self._point(
                name, table.schema(), f"{table.data_path}/{commit.pieces[0].folder}"
            )
        else:
            self._switch_view(name, table, commit)
        return self.qualified(name)

    def stored_tables(self) -> list[str]:
        storage = Storage(self.spark, self.path)
        entries = storage.entries(storage.root) if storage.exists(storage.root) else []
        return [
            entry.name
            for entry in entries
            if entry.is_folder and self.table(entry.name).exists()
        ]

    def _create_schema(self) -> None:
        location = string_literal(Storage(self.spark, self.path).root)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} LOCATION {location}"
        )

    def _kind(self, name: str) -> str | None:
        catalog = self.spark.catalog
        target = self.qualified(name)
        return (
            catalog.getTable(target).tableType if catalog.tableExists(target) else None
        )

    def _point(
        self,
        name: str,
        schema: StructType,
        location: str,
        partition_keys: Sequence[str] = (),
    ) -> None:
        """Create an external table at `location` or update its location, recreating it if the schema changed."""
        target = self.qualified(name)
        location_sql = string_literal(location)
        columns = [(column.name, column.dataType.simpleString()) for column in schema]
        if table_type := self._kind(name):
            if table_type != "EXTERNAL":
                raise ValueError(
                    f"{target} exists and is not an external table; it is left as it is"
                )
            if self.spark.table(target).dtypes == columns:
                self.spark.sql(f"ALTER TABLE {target} SET LOCATION {location_sql}")
                return
            self.spark.sql(f"DROP TABLE {target}")
        self._create_schema()
        columns_ddl = ", ".join(
            f"{quoted(column)} {data_type}" for column, data_type in columns
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_keys))})"
            if partition_keys
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {target} ({columns_ddl}) USING parquet {partitioning} LOCATION {location_sql}"
        )

    def _switch_view(self, name: str, table: ParquetTable, commit: Commit) -> None:
        """Add new partitions to `<name>_files`, switch the view to them, and only then drop stale partitions.

        Partitions replaced by this commit stay registered for in-flight queries. No data files are modified.
        """
        partition_keys = (
            [WRITE_ID, commit.partition_by] if commit.partition_by else [WRITE_ID]
        )
        schema = table.schema().add(WRITE_ID, "string")
        fields = [field for field in schema if field.name not in partition_keys] + [
            schema[key] for key in partition_keys
        ]
        self._point(
            f"{name}_files", StructType(fields), table.data_path, partition_keys
        )
        files_table = self.qualified(f"{name}_files")
        registered = {
            tuple(unquote(part.partition("=")[2]) for part in row.partition.split("/"))
            for row in self.spark.sql(f"SHOW PARTITIONS {files_table}").collect()
        }
        active = {
            entry[: len(partition_keys)]: f"{table.data_path}/{entry.folder}"
            for entry in commit.pieces
        }

        def format_partition_spec(values: tuple) -> str:
            pairs = (
                f"{quoted(key)} = {string_literal(value)}"
                for key, value in zip(partition_keys, values)
            )
            return f"PARTITION ({', '.join(pairs)})"

        if new_partitions := active.keys() - registered:
            clauses = (
                f"{format_partition_spec(values)} LOCATION {string_literal(active[values])}"
                for values in new_partitions
            )
            self.spark.sql(f"ALTER TABLE {files_table} ADD {' '.join(clauses)}")
        if self._kind(name) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.publish_view(
            name, _build_snapshot_sql(files_table, commit, registered - active.keys())
        )
        recently_replaced = {entry[: len(partition_keys)] for entry in commit.replaced}
        if stale_partitions := registered - active.keys() - recently_replaced:
            self.spark.sql(
                f"ALTER TABLE {files_table} DROP {', '.join(map(format_partition_spec, stale_partitions))}"
            )


def _build_snapshot_sql(
    files_table: str, commit: Commit, superseded: Iterable[tuple]
) -> str:
    """Build the SQL equivalent of `ParquetTable.read` over the table of all registered partitions."""

    def build_in_predicate(column: str, values: Iterable[str]) -> str:
        literals = ", ".join(map(string_literal, sorted(set(values))))
        return f"string({quoted(column)}) IN ({literals})" if literals else "false"

    active_write_ids = {entry.write_id for entry in commit.pieces}
    excluded_partitions = defaultdict(list)
    for write_id, *partition in superseded:
        if write_id in active_write_ids:
            excluded_partitions[write_id] += partition
    exclusions = (
        f"NOT ({build_in_predicate(WRITE_ID, [write_id])} AND {build_in_predicate(commit.partition_by, excluded_partitions[write_id])})"
        for write_id in excluded_partitions
    )
    return f"SELECT * FROM {files_table} WHERE {' AND '.join([build_in_predicate(WRITE_ID, active_write_ids), *exclusions])}"


@dataclass(frozen=True)
class Warehouse:
    """Files land in `raw`, are cleaned by a view in `staging` and are published as tables in `final`."""

    raw: Layer
    staging: Layer
    final: Layer

    @classmethod
    def at(cls, spark: SparkSession, root: str, schema_prefix: str = "") -> "Warehouse":
        """Return the warehouse under `root`. A prefix avoids schema name collisions between warehouses."""
        names = ("raw", "staging", "final")
        return cls(
            *(
                Layer(spark, schema_prefix + name, f"{root.rstrip('/')}/{name}")
                for name in names
            )
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the session's shared scratch directory."""
        return cls.at(
            spark, new_scratch_path(spark, "warehouse"), f"scratch_{uuid4().hex[:12]}_"
        )

    @property
    def layers(self) -> tuple[Layer, ...]:
        return self.raw, self.staging, self.final

    def attach(self) -> None:
        """Register every stored table in this session's catalog."""
        for layer in self.layers:
            for name in layer.stored_tables():
                layer.register(name)
