"""File listing and small-file I/O on any storage available through the session's Hadoop configuration."""

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_URI = "_metadata.file_path"
FILE_MODIFIED = "unix_millis(_metadata.file_modification_time) AS modified_ms"
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def source_uri_column(uri: str) -> Column:
    """Return the `Storage.uri` of each row's source file or folder. All scanned paths must be as deep as `uri`."""
    return F.substring_index(FILE_URI, "/", uri.count("/") + 1)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file, including empty ones, without moving the list out of the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).select(
        F.regexp_replace("value", "^([^/]*)///", "$1/").alias("uri")
    )


@dataclass(frozen=True)
class StorageEntry:
    """A file or folder returned by `Storage.entries`."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_ms: int


class Storage:
    """Wrapper around the Hadoop file system for `root`: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(self._settings)
        self.root = self._fs.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Convert a fully qualified path to the URI format of `_metadata.file_path`."""
        return self._path(self._path(path).toString()).toUri().toString()

    def parquet_schema(self, path: str) -> str:
        """Return the schema in a Parquet file's footer. Files with equal results are read with the same schema."""
        parquet = self._jvm.org.apache.parquet
        file = parquet.hadoop.util.HadoopInputFile.fromPath(
            self._path(path), self._settings
        )
        reader = parquet.hadoop.ParquetFileReader.open(
            file, parquet.HadoopReadOptions.builder(self._settings).build()
        )
        try:
            footer = reader.getFileMetaData()
            return f"{footer.getSchema().toString()}{footer.getKeyValueMetaData().get(_SPARK_SCHEMA_KEY)}"
        finally:
            reader.close()

    def entries(self, folder: str) -> list[StorageEntry]:
        """List the direct children of `folder`, sorted by name. Like Spark, skip names starting with '_' or '.'."""
        children = []
        for status in self._fs.listStatus(self._path(folder)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                metadata = (
                    status.isDirectory(),
                    status.getLen(),
                    status.getModificationTime(),
                )
                children.append(StorageEntry(name, f"{folder}/{name}", *metadata))
        return sorted(children, key=lambda entry: entry.name)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically, so readers never see partial content."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, failing if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
