"""Helpers for running vectorized Arrow functions in Spark tasks and adding their results to a DataFrame."""

import ctypes
import io
import os
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.identifiers import filter_names, named, without
from tripmart.llm.words import CHUNK_BYTES, iter_chunk_slices
from tripmart.scratch import new_scratch_path
from tripmart.sources.filesystem import Storage

Columns = Mapping[str, Sequence]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_malloc_trim = getattr(ctypes.pythonapi, "malloc_trim", None)


def sanitize_text(name: str) -> Column:
    """Normalize a text column for the operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name)), F.lit(""))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    while filter_names(rows.columns, [name]):
        name = f"_{name}"
    return name


def tokenizer_path(name: str) -> str:
    """Resolve a vocabulary file relative to TOKENIZER_DIR, unless `name` is an absolute path."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def annotate_texts(
    rows: DataFrame, texts: Column, fields: str, compute: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add the columns in the DDL schema `fields` by calling `compute` on chunks of texts, one value per text.

    Only the text column is sent to the Python workers. Existing columns with the same names are overwritten.
    """
    _prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def annotate_batch(batch: pa.Array) -> pa.Array:
        _release_memory()
        results = [
            pa.record_batch(dict(compute(batch[chunk])), arrow_schema)
            for chunk in iter_chunk_slices(batch)
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # The `inline` generator stops the optimizer from duplicating the UDF call in downstream filters.
    result_col = F.arrow_udf(annotate_batch, schema)(texts)
    return rows.select(
        *map(named, without(rows.columns, schema.names)), F.inline(F.array(result_col))
    )


def map_batches(
    rows: DataFrame,
    fields: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to values."""
    _prepare_session(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(fields))
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(dict(cols), schema) for cols in compute(batches)
        ),
        fields,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    fields: str,
    compute: Callable[[pa.Table], Columns],
) -> DataFrame:
    """Run `applyInArrow` with a function that returns a column mapping. The caller must limit group sizes."""
    _prepare_session(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def process_group(group: pa.Table) -> pa.Table:
        if group.nbytes > CHUNK_BYTES:
            _release_memory()
        return pa.table(dict(compute(group)), schema)

    return rows.groupBy(*keys).applyInArrow(process_group, fields)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the size of `column` in each batch."""
    for batch in batches:
        _release_memory()
        for chunk in iter_chunk_slices(batch[column]):
            yield batch[chunk]


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across stages, and their allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless it is already configured, and distribute the library.

    Batches are kept small because several copies of each are held in memory.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext. If imported from an archive, they already have it."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    storage = Storage(spark, new_scratch_path(spark, "library") + ".zip")
    storage.create(storage.root, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.root)
    _contexts_with_library.add(spark.sparkContext)
