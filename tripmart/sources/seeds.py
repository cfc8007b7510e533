"""Loading static CSV files, such as lookups, into typed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tripmart.functions.conversion import parse_text
from tripmart.identifiers import named, without
from tripmart.sources.warehouse import Layer

# Candidate types for schema inference, narrowest first. Columns that match none fall back to string.
INFERRED_TYPES = ("bigint", "double", "boolean", "date", "timestamp_ntz")

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
_CSV_VERBATIM_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CORRUPT_RECORD_COLUMN = "_misshapen_line"


def read_seed(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    tolerance: float = 0.0,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file with a header and one record per line. Empty fields are null; whitespace is preserved.

    `column_types` overrides the type of some or all columns. Any other column gets the narrowest type
    for which at most a fraction `tolerance` of its values fail to parse. Values are parsed from the original
    text, so an override to string keeps leading zeros. Records with the wrong number of fields or an
    unparseable value are dropped; `read_rejected_records` returns them.

    With `multi_line`, a quoted field may contain line breaks, which are read as line feeds. An unclosed quote
    then consumes the rest of the file instead of the line, and files are not splittable, so a large
    seed should be a folder of files.
    """
    raw_df = _drop_corrupt_records(_read_fields(spark, path, multi_line))
    parsed_cols = {
        name: parse_text(named(name), dtype)
        for name, dtype in _resolve_column_types(
            raw_df, column_types, tolerance
        ).items()
    }
    for name, parsed_col in parsed_cols.items():
        raw_df = raw_df.filter(named(name).isNull() | parsed_col.isNotNull())
    return raw_df.withColumns(parsed_cols)


def read_rejected_records(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    tolerance: float = 0.0,
    multi_line: bool = False,
) -> DataFrame:
    """Return each `record` that `read_seed` drops with the same options, as CSV text, with its first `reason`."""
    raw_df = _read_fields(spark, path, multi_line)
    types = _resolve_column_types(
        _drop_corrupt_records(raw_df), column_types, tolerance
    )
    reason = F.when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "wrong number of fields")
    for name, dtype in types.items():
        is_invalid = named(name).isNotNull() & parse_text(named(name), dtype).isNull()
        reason = reason.when(is_invalid, f"{name} is not {dtype.simpleString()}")
    record = F.coalesce(
        _CORRUPT_RECORD_COLUMN,
        F.to_csv(F.struct(*map(named, types)), _CSV_VERBATIM_OPTIONS),
    )
    return raw_df.select(record.alias("record"), reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def load_seed(
    path: str,
    layer: Layer,
    table_name: str,
    column_types: Mapping[str, str] | None = None,
    tolerance: float = 0.0,
    multi_line: bool = False,
) -> DataFrame:
    """Overwrite `table_name` with the result of `read_seed` and return the stored rows."""
    return layer.publish(
        table_name, read_seed(layer.spark, path, column_types, tolerance, multi_line)
    )


def _read_fields(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read all fields as strings, keeping the raw text of records whose field count differs from the header's."""
    options = _CSV_OPTIONS | {"multiLine": multi_line}
    column_names = spark.read.options(**options).csv(path).columns
    schema = StructType(
        [
            StructField(name, StringType())
            for name in [*column_names, _CORRUPT_RECORD_COLUMN]
        ]
    )
    raw_df = (
        spark.read.options(**options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
        .schema(schema)
        .csv(path)
    )
    # Spark checks the field count only when every column is read, so reference them all to prevent column pruning.
    is_malformed = F.when(
        F.col(_CORRUPT_RECORD_COLUMN).isNull(), F.array(*map(named, column_names))
    ).isNull()
    fields = (F.nullif(named(name), F.lit("")).alias(name) for name in column_names)
    return raw_df.select(
        *fields,
        F.when(is_malformed, F.col(_CORRUPT_RECORD_COLUMN)).alias(
            _CORRUPT_RECORD_COLUMN
        ),
    )


def _drop_corrupt_records(df: DataFrame) -> DataFrame:
    return df.filter(F.col(_CORRUPT_RECORD_COLUMN).isNull()).drop(
        _CORRUPT_RECORD_COLUMN
    )


def _resolve_column_types(
    raw_df: DataFrame, column_types: Mapping[str, str] | None, tolerance: float
) -> dict[str, DataType]:
    """Return the overridden or inferred type of every column, in header order."""
    types = {
        name.lower(): DataType.fromDDL(dtype)
        for name, dtype in (column_types or {}).items()
    }
    if unknown_cols := without(types, raw_df.columns):
        raise ValueError(f"the seed has no columns {unknown_cols}")
    types |= _infer_types(raw_df, without(raw_df.columns, types), tolerance)
    return {name: types[name.lower()] for name in raw_df.columns}


def _infer_types(
    raw_df: DataFrame, column_names: list[str], tolerance: float
) -> dict[str, DataType]:
    """Infer column types in one scan by counting the values that parse as each candidate type."""
    if not column_names:
        return {}
    candidates = [DataType.fromDDL(dtype) for dtype in INFERRED_TYPES]
    count_exprs = (
        F.array(
            F.count(named(name)),
            *(F.count(parse_text(named(name), dtype)) for dtype in candidates),
        )
        for name in column_names
    )
    types = {}
    for name, (non_null_count, *parsed_counts) in zip(
        column_names, raw_df.agg(*count_exprs).first()
    ):
        matching_types = (
            dtype
            for dtype, count in zip(candidates, parsed_counts)
            if count and non_null_count - count <= tolerance * non_null_count
        )
        types[name.lower()] = next(matching_types, StringType())
    return types
