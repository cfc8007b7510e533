"""Conform monthly files with varying schemas to the raw table's schema."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DoubleType, LongType, StructType

from tripmart.functions.conversion import convert, convert_to_micros
from tripmart.identifiers import named
from tripmart.sources.datasets import RAW_COLUMNS, RAW_TIME_COLUMNS

_TYPES = {"bigint": LongType(), "double": DoubleType()}


class SchemaMapping:
    """Mapping from a source file's schema to the raw table's columns.

    Columns are matched by name, ignoring case and position. Extra columns are never read, and missing
    columns become null. A value is rejected if it is non-null but fails type conversion.

    `values` holds an expression for every raw column, and `originals` the source columns that need conversion.
    """

    def __init__(self, schema: StructType):
        source_fields = {field.name.lower(): field for field in schema}
        self.originals: dict[str, Column] = {}
        self.values: dict[str, Column] = {}
        for name, dtype in RAW_COLUMNS.items():
            field = source_fields.get(name)
            if field is None or not isinstance(field.dataType, AtomicType):
                value = F.lit(None).cast(dtype)
            elif name in RAW_TIME_COLUMNS:
                value = convert_to_micros(named(field.name), field.dataType)
            else:
                value = convert(named(field.name), field.dataType, _TYPES[dtype])
            self.values[name] = value.alias(name)
            if field is not None and field.dataType != _TYPES[dtype]:
                self.originals[name] = named(field.name)

    def refuses(self, name: str) -> Column:
        return self.originals[name].isNotNull() & self.values[name].isNull()

    def judged(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return every row with the raw columns, any `passthrough_cols`, and an `is_rejected` flag.

        The flag is computed in a second projection so that Spark converts each value only once.
        """
        not_null_flags = (
            original.isNotNull().alias(f"given_{name}")
            for name, original in self.originals.items()
        )
        is_rejected = (
            " OR ".join(f"given_{name} AND {name} IS NULL" for name in self.originals)
            or "false"
        )
        converted = df.select(*self.values.values(), *passthrough_cols, *not_null_flags)
        return converted.selectExpr(
            *RAW_COLUMNS, *passthrough_cols, f"{is_rejected} AS is_rejected"
        )


def conform(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the raw columns followed by any `passthrough_cols`, dropping rows where a value fails conversion."""
    flagged = SchemaMapping(df.schema).judged(df, *passthrough_cols)
    # Filter with explode: a plain filter would be pushed below the conversions, evaluating them all twice.
    explode_if_valid = F.explode(F.when(~F.col("is_rejected"), F.array("is_rejected")))
    return flagged.withColumn("is_rejected", explode_if_valid).drop("is_rejected")


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that `conform` rejects, unchanged."""
    mapping = SchemaMapping(df.schema)
    return df.filter(reduce(or_, map(mapping.refuses, mapping.originals), F.lit(False)))


def count_rejected_values(df: DataFrame, group_by: str = "source_month") -> DataFrame:
    """Count the rows containing each rejected `raw_value`, per group and `column_name`."""
    mapping = SchemaMapping(df.schema)
    rejected = {
        name: F.when(mapping.refuses(name), value.cast("string"))
        for name, value in mapping.originals.items()
    }
    value_cols = [
        rejected.get(name, F.lit(None).cast("string")).alias(name)
        for name in RAW_COLUMNS
    ]
    unpivoted = df.unpivot(group_by, value_cols, "column_name", "raw_value").filter(
        "raw_value IS NOT NULL"
    )
    return unpivoted.groupBy(group_by, "column_name", "raw_value").agg(
        F.count("*").alias("n_rows")
    )
