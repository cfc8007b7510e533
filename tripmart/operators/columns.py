"""Column projections derived from a DataFrame's schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripmart.identifiers import filter_names, named, without


def select_star(
    df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except `exclude`, in order, adding `prefix` and `suffix` to each name.

    Exclusions are case-insensitive, and unknown names are ignored.
    """
    return df.select(
        *(
            named(name).alias(f"{prefix}{name}{suffix}")
            for name in without(df.columns, exclude)
        )
    )


def nullify_empty_strings(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace '' with null in all string columns, or only those in `columns`. Whitespace-only values are kept."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    target_cols = string_cols if columns is None else filter_names(string_cols, columns)
    return df.withColumns(
        {name: F.nullif(named(name), F.lit("")) for name in target_cols}
    )
