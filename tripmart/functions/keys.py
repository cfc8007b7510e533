"""Deterministic hash keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.identifiers import as_column

NULL_MARKER = "_surrogate_key_null_"


def surrogate_key(
    fields: Sequence[Column | str], null_marker: str = NULL_MARKER
) -> Column:
    """Return the MD5 hex digest of the fields, cast to strings and joined by '-'. The result is never null.

    Null fields are replaced with `null_marker`. Pass '' to match legacy keys, which do not distinguish
    null from an empty string, or pass another system's marker to match its keys.
    """
    if isinstance(fields, (str, Column)) or not fields:
        raise ValueError("expected a list of one or more fields")
    string_values = [
        F.coalesce(as_column(field).cast("string"), F.lit(null_marker))
        for field in fields
    ]
    return F.md5(F.concat_ws("-", *string_values))


def fingerprint(fields: Sequence[Column | str]) -> Column:
    """Return a fast 64-bit hash of the fields for use within a job. Includes null flags, as `xxhash64` skips nulls."""
    values = [as_column(field) for field in fields]
    return F.xxhash64(*values, *(value.isNull() for value in values))
