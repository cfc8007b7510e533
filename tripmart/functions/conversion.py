"""Strict type conversion: values that do not satisfy the documented conversion rules become null.

Spark's built-in casts parse strings more leniently ('1e3', 'NaN', 'yes', '2024-1-5') and truncate
fractions instead of rounding them. Both behaviours would silently let corrupt values into a table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions.times import to_epoch_micros

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"

_TYPE_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (FractionalType, DECIMAL_PATTERN),
    (DateType, DATE_PATTERN),
    ((TimestampNTZType, TimestampType), TIMESTAMP_PATTERN),
    (BooleanType, BOOLEAN_PATTERN),
)


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse strings in the canonical format of `target_type`. Whitespace is not trimmed."""
    for type_classes, pattern in _TYPE_PATTERNS:
        if isinstance(target_type, type_classes):
            return F.when(text.rlike(pattern), text.try_cast(target_type))
    return text.try_cast(target_type)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert between types. Fractions are rounded half away from zero when the target is an integer.

    Numeric strings are trimmed of spaces and may be written as '2', '2.0' or '2.5'.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        # Parse as decimal for exact rounding; a double would lose precision on large integers.
        return parse_text(F.trim(value), DecimalType(20, 0)).try_cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        return parse_text(F.trim(value), target_type)
    if isinstance(source_type, DecimalType) and isinstance(target_type, IntegralType):
        return F.round(value).try_cast(target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return _round_to_integer(value).try_cast(target_type)
    return value.try_cast(target_type)


def convert_to_micros(value: Column, source_type: DataType) -> Column:
    """Convert a string, date or timestamp to epoch microseconds. Numbers are assumed to be in that unit already.

    Strings must match 'yyyy-MM-dd HH:mm:ss'. Timezone-aware timestamps are read in UTC.
    """
    if isinstance(source_type, StringType):
        return to_epoch_micros(parse_text(F.trim(value), TimestampNTZType()))
    if isinstance(source_type, (TimestampNTZType, DateType)):
        return to_epoch_micros(value.cast("timestamp_ntz"))
    if isinstance(source_type, TimestampType):
        return F.unix_micros(value)
    return convert(value, source_type, LongType())


def _round_to_integer(value: Column) -> Column:
    """Round half away from zero in floating point, which is exact here and much faster than Spark's `round`."""
    integer_part = value.try_cast("bigint")
    fractional_part = value - integer_part
    rounded = integer_part + F.when(fractional_part >= 0.5, 1).when(
        fractional_part <= -0.5, -1
    ).otherwise(0)
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), rounded)
