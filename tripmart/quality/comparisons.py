"""Checks that compare two tables. Side a is `rows` and side b is `other`.

Both sides are tagged, unioned and aggregated together. This takes one shuffle, whereas a join or two
set differences would take several.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FractionalType,
    MapType,
    StructField,
    StructType,
)

from tripmart.identifiers import as_column, named, unique_column_name, without

# Aggregate expressions that compute each check's failure score from its result rows.
EQUAL_ROWCOUNT_SCORE = "sum(diff_count)"
FEWER_ROWS_SCORE = "sum(row_count_delta)"
EQUALITY_SCORE = "count(*) + abs(count_if(which_diff = 'a_minus_b') - count_if(which_diff = 'b_minus_a'))"

# Floating-point values are rounded to this many decimals first, then to the requested precision.
PRE_ROUND_DECIMALS = 6

# Row hashes are summed in slices of this many bits, so a bucket can hold two trillion rows without overflow.
_SLICE_BITS = 22
MAX_BUCKETS = 1 << 20


def equal_rowcount(
    rows: DataFrame,
    other: DataFrame,
    group_by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return each group's keys and row counts on both sides (`_a`, `_b`), and the absolute difference `diff_count`.

    A group that exists on only one side or has a null key is unmatched and gets a null `diff_count`,
    so it does not add to the score. With `strict`, keys are matched null-safely and a missing group
    counts as 0 rows.
    """
    counts = _compare_group_counts(rows, other, group_by, strict)
    return counts.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def fewer_rows_than(
    rows: DataFrame,
    other: DataFrame,
    group_by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Check that `rows` has fewer rows than `other`, returning each group's counts and `row_count_delta`.

    The delta is the excess row count if `rows` is larger, 1 if the counts are equal, and 0 otherwise.
    Groups are matched as in `equal_rowcount`.
    """
    excess = F.col("count_a") - F.col("count_b")
    delta = F.when(excess >= 0, F.greatest(excess, F.lit(1))).otherwise(0)
    counts = _compare_group_counts(rows, other, group_by, strict).withColumn(
        "row_count_delta", delta
    )
    return counts.withColumnsRenamed(
        {"count_a": "count_our_model", "count_b": "count_comparison_model"}
    )


def equality(
    rows: DataFrame,
    other: DataFrame,
    compare: Sequence[str] = (),
    exclude: Sequence[str] = (),
    precision: int | None = None,
    buckets: int = 1 << 14,
) -> DataFrame:
    """Return the symmetric difference of the tables, labelled 'a_minus_b' or 'b_minus_a' in `which_diff`.

    The comparison is null-safe and ignores duplicates. A `precision` above 0 first rounds fractional
    columns to that many decimals to suppress floating-point noise. A compared column already named
    `which_diff` is prefixed with an underscore.

    Rows are hashed into `buckets`, and the first pass shuffles only per-bucket checksums. The second pass
    compares the rows in buckets whose checksums differ, and is skipped if all match. Both inputs must be
    deterministic because they may be read twice. Allow several buckets per row expected to differ.
    """
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(f"use 1 to {MAX_BUCKETS} buckets")
    if compare and exclude:
        raise ValueError("give either a compare list or an exclude list, not both")
    names = list(compare) or without(rows.columns, exclude)
    if not compare and (
        unmatched_columns := without(names, other.columns)
        + without(other.columns, [*names, *exclude])
    ):
        raise ValueError(
            f"only one of the tables has the columns {unmatched_columns}; compare or exclude columns"
        )

    aliases = [f"column_{index}" for index in range(len(names))]
    combined = _union_with_side_flag(
        *(side.select(*map(named, names)).toDF(*aliases) for side in (rows, other))
    )
    if precision:
        fractional_fields = [
            field
            for field in combined.schema
            if isinstance(field.dataType, FractionalType)
        ]
        combined = combined.withColumns(
            {field.name: _round_field(field, precision) for field in fractional_fields}
        )
    label = F.when(F.col("count_b") == 0, "a_minus_b").when(
        F.col("count_a") == 0, "b_minus_a"
    )
    labelled = _count_by_side(
        _filter_mismatched_buckets(combined, buckets), aliases
    ).select(label.alias("which_diff"), *aliases)
    names = [
        unique_column_name(names, name) if name.lower() == "which_diff" else name
        for name in names
    ]
    return labelled.filter("which_diff IS NOT NULL").toDF("which_diff", *names)


def cardinality_equality(
    rows: DataFrame, column: str, other: DataFrame, other_column: str
) -> DataFrame:
    """Return the (value, `num_rows`) pairs found on only one side. Null counts as a value."""
    value = named(column)
    combined = _union_with_side_flag(
        rows.select(as_column(column).alias(column)),
        other.select(as_column(other_column)),
    )
    mismatched = _count_by_side(combined, [value]).filter("count_a != count_b")
    return mismatched.select(
        value, F.explode(F.array("count_a", "count_b")).alias("num_rows")
    ).filter("num_rows > 0")


def _union_with_side_flag(rows: DataFrame, other: DataFrame) -> DataFrame:
    return rows.withColumn("_is_a", F.lit(True)).union(
        other.withColumn("_is_a", F.lit(False))
    )


def _filter_mismatched_buckets(combined: DataFrame, buckets: int) -> DataFrame:
    """Return the tagged rows in buckets whose checksums differ between the two sides.

    Rows that compare equal must share a bucket, while rows that differ in any way must hash differently.
    """
    bucket_inputs, checksum_inputs = [F.lit(0)], []
    for field in combined.schema[:-1]:
        value = named(field.name)
        data_type = field.dataType
        is_nested = isinstance(data_type, (ArrayType, MapType, StructType))
        if not re.search("map<|collate", data_type.simpleString()):
            bucket_inputs.append(value)
        elif not is_nested:
            checksum_inputs.append(value)
        # Spark's hash ignores nulls and the boundaries of nested values, so encode them explicitly.
        checksum_inputs += [
            value.isNull(),
            *([F.to_json(value), value.cast("string")] if is_nested else []),
        ]
    bucket_hash = F.xxhash64(*bucket_inputs)
    # With a nullable bucket, Spark would push a null filter down to the scan and hash every row again.
    bucket = F.coalesce(F.pmod(bucket_hash, F.lit(buckets)), F.lit(0))
    sign = F.expr("IF(_is_a, 1, -1) AS sign")
    hashed = combined.select(
        bucket.alias("_bucket"),
        F.xxhash64(bucket_hash, *checksum_inputs).alias("hash"),
        sign,
    )
    hash_slices = [
        f"(shiftrightunsigned(hash, {offset}) & {(1 << _SLICE_BITS) - 1})"
        for offset in range(0, 64, _SLICE_BITS)
    ]
    mismatch_sql = " OR ".join(
        f"sum(sign * {hash_slice}) != 0" for hash_slice in hash_slices
    )
    mismatched = (
        hashed.groupBy("_bucket")
        .agg(F.expr(mismatch_sql).alias("differs"))
        .filter("differs")
        .select("_bucket")
    )
    return combined.join(F.broadcast(mismatched), bucket == F.col("_bucket"), "semi")


def _count_by_side(combined: DataFrame, keys: Sequence[Column]) -> DataFrame:
    is_a = F.col("_is_a")
    return combined.groupBy(*keys).agg(
        F.count_if(is_a).alias("count_a"), F.count_if(~is_a).alias("count_b")
    )


def _compare_group_counts(
    rows: DataFrame, other: DataFrame, group_by: Sequence[str], strict: bool
) -> DataFrame:
    keys = [named(name) for name in group_by]
    combined = _union_with_side_flag(rows.select(*keys), other.select(*keys))
    has_null_key = F.lit(False)
    for key in keys:
        has_null_key |= key.isNull()
    # Also grouping by side prevents groups with a null key from matching.
    side_keys = [] if strict else [F.when(has_null_key, F.col("_is_a")).alias("_apart")]
    counts = _count_by_side(combined, keys + side_keys)

    has_rows = {side: F.col(f"count_{side}") > 0 for side in "ab"}
    return counts.select(
        *(
            F.when(has_rows[side], named(name)).alias(f"{name}_{side}")
            for name in group_by
            for side in "ab"
        ),
        *(
            F.when(has_rows[side] | strict, F.col(f"count_{side}")).alias(
                f"count_{side}"
            )
            for side in "ab"
        ),
    )


def _round_field(field: StructField, precision: int) -> Column:
    value = named(field.name)
    rounded = F.round(F.round(value, PRE_ROUND_DECIMALS), precision)
    if not isinstance(field.dataType, DoubleType) or precision < 0:
        return rounded
    # Spark rounds doubles via decimal strings, which is slow. Most amounts are already rounded, so skip those.
    scale = 10.0 ** min(precision, PRE_ROUND_DECIMALS)
    return F.when(F.rint(value * scale) / scale == value, value).otherwise(rounded)
