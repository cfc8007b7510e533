"""Exact quantiles of groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.operators.lookups import look_up
from tripmart.operators.totals import total_before
from tripmart.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's `n_values` and, for each named quantile q, the value at ascending rank ceil(q * n).

    Null values are ignored, and null keys form their own group. Values are counted before the shuffle and
    ranked by cumulative count, so a group's values are never collected in a single task.
    """
    if not group_by or not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError("name at least one column to group by, and shares from 0 to 1")
    keys = [named(name) for name in group_by]
    value = named(column)
    non_null_df = df.filter(value.isNotNull())
    group_sizes = materialize(
        non_null_df.groupBy(*keys).agg(F.count("*").alias("n_values")), "group-sizes"
    )
    counts = non_null_df.groupBy(*keys, value).agg(F.count("*").alias("_count"))
    ranked = look_up(
        total_before(counts, F.col("_count"), "_before", [value], keys),
        group_sizes,
        group_by,
        [column],
    )
    max_rank = F.col("_before") + F.col("_count")
    return ranked.groupBy(*keys, "n_values").agg(
        *(
            F.min(
                F.when(
                    max_rank * q.denominator >= F.col("n_values") * q.numerator, value
                )
            ).alias(name)
            for name, q in quantiles.items()
        )
    )
