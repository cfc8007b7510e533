"""Skew-tolerant joins between a large table and a materialized lookup table of any size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named, unique_column_name

MAX_BROADCAST_BYTES = 32 << 20
NUM_SALTS = 32


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
) -> DataFrame:
    """Perform a null-safe inner join on `join_keys`. `lookup_df` is read twice, so it should be materialized.

    The lookup table is broadcast only if its estimated size is small. Otherwise it is replicated once per
    salt, and a hash of the `salt_by` columns, such as an ID, distributes each key's rows across the salts.
    """
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    key_aliases = {
        key: unique_column_name([*rows.columns, *lookup_df.columns], key)
        for key in join_keys
    }
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    conditions: list[Column] = [
        named(key).eqNullSafe(named(alias)) for key, alias in key_aliases.items()
    ]
    salt_col = unique_column_name([*rows.columns, *lookup_df.columns], "salt")
    if size_bytes <= MAX_BROADCAST_BYTES:
        lookup_df = F.broadcast(lookup_df)
    else:
        lookup_df = lookup_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        )
        conditions.append(
            F.pmod(F.hash(*map(named, salt_by)), F.lit(NUM_SALTS)) == named(salt_col)
        )
    return rows.join(lookup_df, reduce(and_, conditions)).drop(
        salt_col, *key_aliases.values()
    )
