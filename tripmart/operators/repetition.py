"""Row replication based on a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named, without


def repeat_rows(df: DataFrame, count_col: str, chunk_size: int = 100_000) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be positive.

    Large counts are split into chunks and repartitioned first, so no single task explodes a huge count.
    """
    columns = [named(name) for name in without(df.columns, [count_col])]
    offsets = F.sequence(
        F.lit(0).cast("bigint"), named(count_col) - 1, F.lit(chunk_size).cast("bigint")
    )
    chunks = df.withColumn("_start", F.explode(offsets)).repartition(*columns, "_start")
    num_copies = F.least(named(count_col) - F.col("_start"), F.lit(chunk_size)).cast(
        "int"
    )
    return chunks.select(
        *columns, F.explode(F.array_repeat(F.lit(True), num_copies)).alias("_copy")
    ).drop("_copy")
