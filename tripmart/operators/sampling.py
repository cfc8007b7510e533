"""Row sampling for planning how to partition a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a uniform sample of `sample_size` rows, or all if there are fewer, in one scan without counting first."""
    hashed = df.withColumn("_draw", F.xxhash64(F.monotonically_increasing_id()))
    return hashed.orderBy("_draw").limit(sample_size).drop("_draw")
