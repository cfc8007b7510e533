"""Scratch space on storage shared by all executors."""

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, under the folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tripmart/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Write `df` to shared storage with the given Parquet writer `options`, and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it really is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
