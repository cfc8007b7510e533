"""Helpers for reading a directory as a streaming file source and starting queries on it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class Feed:
    """A streaming Parquet source in `folder`, with the query's `checkpoint` on shared storage.

    A query restarted with the same checkpoint resumes where it stopped. Without a trigger
    `interval`, such as '5 minutes', it processes all available files and terminates.
    `max_files_per_batch` prevents a backlog from becoming one oversized micro-batch.
    """

    folder: str
    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int = 10_000

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        options = {
            "maxFilesPerTrigger": self.max_files_per_batch,
            "recursiveFileLookup": True,
            # By default, Spark skips files with timestamps more than a week older than the newest file's.
            "maxFileAge": "36500d",
        }
        return spark.readStream.schema(schema).options(**options).parquet(self.folder)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def session_with_state_stores(spark: SparkSession, num_stores: int) -> SparkSession:
    """Copy the session with `num_stores` shuffle partitions, since streams use one state store per partition."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_stores)
    return session
