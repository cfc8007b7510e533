"""Transform raw documents into packed training sequences in five stages, materializing each stage's output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage except the last returns exactly its input columns. All stages accept nulls in any column,
empty and very long texts, duplicate rows and empty input; see each operator for how it handles them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.llm import curriculum
from tripmart.llm.jaccard_join import drop_near_duplicates
from tripmart.llm.packing import pack_by_retrieval
from tripmart.llm.repetition import apply_repetition_rules
from tripmart.llm.secret_scan import redact_secrets
from tripmart.scratch import materialize
from tripmart.session import get_or_create_session
from tripmart.sources.datasets import read_table

READ_COLUMNS = ("doc_id", "source", "text")
# Packing may reorder documents only within one training phase: a batch of 2048 sequences.
PHASE_TOKENS = 2048 * 2048


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive documents and those with fewer than ten words, including null and empty texts."""
    return _restore_input_columns(
        apply_repetition_rules(_nest_extra_columns(docs)).filter("kept"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the lowest id in each cluster."""
    return _restore_input_columns(
        drop_near_duplicates(_nest_extra_columns(docs), width=5, threshold=0.8), docs
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with placeholders and update `n_chars`. No rows are dropped."""
    redacted_df = redact_secrets(_nest_extra_columns(docs))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        redacted_df = redacted_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _restore_input_columns(redacted_df, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero, one or two times according to the source mix.

    Rows with the same id, source and text count as one document. Ties in the schedule are broken by a hash.
    """
    sizes = curriculum.document_sizes(docs)
    targets = curriculum.source_targets(
        sizes, curriculum.assign_round_robin_weights(sizes)
    )
    plan = curriculum.plan_curriculum(sizes, targets, whole_documents=True)
    return _restore_input_columns(
        curriculum.sort_in_training_order(_nest_extra_columns(docs), plan), docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks packed into 2048-token sequences, with sequence ids in curriculum order.

    The input is stored in training order. It is split by position into phases of `PHASE_TOKENS`, regardless of
    file count, and retrieval for each seed document searches its entire phase. Duplicate rows are each packed,
    and ties between neighbours with equal scores go to the earlier row.
    """
    file_name = F.input_file_name()
    storage_order = F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    return pack_by_retrieval(docs, order=storage_order, phase_tokens=PHASE_TOKENS)


STAGES = [
    ("quality_rules", drop_repetitive),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents, storing each result under `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `READ_COLUMNS` and nest the remaining columns in an `others` struct to avoid name collisions."""
    extra_columns = [name for name in docs.columns if name not in READ_COLUMNS]
    return docs.select(
        *READ_COLUMNS,
        F.struct(F.lit(0).alias("_"), *map(named, extra_columns)).alias("others")
    )


def _restore_input_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(
        *(
            name if name in READ_COLUMNS else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the pieces")
    arguments = parser.parse_args()
    run(get_or_create_session(), arguments.data_dir).write.parquet(arguments.output_dir)
