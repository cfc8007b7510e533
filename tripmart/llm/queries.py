"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import curriculum
from tripmart.llm.filter_audit import audit_document_filters
from tripmart.llm.jaccard_join import similarity_classes
from tripmart.llm.lattice import PieceModel, fit_piece_probabilities, lattice_scores
from tripmart.llm.license_rules import BASE_RULES as BASE_LICENSE_RULES
from tripmart.llm.license_rules import LICENSE_RULES
from tripmart.llm.license_scan import scan_licenses
from tripmart.llm.main_text import extract_main_text
from tripmart.llm.packing import pack_by_retrieval
from tripmart.llm.permutation_index import build_index, nearest_neighbours
from tripmart.llm.pseudonyms import pseudonymize
from tripmart.llm.repetition import apply_repetition_rules
from tripmart.llm.secret_scan import BASE_RULES as BASE_SECRET_RULES
from tripmart.llm.secret_scan import find_secrets
from tripmart.llm.vector_codes import build_forest, encode, train_codebooks
from tripmart.llm.winnowing import find_contamination, index_benchmark
from tripmart.llm.word_counts import count_words, word_frequency_scores
from tripmart.operators.lookups import look_up
from tripmart.scratch import materialize
from tripmart.sources.datasets import read_table

PSEUDONYM_KEY_SETTING = "spark.tripmart.pseudonym.secret"
PSEUDONYM_KEY_ENV_VAR = "TRIPMART_PSEUDONYM_SECRET"


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the subword model and a word-frequency baseline.

    Both are trained on a 90% split, selected by the CRC-32 of the ID. The rest are marked `held_out`.
    """
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True)
    )
    documents = _read_document_texts(spark, data_dir).withColumn(
        "held_out", is_held_out
    )
    counts = count_words(documents.filter("NOT held_out"))
    model = fit_piece_probabilities(counts, PieceModel.from_sentencepiece())
    # Materialize first: computing both scores in one task needs two Python workers per core, each with its own memory.
    scored_df = materialize(
        lattice_scores(documents, model),
        "lattice-scores",
        {"parquet.block.size": 16 << 20},
    )
    scored_df = word_frequency_scores(scored_df, counts)
    train_tokens = F.lit(counts.tokens).cast("bigint").alias("train_tokens")
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    flagged_df = apply_repetition_rules(_read_document_texts(spark, data_dir)).drop(
        "text"
    )
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged_df.select(
        *first_cols, *(name for name in flagged_df.columns if name not in first_cols)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of plaintext base-rule findings.

    These base findings span the full regex match, so an assignment's span starts at the keyword.
    """
    base_kinds = [rule.kind for rule in BASE_SECRET_RULES]

    def is_base(finding: Column) -> Column:
        return finding["kind"].isin(base_kinds) & (F.size(finding["layers"]) == 0)

    base_findings = F.filter("secrets", is_base)

    def format_spans(findings: Column) -> Column:
        def to_sortable_span(finding: Column, index: Column) -> Column:
            kind = F.concat_ws(
                "_", F.when(F.size(finding["layers"]) > 0, "encoded"), finding["kind"]
            )
            start = F.when(is_base(finding), finding["match_start"]).otherwise(
                finding["start"]
            )
            return F.struct(
                start,
                ~is_base(finding),
                index,
                F.concat_ws(":", kind, start, finding["end"]).alias("span"),
            )

        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(base_findings, lambda x: x["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, base_kinds),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token IDs."""
    chunks = pack_by_retrieval(_read_document_texts(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "bm25",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the match positions of the three base phrases, even if suppressed."""
    base_hits = F.filter(
        "detections",
        lambda x: x["rule"].isin([LICENSE_RULES.index(r) for r in BASE_LICENSE_RULES]),
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_hits).cast("bigint").alias("n_base"),
        F.array_min(base_hits["word"]).alias("first_word"),
        F.array_max(base_hits["word"]).alias("last_word"),
        format_labels(base_hits["label"]).alias("base_labels"),
        format_labels(F.concat(base_hits["label"], "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
        format_labels(F.col("licenses")).alias("resolved_labels"),
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with their PII pseudonymized.

    The key is read from the Spark config `spark.tripmart.pseudonym.secret`, falling back to the environment
    variable TRIPMART_PSEUDONYM_SECRET. There is no default, since anyone with the key can restore the values.
    """
    if not (
        key := spark.conf.get(PSEUDONYM_KEY_SETTING, None)
        or os.environ.get(PSEUDONYM_KEY_ENV_VAR)
    ):
        raise ValueError(
            f"pseudonyms need a secret key: set {PSEUDONYM_KEY_SETTING} or {PSEUDONYM_KEY_ENV_VAR}"
        )
    return pseudonymize(_read_document_texts(spark, data_dir), key).withColumn(
        "pii_kinds", F.array_join("pii_kinds", ",")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, where edges need Jaccard similarity >= 0.85 on 4-word shingles."""
    return similarity_classes(
        _read_document_texts(spark, data_dir), width=4, threshold=0.85
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose ID is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions in a data mix sized at 150% of the corpus."""
    sizes = curriculum.document_sizes(read_table(spark, data_dir, "documents"))
    targets = curriculum.source_targets(
        sizes, curriculum.assign_round_robin_weights(sizes)
    )
    summary = curriculum.mix_summary(
        sizes, targets, curriculum.plan_curriculum(sizes, targets)
    )
    position_cols = {
        "first_position": F.array_min("positions"),
        "last_position": F.array_max("positions"),
    }
    return summary.withColumns(position_cols).drop("positions")


def filter_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removal counts per source at each step of all 120 orderings of the five document filters."""
    return audit_document_filters(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and add a digest of the matched item IDs."""
    index = index_benchmark(read_table(spark, data_dir, "benchmark"), window=10)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_document_texts(spark, data_dir), index).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code and squared error, its label's total error, and a codebook digest."""
    forest = build_forest(
        read_table(spark, data_dir, "embeddings"),
        parts=4,
        scale=1024,
        carried=["label"],
    )
    codebooks = train_codebooks(forest, entries=256, rounds=4)
    codes = materialize(encode(forest, codebooks), "codes")
    label_errors = materialize(
        codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors"
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return look_up(codes, label_errors, ["label"], ["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
