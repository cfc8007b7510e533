"""Corpus word counts and the unigram score used as a baseline for language models.

A text's tokens are its words, with A-Z lowercased, followed by one `END_TOKEN`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.identifiers import named, without
from tripmart.llm.tasks import (
    Columns,
    annotate_texts,
    split_batches,
    map_batches,
    unique_column_name,
    sanitize_text,
)
from tripmart.llm.words import Words, lengths_to_offsets
from tripmart.scratch import materialize

END_TOKEN = ""
_MAX_COMMON_WORD_LENGTH = 32
_AGGREGATION_BUFFER_SIZE = 24 << 20


@dataclass(frozen=True)
class WordCounts:
    """A materialized `table` of token counts (`word`, `times`), with corpus totals."""

    table: DataFrame
    tokens: int
    distinct: int
    texts: int


def count_words(documents: DataFrame, text: str = "text") -> WordCounts:
    """Count tokens across all texts. Null texts are treated as empty, and rows are not deduplicated."""
    partial_counts = map_batches(
        documents.select(sanitize_text(text).alias("text")),
        "word string, times bigint",
        _count_partition_words,
    )
    totals = Observation()
    counts = partial_counts.groupBy("word").agg(F.sum("times").alias("times"))
    end_token_count = F.when(F.col("word") == END_TOKEN, F.col("times"))
    observed = counts.observe(
        totals,
        F.sum("times").alias("n"),
        F.count("*").alias("v"),
        F.sum(end_token_count).alias("ends"),
    )
    table = materialize(observed, "word-counts")
    return WordCounts(
        table, *(totals.get.get(name) or 0 for name in ("n", "v", "ends"))
    )


def word_frequency_scores(
    documents: DataFrame,
    counts: WordCounts,
    smoothing: float = 0.1,
    common_words: int = 1 << 19,
    text: str = "text",
) -> DataFrame:
    """Replace the text column with `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score`.

    The score is the sum of log10((times + smoothing) / (tokens + smoothing * (distinct + 1))) over the tokens.
    The `common_words` most frequent words of up to 32 bytes use a broadcast lookup; the rest are joined to
    the counts table. This bounds the broadcast size and keeps hot keys out of the join. The result does
    not depend on `common_words`. A null or empty text consists of just the end token. Each row is scored
    independently of its id, and input columns named like the output columns are replaced.
    """
    short_words = counts.table.filter(
        F.octet_length("word").between(1, _MAX_COMMON_WORD_LENGTH)
    )
    common_counts = (
        short_words.orderBy(F.desc("times"), "word")
        .limit(common_words)
        .toArrow()
        .combine_chunks()
    )
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(common_counts)

    # Pack passthrough columns into a struct to avoid name collisions with intermediate columns.
    passthrough_cols = without(
        documents.columns, [text, "n_tokens", "n_known", "base_score"]
    )
    passthrough_struct = F.struct(
        F.lit(0).alias(unique_column_name(documents, "filler")),
        *map(named, passthrough_cols),
    )
    texts = documents.select(
        passthrough_struct.alias("own"), sanitize_text(text).alias("text")
    )
    schema = "n_tokens bigint, n_known bigint, base_score double, others array<string>"
    annotated = annotate_texts(
        texts,
        F.col("text"),
        schema,
        lambda chunk: _score_common_words(chunk, broadcast_counts.value, smoothing),
    )
    common_scores = materialize(
        annotated.drop("text").withColumn("row", F.monotonically_increasing_id()),
        "common-words",
    )
    rare_words = common_scores.select("row", F.explode("others").alias("word")).join(
        counts.table, "word"
    )
    rare_scores = rare_words.groupBy("row").agg(
        F.count("*").alias("known"),
        F.sum(F.log10(1 + F.col("times") / smoothing)).alias("gain"),
    )

    # Score every token as out-of-vocabulary, then add the known-token adjustments held in `base_score` and `gain`.
    oov_log_prob = math.log10(
        smoothing / (counts.tokens + smoothing * (counts.distinct + 1))
    )
    total_gain = (
        F.col("base_score")
        + F.coalesce("gain", F.lit(0.0))
        + math.log10(1 + counts.texts / smoothing)
    )
    return (
        common_scores.drop("others")
        .join(rare_scores, "row", "left")
        .select(
            *(F.col("own")[name].alias(name) for name in passthrough_cols),
            "n_tokens",
            (
                F.col("n_known") + F.coalesce("known", F.lit(0)) + int(counts.texts > 0)
            ).alias("n_known"),
            (F.col("n_tokens") * oov_log_prob + total_gain).alias("base_score"),
        )
    )


def _count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def flush_counts() -> Columns:
        sums = (
            pa.concat_tables(buffer)
            .group_by("word", use_threads=False)
            .aggregate([("times", "sum")])
        )
        buffer.clear()
        return {
            "word": sums["word"].combine_chunks(),
            "times": sums["times_sum"].combine_chunks(),
        }

    buffer = []
    for batch in split_batches(batches):
        words = Words.of(pc.ascii_lower(batch["text"]))
        buffer.append(
            pa.table(
                {
                    "word": pa.array([END_TOKEN], words.distinct.type),
                    "times": [len(batch)],
                }
            )
        )
        buffer.append(
            pa.table({"word": words.distinct, "times": np.bincount(words.codes)})
        )
        if sum(table.nbytes for table in buffer) >= _AGGREGATION_BUFFER_SIZE:
            yield flush_counts()
    if buffer:
        yield flush_counts()


def _score_common_words(
    texts: pa.Array, common_counts: pa.Table, smoothing: float
) -> Columns:
    words = Words.of(pc.ascii_lower(texts))
    # Building the hash table on the chunk's words and probing with the common words is cheaper than the reverse.
    indices = (
        pc.index_in(common_counts["word"], value_set=words.distinct)
        .fill_null(-1)
        .to_numpy()
    )
    frequencies = np.zeros(len(words.distinct))
    frequencies[indices[indices >= 0]] = common_counts["times"].to_numpy()[indices >= 0]
    is_rare = (frequencies == 0)[words.codes]
    n_rare = words.totals(is_rare)
    return {
        "n_tokens": words.counts + 1,
        "n_known": words.counts - n_rare,
        "base_score": words.totals(np.log10(1 + frequencies / smoothing)[words.codes]),
        "others": pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare), words.distinct.take(words.codes[is_rare])
        ),
    }
