"""BM25 over token ids, with corpus-wide statistics and a per-shard inverted index."""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tasks import Columns, split_batches, map_batches
from tripmart.llm.words import lengths_to_offsets, find_run_offsets

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
# Terms in more than this fraction of a shard's documents are scored by a dense matrix product, which is faster.
_DENSE_SHARE, _DENSE_TERMS = 1 / 16, 512
_QUERY_BATCH_SIZE = 256
# Scores are rounded to multiples of this so they sum exactly in any order and do not depend on sharding.
_SCORE_UNIT = 2.0**-32


@dataclass(frozen=True)
class Corpus:
    """Corpus-wide BM25 statistics. Memory use is proportional to the vocabulary size."""

    idf: np.ndarray
    mean_length: float
    dtype: np.dtype

    @classmethod
    def of(cls, tokens: DataFrame, n_ids: int, dtype: np.dtype) -> "Corpus":
        """Compute the statistics from each document's binary token `ids` and token count `doc_tokens`."""
        count_documents = partial(_document_frequencies, n_ids, dtype)
        partial_counts = map_batches(
            tokens.select("ids"), "term bigint, documents bigint", count_documents
        )
        totals = (
            partial_counts.groupBy("term")
            .agg(F.sum("documents").alias("documents"))
            .toArrow()
        )
        doc_freqs = np.bincount(
            totals["term"].to_numpy(), totals["documents"].to_numpy(), n_ids
        )
        n_docs, mean_length = tokens.agg(F.count("*"), F.avg("doc_tokens")).first()
        return cls(
            np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)),
            mean_length or 1.0,
            dtype,
        )


class Bag(NamedTuple):
    """A document's bag of words: distinct `terms`, their `counts`, and a `checksum` to detect exact duplicates."""

    terms: np.ndarray
    counts: np.ndarray
    checksum: int

    @classmethod
    def of(cls, ids: np.ndarray) -> "Bag":
        sorted_ids = np.sort(ids, kind="stable")
        run_offsets = find_run_offsets(sorted_ids)
        counts = np.diff(run_offsets)
        return cls(
            sorted_ids[run_offsets[:-1]],
            counts.astype(np.min_scalar_type(counts.max())),
            zlib.crc32(ids),
        )

    @classmethod
    def all_of(
        cls, rows: pa.Table | pa.RecordBatch, dtype: np.dtype
    ) -> Iterator["Bag"]:
        """Deserialize rows from `build_term_bags`. Each document's counts use the smallest dtype that fits."""
        for terms, counts, checksum in zip(
            *(rows[name].to_pylist() for name in cls._fields)
        ):
            terms = np.frombuffer(terms, dtype)
            yield cls(
                terms, np.frombuffer(counts, f"u{len(counts) // len(terms)}"), checksum
            )


def build_term_bags(tokens: DataFrame, dtype: np.dtype) -> DataFrame:
    """Convert each document's token `ids` to serialized `Bag` fields, preserving its `key`."""
    schema = "key bigint, terms binary, counts binary, checksum bigint"
    return map_batches(
        tokens.select("key", "ids"), schema, partial(_count_terms, dtype)
    )


class InvertedIndex:
    """Posting lists for one shard, mapping each term to the documents containing it and their BM25 scores."""

    def __init__(self, documents: list[Bag], corpus: Corpus):
        terms, counts, checksums = zip(*documents)
        doc_indices = np.repeat(np.arange(len(documents)), list(map(len, terms)))
        terms = np.concatenate(terms)
        counts = np.concatenate(counts)
        doc_lengths = np.bincount(doc_indices, counts)
        doc_freqs = np.bincount(terms, minlength=len(corpus.idf))
        term_order = np.argsort(terms, kind="stable")
        self._checksums = np.array(checksums)
        term_freqs = counts[term_order]
        self.holders = doc_indices[term_order]
        self.bounds = lengths_to_offsets(doc_freqs)
        length_norms = K1 * (1 - B + B * doc_lengths / corpus.mean_length)
        self.scores = np.repeat(corpus.idf * (K1 + 1), doc_freqs)
        self.scores *= term_freqs
        self.scores /= term_freqs + length_norms[self.holders]
        np.rint(self.scores / _SCORE_UNIT, out=self.scores)
        self.scores *= _SCORE_UNIT

        dense_terms = np.flatnonzero(doc_freqs > _DENSE_SHARE * len(documents))
        dense_terms = dense_terms[np.argsort(-doc_freqs[dense_terms])[:_DENSE_TERMS]]
        self._dense = np.zeros((len(dense_terms), len(documents)))
        for row, postings in zip(
            self._dense,
            map(slice, self.bounds[dense_terms], self.bounds[dense_terms + 1]),
        ):
            row[self.holders[postings]] = self.scores[postings]
        # Sparse terms map to a sentinel row index just past the end of the dense matrix.
        self._rows = np.full(len(corpus.idf), len(dense_terms))
        self._rows[dense_terms] = np.arange(len(dense_terms))
        self._sparse_counts = doc_freqs * (self._rows == len(dense_terms))

    def search(self, queries: Sequence[Bag]) -> Iterator[np.ndarray]:
        """Yield the scores of all documents for each query. Exact duplicates of the query document score 0."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            term_mask = np.zeros((len(batch), len(self._dense) + 1))
            for row, query in zip(term_mask, batch):
                row[self._rows[query.terms]] = 1
            for scores, (terms, _, checksum) in zip(
                term_mask[:, :-1] @ self._dense, batch
            ):
                counts = self._sparse_counts[terms]
                postings = np.repeat(
                    self.bounds[terms] - np.cumsum(counts) + counts, counts
                )
                postings += np.arange(len(postings))
                scores += np.bincount(
                    self.holders.take(postings), self.scores.take(postings), len(scores)
                )
                yield scores * (self._checksums != checksum)


def _count_terms(
    dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "ids"):
        terms, counts, checksums = zip(
            *(Bag.of(np.frombuffer(ids, dtype)) for ids in batch["ids"].to_pylist())
        )
        serialized = {
            "terms": [arr.tobytes() for arr in terms],
            "counts": [arr.tobytes() for arr in counts],
        }
        yield {"key": batch["key"], **serialized, "checksum": checksums}


def _document_frequencies(
    n_ids: int, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    doc_freqs = np.zeros(n_ids, np.int64)
    for batch in split_batches(batches, "ids"):
        for ids in batch["ids"].to_pylist():
            # NumPy increments a repeated index only once, so each term counts once per document.
            doc_freqs[np.frombuffer(ids, dtype)] += 1
    yield {"term": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
