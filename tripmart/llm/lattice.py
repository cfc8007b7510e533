"""A unigram language model over an existing subword vocabulary, marginalized over all segmentations.

A text is represented as its lowercased words, each prefixed with a space, followed by an end token.
The model samples pieces independently, so each segmentation of that string is a path through a
lattice, and the text's probability is the sum over all paths. No piece spans two words, so the sum
factorizes by word, and a task scores each of its distinct words only once.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tasks import (
    Columns,
    annotate_texts,
    map_batches,
    tokenizer_path,
    sanitize_text,
)
from tripmart.llm.word_counts import END_TOKEN, WordCounts
from tripmart.llm.words import (
    Words,
    lengths_to_offsets,
    iter_chunk_slices,
    owners,
    find_run_offsets,
)

# Limit the chunk size, since a lattice uses roughly 100 times the memory of its input words.
_LATTICE_BYTES = 1 << 16
_DEFAULT_END_PROBABILITY = 1e-3


@dataclass(frozen=True)
class PieceModel:
    """Natural log probabilities of each piece and the end token. The probabilities sum to one."""

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray
    log_end: float

    @classmethod
    def from_weights(
        cls, weights: Mapping[bytes, float], end_prob: float = _DEFAULT_END_PROBABILITY
    ) -> "PieceModel":
        """Normalize weights to probabilities. Missing bytes get the minimum weight so any text can be segmented."""
        weights = {bytes([byte]): min(weights.values()) for byte in range(256)} | dict(
            weights
        )
        raw_weights = np.array(list(weights.values()), float)
        return cls(
            tuple(weights),
            np.log(raw_weights / raw_weights.sum() * (1 - end_prob)),
            math.log(end_prob),
        )

    @classmethod
    def from_sentencepiece(
        cls, model_file: str = "piece_bpe_32k.model"
    ) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file, by default in TOKENIZER_DIR.

        Unigram scores are log probabilities. BPE scores are integer ranks, which are converted to
        probabilities using Zipf's law.
        """
        tokenizer = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(model_file)
        )
        special_checks = (
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_byte,
            tokenizer.is_unused,
        )
        scores = pd.Series(
            {
                tokenizer.id_to_piece(piece_id)
                .replace("▁", " ")
                .encode(): tokenizer.get_score(piece_id)
                for piece_id in range(len(tokenizer))
                if "▁" not in tokenizer.id_to_piece(piece_id)[1:]
                and not any(check(piece_id) for check in special_checks)
            }
        )
        are_ranks = (scores == scores.round()).all()
        return cls.from_weights(
            (
                1 / (scores.rank(ascending=False) + 1) if are_ranks else np.exp(scores)
            ).to_dict()
        )

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """Each trie node's key, 256 * (parent ID + 1) + byte, and its piece ID (-1 for non-terminal nodes)."""
        node_ids, keys = {b"": -1}, []
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in node_ids:
                    node_ids[piece[:length]] = len(keys)
                    keys.append(
                        256 * (node_ids[piece[: length - 1]] + 1) + piece[length - 1]
                    )
        piece_ids = np.full(len(keys), -1)
        piece_ids[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return pd.Index(keys), piece_ids


def fit_piece_probabilities(
    word_counts: WordCounts,
    prior_model: PieceModel,
    passes: int = 2,
    prior_tokens: float = 1000.0,
) -> PieceModel:
    """Fit piece probabilities to a corpus by expectation-maximization, keeping the vocabulary fixed.

    Each pass scans all distinct words in the corpus and collects one expected count per piece. The
    prior contributes `prior_tokens` pseudocounts, so an empty corpus leaves its probabilities unchanged.
    """
    words_df = word_counts.table.where(F.col("word") != END_TOKEN)
    model = prior_model
    for _ in range(passes):
        broadcast_model = words_df.sparkSession.sparkContext.broadcast(model)
        partial_counts_df = map_batches(
            words_df,
            "piece bigint, uses double",
            partial(_expected_piece_counts, broadcast_model),
        )
        expected_counts = (
            partial_counts_df.groupBy("piece")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        piece_counts = prior_tokens * np.exp(prior_model.log_probs)
        piece_counts[expected_counts["piece"].to_numpy()] += expected_counts[
            "uses"
        ].to_numpy()
        end_count = prior_tokens * math.exp(prior_model.log_end) + word_counts.texts
        total = piece_counts.sum() + end_count
        model = replace(
            model,
            log_probs=np.log(piece_counts / total),
            log_end=math.log(end_count / total),
        )
    return model


def lattice_scores(
    documents: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the log10 probability of each full text, in one pass without a shuffle.

    Null or blank text is scored as just the end token. Unknown characters use byte fallback and sums
    are computed in log space, so scores are finite regardless of text or word length. Rows are scored
    independently, including duplicates, and an existing `score` column is overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return annotate_texts(
        documents,
        sanitize_text(text_col),
        "score double",
        lambda texts: _score_texts(texts, broadcast_model.value),
    )


class _Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per piece match."""

    def __init__(self, words: pa.Array, model: PieceModel):
        prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        offsets = lengths_to_offsets(pc.binary_length(prefixed_words).to_numpy())
        data = (
            np.frombuffer(prefixed_words.buffers()[2], np.uint8, offsets[-1])
            if len(words)
            else np.zeros(0, np.uint8)
        )
        starts, ends, piece_ids = self._matches(data, model)
        word_ids = owners(offsets)[starts]
        depth = ends - offsets[word_ids]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )

        # A word of n bytes has n + 1 nodes, so a node's ID is its byte offset plus its word index.
        self.word = word_ids[order]
        self.piece = piece_ids[order]
        self.source, self.target = starts[order] + self.word, ends[order] + self.word
        self.weight = model.log_probs[self.piece]
        self.beginnings = offsets[:-1] + np.arange(len(words))
        self.endings = offsets[1:] + np.arange(len(words))
        self._cuts = len(data) + len(words)
        step_offsets = find_run_offsets(depth[order])
        self._steps = np.column_stack([step_offsets[:-1], step_offsets[1:]])

    @staticmethod
    def _matches(data: np.ndarray, model: PieceModel) -> tuple[np.ndarray, ...]:
        """Match pieces by traversing the trie from all offsets at once. Leading spaces prevent cross-word matches."""
        keys, piece_ids = model.trie
        data = np.append(data, np.uint8(ord(" ")))
        starts = np.arange(len(data) - 1)
        nodes, matches = np.full(len(starts), -1), []
        while len(starts) or not matches:
            nodes = keys.get_indexer(256 * (nodes + 1) + data[starts + len(matches)])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            is_piece = piece_ids[nodes] >= 0
            matches.append(
                (
                    starts[is_piece],
                    starts[is_piece] + len(matches) + 1,
                    piece_ids[nodes[is_piece]],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def forward(self) -> np.ndarray:
        """Return each node's forward log probability, marginalized over all paths from the start of its word."""
        return self._sweep(self.beginnings, self.source, self.target, self._steps)

    def backward(self) -> np.ndarray:
        return self._sweep(self.endings, self.target, self.source, self._steps[::-1])

    def _sweep(
        self,
        start_nodes: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        log_probs = np.full(self._cuts, -np.inf)
        log_probs[start_nodes] = 0
        for edges in starmap(slice, steps):
            np.logaddexp.at(
                log_probs, target[edges], log_probs[source[edges]] + self.weight[edges]
            )
        return log_probs


def _score_texts(texts: pa.Array, model: PieceModel) -> Columns:
    words = Words.of(pc.ascii_lower(texts))
    log_probs = np.zeros(len(words.distinct))
    for chunk in iter_chunk_slices(words.distinct, _LATTICE_BYTES):
        lattice = _Lattice(words.distinct[chunk], model)
        log_probs[chunk] = lattice.forward()[lattice.endings]
    return {
        "score": (words.totals(log_probs[words.codes]) + model.log_end) / math.log(10)
    }


def _expected_piece_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    model = shared.value
    counts = np.zeros(len(model.pieces))
    for batch in batches:
        for chunk in iter_chunk_slices(batch["word"], _LATTICE_BYTES):
            lattice = _Lattice(batch["word"][chunk], model)
            forward = lattice.forward()
            backward = lattice.backward()
            edge_log_probs = (
                forward[lattice.source] + lattice.weight + backward[lattice.target]
            )
            posterior = np.exp(edge_log_probs - forward[lattice.endings][lattice.word])
            counts += np.bincount(
                lattice.piece,
                posterior * batch["times"][chunk].to_numpy()[lattice.word],
                len(counts),
            )
    yield {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
