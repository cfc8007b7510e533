import math
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, split_lowercase_words
from tests.support import (
    assert_same_rows,
    executed_plans,
    collect_rows,
    sample_data_dir,
    collect_column,
)
from tripmart.llm.lattice import PieceModel, fit_piece_probabilities, lattice_scores
from tripmart.llm.queries import lattice_likelihood
from tripmart.llm.word_counts import count_words, word_frequency_scores
from tripmart.sources.datasets import read_table

TOY_MODEL = PieceModel.from_weights(
    {
        b" ": 5,
        b" a": 4,
        b"a": 3,
        b"b": 3,
        b"ab": 2,
        b" ab": 1,
        b"ba": 2,
        "é".encode(): 0.5,
    }
)


def segmentations(data: bytes):
    if not data:
        yield ()
    for piece in TOY_MODEL.pieces:
        if data.startswith(piece):
            yield from ((piece, *rest) for rest in segmentations(data[len(piece) :]))


@cache
def probability(path):
    return math.prod(
        math.exp(TOY_MODEL.log_probs[TOY_MODEL.pieces.index(piece)]) for piece in path
    )


def reference_base_scores(training_texts, documents):
    token_counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    for doc_id, text in documents:
        tokens = [*split_lowercase_words(text), None]
        score = math.fsum(
            math.log10((token_counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, len(tokens), sum(token in token_counts for token in tokens), score


def test_lattice_score_sums_over_all_segmentations(texts):
    doc_texts = [None, "a", "ABab", " abab\tba  b ", "aéb zab"]
    encoded_texts = [
        "".join(f" {word}" for word in split_lowercase_words(text)).encode()
        for text in doc_texts
    ]
    expected = [
        math.log10(
            sum(map(probability, segmentations(data))) * math.exp(TOY_MODEL.log_end)
        )
        for data in encoded_texts
    ]
    assert collect_column(
        lattice_scores(texts(*doc_texts), TOY_MODEL).orderBy("doc_id"), "score"
    ) == pytest.approx(expected)


def test_single_em_iteration_matches_expected_piece_counts(texts):
    expected_counts = Counter()
    for word in (b" abab", b" abab", b" ba"):
        paths = list(segmentations(word))
        for path in paths:
            for piece in path:
                expected_counts[piece] += probability(path) / sum(
                    map(probability, paths)
                )
    model = fit_piece_probabilities(
        count_words(texts("abab ba", "ABAB")), TOY_MODEL, passes=1, prior_tokens=1e-9
    )
    assert np.exp(model.log_probs) == pytest.approx(
        [
            expected_counts[piece] / (expected_counts.total() + 2)
            for piece in TOY_MODEL.pieces
        ],
        abs=1e-9,
    )


def test_edge_cases_produce_normalized_model_and_finite_scores(awkward, no_documents):
    model = fit_piece_probabilities(
        count_words(awkward), PieceModel.from_sentencepiece()
    )
    assert np.exp(model.log_probs).sum() + math.exp(model.log_end) == pytest.approx(1)
    scores = collect_column(lattice_scores(awkward, model), "score")
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        -math.inf < score < 0 for score in scores
    )
    assert fit_piece_probabilities(
        count_words(no_documents), TOY_MODEL
    ).log_probs == pytest.approx(TOY_MODEL.log_probs)
    assert lattice_scores(no_documents, TOY_MODEL).count() == 0


@pytest.mark.parametrize(("training_rows", "common_words"), [(0, 10), (9, 0), (9, 50)])
def test_word_frequency_scores_are_independent_of_broadcast_size(
    awkward, training_rows, common_words
):
    word_counts = count_words(awkward.filter(f"doc_id < {training_rows}"))
    scored_df = word_frequency_scores(awkward, word_counts, common_words=common_words)
    training_texts = [text for _, text, _ in EDGE_CASE_DOCUMENTS[:training_rows]]
    expected = reference_base_scores(
        training_texts, [row[:2] for row in EDGE_CASE_DOCUMENTS]
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )


def test_fitting_improves_held_out_likelihood(spark):
    documents_df = read_table(spark, sample_data_dir("sf0.001"), "documents")
    rows = collect_rows(documents_df.select("doc_id", "text"))
    held_out_ids = [
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    scored_df = lattice_likelihood(spark, sample_data_dir("sf0.001"))
    expected = reference_base_scores(
        [text for doc_id, text in rows if doc_id not in held_out_ids], rows
    )
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert sorted(collect_column(scored_df.filter("held_out"), "doc_id")) == sorted(
        held_out_ids
    )

    unfitted_df = lattice_scores(
        documents_df.filter(documents_df.doc_id.isin(held_out_ids)),
        PieceModel.from_sentencepiece(),
    )
    assert sum(collect_column(scored_df.filter("held_out"), "score")) > 0.8 * sum(
        collect_column(unfitted_df, "score")
    )


def test_word_frequency_scores_preserve_columns_with_conflicting_names(texts):
    column_names = [
        f"{prefix}{name}"
        for name in ("known", "gain", "row", "others", "own", "filler")
        for prefix in ("", "_")
    ]
    documents_df = texts("a b").selectExpr(
        "text", *(f"'{name}' AS {name}" for name in column_names)
    )
    scored_df = word_frequency_scores(
        documents_df, count_words(documents_df), common_words=1
    )
    assert collect_rows(scored_df.drop("base_score")) == [(*column_names, 3, 3)]


def test_query_uses_at_most_one_python_worker_per_task(spark, texts, tmp_path):
    texts("a b", "b c", None).write.parquet(str(tmp_path / "documents.parquet"))
    with executed_plans(spark) as plans:
        assert len(collect_rows(lattice_likelihood(spark, str(tmp_path)))) == 3
    assert max(len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) for plan in plans) == 1
