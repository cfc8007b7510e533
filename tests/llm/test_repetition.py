from collections import Counter

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, random_text, split_words
from tests.support import assert_same_rows, physical_plan, collect_rows, sample_data_dir
from tripmart.llm.queries import repetition_verdicts
from tripmart.llm.repetition import apply_repetition_rules, add_repetition_metrics
from tripmart.sources.datasets import read_table

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words dup_2gram_share dup_7gram_share".split()


def reference_metrics(text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]

    def get_ngrams(n):
        return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

    def get_dup_fraction(n):
        seen, covered = set(), set()
        for start, ngram in enumerate(get_ngrams(n)):
            covered.update(range(start, start + n) if ngram in seen else ())
            seen.add(ngram)
        return sum(len(words[position]) for position in covered) / max(word_chars, 1)

    ngram_counts = Counter(get_ngrams(5))
    repeated = {
        start + offset
        for start, ngram in enumerate(get_ngrams(5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        get_dup_fraction(2),
        get_dup_fraction(7),
    )


def test_metrics_match_reference_on_edge_case_rows(awkward):
    expected = [
        (doc_id, *reference_metrics(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        add_repetition_metrics(awkward).select("doc_id", *METRIC_COLUMNS), expected
    )


def test_metrics_match_reference_on_sample_data(spark):
    documents = read_table(spark, sample_data_dir("sf0.001"), "documents")
    expected = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in collect_rows(documents.select("doc_id", "text"))
    ]
    assert_same_rows(
        add_repetition_metrics(documents).select("doc_id", *METRIC_COLUMNS), expected
    )


def test_query_returns_base_metrics_and_rejects_documents_failing_base_rules(spark):
    expected = []
    for doc_id, text, *_ in collect_rows(
        read_table(spark, sample_data_dir("sf0.001"), "documents")
    ):
        n_words, *counts, n_repeat_words = reference_metrics(text)[:5]
        expected.append(
            (
                doc_id,
                n_words,
                *counts,
                n_repeat_words,
                n_words < 10 or 5 * n_repeat_words > n_words,
            )
        )
    actual = collect_rows(repetition_verdicts(spark, sample_data_dir("sf0.001")))
    assert_same_rows([row[:7] for row in actual], expected)
    assert {(True, False), (False, True)} <= {row[6:8] for row in actual} and not any(
        all(row[6:8]) for row in actual
    )


def test_ngrams_do_not_cross_document_boundaries(texts):
    assert (
        collect_rows(
            add_repetition_metrics(texts(*["a b c d e f"] * 3)).select("n_repeat_words")
        )
        == [(0,)] * 3
    )


def test_rejection_reason_is_first_failed_rule(texts):
    passage, long_line = random_text(1, 5), "x" * 200
    result = apply_repetition_rules(
        texts(
            random_text(2, 200),
            None,
            f"{passage} {random_text(3, 40)} {passage}",
            f"{passage} {random_text(3, 39)} {passage}",
            f"{random_text(4, 20)}\n{long_line}\n{long_line}",
            " ".join(f"buy it now {word}" for word in random_text(5, 30).split()),
        )
    )
    assert collect_rows(
        result.orderBy("doc_id").select("base_failed", "kept", "reason")
    ) == [
        (False, True, None),
        (True, False, "too_short"),
        (False, True, None),
        (True, False, "repeated_words"),
        (False, False, "repeated_lines"),
        (False, False, "repeated_2grams"),
    ]


def test_retains_high_quality_documents_that_pass_base_rules(spark):
    documents, labels = (
        read_table(spark, sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    high_quality_df = (
        apply_repetition_rules(documents)
        .join(labels, "doc_id")
        .filter("quality = 1 AND NOT base_failed")
    )
    assert high_quality_df.filter("NOT kept").count() <= 0.005 * high_quality_df.count()


def test_handles_empty_input_and_evaluates_udf_once_when_filtered(no_documents, texts):
    assert apply_repetition_rules(no_documents).count() == 0
    plan = physical_plan(apply_repetition_rules(texts("a")).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
