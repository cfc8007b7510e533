import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    DOCUMENTS_SCHEMA,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from tripmart.llm.filter_audit import (
    PackedCounters,
    audit_document_filters,
    audit_filters,
    document_failures,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def failed_filters(doc_id, text, documents):
    text, words = text or "", split_words(text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in documents
        if (other_text or "") == text and None not in (other_id, doc_id)
    ]
    failure_flags = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(other_id < doc_id for other_id in same_text_ids),
    }
    return {name for name, failed in failure_flags.items() if failed}


def reference_filter_audit(documents, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[col_index] == 1} - {None}
        for col_index in (1, 2)
    )
    docs_by_source = defaultdict(list)
    for doc_id, text, source in documents:
        docs_by_source[source or ""].append(
            (doc_id, failed_filters(doc_id, text, documents))
        )
    audit_rows, shapley = [], Counter()
    for group_key, group_docs in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                n_redundant = sum(name in failed for _, failed in group_docs) - len(
                    removed
                )
                n_exclusive = sum(failed == {name} for _, failed in group_docs)
                removed_per_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                )
                audit_rows.append(
                    (
                        group_key,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_exclusive,
                        *removed_per_label,
                    )
                )
                shapley[group_key, name] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in audit_rows]


def make_failing_text(mask):
    words = random_text(mask, 20 if mask & 1 else 60).split()
    text = " ".join(words[: len(words) // 2] * 2 if mask & 2 else words)
    return (text.upper() if mask & 4 else text) + ("|" if mask & 8 else "")


def test_audit_matches_sequential_filtering_for_every_failure_mask(frame):
    documents = [
        (i, make_failing_text(i % 16), ["a", "", None][i % 3]) for i in range(70)
    ]
    assert (
        len({frozenset(failed_filters(*row[:2], documents)) for row in documents}) == 32
    )
    labels = [(i, i % 2, [0, 1, None][i % 3]) for i in range(5, 90)]
    audit_df = audit_document_filters(
        frame(DOCUMENTS_SCHEMA, *documents).repartition(4),
        frame(LABELS_SCHEMA, *labels),
    )
    assert_same_rows(audit_df, reference_filter_audit(documents, labels))


def test_audit_handles_edge_cases_and_duplicate_labels(frame, awkward, no_documents):
    labels = [(20, 1, 0), (20, 1, 0), (20, 0, 1), (None, 1, 1), (0, None, None)]
    conflicting_df = awkward.withColumns(
        {
            name: F.lit(1)
            for name in ("part", "mask", "A", "E", "digest", "good", "words")
        }
    )
    audit_df = audit_document_filters(
        conflicting_df,
        frame(LABELS_SCHEMA, *labels).withColumn("source", F.lit("clash")),
    )
    assert_same_rows(audit_df, reference_filter_audit(EDGE_CASE_DOCUMENTS, labels))
    assert_same_rows(
        audit_document_filters(awkward, frame(LABELS_SCHEMA)),
        reference_filter_audit(EDGE_CASE_DOCUMENTS, []),
    )
    assert audit_document_filters(no_documents, frame(LABELS_SCHEMA)).count() == 0


def test_text_exactly_at_threshold_passes(texts):
    def make_text(n_distinct):
        return " ".join(f"w{min(i, n_distinct - 1)}" for i in range(100))

    cases = [
        random_text(1, 50),
        random_text(1, 49),
        make_text(65),
        make_text(64),
        "A" + "😀" * 19,
        "A" + "😀" * 18,
    ]
    failures = document_failures(texts(*cases)).orderBy("doc_id").collect()
    assert [row[name] for row, name in zip(failures, "AABBCC")] == [False, True] * 3


def test_audit_supports_custom_filters(spark):
    filters = {"even": F.col("id") % 2 == 0, "small": F.when(F.col("id") < 3, True)}
    assert sorted(
        collect_rows(audit_filters(spark.range(10), filters, F.lit(7), separator=">"))
    ) == [
        ("7", "even>small", 1, 5, 5, 0, 3, 8),
        ("7", "even>small", 2, 4, 1, 2, 1, 4),
        ("7", "small>even", 1, 7, 3, 0, 1, 4),
        ("7", "small>even", 2, 4, 3, 2, 3, 8),
    ]
    with pytest.raises(ValueError, match="filters"):
        audit_filters(spark.range(1), {}, F.lit(""))


def test_packed_counters_overflow_only_above_max_count():
    counters = PackedCounters(5, 2)
    max_count = (2**63 - 1) // 120
    assert (
        counters.totals([1, 1], [max_count - 5, 5])
        == counters.totals([1], [1]) * max_count
    ).all()
    assert counters.totals([1], [max_count]).max() == max_count * 120
    with pytest.raises(OverflowError):
        counters.totals([1], [max_count + 1])
