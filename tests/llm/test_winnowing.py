import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    ASCII_LOWERCASE_TABLE,
    random_text,
)
from tests.support import (
    assert_same_rows,
    executed_plans,
    sample_data_dir,
    collect_column,
)
from tripmart.llm import queries, winnowing
from tripmart.llm.winnowing import (
    drop_contaminated,
    find_contamination,
    index_benchmark,
)
from tripmart.operators import lookups

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def brute_force_overlaps(documents, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in documents:
        words, hit_positions, item_ids = split(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        spans = zip(
            sorted(i for i in hit_positions if i - 1 not in hit_positions),
            sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions),
        )
        yield doc_id, len(words), len(hit_positions), list(spans), sorted(
            item_ids - {None}
        )


def collect_overlaps(documents, index):
    rows = find_contamination(documents, index).collect()
    return [(*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in rows]


@pytest.mark.parametrize(
    ("window", "gram", "shortest"), [(10, 5, 10), (10, 5, 7), (10, 10, 3), (6, 1, 6)]
)
def test_finds_all_overlaps_with_small_vocabulary(frame, texts, window, gram, shortest):
    rng = random.Random(gram)
    items = [
        (i, random_text(i, rng.randint(shortest, 25), vocabulary=3)) for i in range(30)
    ]
    doc_texts = [
        random_text(100 + i, rng.randint(0, 120), vocabulary=3) for i in range(150)
    ]
    expected = list(brute_force_overlaps(enumerate(doc_texts), items, window))
    assert 10 < sum(row[2] > 0 for row in expected) < len(doc_texts)
    assert_same_rows(
        collect_overlaps(
            texts(*doc_texts),
            index_benchmark(frame(ITEMS_SCHEMA, *items), window, gram),
        ),
        expected,
    )


@pytest.mark.parametrize("most_broadcast", [0, 1 << 20])
def test_matches_ten_words_but_not_nine_at_any_offset(
    frame, texts, monkeypatch, most_broadcast
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", most_broadcast)
    item_words = random_text(1, 30).split()
    doc_texts = [
        "x " * (start % 7)
        + ", ".join(item_words[start : start + length]).upper()
        + "! y" * (start % 3)
        for length in (10, 9)
        for start in range(21)
    ]
    overlaps = sorted(
        collect_overlaps(
            texts(*doc_texts),
            index_benchmark(frame(ITEMS_SCHEMA, (7, " ".join(item_words)))),
        )
    )
    assert [row[2:] for row in overlaps[:21]] == [
        (10, [(start % 7, start % 7 + 10)], [7]) for start in range(21)
    ]
    assert [row[2:] for row in overlaps[21:]] == [(0, [], [])] * 21


def test_handles_edge_case_documents_and_items(frame, awkward, no_documents):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "one"),
        (3, "b a"),
        (None, random_text(2, 30)),
        (40, random_text(1, 4)),
    ]
    colliding_df = awkward.withColumns(
        {name: F.lit(1) for name in ("row", "words", "hashes", "n_hit", "item_id")}
    )
    index = index_benchmark(frame(ITEMS_SCHEMA, *items).withColumn("words", F.lit(1)))
    expected = list(brute_force_overlaps(EDGE_CASE_DOCUMENTS, items))
    assert_same_rows(collect_overlaps(colliding_df, index), expected)
    assert collect_overlaps(no_documents, index) == []
    assert_same_rows(
        collect_overlaps(awkward, index_benchmark(frame(ITEMS_SCHEMA))),
        brute_force_overlaps(EDGE_CASE_DOCUMENTS, []),
    )

    clean_df = drop_contaminated(colliding_df, index)
    assert clean_df.columns == colliding_df.columns
    assert sorted(collect_column(clean_df, "doc_id")) == [
        row[0] for row in expected if not row[2]
    ]


def test_max_share_keeps_long_document_with_small_overlap(frame, texts):
    index = index_benchmark(frame(ITEMS_SCHEMA, (0, random_text(1, 12))))
    documents = texts(
        random_text(1, 12), f"{random_text(2, 300_000)} {random_text(1, 12)}"
    )
    assert collect_column(
        drop_contaminated(documents, index, max_share=0.1), "doc_id"
    ) == [1]
    assert drop_contaminated(documents, index).isEmpty()


def test_passage_shared_by_many_items_does_not_cause_join_fanout(
    frame, texts, monkeypatch
):
    joined_dfs = []

    def look_up_spy(*args):
        joined_dfs.append(lookups.look_up(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(winnowing, "look_up", look_up_spy)
    instruction = random_text(1, 30)
    items = [
        (f"item {i}", f"{instruction} {random_text(10 + i, 12)}") for i in range(300)
    ]
    doc_texts = [f"{instruction} and again " * 50, items[7][1]]
    index = index_benchmark(frame("item_id string, text string", *items))
    assert_same_rows(
        collect_overlaps(texts(*doc_texts), index),
        brute_force_overlaps(enumerate(doc_texts), items),
    )
    # Allow some extra rows because a few occurrences match on two fingerprints.
    occurrences = 50 * (30 - 9) + (42 - 9)
    assert occurrences <= max(df.count() for df in joined_dfs) < 1.1 * occurrences


def test_fingerprint_density_is_about_two_sevenths(frame, texts):
    index = index_benchmark(frame(ITEMS_SCHEMA, (0, random_text(1, 12))))
    fingerprints = winnowing._fingerprint_documents(
        texts(random_text(2, 20_000)), index, "doc_id", "text"
    )
    assert fingerprints.count() == pytest.approx(20_000 * 2 / 7, rel=0.05)
    assert winnowing._apply_bloom_filter(fingerprints, index).count() == 1


def test_query_scans_documents_once_without_python_udfs(spark):
    with executed_plans(spark) as plans:
        assert (
            queries.benchmark_overlaps(spark, sample_data_dir("sf0.001"))
            .where("contaminated")
            .count()
            > 0
        )
    assert sum("documents.parquet" in plan for plan in plans) == 1
    assert not re.search(
        "Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
