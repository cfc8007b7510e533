import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    DOCUMENTS_SCHEMA,
    split_lowercase_words,
    random_text,
)
from tests.support import assert_same_rows, collect_rows, sample_data_dir
from tripmart.llm import jaccard_join
from tripmart.llm.bundles import build_bundles
from tripmart.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tripmart.llm.queries import near_duplicate_components
from tripmart.llm.shingles import PrefixFilter, ShingleSets
from tripmart.sources.datasets import read_table

COLUMNS = ["doc_id", "n_shingles", "component_id", "component_size", "n_links"]


def reference_similarity_classes(documents, width, threshold_percent):
    shingle_sets = []
    for words in (split_lowercase_words(row[1]) for row in documents):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{i} for i in range(len(shingle_sets))]
    link_counts = [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for i in components[b]:
                    components[i] = components[a]
    member_ids = [
        [documents[i][0] for i in component if documents[i][0] is not None]
        for component in components
    ]
    component_ids = [min(ids, default=None) for ids in member_ids]
    return [
        (
            row[0],
            len(shingle_sets[i]),
            component_ids[i],
            len(components[i]),
            link_counts[i],
        )
        for i, row in enumerate(documents)
    ]


def make_near_duplicate_corpus():
    """Build exact duplicates, a large cluster of varying similarity, a chain of edits and texts sharing a passage."""
    rng = random.Random(1)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        return " ".join(words)

    edit_chain = [random_text(1, 80)]
    for _ in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 1))
    doc_texts = [
        *edit_chain,
        *[random_text(2, 50)] * 70,
        *(
            replace_random_words(random_text(3, 120), rng.randrange(1, 5))
            for _ in range(300)
        ),
    ]
    doc_texts += [
        f"{random_text(4, 60)} {random_text(100 + i, rng.randrange(12))}"
        for i in range(60)
    ]
    doc_texts += [
        random_text(200 + i, rng.randrange(1, 9), vocabulary=2) for i in range(40)
    ]
    rng.shuffle(doc_texts)
    return [(doc_id, text, "a") for doc_id, text in enumerate(doc_texts)]


@pytest.mark.parametrize("count_links", [False, True])
def test_components_match_brute_force(frame, monkeypatch, count_links):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 64)
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SHARD", 5000)
    documents = make_near_duplicate_corpus()
    columns = COLUMNS[: 4 + count_links]
    result_df = similarity_classes(
        frame(DOCUMENTS_SCHEMA, *documents).repartition(3),
        4,
        0.85,
        count_links=count_links,
    )
    assert_same_rows(
        result_df.select(columns),
        [row[: len(columns)] for row in reference_similarity_classes(documents, 4, 85)],
    )


def test_components_are_unchanged_without_shingle_frequencies_or_broadcasts(
    frame, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "FREQUENT_SHINGLES", 0)
    monkeypatch.setattr(jaccard_join, "BROADCAST_KEYS", 0)
    documents = make_near_duplicate_corpus()
    result_df = similarity_classes(frame(DOCUMENTS_SCHEMA, *documents))
    assert_same_rows(
        result_df, [row[:4] for row in reference_similarity_classes(documents, 5, 80)]
    )


def make_boilerplate_documents(n_docs):
    """Build documents from 4 of 100 shared paragraphs each, plus a copy of every tenth with one word appended."""
    rng = random.Random(2)
    paragraphs = [random_text(1000 + i, 50, vocabulary=10**9) for i in range(100)]
    doc_texts = [" ".join(rng.sample(paragraphs, 4)) for _ in range(n_docs)]
    doc_texts += [f"{text} more" for text in doc_texts[::10]]
    return [(10_000 + i, text, "a") for i, text in enumerate(doc_texts)]


@pytest.fixture
def tiled_sets(monkeypatch):
    """Spy on `map_groups` and record how many full shingle sets each call sends to tiles."""
    counts = []
    original_map_groups = jaccard_join.map_groups

    def map_groups_spy(df, keys, *args):
        if "shingles" in df.columns:
            counts.append(df.count())
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    return counts


@pytest.mark.parametrize(("count_links", "percent"), [(False, 85), (True, 60)])
def test_splitting_candidate_groups_preserves_all_links(
    frame, monkeypatch, tiled_sets, count_links, percent
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 64)
    monkeypatch.setattr(jaccard_join, "MOST_OPEN_BLOCKS", 0)
    documents = make_near_duplicate_corpus() + make_boilerplate_documents(300)
    columns = COLUMNS[: 4 + count_links]
    result_df = similarity_classes(
        frame(DOCUMENTS_SCHEMA, *documents), 4, percent / 100, count_links=count_links
    )
    assert_same_rows(
        result_df.select(columns),
        [
            row[: len(columns)]
            for row in reference_similarity_classes(documents, 4, percent)
        ],
    )
    assert tiled_sets[0] == 0 < tiled_sets[1]


def test_join_scales_linearly_with_shared_boilerplate(frame, tiled_sets):
    tiled_totals = []
    for n_docs in (3000, 6000):
        tiled_sets.clear()
        result_df = similarity_classes(
            frame(DOCUMENTS_SCHEMA, *make_boilerplate_documents(n_docs)), 4, 0.85
        )
        assert result_df.filter("component_size > 1").count() >= 2 * n_docs // 10
        tiled_totals.append(sum(tiled_sets))
    assert tiled_totals[0] < 3000 and tiled_totals[1] <= 2.5 * tiled_totals[0]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(texts, tiled_sets):
    result_df = similarity_classes(
        texts(*(f"{random_text(5, 200)} copy{i}" for i in range(3000)))
    )
    assert_same_rows(
        result_df.select("component_id", "component_size").distinct(), [(0, 3000)]
    )
    assert sum(tiled_sets) == 0


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_meet_minimum_bundle_overlap(percent):
    rng = np.random.default_rng(percent)
    threshold = Fraction(percent, 100)
    for union_size in [*range(1, 150), 5000]:
        hashes = rng.integers(-(2**63), 2**63, union_size).tolist()
        n_unshared = union_size * (100 - percent) // 100
        for n_smaller_only in {0, n_unshared // 2}:
            shingle_sets = ShingleSets.from_lists(
                pa.array(
                    [
                        hashes[: union_size - n_unshared + n_smaller_only],
                        hashes[n_smaller_only:],
                    ]
                )
            )
            smaller, larger = {}, {}
            for size_classes, min_overlaps, tokens in (
                build_bundles(shingle_sets, threshold, step) for step in (0, 1)
            ):
                smaller[size_classes[0]] = min_overlaps[0], set(
                    tokens.hashes[: tokens.bounds[1]]
                )
                larger[size_classes[1]] = min_overlaps[1], set(
                    tokens.hashes[tokens.bounds[1] :]
                )
            required_overlaps, bundles = zip(smaller[min(larger)], larger[min(larger)])
            assert (
                len(set.intersection(*bundles))
                >= max(required_overlaps)
                >= min(required_overlaps)
                > 0
            )


def test_sample_components_match_brute_force(spark):
    documents = collect_rows(
        read_table(spark, sample_data_dir("sf0.01"), "documents").select(
            "doc_id", "text"
        )
    )
    result_df = near_duplicate_components(spark, sample_data_dir("sf0.01"))
    assert_same_rows(
        result_df, [row[:4] for row in reference_similarity_classes(documents, 4, 85)]
    )


def test_similarity_threshold_is_inclusive(texts):
    words = random_text(1, 20, vocabulary=10**9).split()
    other_words = random_text(2, 20, vocabulary=10**9).split()
    result_df = similarity_classes(
        texts(*map(" ".join, [words, words[:17], other_words, other_words[:16]])),
        1,
        0.85,
    )
    assert_same_rows(
        result_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_multiple_prefix_orderings_reduce_candidates():
    shingle_sets = ShingleSets.of(
        pa.array(
            [f"{random_text(0, 8)} {random_text(seed, 60)}" for seed in range(1, 200)]
        ),
        4,
    )
    empty = np.zeros(0, np.int64)
    candidate_masks = [
        prefixes.overlaps() > 0
        for prefixes in PrefixFilter(Fraction(85, 100), 3, empty, empty).prefixes(
            shingle_sets
        )
    ]
    assert np.all(candidate_masks, axis=0).sum() < 0.7 * np.max(
        [mask.sum() for mask in candidate_masks]
    )


def test_similarity_classes_handles_edge_cases_and_empty_input(awkward, no_documents):
    result_df = similarity_classes(awkward, count_links=True)
    assert_same_rows(
        result_df.select(COLUMNS),
        reference_similarity_classes(EDGE_CASE_DOCUMENTS, 5, 80),
    )
    assert similarity_classes(no_documents).count() == 0


def test_key_collisions_do_not_merge_rows(texts, monkeypatch):
    monkeypatch.setattr(
        jaccard_join, "_row_key", lambda doc_id, text: F.col(doc_id) % 2
    )
    deduplicated_df = drop_near_duplicates(
        texts(
            random_text(1, 60),
            random_text(2, 60),
            f"{random_text(2, 60)} more",
            random_text(3, 60),
            random_text(1, 60),
        )
    )
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,), (1,), (3,)])


def test_deduplication_keeps_one_row_per_component(awkward):
    near_duplicate_df = awkward.filter("doc_id = 8").selectExpr(
        "30L AS doc_id", "concat(text, ' more') AS text"
    )
    deduplicated_df = drop_near_duplicates(
        awkward.unionByName(near_duplicate_df, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == awkward.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "source"), set(EDGE_CASE_DOCUMENTS)
    )
