import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA, split_words
from tests.support import assert_same_rows, physical_plan, collect_rows, sample_data_dir
from tripmart.llm import curriculum
from tripmart.llm.queries import source_mix
from tripmart.sources.datasets import read_table

WEIGHTS_SCHEMA = "source string, weight double, schedule array<double>"


def reference_targets(documents):
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += len(split_words(text))
    weights = {
        src: (3, 1, 2)[i % 3]
        for i, src in enumerate(sorted(sizes, key=lambda src: (src is None, src)))
    }
    targets = {}
    while weights:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            src: 2.0 * sizes[src]
            for src in weights
            if scale * weights[src] > 2 * sizes[src]
        }
        targets |= capped or {src: scale * weight for src, weight in weights.items()}
        weights = {src: weight for src, weight in weights.items() if src not in targets}
    return sizes, targets


def assert_valid_mix_summary(summary_df, documents):
    sizes, targets = reference_targets(documents)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in documents
    ]
    assert_same_rows(
        summary_df.select("doc_id", "size", "source_size", "target"), expected
    )
    sampled_by_source = dict(collect_rows(summary_df.groupBy("source").sum("taken")))
    assert sampled_by_source == pytest.approx(targets, abs=0.5)
    assert summary_df.filter("taken < 0 OR taken > 2 * size").isEmpty()


def build_curriculum(documents_df, **plan_options):
    sizes = curriculum.document_sizes(documents_df)
    targets = curriculum.source_targets(
        sizes, curriculum.assign_round_robin_weights(sizes)
    )
    return sizes, targets, curriculum.plan_curriculum(sizes, targets, **plan_options)


def test_sample_mix_meets_targets_and_is_deterministic(spark):
    documents_df = read_table(spark, sample_data_dir("sf0.01"), "documents")
    summary_df = source_mix(spark, sample_data_dir("sf0.01"))
    assert_valid_mix_summary(
        summary_df, collect_rows(documents_df.select("doc_id", "text", "source"))
    )
    assert not re.search("Python|Arrow", physical_plan(summary_df))
    rerun_df = curriculum.mix_summary(*build_curriculum(documents_df.repartition(7)))
    expected_df = summary_df.select("doc_id", "taken", "first_position")
    assert_same_rows(
        rerun_df.select("doc_id", "taken", F.array_min("positions")), expected_df
    )


def test_mix_handles_edge_cases_and_empty_input(awkward, no_documents):
    assert_valid_mix_summary(
        curriculum.mix_summary(*build_curriculum(awkward)), set(EDGE_CASE_DOCUMENTS)
    )
    assert curriculum.mix_summary(*build_curriculum(no_documents)).count() == 0


def test_positions_follow_schedule_cdf(frame):
    schedules = {"early": [1.0, 0.0], "late": [0.0, 0.0, 3.0], "steady": None}
    sizes = curriculum.document_sizes(
        frame(
            DOCUMENTS_SCHEMA, *((i, "a b", list(schedules)[i % 3]) for i in range(600))
        )
    )
    weights = frame(
        WEIGHTS_SCHEMA,
        *((source, 1.0, schedule) for source, schedule in schedules.items())
    )
    plan = curriculum.plan_curriculum(
        sizes, curriculum.source_targets(sizes, weights)
    ).orderBy("position")
    source, progress, position = map(
        np.array, zip(*collect_rows(plan.select("source", "progress", "position")))
    )
    assert (
        position.tolist() == list(range(0, 1800, 2)) and (np.diff(progress) >= 0).all()
    )

    expected_cdfs = {
        "early": lambda t: 2 * t - t * t,
        "late": lambda t: (2 * t - 1) ** 2,
        "steady": lambda t: t,
    }
    for name, cdf in expected_cdfs.items():
        assert cdf(progress[source == name]) == pytest.approx(
            (np.arange(300) + 0.5) / 300
        )


def test_targets_are_capped_for_excess_budget_and_zero_for_missing_weight(frame):
    sizes = curriculum.document_sizes(
        frame(DOCUMENTS_SCHEMA, (1, "a b", "x"), (2, "a b c", "y"), (3, None, "z"))
    )
    targets = curriculum.source_targets(
        sizes, frame(WEIGHTS_SCHEMA, ("x", 1.0, None), ("z", 1.0, None)), budget=9
    )
    assert_same_rows(
        targets.select("source", "target"), [("x", 4.0), ("y", 0.0), ("z", 0.0)]
    )


def test_whole_documents_are_sorted_in_training_order(awkward):
    _, _, plan = build_curriculum(awkward, whole_documents=True)
    ordered_df = curriculum.sort_in_training_order(awkward, plan)
    expected = collect_rows(plan.orderBy("position").select("doc_id", "position"))
    assert collect_rows(ordered_df.select("doc_id", "position")) == expected
    assert set(collect_rows(ordered_df.select("doc_id", "text", "source"))) <= set(
        EDGE_CASE_DOCUMENTS
    )


def test_key_collisions_do_not_merge_documents(frame, monkeypatch):
    monkeypatch.setattr(
        curriculum, "_key", lambda doc_id, source, text: F.col(doc_id) % 2
    )
    rows = [(i, "word " * (i + 1), "ab"[i % 3 == 0]) for i in range(12)]
    documents_df = frame(DOCUMENTS_SCHEMA, *rows)
    sizes, targets, plan = build_curriculum(documents_df)
    assert_valid_mix_summary(curriculum.mix_summary(sizes, targets, plan), rows)
    ordered_df = curriculum.sort_in_training_order(documents_df, plan)
    assert_same_rows(
        ordered_df.select("doc_id", "position"),
        collect_rows(plan.select("doc_id", "position")),
    )
