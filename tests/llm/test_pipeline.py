from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import random_text
from tests.support import (
    assert_same_rows,
    collect_rows,
    sample_data_dir,
    collect_column,
)
from tripmart.llm.tasks import tokenizer_path
from tripmart.scratch import materialize
from tripmart.sources.datasets import read_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def stage_results(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, "unused"), name)
    return results


def test_each_stage_processes_previous_stage_output(spark, frame):
    clean_texts = {doc_id: random_text(doc_id, 100) for doc_id in range(30)}
    dirty_texts = {
        30: "too short",
        31: "again and " * 50,
        32: clean_texts[1],
        33: f"{clean_texts[2]} more",
    }
    # This is a fake credential.
    dirty_texts[34] = f"{random_text(34, 50)} token=abcdefgh1"
    documents = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    results = stage_results(spark, frame(SCHEMA, *documents))

    assert set(collect_column(results["quality_rules"], "doc_id")) == {
        *clean_texts,
        32,
        33,
        34,
    }
    assert_same_rows(results["near_duplicates"], [*documents[:30], documents[34]])
    redacted = f"{random_text(34, 50)} token=[SECRET]"
    assert_same_rows(
        results["secret_scan"],
        [*documents[:30], (34, redacted, "en", "s1", len(redacted))],
    )

    mixed_rows = collect_rows(results["mixing"])
    assert set(mixed_rows) <= set(collect_rows(results["secret_scan"])) and set(
        Counter(mixed_rows).values()
    ) == {1, 2}
    assert sum(len(row[1].split()) for row in mixed_rows) == pytest.approx(
        1.5 * 3051, abs=150
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = Counter(
        token
        for row in mixed_rows
        for token in [*tokenizer.encode(row[1], add_special_tokens=False).ids, 1]
    )
    assert (
        Counter(
            np.frombuffer(
                b"".join(collect_column(results["packing"], "ids")), "<u4"
            ).tolist()
        )
        == expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_schema(
    spark, awkward, name, stage
):
    result = stage(spark, awkward, "unused")
    assert result.count() > 0
    if name == "packing":
        assert Counter(collect_column(result.filter("start = 0"), "doc_id")) == Counter(
            collect_column(awkward, "doc_id")
        )
        assert sum(collect_column(result, "length")) == sum(
            collect_column(result.filter("start = 0"), "doc_tokens")
        )
    else:
        assert result.dtypes == awkward.dtypes
        assert set(collect_rows(result)) <= set(collect_rows(awkward))


def test_sequences_follow_curriculum_order_regardless_of_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "PHASE_TOKENS", 300_000)
    results = []
    for num_partitions in (8, 200):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        documents = read_table(session, sample_data_dir("sf0.01"), "documents")
        mixed_df = corpus_pipeline.mix_sources(session, documents, "unused")
        pieces = corpus_pipeline.pack(
            session, materialize(mixed_df, "mix"), "unused"
        ).drop("ids")
        results.append(
            sorted(
                pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
            )
        )
    pieces, mixed_doc_ids = results[0], collect_column(mixed_df, "doc_id")
    assert pieces == results[1]
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )

    # Sequence IDs are consecutive within a phase, and each phase contains exactly the next slice of mixed rows.
    phases = np.cumsum(np.diff([piece.sequence_id for piece in pieces], prepend=0) > 1)
    doc_starts = [
        (phase, piece.doc_id)
        for phase, piece in zip(phases, pieces)
        if piece.start == 0
    ]
    assert phases[-1] >= 3 and len(doc_starts) == len(mixed_doc_ids)
    assert sorted(doc_starts) == sorted(
        (phase, doc_id) for (phase, _), doc_id in zip(doc_starts, mixed_doc_ids)
    )


def test_empty_input_produces_no_pieces(spark, frame, tmp_path):
    frame(SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
