import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, random_text
from tests.support import assert_same_rows, physical_plan, collect_rows, sample_data_dir
from tripmart.llm import packing
from tripmart.llm.bm25 import K1, B
from tripmart.llm.packing import pack_by_retrieval
from tripmart.llm.queries import packed_pieces
from tripmart.llm.tasks import map_batches, map_groups, tokenizer_path
from tripmart.sources.datasets import read_table


def token_ids(text, file="word_bpe_49k.json"):
    return [*TOKENIZERS[file].encode(text or "", add_special_tokens=False).ids, 1]


TOKENIZERS = {
    file: Tokenizer.from_file(tokenizer_path(file))
    for file in ("word_bpe_49k.json", "byte_bpe_50k.json")
}


def validate_sequence_lengths(pieces, documents, window, file="word_bpe_49k.json"):
    """Assert that each token is in exactly one piece and pieces are contiguous. Return the sequence lengths."""
    expected = {doc_id: token_ids(text, file) for doc_id, text, *_ in documents}
    coverage = {doc_id: np.zeros(len(ids)) for doc_id, ids in expected.items()}
    lengths = Counter()
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert (
            np.frombuffer(piece.ids, "<u4").tolist()
            == expected[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (
            piece.doc_tokens == len(expected[piece.doc_id])
            and piece.offset == lengths[piece.sequence_id]
            and piece.length > 0
        )
        coverage[piece.doc_id][piece.start : piece.start + piece.length] += 1
        lengths[piece.sequence_id] += piece.length
    assert all(
        (coverage[doc_id] == row_count).all()
        for doc_id, row_count in Counter(row[0] for row in documents).items()
    )
    assert max(lengths.values()) <= window
    return list(lengths.values())


@pytest.mark.parametrize("file", TOKENIZERS)
def test_packs_edge_case_rows_without_losing_tokens(awkward, no_documents, file):
    lengths = validate_sequence_lengths(
        pack_by_retrieval(awkward, file, window=64), EDGE_CASE_DOCUMENTS, 64, file
    )
    assert set(lengths[:-1]) == {64}
    assert pack_by_retrieval(no_documents, file).count() == 0


def test_only_last_sequence_is_partial_regardless_of_partitioning(spark):
    documents = read_table(spark, sample_data_dir("sf0.001"), "documents").select(
        "doc_id", "text"
    )
    pieces = pack_by_retrieval(documents, shard_tokens=50_000)
    lengths = validate_sequence_lengths(pieces, collect_rows(documents), 2048)
    assert sum(lengths) > 50_000 and set(lengths[:-1]) == {2048}
    assert_same_rows(
        pack_by_retrieval(documents.repartition(5), shard_tokens=50_000), pieces
    )


def test_each_sequence_contains_a_single_topic(texts):
    topics = ["cat dog horse cow", "red green blue pink", "rome paris london berlin"]
    values = [
        f"{topics[i % 3]} {word}"
        for i, word in enumerate("a b c d e f g h i j k l".split())
    ]
    topics_by_sequence = defaultdict(set)
    for doc_id, sequence_id in collect_rows(
        pack_by_retrieval(texts(*values), window=24).select("doc_id", "sequence_id")
    ):
        topics_by_sequence[sequence_id].add(doc_id % 3)
    assert list(topics_by_sequence.values()) == [{0}, {1}, {2}]


def test_neighbours_are_ordered_by_bm25_with_duplicates_last(texts):
    values = [random_text(i, 10 + i, vocabulary=40) for i in [0, 0, *range(1, 9)]]
    ids = list(map(token_ids, values))

    def bm25(tokens):
        doc_freq = Counter(term for doc in ids for term in set(doc))
        length_norm = K1 * (1 - B + B * len(tokens) * len(ids) / sum(map(len, ids)))
        idf = {
            term: math.log(1 + (len(ids) - n + 0.5) / (n + 0.5))
            for term, n in doc_freq.items()
        }
        return sum(
            idf[term]
            * tokens.count(term)
            * (K1 + 1)
            / (tokens.count(term) + length_norm)
            for term in set(ids[0])
        )

    ranked = sorted(
        ((doc_id, bm25(ids[doc_id])) for doc_id in range(2, 10)),
        key=lambda pair: -pair[1],
    )
    actual = collect_rows(
        pack_by_retrieval(texts(*values)).orderBy("offset").select("doc_id", "bm25")
    )
    assert actual == [
        (0, None),
        *((doc_id, pytest.approx(score)) for doc_id, score in ranked),
        (1, 0),
    ]


def reference_bm25_scores(ids):
    """Return pairwise BM25 scores, with query documents as rows and candidates as columns. Duplicates score 0."""
    term_freqs = list(map(Counter, ids))
    doc_freq = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(map(len, ids)) / len(ids)
    idf = {
        term: math.log(1 + (len(ids) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }

    def score(seed, candidate):
        tf = term_freqs[candidate]
        length_norm = K1 * (1 - B + B * len(ids[candidate]) / mean_length)
        return sum(
            idf[term] * tf[term] * (K1 + 1) / (tf[term] + length_norm)
            for term in term_freqs[seed].keys() & tf
        )

    return np.array(
        [
            [score(a, b) * (ids[a] != ids[b]) for b in range(len(ids))]
            for a in range(len(ids))
        ]
    )


def test_long_seed_document_is_queried_with_all_terms(texts):
    values = [random_text(i, 120, vocabulary=400) for i in range(6)]
    scores = reference_bm25_scores(list(map(token_ids, values)))[0]
    actual = collect_rows(
        pack_by_retrieval(texts(*values)).orderBy("offset").select("doc_id", "bm25")
    )
    assert actual[1:] == [
        (i, pytest.approx(scores[i]))
        for i in sorted(range(1, 6), key=lambda i: -scores[i])
    ]


@pytest.mark.parametrize("phases", [1, 2])
def test_selects_highest_scoring_unused_neighbour_across_shards(texts, phases):
    # Documents 40 IDs apart share most of their words, and the last is a duplicate of the first.
    values = [
        f"{random_text(i % 40, 12)} {random_text(100 + i, i % 7, vocabulary=30)}"
        for i in range(120)
    ]
    values.append(values[0])
    scores = reference_bm25_scores(list(map(token_ids, values)))
    documents = texts(*values).repartition(4)
    pieces = pack_by_retrieval(
        documents, window=64, shard_tokens=640, phase=F.col("doc_id") % phases
    )
    lengths = validate_sequence_lengths(pieces, list(enumerate(values)), 64)
    assert sum(lengths) > 5 * 640 and sum(length < 64 for length in lengths) <= phases

    unused_ids = set(range(len(values)))
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        if not piece.offset:
            seed = piece.doc_id
        else:
            best_score = max(
                (
                    scores[seed, doc_id]
                    for doc_id in unused_ids
                    if doc_id % phases == seed % phases
                ),
                default=0,
            )
            assert piece.doc_id % phases == seed % phases
            assert (
                piece.bm25 == pytest.approx(scores[seed, piece.doc_id])
                and piece.bm25 >= best_score - 1e-6
            )
        unused_ids.discard(piece.doc_id)


def test_packs_edge_case_rows_across_shards_without_losing_tokens(awkward):
    pieces = pack_by_retrieval(awkward, window=64, shard_tokens=256)
    assert set(validate_sequence_lengths(pieces, EDGE_CASE_DOCUMENTS, 64)[:-1]) == {64}


def test_output_is_independent_of_shard_size_and_seed_batch_size(texts, monkeypatch):
    documents = texts(
        *(random_text(i % 70, 3 + i % 70, vocabulary=60) for i in range(80))
    )
    monkeypatch.setattr(packing, "_NEIGHBOURS_AT_ONCE", 1024)
    monkeypatch.setattr(packing, "_LEAST_DEPTH", 16)
    assert_same_rows(
        pack_by_retrieval(documents, window=64, shard_tokens=900),
        pack_by_retrieval(documents, window=64),
    )


def test_seed_batches_search_cached_term_counts_without_shuffle(
    spark, texts, monkeypatch
):
    searches = []
    initial_cached_count = spark.sparkContext._jsc.getPersistentRDDs().size()

    def spy_map_batches(df, fields, compute):
        if compute.func is packing._search:
            searches.append((df.columns, physical_plan(df)))
        return map_batches(df, fields, compute)

    # The last document has a term frequency that overflows one byte.
    values = [
        *(random_text(i, 20, vocabulary=60) for i in range(12)),
        f"{random_text(0, 19, vocabulary=60)} " * 300,
    ]
    monkeypatch.setattr(packing, "map_batches", spy_map_batches)
    monkeypatch.setattr(packing, "_NEIGHBOURS_AT_ONCE", 2 * packing._LEAST_DEPTH)
    pieces = pack_by_retrieval(texts(*values), window=64, shard_tokens=64)
    assert (
        len(searches) > 1
        and spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_cached_count
    )
    for columns, plan in searches:
        assert (
            "ids" not in columns
            and "Exchange" not in plan.partition("InMemoryTableScan")[0]
        )
    assert_same_rows(pieces, pack_by_retrieval(texts(*values), window=64))


def test_query_returns_checksum_for_each_piece(spark):
    data_dir = sample_data_dir("sf0.001")
    ids = {
        row[0]: token_ids(row[1])
        for row in collect_rows(read_table(spark, data_dir, "documents"))
    }
    pieces = packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4")
        )


def test_sequence_ids_increase_with_phase(texts):
    documents = texts(*(random_text(i, 20) for i in range(12)))
    pieces = pack_by_retrieval(documents, window=32, phase=-(F.col("doc_id") % 3))
    phases = [
        doc_id % 3
        for (doc_id,) in collect_rows(
            pieces.orderBy("sequence_id", "offset").select("doc_id")
        )
    ]
    assert phases == sorted(phases, reverse=True)


def test_many_empty_documents_are_distributed_across_shards(spark, monkeypatch):
    max_group_sizes = []

    def spy_map_groups(df, keys, *args):
        if "ids" in df.columns:
            max_group_sizes.append(
                df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
            )
        return map_groups(df, keys, *args)

    monkeypatch.setattr(packing, "map_groups", spy_map_groups)
    pieces = pack_by_retrieval(
        spark.range(40_000).selectExpr("id AS doc_id", "string(NULL) AS text")
    )
    lengths = [
        length
        for _, length in collect_rows(pieces.groupBy("sequence_id").sum("length"))
    ]
    assert sum(lengths) == 40_000 and sum(length < 2048 for length in lengths) == 1
    assert max(max_group_sizes) <= 1 << 14
