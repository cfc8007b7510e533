import math

import numpy as np
import pytest

from tests.support import collect_rows, sample_data_dir
from tripmart.llm import permutation_index
from tripmart.llm.permutation_index import (
    build_index,
    measure_recall,
    nearest_neighbours,
)
from tripmart.llm.queries import embedding_neighbours
from tripmart.llm.tasks import map_batches
from tripmart.sources.datasets import read_table

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_recall(neighbours, rows, query_stride):
    """Return recall@5 against brute-force cosine search, asserting that scores are exact and sorted."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float64)
    unit_vectors = dict(
        zip(ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    matrix = np.array(list(unit_vectors.values()))
    hits = []
    for query_id in ids[ids % query_stride == 0]:
        top_k = [row[1:] for row in neighbours if row[0] == query_id]
        assert [rank for rank, _, _ in top_k] == [1, 2, 3, 4, 5] and top_k == sorted(
            top_k, key=lambda row: (-row[2], row[1])
        )
        assert [score for *_, score in top_k] == pytest.approx(
            [unit_vectors[i] @ unit_vectors[query_id] for _, i, _ in top_k], abs=1e-12
        )
        exact_ids = ids[
            np.argsort(np.where(ids == query_id, 2, -matrix @ unit_vectors[query_id]))[
                :5
            ]
        ]
        hits += [vec_id in exact_ids for _, vec_id, _ in top_k]
    return np.mean(hits)


def test_recall_on_sample_data(spark):
    rows = collect_rows(read_table(spark, sample_data_dir("sf0.1"), "embeddings"))
    neighbours = collect_rows(
        embedding_neighbours(spark, sample_data_dir("sf0.1")).orderBy(
            "query_id", "rank"
        )
    )
    assert reference_recall(neighbours, rows, 50) >= 0.9


def test_recall_across_shards_and_blocks_with_near_duplicates(frame):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 32))
    vectors[::3] = vectors[0] + 0.01 * rng.normal(size=(3000, 32))
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    df = frame(VECTORS_SCHEMA, *rows)
    index = build_index(df, pivots=512, prefix=32, shard_size=5000)
    queries = df.filter("vec_id % 50 = 0")
    neighbours = nearest_neighbours(index, queries, min_rerank=100, block_size=100)
    recall = reference_recall(
        collect_rows(neighbours.orderBy("query_id", "rank")), rows, 50
    )
    assert index.table.count() == 9000 and recall >= 0.9
    assert measure_recall(index, queries, neighbours) == pytest.approx(recall, abs=0.01)


@pytest.mark.parametrize("dimensions", [64, 384])
def test_recall_on_unclustered_vectors(frame, dimensions):
    rows = list(
        enumerate(
            np.random.default_rng(1)
            .normal(size=(16_000, dimensions))
            .astype(np.float32)
        )
    )
    df = frame(VECTORS_SCHEMA, *rows)
    neighbours = nearest_neighbours(
        build_index(df, shard_size=8000), df.filter("vec_id % 50 = 0")
    )
    assert (
        reference_recall(collect_rows(neighbours.orderBy("query_id", "rank")), rows, 50)
        >= 0.9
    )


def test_query_on_clustered_vectors_probes_few_shards(frame, monkeypatch):
    rng, probe_counts = np.random.default_rng(1), []
    vectors = rng.normal(size=(100, 32))[
        rng.integers(100, size=8000)
    ] + 0.3 * rng.normal(size=(8000, 32))
    rows = list(enumerate(vectors.astype(np.float32)))

    def spy_map_batches(queries, fields, compute):
        result = map_batches(queries, fields, compute)
        probe_counts.append(result.count() if "shard" in fields else 0)
        return result

    df = frame(VECTORS_SCHEMA, *rows)
    index = build_index(df, pivots=256, prefix=16, shard_size=400)
    monkeypatch.setattr(permutation_index, "map_batches", spy_map_batches)
    neighbours = nearest_neighbours(index, df.filter("vec_id % 20 = 0"), min_rerank=20)
    assert (
        reference_recall(collect_rows(neighbours.orderBy("query_id", "rank")), rows, 20)
        >= 0.9
    )
    assert index.shards == 20 and 400 <= probe_counts[-2] < 2 * 400


def test_only_matches_vectors_of_same_dimension(frame):
    rows = [
        (vec_id, [1.0] * length + [float(vec_id)])
        for vec_id, length in enumerate([1, 1, 1, 2, 2, 7, 7])
    ]
    df = frame(VECTORS_SCHEMA, *rows)
    neighbours = nearest_neighbours(build_index(df, sample=2), df).select(
        "query_id", "vec_id"
    )
    assert sorted(collect_rows(neighbours)) == [
        (a, b) for a, u in rows for b, v in rows if a != b and len(u) == len(v)
    ]


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(frame):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 1.0]),
        (7, [1.0, 1.0]),
        (3, [2.0, 2.0]),
        (9, [-1e30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = frame(
        VECTORS_SCHEMA, *valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])
    )
    df = df.selectExpr("*", "'x' AS vector", "1 AS shard")
    neighbours = nearest_neighbours(
        build_index(df), df.filter("vec_id = 0 OR vec_id >= 10")
    )
    tied_score = pytest.approx(math.sqrt(0.5))
    assert collect_rows(neighbours.orderBy("rank")) == [
        (0, 1, 3, tied_score),
        (0, 2, 7, tied_score),
        (0, 3, 9, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(frame, rows):
    df = frame(VECTORS_SCHEMA, *rows)
    assert nearest_neighbours(build_index(df), df).count() == 0
