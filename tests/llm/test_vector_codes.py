import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, sample_data_dir
from tripmart.llm import queries
from tripmart.llm.ball_tree import BallTree, Codebook
from tripmart.llm.vector_codes import build_forest, decode, encode, train_codebooks
from tripmart.sources.datasets import read_table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_nearest(points, centroids):
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def reference_k_means(rows):
    """Compute the expected query rows by running brute-force k-means on each subspace."""
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    padded_dim = math.ceil(max(len(row[1]) for row in rows) / 4) * 4
    quantized = np.array(
        [
            [math.floor(1024 * x) for x in row[1]] + [0] * (padded_dim - len(row[1]))
            for row in rows
        ]
    )
    codes, errors, codebook_values = [""] * len(rows), 0, []
    for points in np.split(quantized, 4, axis=1):
        centroids = points[:256].copy()
        for _ in range(4):
            nearest, _ = brute_force_nearest(points, centroids)
            for cluster in set(nearest):
                centroids[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        nearest, sq_distances = brute_force_nearest(points, centroids)
        codes, errors = [
            f"{code}{cluster:02x}" for code, cluster in zip(codes, nearest)
        ], errors + sq_distances
        codebook_values += centroids.ravel().tolist()
    label_errors = Counter()
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    for row, error in zip(rows, errors.tolist()):
        label_errors[row[2]] += error
    return [
        (row[0], code, error, label_errors[row[2]], digest)
        for row, code, error in zip(rows, codes, errors.tolist())
    ]


def clustered(rng, count):
    return rng.integers(-900, 900, (20, 8))[
        rng.integers(20, size=count)
    ] + rng.integers(-9, 9, (count, 8))


POINTS = {
    "clustered": lambda rng: clustered(rng, 3000),
    "shapeless": lambda rng: rng.integers(-300, 300, (2000, 16)),
    "full of ties": lambda rng: rng.integers(-3, 3, (2000, 3)),
    "all alike": lambda rng: np.full((500, 4), -128),
    "equally far apart": lambda rng: np.eye(300, dtype=np.int64),
    "huge and close": lambda rng: rng.integers(-2, 2, (900, 4)) + 2**28,
    "one": lambda rng: np.array([[5]]),
}


@pytest.mark.parametrize("kind", POINTS)
def test_ball_tree_assign_and_tally_match_brute_force(kind):
    points = POINTS[kind](np.random.default_rng(1))
    tree = BallTree.from_bytes(BallTree.over(points, leaf_points=8).to_bytes())
    centroids = points[:60]
    nearest, sq_distances = brute_force_nearest(points, centroids)
    assert np.array_equal(tree.assign(Codebook(centroids)), [nearest, sq_distances])
    sums, counts = tree.tally(Codebook(centroids))
    assert np.array_equal(counts, np.bincount(nearest, minlength=len(centroids)))
    assert np.array_equal(
        sums,
        [points[nearest == cluster].sum(axis=0) for cluster in range(len(centroids))],
    )

    for start, count, total, radius in zip(
        tree.starts, tree.counts, tree.sums, tree.radii
    ):
        node_points = points[tree.order[start : start + count]]
        assert np.array_equal(node_points.sum(axis=0), total)
        assert np.linalg.norm(
            node_points - total / count, axis=1
        ).max() == pytest.approx(radius)


def test_each_cluster_is_one_ball_assigned_to_one_centroid():
    points = clustered(np.random.default_rng(1), 5000)
    centroids = np.random.default_rng(1).integers(-900, 900, (20, 8))
    balls = list(BallTree.over(points).owners(Codebook(centroids)))
    assert len(balls) == 20 and all(len(candidates) == 1 for _, candidates in balls)


def test_embedding_codes_match_reference_k_means(spark):
    data_dir = sample_data_dir("sf0.01")
    rows = collect_rows(read_table(spark, data_dir, "embeddings"))
    assert_same_rows(queries.embedding_codes(spark, data_dir), reference_k_means(rows))


@pytest.mark.parametrize("count", [3, 700])
def test_handles_edge_case_vectors_ties_and_duplicates(spark, frame, tmp_path, count):
    vectors = (np.random.default_rng(2).integers(-40, 40, (count, 8)) / 2048).tolist()
    rows = [
        (count - i, vector, [1, None, 2][i % 3]) for i, vector in enumerate(vectors)
    ]
    edge_cases = [
        None,
        [1.0, None],
        [math.nan] * 8,
        [-math.inf] * 8,
        [],
        [0.0] * 8,
        [-0.5] * 3,
    ]
    rows += [
        *((-i, vector, None) for i, vector in enumerate(edge_cases)),
        rows[-1],
        (None, [0.25] * 8, 1),
    ]
    colliding_columns = {
        name: F.lit("clash")
        for name in ("code", "error", "row", "vector", "label_error")
    }
    frame(EMBEDDINGS_SCHEMA, *rows).withColumns(colliding_columns).repartition(
        3
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same_rows(
        queries.embedding_codes(spark, str(tmp_path)), reference_k_means(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_codes_without_valid_vectors(spark, frame, tmp_path, rows):
    frame(EMBEDDINGS_SCHEMA, *rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_rows(queries.embedding_codes(spark, str(tmp_path))) == []


def test_codebooks_are_independent_of_block_size_and_reconstruction_error_matches(
    frame,
):
    vectors = (clustered(np.random.default_rng(3), 300)[:, :7] + 0.5) / 1024
    df = frame(
        EMBEDDINGS_SCHEMA,
        *((vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())),
    )
    df = df.withColumns({"code": F.lit("clash"), "odd.name": F.lit(1)})
    single_block, multi_block = (
        build_forest(df, 2, carried=["code", "odd.name"], block_values=size)
        for size in (1 << 20, 56)
    )
    codebooks = train_codebooks(single_block, entries=16, rounds=2)
    assert np.array_equal(codebooks, train_codebooks(multi_block, entries=16, rounds=2))
    codes = encode(multi_block, codebooks)
    assert codes.columns == ["vec_id", "odd.name", "code", "error"]
    for vec_id, decoded, error in collect_rows(
        codes.select("vec_id", decode(F.col("code"), codebooks), "error")
    ):
        assert (
            (vectors[vec_id] - decoded[:7]) ** 2
        ).sum() * 1024**2 == pytest.approx(error)


def test_rejects_components_too_large_for_exact_arithmetic(frame):
    with pytest.raises(ValueError, match="too large"):
        build_forest(frame(EMBEDDINGS_SCHEMA, (1, [1e30] * 4, 1)))
