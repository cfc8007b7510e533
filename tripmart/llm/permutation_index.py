"""Approximate nearest neighbour search using a permutation index (Amato and Savino's metric inverted file).

Similar vectors rank the pivots in roughly the same order. Each vector is therefore added, with the pivot's
rank, to the posting list of each of its nearest pivots. A query reads the posting lists of its own nearest
pivots, sorts the vectors by Spearman's footrule, and reranks the top candidates by exact cosine similarity.

The index is sharded by pivot: each vector is assigned to its nearest pivot (`home`), and a query is routed
only to the shards of its nearest pivots. The pivots to probe and the rerank depth are calibrated on the data.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.llm.tasks import Columns, map_batches
from tripmart.llm.words import lengths_to_offsets
from tripmart.operators.lookups import look_up
from tripmart.scratch import materialize
from tripmart.session import create_small_df

_ROW_BATCH_SIZE = 1024
_CACHED_VALUES = 1 << 15
_ROUNDING_TOLERANCE = 1e-6
_SEARCH_RESULT_TYPES = {
    "query_id": "bigint",
    "vec_id": "bigint",
    "score": "double",
    "margin": "double",
    "share": "double",
}
_SHARD_LAYOUT_SCHEMA = "length int, home int, start bigint, size bigint, first_shard int, shard_size bigint"


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length `pivots` and a materialized `table` of `vec_id`, `vector`, `permutation` and `shard`.

    `homes` maps each vector dimension to the first and last shard of every pivot.
    """

    pivots: np.ndarray
    prefix: int
    table: DataFrame
    shards: int
    homes: Mapping[int, np.ndarray]


def build_index(
    vectors: DataFrame,
    pivots: int = 2048,
    prefix: int = 64,
    sample: int = 8192,
    shard_size: int = 16384,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> PermutationIndex:
    """Index each valid vector by its `prefix` nearest pivots out of `pivots`, in shards of about `shard_size`.

    Only pivot selection uses a sample: the `sample` rows with the lowest hashes. Pivots are selected by
    farthest-first traversal, so a large cluster of near-duplicates gets few of them. Similar pivots share a
    shard, and a pivot with very many assigned vectors is split across several.

    Rows are dropped if the id or vector is null, or if the vector is all zeros or contains a null or non-finite
    value. Each vector dimension has its own shards. Rows are deduplicated, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors, vec_id, vector)
    sampled = (
        valid_vectors.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(sample)
        .toArrow()
        .combine_chunks()
    )
    width = pc.max(pc.list_value_length(sampled["vector"])).as_py() or 1
    points = [
        _to_unit_vectors(matrix, width)
        for _, matrix in _iter_vector_blocks(sampled.to_batches(), sample)
    ]
    pivot_vectors = _order_by_nearest_neighbour(
        _farthest_first_traversal(
            np.concatenate(points or [np.ones((1, 1), np.float32)]), pivots
        )
    )

    schema = "vec_id bigint, vector array<double>, permutation array<int>"
    prefix = min(prefix, len(pivot_vectors))
    add_permutations = partial(
        _compute_permutations,
        vectors.sparkSession.sparkContext.broadcast(pivot_vectors),
        prefix,
    )
    table = materialize(
        map_batches(valid_vectors.distinct(), schema, add_permutations), "permutations"
    )
    with_pivot = table.withColumns(
        {"length": F.size("vector"), "home": F.col("permutation")[0]}
    )
    pivot_counts = with_pivot.groupBy("length", "home").count().toArrow()
    dims, pivot_ids, counts = (column.to_numpy() for column in pivot_counts.columns)

    layout_rows, shard_ranges, num_shards = [], {}, 0
    for dim in np.unique(dims).tolist():
        sizes = np.bincount(
            pivot_ids[dims == dim], counts[dims == dim], len(pivot_vectors)
        ).astype(np.int64)
        starts, total = lengths_to_offsets(sizes)[:-1], int(sizes.sum())
        rows_per_shard = math.ceil(total / math.ceil(total / shard_size))
        shard_ranges[dim] = (
            num_shards
            + np.minimum([starts, starts + np.maximum(sizes - 1, 0)], total - 1)
            // rows_per_shard
        )
        layout_rows += [
            (dim, pivot, starts[pivot], sizes[pivot], num_shards, rows_per_shard)
            for pivot in np.flatnonzero(sizes)
        ]
        num_shards += math.ceil(total / rows_per_shard)
    with_layout = look_up(
        with_pivot,
        create_small_df(vectors.sparkSession, layout_rows, _SHARD_LAYOUT_SCHEMA),
        ["length", "home"],
        ["vec_id"],
    )
    shard = F.expr(
        "int(first_shard + (start + pmod(xxhash64(vec_id), size)) DIV shard_size) AS shard"
    )
    return PermutationIndex(
        pivot_vectors,
        prefix,
        with_layout.select(*table.columns, shard),
        max(num_shards, 1),
        shard_ranges,
    )


def nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.96,
    min_rerank: int = 256,
    block_size: int = _ROW_BATCH_SIZE,
    calibration_queries: int = 128,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the exact cosine similarity in double precision, and ties go to the smaller id. A query matches
    only vectors of the same dimension, excluding its own id, and returns all of them if there are fewer than `k`.
    Invalid queries return no rows.

    An exact search first runs on the `calibration_queries` queries with the lowest hashes. This determines how
    far beyond the nearest pivot to probe, and what fraction of a shard to rerank, to reach the target `recall`;
    1 uses brute force. Clustered data needs little of either, while unclustered data needs every shard. A query
    reranks at least `min_rerank` vectors per shard and doubles that depth until its results stop improving.

    Each shard is loaded by one task, which streams its queries in blocks of `block_size`.
    """
    valid_queries = materialize(
        _filter_valid_vectors(queries, vec_id, vector).distinct(), "queries"
    )
    search = partial(_search, index, k, max(k, min_rerank), block_size)
    search_limits = math.inf, 1.0
    if recall < 1:
        ground_truth = search(
            valid_queries.orderBy(F.xxhash64("vec_id", "vector")).limit(
                calibration_queries
            ),
            *search_limits,
        ).toArrow()
        # Split the allowed recall loss evenly between the two limits.
        if len(ground_truth):
            search_limits = [
                np.quantile(ground_truth[name], (1 + recall) / 2, method="higher")
                for name in ("margin", "share")
            ]
    return search(valid_queries, *search_limits).drop("margin", "share")


def measure_recall(
    index: PermutationIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 5,
    **columns: str,
) -> float:
    """Return the fraction of the queries' true `k` nearest neighbours in `results`, or 1 if there are none.

    The ground truth comes from a brute-force search that reranks every vector.
    """
    ground_truth = nearest_neighbours(index, queries, k, recall=1.0, **columns)
    hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    num_expected, num_hits = hits.agg(F.count("*"), F.count("hit")).first()
    return num_hits / num_expected if num_expected else 1.0


class _InvertedFiles:
    """One shard's vectors and posting lists. Each pivot lists the vectors whose prefix contains it, with its rank."""

    def __init__(self, shard: pa.Table, pivots: np.ndarray):
        shard = shard.sort_by("vec_id")
        self.ids = shard["vec_id"].to_numpy()
        self.vectors = _to_scaled_matrix(shard["vector"].combine_chunks())
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        permutations = (
            shard["permutation"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
        )
        self.pivots = pivots
        self.homes = permutations[:, 0]
        self.prefix = permutations.shape[1]
        self.holders, self.ranks = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self.prefix
        )
        self.bounds = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=len(pivots))
        )

    def footrules(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's Spearman footrule distance to the query. Pivots outside a prefix rank just after it."""
        prefix = len(permutation)
        starts = self.bounds[permutation]
        counts = self.bounds[permutation + 1] - self.bounds[permutation]
        postings = np.repeat(
            starts - lengths_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        reductions = 2 * (
            prefix
            - np.maximum(self.ranks[postings], np.repeat(np.arange(prefix), counts))
        )
        distances = prefix * (prefix + 1) - np.bincount(
            self.holders[postings], reductions, len(self.ids)
        )
        return distances.astype(np.min_scalar_type(prefix * (prefix + 1)))

    def search(
        self, query_id: int, vector: np.ndarray, k: int, depth: int
    ) -> list[tuple]:
        """Return the top `k` neighbours found, each with the pivot margin and rerank fraction needed to retrieve it."""
        similarities = (
            _to_unit_vectors(vector[None], self.pivots.shape[1]) @ self.pivots.T
        )
        order = np.argsort(
            self.footrules(_top_k_indices(similarities, self.prefix)[0]), kind="stable"
        )
        order = order[self.ids[order] != query_id]
        best_rows, scores, num_reranked = order[:0], np.zeros(0), 0
        while num_reranked < len(order):
            rows = order[num_reranked:depth]
            chunks = np.array_split(rows, len(rows) * len(vector) // _CACHED_VALUES + 1)
            dot_products = [
                (self.vectors.take(chunk, axis=0) * vector).sum(axis=1)
                for chunk in chunks
            ]
            cosines = np.concatenate(dot_products) / (
                self.norms[rows] * np.sqrt((vector**2).sum())
            )
            rows = np.concatenate([best_rows, rows])
            cosines = np.concatenate([scores, cosines])
            candidates = np.flatnonzero(cosines >= np.sort(cosines)[-k:][0])
            top_k = candidates[np.lexsort((rows[candidates], -cosines[candidates]))[:k]]
            if np.array_equal(rows[top_k], best_rows):
                break
            best_rows, scores, num_reranked, depth = (
                rows[top_k],
                cosines[top_k],
                depth,
                2 * depth,
            )
        margins = (similarities.max() - similarities[0, self.homes[best_rows]]).tolist()
        rerank_fractions = [
            (np.argmax(order == row) + 1) / len(self.ids) for row in best_rows
        ]
        return [
            (query_id, *neighbour)
            for neighbour in zip(self.ids[best_rows], scores, margins, rerank_fractions)
        ]


def _search(
    index: PermutationIndex,
    k: int,
    least_depth: int,
    block_size: int,
    queries: DataFrame,
    margin: float,
    share: float,
) -> DataFrame:
    routing_bc = queries.sparkSession.sparkContext.broadcast(
        (index.pivots, index.homes)
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index_batches, shard_index = [], None
        for batch in batches:
            if not shard_index:
                index_batches.append(batch.filter(batch["permutation"].is_valid()))
            for block, matrix in _iter_vector_blocks(
                [batch.filter(batch["permutation"].is_null())], block_size
            ):
                if not any(map(len, index_batches)):
                    return
                shard_index = shard_index or _InvertedFiles(
                    pa.Table.from_batches(index_batches), routing_bc.value[0]
                )
                depth = max(least_depth, math.ceil(share * len(shard_index.ids)))
                hits = [
                    hit
                    for query in zip(block["vec_id"].to_numpy(), matrix)
                    for hit in shard_index.search(*query, k, depth)
                ]
                yield {
                    name: [row[i] for row in hits]
                    for i, name in enumerate(_SEARCH_RESULT_TYPES)
                }

    routed_queries = map_batches(
        queries,
        "vec_id bigint, vector array<double>, shard int",
        partial(_route_queries, routing_bc, margin),
    )
    combined = index.table.unionByName(
        routed_queries, allowMissingColumns=True
    ).repartitionById(index.shards, "shard")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SEARCH_RESULT_TYPES.items()
    )
    results = map_batches(
        combined.sortWithinPartitions(F.col("permutation").isNull()),
        schema,
        search_shard,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), *results.columns[1:]).filter(
        F.col("rank") <= k
    )


def _route_queries(
    shared: Broadcast, margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit each query once per shard covering a pivot whose cosine similarity is within `margin` of the highest."""
    pivots, shard_ranges = shared.value
    for block, matrix in _iter_vector_blocks(batches, 64):
        if matrix.shape[1] not in shard_ranges:
            continue
        first_shards, last_shards = shard_ranges[matrix.shape[1]]
        similarities = _to_unit_vectors(matrix, pivots.shape[1]) @ pivots.T
        query_rows, probed_pivots = np.nonzero(
            similarities.max(axis=1, keepdims=True) - similarities
            <= margin + _ROUNDING_TOLERANCE
        )
        deltas = np.zeros((len(block), last_shards[-1] + 2), np.int32)
        for boundaries, delta in ((first_shards, 1), (last_shards + 1, -1)):
            np.add.at(deltas, (query_rows, boundaries[probed_pivots]), delta)
        rows, shards = np.nonzero(deltas.cumsum(axis=1))
        for chunk in (
            slice(start, start + _ROW_BATCH_SIZE)
            for start in range(0, len(rows), _ROW_BATCH_SIZE)
        ):
            yield {
                name: block[name].take(rows[chunk]) for name in ("vec_id", "vector")
            } | {"shard": shards[chunk]}


def _filter_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    rows = rows.select(
        named(vec_id).cast("bigint"), named(vector).cast("array<double>")
    ).toDF("vec_id", "vector")
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _compute_permutations(
    pivots: Broadcast, prefix: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block, matrix in _iter_vector_blocks(batches, _ROW_BATCH_SIZE):
        nearest_pivots = _top_k_indices(
            _to_unit_vectors(matrix, pivots.value.shape[1]) @ pivots.value.T, prefix
        )
        permutations = pa.ListArray.from_arrays(
            np.arange(len(block) + 1) * prefix, nearest_pivots.ravel()
        )
        yield {
            "vec_id": block["vec_id"],
            "vector": block["vector"],
            "permutation": permutations,
        }


def _top_k_indices(similarities: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the `count` largest values in each row, largest first."""
    top_k = np.argpartition(-similarities, count - 1, axis=1)[:, :count]
    return np.take_along_axis(
        top_k, np.take_along_axis(-similarities, top_k, 1).argsort(axis=1), 1
    )


def _iter_vector_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of up to `size` rows of the same dimension, each with its vectors as a scaled matrix."""
    for batch in batches:
        dims = batch["vector"].value_lengths()
        for group in (batch.filter(pc.equal(dims, dim)) for dim in dims.unique()):
            for block in (
                group[start : start + size] for start in range(0, len(group), size)
            ):
                yield block, _to_scaled_matrix(block["vector"])


def _farthest_first_traversal(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` unit vectors by farthest-first traversal."""
    selected = []
    max_similarity = np.full(len(points), -np.inf)
    for _ in range(min(count, len(points))):
        selected.append(np.argmin(max_similarity))
        max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
        max_similarity[selected[-1]] = np.inf
    return points[selected]


def _order_by_nearest_neighbour(points: np.ndarray) -> np.ndarray:
    """Order unit vectors so that each is followed by its nearest unvisited neighbour."""
    order = [0]
    visited_penalty = np.zeros(len(points))
    for _ in points[1:]:
        visited_penalty[order[-1]] = np.inf
        order.append(np.argmax(points @ points[order[-1]] - visited_penalty))
    return points[order]


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with each row scaled by a power of two, which preserves cosines and avoids overflow in squares."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(matrix: np.ndarray, width: int) -> np.ndarray:
    """L2-normalize rows, then truncate or pad to the pivots' `width`. Used for permutations, not for final scores."""
    normalized = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
        np.float32
    )[:, :width]
    return (
        normalized
        if normalized.shape[1] == width
        else np.pad(normalized, ((0, 0), (0, width - normalized.shape[1])))
    )
