"""Product quantization of embeddings to one byte per subvector, with k-means codebooks trained on all vectors.

Vectors are quantized to integers and split into subvectors (Jégou, Douze and Schmid, "Product Quantization for
Nearest Neighbor Search", 2011). Each block of vectors has one ball tree per subspace, built once and materialized.
Each k-means iteration traverses these trees and shuffles only sums and counts, never vectors. Assignments and
centroid updates use exact arithmetic, so the result does not depend on block size or partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named, without
from tripmart.llm.ball_tree import BallTree, Codebook
from tripmart.llm.tasks import Columns, map_batches
from tripmart.scratch import materialize

MAX_CODEBOOK_SIZE = 256
# Each row holds an entire block, so flush Parquet row groups after only a few rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class QuantizationGrid:
    """Splits a vector into `parts` integer subvectors of `width` components, mapping x to floor(`scale` * x)."""

    parts: int
    width: int
    scale: float

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Return quantized subvectors indexed by (subspace, vector, component). Short vectors are zero-padded."""
        lengths = vectors.value_lengths().to_numpy()
        quantized = np.zeros((len(vectors), self.parts * self.width), np.int64)
        quantized[np.arange(quantized.shape[1]) < lengths[:, None]] = np.floor(
            vectors.flatten().to_numpy() * self.scale
        )
        return quantized.reshape(len(vectors), self.parts, self.width).swapaxes(0, 1)


@dataclass(frozen=True)
class BallTreeForest:
    """The valid `vectors` and their materialized `blocks`, each with its `rows` and `trees` (one per subspace)."""

    vectors: DataFrame
    blocks: DataFrame
    grid: QuantizationGrid


def build_forest(
    embeddings: DataFrame,
    parts: int = 4,
    scale: float = 1024,
    carried: Sequence[str] = (),
    block_values: int = 1 << 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> BallTreeForest:
    """Build and materialize ball trees over blocks of about `block_values` components, without a shuffle.

    Null vectors and vectors with a null or non-finite component are dropped. The rest, including empty ones,
    are zero-padded to the maximum length, rounded up to a multiple of `parts`. Duplicate rows and null ids
    are kept. Other columns are passed through only if listed in `carried`. Raises ValueError if a component
    is large enough that a squared distance could overflow 64 bits.
    """
    if min(parts, scale, block_values) <= 0:
        raise ValueError("parts, scale and block_values must be positive")
    passthrough_cols = [
        named(vec_id).alias("vec_id"),
        *map(named, without(carried, ["vec_id", "code", "error"])),
    ]
    vectors = embeddings.select(
        F.struct(*passthrough_cols).alias("row"),
        named(vector).cast("array<double>").alias("vector"),
    )
    vectors = vectors.filter(
        F.forall("vector", lambda component: F.abs(component) < math.inf)
    )
    magnitude = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    max_length, max_magnitude = vectors.agg(
        F.max(F.size("vector")), F.max(magnitude)
    ).first()
    grid = QuantizationGrid(parts, math.ceil((max_length or 1) / parts), scale)
    if 2 * ((max_magnitude or 0) * scale + 1) * math.sqrt(
        parts * grid.width
    ) >= math.sqrt(2**63):
        raise ValueError(
            f"a component of magnitude {max_magnitude} is too large for the scale {scale}"
        )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _iter_blocks(
            batches, max(block_values // (parts * grid.width), 1)
        ):
            trees = [
                BallTree.over(points).to_bytes()
                for points in grid.points(block["vector"].combine_chunks())
            ]
            yield {
                "rows": pa.ListArray.from_arrays(
                    [0, len(block)], block["row"].combine_chunks()
                ),
                "trees": [trees],
            }

    schema = f"rows array<struct<{vectors.schema['row'].dataType.toNullable().toDDL()}>>, trees array<binary>"
    return BallTreeForest(
        vectors,
        materialize(
            map_batches(vectors, schema, build_trees),
            "ball-trees",
            _SMALL_ROW_GROUP_OPTIONS,
        ),
        grid,
    )


def train_codebooks(
    forest: BallTreeForest, entries: int = MAX_CODEBOOK_SIZE, rounds: int = 4
) -> np.ndarray:
    """Run `rounds` of k-means on all vectors and return integer codebooks indexed by (subspace, centroid, component).

    Centroids are initialized from the vectors with the smallest ids (nulls last, ties broken by vector), so
    fewer than `entries` vectors yield smaller codebooks. Each iteration updates a centroid to the floored mean
    of its cluster; empty clusters keep their centroid. Only cluster sums and counts are collected to the driver.
    """
    if not 1 <= entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(f"a codebook has 1 to {MAX_CODEBOOK_SIZE} entries")
    seed_rows = (
        forest.vectors.orderBy(F.asc_nulls_last("row.vec_id"), "vector")
        .limit(entries)
        .collect()
    )
    codebooks = forest.grid.points(
        pa.array([row["vector"] for row in seed_rows], pa.list_(pa.float64()))
    ).copy()
    for _ in range(rounds if seed_rows else 0):
        broadcast_codebooks = forest.blocks.sparkSession.sparkContext.broadcast(
            codebooks
        )
        cluster_stats = map_batches(
            forest.blocks.select("trees"),
            "cell int, sum bigint, n bigint",
            partial(_compute_cluster_stats, broadcast_codebooks),
        )
        flat_indices, sums, counts = (
            column.to_numpy()
            for column in cluster_stats.groupBy("cell")
            .sum("sum", "n")
            .toArrow()
            .columns
        )
        broadcast_codebooks.destroy()
        codebooks.flat[flat_indices] = sums // counts
    return codebooks


def encode(forest: BallTreeForest, codebooks: np.ndarray) -> DataFrame:
    """Return each vector's `vec_id`, passthrough columns, `code` and squared quantization `error` in grid units.

    The code has one byte per subvector: the index of its nearest centroid, with ties going to the lowest index.
    `code` and `error` replace passthrough columns of the same name. Empty input yields no rows.
    """
    if (codebooks.shape[0], codebooks.shape[2]) != (
        forest.grid.parts,
        forest.grid.width,
    ):
        raise ValueError("the codebooks were trained on vectors of another shape")
    broadcast_codebooks = forest.blocks.sparkSession.sparkContext.broadcast(codebooks)
    schema = f"row struct<{forest.blocks.schema['rows'].dataType.elementType.toDDL()}>, code binary, error bigint"
    return map_batches(
        forest.blocks, schema, partial(_encode_blocks, broadcast_codebooks)
    ).select("row.*", "code", "error")


def decode(code: Column, codebooks: np.ndarray, scale: float = 1024) -> Column:
    """Reconstruct a vector from its code by concatenating its centroids, dequantized to grid cell midpoints."""
    subvectors = []
    for subspace, centroids in enumerate((codebooks + 0.5) / scale):
        lookup_table = F.from_json(
            F.lit(str(centroids.tolist())), "array<array<double>>"
        )
        subvectors.append(
            lookup_table[
                F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast("int")
            ]
        )
    return F.concat(*subvectors)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= block_size:
            yield buffer[:block_size]
            buffer = buffer[block_size:]
    if buffer:
        yield buffer


def _iter_block_trees(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
    """Yield each block with its (tree, codebook) pairs, one per subspace."""
    codebooks = []
    for batch in batches:
        for i, trees in enumerate(batch["trees"]):
            codebooks = codebooks or list(map(Codebook, shared.value))
            yield batch[i : i + 1], list(
                zip(map(BallTree.from_bytes, trees.as_py()), codebooks)
            )


def _compute_cluster_stats(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sums, counts = np.zeros((2, *shared.value.shape), np.int64)
    for _, pairs in _iter_block_trees(batches, shared):
        for subspace, (tree, codebook) in enumerate(pairs):
            block_sums, block_counts = tree.tally(codebook)
            sums[subspace] += block_sums
            counts[subspace] += block_counts[:, None]
    yield {
        "cell": np.flatnonzero(counts),
        "sum": sums[counts > 0],
        "n": counts[counts > 0],
    }


def _encode_blocks(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block, pairs in _iter_block_trees(batches, shared):
        assignments, squared_distances = zip(
            *(tree.assign(codebook) for tree, codebook in pairs)
        )
        codes = np.stack(assignments, axis=1).astype(np.uint8)
        yield {
            "row": block["rows"].flatten(),
            "code": list(map(bytes, codes)),
            "error": sum(squared_distances),
        }
