"""Iterative graph algorithms on edge DataFrames.

Edges and vertices stay distributed; the driver only receives counts and sums to check convergence.
Intermediate results are materialized to shared storage to truncate lineage and survive executor loss.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `vertex`, given edges with integer endpoints `a` and `b`. Ignores self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each vertex merges into the
    neighbour with the smallest hash, reseeded every iteration. The graph shrinks by a constant fraction
    per iteration, so the iteration count is logarithmic in path length. The first iteration compares raw
    vertex IDs, which immediately resolves components whose vertices all link to their smallest ID.
    Both sides of every join are materialized, so Spark can split a high-degree vertex's edges across tasks.
    """
    mappings = []
    edges, edge_count = _materialize_edges(edges)
    while edge_count or not mappings:
        incident_edges = edges.select(
            F.explode(F.array("a", "b")).alias("vertex"), "a", "b"
        )
        priority = {
            side: F.xxhash64(side, F.lit(len(mappings))) if mappings else F.col(side)
            for side in "ab"
        }
        candidate = F.when(priority["a"] < priority["b"], F.col("a")).otherwise(
            F.col("b")
        )
        parents = incident_edges.groupBy("vertex").agg(
            F.min_by(candidate, F.least(*priority.values())).alias("component")
        )
        mappings.append(materialize(parents, "merges"))
        for side in "ab":
            edges = (
                edges.join(mappings[-1].toDF(side, "merged"), side)
                .drop(side)
                .withColumnRenamed("merged", side)
            )
        edges, edge_count = _materialize_edges(edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        # A component already contracted to a single vertex is absent from later iterations.
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("vertex", F.coalesce("final", "component").alias("component"))
    return labels


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize deduplicated undirected edges without self-loops, and return them with their count."""
    normalized = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    observation = Observation()
    materialized = materialize(
        normalized.distinct().observe(observation, F.count("*").alias("edges")), "edges"
    )
    return materialized, observation.get["edges"]


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    checkpoint_interval: int = 5,
) -> DataFrame:
    """Compute the PageRank `score` of each `vertex` from edges with `source`, `target` and a positive `weight`.

    With probability `damping`, the random walk follows an edge chosen by weight; otherwise it teleports
    to a random vertex. It always teleports from a dangling vertex. Scores sum to 1, and have converged
    once their L1 change in a single iteration is below `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(edges.select("source", "target", "weight"), "edges")
    endpoints = edges.select(F.col("source").alias("vertex"), "weight").union(
        edges.select("target", F.lit(0))
    )
    vertices = endpoints.groupBy("vertex").agg(F.sum("weight").alias("outflow"))
    ranks, metrics = _materialize_ranks(
        vertices.withColumns({"score": F.lit(1.0), "previous": F.lit(0.0)})
    )

    # A null-weight self-loop carries each vertex's outflow and previous score through every iteration's join.
    self_loops = ranks.select(
        F.col("vertex").alias("source"), F.col("vertex").alias("target"), "outflow"
    )
    links = edges.unionByName(self_loops, allowMissingColumns=True)

    while metrics["vertices"] and metrics["change"] >= tolerance * metrics["total"]:
        # The teleport term is held constant between checkpoints; renormalizing at each one compensates.
        teleport = (
            1 - damping * (1 - metrics["stranded"] / metrics["total"])
        ) / metrics["vertices"]
        ranks = ranks.withColumn("score", F.col("score") / metrics["total"])
        for _ in range(checkpoint_interval):
            ranks = _power_iteration_step(ranks, links, damping, teleport)
        ranks, metrics = _materialize_ranks(ranks)
    return ranks.select(
        "vertex", (F.col("score") / F.lit(metrics["total"])).alias("score")
    )


def _power_iteration_step(
    ranks: DataFrame, links: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run one power iteration. This takes a single stage, as the scores are already partitioned by the join key."""
    contributions = ranks.selectExpr(
        "vertex AS source", "score", "try_divide(score, outflow) AS per_weight"
    )
    by_target = links.join(contributions.hint("shuffle_hash"), "source").groupBy(
        F.col("target").alias("vertex")
    )
    return by_target.agg(
        F.max("outflow").alias("outflow"),
        (teleport + damping * F.expr("coalesce(sum(weight * per_weight), 0)")).alias(
            "score"
        ),
        F.expr("max(IF(weight IS NULL, score, NULL))").alias("previous"),
    )


def _materialize_ranks(ranks: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the scores, collecting normalization and convergence metrics in the same pass."""
    observation = Observation()
    observed = ranks.observe(
        observation,
        F.expr("count(*) AS vertices"),
        F.expr("sum(score) AS total"),
        F.expr("sum(IF(outflow = 0, score, 0)) AS stranded"),
        F.expr("sum(abs(score - previous)) AS change"),
    )
    return materialize(observed, "ranks"), observation.get
