"""Reports that treat records or zones as a graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.deduplication import find_hot_key_hashes
from tripmart.operators.graphs import connected_components, page_rank
from tripmart.scratch import materialize

# The common prefix of the deduplication key and the trip id. `_MATCH_KEYS` holds the remaining columns of each.
_BLOCKING_KEY = ["vendorid", "tpep_pickup_datetime"]
_MATCH_KEYS = {
    "key": ["tpep_dropoff_datetime", "passenger_count", "trip_distance"],
    "route": ["pulocationid", "dolocationid"],
}


def find_duplicate_clusters(raw: DataFrame) -> DataFrame:
    """Find clusters of records linked, directly or transitively, by deduplication key or trip id.

    Staging deduplicates on the former and tests the latter for uniqueness, so these clusters show where
    the two disagree. Only clusters with multiple deduplication keys or multiple routes are returned.
    """
    variants = _add_first_variant_per_match_key(_find_candidate_variants(raw))
    neighbor = F.explode(F.array("first_of_key", "first_of_route"))
    components = connected_components(
        variants.select(F.col("vertex").alias("a"), neighbor.alias("b"))
    )
    clusters = (
        variants.join(components, "vertex")
        .groupBy("departure", "component")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_if(F.col("vertex") == F.col("first_of_key")).alias(
                "n_duplicate_keys"
            ),
            F.count_if(F.col("vertex") == F.col("first_of_route")).alias("n_routes"),
        )
    )
    return clusters.select("departure.*", "row_count", "n_duplicate_keys", "n_routes")


def _find_candidate_variants(raw: DataFrame) -> DataFrame:
    """Assign a vertex id to each distinct (deduplication key, route) pair that may match another in its block.

    The busier a fleet, the more unrelated trips share a blocking key. One shuffle on that key filters them out
    before the graph is built. Hot keys too large for one task bypass the filter and keep all their variants.
    """
    match_cols = [*_MATCH_KEYS["key"], *_MATCH_KEYS["route"]]
    block = F.struct(*_BLOCKING_KEY).alias("departure")
    df = raw.dropna(subset=_BLOCKING_KEY).select(*_BLOCKING_KEY, *match_cols)
    is_hot = F.xxhash64(*_BLOCKING_KEY).isin(find_hot_key_hashes(df, _BLOCKING_KEY))
    row_count = F.count("*").alias("rows")
    unskewed = (
        df.filter(~is_hot)
        .repartition(*_BLOCKING_KEY)
        .groupBy(*_BLOCKING_KEY, *match_cols)
        .agg(row_count)
    )
    match_counts = (
        F.count("*").over(Window.partitionBy(*_BLOCKING_KEY, *cols))
        for cols in _MATCH_KEYS.values()
    )
    matched = unskewed.withColumn("sharing", F.greatest(*match_counts)).filter(
        "sharing > 1"
    )
    skewed = df.filter(is_hot).groupBy(block, *match_cols).agg(row_count)
    variants = matched.select(block, *match_cols, "rows").unionByName(skewed)
    return materialize(
        variants.withColumn("vertex", F.monotonically_increasing_id()), "variants"
    )


def _add_first_variant_per_match_key(variants: DataFrame) -> DataFrame:
    """Add the minimum vertex id for each match key, which links variants without a pairwise self-join."""
    linked = variants
    for name, cols in _MATCH_KEYS.items():
        join_key = F.struct("departure", *cols).alias("shared")
        min_vertices = materialize(
            variants.groupBy(join_key).agg(F.min("vertex").alias(f"first_of_{name}")),
            "firsts",
        )
        linked = (
            linked.select("*", join_key).join(min_vertices, "shared").drop("shared")
        )
    return materialize(
        linked.select("departure", "rows", "vertex", "first_of_key", "first_of_route"),
        "links",
    )


def compute_zone_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank in the pickup-to-dropoff graph, with edges weighted by trip count."""
    edges = trips.groupBy(
        F.col("pickup_location_id").alias("source"),
        F.col("dropoff_location_id").alias("target"),
    ).agg(F.count("*").alias("weight"))
    return page_rank(edges, damping).withColumnRenamed("vertex", "zone_id")
