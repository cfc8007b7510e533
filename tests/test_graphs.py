"""Tests for the graph algorithms and their reports against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.records import make_raw_df, record
from tests.support import assert_same_rows, connect_duckdb, collect_rows
from tripmart.operators.graphs import connected_components, page_rank
from tripmart.plans.duckdb_sql import STAGED_TRIPS
from tripmart.reports import networks, queries
from tripmart.scratch import materialize


def merge_overlapping_sets(sets):
    """Merge overlapping sets until all are disjoint."""
    merged = []
    for members in map(set, sets):
        for other in [other for other in merged if other & members]:
            merged.remove(other)
            members |= other
        merged.append(members)
    return merged


def reference_pagerank(weights, damping=0.85):
    """Compute PageRank by solving its linear system directly."""
    vertices = sorted({vertex for edge in weights for vertex in edge})
    adjacency = np.array(
        [
            [weights.get((source, target), 0) for target in vertices]
            for source in vertices
        ],
        float,
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = adjacency / adjacency.sum(axis=1, keepdims=True)
    teleport = np.full(len(vertices), (1 - damping) / len(vertices))
    return list(
        zip(
            vertices,
            np.linalg.solve(
                np.eye(len(vertices)) - damping * transition.T, teleport
            ).tolist(),
        )
    )


def test_connected_components_with_long_chain_star_and_random_edges(frame):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, 1000 + n) for n in range(80)]
        + [(-(2**63), 2**63 - 1)]
    )
    edges += [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)
    ] + [(7000, 7000)]
    actual = defaultdict(set)
    for vertex, component in collect_rows(
        connected_components(frame("a bigint, b bigint", *edges))
    ):
        actual[component].add(vertex)
    expected = [
        members for members in merge_overlapping_sets(edges) if len(members) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_graphs_without_edges(frame):
    assert collect_rows(connected_components(frame("a bigint, b bigint"))) == []
    assert (
        collect_rows(page_rank(frame("source bigint, target bigint, weight bigint")))
        == []
    )


def test_pagerank_with_dangling_nodes_self_loops_and_cycle(frame):
    weights = {
        (1, 2): 3,
        (2, 1): 1,
        (2, 3): 1,
        (4, 4): 2,
        (5, 1): 9,
        (6, 7): 1,
        (7, 6): 1,
    }
    edges_df = frame(
        "source int, target int, weight int",
        *((*edge, weight) for edge, weight in weights.items()),
    )
    assert_same_rows(
        page_rank(edges_df, damping=0.5), reference_pagerank(weights, damping=0.5)
    )
    with pytest.raises(ValueError, match="damping"):
        page_rank(edges_df, damping=1)


def test_zone_pagerank_matches_reference(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        routes = conn.sql(
            f"SELECT pickup_location_id, dropoff_location_id FROM ({STAGED_TRIPS})"
        ).fetchall()
    assert_same_rows(
        queries.zone_flow_rank(spark, data_dir), reference_pagerank(Counter(routes))
    )


def test_duplicate_clusters_match_reference(spark, data_dir):
    records_sql = """
        SELECT vendorid, tpep_pickup_datetime,
            ('key', tpep_dropoff_datetime, passenger_count, (trip_distance + 0)::VARCHAR),
            ('route', pulocationid, dolocationid)
        FROM raw_trips WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    """
    records_by_block = defaultdict(list)
    with connect_duckdb(data_dir) as conn:
        for vendor, pickup, key, route in conn.sql(records_sql).fetchall():
            records_by_block[vendor, pickup].append((key, route))

    expected = []
    for blocking_key, records in records_by_block.items():
        for cluster in merge_overlapping_sets(records):
            type_counts = Counter(member[0] for member in cluster)
            if len(cluster) > 2:
                expected.append(
                    (
                        *blocking_key,
                        sum(key in cluster for key, _ in records),
                        type_counts["key"],
                        type_counts["route"],
                    )
                )
    assert expected
    assert_same_rows(queries.duplicate_clusters(spark, data_dir), expected)


def test_unrelated_trips_with_same_blocking_key_are_excluded_from_graph(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df, purpose):
        materialized_df = materialize(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(networks, "materialize", materialize_spy)
    unrelated = [
        record(seconds=60 + n, vendorid=n // 4, pulocationid=100 + n)
        for n in range(2000)
    ]
    duplicates = [
        record(),
        record(),
        record(dolocationid=None),
        record(dolocationid=None, trip_distance=float("nan")),
    ]
    clusters_df = networks.find_duplicate_clusters(
        make_raw_df(spark, unrelated + duplicates)
    )
    assert collect_rows(clusters_df) == [(1, record()["tpep_pickup_datetime"], 4, 2, 2)]
    assert max(row_counts) == 3


def test_duplicate_clusters_with_skewed_blocking_key(spark):
    large_block = [record(seconds=60 + n, pulocationid=n // 2) for n in range(600)] + [
        record(seconds=1, pulocationid=-1)
    ] * 9
    small_block = [record(vendorid=2), record(vendorid=2, pulocationid=11)]
    pickup = record()["tpep_pickup_datetime"]
    expected = [(1, pickup, 2, 2, 1)] * 300 + [(2, pickup, 2, 1, 2)]
    assert_same_rows(
        networks.find_duplicate_clusters(make_raw_df(spark, large_block + small_block)),
        expected,
    )
