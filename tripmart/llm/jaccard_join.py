"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. The first pass fingerprints each shingle set to collapse exact duplicates, and finds frequent shingles.
2. The second indexes each set's prefix under several global orders. Two sets are candidates if they share
   a posting list under every order. Long lists are connected as a star instead of expanded into all pairs.
3. Connected candidates form a family, whose sets are fetched and compared tile by tile. If shared
   boilerplate puts many dissimilar sets in one family, prefix filters on `bundles` of shingles split it first.
4. Connected components are computed from the verified links.

Only candidate texts are shuffled, unless there are too many candidates to broadcast. No single task
holds the full posting list of a frequent shingle, a large family or a component.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.llm.bundles import bundle_candidates
from tripmart.llm.shingles import LEVEL_SHIFT, MAX_ORDERS, PrefixFilter, ShingleSets
from tripmart.llm.tasks import (
    Columns,
    annotate_texts,
    split_batches,
    map_batches,
    map_groups,
    unique_column_name,
    sanitize_text,
)
from tripmart.llm.words import owners, find_run_offsets, segmented_sum
from tripmart.operators.graphs import connected_components
from tripmart.operators.lookups import look_up
from tripmart.scratch import materialize

# These settings limit memory use and broadcast size. They do not affect results.
FREQUENT_SHINGLES = 1 << 20
COUNT_BATCH_SIZE = 1 << 22
POSTINGS_PER_SHARD = 1 << 21
MAX_PAIRWISE_LIST_SIZE = 256
HIGH_FREQUENCY_LEVEL = 5
BLOCK_SETS = 256
SHINGLES_PER_BLOCK = 1 << 20
MOST_OPEN_BLOCKS = 4
BROADCAST_KEYS = 500_000


def similarity_classes(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    count_links: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each input row.

    A document's set holds its distinct `width`-word shingles, with A-Z lowercased; a shorter document is a
    single shingle. Two documents are linked if their Jaccard similarity is at least `threshold`, and
    `component_id` is the smallest id in the connected component. Shingles and sets are compared by 64-bit hashes.

    `count_links` adds `n_links`, the number of other rows each row links to, which requires comparing all
    candidates. Otherwise, candidates linked to their family's representative set are not compared with
    each other, which keeps the cost linear for very large groups of near-duplicates.

    Null or blank text has an empty set and no links. Repeated rows link like any other duplicates. Rows
    with a null id are included but ignored when choosing `component_id`. Other columns are ignored.
    """
    classes_df = _compute_similarity_classes(
        documents, width, threshold, orders, count_links, doc_id, text
    )
    return classes_df.drop("key", "first_key")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `similarity_classes` component, preserving all columns.

    Texts without words are not near-duplicates and are kept. Rows with the same id and text are deduplicated.
    """
    classes_df = _compute_similarity_classes(
        documents, width, threshold, orders, False, doc_id, text
    )
    join_key = unique_column_name(documents, "key")
    duplicates = classes_df.where("component_size > 1").groupBy(
        F.struct("doc_id", "key").alias(join_key)
    )
    canonical_count = F.expr(
        "count_if(doc_id <=> component_id AND key = first_key) AS first_rows"
    )
    duplicates = materialize(duplicates.agg(canonical_count), "duplicates")
    keyed_df = documents.withColumn(
        join_key,
        F.struct(named(doc_id).alias("doc_id"), _row_key(doc_id, text).alias("key")),
    )
    deduplicated_df = keyed_df.join(
        _broadcast_if_small(duplicates.where("first_rows != 1")), join_key, "left_anti"
    )
    repeated_keys_df = duplicates.where("first_rows > 1")
    if not repeated_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            keyed_df.join(repeated_keys_df, join_key, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return deduplicated_df.drop(join_key)


def _row_key(doc_id: str, text: str) -> Column:
    """Hash id and text to distinguish rows sharing an id. Hashes collide at scale, so join on both id and key."""
    return F.xxhash64(named(doc_id), sanitize_text(text))


def _broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast narrow rows (an id and a few numbers each). Above `BROADCAST_KEYS` rows, the join shuffles."""
    return F.broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df


def _compute_similarity_classes(
    documents: DataFrame,
    width: int,
    threshold: float,
    orders: int,
    count_links: bool,
    doc_id: str,
    text: str,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1 or not 1 <= orders <= MAX_ORDERS:
        raise ValueError(
            f"need a width of 1 or more, a threshold above 0 up to 1, and 1 to {MAX_ORDERS} orders"
        )
    texts_df = documents.select(
        named(doc_id).alias("doc_id"),
        _row_key(doc_id, text).alias("key"),
        sanitize_text(text).alias("text"),
    )
    doc_sets_df, prefix_filter = _build_sets_and_prefix_filter(
        texts_df, width, Fraction(threshold).limit_denominator(10**6), orders
    )
    first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias(
        "first"
    )
    sets_df = doc_sets_df.groupBy("member").agg(
        first_row, F.max("n_shingles").alias("size"), F.count("*").alias("copies")
    )
    sets_df = materialize(sets_df, "sets")

    broadcast_filter = documents.sparkSession.sparkContext.broadcast(prefix_filter)
    estimated_postings = orders * (
        (1 - threshold) * (doc_sets_df.agg(F.sum("n_shingles")).first()[0] or 0)
        + doc_sets_df.count()
    )
    candidates_df = _candidates(
        texts_df,
        width,
        broadcast_filter,
        max(1, math.ceil(estimated_postings / POSTINGS_PER_SHARD)),
    )
    families_df = connected_components(candidates_df).toDF("member", "family")
    first_row_key = F.struct("first.doc_id", "first.key").alias("row")
    members_df = sets_df.join(families_df, "member").select(
        first_row_key, "member", "family", "copies"
    )
    links_df = materialize(
        _verify_candidates(
            _materialize_shingle_sets(texts_df, members_df, width, broadcast_filter),
            broadcast_filter,
            count_links,
        ),
        "links",
    )

    labels_df = connected_components(
        links_df.select(F.col("member").alias("a"), F.col("root").alias("b"))
    )
    labelled_df = sets_df.join(labels_df.toDF("member", "label"), "member", "left")
    labelled_df = materialize(
        labelled_df.withColumn("label", F.coalesce("label", "member")), "labels"
    )
    components_df = labelled_df.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("copies").alias("component_size")
    )
    classes_df = labelled_df.drop("first").join(components_df, "label")
    columns = [F.col("first.doc_id").alias("component_id"), "component_size"]
    if count_links:
        classes_df = classes_df.join(
            links_df.groupBy("member").agg(F.sum("links").alias("links")),
            "member",
            "left",
        )
        n_exact_duplicates = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
        columns.append(
            (F.coalesce("links", F.lit(0)) + n_exact_duplicates).alias("n_links")
        )
    # Materialize so Spark can split skewed join partitions caused by heavily duplicated sets.
    classes_df = materialize(
        classes_df.select("member", *columns, F.col("first.key").alias("first_key")),
        "classes",
    )
    return doc_sets_df.join(classes_df, "member").drop("member")


def _build_sets_and_prefix_filter(
    texts_df: DataFrame, width: int, threshold: Fraction, orders: int
) -> tuple[DataFrame, PrefixFilter]:
    """Return each row's set fingerprint (`member`) and size, and a prefix filter that sorts frequent shingles last."""
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key bigint, hash bigint, count bigint"
    stats_df = materialize(
        map_batches(texts_df, schema, partial(_emit_sets_and_repeated_shingles, width)),
        "set-sizes",
    )
    shingle_counts_df = (
        stats_df.where("key IS NULL")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .where("count > 3")
    )
    frequent_shingles = (
        shingle_counts_df.orderBy(F.desc("count"), "hash")
        .limit(FREQUENT_SHINGLES)
        .toArrow()
    )
    levels = np.minimum(np.log2(frequent_shingles["count"].to_numpy()), 31).astype(
        np.uint8
    )
    doc_sets_df = stats_df.where("key IS NOT NULL").selectExpr(
        "doc_id", "count AS n_shingles", "key", "hash AS member"
    )
    return doc_sets_df, PrefixFilter(
        threshold, orders, frequent_shingles["hash"].to_numpy(), levels
    )


def _emit_sets_and_repeated_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one keyed row per document, plus null-key rows counting shingles shared by nearby documents.

    A frequent shingle repeats in nearly every batch, so the summed counts approximate its corpus
    frequency without shuffling all shingles. The counts only affect the shingle orders.
    """

    def flush_repeat_counts() -> Columns:
        hashes = np.concatenate([np.zeros(0, np.int64), *pending_hashes])
        pending_hashes.clear()
        hashes.sort()
        duplicates = hashes[1:][hashes[1:] == hashes[:-1]]
        run_offsets = find_run_offsets(duplicates)
        nulls = pa.nulls(len(run_offsets) - 1)
        return {
            "doc_id": nulls,
            "key": nulls,
            "hash": duplicates[run_offsets[:-1]],
            "count": np.diff(run_offsets) + 1,
        }

    pending_hashes = []
    for batch in split_batches(batches):
        sets = ShingleSets.of(batch["text"], width)
        members = np.where(sets.sizes > 0, sets.fingerprints(), batch["key"].to_numpy())
        yield {
            "doc_id": batch["doc_id"],
            "key": batch["key"],
            "hash": members,
            "count": sets.sizes,
        }
        pending_hashes.append(sets.hashes)
        if sum(map(len, pending_hashes)) >= COUNT_BATCH_SIZE:
            yield flush_repeat_counts()
    yield flush_repeat_counts()


def _candidates(
    texts_df: DataFrame, width: int, shared: Broadcast, shards: int
) -> DataFrame:
    """Return edges (`a`, `b`) connecting any two sets that pass the prefix filter under every order."""
    schema = "shard bigint, token array<bigint>, member array<bigint>, size array<int>, rest array<int>"
    postings_df = map_batches(
        texts_df.select("text"), schema, partial(_emit_postings, width, shared, shards)
    )
    votes_df = map_groups(
        postings_df,
        ["shard"],
        "a bigint, b bigint, orders bigint",
        lambda shard: _emit_candidate_votes(shard, shared.value),
    )
    pairs_df = votes_df.groupBy("a", "b").agg(F.bit_or("orders").alias("orders"))
    return pairs_df.where(F.col("orders") == (1 << shared.value.orders) - 1).select(
        "a", "b"
    )


def _emit_postings(
    width: int, shared: Broadcast, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row of postings per batch and shard. `rest` counts a set's tokens from the indexed token onward."""
    for batch in split_batches(batches):
        sets = ShingleSets.of(batch["text"], width)
        sets = sets.only(~pd.Index(sets.fingerprints()).duplicated())
        prefixes = shared.value.prefixes(sets)
        set_index = owners(prefixes[0].bounds)
        suffix_length = sets.sizes[set_index] - (
            np.arange(len(set_index)) - prefixes[0].bounds[set_index]
        )
        # Keep each set's tokens contiguous so its repeated fields compress well.
        token = np.column_stack([prefix.hashes for prefix in prefixes]).ravel()
        set_index = np.repeat(set_index, len(prefixes))
        suffix_length = np.repeat(suffix_length, len(prefixes))
        member = sets.fingerprints()[set_index]

        # Salt hot tokens by set to avoid skew. Sets whose first common token is hot share nothing rarer,
        # so they share a hot token under every order, and one order is enough to connect them.
        is_hot_token = token >> LEVEL_SHIFT >= HIGH_FREQUENCY_LEVEL
        shard = np.where(is_hot_token, member, token // MAX_ORDERS) % shards
        posting_indices = np.flatnonzero(~is_hot_token | (token % MAX_ORDERS == 0))
        posting_indices = posting_indices[
            np.argsort(
                shard[posting_indices].astype(np.min_scalar_type(shards)), kind="stable"
            )
        ]
        run_offsets = find_run_offsets(shard[posting_indices])
        columns = {
            "token": token,
            "member": member,
            "size": sets.sizes[set_index],
            "rest": suffix_length,
        }
        yield {"shard": shard[posting_indices][run_offsets[:-1]]} | {
            name: pa.ListArray.from_arrays(run_offsets, values[posting_indices])
            for name, values in columns.items()
        }


def _emit_candidate_votes(shard: pa.Table, prefix_filter: PrefixFilter) -> Columns:
    """Return pairs with their order's bit set for short posting lists, and star edges with all bits for the rest."""
    postings = (
        _drop_singleton_postings(shard)
        .drop_duplicates(["token", "member"])
        .sort_values(["token", "member"])
    )
    token, member, size, suffix_length = (
        postings[name].to_numpy(np.int64) for name in postings
    )
    run_offsets = find_run_offsets(token)
    list_start = run_offsets[:-1][owners(run_offsets)]
    list_end = run_offsets[1:][owners(run_offsets)]

    # Add the token itself as a vertex to reconnect a salted posting list across shards.
    use_star = (token >> LEVEL_SHIFT >= HIGH_FREQUENCY_LEVEL) | (
        list_end - list_start > MAX_PAIRWISE_LIST_SIZE
    )
    hub = np.where(list_start == np.arange(len(token)), token, member[list_start])
    votes = [
        pd.DataFrame(
            {
                "a": member[use_star],
                "b": hub[use_star],
                "orders": (1 << prefix_filter.orders) - 1,
            }
        )
    ]

    left = np.flatnonzero(~use_star)
    for distance in range(1, MAX_PAIRWISE_LIST_SIZE):
        left = left[left + distance < list_end[left]]
        if not len(left):
            break
        # Positional filter: if this is the pair's first common token, the shorter suffix bounds their overlap.
        right = left + distance
        matched = left[
            prefix_filter.reaches(
                np.minimum(suffix_length[left], suffix_length[right]),
                size[left] + size[right],
            )
        ]
        pairs = pd.DataFrame(
            {
                "a": member[matched],
                "b": member[matched + distance],
                "orders": 1 << token[matched] % MAX_ORDERS,
            }
        )
        votes.append(pairs.drop_duplicates())
    return _merge_votes_by_pair(pd.concat(votes))


def _drop_singleton_postings(shard: pa.Table) -> pd.DataFrame:
    """Drop tokens with a single posting unless they are hot. Most are singletons, so filter before copying."""
    columns = {
        name: pc.list_flatten(shard[name])
        for name in ("token", "member", "size", "rest")
    }
    tokens = np.sort(columns["token"].to_numpy())
    is_shared = (tokens >> LEVEL_SHIFT >= HIGH_FREQUENCY_LEVEL) | np.append(
        tokens[1:] == tokens[:-1], False
    )
    keep_mask = pc.is_in(columns["token"], pa.array(np.unique(tokens[is_shared])))
    return pd.DataFrame(
        {name: values.filter(keep_mask).to_numpy() for name, values in columns.items()}
    )


def _merge_votes_by_pair(votes: pd.DataFrame) -> Columns:
    """Combine each pair's order bits before the shuffle, since near-duplicates share many lists in a shard."""
    votes = votes.sort_values(["a", "b"])
    pair_starts = np.flatnonzero(~votes.duplicated(["a", "b"]))
    order_masks = np.bitwise_or.reduceat(votes["orders"].to_numpy(), pair_starts)
    return {
        "a": votes["a"].to_numpy()[pair_starts],
        "b": votes["b"].to_numpy()[pair_starts],
        "orders": order_masks,
    }


def _materialize_shingle_sets(
    texts_df: DataFrame, members_df: DataFrame, width: int, shared: Broadcast
) -> DataFrame:
    """Materialize each member with its `shingles` and their mean frequency level (`typical`)."""

    def compute_shingles(texts: pa.Array) -> Columns:
        sets = ShingleSets.of(texts, width)
        mean_levels = segmented_sum(
            shared.value.levels_of(sets), sets.bounds
        ) / np.maximum(sets.sizes, 1)
        return {
            "shingles": pa.ListArray.from_arrays(sets.bounds, sets.hashes),
            "size": sets.sizes,
            "typical": mean_levels,
        }

    keyed_df = texts_df.select(F.struct("doc_id", "key").alias("row"), "text")
    candidate_texts_df = keyed_df.join(
        _broadcast_if_small(materialize(members_df, "members")), "row"
    ).dropDuplicates(["row"])
    sets_df = annotate_texts(
        candidate_texts_df,
        F.col("text"),
        "shingles array<bigint>, size bigint, typical double",
        compute_shingles,
    )
    return materialize(sets_df.drop("row", "text"), "candidate-sets")


def _verify_candidates(
    sets_df: DataFrame, shared: Broadcast, count_links: bool, may_split: bool = True
) -> DataFrame:
    """Verify candidates and return rows of `member`, a `root` in the same component, and a partial `links` count."""
    resolved_df = _link_to_family_roots(sets_df, shared.value, count_links)
    sets_with_roots_df = sets_df.join(resolved_df, "member", "left")
    is_unresolved = F.col("root").isNull()
    layout_df = sets_with_roots_df.groupBy("family").agg(
        _count_blocks(is_unresolved).alias("open"),
        _count_blocks(~is_unresolved).alias("closed"),
    )
    layout_df = materialize(layout_df.where("open > 0"), "layout")
    needs_split = (F.col("open") > MOST_OPEN_BLOCKS) & F.lit(may_split)
    links_df = _compare_in_tiles(
        sets_with_roots_df, layout_df.where(~needs_split), shared
    ).unionByName(resolved_df, allowMissingColumns=True)
    if layout_df.where(needs_split).isEmpty():
        return links_df

    oversized_df = look_up(
        sets_df, layout_df.where(needs_split).select("family"), ["family"], ["member"]
    )
    families_df = connected_components(
        bundle_candidates(oversized_df, shared.value.threshold, shared.value.orders)
    )
    families_df = _broadcast_if_small(
        materialize(families_df.toDF("member", "family"), "finer-families")
    )
    regrouped_df = materialize(
        sets_df.drop("family").join(families_df, "member"), "candidate-sets"
    )
    return links_df.unionByName(
        _verify_candidates(regrouped_df, shared, count_links, may_split=False)
    )


def _count_blocks(condition: Column) -> Column:
    block_fraction = F.greatest(
        F.lit(1 / BLOCK_SETS), F.col("size") / SHINGLES_PER_BLOCK
    )
    return F.ceil(F.sum(F.when(condition, block_fraction).otherwise(0)))


def _link_to_family_roots(
    sets_df: DataFrame, prefix_filter: PrefixFilter, count_links: bool
) -> DataFrame:
    """Return each `member` of a large family that links to its representative `root` (highest `typical` score)."""
    representative = F.max_by("member", "typical").alias("root")
    families_df = sets_df.groupBy("family").agg(
        _count_blocks(F.lit(True)).alias("blocks"), representative
    )
    large_families_df = materialize(
        families_df.where((F.col("blocks") > 1) & F.lit(not count_links)),
        "large-families",
    )
    roots_df = sets_df.join(
        large_families_df, F.col("member") == F.col("root"), "left_semi"
    )
    roots_df = roots_df.selectExpr(
        "family", "member AS root", "shingles AS root_shingles", "size AS root_size"
    )
    overlap = F.size(F.array_intersect("shingles", "root_shingles")).cast("bigint")
    overlaps_df = look_up(
        sets_df, materialize(roots_df, "leaders"), ["family"], ["member"]
    ).withColumn("overlap", overlap)
    resolved_df = overlaps_df.where(
        prefix_filter.reaches(F.col("overlap"), F.col("size") + F.col("root_size"))
    )
    return materialize(resolved_df.select("member", "root"), "settled")


def _compare_in_tiles(
    sets_with_roots_df: DataFrame, layout_df: DataFrame, shared: Broadcast
) -> DataFrame:
    """Compare each family's block pairs, skipping those where both are resolved. Unresolved blocks are numbered first."""
    is_unresolved = F.col("root").isNull()
    member_hash = F.xxhash64("member")
    block = F.when(is_unresolved, F.pmod(member_hash, "open")).otherwise(
        F.col("open") + F.pmod(member_hash, "closed")
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.col("open") + F.when(is_unresolved, F.col("closed")).otherwise(0) - 1,
    )
    blocks_df = look_up(
        sets_with_roots_df, layout_df, ["family"], ["member"]
    ).withColumn("block", block)
    tiles_df = blocks_df.select(
        "family",
        "member",
        "copies",
        "shingles",
        "block",
        F.explode(partner_blocks).alias("partner"),
    )
    tiles_df = tiles_df.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    schema = "member bigint, root bigint, links bigint"
    return map_groups(
        tiles_df,
        ["family", "low", "high"],
        schema,
        lambda tile: _join_tile(tile, shared.value),
    )


def _join_tile(tile: pa.Table, prefix_filter: PrefixFilter) -> Columns:
    """Join a block with itself or another block: apply the prefix filter under every order, then verify similarity."""
    tile = tile.sort_by("member")
    member, copies, block = (
        tile[name].to_numpy() for name in ("member", "copies", "block")
    )
    sets = ShingleSets.from_lists(tile["shingles"].combine_chunks())
    is_diagonal = tile["low"][0] == tile["high"][0]
    adjacency = (
        ~np.eye(len(member), dtype=bool) if is_diagonal else block[:, None] != block
    )
    for prefix in prefix_filter.prefixes(sets):
        adjacency &= prefix.overlaps() > 0

    is_candidate = adjacency.any(axis=1)
    sets = sets.only(is_candidate)
    member = member[is_candidate]
    copies = copies[is_candidate]
    adjacency = adjacency[np.ix_(is_candidate, is_candidate)]
    adjacency &= prefix_filter.reaches(
        sets.overlaps(), sets.sizes[:, None] + sets.sizes
    )
    return {
        "member": member,
        "root": member[_label_components(adjacency)],
        "links": adjacency @ copies,
    }


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(labels)
        )
        if np.array_equal(min_labels[min_labels], labels):
            return labels
        labels = min_labels[min_labels]
