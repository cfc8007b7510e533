"""Prefix filtering for sets with no rare shingles, such as documents assembled from boilerplate paragraphs.

In these sets only combinations of shingles are rare, so the shingles are hash-partitioned into bundles and
each bundle is hashed to one token. Each shingle in the symmetric difference of two sets changes one bundle,
so similar sets differ in a bounded number of bundles (Arasu, Ganti and Kaushik, "Efficient Exact
Set-Similarity Joins", 2006). Bundle prefixes are computed under several global orderings, and a candidate
pair's prefixes must overlap under all of them.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.shingles import ShingleSets
from tripmart.llm.tasks import Columns, map_batches
from tripmart.llm.words import lengths_to_offsets, mix_hashes, owners
from tripmart.scratch import materialize

# Sets in longer posting lists are linked through their shared token instead of pairwise. Results are unaffected.
MAX_PAIRWISE_LIST_SIZE = 64
_BUNDLES_SCHEMA = "member bigint, size bigint, grade bigint, is_own boolean, needed bigint, tokens array<bigint>"


def bundle_candidates(sets: DataFrame, threshold: Fraction, n_orders: int) -> DataFrame:
    """Return candidate edges (`a`, `b`) connecting all `member`s whose `shingles` meet the similarity threshold.

    The edges may include a few false positives. Shingle sets are never shuffled. Hot tokens are only joined
    between materialized tables, where Spark can split skewed partitions.
    """
    bundles = materialize(
        map_batches(
            sets.select("member", "shingles"),
            _BUNDLES_SCHEMA,
            partial(_rows, threshold),
        ),
        "bundles",
    )
    prefixes = materialize(_prefix_tokens(bundles, n_orders), "bundle-prefixes")
    hot_tokens = (
        prefixes.groupBy("token")
        .count()
        .filter(F.col("count") > MAX_PAIRWISE_LIST_SIZE)
    )
    hot_tokens = materialize(hot_tokens, "long-lists")
    star_edges = prefixes.join(hot_tokens, "token", "semi").selectExpr(
        "member AS a", "token AS b"
    )
    pairs = _pairs_matching_all_orders(
        prefixes.join(hot_tokens, "token", "anti"), n_orders
    )
    return _filter_by_bundle_distance(pairs, bundles, threshold).union(star_edges)


def build_bundles(
    sets: ShingleSets, threshold: Fraction, grade_offset: int
) -> tuple[np.ndarray, np.ndarray, ShingleSets]:
    """Return each set's grade, minimum bundle overlap with a similar set in that grade, and bundle tokens.

    Sets are comparable only if they have the same number of bundles, so sizes are bucketed into grades, each
    identified by its upper bound. A set is bundled for its own grade (`grade_offset` 0) and the next (1).
    Similar sets are matched in the grade of the larger set.
    """
    numer, denom = threshold.as_integer_ratio()
    grade_bounds = [1, 2 * denom // numer]
    while grade_bounds[-2] < sets.sizes.max(initial=0):
        grade_bounds.append(
            max(grade_bounds[-1] * denom // numer, grade_bounds[-1] * 9 // 8 + 1)
        )
    grades = np.array(grade_bounds)[
        np.searchsorted(grade_bounds, sets.sizes) + grade_offset
    ]
    n_bundles = 3 * _max_symmetric_difference(2 * grades, threshold) // 2 + 1
    min_overlap = n_bundles - _max_symmetric_difference(
        sets.sizes + np.minimum(grades, sets.sizes * denom // numer), threshold
    )

    offsets = lengths_to_offsets(n_bundles)
    set_indices = owners(sets.bounds)
    bundle_ids = np.repeat((grades << 32) - offsets[:-1], n_bundles) + np.arange(
        offsets[-1]
    )
    tokens = mix_hashes(bundle_ids.view(np.uint64))
    np.add.at(
        tokens,
        offsets[set_indices] + sets.hashes % n_bundles[set_indices],
        sets.hashes.view(np.uint64),
    )
    return grades, min_overlap, ShingleSets(mix_hashes(tokens).view(np.int64), offsets)


def _max_symmetric_difference(
    total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest symmetric difference at which two sets of this combined size still meet the threshold."""
    numer, denom = threshold.as_integer_ratio()
    return total_size * (denom - numer) // (denom + numer)


def _rows(threshold: Fraction, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        sets = ShingleSets.from_lists(batch["shingles"])
        for grade_offset in (0, 1):
            grades, min_overlap, tokens = build_bundles(sets, threshold, grade_offset)
            yield {
                "member": batch["member"],
                "size": sets.sizes,
                "grade": grades,
                "is_own": np.full(len(grades), grade_offset == 0),
                "needed": min_overlap,
                "tokens": pa.ListArray.from_arrays(tokens.bounds, tokens.hashes),
            }


def _prefix_tokens(bundles: DataFrame, n_orders: int) -> DataFrame:
    """Return each set's shared prefix tokens, with an `orders` bitmask of the orderings whose prefix contains them.

    Every ordering puts rare tokens first. A prefix is all but the last `needed` - 1 tokens, so ranking from
    the end identifies it even when tokens unique to one set are excluded.
    """
    postings = bundles.select(
        "member", "grade", "is_own", "needed", F.explode("tokens").alias("token")
    )
    shared_tokens = postings.groupBy("token").count().filter("count > 1")
    freq_levels = materialize(
        shared_tokens.select("token", F.floor(F.log2("count")).alias("level")),
        "bundle-levels",
    )

    def build_prefix_bit(order: int) -> Column:
        reverse_sort_keys = F.desc("level"), F.xxhash64("token", F.lit(order)), "token"
        reverse_rank = F.row_number().over(
            Window.partitionBy("member", "grade").orderBy(*reverse_sort_keys)
        )
        return F.when(reverse_rank >= F.col("needed"), 1 << order).otherwise(0)

    flagged = postings.join(freq_levels, "token").withColumn(
        "orders", sum(map(build_prefix_bit, range(n_orders)))
    )
    return flagged.filter("orders > 0").select(
        "token", "member", "grade", "is_own", "orders"
    )


def _pairs_matching_all_orders(postings: DataFrame, n_orders: int) -> DataFrame:
    joined = postings.alias("a").join(postings.alias("b"), ["token", "grade"])
    matches = joined.filter(
        "a.member < b.member AND (a.is_own OR b.is_own)"
    ).selectExpr(
        "a.member AS a", "b.member AS b", "grade", "a.orders & b.orders AS orders"
    )
    pair_masks = matches.groupBy("a", "b", "grade").agg(
        F.bit_or("orders").alias("orders")
    )
    return pair_masks.filter(F.col("orders") == (1 << n_orders) - 1)


def _filter_by_bundle_distance(
    pairs: DataFrame, bundles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep pairs within the allowed Hamming distance, estimated from a sketch of one byte per bundle."""
    sketch = F.transform(
        "tokens", lambda token: F.shiftright(token, 56).cast("tinyint")
    )
    sketches = bundles.select("member", "grade", "size", sketch)
    for side in "ab":
        pairs = pairs.join(
            sketches.toDF(side, "grade", f"size_{side}", f"sketch_{side}"),
            [side, "grade"],
        )
    distance = F.size(
        F.array_remove(F.zip_with("sketch_a", "sketch_b", lambda a, b: a == b), True)
    ).cast("bigint")
    numer, denom = threshold.as_integer_ratio()
    is_close = distance * (denom + numer) <= (F.col("size_a") + F.col("size_b")) * (
        denom - numer
    )
    return pairs.filter(is_close).select("a", "b")
