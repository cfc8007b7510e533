"""Count the rows each filter in a cleaning pipeline removes, for every possible filter order.

A row's outcome in every order is determined by its bitmask: one bit per failed filter and per label.
Each mask maps to a packed integer with a 64-bit counter for every combination of outcome, order and
step. Summing these integers over a group (`part`) computes all of that group's counters at once.

Spark pre-aggregates masks before the shuffle, so a task gets one row per mask regardless of group size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.llm.tasks import Columns, map_groups, sanitize_text
from tripmart.llm.words import WORD_PATTERN
from tripmart.scratch import materialize

# Six filters already give 4,320 steps across all orders, and each label doubles the number of masks.
MAX_FILTERS, MAX_LABELS = 6, 6
DOCUMENT_FILTERS = ("A", "B", "C", "D", "E")
_OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
_COUNTER_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class PackedCounters:
    """Packs counters into a single integer, laid out by outcome, then filter order, then step."""

    n_filters: int
    n_labels: int

    @lru_cache(maxsize=256)
    def pack(self, mask: int) -> int:
        """Pack the counters for one row. The low bits of `mask` are the filters, followed by the labels."""
        orders = np.array(list(permutations(range(self.n_filters))))
        failed = (mask >> orders & 1).astype(bool)
        cumulative_failures = failed.cumsum(axis=1)
        removed = failed & (cumulative_failures == 1)
        outcomes = [
            cumulative_failures == 0,
            removed,
            failed & ~removed,
            failed & (cumulative_failures[:, -1:] == 1),
        ]
        losses = [
            removed * (mask >> self.n_filters + label & 1)
            for label in range(self.n_labels)
        ]
        shapley = np.bincount(orders[removed], minlength=self.n_filters)[orders]
        return int.from_bytes(
            np.stack([*outcomes, *losses, shapley]).astype(_COUNTER_DTYPE).tobytes(),
            "little",
        )

    def totals(self, masks: Sequence[int], row_counts: Sequence[int]) -> np.ndarray:
        """Sum the counters of `masks`, weighted by `row_counts`, into an array with one row per outcome.

        An input row adds at most the number of orders to a counter, so overflow can be checked up front.
        """
        n_orders = math.factorial(self.n_filters)
        n_outcomes = len(_OUTCOMES) + self.n_labels + 1
        if sum(row_counts) * n_orders > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError(
                f"the counters of {sum(row_counts)} rows do not fit 64 bits"
            )
        total = sum(self.pack(mask) * count for mask, count in zip(masks, row_counts))
        buffer = total.to_bytes(
            n_outcomes * n_orders * self.n_filters * _COUNTER_DTYPE.itemsize, "little"
        )
        return np.frombuffer(buffer, _COUNTER_DTYPE).reshape(n_outcomes, -1)


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    group_col: Column,
    labels: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return counts, including zeros, per `part`, `filter_order` (names joined by `separator`) and 1-based `step`.

    `group_col` supplies `part`, `filters` are failure conditions, and `labels` flag rows whose removal is tracked.
    The counts are `kept` after the step, `removed` by it, `redundant` (failing it but removed earlier),
    `unique_fails` (failing only this filter), `<label>_lost` (labelled rows removed by it), and
    `shapley` (rows removed by the step's filter, summed over all orders).

    Null conditions are treated as false and a null group as the empty string. Duplicate rows each count.
    Input columns are not carried over, so names cannot collide. Empty input produces no rows.
    """
    labels = labels or {}
    if not 1 <= len(filters) <= MAX_FILTERS or len(labels) > MAX_LABELS:
        raise ValueError(
            f"give 1 to {MAX_FILTERS} filters and at most {MAX_LABELS} labels"
        )
    bits = (
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate([*filters.values(), *labels.values()])
    )
    masks_df = df.select(
        F.coalesce(group_col.cast("string"), F.lit("")).alias("part"),
        sum(bits).alias("mask"),
    )

    counters = PackedCounters(len(filters), len(labels))
    outcomes = [*_OUTCOMES, *(f"{label}_lost" for label in labels), "shapley"]
    orders = [separator.join(order) for order in permutations(filters) for _ in order]
    steps = np.resize(np.arange(len(filters)) + 1, len(orders))

    def compute_group_totals(mask_counts: pa.Table) -> Columns:
        totals = counters.totals(
            mask_counts["mask"].to_pylist(), mask_counts["count"].to_pylist()
        )
        key_columns = {
            "part": pa.repeat(mask_counts["part"][0], len(orders)),
            "filter_order": orders,
            "step": steps,
        }
        return key_columns | dict(zip(outcomes, totals))

    schema = "part string, filter_order string, step int, " + ", ".join(
        f"`{name}` bigint" for name in outcomes
    )
    return map_groups(
        masks_df.groupBy("part", "mask").count(), ["part"], schema, compute_group_totals
    )


def document_failures(
    documents: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and `source`, with a failure flag for each of the `DOCUMENT_FILTERS`.

    A: under 50 words. B: under 65% of the words are distinct. C: over 5% of the characters are A to Z.
    D: contains any of `#$%&*|`. E: a row with a smaller id, anywhere in the table, has the same text (by SHA-256).

    Null text is treated as empty, and each text is read once without truncation. Rows tied for a text's
    smallest id all pass E, as do rows with a null id. Other columns are ignored.
    """
    content, words = F.col("text"), F.col("words")
    counts = (
        F.size(words),
        F.size(F.array_distinct(words)),
        F.regexp_count(content, F.lit("[A-Z]")),
        F.length(content),
    )
    n_words, n_distinct, n_uppercase, n_chars = (
        count.cast("bigint") for count in counts
    )
    texts_df = documents.select(named(doc_id), named(source), sanitize_text(text)).toDF(
        "doc_id", "source", "text"
    )
    flagged_df = texts_df.withColumn(
        "words", F.regexp_extract_all(content, F.lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        "source",
        (n_words < 50).alias("A"),
        (100 * n_distinct < 65 * n_words).alias("B"),
        (100 * n_uppercase > 5 * n_chars).alias("C"),
        content.rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    flagged_df = materialize(flagged_df, "filter-failures")
    # Include the id in the join key to avoid skew from heavily duplicated texts.
    originals_df = flagged_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(False).alias("E")
    )
    joined_df = flagged_df.join(originals_df, ["doc_id", "digest"], "left")
    return joined_df.withColumn("E", F.coalesce("E", F.col("doc_id").isNotNull())).drop(
        "digest"
    )


def audit_document_filters(documents: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Run `audit_filters` on `document_failures` per source, including `good_lost` and `toxic_lost`.

    A document is good or toxic if any `labels_df` row with its id has `quality` or `toxic` set to 1, respectively.
    """
    label_flags_df = labels_df.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    return audit_filters(
        document_failures(documents).join(label_flags_df, "doc_id", "left"),
        {name: F.col(name) for name in DOCUMENT_FILTERS},
        F.col("source"),
        {name: F.col(name) for name in ("good", "toxic")},
    )
