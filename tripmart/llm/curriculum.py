"""Mix sources to target weights and order samples by each source's schedule over the training run.

Uses only built-in Spark expressions. Sources are kept in a DataFrame, so there is no limit on their number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.llm.tasks import unique_column_name, sanitize_text
from tripmart.llm.words import WORD_PATTERN
from tripmart.operators.totals import total_before
from tripmart.scratch import materialize
from tripmart.session import get_shuffle_partitions

# (weight, schedule) pairs, where the schedule is the relative sampling rate over the run. The highest-weight
# sources are sampled mostly at the end, and the lowest-weight sources mostly at the start.
DEFAULT_WEIGHT_ROTATION = (
    (3.0, (1.0, 2.0, 4.0)),
    (1.0, (3.0, 1.0, 0.5)),
    (2.0, (1.0, 1.0, 1.0)),
)


def document_sizes(
    documents: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return a materialized table of each document's hash `key`, `doc_id`, `source` and `size` in words.

    (`key`, `doc_id`) is the join key back to the input. Null text has size 0, and null is a valid source.
    Rows are deduplicated on id, source and text. No other column is read.
    """
    sizes = documents.select(
        _key(doc_id, source, text).alias("key"),
        named(doc_id).alias("doc_id"),
        named(source).alias("source"),
        F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
    )
    return materialize(sizes.distinct(), "sizes")


def assign_round_robin_weights(
    sizes: DataFrame,
    rotation: Sequence[tuple[float, Sequence[float]]] = DEFAULT_WEIGHT_ROTATION,
) -> DataFrame:
    """Assign (`weight`, `schedule`) pairs from `rotation` round-robin to sources sorted by code point, nulls last."""
    ranked = total_before(
        sizes.select("source").distinct(),
        F.lit(1),
        "rank",
        [F.asc_nulls_last("source")],
    )
    weight_structs = [
        F.struct(
            F.lit(float(weight)).alias("weight"),
            F.lit([float(rate) for rate in schedule]).alias("schedule"),
        )
        for weight, schedule in rotation
    ]
    return ranked.select(
        "source",
        F.inline(
            F.array(F.array(*weight_structs)[F.col("rank") % len(weight_structs)])
        ),
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float = 1.5, max_epochs: int = 2
) -> DataFrame:
    """Allocate `budget` times the total word count, returning `source`, `source_size`, `schedule` and `target`.

    `weights` has one row per `source`, with its `weight` and `schedule`; missing sources get a target of 0.
    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight
    until no cap is exceeded. If the sources cannot fill the budget, every weighted source gets its cap.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _null_safe_join(
        totals, weights.select("source", "weight", "schedule"), ["source"], "left"
    )
    sources = materialize(sources.fillna({"weight": 0}), "sources")
    weight = F.col("weight")
    cap = max_epochs * F.col("source_size")

    # Capping a source can only increase the words per unit of weight available to the remaining sources.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        stats = sources.agg(
            F.count_if(is_capped),
            F.sum(budget * F.col("source_size") - F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, remaining_words, uncapped_weight = stats.first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped
    return sources.select(
        "source",
        "source_size",
        "schedule",
        F.least(weight * words_per_weight, cap).alias("target"),
    )


def plan_curriculum(
    sizes: DataFrame, targets: DataFrame, whole_documents: bool = False, seed: int = 0
) -> DataFrame:
    """Return one row per sample: `key`, `doc_id`, `source`, `size`, `epoch`, `words`, `progress`, `position`.

    A sample is one document in one epoch. Each source is read in a seeded order, repeating until its target
    is met. The last sample is truncated to fit or, with `whole_documents`, kept whole if at least half fits.
    Empty documents are skipped, and the plan is deterministic regardless of input partitioning.

    A `schedule` lists a source's relative sampling rates at evenly spaced points in the run, linearly
    interpolated; null means a constant rate. Its integral, scaled to the target, is the cumulative word demand,
    and `progress` (0 to 1) is the point at which that demand reaches the sample's midpoint. `position` is the
    sample's word offset when all sources are sorted by progress, with ties broken by key, id and epoch.
    """
    sort_keys = [F.xxhash64("key", F.lit(seed)), F.col("key"), F.col("doc_id")]
    doc_offsets = total_before(
        sizes.filter("size > 0"), F.col("size"), "ahead", sort_keys, ["source"]
    )
    demand = targets.filter("target >= 0.5").select(
        "source", "source_size", F.round("target").alias("due"), "schedule"
    )
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("due") / F.col("source_size")).cast("int") - 1
    )
    samples = _null_safe_join(
        doc_offsets, _integrate_schedule(demand), ["source"]
    ).withColumn("epoch", F.explode(epochs))

    start = F.col("epoch") * F.col("source_size") + F.col("ahead")
    remaining = (F.col("due") - start).cast("bigint")
    words = (
        F.when(2 * remaining >= F.col("size"), F.col("size"))
        if whole_documents
        else F.least("size", remaining)
    )
    selected = samples.withColumn("words", words).filter("words > 0")
    scheduled = selected.withColumn(
        "progress",
        _invert_cumulative_demand(
            F.least(F.lit(1.0), (start + F.col("words") / 2) / F.col("due"))
        ),
    )
    scheduled = materialize(
        scheduled.select(
            "key", "doc_id", "source", "size", "epoch", "words", "progress"
        ),
        "readings",
    )
    return total_before(
        scheduled,
        F.col("words"),
        "position",
        list(map(F.col, ["progress", "key", "doc_id", "epoch"])),
    )


def mix_summary(sizes: DataFrame, targets: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document's `size`, `source_size`, `target`, words `taken` (0 if unused) and training `positions`."""
    usage = plan.groupBy("key", "doc_id").agg(
        F.sum("words").alias("taken"),
        F.sort_array(F.collect_list("position")).alias("positions"),
    )
    documents = _null_safe_join(
        _null_safe_join(sizes, usage, ["key", "doc_id"], "left"), targets, ["source"]
    ).fillna({"taken": 0})
    positions = F.coalesce("positions", F.array().cast("array<bigint>")).alias(
        "positions"
    )
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", positions
    )


def sort_in_training_order(
    documents: DataFrame,
    plan: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return one document row per sample, range-partitioned and sorted by an added `position` column.

    Any existing `position` column is replaced. Texts are not truncated, so the plan should be built with
    `whole_documents=True`.
    """
    key = unique_column_name(documents, "key")
    positions = materialize(plan.select("key", "doc_id", "position"), "positions").toDF(
        key, doc_id, "position"
    )
    keyed = documents.drop("position").withColumn(key, _key(doc_id, source, text))
    samples = _null_safe_join(keyed, positions, [key, doc_id]).drop(key)
    partitioned = samples.repartitionByRange(
        get_shuffle_partitions(documents.sparkSession), "position"
    )
    # Duplicate input rows join to the same samples; the window deduplicates them as part of the range sort.
    numbered = partitioned.withColumn(
        key, F.row_number().over(Window.partitionBy("position").orderBy("position"))
    )
    return numbered.filter(F.col(key) == 1).drop(key).sortWithinPartitions("position")


def _key(doc_id: str, source: str, text: str) -> Column:
    return F.xxhash64(named(doc_id), named(source).isNull(), named(source), named(text))


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality."""
    key_aliases = {key: unique_column_name(left, key) for key in keys}
    conditions = [
        named(key).eqNullSafe(named(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _integrate_schedule(demand: DataFrame) -> DataFrame:
    """Replace `schedule` with its `rates` at unit-spaced knots and the cumulative `areas` up to each knot."""
    schedule = F.col("schedule")
    rates = F.when(F.size(schedule) > 1, schedule.cast("array<double>")).otherwise(
        F.lit([1.0, 1.0])
    )
    is_valid = F.forall(rates, lambda rate: rate >= 0) & (F.array_max(rates) > 0)
    valid_rates = F.when(is_valid, rates).otherwise(
        F.raise_error("a schedule needs rates of 0 or more, not all 0")
    )
    rates = F.col("rates")
    areas = F.aggregate(
        F.sequence(F.lit(1), F.size(rates) - 1),
        F.array(F.lit(0.0)),
        lambda acc, knot: F.array_append(
            acc, acc[knot - 1] + (rates[knot - 1] + rates[knot]) / 2
        ),
    )
    return (
        demand.withColumn("rates", valid_rates)
        .withColumn("areas", areas)
        .drop("schedule")
    )


def _invert_cumulative_demand(share: Column) -> Column:
    """Return the training progress (0 to 1) at which cumulative demand reaches `share` (> 0) of the target."""
    rates, areas = F.col("rates"), F.col("areas")
    target_area = share * F.element_at(areas, -1)
    knot = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    rate = rates[knot]
    slope = rates[knot + 1] - rates[knot]
    remaining_area = target_area - areas[knot]
    # Solve rate * t + slope * t^2 / 2 = remaining_area, in a form that also holds when the slope is zero.
    elapsed = (
        2
        * remaining_area
        / (
            rate
            + F.sqrt(F.greatest(F.lit(0.0), rate * rate + 2 * slope * remaining_area))
        )
    )
    return F.least(F.lit(1.0), (knot + elapsed) / (F.size(rates) - 1))
