"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark expressions.

The minimum of each run of consecutive k-gram hashes is kept as a fingerprint (Schleimer, Wilkerson and
Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Selection is local to the run, so
a passage that covers a full run has the same fingerprint at any position. Document fingerprints are joined
to benchmark fingerprints, each hit is expanded to the windows that selected that fingerprint, and windows
whose words match are merged into spans. There are no false negatives.

Texts are read once and never shuffled: the scan emits only the few words around each candidate hit.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.llm.tasks import sanitize_text
from tripmart.operators.lookups import look_up
from tripmart.scratch import materialize

# A word is a run of ASCII digits, ASCII letters (lowercased beforehand) and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The Bloom filter has at most 2^20 slots of 64 bits, regardless of benchmark size.
_SLOT_BITS = 20


@dataclass(frozen=True)
class BenchmarkIndex:
    """Materialized fingerprint index of a benchmark, reusable across corpora.

    `windows` maps the `digest` of each distinct window's words to the `item_set` containing it, and
    `item_sets` maps each set to its `item_ids`. `fingerprints` has one row per `fingerprint`, with the
    `shapes` of its windows: their `length` and the fingerprint's word offset within them (`lead`).
    `runs` maps each k-gram length in use to the number of consecutive hashes in its shortest window.
    """

    windows: DataFrame
    item_sets: DataFrame
    fingerprints: DataFrame
    runs: Mapping[int, int]
    window: int


def index_benchmark(
    items: DataFrame,
    window: int = 10,
    ngram_size: int = 5,
    item_id: str = "item_id",
    text: str = "text",
) -> BenchmarkIndex:
    """Fingerprint every `window` consecutive words of each item by their minimum k-gram hash (k = `ngram_size`).

    A shorter item forms a single window, and one with fewer than `ngram_size` words forms a single k-gram.
    Items without words and duplicate rows are ignored. `ngram_size` affects only performance, not the result.
    """
    if not 1 <= ngram_size <= window:
        raise ValueError("gram must be at least 1 and at most the window")
    words = F.col("words")
    passage = F.col("passage")
    hashes = F.col("hashes")
    tokenized = items.select(
        named(item_id).alias("item_id"), _words(text).alias("words")
    ).filter(F.size(words) > 0)
    window_starts = tokenized.withColumn(
        "at",
        F.explode(
            F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        ),
    )
    passages = window_starts.select(
        "item_id", F.slice(words, F.col("at"), window).alias("passage")
    )
    hashed = passages.withColumn(
        "hashes",
        F.coalesce(*(_ngram_hashes(passage, k) for k in range(ngram_size, 0, -1))),
    )
    fingerprinted = hashed.select(
        "item_id",
        _digest_words(passage).alias("digest"),
        F.array_min(hashes).alias("fingerprint"),
        _argmin(hashes).alias("lead"),
        F.size(passage).alias("length"),
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    distinct_windows = fingerprinted.groupBy(
        "digest", "fingerprint", "lead", "length"
    ).agg(item_ids)
    windows = materialize(
        distinct_windows.withColumn(
            "item_set", F.unhex(F.sha2(F.to_json("item_ids"), 256))
        ),
        "benchmark-windows",
    )
    item_sets = materialize(
        windows.select("item_set", "item_ids").distinct(), "item-sets"
    )

    fingerprints = windows.groupBy("fingerprint").agg(
        F.collect_set(F.struct("lead", "length")).alias("shapes")
    )
    min_lengths = (
        windows.groupBy(F.least("length", F.lit(ngram_size)))
        .agg(F.min("length"))
        .collect()
    )
    run_lengths = {k: length - k + 1 for k, length in min_lengths}
    fingerprints = materialize(fingerprints, "fingerprints")
    return BenchmarkIndex(
        windows.select("digest", "item_set"),
        item_sets,
        fingerprints,
        run_lengths,
        window,
    )


def find_contamination(
    documents: DataFrame,
    index: BenchmarkIndex,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans` and `item_ids` for each input row.

    `n_hit` counts the words covered by a matching benchmark window. `spans` are the maximal runs of those
    words, each with a zero-based `start` and an exclusive `end`. `item_ids` are the sorted, distinct ids of
    the matching items; an item with a null id counts toward matches but is not listed.

    Null and empty texts have no words, and cost is linear in text length. Duplicate rows and rows with a
    null id each get their own result. Other columns are ignored, and an empty benchmark matches nothing.
    """
    candidates = materialize(
        _apply_bloom_filter(
            _fingerprint_documents(documents, index, doc_id, text), index
        ),
        "likely-hits",
    )
    hits = look_up(
        candidates.filter("fingerprint IS NOT NULL"),
        index.fingerprints,
        ["fingerprint"],
        ["row"],
    )
    matched_windows = look_up(
        _expand_hits_to_windows(hits), index.windows, ["digest"], ["row"]
    )
    # Group by item set first, so an instruction shared by thousands of items is joined once per document, not per occurrence.
    matches_by_item_set = matched_windows.groupBy("row", "item_set").agg(
        F.collect_set(F.struct("start", "length")).alias("windows")
    )
    matches_by_doc = (
        look_up(matches_by_item_set, index.item_sets, ["item_set"], ["row"])
        .groupBy("row")
        .agg(
            F.flatten(F.collect_list("windows")).alias("windows"),
            F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"),
        )
    )

    positions = F.transform(
        "windows",
        lambda window: F.sequence(
            window["start"], window["start"] + window["length"] - 1
        ),
    )
    coverage = matches_by_doc.select(
        "row",
        "item_ids",
        F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit"),
    )
    return (
        candidates.filter("fingerprint IS NULL")
        .join(coverage, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.array_size("hit"), F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce(_positions_to_spans(F.col("hit")), F.array()).alias("spans"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    index: BenchmarkIndex,
    max_share: float = 0.0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop all rows of any id (compared null-safely) with a text whose fraction of matched words exceeds `max_share`."""
    contamination = find_contamination(documents, index, doc_id, text)
    contaminated_ids = (
        contamination.filter(F.col("n_hit") > max_share * F.col("n_words"))
        .select("doc_id")
        .alias("leaks")
    )
    source_df = documents.alias("own")
    return source_df.join(
        contaminated_ids,
        F.col(f"own.`{doc_id}`").eqNullSafe(F.col("leaks.doc_id")),
        "anti",
    )


def _fingerprint_documents(
    documents: DataFrame, index: BenchmarkIndex, doc_id: str, text: str
) -> DataFrame:
    """Return one row per fingerprint with its position and context, plus a null-fingerprint row per document."""
    words, hashes, run_length, run_start, position = map(
        F.col, ("words", "hashes", "run", "at", "place")
    )
    tokenized = documents.select(
        F.monotonically_increasing_id().alias("row"),
        named(doc_id).alias("doc_id"),
        _words(text).alias("words"),
    )
    ngram_specs = [
        (k, length, _ngram_hashes(words, k)) for k, length in index.runs.items()
    ]
    ngram_specs.append((0, 0, F.lit(None).cast("array<bigint>")))
    ngram_structs = (
        F.struct(F.lit(k).alias("gram"), F.lit(n).alias("run"), expr.alias("hashes"))
        for k, n, expr in ngram_specs
    )
    hashed = tokenized.select("*", F.inline(F.array(*ngram_structs)))
    starts = F.when(
        F.array_size(hashes) >= run_length,
        F.sequence(F.lit(0), F.size(hashes) - run_length),
    )

    def find_min_position(start: Column) -> Column:
        return start + _argmin(F.slice(hashes, start + 1, run_length))

    runs = hashed.withColumn("at", F.explode_outer(starts)).withColumn(
        "place", find_min_position(run_start)
    )
    winnowed = runs.filter(
        F.when(run_start > 0, position != find_min_position(run_start - 1)).otherwise(
            run_start.isNotNull() | (F.col("gram") == 0)
        )
    )
    words_before = F.least(position, index.window - F.col("gram"))
    return winnowed.select(
        "row",
        "doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        hashes[position].alias("fingerprint"),
        "place",
        words_before.alias("before"),
        F.slice(words, position - words_before + 1, words_before + index.window).alias(
            "context"
        ),
    )


def _apply_bloom_filter(
    doc_fingerprints: DataFrame, index: BenchmarkIndex
) -> DataFrame:
    """Use a blocked Bloom filter during the scan to drop fingerprints that cannot be in the benchmark."""
    fingerprint = F.col("fingerprint")
    slot = fingerprint.bitwiseAND((1 << _SLOT_BITS) - 1)
    bit_positions = (
        F.shiftright(fingerprint, _SLOT_BITS + 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(3)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )
    bloom_filter = index.fingerprints.groupBy(slot.alias("slot")).agg(
        F.bit_or(mask).alias("bits")
    )
    joined = doc_fingerprints.join(
        F.broadcast(bloom_filter), slot == F.col("slot"), "left"
    )
    return joined.filter(
        fingerprint.isNull() | (F.col("bits").bitwiseAND(mask) == mask)
    ).drop("slot", "bits")


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    """Expand each fingerprint hit left and right into its candidate windows.

    A fingerprint has few shapes however many items share it, so common phrases cause no join explosion.
    """
    window_start = F.col("before") - F.col("lead")
    expanded = hits.select("*", F.inline("shapes")).filter(
        (window_start >= 0) & (window_start + F.col("length") <= F.size("context"))
    )
    digest = _digest_words(F.slice("context", window_start + 1, F.col("length")))
    return expanded.select(
        "row",
        (F.col("place") - F.col("lead")).alias("start"),
        "length",
        digest.alias("digest"),
    )


def _words(text: str) -> Column:
    lowercased = F.translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _ngram_hashes(words: Column, k: int) -> Column:
    """Return the hash of each k-gram, or null if there are fewer than `k` words."""
    starts = F.when(F.size(words) >= k, F.sequence(F.lit(0), F.size(words) - k))
    return F.transform(
        starts,
        lambda start: F.xxhash64(*(words[start + offset] for offset in range(k))),
    )


def _argmin(hashes: Column) -> Column:
    """Return the zero-based index of the minimum hash, taking the first on ties."""
    return (F.array_position(hashes, F.array_min(hashes)) - 1).cast("int")


def _digest_words(words: Column) -> Column:
    return F.unhex(F.sha2(F.array_join(words, " "), 256))


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into half-open [start, end) spans."""
    first_positions = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        first_positions,
        last_positions,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
