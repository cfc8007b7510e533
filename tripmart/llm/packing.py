"""Pack related documents into fixed-length training sequences.

The first document with unpacked tokens seeds the next sequence, and its top BM25 neighbours among all such
documents fill the window (based on Staniszewski et al., "Structured Packing in LLM Training", 2023). A
neighbour that overflows the window is split: any full windows of its remaining tokens are emitted
immediately, and the remainder stays pending.

Both execution paths follow this rule and produce the same segments. A phase that fits in a shard is indexed
once and packed by a single task. For a larger phase, term frequencies are computed once and cached on
executor disk. Each batch of seeds queries every shard's index, one task packs the merged results, and a
state table tracks the remaining tokens until they fit in a shard. The search is exact, so the cost is
quadratic in the number of documents per phase but only linear in the number of phases.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.llm.bm25 import Bag, Corpus, InvertedIndex, build_term_bags
from tripmart.llm.tasks import (
    Columns,
    annotate_texts,
    split_batches,
    map_batches,
    map_groups,
    sanitize_text,
)
from tripmart.llm.tokenizing import TextEncoder
from tripmart.operators.lookups import look_up
from tripmart.operators.totals import total_before
from tripmart.operators.unions import union_all
from tripmart.scratch import materialize

_SEQUENCE_BITS, _BLOCK_BITS = 48, 11
# Selecting a neighbour scans the shard, so cap its document count as well as its token count.
_SHARD_TOKENS, _SHARD_DOCUMENTS = 1 << 22, 1 << 14
# Number of seeds scored in advance when packing a shard. Some may be consumed as neighbours first.
_SEED_LOOKAHEAD = 64
# Total neighbours per seed batch, and minimum search depth. A seed that needs more ends the batch and is retried.
_NEIGHBOURS_AT_ONCE, _LEAST_DEPTH = 1 << 19, 512
# `number` is a document's position within its phase, and `start` is the offset of its first unpacked token.
_ENTRY_DTYPE = np.dtype(
    [("number", "<i8"), ("start", "<i4"), ("doc_tokens", "<i4"), ("score", "<f8")]
)
_SORT_COLUMNS = ("order", "doc_id", "content")
_STATE_COLUMNS = _ENTRY_DTYPE.names[:3]
_SEARCH_RESULT_SCHEMA = "seed bigint, entries binary"
_PLACEMENT_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, bm25 double"


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_file: str = "word_bpe_49k.json",
    end_id: int = 1,
    window: int = 2048,
    shard_tokens: int = _SHARD_TOKENS,
    phase: Column | None = None,
    order: Column | None = None,
    phase_tokens: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences of `window` tokens.

    Returns one row per segment: `doc_id`, `start` within the document, `length`, `doc_tokens`, `sequence_id`,
    `offset` within the sequence, `bm25` against the seed (null for the seed), and `ids` as little-endian
    32-bit integers. Every token belongs to exactly one segment, and only a phase's last sequence can be short.

    Documents are sorted by `order`, then by id. Each seed queries all documents in its phase with all of its
    distinct terms; `shard_tokens` limits the size of a task's index and does not affect the result. Ties go
    to the earlier document, and exact duplicates of a seed score 0, so they are selected last.

    By default the whole table is one phase. Each distinct value of `phase`, which should have low cardinality,
    forms a separate phase. `phase_tokens` also starts a new phase at that token interval in sort order, with
    each document counting as at least 256 tokens. Sequences never span phases, and their ids increase by phase.

    Null or empty text encodes to just `end_id`, and long text spans as many sequences as needed.
    Every row is packed, including duplicates. Other columns are ignored, and the result is independent
    of input partitioning. A relative `tokenizer_file` is resolved against TOKENIZER_DIR.
    """
    if min(window, shard_tokens, 1 if phase_tokens is None else phase_tokens) < 1:
        raise ValueError("window, shard_tokens and phase_tokens must be positive")
    sc = documents.sparkSession.sparkContext
    encoder = TextEncoder(tokenizer_file, end_id)
    encoder_bc = sc.broadcast(encoder)
    texts = documents.select(
        named(doc_id).alias("doc_id"),
        F.struct((F.lit(0) if phase is None else phase).alias("value")).alias("phase"),
        (F.lit(0) if order is None else order).alias("order"),
        sanitize_text(text).alias("text"),
    )
    encoded = annotate_texts(
        texts,
        F.col("text"),
        "ids binary",
        lambda chunk: {"ids": encoder_bc.value.encode(chunk)},
    )
    token_count = (F.octet_length("ids") / encoder.dtype.itemsize).cast("bigint")
    metadata_cols = {
        "key": F.monotonically_increasing_id(),
        "doc_tokens": token_count,
        "content": F.xxhash64("ids"),
    }
    tokenized = materialize(encoded.drop("text").withColumns(metadata_cols), "tokens")

    corpus = sc.broadcast(Corpus.of(tokenized, encoder.n_ids, encoder.dtype))
    tokens = tokenized.select("key", "doc_id", "ids")
    waiting = _init_packing_state(tokenized.drop("ids"), phase_tokens)
    phases = waiting.groupBy("sequence_id").agg(
        _fits_in_shard(shard_tokens).alias("fits")
    )
    large_phases = [row.sequence_id for row in phases.filter("NOT fits").collect()]
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PLACEMENT_SCHEMA}, ids binary"

    def pack_shards(shards: DataFrame) -> DataFrame:
        shards = shards.select("sequence_id", "doc_id", "ids", *_STATE_COLUMNS)
        return map_groups(
            shards,
            ["sequence_id"],
            schema,
            lambda shard: _pack_shard(shard, corpus.value, window),
        )

    segments = [pack_shards(_partition_by_phase(tokenized, waiting, large_phases))]
    plans = []
    for first_sequence_id in large_phases:
        phase_state = waiting.filter(F.col("sequence_id") == first_sequence_id)
        with _cached_bags(tokens, phase_state, encoder.dtype) as bags:
            remaining, plan = _plan_in_batches(
                phase_state, bags, corpus, window, shard_tokens
            )
        segments.append(pack_shards(tokens.join(F.broadcast(remaining), "key")))
        plans.append(
            plan.join(phase_state.select("number", "key"), "number").drop("number")
        )
    if plans:
        segments.append(
            _slice_token_ids(
                tokens.join(union_all(plans), "key"), encoder.dtype
            ).select(segments[0].columns)
        )
    return union_all(segments)


class _GreedyPacker:
    """Greedily pack a subset of a phase's documents, each referenced by its index in the sorted `entries`."""

    def __init__(self, entries: np.ndarray, sequence_id: int, window: int):
        self.entries = entries
        self.unused = (entries["doc_tokens"] - entries["start"]).astype(np.int64)
        self._sequence_id = sequence_id
        self._window = window
        self._pieces = []

    def fill(
        self, seed: int, neighbours: np.ndarray, scores: np.ndarray, is_exhaustive: bool
    ) -> bool:
        """Pack the seed's remaining tokens and its top neighbours, or return False if a deeper search is needed."""
        is_available = (self.unused[neighbours] > 0) & (neighbours != seed)
        neighbours = neighbours[is_available]
        scores = scores[is_available]
        offset = int(self.unused[seed] % self._window)
        num_needed = (
            np.searchsorted(np.cumsum(self.unused[neighbours]), self._window - offset)
            + 1
            if offset
            else 0
        )
        if num_needed > len(neighbours) and not is_exhaustive:
            return False
        while self.unused[seed]:
            self._place(seed, 0, None)
        for neighbour, score in zip(
            neighbours[:num_needed], scores[:num_needed].tolist()
        ):
            offset += self._place(neighbour, offset, score)
            while self.unused[neighbour] >= self._window:
                self._place(neighbour, 0, None)
        return True

    def pieces(self) -> tuple[list[int], Columns]:
        """Return the document index and placement columns for each segment."""
        names = ("document", "start", "length", "sequence_id", "offset", "bm25")
        columns = {
            name: [segment[i] for segment in self._pieces]
            for i, name in enumerate(names)
        }
        doc_indices = columns.pop("document")
        return doc_indices, columns | {
            "doc_tokens": self.entries["doc_tokens"][doc_indices]
        }

    def _place(self, doc_index: int, offset: int, score: float | None) -> int:
        remaining = int(self.unused[doc_index])
        start = int(self.entries["doc_tokens"][doc_index]) - remaining
        length = min(remaining, self._window - offset)
        self._pieces.append(
            (int(doc_index), start, length, self._sequence_id, offset, score)
        )
        self.unused[doc_index] -= length
        self._sequence_id += offset + length == self._window
        return length


def _init_packing_state(documents: DataFrame, phase_tokens: int | None) -> DataFrame:
    """Materialize each document's `key`, its packing state, and the next `sequence_id` for its phase."""
    weight = F.greatest("doc_tokens", F.lit(_SHARD_TOKENS // _SHARD_DOCUMENTS))
    numbered = total_before(
        documents, weight, "number", list(map(F.col, _SORT_COLUMNS)), ["phase"]
    )
    rank = F.row_number().over(Window.orderBy("phase")).cast("bigint") - 1
    phases = (
        documents.select("phase")
        .distinct()
        .withColumn("first", F.shiftleft(rank, _SEQUENCE_BITS))
    )
    with_phase = look_up(numbered, materialize(phases, "phases"), ["phase"], ["key"])
    if phase_tokens:
        # A phase never has more sequences than tokens, so offsetting by its minimum `number` avoids id collisions.
        phase_window = Window.partitionBy(
            "first", F.call_function("div", F.col("number"), F.lit(phase_tokens))
        )
        with_phase = with_phase.withColumn(
            "first", F.col("first") + F.min("number").over(phase_window)
        )
    waiting = with_phase.selectExpr(
        "key", "first AS sequence_id", "number", "0L AS start", "doc_tokens"
    )
    return materialize(waiting, "waiting")


def _partition_by_phase(
    tokenized: DataFrame, waiting: DataFrame, excluded_phases: Sequence[int]
) -> DataFrame:
    """Add packing state to the documents outside `excluded_phases`, shuffling their token ids only once.

    Adjacent documents usually share a phase. Instead of joining with `waiting`, each document therefore
    looks up its phase in the few phase boundaries (`turns`) within its block of keys.
    """
    block = F.shiftright("key", _BLOCK_BITS)
    sequence_id = F.col("sequence_id")
    prev_id = F.lag(sequence_id).over(Window.partitionBy("block").orderBy("key"))
    boundaries = (
        waiting.withColumn("block", block)
        .withColumn("is_turn", ~sequence_id.eqNullSafe(prev_id))
        .filter("is_turn")
    )
    boundaries = boundaries.groupBy("block").agg(
        F.collect_list(F.struct("key", sequence_id)).alias("turns")
    )
    joined = look_up(
        tokenized.withColumn("block", block),
        materialize(boundaries, "turns"),
        ["block"],
        ["key"],
    )
    last_boundary = F.array_max(
        F.filter("turns", lambda boundary: boundary["key"] <= F.col("key"))
    )
    with_phase = joined.withColumn("sequence_id", last_boundary["sequence_id"]).filter(
        ~sequence_id.isin(excluded_phases)
    )
    row_number = F.row_number().over(
        Window.partitionBy(sequence_id).orderBy(*_SORT_COLUMNS)
    )
    return with_phase.withColumns({"number": row_number, "start": F.lit(0)})


def _fits_in_shard(shard_tokens: int) -> Column:
    """Check whether a group fits in a shard. It may exceed the token limit by one document of any length."""
    return (F.sum("doc_tokens") - F.max("doc_tokens") <= shard_tokens) & (
        F.count("*") <= _SHARD_DOCUMENTS
    )


def _pack_shard(shard: pa.Table, corpus: Corpus, window: int) -> Columns:
    """Pack all remaining tokens in a phase."""
    shard = shard.sort_by("number")
    documents = [np.frombuffer(ids, corpus.dtype) for ids in shard["ids"].to_pylist()]
    bags = list(map(Bag.of, documents))
    index = InvertedIndex(bags, corpus)
    packer = _GreedyPacker(_entries(shard), shard["sequence_id"][0].as_py(), window)
    while len(seeds := np.flatnonzero(packer.unused)[:_SEED_LOOKAHEAD]):
        for seed, scores in zip(seeds, index.search([bags[i] for i in seeds])):
            candidates = np.flatnonzero(packer.unused)
            depth = 16
            while packer.unused[seed]:
                top_k = candidates[
                    _top_k_indices(scores[candidates], candidates, depth)
                ]
                packer.fill(seed, top_k, scores[top_k], len(top_k) < depth)
                depth *= 16
    doc_indices, placements = packer.pieces()
    spans = zip(doc_indices, placements["start"], placements["length"])
    ids = [
        documents[i][start : start + length].astype("<u4").tobytes()
        for i, start, length in spans
    ]
    return {"doc_id": shard["doc_id"].take(doc_indices), "ids": ids, **placements}


@contextmanager
def _cached_bags(
    tokens: DataFrame, waiting: DataFrame, dtype: np.dtype
) -> Iterator[DataFrame]:
    """Cache the pending documents' term bags, partitioned by `key` so that joins on it do not shuffle them."""
    parallelism = tokens.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (
        waiting.count() // (parallelism * _SHARD_DOCUMENTS) + 1
    )
    pending_bags = build_term_bags(tokens, dtype).join(waiting, "key", "semi")
    bags = pending_bags.repartition(num_partitions, "key").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        bags.count()
        yield bags
    finally:
        bags.unpersist()


def _plan_in_batches(
    waiting: DataFrame,
    bags: DataFrame,
    corpus: Broadcast,
    window: int,
    shard_tokens: int,
) -> tuple[DataFrame, DataFrame]:
    """Plan a phase's sequences until the remainder fits in a shard. Return the remaining state and the placements.

    The driver only holds the terms for one batch of seeds, regardless of phase size.
    """
    sc = bags.sparkSession.sparkContext
    plans = []
    depth = _LEAST_DEPTH
    is_done = False
    while not is_done:
        seeds = (
            waiting.orderBy("number")
            .limit(max(_NEIGHBOURS_AT_ONCE // depth, 1))
            .toArrow()
        )
        seed_bags = bags.filter(
            f"key IN ({', '.join(map(str, seeds['key'].to_pylist()))})"
        ).toArrow()
        queries = dict(
            zip(seed_bags["key"].to_pylist(), Bag.all_of(seed_bags, corpus.value.dtype))
        )
        queries_bc = sc.broadcast([queries[key] for key in seeds["key"].to_pylist()])

        # Use a shuffle hash join with the state as the build side to avoid sorting or broadcasting the bags.
        pending_bags = bags.join(waiting.hint("shuffle_hash"), "key")
        candidates = pending_bags.select(*Bag._fields, *_STATE_COLUMNS).coalesce(
            sc.defaultParallelism
        )
        task_results = map_batches(
            candidates,
            _SEARCH_RESULT_SCHEMA,
            partial(_search, queries_bc, corpus, shard_tokens, depth),
        )
        merged = map_groups(
            task_results,
            ["seed"],
            _SEARCH_RESULT_SCHEMA,
            partial(_merge_search_results, depth),
        ).withColumn("batch", F.lit(0))
        pack_batch = partial(
            _pack_seed_batch,
            _entries(seeds),
            seeds["sequence_id"][0].as_py(),
            window,
            depth,
        )
        plan = materialize(
            map_groups(
                merged, ["batch"], f"number bigint, {_PLACEMENT_SCHEMA}", pack_batch
            ),
            "plan",
        )
        queries_bc.destroy()
        plans.append(plan)

        waiting = materialize(_after(waiting, plan), "waiting")
        fits = F.coalesce(_fits_in_shard(shard_tokens), F.lit(True))
        is_done, num_pending_seeds = waiting.agg(
            fits, F.count_if(F.col("number") <= seeds["number"][-1].as_py())
        ).first()
        if 2 * num_pending_seeds > len(seeds):
            depth *= 2 if num_pending_seeds < len(seeds) else 8
        elif not num_pending_seeds:
            depth = max(3 * depth // 4, _LEAST_DEPTH)
    return waiting, union_all(plans)


def _after(waiting: DataFrame, plan: DataFrame) -> DataFrame:
    used_tokens = plan.groupBy("number").agg(F.sum("length").alias("used"))
    next_sequence_id = plan.agg(F.max("sequence_id") + 1).scalar()
    updated = waiting.join(F.broadcast(used_tokens), "number", "left").withColumns(
        {
            "start": F.col("start") + F.coalesce("used", F.lit(0)),
            "sequence_id": F.coalesce(next_sequence_id, "sequence_id"),
        }
    )
    return updated.filter("start < doc_tokens").select(waiting.columns)


def _search(
    queries: Broadcast,
    corpus: Broadcast,
    shard_tokens: int,
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield each seed's top `depth` matches among a task's documents, indexing one shard at a time."""
    buffers = [b""] * len(queries.value)
    thresholds = [0.0] * len(queries.value)
    for entries, documents in _iter_shards(batches, corpus.value.dtype, shard_tokens):
        for seed, scores in enumerate(
            InvertedIndex(documents, corpus.value).search(queries.value)
        ):
            candidates = np.flatnonzero(scores >= thresholds[seed])
            matches = entries.take(candidates)
            matches["score"] = scores[candidates]
            buffers[seed] += matches.tobytes()
            # Ranking is expensive, so defer it until at least half of the entries can be discarded.
            if len(buffers[seed]) >= 2 * depth * _ENTRY_DTYPE.itemsize:
                ranked = _merge_top_k([buffers[seed]], depth)
                buffers[seed], thresholds[seed] = ranked.tobytes(), ranked["score"][-1]
    yield {
        "seed": range(len(buffers)),
        "entries": [_merge_top_k([buffer], depth).tobytes() for buffer in buffers],
    }


def _iter_shards(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, shard_tokens: int
) -> Iterator[tuple[np.ndarray, list[Bag]]]:
    entries, documents, token_count = [], [], 0
    for batch in split_batches(batches, "terms"):
        lengths = batch["doc_tokens"].to_pylist()
        for entry, length, bag in zip(
            _entries(batch).tolist(), lengths, Bag.all_of(batch, dtype)
        ):
            entries.append(entry)
            documents.append(bag)
            token_count += length
            if token_count >= shard_tokens or len(documents) == _SHARD_DOCUMENTS:
                yield np.array(entries, _ENTRY_DTYPE), documents
                entries, documents, token_count = [], [], 0
    if documents:
        yield np.array(entries, _ENTRY_DTYPE), documents


def _merge_search_results(depth: int, found: pa.Table) -> Columns:
    return {
        "seed": [found["seed"][0].as_py()],
        "entries": [_merge_top_k(found["entries"].to_pylist(), depth).tobytes()],
    }


def _pack_seed_batch(
    seeds: np.ndarray, sequence_id: int, window: int, depth: int, found: pa.Table
) -> Columns:
    """Pack the seeds in order, stopping at the first one that runs out of neighbours and needs a new search."""
    results = [
        np.frombuffer(buffer, _ENTRY_DTYPE)
        for buffer in found.sort_by("seed")["entries"].to_pylist()
    ]
    all_entries = np.concatenate([seeds, *results])
    doc_numbers, first_indices = np.unique(all_entries["number"], return_index=True)
    packer = _GreedyPacker(all_entries[first_indices], sequence_id, window)
    for seed, top_k in zip(np.searchsorted(doc_numbers, seeds["number"]), results):
        if not packer.fill(
            seed,
            np.searchsorted(doc_numbers, top_k["number"]),
            top_k["score"],
            len(top_k) < depth,
        ):
            break
    doc_indices, placements = packer.pieces()
    return {"number": doc_numbers[doc_indices], **placements}


def _merge_top_k(buffers: Iterable[bytes], depth: int) -> np.ndarray:
    entries = np.frombuffer(b"".join(buffers), _ENTRY_DTYPE)
    return entries.take(_top_k_indices(entries["score"], entries["number"], depth))


def _top_k_indices(
    scores: np.ndarray, doc_numbers: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of the top `depth` scores, highest first. Ties go to the lower document number."""
    candidates = np.flatnonzero(
        scores >= (np.partition(scores, -depth)[-depth] if len(scores) > depth else 0)
    )
    return candidates[
        np.lexsort((doc_numbers[candidates], -scores[candidates]))[:depth]
    ]


def _entries(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    entries = np.zeros(len(rows), _ENTRY_DTYPE)
    for name in _STATE_COLUMNS:
        entries[name] = rows[name].to_numpy()
    return entries


def _slice_token_ids(planned_segments: DataFrame, dtype: np.dtype) -> DataFrame:
    """Replace each segment's full-document `ids` with the segment's slice, encoded as uint32."""

    def cast_to_uint32(segments: pa.Array) -> Columns:
        return {
            "ids": [
                np.frombuffer(ids, dtype).astype("<u4").tobytes()
                for ids in segments.to_pylist()
            ]
        }

    sliced_ids = F.substring(
        "ids", F.col("start") * dtype.itemsize + 1, F.col("length") * dtype.itemsize
    )
    return annotate_texts(
        planned_segments.withColumn("ids", sliced_ids).drop("key"),
        F.col("ids"),
        "ids binary",
        cast_to_uint32,
    )
