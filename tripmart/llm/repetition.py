"""Repetition quality rules, based on the fraction of a text covered by duplicate n-grams and lines."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tasks import Columns, annotate_texts, sanitize_text
from tripmart.llm.words import HASH_BASE, Words, mix_hashes, owners, segmented_sum

# Maximum fraction of word characters in duplicate n-grams, keyed by n. Prose naturally repeats
# short phrases, especially in longer texts, so smaller n-grams have higher thresholds.
NGRAM_LIMITS = {2: 0.60, 3: 0.40, 5: 0.20, 7: 0.17, 10: 0.15}
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW = 5

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def add_repetition_metrics(
    documents: DataFrame,
    lengths: Iterable[int] = tuple(NGRAM_LIMITS),
    text: str = "text",
) -> DataFrame:
    """Add repetition metrics for each text, in a single pass without a shuffle.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_lines` (non-blank lines), `n_dup_lines` (duplicates of an earlier line) and `dup_line_share`
      (the fraction of line characters in those duplicates);
    - `n_repeat_words`: words in 5-grams that occur more than once, including the first occurrence;
    - `dup_<n>gram_share` for each n in `lengths`: the fraction of `word_chars` in n-grams that occurred
      earlier in the text. Characters in overlapping n-grams are counted once.

    All metrics are 0 for null or blank texts. Texts are not truncated, rows are processed independently
    (including duplicates), and existing columns with these names are overwritten. N-grams are compared
    by 64-bit rolling hash, and lines by exact match.
    """
    lengths = sorted(set(lengths))
    if lengths and lengths[0] < 1:
        raise ValueError(f"an n-gram has at least one word, not {lengths[0]}")
    share_cols = ["dup_line_share", *(f"dup_{n}gram_share" for n in lengths)]
    fields = ", ".join(
        [
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in share_cols),
        ]
    )
    return annotate_texts(
        documents, sanitize_text(text), fields, partial(_compute_metrics, lengths)
    )


def apply_repetition_rules(
    documents: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = 0.30,
    repeat_word_percent: int = 20,
    min_words: int = 10,
    text: str = "text",
) -> DataFrame:
    """Add the metrics from `add_repetition_metrics` and the rule results: `base_failed`, `kept` and `reason`.

    A text fails the base rules if it has fewer than `min_words` words (including null or empty texts), or if
    more than `repeat_word_percent` percent of them are in repeated 5-grams. `kept` also requires every share
    to be at or below its limit. `reason` is the first failed rule, or null.
    """
    base_rules = {
        "too_short": F.col("n_words") < min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > repeat_word_percent * F.col("n_words"),
    }
    rules = base_rules | {"repeated_lines": F.col("dup_line_share") > line_limit}
    rules |= {
        f"repeated_{n}grams": F.col(f"dup_{n}gram_share") > limit
        for n, limit in sorted(ngram_limits.items())
    }
    reason = F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return add_repetition_metrics(documents, ngram_limits, text).withColumns(
        {
            "base_failed": base_rules["too_short"] | base_rules["repeated_words"],
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _compute_metrics(lengths: list[int], texts: pa.Array) -> Columns:
    words = Words.of(texts)
    char_counts = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    n_symbols = pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()[
        words.codes
    ]
    metrics = {
        "n_words": words.counts,
        "word_chars": words.totals(char_counts),
        "n_symbols": words.totals(n_symbols),
    }
    for n, starts, is_repeat in _find_duplicate_ngrams(words, max([WINDOW, *lengths])):
        if n == WINDOW:
            metrics["n_repeat_words"] = words.totals(
                _coverage_mask(starts, n, len(char_counts))
            )
        if n in lengths:
            dup_chars = words.totals(
                char_counts * _coverage_mask(starts[is_repeat], n, len(char_counts))
            )
            metrics[f"dup_{n}gram_share"] = dup_chars / np.maximum(
                metrics["word_chars"], 1
            )
    return metrics | _compute_line_metrics(texts)


def _find_duplicate_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(n, starts, is_repeat)` for the n-grams duplicated within a text, for n from 1 to `max_n`.

    `is_repeat` marks occurrences after the first. Each iteration extends the rolling hashes by one word.
    Only a duplicate n-gram can be the prefix of a longer duplicate, so the arrays shrink quickly.
    """
    word_hashes = mix_hashes(words.codes.astype(np.uint64) + HASH_BASE)
    remaining = words.remaining()
    starts = np.arange(len(word_hashes))
    rolling_hashes = mix_hashes(owners(words.bounds).astype(np.uint64))
    for n in range(1, max_n + 1):
        in_bounds = remaining[starts] >= n
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * HASH_BASE + word_hashes[starts + n - 1]
        )
        ngram_codes, _ = pd.factorize(rolling_hashes)
        # Codes are assigned in order of first appearance, so a repeat never increases the running maximum.
        is_repeat = np.diff(np.maximum.accumulate(ngram_codes), prepend=-1) == 0
        is_duplicated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_duplicated]
        rolling_hashes = rolling_hashes[is_duplicated]
        yield n, starts, is_repeat[is_duplicated]


def _coverage_mask(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    is_covered = np.zeros(size, bool)
    for offset in range(n):
        is_covered[starts + offset] = True
    return is_covered


def _compute_line_metrics(texts: pa.Array) -> Columns:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    offsets = lines_per_text.offsets.to_numpy()
    lengths = pc.utf8_length(pc.ascii_trim_whitespace(lines)).to_numpy()
    line_keys = (
        owners(offsets) * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    is_repeat = pd.Index(line_keys).duplicated() & (lengths > 0)
    return {
        "n_lines": segmented_sum(lengths > 0, offsets),
        "n_dup_lines": segmented_sum(is_repeat, offsets),
        "dup_line_share": segmented_sum(lengths * is_repeat, offsets)
        / np.maximum(segmented_sum(lengths, offsets), 1),
    }
