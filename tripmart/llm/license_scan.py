"""Detect license statements using prioritized regex rules."""

import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.license_rules import LICENSE_RULES, LicenseRule
from tripmart.llm.tasks import Columns, annotate_texts, sanitize_text

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SCAN_SCHEMA = """n_words bigint, detections array<struct<
    label: string, rule: int, priority: int, word: bigint, start: bigint, end: bigint, suppressed: boolean>>"""


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, `detections`, `licenses` and `license_score` in one pass without a shuffle.

    An Aho-Corasick prefilter selects the rules whose keyword occurs in the text, and only those are run.
    Each detection has a `label`, the `rule` index and `priority`, the zero-based index of its first `word`,
    and `start` and `end` offsets in code points. It is `suppressed` if it overlaps an unsuppressed detection
    of higher priority or is contained in one of equal priority. Ties on span and priority go to the earlier
    rule. `licenses` holds the sorted, distinct labels of the unsuppressed detections, and `license_score`
    is their maximum priority / 100.

    Null or empty text has no words, no detections and a score of 0. Texts are not truncated. Rows are
    scanned independently, including duplicates, and existing columns with these names are overwritten.
    """
    rules = tuple(rules)
    # Validate the rules on the driver so an invalid rule fails before any task runs.
    _get_scanner(rules)
    scanned_df = annotate_texts(
        documents,
        sanitize_text(text_col),
        _SCAN_SCHEMA,
        lambda texts: _get_scanner(rules).scan_all(texts),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned_df.withColumns(
        {
            "licenses": F.array_sort(F.array_distinct(unsuppressed["label"])),
            "license_score": F.coalesce(F.array_max(unsuppressed["priority"]), F.lit(0))
            / 100,
        }
    )


def required_keyword(pattern: str) -> str:
    """Return the longest literal that every match of `pattern` must contain."""
    simplified = re.sub(r"\\.|\[[^\]]*\]", ".", pattern)
    n_replaced = True
    while n_replaced:
        simplified, n_replaced = re.subn(r"\([^()]*\)", ".", simplified)
    keyword = max(re.split(r".[?*]|.\{[^}]*\}|[.+^$]", simplified), key=len)
    if "|" in simplified or not keyword.strip():
        raise ValueError(
            f"the pattern {pattern!r} has no literal that all its matches contain"
        )
    return keyword


class _Scanner:
    def __init__(self, rules: tuple[LicenseRule, ...]):
        self._rules = rules
        self._patterns = [
            re.compile(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", re.ASCII)
            for rule in rules
        ]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            rule_ids_by_keyword[required_keyword(rule.pattern)].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, rule_ids)
        self._keywords.make_automaton()

    def scan_all(self, texts: pa.Array) -> Columns:
        word_counts, detections = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = text.translate(_NORMALIZATION_TABLE).split()
            word_counts.append(len(words))
            detections.append(self._scan(b" ".join(words).decode(), text))
        return {"n_words": word_counts, "detections": detections}

    def _scan(self, normalized: str, original: bytes) -> list[tuple]:
        candidate_ids = (
            {
                rule_id
                for _, rule_ids in self._keywords.iter(normalized)
                for rule_id in rule_ids
            }
            if self._rules
            else ()
        )
        matches = [
            (*match.span(), rule_id)
            for rule_id in candidate_ids
            for match in self._patterns[rule_id].finditer(normalized)
        ]
        if not matches:
            return []
        space_offsets = [space.start() for space in re.finditer(" ", normalized)]
        word_spans = [word.span() for word in _WORD.finditer(original.decode())]
        word_matches = [
            (
                bisect_left(space_offsets, start),
                bisect_left(space_offsets, end),
                rule_id,
            )
            for start, end, rule_id in matches
        ]
        detections = []
        for first, last, rule_id, is_suppressed in sorted(
            self._resolved(word_matches, len(word_spans))
        ):
            label, priority, _ = self._rules[rule_id]
            detections.append(
                (
                    label,
                    rule_id,
                    priority,
                    first,
                    word_spans[first][0],
                    word_spans[last][1],
                    is_suppressed,
                )
            )
        return detections

    def _resolved(
        self, word_matches: list[tuple[int, int, int]], n_words: int
    ) -> Iterator[tuple[int, int, int, bool]]:
        """Resolve overlapping matches in descending order of priority, then length.

        For each word, track the maximum priority and end position of the unsuppressed matches covering it.
        """
        max_priority = np.zeros(n_words, int)
        max_end = np.full(n_words, -1)
        for first, last, rule_id in sorted(
            word_matches, key=lambda m: (-self._rules[m[2]].priority, m[0] - m[1], m[2])
        ):
            span = slice(first, last + 1)
            priority = self._rules[rule_id].priority
            is_suppressed = bool(
                max_priority[span].max() > priority or max_end[first] >= last
            )
            if not is_suppressed:
                max_priority[span], max_end[span] = priority, np.maximum(
                    max_end[span], last
                )
            yield first, last, rule_id, is_suppressed


@lru_cache(maxsize=4)
def _get_scanner(rules: tuple[LicenseRule, ...]) -> _Scanner:
    return _Scanner(rules)
