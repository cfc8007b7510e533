"""Detect credentials in text, including inside nested URL, Unicode, base64 and compression encodings."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named
from tripmart.llm.encodings import ENCODED_PATTERN, Layer, inner_layers
from tripmart.llm.tasks import (
    Columns,
    annotate_texts,
    unique_column_name,
    sanitize_text,
)


class SecretRule(NamedTuple):
    """A detection rule. The secret is the last capture group, or the full match if the pattern has no groups.

    Secrets shorter than `min_length` are ignored. Patterns must behave the same in Python's `re` and in RE2,
    which prefilters the texts.
    """

    kind: str
    pattern: str
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
SECRET_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        32,
    ),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:([^\s/@]{4,256})@"),
    SecretRule(
        "service_token",
        r"\b(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_)[A-Za-z0-9_-]{20,}",
    ),
)
UNDECODED = "undecoded"
MAX_DECODED_SIZE = 32 << 20
# Just above deflate's maximum ratio, so only nested or stronger compression counts as a decompression bomb.
_MAX_EXPANSION_RATIO = 1100
# Layers at least this long are prefiltered with RE2, which is much faster than a full scan.
_LARGE_LAYER_SIZE = 1 << 16

_OUTPUT_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint, layers: array<string>, match_start: bigint>>"


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    max_unfolded: int | None = MAX_DECODED_SIZE,
    text: str = "text",
) -> DataFrame:
    """Add `secrets` with each finding's `kind`, `start`, `end` and `layers`, in a single pass without a shuffle.

    Each text is scanned and recursively decoded until no new content appears. Spans are code point offsets
    into the original text, with an exclusive end; a finding inside base64 spans the whole encoded segment.
    `layers` lists the encodings from outermost to innermost and is empty for plaintext findings. Findings
    are sorted by start, then plaintext before encoded, then by rule. `match_start` is the start of the full
    regex match, such as the `password` keyword before a secret.

    Large layers are scanned in overlapping chunks. To guard against decompression bombs, each encoded segment
    may expand to 1100 times its length plus `max_unfolded` characters; None disables the limit. A segment that
    exceeds it is always reported as an `undecoded` finding and does not affect the other segments' limits.
    Null or empty texts have no findings, rows are independent, and an existing `secrets` column is overwritten.
    """
    return annotate_texts(
        documents,
        sanitize_text(text),
        _OUTPUT_SCHEMA,
        partial(_scan_batch, tuple(rules), max_unfolded),
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[SECRET]",
    rules: Sequence[SecretRule] = SECRET_RULES,
    max_unfolded: int | None = MAX_DECODED_SIZE,
    text: str = "text",
) -> DataFrame:
    """Replace each finding from `find_secrets` with `placeholder`, merging overlapping spans, and add `n_secrets`.

    Texts without findings, including nulls, are left unchanged. All rows and other columns are preserved.
    """
    temp_col = unique_column_name(documents, "redacted")

    def redact_batch(texts: pa.Array) -> Columns:
        findings = _scan_batch(tuple(rules), max_unfolded, texts)["secrets"]
        redacted = [
            _redact_findings(x.as_py(), hits, placeholder) if hits else None
            for x, hits in zip(texts, findings)
        ]
        return {temp_col: redacted, "n_secrets": [len(hits) for hits in findings]}

    redacted_df = annotate_texts(
        documents,
        sanitize_text(text),
        f"{temp_col} string, n_secrets bigint",
        redact_batch,
    )
    return redacted_df.withColumn(text, F.coalesce(temp_col, named(text))).drop(
        temp_col
    )


def _scan_batch(
    rules: tuple[SecretRule, ...], max_unfolded: int | None, texts: pa.Array
) -> Columns:
    compiled = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
    findings = [[] for _ in range(len(texts))]
    for index in _find_candidate_indices(texts, rules):
        findings[index] = _scan(
            texts[index].as_py(),
            compiled,
            math.inf if max_unfolded is None else max_unfolded,
        )
    return {"secrets": findings}


def _find_candidate_indices(texts: pa.Array, rules: Iterable[SecretRule]) -> list[int]:
    prefilter_pattern = "|".join(
        f"(?:{pattern})"
        for pattern in [ENCODED_PATTERN, *(rule.pattern for rule in rules)]
    )
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    ).to_pylist()


def _scan(
    text: str, rules: list[tuple[SecretRule, re.Pattern]], max_unfolded: float
) -> list[tuple]:
    """Scan all layers of a text and deduplicate findings by span and kind, keeping the shortest decoding path."""
    findings: dict[tuple[int, int, str], tuple] = {}

    def add_finding(
        span: tuple[int, int],
        kind: str,
        rank: int,
        path: tuple[str, ...],
        match_start: int,
    ) -> None:
        if (*span, kind) not in findings or len(path) < len(findings[*span, kind][1]):
            findings[*span, kind] = rank, path, match_start

    for layer in _iter_decoded_layers(text, [rule for rule, _ in rules], max_unfolded):
        if layer.is_cut:
            source_span = layer.origin(0, len(layer.text))
            add_finding(source_span, UNDECODED, len(rules), layer.path, source_span[0])
            continue
        for rank, (rule, pattern) in enumerate(rules):
            for match in pattern.finditer(layer.text):
                start, end = match.span(pattern.groups)
                if end - start >= rule.min_length:
                    add_finding(
                        layer.origin(start, end),
                        rule.kind,
                        rank,
                        layer.path,
                        layer.origin(*match.span())[0],
                    )
    ordered = sorted(
        findings.items(),
        key=lambda item: (item[0][0], bool(item[1][1]), item[1][0], item[0][1]),
    )
    return [
        (kind, start, end, list(path), match_start)
        for (start, end, kind), (_, path, match_start) in ordered
    ]


def _iter_decoded_layers(
    text: str, rules: Sequence[SecretRule], max_unfolded: float
) -> Iterator[Layer]:
    """Yield the text and its recursively decoded layers, depth-first to keep few layers in memory at once."""
    stack = [(None, iter([Layer.whole(text)]))]
    seen = set()
    decoded_sizes = Counter()
    while stack:
        if (layer := next(stack[-1][1], None)) is None:
            stack.pop()
            continue
        source_span = start, end = layer.origin(0, len(layer.text))
        decoded_sizes[source_span] += len(layer.text)
        if (
            layer.is_cut
            or decoded_sizes[source_span]
            > _MAX_EXPANSION_RATIO * (end - start) + max_unfolded
        ):
            yield replace(layer, is_cut=True)
            while len(stack) > 2 and stack[-1][0] == source_span:
                stack.pop()
            continue
        dedup_key = source_span, xxhash.xxh3_128_digest(
            layer.text.encode(errors="surrogatepass")
        )
        if dedup_key in seen:
            continue
        seen.add(dedup_key)
        if len(layer.text) < _LARGE_LAYER_SIZE or _find_candidate_indices(
            pa.array([layer.text.encode(errors="replace")], "utf8"), rules
        ):
            yield layer
            stack.append((source_span, inner_layers(layer, max_unfolded)))


def _redact_findings(text: str, findings: list[tuple], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
