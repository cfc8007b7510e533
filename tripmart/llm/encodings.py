"""Decode one encoding layer of a text, mapping decoded characters back to their source offsets."""

import base64
import bz2
import gzip
import html
import io
import lzma
import re
import string
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import zstandard

_PERCENT_ESCAPE = r"%[0-9A-Fa-f]{2}"
_CODE_POINT_ESCAPE = (
    r"\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}"
)
_BACKSLASH_ESCAPE = r"""\\["'/\\nrt]"""
_HTML_ENTITY = r"&#[0-9]{1,7};|&#[Xx][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);"
# Invisible characters that split a word, and full-width ASCII variants.
_OBFUSCATION_CHAR = "[\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
# Base64 long enough to hold a secret has an uppercase letter, digit or symbol after its first
# character, which distinguishes it from ordinary long words.
_BASE64_INDICATOR = "[A-Z0-9+/_-]"
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64_MIN_LENGTH = 16

# Matches every text that contains a decodable layer.
ENCODED_PATTERN = "|".join(
    [
        _PERCENT_ESCAPE,
        _CODE_POINT_ESCAPE,
        _BACKSLASH_ESCAPE,
        _HTML_ENTITY,
        _OBFUSCATION_CHAR,
        f"{_BASE64_CHAR}{{{_BASE64_MIN_LENGTH}}}",
    ]
)

# Base64 on a single line, or wrapped over optionally indented lines with a shorter final line.
_BREAK = r"\r?\n[ \t]{0,64}+"
_LINE = f"{_BASE64_CHAR}{{{_BASE64_MIN_LENGTH},}}+"
_WHOLE_LINE = rf"{_BASE64_CHAR}++(?:={{1,2}}|(?=\r?\n|\Z))"
_FIRST_LINE = rf"{_BASE64_CHAR}{{60,}}+|{_LINE}(?={_BREAK}(?:{_LINE}|{_WHOLE_LINE}))"
_LAST_LINE = rf"{_WHOLE_LINE}|(?:{_BASE64_CHAR}{{4}})++(?!{_BASE64_CHAR}|:)"
_WRAPPED_BASE64 = (
    rf"(?:{_FIRST_LINE})(?:{_BREAK}{_LINE})*+(?:={{1,2}}|{_BREAK}(?:{_LAST_LINE}))?"
)
_BASE64_RUN = re.compile(
    rf"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{{_BASE64_MIN_LENGTH}}})(?:{_WRAPPED_BASE64}|{_BASE64_CHAR}++={{0,2}})"
)
_BASE64_LINE = re.compile(rf"{_LINE}={{0,2}}")
_LOOKS_ENCODED = re.compile(f"(?s).+?{_BASE64_INDICATOR}")
_STANDARD_ALPHABET = str.maketrans("-_", "+/", "=\r\n \t")
_UNPRINTABLE = re.compile("[\x00-\x08\x0e-\x1f\udc80-\udcff]")

# Characters of same-line context decoded on each side of an escape, extended to a token boundary.
_CONTEXT_CHARS = 512
_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_.=-%\\&#;"
_TOKEN_REST = re.compile(f"[{re.escape(_TOKEN_CHARACTERS)}]*+")
# Decompressed chunks overlap and never end inside a trailing token run, which `_OPEN_RUN` finds in the reversed bytes.
_CHUNK_BYTES, _OVERLAP_BYTES = 2 << 20, 16 << 10
_OPEN_RUN = re.compile(
    rf"(?:[{re.escape(_TOKEN_CHARACTERS)}]++|[ \t]{{0,64}}+\n\r?)*+".encode()
)


class SpanMapping(NamedTuple):
    """Maps the layer segment at `start` to `parent_start:parent_end` in its parent, verbatim or decoded."""

    start: int
    parent_start: int
    parent_end: int
    is_verbatim: bool


@dataclass(frozen=True)
class Layer:
    """Source text, or text decoded via the encodings in `path`. Invalid UTF-8 bytes are kept as surrogates."""

    text: str
    path: tuple[str, ...]
    parent: "Layer | None"
    stretches: list[SpanMapping]
    is_cut: bool = False

    @classmethod
    def whole(cls, text: str) -> "Layer":
        return cls(text, (), None, [])

    def child(
        self,
        encoding: str,
        text: str,
        mappings: list[SpanMapping],
        is_truncated: bool = False,
    ) -> "Layer":
        return Layer(text, (*self.path, encoding), self, mappings, is_truncated)

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map `start:end` in this layer back to its span in the source text."""
        layer = self
        while layer.parent:
            first, last = (
                layer._stretch_at(offset) for offset in (start, max(start, end - 1))
            )
            start = first.parent_start + (
                start - first.start if first.is_verbatim else 0
            )
            end = (
                last.parent_start + end - last.start
                if last.is_verbatim
                else last.parent_end
            )
            layer = layer.parent
        return start, end

    def _stretch_at(self, offset: int) -> SpanMapping:
        return self.stretches[
            bisect_right(self.stretches, offset, key=lambda mapping: mapping.start) - 1
        ]


def inner_layers(layer: Layer, max_bytes: float) -> Iterator[Layer]:
    """Yield every single-step decoding of `layer`. Decompression stops at an unbroken run over `max_bytes`."""
    yield from _decompress_layer(layer, max_bytes)
    for span in _find_context_spans(layer.text, _URL_ESCAPES):
        yield _unescape_span(layer, span, "url", _URL_ESCAPES, _decode_url_escape)
        if layer.text.find("+", *span) >= 0:
            yield _unescape_span(layer, span, "form", _FORM_ESCAPES, _decode_url_escape)
    for span in _find_context_spans(layer.text, _UNICODE_ESCAPES):
        yield _unescape_span(
            layer, span, "unicode", _UNICODE_ESCAPES, _decode_unicode_escape
        )
    yield from _decode_base64_payloads(layer)


def _decode_url_escape(escape: str) -> str:
    return " " if escape == "+" else _as_text(bytes.fromhex(escape[1:]))


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 2:
        return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])
    if len(escape) > 2:
        return chr(int(escape[2:], 16))
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


_URL_ESCAPES = re.compile(_PERCENT_ESCAPE)
_FORM_ESCAPES = re.compile(rf"{_PERCENT_ESCAPE}|\+")
_UNICODE_ESCAPES = re.compile(
    f"{_CODE_POINT_ESCAPE}|{_BACKSLASH_ESCAPE}|{_HTML_ENTITY}|{_OBFUSCATION_CHAR}"
)


def _find_context_spans(text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    """Yield a span around each group of nearby escapes, wide enough to cover a partially escaped secret."""
    end = 0
    while match := pattern.search(text, end):
        window_start = max(match.start() - _CONTEXT_CHARS, end)
        start = text.rfind("\n", window_start, match.start()) + 1 or end + len(
            text[end:window_start].rstrip(_TOKEN_CHARACTERS)
        )
        while match:
            line_end = text.find("\n", match.end(), match.end() + _CONTEXT_CHARS) + 1
            end = (
                line_end
                or _TOKEN_REST.match(text, max(match.end() + _CONTEXT_CHARS, end)).end()
            )
            match = pattern.search(text, match.end(), line_end or end + _CONTEXT_CHARS)
        yield start, end


def _unescape_span(
    layer: Layer,
    span: tuple[int, int],
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[str], str],
) -> Layer:
    text, (cursor, end) = layer.text, span
    parts, mappings, length = [], [], 0
    for match in pattern.finditer(text, cursor, end):
        decoded = decode(match[0])
        gap = match.start() - cursor
        mappings += [
            SpanMapping(length, cursor, match.start(), True),
            SpanMapping(length + gap, *match.span(), False),
        ]
        parts += [text[cursor : match.start()], decoded]
        length = length + gap + len(decoded)
        cursor = match.end()
    return layer.child(
        encoding,
        "".join(parts) + text[cursor:end],
        [*mappings, SpanMapping(length, cursor, end, True)],
    )


def _decode_base64_payloads(layer: Layer) -> Iterator[Layer]:
    """Decode base64 runs holding text or compressed data. Lines that only look wrapped may be separate payloads."""
    for match in _BASE64_RUN.finditer(layer.text):
        if "\n" not in match[0]:
            yield from _decode_base64_span(layer, *match.span())
            continue
        line_spans = [
            line.span() for line in _BASE64_LINE.finditer(layer.text, *match.span())
        ]
        widths = [end - start for start, end in line_spans]
        # A shorter line ends an unpadded payload; any characters after it belong to the surrounding text.
        payload_end = (
            line_spans[-1][1]
            if widths[-1] < widths[0] and not match[0].endswith("=")
            else match.end()
        )
        payloads = list(_decode_base64_span(layer, match.start(), payload_end))
        yield from payloads
        headers = (
            base64.b64decode(
                layer.text[start : start + 8].translate(_STANDARD_ALPHABET)
            )
            for start, _ in line_spans
        )
        compressed_starts = [
            start
            for (start, _), header in zip(line_spans, headers)
            if _find_decompressor(header) and start > match.start()
        ]
        is_wrapped = payloads and len(set(widths[:-1])) <= 1 and widths[-1] <= widths[0]
        for span in [
            *pairwise([*compressed_starts, payload_end]),
            *([] if is_wrapped else line_spans),
        ]:
            yield from _decode_base64_span(layer, *span)


def _decode_base64_span(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """Decode a span at all four base64 alignments, since it may start with an unrelated prefix."""
    if not _LOOKS_ENCODED.match(layer.text, start, end):
        return
    encoded = layer.text[start:end].translate(_STANDARD_ALPHABET)
    for offset in range(4):
        usable_end = len(encoded) - ((len(encoded) - offset) % 4 == 1)
        data = base64.b64decode(encoded[offset:usable_end] + "==")
        text = _as_text(data)
        if _find_decompressor(data) or 3 * len(_UNPRINTABLE.findall(text)) <= len(text):
            yield layer.child("base64", text, [SpanMapping(0, start, end, False)])


class _ZlibReader(io.BytesIO):
    """File-like reader for a zlib stream, matching the interface of the other decompressors."""

    def __init__(self, compressed: io.BytesIO):
        super().__init__()
        self._inflater = zlib.decompressobj()
        self._pending = compressed.getvalue()

    def read1(self, size: int = -1) -> bytes:
        data = self._inflater.decompress(self._pending, size)
        self._pending = self._inflater.unconsumed_tail
        return data


# Compression formats, identified by their magic bytes.
_DECOMPRESSORS = (
    ("gzip", (b"\x1f\x8b\x08",), gzip.open),
    ("zlib", (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), _ZlibReader),
    ("bzip2", (b"BZh",), bz2.open),
    ("xz", (b"\xfd7zXZ\x00",), lzma.open),
    (
        "zstd",
        (b"\x28\xb5\x2f\xfd",),
        lambda compressed: zstandard.ZstdDecompressor().stream_reader(compressed),
    ),
)


def _find_decompressor(data: bytes) -> tuple | None:
    return next((entry for entry in _DECOMPRESSORS if data.startswith(entry[1])), None)


def _decompress_layer(layer: Layer, max_bytes: float) -> Iterator[Layer]:
    """Decompress a layer in chunks, up to the point where the stream ends or is corrupt."""
    if not (decompressor := _find_decompressor(_as_bytes(layer.text[:8]))):
        return
    encoding, _, open_stream = decompressor
    stream, buffer, flush_size = (
        open_stream(io.BytesIO(_as_bytes(layer.text))),
        bytearray(),
        _CHUNK_BYTES,
    )

    def build_chunk(end: int, is_truncated: bool = False) -> Layer:
        return layer.child(
            encoding,
            _as_text(bytes(buffer[:end])),
            [SpanMapping(0, 0, len(layer.text), False)],
            is_truncated,
        )

    with suppress(OSError, EOFError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        while block := stream.read1(1 << 16):
            buffer += block
            if len(buffer) < flush_size:
                continue
            trailing_run_length = _OPEN_RUN.match(buffer[::-1]).end()
            if (end := len(buffer) - trailing_run_length) > _OVERLAP_BYTES:
                yield build_chunk(end)
                del buffer[: end - _OVERLAP_BYTES]
            elif trailing_run_length > max_bytes:
                yield build_chunk(0, is_truncated=True)
                return
            flush_size = max(2 * len(buffer), _CHUNK_BYTES)
    if buffer:
        yield build_chunk(len(buffer))


def _as_text(data: bytes) -> str:
    """Decode as UTF-8. Null bytes are stripped from likely UTF-16/32 (either byte order) to expose its ASCII."""
    is_wide = 3 * data.count(0) > len(data) > 8 and not _find_decompressor(data)
    return (data.replace(b"\0", b"") if is_wide else data).decode(
        errors="surrogateescape"
    )


def _as_bytes(text: str) -> bytes:
    try:
        return text.encode(errors="surrogateescape")
    except UnicodeEncodeError:
        return text.encode(errors="replace")
