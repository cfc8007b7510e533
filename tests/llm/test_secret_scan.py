"""All credentials in these tests are fake."""

import base64
import bz2
import gzip
import hashlib
import json
import lzma
import random
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, random_text
from tests.support import assert_same_rows, collect_rows, collect_column
from tripmart.llm import secret_scan
from tripmart.llm.encodings import SpanMapping
from tripmart.llm.queries import secret_spans
from tripmart.llm.secret_scan import find_secrets, redact_secrets

SECRET = "password = Tr0ub4dor+3"
KEY = "AKIA" + "MADEUP23" * 2


def b64(data: str | bytes) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def collect_findings(documents):
    result = find_secrets(documents).orderBy("doc_id").select("text", "secrets")
    return [
        [
            (span["kind"], text[span["start"] : span["end"]], *span["layers"])
            for span in spans
        ]
        for text, spans in collect_rows(result)
    ]


def base_spans_by_hand(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_base_spans_match_reference_regexes(spark, texts, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "AKIA",
        "ABCD1234",
        "0123456789abcdef",
    ]
    fragments += ["😀é", "\n", "%3D"]
    values = [None, "", *("".join(rng.choices(fragments, k=40)) for _ in range(400))]
    texts(*values).write.parquet(str(tmp_path / "documents.parquet"))
    result = secret_spans(spark, str(tmp_path))
    expected = [
        (
            doc_id,
            *(
                sum(span.startswith(kind) for span in spans)
                for kind in ("assign", "access", "hex")
            ),
            digest,
        )
        for doc_id, spans in enumerate(map(base_spans_by_hand, values))
        for digest in [hashlib.sha256(",".join(spans).encode()).hexdigest()]
    ]
    assert_same_rows(result.drop("spans"), expected)
    for doc_id, spans in collect_rows(result.select("doc_id", "spans")):
        assert [
            span for span in spans.split(",") if span and "encoded" not in span
        ] == base_spans_by_hand(values[doc_id])


def test_query_assignment_span_starts_at_keyword_even_in_long_text(
    spark, texts, tmp_path
):
    values = [f"é token = '{'ab12' * 8}' secret:{KEY}", "é " * 4_000_000 + SECRET]
    texts(*values).write.parquet(str(tmp_path / "documents.parquet"))
    short_text_spans = "assign:2:43,hex:11:43,assign:45:72,access:52:72"
    long_text_spans = "assign:8000000:8000022"
    assert collect_rows(secret_spans(spark, str(tmp_path)).orderBy("doc_id")) == [
        (
            0,
            2,
            1,
            1,
            hashlib.sha256(short_text_spans.encode()).hexdigest(),
            short_text_spans,
        ),
        (
            1,
            1,
            0,
            0,
            hashlib.sha256(long_text_spans.encode()).hexdigest(),
            long_text_spans,
        ),
    ]


def test_decodes_escapes_and_maps_spans_to_source_offsets(texts):
    escaped = "".join(f"\\u{ord(char):04x}" for char in KEY)
    fullwidth = "".join(chr(ord(char) + 0xFEE0) for char in KEY)
    findings = collect_findings(
        texts(
            f"é😀\nsee {quote(quote(SECRET))} now",
            f"x {escaped} y",
            f"x {fullwidth} y",
            "to\N{ZERO WIDTH SPACE}ken&#61;abcdefgh!",
            "token=abcdefgh and 100%25",
        )
    )
    assert findings == [
        [("assign", "Tr0ub4dor%252B3", "url", "url")],
        [("access", escaped, "unicode")],
        [("access", fullwidth, "unicode")],
        [("assign", "abcdefgh", "unicode")],
        [("assign", "abcdefgh")],
    ]


def test_decodes_nested_encodings_and_reports_full_payload_span(texts):
    compressors = {
        "gzip": gzip.compress,
        "zlib": zlib.compress,
        "bzip2": bz2.compress,
        "xz": lzma.compress,
    }
    compressors["zstd"] = zstandard.compress
    payloads = {
        ("base64", name): b64(compress(f"{random_text(1, 200)} {SECRET} ".encode()))
        for name, compress in compressors.items()
    }
    payloads["base64",] = "prefix_" + b64(SECRET.encode("utf-16-le"))
    payloads[("base64",) * 2] = (
        base64.encodebytes(b64("x " * 50 + SECRET).encode()).decode().strip()
    )
    payloads["url", "base64", "gzip", "base64", "url"] = (
        "%48" + quote(b64(gzip.compress(b64(quote(SECRET)).encode())))[1:]
    )
    findings = collect_findings(
        texts(*(f"é {payload} ." for payload in payloads.values()))
    )
    assert findings == [
        [("assign", payload, *layers)] for layers, payload in payloads.items()
    ]


def test_decodes_line_wrapped_base64_regardless_of_last_line_length(texts):
    compressed = [
        gzip.compress(f"{'.' * length} {SECRET}".encode(), compresslevel=0)
        for length in range(100, 160)
    ]
    payloads = [base64.encodebytes(data).decode().strip() for data in compressed]
    assert [
        [hit[:2] for hit in hits] for hits in collect_findings(texts(*payloads))
    ] == [[("assign", payload)] for payload in payloads]


def test_reports_decompression_bomb_and_partially_decodes_truncated_stream(texts):
    bomb = b64(bz2.compress(b"~" * 40_000_000))
    truncated = b64(
        gzip.compress(f"{SECRET} {random.Random(1).randbytes(40)}".encode())[:-12]
    )
    assert collect_findings(texts(bomb, truncated)) == [
        [("undecoded", bomb, "base64", "bzip2")],
        [("assign", truncated, "base64", "gzip")],
    ]


@pytest.mark.parametrize(
    ("width", "line_break"), [(76, "\n    "), (40, "\n"), (50, "\r\n\t"), (16, "\n  ")]
)
def test_decodes_base64_with_short_or_indented_lines(texts, width, line_break):
    encoded = [
        b64(gzip.compress(f"{random_text(length, length)} {SECRET}".encode()))
        for length in range(60)
    ]
    payloads = [
        line_break.join(re.findall(f"[^=]{{1,{width}}}=*", value)) for value in encoded
    ]
    findings = collect_findings(
        texts(*(f"data: |{line_break}{payload}\nnext: 1" for payload in payloads))
    )
    assert all(
        ("assign", payload) in [hit[:2] for hit in hits]
        for payload, hits in zip(payloads, findings)
    )


def test_decodes_unrelated_payloads_on_adjacent_lines_separately(texts):
    noise = b64(random.Random(1).randbytes(90))[:-1]
    uncompressed = b64(SECRET)
    compressed = b64(gzip.compress(KEY.encode() * 9))
    findings = collect_findings(
        texts(f"{noise}\n{uncompressed}", f"{noise}\n{compressed}")
    )
    assert ("assign", uncompressed, "base64") in findings[0] and findings[1] == [
        ("access", compressed, "base64", "gzip")
    ]


def test_decodes_form_fields_and_nested_json(texts):
    nested = json.dumps({"body": json.dumps({"password": "Tr0ub4dor3"})})
    findings = collect_findings(
        texts(quote_plus('password = "Tr0ub4dor+3"'), nested, json.dumps(nested))
    )
    assert findings == [
        [("assign", "Tr0ub4dor%2B3", "form")],
        [("assign", "Tr0ub4dor3", "unicode")],
        [("assign", "Tr0ub4dor3", "unicode", "unicode")],
    ]


def test_large_blob_is_fully_scanned_and_decompression_bomb_does_not_mask_other_findings(
    texts,
):
    content = b" " * 40_000_000 + SECRET.encode()
    double_encoded = b64(b64(SECRET))
    blob = b64(gzip.compress(content))
    bomb = b64(bz2.compress(content))
    assert collect_findings(
        texts(f"{blob} {double_encoded}", f"{bomb} {double_encoded}")
    ) == [
        [
            ("assign", blob, "base64", "gzip"),
            ("assign", double_encoded, "base64", "base64"),
        ],
        [
            ("undecoded", bomb, "base64", "bzip2"),
            ("assign", double_encoded, "base64", "base64"),
        ],
    ]
    assert collect_column(
        find_secrets(texts(bomb), max_unfolded=None), "secrets.kind"
    ) == [["assign"]]


def test_decodes_nested_payload_across_chunk_boundary(texts):
    inner_payload = base64.encodebytes(
        gzip.compress(f"{random_text(1, 90_000)} {SECRET}".encode())
    )
    payload = b64(gzip.compress(b"~ " * 1_000_000 + inner_payload + b" ~" * 1000))
    assert collect_findings(texts(payload)) == [
        [("assign", payload, "base64", "gzip", "base64", "gzip")]
    ]


def test_decodes_escapes_in_long_line_without_copying_entire_line():
    text = (
        f"{random_text(1, 50_000)} token%{'25' * 20}3Dabcdefgh {random_text(2, 50_000)}"
    )
    _, *layers = secret_scan._iter_decoded_layers(
        text, secret_scan.SECRET_RULES, max_unfolded=0
    )
    assert (
        "token=abcdefgh" in layers[20].text
        and sum(len(layer.text) for layer in layers) < 30_000
    )


def test_redaction_preserves_columns_that_collide_with_temporary_column_name(texts):
    documents = texts(SECRET).selectExpr("text", "1 AS redacted", "2 AS _redacted")
    assert collect_rows(redact_secrets(documents)) == [("password = [SECRET]", 1, 2, 1)]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    def decode_to_self(layer, _):
        yield layer.child(
            "loop", layer.text, [SpanMapping(0, 0, len(layer.text), False)]
        )

    monkeypatch.setattr(secret_scan, "inner_layers", decode_to_self)
    assert secret_scan._scan("nothing here", [], max_unfolded=10**12) == []


def test_redaction_merges_overlapping_findings_and_preserves_other_text(texts):
    values = [
        f'é token = "{"ab12" * 10}" {b64(SECRET)}!',
        None,
        "Donaudampfschifffahrt 50% &amp; more",
    ]
    redacted = redact_secrets(texts(*values)).orderBy("doc_id")
    expected = [('é token = "[SECRET]" [SECRET]!', 3), (None, 0), (values[2], 0)]
    assert collect_rows(redacted.select("text", "n_secrets")) == expected


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_edge_case_rows_are_unchanged(awkward, no_documents, operator):
    assert_same_rows(
        operator(awkward).select("doc_id", "text", "source"), EDGE_CASE_DOCUMENTS
    )
    assert not any(collect_column(find_secrets(awkward), "secrets"))
    assert operator(no_documents).count() == 0
