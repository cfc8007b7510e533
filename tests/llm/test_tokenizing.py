import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripmart.llm import tokenizing
from tripmart.llm.tasks import tokenizer_path
from tripmart.llm.tokenizing import TextEncoder

TOKENIZER_FILE = "word_bpe_49k.json"
TOKENIZER = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
ENCODER = TextEncoder(TOKENIZER_FILE, 1)

# Synthetic fragments covering case folding, combining marks, punctuation, digits, unusual whitespace and special tokens.
TEXT_FRAGMENTS = [
    *"abeSTÉéßÿñÀÞİΣ中.,!'-1 \n\t\u00a0\u0301\x1c",
    "'s",
    "ción",
    "the",
    "</w>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    | st.text(max_size=20),
    max_size=8,
)


def assert_same_ids(encoder, tokenizer, texts):
    actual = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()))
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


@given(TEXTS.filter(len))
@settings(max_examples=300, deadline=None)
def test_token_ids_match_tokenizer_regardless_of_cache_state(texts):
    assert_same_ids(ENCODER, TOKENIZER, texts)


@pytest.mark.parametrize(
    "limit", ["_CACHE_SLOTS", "_CACHED_WORDS", "_CACHED_BYTES", "_WORDS_AT_ONCE"]
)
def test_small_cache_limits_do_not_affect_token_ids(monkeypatch, limit):
    monkeypatch.setattr(tokenizing, limit, 7)
    encoder = TextEncoder(TOKENIZER_FILE, 1)
    rng = np.random.default_rng(0)
    for size in range(1, 40):
        assert_same_ids(
            encoder,
            TOKENIZER,
            ["".join(rng.choice(TEXT_FRAGMENTS, 3 * size)), "", "the The, ción"],
        )


def test_token_ids_match_when_pre_tokenizer_splits_within_words(tmp_path):
    config = json.loads(TOKENIZER.to_str())
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {
        "Regex": r"\p{L}{1,3}|[^\s\p{L}]"
    }
    (path := tmp_path / "short_runs.json").write_text(json.dumps(config))
    assert_same_ids(
        TextEncoder(str(path), 1),
        Tokenizer.from_file(str(path)),
        ["Understanding añoranzas, fully"],
    )
