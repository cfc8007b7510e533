"""Encode texts as token ids with a pretrained tokenizer, caching the ids of frequent words."""

import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tripmart.llm.tasks import tokenizer_path
from tripmart.llm.words import Words, lengths_to_offsets, hash_words

_CACHED_WORDS = 1 << 21
_CACHED_BYTES = 24 << 20
_CACHE_SLOTS = 1 << 22
_WORDS_AT_ONCE = 1000

# A plain word is Latin-1 letters (unaffected by normalization) with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,:;!?#$%&*"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_LETTERS_ONLY_PATTERN = f"^[{_LETTERS}]+$"


class TextEncoder:
    """Encodes each text as packed token ids of type `dtype`, terminated by `end_id`.

    The tokenizer definition is serialized with the encoder, so executors need no access to the file.
    Each fast path is enabled only if it produces the same ids as the tokenizer on probe inputs.
    """

    def __init__(self, file: str, end_id: int):
        self._definition = Path(tokenizer_path(file)).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        self.n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()

        def encodes_same_as(text: str, *parts: str) -> bool:
            text_ids, *part_ids = (
                tokenizer.encode(s, add_special_tokens=False).ids
                for s in (text, *parts)
            )
            return text_ids == [token_id for ids in part_ids for token_id in ids]

        # Check whether the tokenizer ignores whitespace between words, then case and spacing before punctuation.
        self._is_wordwise = encodes_same_as(
            " Two  words,\n\tit's 12 é", "Two", "words,", "it's", "12", "é"
        )
        self._is_folding = all(
            encodes_same_as(f"CafÉ{suffix}", "cafÉ", suffix)
            for suffix in [*_PUNCTUATION, _PUNCTUATION]
        )
        self._letters = (
            _LetterEncoder.suited_to(tokenizer, self.dtype)
            if self._is_wordwise
            else None
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache()

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._is_wordwise:
            return [
                ids + self._end
                for ids in _encode_texts(
                    self._tokenizer, texts.to_pylist(), self.dtype
                ).to_pylist()
            ]
        words = Words.of(texts)
        word_offsets, data = _get_offsets_and_data(
            self._ids_of(words.distinct).take(words.codes)
        )
        text_offsets = word_offsets[words.bounds].tolist()
        return [
            data[start:stop].tobytes() + self._end
            for start, stop in zip(text_offsets, text_offsets[1:])
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's ids. When equivalent, look up 'Word,' as 'word' and ',' to halve the vocabulary."""
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), self._is_folding
        )
        stems = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        ids = self._cache.ids_of(parts.dictionary, self._new_ids).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _new_ids(self, words: pa.Array) -> pa.Array:
        use_fast_path = pc.and_(
            pc.match_substring_regex(words, _LETTERS_ONLY_PATTERN),
            self._letters is not None,
        )
        chunks = [
            _encode_texts(self._tokenizer, batch, self.dtype)
            for batch in _batch_words(words.filter(pc.invert(use_fast_path)))
        ]
        chunks += [
            self._letters.encode(self._tokenizer, batch)
            for batch in _batch_words(words.filter(use_fast_path))
        ]
        return (
            pa.chunked_array(chunks, pa.binary())
            .combine_chunks()
            .take(np.argsort(pc.sort_indices(use_fast_path)))
        )


class _LetterEncoder:
    """Fast path that joins letter-only words into one text and passes it directly to the tokenizer's model.

    Normalization and pre-tokenization cost more than the merges, and for these words they reduce to a
    per-character mapping. The output is split back into words at end-of-word tokens.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        def normalize_letter(letter: str) -> str:
            normalized = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer
                else letter
            )
            return "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )

        self._spellings = [
            normalize_letter(char) if char in _LETTERS else char
            for char in map(chr, range(0x100))
        ]
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._dtype = dtype

    @classmethod
    def suited_to(
        cls, tokenizer: Tokenizer, dtype: np.dtype
    ) -> "_LetterEncoder | None":
        """Return an encoder, or None if the tokenizer has no end-of-word suffix or needs more than a character mapping."""
        if not tokenizer.pre_tokenizer or not getattr(
            tokenizer.model, "end_of_word_suffix", None
        ):
            return None
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe_words = [
            *_LETTERS,
            _LETTERS,
            _LETTERS[::-1],
            *(token for token in added_tokens if set(token) <= set(_LETTERS)),
        ]
        encoder = cls(tokenizer, dtype)
        return (
            encoder
            if encoder.encode(tokenizer, probe_words).equals(
                _encode_texts(tokenizer, probe_words, dtype)
            )
            else None
        )

    def encode(self, tokenizer: Tokenizer, words: list[str]) -> pa.Array:
        minimal_tokenizer = Tokenizer(tokenizer.model)
        minimal_tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
        (encoding,) = minimal_tokenizer.encode_batch_fast(
            [" ".join(words).translate(self._spellings)]
        )
        ids = np.array(encoding.ids, self._dtype)
        return _to_binary_array(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize, ids
        )


class _WordCache:
    """Direct-mapped cache of words to token ids in flat arrays. Lookups compare words to detect collisions.

    Frequent words tend to appear early, so entries are never evicted and a full cache accepts no new ones.
    """

    def __init__(self) -> None:
        self._entries = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = _ByteStringPool()
        self._ids = _ByteStringPool()

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        word_bytes = words.cast(pa.binary())
        slots = hash_words(word_bytes) % _CACHE_SLOTS
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), word_bytes)
        new_ids = encode(words.filter(is_miss))

        miss_mask = is_miss.to_numpy(zero_copy_only=False)
        is_free = entries[miss_mask] == 0
        words_to_cache = word_bytes.filter(is_miss).filter(is_free)
        ids_to_cache = new_ids.filter(is_free)
        if self._words.has_room(words_to_cache) and self._ids.has_room(ids_to_cache):
            self._entries[slots[miss_mask][is_free]] = self._words.extend(
                words_to_cache
            )
            self._ids.extend(ids_to_cache)
        return pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)


class _ByteStringPool:
    """Fixed-capacity, append-only pool of byte strings. Entry 0 is the empty string."""

    def __init__(self) -> None:
        self._bounds = np.zeros(_CACHED_WORDS + 1, np.int32)
        self._data = np.zeros(_CACHED_BYTES, np.uint8)
        self._size = 1

    def take(self, entries: np.ndarray) -> pa.Array:
        return _to_binary_array(self._bounds[: self._size + 1], self._data).take(
            entries
        )

    def has_room(self, values: pa.Array) -> bool:
        required_bytes = int(self._bounds[self._size]) + len(
            _get_offsets_and_data(values)[1]
        )
        return self._size + len(values) < len(self._bounds) and required_bytes <= len(
            self._data
        )

    def extend(self, values: pa.Array) -> np.ndarray:
        """Append the values and return their entry indices."""
        (offsets, data), start = _get_offsets_and_data(values), self._bounds[self._size]
        entries = self._size + np.arange(len(values))
        self._data[start : start + len(data)] = data
        self._bounds[entries + 1] = start + offsets[1:]
        self._size += len(values)
        return entries


def _batch_words(words: pa.Array) -> list[list[str]]:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    return [
        word_list[start : start + _WORDS_AT_ONCE]
        for start in range(0, len(word_list), _WORDS_AT_ONCE)
    ]


def _encode_texts(tokenizer: Tokenizer, texts: list[str], dtype: np.dtype) -> pa.Array:
    ids_per_text = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    ids = np.array([token_id for ids in ids_per_text for token_id in ids], dtype)
    return _to_binary_array(
        lengths_to_offsets([len(text_ids) for text_ids in ids_per_text]) * ids.itemsize,
        ids,
    )


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over `data`, split at the given byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a binary array, which must not be a slice of another."""
    if not len(values):
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    offsets = np.frombuffer(values.buffers()[1], np.int32, len(values) + 1)
    return offsets, np.frombuffer(values.buffers()[2], np.uint8, offsets[-1])
