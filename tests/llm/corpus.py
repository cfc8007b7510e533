"""Synthetic texts and edge-case rows that every operator must handle."""

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(ASCII_LOWERCASE_TABLE))


def random_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    """Generate `length` random alphabetic words, separated by spaces."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return " ".join(
        "".join(string.ascii_lowercase[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "One",
    "ÉCOLE école\xa0Straße İ 😀\x00\x1c #a$ <|endoftext|> Ünï, ÜNÏ!! İ, it's. a.b? ß%& <|ENDOFTEXT|>. ...",
    "a b\r\na b\r\n\n \n \na b\na b",
    "la " * 40,
    "x" * 5000,
    random_text(0, 30_000),
]
# Includes a duplicate row, a null id and a null source.
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, ["a", None, "B"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (20, random_text(1, 30), "a"),
    (20, random_text(1, 30), "a"),
    (None, random_text(2, 30), "a"),
]
