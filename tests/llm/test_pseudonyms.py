"""All numbers, dates and addresses in these tests are synthetic or published test values."""

import hashlib
import ipaddress
import re
import string
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, random_text
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    sample_data_dir,
    collect_column,
)
from tripmart.llm.feistel import Feistel
from tripmart.llm.pseudonyms import pseudonymize, restore
from tripmart.llm.queries import PSEUDONYM_KEY_ENV_VAR, pseudonymous_documents
from tripmart.sources.datasets import read_table

PII_SAMPLES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["078-05-1120"],
    "ipv4": ["192.0.2.17"],
    "date": [
        "2020-02-29",
        "29.02.2020",
        "02/29/2020",
        "February 29, 2020",
        "29 February 2020",
    ],
    "phone": ["+1 (017) 555-7713", "017-555-7713", "+49 30 901820", "+442079460000"],
    "email": ["Jürgen.Muster42@mail.example.com", "ié.7@example.org"],
}


def pseudonymize_texts(documents, key="one key"):
    return collect_column(pseudonymize(documents, key).orderBy("doc_id"), "text")


@pytest.fixture
def pseudonyms(texts):
    values = [value for samples in PII_SAMPLES.values() for value in samples]
    return dict(zip(values, pseudonymize_texts(texts(*values))))


def test_feistel_network_is_an_invertible_permutation(spark):
    domain = spark.range(3 * 7 * 5).select(
        F.expr("array(id % 3, id DIV 3 % 7, id DIV 21)").alias("plain")
    )
    radices, tweak = F.lit([3, 7, 5]), F.lit("t")
    encrypted = domain.withColumn(
        "hidden", Feistel(F.lit("k")).permute(F.col("plain"), radices, tweak)
    )
    decrypted = (
        Feistel(F.lit("k"), inverse=True)
        .permute(F.col("hidden"), radices, tweak)
        .alias("back")
    )
    plaintext, encrypted, decrypted = zip(
        *collect_rows(encrypted.select("*", decrypted))
    )
    assert (
        sorted(encrypted) == sorted(plaintext)
        and decrypted == plaintext
        and sum(map(list.__eq__, plaintext, encrypted)) < 8
    )


def test_pseudonyms_are_valid_and_preserve_format(pseudonyms):
    def get_pseudonym_digits(value):
        return re.sub(r"\D", "", pseudonyms[value])

    assert all(pseudonym != original for original, pseudonym in pseudonyms.items())
    for value in [*PII_SAMPLES["card"], *PII_SAMPLES["ssn"], *PII_SAMPLES["phone"]]:
        assert re.sub(r"\d", "0", pseudonyms[value]) == re.sub(r"\d", "0", value)
    for value in PII_SAMPLES["card"]:
        assert (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(get_pseudonym_digits(value)[::-1])
            )
            % 10
            == 0
        )
    for iban in (pseudonyms[value].replace(" ", "") for value in PII_SAMPLES["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert ipaddress.ip_address(pseudonyms["192.0.2.17"])
    assert re.fullmatch(
        r"[A-Z][ø-ÿ][a-z]{4}\.[A-Z][a-z]{5}\d\d@mail\.example\.com",
        pseudonyms[PII_SAMPLES["email"][0]],
    )

    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    (day,) = {
        datetime.strptime(pseudonyms[value], fmt).date()
        for value, fmt in zip(PII_SAMPLES["date"], date_formats)
    }
    assert date(1900, 1, 1) <= day <= date(2099, 12, 31)
    assert get_pseudonym_digits("4111111111111111") == get_pseudonym_digits(
        "4111 1111 1111 1111"
    )
    assert get_pseudonym_digits("+1 (017) 555-7713")[1:] == get_pseudonym_digits(
        "017-555-7713"
    )


def test_pseudonyms_are_consistent_across_documents_and_reversible_with_key(
    texts, pseudonyms
):
    def embed_in_text(values):
        return "Sée " + " and (".join(f"{value}." for value in values) + "\nend"

    documents = texts(embed_in_text(pseudonyms))
    pseudonymized = pseudonymize(documents, "one key")
    expected = (
        embed_in_text(pseudonyms.values()),
        len(pseudonyms),
        sorted(PII_SAMPLES),
    )
    assert collect_rows(pseudonymized.select("text", "n_pseudonyms", "pii_kinds")) == [
        expected
    ]
    assert collect_column(restore(pseudonymized, "one key"), "text") == [
        embed_in_text(pseudonyms)
    ]
    assert pseudonymize_texts(documents, "another key") != [expected[0]]


def test_adjacent_values_are_pseudonymized_independently(texts):
    values = [
        "+1 (017) 555-7713",
        "192.0.2.17",
        "4111111111111111",
        "5500005555555559",
        "was.91@mail6.example.com",
    ]
    combined, *individual = pseudonymize_texts(texts(" ".join(values), *values))
    assert combined == " ".join(individual)


def test_invalid_values_are_unchanged(texts):
    text = "4111111111111112 666-12-3456 256.1.1.1 1.2.3.4.5 2021-02-29 DE00370400440532013000 v4.0 x4111111111111111"
    assert collect_rows(
        pseudonymize(texts(text), "k").select("text", "n_pseudonyms")
    ) == [(text, 0)]


def test_edge_case_rows_are_unchanged_and_plan_has_no_python_udf_or_shuffle(
    awkward, no_documents, texts
):
    expected = [(*row, 0) for row in EDGE_CASE_DOCUMENTS]
    assert_same_rows(
        pseudonymize(awkward, "k").select("doc_id", "text", "source", "n_pseudonyms"),
        expected,
    )
    assert pseudonymize(no_documents, "k").count() == 0
    assert not re.search(
        "Python|Arrow|Exchange", physical_plan(pseudonymize(texts("1"), "k"))
    )


def test_detects_pii_in_common_contexts_and_long_text(texts):
    cases = [
        ("1-{}x12", ["212-555-0147"]),
        ("{}T10:00:00", ["2020-02-29"]),
        ("卡号{}。邮箱{}谢谢", ["4111111111111111", "li@example.com"]),
        ("{}-{}", ["192.0.2.1", "192.0.2.9"]),
        ("{}-{}", ["01.02.2020", "05.02.2020"]),
        ("{} BIC", ["BE68 5390 0754 7034"]),
        (f"{{}} {random_text(1, 100_000)} {{}}", ["078-05-1120", "li@example.com"]),
    ]
    spaced_values = ["FR14 2004 1010 0505 0001 3M02 606", "6011 0000 0000 0000 001"]
    originals = [template.format(*values) for template, values in cases] + [
        "4111 1111 1111 1111 123"
    ]
    originals += [
        *(value for _, values in cases for value in values),
        *spaced_values,
        *(value.replace(" ", "") for value in spaced_values),
    ]
    pseudonymized = pseudonymize_texts(texts(*originals))
    mapping = dict(zip(originals, pseudonymized))
    assert all(mapping[text] != text for text in originals)
    assert pseudonymized[: len(cases)] == [
        template.format(*map(mapping.get, values)) for template, values in cases
    ]
    assert all(
        mapping[value].replace(" ", "") == mapping[value.replace(" ", "")]
        for value in spaced_values
    )
    assert (
        mapping["4111 1111 1111 1111 123"].replace(" ", "")[:16]
        == mapping["4111111111111111"]
    )
    assert (
        collect_column(
            restore(texts(*pseudonymized), "one key").orderBy("doc_id"), "text"
        )
        == originals
    )


def reference_feistel(values, radices, tweak):
    def hash_parts(*parts):
        return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()

    for round_index in range(10):
        seed = hash_parts(
            "one key", tweak, radices, round_index, values[1 - round_index % 2 :: 2]
        )
        for position in range(round_index % 2, len(values), 2):
            values[position] = (
                values[position] + int(hash_parts(seed, position)[:15], 16)
            ) % radices[position]
    return values


def pseudonym_by_hand(match):
    def encrypt(text, tweak):
        charsets = [
            "àáâãäåæçèéêëìíîïðñòóôõö",
            "øùúûüýþÿ",
            "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖ",
            "ØÙÚÛÜÝÞß",
        ]
        charsets += [string.digits, string.ascii_lowercase, string.ascii_uppercase]
        alphabets = [
            next((charset for charset in charsets if char in charset), char)
            for char in text
        ]
        indices = reference_feistel(
            list(map(str.index, alphabets, text)), list(map(len, alphabets)), tweak
        )
        return "".join(alphabet[index] for alphabet, index in zip(alphabets, indices))

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    digits = re.sub(r"\D", "", match[0])
    template = re.sub(r"\d", "{}", match[0])
    if match["email"]:
        local_part, domain = match[0].split("@")
        return f"{encrypt(local_part, domain.lower())}@{domain}"
    if match["address"]:
        return ".".join(
            map(
                str,
                reference_feistel(
                    list(map(int, match[0].split("."))), [256] * 4, "ipv4"
                ),
            )
        )
    if match["phone"]:
        return template.format(*digits[:-10], *encrypt(digits[-10:], "phone"))
    payload = digits[0] + encrypt(digits[1:-1], f"card{digits[0]}")
    card = next(
        payload + check_digit
        for check_digit in string.digits
        if is_luhn_valid(payload + check_digit)
    )
    return template.format(*card) if is_luhn_valid(digits) else match[0]


def test_query_requires_key_and_matches_python_reference(spark, monkeypatch):
    data_dir = sample_data_dir("sf0.01")
    monkeypatch.delenv(PSEUDONYM_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret key"):
        pseudonymous_documents(spark, data_dir)

    monkeypatch.setenv(PSEUDONYM_KEY_ENV_VAR, "one key")
    pii_pattern = re.compile(
        r"(?P<email>\b\w[\w.]*@[\w.]*\w)|(?P<address>\b\d+(?:\.\d+){3})|\b\d{4}(?:[ -]?\d{4}){3}\b"
        r"|(?P<phone>(?:\+1 )?(?:\(\d{3}\) |\d{3}-)\d{3}-\d{4})"
    )
    original_rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, pii_pattern.sub(pseudonym_by_hand, text))
        for doc_id, text in original_rows
    ]
    assert len(set(expected) - set(original_rows)) > 20
    assert_same_rows(
        pseudonymous_documents(spark, data_dir).select("doc_id", "text"), expected
    )
