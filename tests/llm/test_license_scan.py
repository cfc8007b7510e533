import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, ASCII_LOWERCASE_TABLE
from tests.support import assert_same_rows, collect_rows, collect_column
from tripmart.llm.license_rules import LICENSE_RULES, LicenseRule
from tripmart.llm.license_scan import required_keyword, scan_licenses
from tripmart.llm.queries import license_labels

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
    "Copyright (c) 2020 Nobody. ALL RIGHTS\nRESERVED.": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "Er kommt mit dem Zug; submit license plates by acc bypass.": [],
}


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def test_most_specific_rule_determines_license(texts):
    assert collect_column(
        scan_licenses(texts(*NOTICES)).orderBy("doc_id"), "licenses"
    ) == list(NOTICES.values())


def test_prefilter_has_no_false_negatives(texts):
    doc_texts = [
        *NOTICES,
        *(re.sub(r"\(\?:|[()?\\]|\|[^)]*", "", rule.pattern) for rule in LICENSE_RULES),
    ]
    expected = [
        {
            rule_index
            for rule_index, rule in enumerate(LICENSE_RULES)
            if re.search(f" (?:{rule.pattern}) ", f" {normalized} ")
        }
        for normalized in (" ".join(words_of(text)) for text in doc_texts)
    ]
    actual = collect_column(
        scan_licenses(texts(*doc_texts)).orderBy("doc_id"), "detections.rule"
    )
    assert list(map(set, actual)) == expected and len(set().union(*expected)) > 150


def test_priority_and_containment_resolve_overlaps(texts):
    rules = [
        LicenseRule("inner", 50, "b c"),
        LicenseRule("outer", 50, "a b c"),
        LicenseRule("twin", 50, "a b c"),
        LicenseRule("astride", 50, "c d"),
        LicenseRule("weak", 10, "d e f g"),
        LicenseRule("apart", 10, "g"),
    ]
    text = "é😀 A,b;C d e f g"
    result = scan_licenses(texts(text), rules).first()
    assert (result.licenses, result.license_score) == (
        ["apart", "astride", "outer"],
        0.5,
    )
    assert [
        (text[hit.start : hit.end], hit.word)
        for hit in result.detections
        if hit.label == "outer"
    ] == [("A,b;C", 1)]


def test_counts_base_phrases_at_any_position(spark, texts, tmp_path):
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    rng = random.Random(1)
    fragments = [
        "CC",
        "cc",
        "by",
        "nc",
        "lesser",
        "General public",
        "license",
        "all_rights",
        "reserved",
        "é",
        "3",
    ]
    doc_texts = [
        None,
        *(
            "".join(
                fragment + rng.choice(" -\n.é ")
                for fragment in rng.choices(fragments, k=40)
            )
            for _ in range(200)
        ),
    ]
    texts(*doc_texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, words in enumerate(map(words_of, doc_texts)):
        hits = [
            (i, phrase)
            for i in range(len(words))
            for phrase in phrase_labels
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in hits]
        labels = ",".join(sorted({phrase_labels[phrase] for _, phrase in hits}))
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    result_df = license_labels(spark, str(tmp_path))
    assert_same_rows(result_df.select(result_df.columns[:6]), expected)
    for base_labels, labels in collect_rows(result_df.select("base_labels", "labels")):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))


def test_edge_case_documents_have_no_license(awkward, no_documents):
    expected = [
        (doc_id, len(words_of(text)), 0.0) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        scan_licenses(awkward).select("doc_id", "n_words", "license_score"), expected
    )
    assert scan_licenses(no_documents).count() == 0


def test_required_keyword_returns_literal_present_in_every_match():
    assert (
        required_keyword(r"(?:very long option )?licen[cs]ed? under terms?")
        == " under term"
    )
    with pytest.raises(ValueError, match="no literal"):
        required_keyword("this|that")
