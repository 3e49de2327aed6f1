"""Tests for license rules on realistic statements and base phrase matching against brute force."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carrylens.llm.licenses import (
    LicenseScanner,
    LicenseRule,
    load_built_in_rules,
    scan_licenses,
)
from carrylens.llm.queries import license_scan
from carrylens.llm.tables import read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower_ascii,
    table,
    with_conflicting_columns,
)
from tests.rows import values

LICENSE_STATEMENTS = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Dual licensed under MIT or Apache-2.0.": ["mit", "apache-2.0"],
    "See the GNU Lesser General Public License for details.": ["lgpl"],
    "the GNU Affero General Public License, v3": ["agpl-3.0"],
    "under the terms of the GNU General Public License as published by\n"
    " * the Free Software Foundation; either version 3 of the License": ["gpl-3.0"],
    "Photo: CC BY-NC-SA 4.0. Text: CC BY 2.0.": ["cc-by-nc-sa", "cc-by"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "under a Creative Commons Attribution-ShareAlike License": ["cc-by-sa"],
    "Copyright (c) 2021 Somebody. Tous droits réservés.": ["copyright", "reserved"],
    "This file is not licensed under the GNU General Public License.": [],
    "This picture is not in the public domain.": [],
    "Er kommt mit Lizenz vom MIT, and the general public had reserved seats.": [],
}


@pytest.mark.parametrize(("text", "labels"), LICENSE_STATEMENTS.items())
def test_detects_licenses_in_statements(text, labels):
    _, _, detections, _ = LicenseScanner(load_built_in_rules()).scan(text)
    assert [detection.label for detection in detections] == labels


def test_overlaps_resolve_by_containment_then_priority_then_order():
    scanner = LicenseScanner(
        [
            LicenseRule("inner", ("b",), "b", 0.9),
            LicenseRule("left", ("a",), "a b c", 0.2),
            LicenseRule("right", ("d",), "c d", 0.5),
            LicenseRule("same", ("d",), "c d", 0.5),
        ]
    )
    assert scanner.scan("a b c")[2:] == ([("left", 0, 3, 0.2)], pytest.approx(0.2))
    assert scanner.scan("b, a b c d")[2:] == (
        [("inner", 0, 1, 0.9), ("right", 3, 5, 0.5)],
        0.95,
    )


def test_keyword_prefilter_has_no_false_negatives():
    rules = load_built_in_rules()
    assert len(rules) > 250
    for rule in rules:

        @settings(max_examples=15, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(keywords, match):
            assert set(keywords) & set(match.split(" "))

        assert_contains_keyword(rule.keywords)


def reference_base_report(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    matches = {
        start: label
        for phrase, label in phrases.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    }
    position_bounds = (min(matches, default=None), max(matches, default=None))
    return (
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def test_base_phrases_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "All rights",
        "reserved",
        "general_public",
        "LICENSE",
        "é",
        "7",
        "\u00a0",
    ]
    texts = [
        "".join(rng.choices(fragments + [*" -\n.  "] * 2, k=200)) for _ in range(300)
    ]
    texts += ["cc by " * 50_000, *EDGE_CASE_TEXTS, *LICENSE_STATEMENTS]
    texts += values(read_table(spark, sample_dir, "documents"), "text")
    rows = [(n or None, text, None, None) for n, text in enumerate(texts)]
    rows += rows[:5]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "base labels score n_words"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    actual = values(license_scan(spark, str(tmp_path)))
    expected = [(doc_id, *reference_base_report(text)) for doc_id, text, *_ in rows]
    assert sorted((row[:6] for row in actual), key=str) == sorted(expected, key=str)
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 < score <= 1 if labels else score == 0
    assert scan_licenses(docs.limit(0)).collect() == []
