"""Tests for exact and fuzzy matching of license notices."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.licenses import (
    LICENSE_NOTICES,
    LicenseNotice,
    LicenseScanner,
    scan_licenses,
)
from lakeferry.llm.plans import BASE_PHRASES
from tests.llm.corpora import collect_by_id, generate_text, table

SCANNER = LicenseScanner(LICENSE_NOTICES, 10)
TEXT_FRAGMENTS = [
    *BASE_PHRASES,
    "under",
    "the",
    "MIT",
    "License",
    "cc",
    "by",
    "nc",
    "2",
    "é",
    "x",
    " ",
    " ",
    "-",
    "\n",
    "_",
]


def found(text):
    return [
        (label, text[start:end], edits)
        for label, _, _, start, end, edits, _ in SCANNER.scan(text.encode())[1]
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_exact_matching_finds_every_phrase_occurrence(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    n_words, matches = SCANNER.scan(text.encode())
    exact_matches = [
        (first_word, phrase)
        for _, phrase, first_word, _, _, edits, _ in matches
        if phrase in BASE_PHRASES and not edits
    ]
    assert n_words == len(words)
    assert exact_matches == [
        (first_word, phrase)
        for first_word in range(len(words))
        for phrase in BASE_PHRASES
        if words[first_word : first_word + len(phrase.split())] == phrase.split()
    ]


def test_finds_every_notice_within_max_edit_distance():
    rng = random.Random(10)
    phrase = "redistribution and use in source and binary forms"
    for _ in range(200):
        chars = list(phrase)
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(1, len(chars) - 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["q", "é", ""])
        assert [label for label, _, _ in found(f"kalo {''.join(chars)} mitu")] == [
            "bsd"
        ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_fuzzy_spans_match_brute_force_min_edit_distance():
    rng = random.Random(12)
    phrase = "for internal use only"
    scanner = LicenseScanner([LicenseNotice("internal", phrase)], 10)
    for _ in range(200):
        chars = list(phrase)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(1, len(chars) - 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["q", " ", ""])
        words = (
            f"{generate_text(rng, 2)} {''.join(chars)} {generate_text(rng, 2)}".split()
        )
        spans = (
            " ".join(words[start:end])
            for start, end in combinations(range(len(words) + 1), 2)
        )
        distances, text = {
            span: edit_distance(phrase, span) for span in spans
        }, " ".join(words)
        min_distance = min(distances.values())
        matches = [
            (distances[text[start:end]], edits)
            for *_, start, end, edits, _ in scanner.scan(text.encode())[1]
        ]
        assert matches == [(min_distance, min_distance)] * (min_distance <= 2)


@pytest.mark.parametrize(
    "text, label",
    [
        (
            "GNU General Public License as published by\n# the Free Software Foundation, either version 3 of",
            "gpl-3",
        ),
        (
            "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
            "lgpl",
        ),
        ("// SPDX-License-Identifier: MIT", "mit"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2"),
        ("a Creative Commons Attribution 4.0 International License", "cc-by"),
    ],
)
def test_standard_headers_match_only_expected_label(text, label):
    assert [actual_label for actual_label, _, _ in found(text)] == [label]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Ünd: released under the MIT Licence.", [("mit", "under the MIT Licence", 1)]),
        (
            "Apache  Lisense,\nVersion 2.0",
            [("apache-2", "Apache  Lisense,\nVersion 2", 1)],
        ),
        (
            "CC-BY-NC cc_by_nc",
            [("cc-by-nc", "CC-BY-NC", 0), ("cc-by-nc", "cc_by_nc", 0)],
        ),
        (
            "GNU General Public License, version 3",
            [("gpl-3", "GNU General Public License, version 3", 0)],
        ),
        ("under the MPL license", []),
        ("Apache License, Version 1.1", []),
        ("acc by nce", []),
    ],
)
def test_spans_index_original_text_and_license_names_require_exact_match(
    text, expected
):
    assert found(text) == expected


def test_scan_handles_edge_case_rows_and_custom_notices(spark):
    long_text = generate_text(random.Random(11), 200_000) + " for internal use onyl"
    docs = table(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (None, "For internal use only! " * 500),
            (2, ""),
        ],
    )
    scanned_df = scan_licenses(
        docs, [LicenseNotice("internal", "for internal use only")]
    )
    rows = collect_by_id(scanned_df)
    assert (
        scanned_df.count() == 5
        and [tuple(rows[n])[1:] for n in (1, 2)] == [(0, [])] * 2
    )
    assert [
        (match.first_word, match.end, match.edits) for match in rows[3].matches
    ] == [(200_000, len(long_text), 2)]
    assert [match.first_word for match in rows[None].matches] == list(range(0, 2000, 4))
    assert scan_licenses(docs.filter("false")).isEmpty()
