"""Detect licence notices in text, tolerating misspellings.

A notice that allows k edits is split into k + 1 seeds, so by the pigeonhole principle at least one seed matches
exactly. An Aho-Corasick automaton finds the seeds in a single pass, and only a small window around each hit is
verified with the ``regex`` library's fuzzy matching.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.llm.arrays import slice_batches
from lakeferry.llm.steps import id_and_text


class LicenseNotice(NamedTuple):
    """A phrase that identifies a licence. Numbers and upper-case words distinguish licences, so they allow no edits."""

    label: str
    phrase: str


# Phrases from the licences' standard notices.
LICENSE_NOTICES = (
    LicenseNotice("mit", "under the MIT license"),
    LicenseNotice(
        "mit",
        "permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT"),
    LicenseNotice("apache-2", "Apache License, Version 2"),
    LicenseNotice("apache-2", "apache.org/licenses/LICENSE-2.0"),
    LicenseNotice("apache-2", "SPDX-License-Identifier: APACHE-2.0"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("bsd", "SPDX-License-Identifier: BSD"),
    LicenseNotice("gpl-2", "GNU General Public License, version 2"),
    LicenseNotice(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    LicenseNotice("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseNotice("gpl-3", "GNU General Public License, version 3"),
    LicenseNotice(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    LicenseNotice("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseNotice("lgpl", "GNU Lesser General Public License"),
    LicenseNotice("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenseNotice("agpl", "GNU Affero General Public License"),
    LicenseNotice("agpl", "SPDX-License-Identifier: AGPL"),
    LicenseNotice("mpl-2", "Mozilla Public License, v. 2.0"),
    LicenseNotice("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
    LicenseNotice(
        "unlicense", "free and unencumbered software released into the public domain"
    ),
    LicenseNotice("cc0", "CC0 1.0"),
    LicenseNotice("cc-by", "CC BY 4.0"),
    LicenseNotice("cc-by", "Creative Commons Attribution 3.0"),
    LicenseNotice("cc-by", "Creative Commons Attribution 4.0"),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-nd", "CC BY-ND"),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("all-rights-reserved", "all rights reserved"),
)

SCAN_SCHEMA = """doc_id long, n_words long, matches array<struct<
    label string, phrase string, first_word long, start long, end long, edits int, similarity double>>"""

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class LicenseMatch(NamedTuple):
    start: int
    end: int
    edits: int
    notice: int


class LicenseScanner:
    """Match licence notices against text normalised to lower-case words with a single space around each."""

    def __init__(self, notices: Sequence[LicenseNotice], characters_per_edit: int):
        self._labels = [notice.label for notice in notices]
        notice_words = [_WORD_PATTERN.findall(notice.phrase) for notice in notices]
        self._phrases = [
            " ".join(words).encode().lower().decode() for words in notice_words
        ]
        self._fixed = [
            {word.lower() for word in words if word.isupper() or word.isdigit()}
            for words in notice_words
        ]
        self._budgets = [len(phrase) // characters_per_edit for phrase in self._phrases]
        self._patterns = [
            regex.compile(
                f" ((?:{regex.escape(phrase)}){{e<={max_edits}}}) ", regex.BESTMATCH
            )
            for phrase, max_edits in zip(self._phrases, self._budgets)
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, (phrase, max_edits) in enumerate(
            zip(self._phrases, self._budgets)
        ):
            boundaries = [
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end - 1)]
                )
        self._seeds.make_automaton()

    def scan(self, raw: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the matches, ordered by position in the text."""
        words = raw.translate(_CASE_FOLD_TABLE).split()
        text = b" ".join([b"", *words, b""]).decode(errors="replace")
        hits = self._seeds.iter(text) if self._phrases else ()
        candidates = {
            (notice_idx, hit_end - offset)
            for hit_end, entries in hits
            for notice_idx, offset in entries
        }
        matches = sorted(
            _resolve_overlapping_matches(
                filter(
                    None, (self._verify(text, *candidate) for candidate in candidates)
                )
            )
        )
        return len(words), list(self._described(matches, text, raw))

    def _verify(self, text: str, notice_idx: int, start: int) -> LicenseMatch | None:
        """Return the best whole-word match of a notice near the start offset implied by a seed hit, if any."""
        phrase = self._phrases[notice_idx]
        max_edits = self._budgets[notice_idx]
        if start > 0 and text.startswith(f" {phrase} ", start - 1):
            return LicenseMatch(start, start + len(phrase), 0, notice_idx)
        match = self._patterns[notice_idx].search(
            text, max(start - max_edits - 1, 0), start + len(phrase) + max_edits + 1
        )
        if (
            not match
            or match[1] != match[1].strip(" ")
            or not self._fixed[notice_idx] <= set(match[1].split(" "))
        ):
            return None
        return LicenseMatch(*match.span(1), sum(match.fuzzy_counts), notice_idx)

    def _described(
        self, matches: list[LicenseMatch], text: str, raw: bytes
    ) -> Iterator[tuple]:
        spans = (
            [
                word.span()
                for word in _WORD_PATTERN.finditer(raw.decode(errors="replace"))
            ]
            if matches
            else []
        )
        first_word, prev_start = -1, 0
        for start, end, edits, notice_idx in matches:
            first_word = first_word + text.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + text.count(" ", start, end)
            phrase = self._phrases[notice_idx]
            location = first_word, spans[first_word][0], spans[last_word][1]
            yield self._labels[notice_idx], phrase, *location, edits, 1 - edits / len(
                phrase
            )


def _resolve_overlapping_matches(matches: Iterable[LicenseMatch]) -> list[LicenseMatch]:
    """Among overlapping matches of the same notice, keep the one with the fewest edits. Keep all exact matches."""
    resolved: list[LicenseMatch] = []
    for match in sorted(set(matches), key=lambda match: (match.notice, match)):
        prev = resolved[-1] if resolved else None
        if (
            not prev
            or prev.notice != match.notice
            or prev.end <= match.start
            or prev.edits == match.edits == 0
        ):
            resolved.append(match)
        elif match.edits < prev.edits:
            resolved[-1] = match
    return resolved


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    *,
    characters_per_edit: int = 10,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all licence ``matches`` for each row, in one scan and without a shuffle.

    Each match holds the notice's ``label`` and normalised ``phrase``, the index of its ``first_word``, its ``start``
    and exclusive ``end`` character offsets in the original text, the number of ``edits`` and a ``similarity`` from
    0 to 1. Differences in ASCII case, punctuation and line breaks do not count as edits. Null and empty texts have no
    words and no matches. Null and duplicate ids pass through, and other columns are ignored. A very long text needs
    about 40 bytes of memory per input byte.

    :param characters_per_edit: allow one insertion, deletion or substitution per this many characters of a notice.
    """
    if characters_per_edit < 2 or not all(
        _WORD_PATTERN.search(notice.phrase) for notice in notices
    ):
        raise ValueError(
            "characters_per_edit must be at least 2, and every notice needs a word"
        )
    schema = to_arrow_schema(StructType.fromDDL(SCAN_SCHEMA))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices, characters_per_edit)
        for batch in slice_batches(batches, "text"):
            n_words, matches = zip(
                *map(
                    scanner.scan,
                    batch["text"].cast(pa.binary()).fill_null(b"").to_pylist(),
                )
            )
            yield pa.record_batch([batch["doc_id"], n_words, matches], schema=schema)

    return id_and_text(docs).mapInArrow(scan_batches, SCAN_SCHEMA)
