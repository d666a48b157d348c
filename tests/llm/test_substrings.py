"""Test substring deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm import substrings
from lakeferry.llm.fm_index import FmIndex, WaveletTree
from lakeferry.llm.substrings import remove_spans, find_duplicate_spans
from tests.llm.corpora import (
    LARGE_DATA_CONF,
    collect_by_id,
    generate_text,
    split,
    table,
)
from tests.support import settings as session_settings


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=140), st.data())
def test_wavelet_tree_counts_values_below_bound(values, data):
    low, high = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    counts = WaveletTree(np.array(values, int), 9).count_below(
        np.arange(10), np.repeat([[low], [high]], 10, axis=1)
    )
    assert counts.tolist() == [
        sum(value < bound for value in values[low:high]) for bound in range(10)
    ]


@settings(deadline=None)
@given(st.lists(st.text("123", min_size=1, max_size=12), min_size=1, max_size=8))
def test_matching_statistics_return_longest_matches_in_earlier_passages(passages):
    text = np.array([int(symbol) for passage in passages for symbol in passage + "0"])
    passage_ids = np.array(
        [
            passage_id
            for passage_id, passage in enumerate(passages)
            for _ in passage + "0"
        ]
    )
    ends = np.flatnonzero(text) + 1
    passage_starts = passage_ids.searchsorted(passage_ids[ends - 1])
    match_lengths = FmIndex(text, passage_ids, passage_ids[-1]).matching_statistics(
        text, passage_starts, ends, passage_ids[ends - 1]
    )
    assert match_lengths.tolist() == [
        max(
            (
                end - start
                for start in range(end)
                if any(
                    passage[start:end] in earlier for earlier in passages[:passage_id]
                )
            ),
            default=0,
        )
        for passage_id, passage in enumerate(passages)
        for end in range(1, len(passage) + 1)
    ]


def find_repeated_words(rows, window):
    seen, duplicate_positions = set(), {}
    for doc_id, text in sorted(set(rows)):
        words = split(text)
        for start in range(len(words) - window + 1):
            if tuple(words[start : start + window]) in seen:
                duplicate_positions.setdefault(doc_id, set()).update(
                    range(start, start + window)
                )
            seen.add(tuple(words[start : start + window]))
    return duplicate_positions


def corpus(rng):
    """Generate duplicates, near-duplicates, a widely shared passage and line, periodic text and one long document."""
    passage = generate_text(rng, 45)
    line = generate_text(rng, 10)
    original = generate_text(rng, 120)
    texts = [
        original,
        original.replace(" ", "\t\r\n"),
        original.upper(),
        "",
        " \n",
        "ab " * 90,
        "x y z " * 40,
    ]
    for _ in range(60):
        words = original.split()
        words[rng.randrange(120)] = "edit"
        excerpt = passage.split()[rng.randrange(15) : rng.randrange(25, 46)]
        texts += [
            " ".join(words),
            " ".join(
                [
                    generate_text(rng, 15),
                    *excerpt,
                    generate_text(rng, 9),
                    line,
                    generate_text(rng, 12),
                ]
            ),
        ]
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(8)]
    texts.append(f"{generate_text(rng, 30_000)} {passage} {passage}")
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts)) + [
        (2**62, original),
        (900, None),
    ]


@pytest.mark.parametrize("window, max_occurrences", [(20, 1000), (20, 25), (3, 40)])
def test_removes_only_later_occurrences_of_each_window(spark, window, max_occurrences):
    rows = corpus(random.Random(window))
    docs = table(spark, [*rows, rows[9], (None, rows[0][1])])
    with session_settings(spark, LARGE_DATA_CONF):
        spans_df = find_duplicate_spans(
            docs, window, shard_words=5000, max_occurrences=max_occurrences
        )
        deduped_docs = remove_spans(docs, spans_df)
        texts = {
            doc_id: row.text for doc_id, row in collect_by_id(deduped_docs).items()
        }

    expected = find_repeated_words(rows, window)
    spans_by_doc = {
        doc_id: row.spans for doc_id, row in collect_by_id(spans_df).items()
    }
    assert {
        doc_id: {n for span in spans for n in range(*span)}
        for doc_id, spans in spans_by_doc.items()
    } == expected
    assert all(
        first.end < second.start
        for spans in spans_by_doc.values()
        for first, second in zip(spans, spans[1:])
    )
    assert (
        deduped_docs.columns == docs.columns
        and deduped_docs.count() == docs.count()
        and texts[None] == rows[0][1]
    )
    for doc_id, text in rows:
        expected_words = [
            word
            for position, word in enumerate(split(text))
            if position not in expected.get(doc_id, ())
        ]
        assert split(texts[doc_id]) == expected_words and (
            doc_id in expected or texts[doc_id] == text
        )


def test_span_removal_preserves_newlines_and_empty_input_has_no_spans(spark):
    docs = table(spark, [(1, "a b c"), (2, "one\ntwo a b c\nthree")])
    assert (
        collect_by_id(remove_spans(docs, find_duplicate_spans(docs, 3)))[2].text
        == "one\ntwo three"
    )
    assert find_duplicate_spans(docs.filter("false")).isEmpty()


@pytest.mark.parametrize("max_occurrences", [1000, 1])
def test_rows_with_same_doc_id_share_spans(spark, max_occurrences):
    docs = table(
        spark,
        [
            (1, "a b c"),
            (2, "one two three a b c"),
            (2, "x"),
            (2, None),
            (3, "a b c four"),
        ],
    )
    deduped_docs = remove_spans(
        docs, find_duplicate_spans(docs, 3, max_occurrences=max_occurrences)
    ).select("doc_id", "text")
    assert set(map(tuple, deduped_docs.collect())) == {
        (1, "a b c"),
        (2, "one two three "),
        (2, "x"),
        (2, None),
        (3, "four"),
    }


def test_frequent_passage_is_deduplicated_before_index_search(spark, monkeypatch):
    passage = generate_text(random.Random(1), 22)
    rows_searched = spark.sparkContext.accumulator(0)
    original_search_shard = substrings._search_shard
    monkeypatch.setattr(
        substrings,
        "_search_shard",
        lambda rows, size: rows_searched.add(len(rows))
        or original_search_shard(rows, size),
    )
    spans_df = find_duplicate_spans(
        table(spark, [(n, passage) for n in range(5000)]), 20
    )
    assert {n: row.spans for n, row in collect_by_id(spans_df).items()} == {
        n: [(0, 22)] for n in range(1, 5000)
    }
    assert rows_searched.value == 2 * 3
