"""Tests for source mixing: word targets, draw allocation, permutations and output blocks."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm import mixing
from lakeferry.llm.plans import cycling_weights
from tests.llm.corpora import split, table
from tests.support import to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(sizes, weights):
    capped: set[int] = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[n] for n in capped)
        uncapped_weight = sum(weights[n] for n in range(len(sizes)) if n not in capped)
        targets = [
            (
                3 * sizes[n]
                if n in capped
                else Fraction(remaining_budget * weights[n], uncapped_weight)
            )
            for n in range(len(sizes))
        ]
        over_cap = {n for n, target in enumerate(targets) if target > 3 * sizes[n]}
        if not over_cap:
            return targets
        capped |= over_cap


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), max_size=8))
def test_water_filling_matches_iterative_redistribution(sources):
    def compute_totals(level):
        capped_total = sum(
            3 * size for size, weight in sources if 3 * size <= level * weight
        )
        return Fraction(capped_total), Fraction(
            sum(weight for size, weight in sources if 3 * size > level * weight)
        )

    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    level = mixing.solve_water_filling(Fraction(sum(sizes)), compute_totals)
    assert [
        min(level * weight, 3 * size) for size, weight in sources
    ] == compute_capped_targets(sizes, weights)


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(0, 2**63))
def test_permutation_contains_each_index_once(size, key):
    permuted = mixing.permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 50 or (permuted != np.arange(size)).mean() > 0.5


def test_shard_allocation_has_multinomial_variance_and_exact_totals():
    draws = np.array([50_000, 0, 30_000, 20_000])
    counts = np.array(
        list(mixing.allocate_draws(draws, [100] * 1000, np.random.default_rng(5)))
    )
    assert (counts.sum(axis=1) == 100).all() and (counts.sum(axis=0) == draws).all()
    assert 20 < counts[:900, 0].var() < 30


def test_blocks_contain_planned_words_and_meet_source_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_RUN", 20)
    monkeypatch.setattr(mixing, "MAX_RANGES", 3)

    def make_text(doc_id, num_words):
        return " \n".join(f"{doc_id}:{pos}" for pos in range(num_words))

    rows = [
        (n, make_text(n, n % 37), ["hot", "hot", "é", None, "B"][n % 5])
        for n in range(300)
    ]
    rows += [
        (300, make_text(300, 3000), "hot"),
        (301, make_text(301, 5), "A tiny"),
        (302, None, "void"),
        (303, " ", "void"),
    ]
    docs = table(spark, [*rows, rows[7], (None, "no id", "hot")], DOCUMENT_SCHEMA)
    mix = mixing.mix_sources(docs, cycling_weights, block_words=16, shard_blocks=25)

    sources = {row.source: row for row in mix.sources.orderBy("source_no").collect()}
    assert list(sources) == ["A tiny", "B", "hot", "void", "é", None]
    assert (sources["A tiny"].target, sources["void"].target) == (15, 0)
    assert round(sum(row.target for row in sources.values())) == sum(
        len(split(row[1])) for row in rows
    )

    blocks = mix.blocks(docs).collect()
    for name, source in sources.items():
        source_blocks = [block for block in blocks if block.source == name]
        word_counts = Counter(
            word for block in source_blocks for word in block.text.split(" ")
        )
        assert (
            word_counts.total() == round(source.target)
            and sum(block.n_words < 16 for block in source_blocks) <= 4
        )
        assert not word_counts or max(word_counts.values()) <= min(
            min(word_counts.values()) + 1, 3
        )
    slots = sorted((block.shard, block.slot) for block in blocks)
    assert slots == [divmod(block_index, 25) for block_index in range(len(blocks))]

    planned_words: dict[tuple, list] = {}
    for piece in mix.pieces().orderBy("place").collect():
        words = (
            f"{piece.doc_id}:{piece.first_word + offset}"
            for offset in range(piece.n_words)
        )
        planned_words.setdefault((piece.shard, piece.slot), []).extend(words)
    assert planned_words == {
        (block.shard, block.slot): block.text.split(" ") for block in blocks
    }
    assert all(
        block.doc_ids
        == list({int(word.split(":")[0]): 0 for word in block.text.split()})
        for block in blocks
    )

    repartitioned_mix = mixing.mix_sources(
        docs.repartition(5), cycling_weights, block_words=16, shard_blocks=25
    )
    assert to_multiset(repartitioned_mix.pieces()) == to_multiset(mix.pieces())


def test_meets_targets_with_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_RANGES", 4)
    sizes = [n * n % 23 for n in range(25_000)]
    docs = table(
        spark,
        [(n, "word " * size, f"site {n:05d}") for n, size in enumerate(sizes)],
        DOCUMENT_SCHEMA,
    )
    mix = mixing.mix_sources(docs, cycling_weights, block_words=4, shard_blocks=50)

    targets = [row.target for row in mix.sources.orderBy("source_no").collect()]
    assert targets == pytest.approx(
        compute_capped_targets(sizes, [(5, 2, 1)[n % 3] for n in range(len(sizes))]),
        rel=1e-12,
    )
    sampled_word_counts = dict(mix.pieces().groupBy("doc_id").sum("n_words").collect())
    assert sampled_word_counts == {
        n: round(target) for n, target in enumerate(targets) if round(target)
    }
    slots = sorted((row.shard, row.slot) for row in mix.slots.collect())
    assert slots == [divmod(block_index, 50) for block_index in range(len(slots))]


def test_weight_mapping_supports_fractional_weights_and_null_source(spark):
    rows = [
        (n, "word " * 100, source)
        for n, source in enumerate(["a", "b", "c", "d", None])
    ]
    mix = mixing.mix_sources(
        table(spark, rows, DOCUMENT_SCHEMA),
        {"a": 0.3, "b": 0, "c": -1, None: 0.1, "absent": 9},
    )
    targets = dict(mix.sources.select("source", "target").collect())
    assert targets == pytest.approx({"a": 300, "b": 0, "c": 0, "d": 0, None: 200})


def test_mix_is_empty_for_empty_input_or_no_matching_weights(spark):
    docs = table(spark, [(1, "some words", "a")], DOCUMENT_SCHEMA)
    assert mixing.mix_sources(docs, {"other": 1}).pieces().isEmpty()
    assert (
        mixing.mix_sources(docs.filter("false"), cycling_weights).blocks(docs).isEmpty()
    )


def test_mix_deduplicates_by_doc_id_even_when_texts_differ(spark):
    rows = [(1, "a b c", "s"), (1, "d e f", "s"), (1, "a b c", "s"), (2, "g h", "s")]
    docs = table(spark, rows, "doc_id long, text string, source string")
    (block,) = mixing.mix_sources(docs, {"s": 1}).blocks(docs).collect()
    assert sorted(block.text.split()) == list("abcgh") and sorted(block.doc_ids) == [
        1,
        2,
    ]
