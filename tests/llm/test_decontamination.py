"""Tests comparing benchmark leak detection with a brute-force search."""

import random
import re
from collections import Counter

import pytest

from lakeferry.llm import decontamination
from tests.llm.corpora import LARGE_DATA_CONF, collect_by_id, generate_text, table
from tests.support import to_multiset, physical_plan, settings

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlaps(docs, items):
    def get_shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(width))))

    overlaps = {}
    for doc_id, text in docs:
        doc_shingles = {width: get_shingles(text, width) for width in range(1, 6)}
        for item_id, item_text in items:
            width = max(
                (width for width in doc_shingles if get_shingles(item_text, width)),
                default=0,
            )
            item_shingles = get_shingles(item_text, width)
            if item_shingles and 5 * len(
                item_shingles & doc_shingles[width]
            ) >= 4 * len(item_shingles):
                overlaps[
                    doc_id,
                    item_id,
                    len(item_shingles & doc_shingles[width]) / len(item_shingles),
                    len(item_text.split()),
                ] = 1
    return overlaps


@pytest.mark.parametrize("max_broadcast_shingles", [0, 100_000])
def test_leaks_match_brute_force_without_python_udfs(
    spark, monkeypatch, max_broadcast_shingles
):
    rng = random.Random(9)
    items = [
        (n, generate_text(rng, size, "bb"))
        for n, size in enumerate([2, 4, 5, 6, 9, 14, 19, 20, 36, 59, 130, 900])
    ]
    texts = [
        None,
        "",
        "...",
        generate_text(rng, 40_000) + " " + items[5][1],
        items[4][1].upper().replace(" ", ",\n"),
    ]
    for _, item_text in items:
        words = item_text.split()
        for fraction in (0.5, 0.75, 0.8, 0.82, 0.85, 0.9, 1):
            texts.append(
                f"{generate_text(rng, rng.randint(0, 200))} {' '.join(words[: round(fraction * len(words))])}"
            )
    rows = list(enumerate(texts + [items[6][1]] * 30))
    items += [(50, None), (51, "?!"), (None, items[8][1]), (52, items[8][1])]
    docs = table(spark, [*rows, rows[3], (None, items[9][1])])

    stored_dfs = []
    original_store = decontamination.Steps.store
    monkeypatch.setattr(
        decontamination.Steps,
        "store",
        lambda self, df: stored_dfs.append(df) or original_store(self, df),
    )
    with settings(spark, LARGE_DATA_CONF):
        benchmark = table(spark, items + items[:3], ITEM_SCHEMA)
        leaks = decontamination.find_leaks(
            docs, benchmark, max_broadcast_shingles=max_broadcast_shingles
        )
        plan_text = "".join(map(physical_plan, stored_dfs))
    expected = brute_force_overlaps(rows, items)
    assert to_multiset(leaks) == expected
    assert not re.search("Python|Arrow|Pandas|Cartesian", plan_text)
    assert ("Broadcast" in plan_text) == bool(max_broadcast_shingles)

    clean_df = decontamination.drop_leaks(docs, leaks)
    assert clean_df.columns == docs.columns
    assert set(collect_by_id(clean_df)) == {None, *range(len(rows))} - {
        doc_id for doc_id, *_, num_words in expected if num_words >= 8
    }


def test_empty_inputs_produce_no_leaks(spark):
    docs = table(spark, [(1, "one two three")])
    items = table(spark, [(1, "one two three")], ITEM_SCHEMA)
    assert decontamination.find_leaks(docs, items.where("false")).isEmpty()
    assert decontamination.find_leaks(docs.where("false"), items).isEmpty()


def test_prefix_shared_by_all_items_adds_no_candidates(spark, monkeypatch):
    rng = random.Random(10)
    prefix = generate_text(rng, 30)
    items = [(n, f"{prefix} {generate_text(rng, 12)}") for n in range(200)]
    docs = [(n, f"{generate_text(rng, 20)} {text} {prefix}") for n, text in items]
    stored_results = []
    original_store = decontamination.Steps.store
    monkeypatch.setattr(
        decontamination.Steps,
        "store",
        lambda self, df: stored_results.append(df.collect())
        or original_store(self, df),
    )
    leaks = decontamination.find_leaks(
        table(spark, docs), table(spark, items, ITEM_SCHEMA)
    )
    *_, sketched_items, candidates = stored_results
    assert to_multiset(leaks) == {(n, n, 1.0, 42): 1 for n, _ in items} and len(
        candidates
    ) == len(items)
    assert (
        max(Counter(value for item in sketched_items for value in item.sketch).values())
        <= decontamination.COMMON_SHINGLE_ITEMS
    )
