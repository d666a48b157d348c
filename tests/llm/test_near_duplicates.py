"""Test near-duplicate clustering against a brute-force reference."""

import random
from itertools import combinations

import pytest

from lakeferry.functions.frames import create_report_df
from lakeferry.llm import near_duplicates
from lakeferry.llm.components import connected_components
from lakeferry.llm.near_duplicates import keep_representatives, cluster_near_duplicates
from lakeferry.llm.steps import Steps
from tests.llm.corpora import (
    LARGE_DATA_CONF,
    collect_by_id,
    generate_text,
    split,
    table,
)
from tests.support import to_multiset, settings


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_clusters(rows, width, threshold_percent=80):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split(text)]
        shingles[doc_id] = set(zip(*(words[offset:] for offset in range(width)))) or (
            {tuple(words)} if words else set()
        )
    edges = (
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    )
    return {
        (doc_id, len(shingles[doc_id]), cluster_id): 1
        for doc_id, cluster_id in find_connected_components(shingles, edges).items()
    }


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


def corpus(rng):
    """Generate variants on both sides of the threshold, an edit chain, exact duplicates, a shared passage and edge cases."""
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    texts = [apply_random_edits(rng, original, rng.randint(0, 14)) for _ in range(150)]
    # Pairs of heavily edited variants that are similar only to each other.
    texts += [
        apply_random_edits(rng, outlier, 1)
        for outlier in [apply_random_edits(rng, original, 16) for _ in range(10)]
        for _ in range(2)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)]
    texts.append(generate_text(rng, 200))
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [generate_text(rng, 30)] * 40 + [
        generate_text(rng, rng.randint(1, 90)) for _ in range(40)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
    ]
    texts += [
        "a a a a a a",
        "a a a a a",
        "p q r s t",
        "p q r s t u",
        "b c d e f g h i",
        "b c d e f g h i j",
    ]
    return list(zip(rng.sample(range(-2000, 2000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, exact",
    [(2, 80, False), (5, 80, False), (5, 50, False), (2, 70, True)],
)
def test_clusters_match_brute_force(spark, width, percent, exact):
    rows = corpus(random.Random(width))
    docs = table(spark, [*rows, rows[0], (None, rows[0][1])])
    with settings(spark, LARGE_DATA_CONF):
        clusters = cluster_near_duplicates(
            docs, width=width, threshold=percent / 100, exact=exact, block_documents=16
        )
    expected = brute_force_clusters(rows, width, percent)
    assert to_multiset(clusters) == expected
    deduped_docs = keep_representatives(docs, clusters)
    assert deduped_docs.columns == docs.columns and set(
        collect_by_id(deduped_docs)
    ) == {cluster_id for _, _, cluster_id in expected} | {None}


def test_pages_sharing_only_a_footer_are_not_compared(spark, monkeypatch):
    rng = random.Random(8)
    footers = [generate_text(rng, num_words) for num_words in (60, 160)]
    pages = [
        f"{generate_text(rng, 200 - len(footer.split()))} {footer}"
        for footer in footers
        for _ in range(300)
    ]
    rows = [
        *enumerate(pages),
        (1000, apply_random_edits(rng, pages[0], 1)),
        (1001, apply_random_edits(rng, pages[-1], 1)),
        (1001, "x"),
    ]
    tile_row_count = spark.sparkContext.accumulator(0)
    original_link_tile = near_duplicates._link_tile
    monkeypatch.setattr(
        near_duplicates,
        "_link_tile",
        lambda tile, arg: tile_row_count.add(len(tile))
        or original_link_tile(tile, arg),
    )
    clusters = cluster_near_duplicates(table(spark, rows), block_documents=16)
    assert to_multiset(clusters) == {
        (doc_id, 196, {1000: 0, 1001: 599}.get(doc_id, doc_id)): 1 for doc_id, _ in rows
    }
    assert tile_row_count.value < len(rows)


def test_clustering_scans_input_exactly_twice(spark):
    rng = random.Random(9)
    footer = generate_text(rng, 160)
    pages = [f"{generate_text(rng, 40)} {footer}" for _ in range(100)]
    rows = list(
        enumerate(
            [
                *pages,
                apply_random_edits(rng, pages[0], 1),
                *(generate_text(rng, 100) for _ in range(200)),
            ]
        )
    )
    rows_read = spark.sparkContext.accumulator(0)
    docs = table(spark, rows).select("doc_id", "text")
    instrumented_docs = docs.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        docs.schema,
    )
    with settings(spark, LARGE_DATA_CONF):
        clusters = cluster_near_duplicates(instrumented_docs, block_documents=16)
    assert to_multiset(clusters) == brute_force_clusters(rows, 5)
    assert rows_read.value == 2 * len(rows)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(6).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    with Steps(spark) as steps:
        actual = dict(
            connected_components(
                create_report_df(spark, edges, "a long, b long"), steps
            ).collect()
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }
