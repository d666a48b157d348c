"""Test exact top-k search against a brute-force reference."""

import random

import numpy as np
import pytest

from lakeferry.llm import neighbours
from tests.llm.corpora import table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries, data, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def search(spark, queries, data, k, **options):
    top_k_df = neighbours.top_k_join(
        table(spark, queries, VECTOR_SCHEMA),
        table(spark, data, VECTOR_SCHEMA),
        k,
        **options,
    )
    return sorted(map(tuple, top_k_df.collect()))


def test_top_k_matches_brute_force_with_ties_skew_and_invalid_rows(spark):
    rng = random.Random(3)
    rows = [
        (n, [2, -1, 3] if n % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)])
        for n in range(-50, 550)
    ]
    rows += [
        (600, [0, 0, 0]),
        (605, []),
        (610, [9]),
        (615, [1, 1, 1, 50]),
        (620, [2**30 + 1, 2**30 - 1, 1]),
    ]
    rows += [(621, [2**32, 0, 1]), (622, [-1, 2**32 + 1, 0])]
    ignored_rows = [
        (700, None),
        (705, [1, None, 1]),
        (None, [9, 9, 9]),
        rows[0],
        rows[0],
    ]
    queries = [row for row in rows if row[0] % 5 == 0]
    actual = search(
        spark,
        queries + ignored_rows,
        rows + ignored_rows,
        7,
        group_queries=16,
        slice_rows=100,
    )
    assert actual == brute_force_knn(queries, rows, 7)


@pytest.mark.parametrize("lengths", [[1000] * 8, range(650, 1001, 50)])
def test_prunes_distant_clusters_without_changing_results(spark, monkeypatch, lengths):
    rng = random.Random(4)
    centroids = np.diag(list(lengths))
    rows = [
        (n, [int(x) + rng.randint(-9, 9) for x in centroids[n % 8]])
        for n in range(1600)
    ]
    replication_stats = []
    original_with_tiles = neighbours._with_tiles

    def spy_with_tiles(assigned_df, routes):
        tiles = original_with_tiles(assigned_df, routes)
        replication_stats.append(
            (tiles.filter("NOT is_query").count(), routes.groups.sum())
        )
        return tiles

    monkeypatch.setattr(neighbours, "_with_tiles", spy_with_tiles)
    assert search(spark, rows[::7], rows, 5, group_queries=30) == brute_force_knn(
        rows[::7], rows, 5
    )
    num_replicated_rows, num_groups = replication_stats.pop()
    assert num_groups >= 8 and num_replicated_rows < 0.4 * num_groups * len(rows)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_rows_than_k(spark, size):
    rows = [(n, [n, 1]) for n in range(size)]
    assert search(spark, rows, rows, 20) == brute_force_knn(rows, rows, 20)


def test_searches_all_finite_vectors_and_raises_only_if_returned_score_overflows(spark):
    vectors = [[1.0, 0.0], [4e7, 0.0], [0.5, 1e30], [-0.01, 0.0], [-1e30, 0.0]]
    vectors += [[np.nan, 9.0], [np.inf, 9.0], [None, 9.0]]
    vectors_df = table(spark, list(enumerate(vectors)), "vec_id long, x array<double>")
    vectors_df = vectors_df.select(
        "vec_id", neighbours.quantise("x", 64).alias("vector")
    )
    actual = neighbours.top_k_join(
        vectors_df.filter("vec_id = 0"), vectors_df, 3
    ).collect()
    assert sorted(actual) == [
        (0, 1, 1, 163_840_000_000),
        (0, 2, 2, 2048),
        (0, 3, 3, -64),
    ]
    with pytest.raises(Exception, match="fits no long"):
        neighbours.top_k_join(vectors_df.filter("vec_id = 0"), vectors_df, 4)
