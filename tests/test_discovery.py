"""Tests for candidate key discovery and ID turnover estimates, compared with brute-force results."""

import os
import random
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import date
from itertools import combinations

import pytest

from lakeferry.functions.frames import create_report_df
from lakeferry.operators import key_discovery
from lakeferry.operators.key_discovery import discover_keys
from lakeferry.operators.turnover import RANGE_COLUMNS, DailySketches
from lakeferry.plans.profiles import freight_unique_keys
from lakeferry.plans.setting import load
from tests.support import to_multiset, settings


def brute_force_candidate_keys(df) -> dict:
    distinct_rows = list(to_multiset(df))
    indices = range(len(df.columns))
    null_counts = {}
    for columns in (
        subset for size in indices for subset in combinations(indices, size + 1)
    ):
        if not any(set(key) <= set(columns) for key in null_counts):
            values = {tuple(row[i] for i in columns) for row in distinct_rows}
            if len(values) == len(distinct_rows):
                null_counts[columns] = sum(None in value for value in values)
    return {
        tuple(df.columns[i] for i in key): null_count
        for key, null_count in null_counts.items()
    }


def test_minimal_keys_match_brute_force_with_one_scan_per_key_size(spark):
    rng = random.Random(3)
    choices = [
        [None, "", "a", "A", "a ", "é", "e\u0301", "x" * 40, "x" * 40 + "y"],
        [None, 0.0, -0.0, float("nan"), 1.5],
        [None, [], [None], [1]],
        range(4),
        range(9),
        range(300),
        [7],
    ]
    rows = [tuple(map(rng.choice, choices)) for _ in range(50)]
    schema = "`a text` string, x double, list array<int>, a int, b int, c int, d int"
    df = create_report_df(spark, rows + rows[:9], schema)
    result = discover_keys(df.repartition(3))
    expected = brute_force_candidate_keys(df)
    assert (
        dict(to_multiset(result.keys).keys()) == expected
        and len(set(map(len, expected))) > 1
    )
    assert (
        len(result.tested) <= max(map(len, expected)) + 1
        and sum(result.tested) < 2**7 / 2
    )
    min_size = min(map(len, expected))
    smallest_keys = discover_keys(df, max_columns=min_size, sets_per_scan=6).keys
    assert {key for key, _ in to_multiset(smallest_keys)} == {
        key for key in expected if len(key) == min_size
    }


def get_shuffle_file_sizes(local_dirs: list[str]) -> dict[str, int]:
    sizes = {}
    for parent, _, names in (
        entry for local_dir in local_dirs for entry in os.walk(local_dir)
    ):
        for name in (
            name
            for name in names
            if name.startswith("shuffle_") and name.endswith(".data")
        ):
            with suppress(FileNotFoundError):
                sizes[name] = os.path.getsize(f"{parent}/{name}")
    return sizes


def test_shuffle_disk_usage_does_not_grow_with_key_count(spark, monkeypatch):
    monkeypatch.setattr(key_discovery, "SMALL_SHUFFLE_HASHES", 0, raising=False)
    monkeypatch.setattr(key_discovery, "HASHES_PER_GROUP", 1000, raising=False)
    rng = random.Random(5)
    choices = [[None, *range(120)]] * 7
    rows = [(i % 4950, *map(rng.choice, choices)) for i in range(5000)]
    df = create_report_df(spark, rows, ", ".join(f"{name} long" for name in "abcdefgh"))
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    dirs = [local_dir.getPath() for local_dir in disk_manager.localDirs()]
    baseline, peak = get_shuffle_file_sizes(dirs), 0
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), ThreadPoolExecutor(1) as pool:
        future = pool.submit(discover_keys, df)
        while wait([future], 0.05).not_done:
            peak = max(
                peak,
                sum(
                    size
                    for name, size in get_shuffle_file_sizes(dirs).items()
                    if name not in baseline
                ),
            )
    expected = brute_force_candidate_keys(df)
    assert (
        dict(to_multiset(future.result().keys).keys()) == expected
        and len(expected) > 30
    )
    assert 0 < peak < 4 * df.toArrow().nbytes


def test_hash_collisions_do_not_reject_keys_or_hide_duplicates(spark):
    # Spark's hash skips nulls, so all of these arrays hash to the same value.
    rows = [([None] * i, [None] * (i % 11), i) for i in range(12)]
    df = create_report_df(spark, rows, "a array<int>, b array<int>, c int")
    assert to_multiset(discover_keys(df).keys) == {(("a",), 0): 1, (("c",), 0): 1}


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_freight_unique_keys_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force_candidate_keys(load(spark, data_dir, "freight_orders"))
    assert to_multiset(freight_unique_keys(spark, data_dir)) == {
        (",".join(k), len(k), n): 1 for k, n in expected.items()
    }


def test_turnover_sketches_stay_small_and_handle_late_data_and_reloads(spark, tmp_path):
    def make_ids(day: int, start: int, end: int):
        return spark.range(start, end).selectExpr(
            f"DATE '2025-03-{day:02d}' AS snapshot_day", "nullif(id, 0) AS id"
        )

    def estimate_turnover(*range_pairs: tuple) -> list:
        days = [[date(2025, 3, day) for day in pair] for pair in range_pairs]
        result = sketches.compare(
            create_report_df(
                spark, days, ", ".join(f"{name} date" for name in RANGE_COLUMNS)
            )
        )
        return [count for row in sorted(result.collect()) for count in row[4:]]

    sketches = DailySketches(spark, str(tmp_path))
    sketches.add(
        make_ids(1, 0, 300_000)
        .union(make_ids(3, 350_000, 1_000_000))
        .union(make_ids(2, 0, 9)),
        "id",
    )
    sketches.add(make_ids(2, 200_000, 500_000), "id")
    expected = [150_000, 500_000, 350_000, 0, 0, 1_000_000, 0, 650_000, 0]
    assert estimate_turnover((1, 2, 3, 3), (1, 3, 8, 9), (8, 9, 3, 9)) == pytest.approx(
        expected, abs=10_000
    )
    assert sketches.days().filter("sketch_bytes > 8 * 65536 + 100").isEmpty()
    sketches.add(make_ids(1, 0, 6).union(make_ids(2, 4, 7)), "id", replace=True)
    assert estimate_turnover((1, 1, 2, 2)) == [2, 1, 3] and sketches.days().count() == 3
