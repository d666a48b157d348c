"""Tests that as-of and interval joins match a brute-force reference implementation."""

import random
from collections import Counter

import pytest

from lakeferry import RequestRejected
from lakeferry.functions import skew
from lakeferry.functions.frames import create_report_df
from lakeferry.functions.temporal_joins import as_of_join, interval_join
from tests.support import to_multiset, physical_plan


def generate_random_rows(rng: random.Random, count: int) -> list[tuple]:
    """Generate skewed (key, time, index) rows: about half share one key, and times are dense, sparse or extreme."""

    def random_time() -> int | None:
        edge_value = rng.choice([None, -(2**63), 2**63 - 1])
        return rng.choice(
            [rng.randint(-40, 40)] * 6 + [rng.randint(-(10**12), 10**12), edge_value]
        )

    rows = [
        (rng.choice([None, 1, 1, 1, 1, 2, 3, rng.randrange(99)]), random_time(), n)
        for n in range(count)
    ]
    return rows + rows[:20]


@pytest.mark.parametrize(
    "strict, max_age, broadcast_bytes", [(False, None, 0), (True, 5, 10**6)]
)
def test_as_of_join_matches_latest_valid_version(
    spark, monkeypatch, strict, max_age, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    rows = generate_random_rows(rng, 400)
    history = generate_random_rows(rng, 200)

    def find_latest_version(key, at) -> tuple:
        versions = [
            (since, n)
            for right_key, since, n in history
            if right_key == key and None not in (key, at, since)
        ]
        valid_versions = [
            (since, n)
            for since, n in versions
            if strict <= at - since <= (max_age or 2**64)
        ]
        return max(valid_versions, default=(None, None))

    left_df = create_report_df(spark, rows, "`a key` int, at long, n int").repartition(
        3
    )
    right_df = create_report_df(
        spark, history, "`a key` long, since long, `a.value` int"
    )
    joined_df = as_of_join(
        left_df,
        right_df,
        ["a key"],
        "at",
        "since",
        strict=strict,
        max_age=max_age,
        versions_per_bin=3,
    )
    assert to_multiset(joined_df) == Counter(
        (*row, *find_latest_version(*row[:2])) for row in rows
    )
    assert "NestedLoop" not in physical_plan(joined_df) and (
        "_salt" in physical_plan(joined_df)
    ) == (not broadcast_bytes)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_interval_join_matches_each_containing_interval_once(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    rows = generate_random_rows(rng, 300)
    intervals = [
        (*row, end_row[1])
        for row, end_row in zip(
            generate_random_rows(rng, 200), generate_random_rows(rng, 200)
        )
    ]
    left_df = create_report_df(spark, rows, "key int, at long, n int").repartition(3)
    right_df = create_report_df(
        spark, intervals, "key int, start long, m int, end long"
    )
    joined_df = interval_join(left_df, right_df, ["key"], "at", "start", "end")
    assert to_multiset(joined_df) == Counter(
        (key, at, n, start, m, end)
        for key, at, n in rows
        for right_key, start, m, end in intervals
        if key == right_key
        and None not in (key, at)
        and (start is None or start <= at)
        and (end is None or at < end)
    )
    assert "NestedLoop" not in physical_plan(joined_df)


def test_as_of_join_rejects_mismatched_time_types_and_column_name_collisions(spark):
    date_df = spark.sql("SELECT 1 AS key, DATE '2025-03-01' AS day")
    numeric_df = spark.sql("SELECT 1 AS key, 5 AS since")
    for history_df, valid_from in ((numeric_df, "since"), (date_df, "day")):
        with pytest.raises(RequestRejected):
            as_of_join(date_df, history_df, ["key"], "day", valid_from)
