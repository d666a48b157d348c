"""Tests for change detection between snapshots and point-in-time reconstruction from history."""

from datetime import date

import pytest

from lakeferry import RequestRejected
from lakeferry.functions.frames import create_report_df
from lakeferry.operators.merge import get_latest_rows
from lakeferry.operators.snapshots import get_snapshot_as_of, compute_snapshot_changes
from lakeferry.plans import snapshots
from lakeferry.plans.setting import STOCK_TABLE, load
from tests.support import to_multiset, physical_plan, stock


def test_each_key_is_compared_with_previous_snapshot(spark):
    rows = [
        (1, "a", 5, 0),
        (2, "a", 9, 0),
        (2, "a", 5, 1),
        (5, "a", None, 0),
        (1, None, 1, 0),
        (5, None, 1, 0),
    ]
    snapshot_rows = [(date(2025, 3, day), *rest) for day, *rest in rows] + [
        (None, "b", 1, 0)
    ]
    snapshots_df = create_report_df(
        spark,
        snapshot_rows,
        "snapshot_day date, item string, amount int, correction int",
    )
    changes_df = compute_snapshot_changes(
        snapshots_df, ["item"], ["amount"], ["correction"]
    )
    assert {
        (row.item, row.change_day.day, row.change_kind, row.amount)
        for row in changes_df.collect()
    } == {
        ("a", 1, "insert", 5),
        ("a", 5, "update", None),
        (None, 1, "insert", 1),
        (None, 2, "delete", 1),
        (None, 5, "insert", 1),
    }


def test_every_snapshot_can_be_restored_from_history(spark, odd_dir):
    stock_df = load(spark, odd_dir, STOCK_TABLE)
    history_df = snapshots.stock_history(spark, odd_dir)
    for (day,) in stock_df.select("snapshot_day").dropna().distinct().collect():
        snapshot_df = get_latest_rows(
            stock_df.filter(stock_df.snapshot_day == day),
            snapshots.POSITION_KEY,
            snapshots.VERSION_COLUMNS,
        )
        assert to_multiset(get_snapshot_as_of(history_df, day)) == to_multiset(
            snapshot_df.select(*snapshots.POSITION_KEY, *snapshots.TRACKED_COLUMNS)
        )


def test_history_adds_no_shuffle_beyond_change_detection(spark, sample_dir):
    assert (
        physical_plan(snapshots.stock_history(spark, sample_dir)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_rejects_non_date_snapshot_column(spark):
    with pytest.raises(RequestRejected):
        compute_snapshot_changes(
            stock(spark), ["entry_id"], ["on_hand"], ["loaded_at"], day="loaded_at"
        )
