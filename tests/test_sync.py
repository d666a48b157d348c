"""Tests for checksum-based detection of changed partitions."""

from pathlib import Path

import pytest

from lakeferry import backfill, sync_partitions, unload_partition
from lakeferry.lake.layout import FORMATS
from lakeferry.operators.reconcile import compare_checksums
from tests.support import TABLE, to_multiset, ids, snapshot_files, stock


@pytest.mark.parametrize("file_format", FORMATS)
def test_sync_writes_only_changed_partitions(spark, lake, file_format):
    def sync(df, **options):
        result = sync_partitions(df, TABLE, lake, file_format=file_format, **options)
        return result.reloaded, result.only_in_lake

    stock_df = stock(spark)
    table = lake.table(TABLE, file_format)
    assert sync(stock_df) == (["2025-03-01", "2025-03-02", "2025-03-04"], [])
    files_before = snapshot_files(table.path)
    assert sync(stock_df) == ([], []) and snapshot_files(table.path) == files_before

    updated_df = stock_df.selectExpr(
        "entry_id",
        "snapshot_day",
        "on_hand",
        "nullif(remark, '') AS remark",
        "loaded_at",
    )
    unload_partition(stock_df, TABLE, lake, "2025-03-04", file_format=file_format)
    assert sync(updated_df, between=("2025-03-02", None)) == (["2025-03-04"], [])
    assert sync(updated_df.filter("entry_id <> 3")) == (["2025-03-01"], ["2025-03-02"])
    assert ids(table.read()) == [1, 2, 2, 3, 4, 5]
    assert to_multiset(table.read().drop("snapshot_day_key")) == to_multiset(
        updated_df.filter("entry_id < 6")
    )


@pytest.mark.parametrize(
    "source, copy",
    [
        ("(NULL, 'a')", "('a', NULL)"),
        ("('', 'a')", "(NULL, 'a')"),
        ("(1, 2), (1, 2), (3, 4)", "(1, 2), (3, 4), (3, 4)"),
        ("(1, 2), (3, 4)", "(1, 4), (3, 2)"),
        ("(1, array(NULL, 'a'))", "(1, array('a', NULL))"),
        (
            "(1, map('a', TIMESTAMP '2025-03-01'))",
            "(1, map('a', TIMESTAMP '2025-03-01 00:00:00.000001'))",
        ),
    ],
)
def test_checksums_detect_differences_missed_by_naive_hash(spark, source, copy):
    source_df, copy_df = (
        spark.sql(f"SELECT 0 AS day, * FROM VALUES {values_sql}")
        for values_sql in (source, copy)
    )
    assert not compare_checksums(source_df, copy_df, "day").first().equal
    assert compare_checksums(source_df, source_df.repartition(3), "day").first().equal


def test_sync_prunes_partitions_outside_range(spark, lake):
    table = backfill(stock(spark), TABLE, lake).table
    Path(
        table.partition_path("snapshot_day", "2025-03-01"), "part-broken.parquet"
    ).write_text("not Parquet")
    assert (
        sync_partitions(
            stock(spark), TABLE, lake, between=("2025-03-02", None), retries=0
        ).reloaded
        == []
    )
