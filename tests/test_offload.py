"""Tests for releasing old partitions and querying the lake and warehouse through a tiered view."""

from functools import partial

import pytest

from lakeferry import (
    RequestRejected,
    append_late_rows,
    backfill,
    register_tiered_view,
    release_partitions,
    reload_changed_partitions,
    sync_partitions,
    unload_increment,
    unload_partition,
    unload_table,
)
from lakeferry.operators.maintenance import remove_duplicates, repartition_table
from lakeferry.operators.offload import read_released_partitions
from tests.support import TABLE, to_multiset, snapshot_files, stock


def test_only_matching_partitions_are_released_and_tiered_view_returns_each_row_once(
    spark, lake
):
    stock_df = stock(spark)
    table = backfill(stock_df.filter("entry_id <> 4"), TABLE, lake).table
    files_before = snapshot_files(table.path)
    result = release_partitions(stock_df, TABLE, lake, before="2025-03-04")
    assert (result.released, result.differing) == (
        ["2025-03-02"],
        ["2025-03-01"],
    ) and snapshot_files(table.path) == files_before

    purged_df = stock_df.filter("entry_id <> 3")
    assert release_partitions(purged_df, TABLE, lake, before="2025-03-05").released == [
        "2025-03-02",
        "2025-03-04",
    ]
    for warehouse_df in (stock_df, purged_df):
        register_tiered_view(warehouse_df, table, "all_stock")
        assert to_multiset(spark.table("all_stock").drop("tier")) == to_multiset(
            stock_df
        )
    assert set(
        to_multiset(spark.sql("SELECT entry_id FROM all_stock WHERE tier = 'lake'"))
    ) == {(3,), (5,)}

    rerun_result = release_partitions(
        purged_df.union(stock_df.filter("entry_id = 5")),
        TABLE,
        lake,
        before="2025-03-05",
    )
    assert rerun_result.purgeable == ["2025-03-02"] and read_released_partitions(
        table
    ) == ["2025-03-02", "2025-03-04"]


def test_releases_nothing_when_table_is_missing_from_lake(spark, lake):
    result = release_partitions(stock(spark), TABLE, lake, before="2025-03-02")
    assert (result.released, result.differing) == ([], ["2025-03-01"])
    assert to_multiset(
        register_tiered_view(stock(spark), result.table, "all_stock").drop("tier")
    ) == to_multiset(stock(spark))


@pytest.fixture
def purged_with_late_rows(spark, lake):
    """Return the full dataset and a warehouse that purged two released days, then got a late row twice for one."""
    on_time_df = stock(spark).filter("entry_id <> 4")
    late_df = stock(spark).filter("entry_id = 4")
    backfill(on_time_df, TABLE, lake, between=(None, "2025-03-02"))
    release_partitions(on_time_df, TABLE, lake, before="2025-03-03")
    return stock(spark).union(late_df), stock(spark).filter("entry_id >= 4").union(
        late_df
    )


@pytest.mark.parametrize(
    "job",
    [
        sync_partitions,
        partial(reload_changed_partitions, since="2025-03-03"),
        partial(backfill, mode="overwrite"),
        unload_increment,
        append_late_rows,
    ],
)
def test_jobs_only_append_late_rows_to_purged_partitions(
    spark, lake, purged_with_late_rows, job
):
    (full_df, warehouse_df), table = purged_with_late_rows, lake.table(TABLE)
    job(warehouse_df, TABLE, lake)
    assert append_late_rows(warehouse_df, TABLE, lake).partitions == []
    assert to_multiset(
        table.read(read_released_partitions(table)).drop("snapshot_day_key")
    ) == to_multiset(full_df.filter("entry_id < 5"))
    assert to_multiset(
        register_tiered_view(warehouse_df, table, "all_stock").drop("tier")
    ) == to_multiset(full_df)


def test_other_jobs_cannot_delete_rows_from_released_partitions(
    spark, lake, purged_with_late_rows
):
    (full_df, warehouse_df), table = purged_with_late_rows, lake.table(TABLE)
    files_before = snapshot_files(table.path)
    for rejected_job in (
        lambda: unload_partition(
            warehouse_df, TABLE, lake, "2025/3/2", mode="overwrite"
        ),
        lambda: unload_table(warehouse_df, TABLE, lake, mode="overwrite"),
        lambda: repartition_table(table, "on_hand"),
    ):
        with pytest.raises(RequestRejected, match="only copy"):
            rejected_job()
    rerun_result = release_partitions(warehouse_df, TABLE, lake, before="2025-03-03")
    assert (rerun_result.released, rerun_result.purgeable) == (
        ["2025-03-01", "2025-03-02"],
        ["2025-03-02"],
    )
    assert remove_duplicates(table) == [] and snapshot_files(table.path) == files_before
    for source_df in (warehouse_df, full_df):
        assert to_multiset(
            register_tiered_view(source_df, table, "all_stock").drop("tier")
        ) == to_multiset(full_df)
