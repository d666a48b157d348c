"""Tests that a run leaves the table unchanged if it fails or loses its lease."""

import time

import pytest

from lakeferry import (
    Lake,
    RunFailed,
    TableBusy,
    backfill,
    sync_partitions,
    unload_increment,
    unload_partition,
    unload_table,
)
from lakeferry.storage.claims import claim
from lakeferry.storage.files import FileSystemClient
from tests.support import (
    TABLE,
    FlakySource,
    to_multiset,
    inject_failure_once,
    ids,
    snapshot_files,
    get_run_states,
    stock,
)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_overwrite_from_failing_source_leaves_table_unchanged(spark, lake, file_format):
    table = unload_table(stock(spark), TABLE, lake, file_format=file_format).table
    before = snapshot_files(table.path)
    source = FlakySource(stock(spark).drop("remark"), failures=2)
    with pytest.raises(RunFailed):
        unload_table(source, TABLE, lake, file_format=file_format, mode="overwrite")
    assert snapshot_files(table.path) == before and to_multiset(
        table.read()
    ) == to_multiset(stock(spark))


def test_retry_completes_overwrite_after_publish_failure(spark, lake, monkeypatch):
    table = unload_table(stock(spark), TABLE, lake).table
    inject_failure_once(
        monkeypatch, "move", lambda _, target: "/part-00001" in target, OSError("lost")
    )
    unload_table(
        stock(spark).filter("entry_id > 2").repartition(3),
        TABLE,
        lake,
        mode="overwrite",
    )
    assert ids(table.read()) == [3, 4, 5, 6] and get_run_states(lake) == [
        "SUCCEEDED",
        "FAILED",
        "SUCCEEDED",
    ]


@pytest.mark.parametrize(
    "job",
    [
        lambda source, lake: unload_partition(source, TABLE, lake, "2025-03-02"),
        lambda source, lake: unload_partition(
            source, TABLE, lake, "2025-03-02", mode="overwrite"
        ),
        lambda source, lake: backfill(source, TABLE, lake, mode="overwrite"),
        lambda source, lake: unload_increment(source, TABLE, lake),
        lambda source, lake: sync_partitions(source, TABLE, lake),
    ],
    ids=["append", "overwrite", "backfill", "increment", "sync"],
)
def test_failed_run_does_not_evolve_schema(spark, lake, job):
    table = unload_partition(stock(spark), TABLE, lake, "2025-03-01").table
    before = table.schema(), snapshot_files(table.path)
    with pytest.raises(RunFailed):
        job(
            FlakySource(stock(spark).selectExpr("*", "'text' AS added"), failures=2),
            lake,
        )
    assert (table.schema(), snapshot_files(table.path)) == before
    job(stock(spark).selectExpr("*", "7 AS added"), lake)
    assert table.read().filter("added = 7 AND entry_id = 3").count() == 1


def test_lease_survives_one_failed_renewal(lake, monkeypatch):
    with claim(lake.files, lake.root, "shop.stock", lease=2) as lock:
        inject_failure_once(monkeypatch, "touch", lambda _: True, OSError("lost"))
        time.sleep(3)
        lock.require_held()


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_run_with_expired_lease_does_not_publish(spark, lake, monkeypatch, mode):
    table = unload_table(stock(spark), TABLE, lake).table
    before = snapshot_files(table.path)

    class LeaseExpiringSource(FlakySource):
        def open(self, name):
            monkeypatch.setattr(FileSystemClient, "touch", lambda *_: 1 / 0)
            time.sleep(1.5)
            return super().open(name)

    with pytest.raises(TableBusy, match="lapsed"):
        unload_table(
            LeaseExpiringSource(stock(spark), 0),
            TABLE,
            Lake(spark, lake.root, lease=1),
            mode=mode,
        )
    assert snapshot_files(table.path) == before and not snapshot_files(lake.staging)
