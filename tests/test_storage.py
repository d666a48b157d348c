"""Tests for table locks (claims), scratch directories and the shared directory."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from lakeferry import Lake, TableBusy, backfill, unload_table
from lakeferry.lake.layout import TableName
from lakeferry.storage import files
from lakeferry.storage.claims import claim
from lakeferry.storage.files import ScratchPath
from lakeferry.storage.shared import shared_folder, create_workspace
from lakeferry.storage.systems import is_mounted
from tests.support import TABLE, ids, settings, get_run_states, stock


def test_locks_on_same_table_are_mutually_exclusive(lake):
    holders, holder_counts = [], []

    def hold_lock(_):
        with claim(lake.files, lake.root, "shop.stock"):
            holders.append(1)
            time.sleep(0.05)
            holder_counts.append(len(holders))
            holders.pop()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(hold_lock, range(8)))
    assert holder_counts == [1] * 8 and lake.files.names(lake.root) == []


def test_run_times_out_only_on_locked_table(spark, lake):
    no_wait_lake = Lake(spark, lake.root, claim_wait=0)
    with lake.claim(TableName.parse(TABLE)):
        with pytest.raises(TableBusy):
            unload_table(stock(spark), TABLE, no_wait_lake, file_format="orc")
        unload_table(stock(spark), "shop.stock_2", no_wait_lake)
    assert get_run_states(lake) == ["FAILED", "SUCCEEDED"]


def test_stale_lock_expires_and_active_lock_is_renewed(lake):
    lake.files.touch(f"{lake.root}/shop.stock-dead")
    os.utime(f"{lake.root}/shop.stock-dead", (1, 1))
    with claim(lake.files, lake.root, "shop.stock", wait=0, lease=1):
        time.sleep(1.5)
        with pytest.raises(TableBusy), claim(
            lake.files, lake.root, "shop.stock", wait=0, lease=1
        ):
            pass
    assert lake.files.names(lake.root) == ["shop.stock-dead"]


def test_scratch_path_deletes_only_within_its_directory(lake):
    scratch = ScratchPath(lake.files, lake.root, "own")
    for path in (
        f"{scratch.path}/file",
        f"{scratch.path}-other/file",
        f"{lake.root}/file",
    ):
        lake.files.touch(path)
    for outside_path in (lake.root, f"{scratch.path}-other", f"{scratch.path}/../file"):
        with pytest.raises(PermissionError):
            scratch.remove(outside_path)
    scratch.remove()
    assert lake.files.names(lake.root) == ["file", f"{scratch.name}-other"]


def test_workspace_is_created_in_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(create_workspace(spark).path).parent == Path(checkpoint_dir)


def test_checkpoint_conf_takes_precedence_over_context_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "hdfs:///own")
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("directly", [True, False])
def test_lake_behaves_identically_on_mounted_and_hadoop_filesystems(
    spark, tmp_path, monkeypatch, directly
):
    monkeypatch.setattr(files, "is_mounted", lambda *_: directly)
    lake = Lake(spark, f"file://{tmp_path}/a b%41[")
    for _ in range(2):
        table = backfill(stock(spark), TABLE, lake, values=["2025-03-02"]).table
    assert ids(table.read()) == [3, 3] and get_run_states(lake) == ["SUCCEEDED"] * 2
    assert len(table.data_files()) == len(list(tmp_path.rglob(".part-*.crc"))) == 2
    assert (
        lake.files.names(lake.staging)
        == lake.files.names(f"{lake.control}/claims")
        == []
    )
    assert abs(
        lake.files.modified_at(table.path) - time.time()
    ) < 600 and not lake.files.modified_at(f"{lake.root}/x")


def test_only_absolute_local_paths_count_as_mounted(spark):
    paths = [
        "/lake",
        "file:/lake",
        "file:///lake",
        "lake",
        "//host/lake",
        "s3a://bucket/lake",
        "file://host/lake",
    ]
    assert [path for path in paths if is_mounted(spark, path)] == paths[:3]
    with settings(spark, {"fs.defaultFS": "hdfs://cluster"}):
        assert [path for path in paths if is_mounted(spark, path)] == paths[1:3]
