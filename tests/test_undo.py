"""Tests for rolling back runs."""

import pytest

from lakeferry import (
    RequestRejected,
    backfill,
    cli,
    keep_changes,
    release_partitions,
    undo_run,
    unload_partition,
    unload_table,
)
from lakeferry.operators.maintenance import compact, erase_rows
from lakeferry.operators.undo import read_change_log
from tests.support import (
    TABLE,
    SimulatedCrash,
    to_multiset,
    inject_failure_once,
    ids,
    snapshot_files,
    stock,
)

DAY = "2025-03-01"


@pytest.fixture
def table(spark, lake):
    keep_changes(lake.table(TABLE))
    return backfill(stock(spark), TABLE, lake).table


def data_files(table) -> dict:
    all_files = snapshot_files(table.path) | snapshot_files(table.quarantine_path)
    return {
        name: status
        for name, status in all_files.items()
        if not name.endswith("_SUCCESS")
    }


def get_last_run_id(table) -> int:
    return table.changes.steps()[-1]["run_id"]


def test_undo_is_idempotent_and_preserves_identical_rows_from_other_runs(
    spark, lake, table
):
    files_before = data_files(table)
    run_ids = [
        unload_partition(stock(spark), TABLE, lake, day).run_id
        for day in (DAY, DAY, "2025-03-09")
    ]
    assert (
        undo_run(lake, run_ids[0]).taken_out
        and not undo_run(lake, run_ids[0]).taken_out
    )
    assert ids(table.read([DAY])) == [1, 1, 2, 2, 2, 2, 4, 4]
    assert [
        cli.main(["undo", "--root", lake.root, str(run_id)], spark)
        for run_id in (*run_ids[1:], 404)
    ] == [0, 0, 1]
    assert (
        data_files(table) == files_before
        and "2025-03-09" not in table.partitions().values()
    )
    assert [row.kind for row in read_change_log(table, after=1).collect()] == [
        "append"
    ] * 3 + ["undo"] * 3


def test_dependent_runs_must_be_undone_in_reverse_order(spark, lake, table):
    files_before = data_files(table)
    rows_before = to_multiset(table.read())
    run_ids = []
    for job in (
        lambda: unload_partition(stock(spark), TABLE, lake, DAY),
        lambda: compact(table),
        lambda: unload_partition(
            stock(spark).filter("false"), TABLE, lake, DAY, mode="overwrite"
        ),
        lambda: unload_table(
            stock(spark).selectExpr("string(entry_id) AS entry_id"),
            TABLE,
            lake,
            mode="overwrite",
        ),
    ):
        job()
        run_ids.append(get_last_run_id(table))
    assert table.read().count() == 7 and table.read_quarantine().isEmpty()
    with pytest.raises(RequestRejected, match="undo that one first"):
        undo_run(lake, run_ids[0])
    for run_id in reversed(run_ids):
        undo_run(lake, run_id)
    assert (
        data_files(table) == files_before and to_multiset(table.read()) == rows_before
    )


def test_interrupted_swap_is_recovered_and_undo_accepts_any_attempt_id(
    spark, lake, table, monkeypatch
):
    files_before = data_files(table)
    inject_failure_once(
        monkeypatch,
        "move",
        lambda _, target: target.startswith(table.path),
        OSError("made to fail"),
    )
    retry_run_id = unload_partition(
        stock(spark).filter("entry_id = 1"), TABLE, lake, DAY, mode="overwrite"
    ).run_id
    assert ids(table.read([DAY])) == [1] and retry_run_id != get_last_run_id(table)
    inject_failure_once(
        monkeypatch,
        "move",
        lambda _, target: target.startswith(table.path),
        SimulatedCrash(),
    )
    with pytest.raises(SimulatedCrash):
        undo_run(lake, retry_run_id)
    undo_run(lake, retry_run_id)
    assert data_files(table) == files_before


def test_undo_rejects_restoring_erased_rows_or_emptying_released_partition(
    spark, lake, table
):
    backfill_run_id = get_last_run_id(table)
    release_partitions(
        stock(spark).filter("entry_id = 3"), TABLE, lake, before="2025-03-03"
    )
    with pytest.raises(RequestRejected, match="only copy"):
        undo_run(lake, backfill_run_id)
    overwrite_run_id = unload_partition(
        stock(spark).filter("entry_id = 1"), TABLE, lake, DAY, mode="overwrite"
    ).run_id
    (leftover_path,) = erase_rows(
        table, stock(spark).filter("entry_id = 2").select("entry_id")
    ).leftovers
    assert leftover_path.startswith(table.changes.archive)
    with pytest.raises(RequestRejected, match="erased"):
        undo_run(lake, overwrite_run_id)
