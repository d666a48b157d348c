"""Tests for compaction, repair, repartitioning, retention, catalog registration, upserts and reconciliation."""

import math
from datetime import date, datetime

import pytest

from lakeferry import (
    RequestRejected,
    SchemaUnfit,
    backfill,
    unload_partition,
    unload_table,
)
from lakeferry.functions.frames import create_report_df
from lakeferry.lake import rewrites, writes
from lakeferry.lake.layout import FORMATS
from lakeferry.operators import maintenance
from lakeferry.operators.catalog import register_table
from lakeferry.operators.merge import upsert_latest
from lakeferry.operators.reconcile import compare_rows, compare_totals
from lakeferry.storage.records import StateTable
from lakeferry.storage.shared import create_workspace
from tests.support import (
    STOCK_SCHEMA,
    TABLE,
    SimulatedCrash,
    to_multiset,
    inject_failure_once,
    directories,
    ids,
    snapshot_files,
    stock,
)


def create_fragmented_table(spark, lake, file_format="parquet"):
    """Create a table with many duplicates of one row on day 0, a few rows on day 1, and a single file on day 2."""
    df = spark.range(2400, numPartitions=1).selectExpr(
        "IF(id < 2300, 0, 1) AS day", "IF(id < 2000, 0, id) AS n"
    )
    for _ in range(3):
        backfill(df, TABLE, lake, key="day", file_format=file_format)
    return backfill(
        df.selectExpr("2 AS day", "n").limit(5),
        TABLE,
        lake,
        key="day",
        file_format=file_format,
    ).table


@pytest.mark.parametrize("file_format", FORMATS)
def test_compaction_preserves_rows_and_respects_file_limits(spark, lake, file_format):
    table = create_fragmented_table(spark, lake, file_format)
    expected_rows = to_multiset(table.read())
    untouched_files = snapshot_files(table.partition_path("day", "2"))

    assert maintenance.compact(table, max_file_rows=1000, partitions_per_step=1) == [
        "0",
        "1",
    ]
    assert (
        to_multiset(table.read()) == expected_rows
        and snapshot_files(table.partition_path("day", "2")) == untouched_files
    )
    for stats in maintenance.compute_file_statistics(table).collect():
        assert stats.largest_file_rows <= 1000
        assert table.file_counts()[stats.partition] <= math.ceil(stats.row_count / 500)
    assert table.finished_partitions() == {"0", "1", "2"} and not snapshot_files(
        f"{table.control}/rewrites"
    )
    assert maintenance.compact(table, max_file_rows=1000) == []


def test_compaction_recovery_publishes_staged_files_from_journal(
    spark, lake, monkeypatch
):
    table = create_fragmented_table(spark, lake)
    expected_rows = to_multiset(table.read())
    inject_failure_once(
        monkeypatch, "touch", lambda path: path.endswith("emptied"), SimulatedCrash()
    )
    with pytest.raises(SimulatedCrash):
        maintenance.compact(table)
    journal_files = snapshot_files(f"{table.control}/rewrites")
    staged_files = {
        "/".join(path.split("/")[-2:]): metadata
        for path, metadata in journal_files.items()
        if path.endswith(".parquet")
    }

    assert (
        maintenance.compact(lake.table(TABLE)) == []
        and to_multiset(table.read()) == expected_rows
    )
    assert (
        len(staged_files) == 2
        and staged_files.items() <= snapshot_files(table.path).items()
    )


def test_compacts_unpartitioned_table(spark, lake):
    table = unload_table(stock(spark).repartition(4), TABLE, lake).table
    maintenance.compact(table)
    assert table.file_counts() == {"": 1} and to_multiset(table.read()) == to_multiset(
        stock(spark)
    )


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, lake):
    table = backfill(stock(spark), TABLE, lake).table
    unload_partition(stock(spark), TABLE, lake, "2025-03-04")
    untouched_files = snapshot_files(table.partition_path("snapshot_day", "2025-03-02"))

    assert maintenance.remove_duplicates(table, ["entry_id"]) == [
        "2025-03-01",
        "2025-03-04",
    ]
    assert to_multiset(table.read().drop("snapshot_day_key")) == to_multiset(
        stock(spark).filter("entry_id < 6").distinct()
    )
    assert (
        snapshot_files(table.partition_path("snapshot_day", "2025-03-02"))
        == untouched_files
    )
    assert maintenance.remove_duplicates(table) == []


@pytest.mark.parametrize("file_format", FORMATS)
def test_erasure_deletes_all_matching_rows_and_skips_unaffected_partitions(
    spark, lake, file_format
):
    table = backfill(stock(spark), TABLE, lake, file_format=file_format).table
    unpartitioned = unload_table(
        stock(spark), "shop.whole", lake, file_format=file_format
    ).table
    untouched_files = snapshot_files(table.partition_path("snapshot_day", "2025-03-04"))
    keys_df = create_report_df(
        spark, [(3,), (3,), (-7,), (9,), (None,), (99,)], "on_hand bigint"
    )

    assert maintenance.erase_rows(table, keys_df).partitions == {
        file_format: ["2025-03-01", "2025-03-02"]
    }
    assert maintenance.erase_rows(unpartitioned, keys_df).partitions == {
        file_format: [""]
    }
    expected_rows = to_multiset(stock(spark).filter("entry_id IN (1, 2, 5)"))
    assert (
        to_multiset(table.read().drop("snapshot_day_key"))
        == to_multiset(unpartitioned.read())
        == expected_rows
    )
    assert table.read_quarantine().isEmpty()
    assert (
        snapshot_files(table.partition_path("snapshot_day", "2025-03-04"))
        == untouched_files
    )
    assert maintenance.erase_rows(table, keys_df) == maintenance.ErasureResult(
        {file_format: []}, []
    )
    with pytest.raises(RequestRejected):
        maintenance.erase_rows(table, keys_df.toDF("unknown"))


def test_erasure_covers_all_formats_and_reports_leftovers_from_other_runs(
    spark, lake, monkeypatch
):
    for file_format in ("orc", "parquet", "parquet"):
        table = backfill(stock(spark), TABLE, lake, file_format=file_format).table
    keys_df = create_report_df(spark, [(3,)], "entry_id bigint")

    inject_failure_once(
        monkeypatch,
        "mark_finished",
        lambda directory: directory.endswith("=2025-03-02"),
        OSError("lost"),
    )
    maintenance.compact(table)
    assert not snapshot_files(f"{table.control}/rewrites")

    inject_failure_once(
        monkeypatch,
        "mark_finished",
        lambda directory: directory.endswith("=2025-03-02"),
        SimulatedCrash(),
    )
    with pytest.raises(SimulatedCrash):
        maintenance.remove_duplicates(lake.table(TABLE))
    inject_failure_once(
        monkeypatch, "move", lambda source, _: "/staging/" in source, SimulatedCrash()
    )
    with pytest.raises(SimulatedCrash):
        unload_partition(stock(spark), TABLE, lake, "2025-03-02")

    result = maintenance.erase_rows(lake.table(TABLE), keys_df)
    assert (
        result.partitions == {"orc": ["2025-03-02"], "parquet": ["2025-03-02"]}
        and len(result.leftovers) == 2
    )
    for file_format in ("orc", "parquet"):
        files = [
            f"{lake.root}/{name}"
            for name in snapshot_files(lake.root)
            if name.endswith(f".{file_format}")
        ]
        unreported_files = [
            file for file in files if not file.startswith(tuple(result.leftovers))
        ]
        assert 3 not in ids(
            spark.read.schema("entry_id bigint")
            .format(file_format)
            .load(unreported_files)
        )


def test_deduplicates_unpartitioned_table_and_quarantine(spark, lake):
    for _ in range(2):
        unpartitioned = unload_table(stock(spark), "shop.whole", lake).table
        partitioned = backfill(stock(spark), TABLE, lake).table
    assert maintenance.remove_duplicates(unpartitioned) == [""] and to_multiset(
        unpartitioned.read()
    ) == to_multiset(stock(spark).distinct())
    maintenance.remove_duplicates(partitioned, ["entry_id"])
    assert (
        ids(partitioned.read_quarantine()) == [6]
        and maintenance.remove_duplicates(unpartitioned) == []
    )


def test_csv_dialect_is_preserved_across_jobs(spark, lake):
    stock_df = stock(spark)
    csv_kwargs = {"file_format": "csv", "options": {"header": "true", "sep": "|"}}
    table = backfill(stock_df, TABLE, lake, **csv_kwargs).table
    backfill(stock_df, TABLE, lake, file_format="csv")
    assert ids(table.read()) == sorted(2 * [1, 2, 2, 3, 4, 5])
    with pytest.raises(SchemaUnfit, match="dialect"):
        backfill(stock_df, TABLE, lake, file_format="csv", options={"sep": ";"})

    maintenance.compact(table)
    maintenance.remove_duplicates(table)
    maintenance.erase_rows(table, create_report_df(spark, [(5,)], "entry_id bigint"))
    expected_df = stock_df.filter("entry_id < 5").distinct()
    assert to_multiset(table.read().drop("snapshot_day_key")) == to_multiset(
        expected_df
    ) and ids(table.read_quarantine()) == [6]
    assert to_multiset(register_table(table, "stock_with_headers")) == to_multiset(
        table.read()
    )
    spark.sql("DROP TABLE stock_with_headers")


def test_erasure_accepts_keys_read_from_target_table(spark, lake):
    table = backfill(stock(spark), TABLE, lake).table
    keys_df = table.read().filter("on_hand < 2 OR remark = 'late'").select("entry_id")
    assert (
        len(
            maintenance.erase_rows(table, keys_df, partitions_per_step=1).partitions[
                "parquet"
            ]
        )
        == 3
    )
    assert ids(table.read()) == [1, 2, 2]


def test_repartition_table_adds_then_changes_partition_key(spark, lake):
    table = unload_table(stock(spark), TABLE, lake).table
    for key, quarantined_ids in (("snapshot_day", [6]), ("on_hand", [2, 2])):
        maintenance.repartition_table(table, key)
        assert (
            table.layouts() == {key} and ids(table.read_quarantine()) == quarantined_ids
        )
        assert to_multiset(
            table.read().drop(f"{key}_key").union(table.read_quarantine())
        ) == to_multiset(stock(spark))
    assert unload_partition(
        stock(spark), TABLE, lake, "5", key="on_hand", mode="overwrite"
    ).written


@pytest.mark.parametrize(
    "job, removal",
    [
        (lambda table: maintenance.compact(table), "empty_directories"),
        (lambda table: maintenance.remove_duplicates(table), "overwrite_partitions"),
        (
            lambda table: maintenance.repartition_table(table, "entry_id"),
            "overwrite_partitions",
        ),
    ],
    ids=["compact", "remove_duplicates", "repartition_table"],
)
def test_rewrite_crash_after_deleting_old_files_causes_no_data_loss(
    spark, lake, monkeypatch, job, removal
):
    dated_df = stock(spark).filter("entry_id < 6")
    for _ in range(2):
        table = backfill(dated_df, TABLE, lake).table

    def truncate_partition_and_crash(table, *_, **__):
        dated_df.filter("false").write.mode("overwrite").parquet(
            table.partition_path("snapshot_day", "2025-03-01")
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(writes, removal, truncate_partition_and_crash)
        job(table)

    job(table)
    assert set(to_multiset(table.read().select(dated_df.columns))) == set(
        to_multiset(dated_df)
    )
    assert table.read().count() in (5, 12)
    files_after_retry = snapshot_files(table.path)
    rewrites.recover_pending_rewrites(table)
    assert snapshot_files(table.path) == files_after_retry


def test_rewrite_rejects_unescaped_partition_directory(spark, lake):
    table = lake.table(TABLE)
    stock(spark).write.parquet(f"{table.path}/remark_key=it's")
    with pytest.raises(RequestRejected, match="not escaped"):
        maintenance.remove_duplicates(table)


def test_retention_expires_partitions_by_directory_name(spark):
    workspace = create_workspace(spark)
    table = backfill(stock(spark), TABLE, workspace.path).table
    stock(spark).write.parquet(f"{table.path}/snapshot_day_key=unknown")
    retained_files = {
        name: metadata
        for name, metadata in snapshot_files(table.path).items()
        if "03-01" not in name
    }

    assert maintenance.expire_partitions(table, 1, workspace, date(2025, 3, 3)) == [
        "2025-03-01"
    ]
    assert maintenance.expire_partitions(table, 1, workspace, date(2025, 3, 3)) == []
    assert snapshot_files(table.path) == retained_files


def test_retention_lists_but_does_not_delete_partitions_outside_workspace(spark, lake):
    table = backfill(stock(spark), TABLE, lake).table
    expired = maintenance.find_expired_partitions(table, 0, date(2025, 3, 2))
    assert expired == {f"{table.path}/snapshot_day_key=2025-03-01": "2025-03-01"}
    with pytest.raises(RequestRejected):
        maintenance.expire_partitions(table, 0, create_workspace(spark))
    assert len(directories(table.path)) == 3


@pytest.mark.parametrize("file_format", FORMATS)
def test_register_table_syncs_catalog_with_lake(spark, tmp_path, file_format):
    root = str(tmp_path / "it's a lake")
    table_name = f"stock_{file_format}"
    table = unload_partition(
        stock(spark), TABLE, root, "2025-03-01", file_format=file_format
    ).table
    assert ids(register_table(table, table_name)) == [1, 2, 2, 4]
    evolved_df = (
        stock(spark)
        if file_format == "csv"
        else stock(spark).selectExpr("*", "7 AS added")
    )
    backfill(
        evolved_df, TABLE, root, between=("2025-03-02", None), file_format=file_format
    )
    for _ in range(2):
        assert to_multiset(register_table(table, table_name)) == to_multiset(
            table.read()
        )

    partition_df = spark.table(table_name).filter("snapshot_day_key = '2025-03-02'")
    assert ids(partition_df) == [3]
    scanned_files = (
        partition_df._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .relation()
        .inputFiles()
    )
    assert all("2025-03-02" in file for file in scanned_files)
    with pytest.raises(RequestRejected, match="another table"):
        register_table(unload_table(stock(spark), "shop.other", root).table, table_name)
    spark.sql(f"DROP TABLE {table_name}")
    assert ids(table.read()) == [1, 2, 2, 3, 4, 5]


def test_upsert_keeps_latest_row_in_any_batch_order_and_preserves_state_on_failure(
    spark, tmp_path
):
    def make_row(entry_id, day, on_hand, hour):
        return (
            entry_id,
            day and date(2025, 3, day),
            on_hand,
            f"entry {entry_id}",
            datetime(2025, 3, 9, hour),
        )

    batches = [
        [make_row(1, 1, 7, 1), make_row(2, 2, None, 1), make_row(3, None, 8, 9)],
        [make_row(4, 2, 7, 2), make_row(5, 2, 7, 2), make_row(5, 2, 7, 2)],
        [make_row(6, 1, 7, 9), make_row(0, 2, None, 3)],
    ]
    batch_dfs = [create_report_df(spark, rows, STOCK_SCHEMA) for rows in batches]
    upsert_kwargs = {
        "key": ["on_hand"],
        "version": ["snapshot_day", "loaded_at", "entry_id"],
    }
    for batch_order in ((0, 1, 2, 1), (2, 1, 0)):
        state_table = StateTable(
            spark, str(tmp_path / str(len(batch_order))), batch_dfs[0].schema
        )
        for index in batch_order:
            upsert_latest(state_table, batch_dfs[index], **upsert_kwargs)
        assert ids(state_table.read()) == [0, 5]

    with pytest.raises(Exception, match="broke off"):
        upsert_latest(
            state_table,
            batch_dfs[0].repartition(2).filter("raise_error('broke off') IS NULL"),
            **upsert_kwargs,
        )
    assert ids(state_table.read()) == [0, 5]


def test_compare_totals_classifies_each_mismatch_type(spark):
    source_rows = [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, None),
        (6, None),
        (None, 1),
    ]
    target_rows = [(2, 1), (3, 1), (3, 1), (4, 2), (5, None), (6, 0), (7, 1)]
    dfs = [
        create_report_df(spark, rows, "day int, amount int")
        for rows in (source_rows, target_rows)
    ]
    statuses = {
        row.day: row.status for row in compare_totals(*dfs, "day", "amount").collect()
    }
    assert statuses == {
        1: "missing",
        2: "short",
        3: "surplus",
        4: "different",
        5: "ok",
        6: "different",
        7: "surplus",
    }


def test_rows_are_compared_as_multisets(spark):
    source_rows = [(None,), ("",), ("a",), ("a",), ("b ",)]
    target_rows = [(None,), (None,), ("a",), ("a",), ("b",)]
    dfs = [
        create_report_df(spark, rows, "text string")
        for rows in (source_rows, target_rows)
    ]
    assert set(to_multiset(compare_rows(*dfs))) == {
        (None, 1, 2),
        ("", 1, 0),
        ("b ", 1, 0),
        ("b", 0, 1),
    }
    assert compare_rows(stock(spark), stock(spark)).isEmpty()
