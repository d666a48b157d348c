"""Tests for the core unload job: layout, save modes, request validation, the run log and retries."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import DataFrameWriter

from lakeferry import (
    CatalogSource,
    DestinationExists,
    FolderSource,
    RequestRejected,
    RunFailed,
    SchemaUnfit,
    unload,
    unload_partition,
    unload_table,
)
from lakeferry.functions.frames import create_report_df
from lakeferry.lake.formats import write_files
from lakeferry.lake.layout import FORMATS
from lakeferry.lake.run_log import Run
from lakeferry.operators.counters import compute_daily_totals
from lakeferry.operators.profiling import profile_key_positions
from lakeferry.operators.selection import sort_by_key, select_partition
from lakeferry.plans.unloads import compute_unload_run_metrics
from tests.support import (
    TABLE,
    FlakySource,
    to_multiset,
    inject_failure_once,
    directories,
    ids,
    snapshot_files,
    physical_plan,
    settings,
    get_run_states,
    stock,
)

DAY = "2025-03-01"
ALL_IDS = [1, 2, 2, 3, 4, 5, 6]
DAY_IDS = [1, 2, 2, 4]


@pytest.mark.parametrize("file_format", FORMATS)
@pytest.mark.parametrize("flag", ["n", "y"])
@pytest.mark.parametrize("mode", ["append", "overwrite", "ignore", "errorifexists"])
def test_save_modes_on_new_and_existing_destinations(
    spark, lake, file_format, flag, mode
):
    stock_df = stock(spark)
    request = {"flag": flag, "file_format": file_format, "mode": mode, "value": DAY}
    first_result = unload(stock_df.filter("entry_id = 1"), TABLE, lake, **request)
    partition_suffix = "/snapshot_day_key=2025-03-01" if flag == "y" else ""
    assert (
        first_result.written
        and first_result.destination
        == f"{lake.root}/shop/{file_format}/stock{partition_suffix}"
    )
    assert ids(first_result.table.read()) == [1]
    files_before = snapshot_files(first_result.table.path)

    selected_ids = DAY_IDS if flag == "y" else ALL_IDS
    if mode == "errorifexists":
        with pytest.raises(DestinationExists):
            unload(stock_df, TABLE, lake, **request)
    else:
        assert unload(stock_df, TABLE, lake, **request).written == (mode != "ignore")
    assert ids(first_result.table.read()) == {
        "append": [1, *selected_ids],
        "overwrite": selected_ids,
    }.get(mode, [1])
    assert "_SUCCESS" in snapshot_files(first_result.destination)
    if mode != "overwrite":
        assert files_before.items() <= snapshot_files(first_result.table.path).items()


@pytest.mark.parametrize("mode", ["overwrite", "ignore", "error", "default"])
def test_save_mode_applies_only_to_target_partition(spark, lake, mode):
    sibling_result = unload_partition(stock(spark), TABLE, lake, "2025-03-02")
    files_before = snapshot_files(sibling_result.destination)
    assert ids(
        unload_partition(stock(spark), TABLE, lake, DAY, mode=mode).table.read()
    ) == [1, 2, 2, 3, 4]
    assert snapshot_files(sibling_result.destination) == files_before


def test_files_retain_key_column_and_reads_use_partition_pruning(spark, lake):
    result = unload_partition(stock(spark), TABLE, lake, DAY)
    assert spark.read.parquet(result.destination).columns == stock(spark).columns
    plan = physical_plan(result.table.read().filter(f"snapshot_day_key = '{DAY}'"))
    assert "PartitionFilters: [isnotnull(snapshot_day_key" in plan


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_empty_extract_creates_destination(spark, lake, mode):
    result = unload_partition(stock(spark), TABLE, lake, "2025-03-03", mode=mode)
    assert directories(result.table.path) == ["snapshot_day_key=2025-03-03"]
    assert result.table.read().isEmpty()
    with pytest.raises(DestinationExists):
        unload_partition(stock(spark), TABLE, lake, "2025-03-03", mode="error")


def test_overwrite_with_empty_extract_truncates_partition(spark, lake):
    unload_partition(stock(spark), TABLE, lake, DAY)
    result = unload_partition(
        stock(spark).filter("entry_id = 3"), TABLE, lake, DAY, mode="overwrite"
    )
    assert result.table.read().isEmpty()


def test_flag_format_and_mode_are_case_insensitive(spark, lake):
    result = unload(
        stock(spark),
        TABLE,
        lake.root + "//",
        flag="Y",
        file_format="ORC",
        mode="Overwrite",
        value=DAY,
    )
    assert result.destination == f"{lake.root}/shop/orc/stock/snapshot_day_key={DAY}"


def test_partition_value_defaults_to_today_in_session_time_zone(spark, lake):
    assert ids(
        unload_partition(stock(spark), TABLE, lake, today=date(2025, 3, 2)).table.read()
    ) == [3]
    days = []
    for time_zone in ("+14:00", "-12:00"):
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            days.append(
                date.fromisoformat(
                    unload_partition(stock(spark), TABLE, lake).destination[-10:]
                )
            )
    assert (
        days[1] < days[0]
        and abs((days[0] - datetime.now(timezone.utc).date()).days) <= 1
    )


@pytest.mark.parametrize(
    "table, request_",
    [
        (None, {}),
        ("stock", {}),
        ("a.b.c", {}),
        ("shop./stock", {}),
        ("shop.stock\n", {}),
        ("shop.stock; drop table x", {}),
        (TABLE, {"flag": "yes"}),
        (TABLE, {"file_format": "avro"}),
        (TABLE, {"mode": "replace"}),
        (TABLE, {"flag": "y", "key": "absent", "value": DAY}),
        (TABLE, {"flag": "y", "key": "", "value": DAY}),
        (TABLE, {"flag": "y", "value": "2025-02-30"}),
        (TABLE, {"flag": "y", "value": f"{DAY}' OR '1'='1"}),
        (TABLE, {"flag": "y", "key": "remark", "value": ""}),
        (TABLE, {"flag": "y", "key": "on_hand", "value": "5", "strict": True}),
        (TABLE, {"flag": "y", "value": "2025-3-1", "strict": True}),
    ],
)
def test_invalid_requests_are_rejected_and_logged_without_writing_data(
    spark, lake, table, request_
):
    with pytest.raises(RequestRejected):
        unload(stock(spark), table, lake, **request_)
    assert directories(lake.root) == ["_control"]
    assert get_run_states(lake) == ["FAILED"]


def test_empty_root_path_is_rejected(spark):
    with pytest.raises(RequestRejected):
        unload(stock(spark), TABLE, "")


def test_write_rejects_conflicting_partition_layout(spark, lake):
    stock_df = stock(spark)
    unload_partition(stock_df, TABLE, lake, DAY)
    for request in (
        {},
        {"mode": "ignore"},
        {"flag": "y", "key": "on_hand", "value": "5"},
    ):
        with pytest.raises(RequestRejected, match="layout"):
            unload(stock_df, TABLE, lake, **request)
    assert (
        ids(unload_table(stock_df, TABLE, lake, mode="overwrite").table.read())
        == ALL_IDS
    )
    with pytest.raises(RequestRejected, match="layout"):
        unload_partition(stock_df, TABLE, lake, DAY, mode="overwrite")


def test_read_rejects_mixed_layout_from_external_writer(spark, lake):
    table = unload_partition(stock(spark), TABLE, lake, DAY).table
    write_files(stock(spark), table.path)
    with pytest.raises(RequestRejected, match="mixes"):
        table.read()


def test_externally_written_table_supports_read_and_append(spark, lake):
    table = lake.table(TABLE)
    stock(spark).filter("entry_id = 3").drop("remark").write.parquet(
        table.partition_path("snapshot_day", "2025-03-02")
    )
    assert table.read().dtypes[-1] == ("snapshot_day_key", "string")
    assert unload_partition(stock(spark), TABLE, lake, DAY).schema_change.added == (
        "remark",
    )
    assert ids(table.read()) == [1, 2, 2, 3, 4]


def test_overwriting_table_from_itself_is_rejected(spark, lake):
    table = unload_table(stock(spark), TABLE, lake).table
    with pytest.raises(RequestRejected):
        unload_table(table.read(), TABLE, lake, mode="overwrite")
    assert ids(table.read()) == ALL_IDS


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_schema_evolution_allows_added_dropped_and_reordered_columns(
    spark, lake, file_format
):
    stock_df = stock(spark)
    unload_table(stock_df.drop("remark"), TABLE, lake, file_format=file_format)
    result = unload_table(
        stock_df.select(stock_df.columns[::-1]).drop("on_hand"),
        TABLE,
        lake,
        file_format=file_format,
    )
    assert (result.schema_change.added, result.schema_change.dropped) == (
        ("remark",),
        ("on_hand",),
    )
    expected_df = stock_df.drop("remark").unionByName(
        stock_df.drop("on_hand"), allowMissingColumns=True
    )
    assert to_multiset(result.table.read()) == to_multiset(expected_df)


def test_incompatible_schema_changes_are_rejected_unless_overwriting(spark, lake):
    stock_df = stock(spark)
    for file_format, incompatible_df in (
        ("parquet", stock_df.withColumn("on_hand", stock_df.remark)),
        ("csv", stock_df.select(stock_df.columns[::-1])),
    ):
        unload_table(stock_df, TABLE, lake, file_format=file_format)
        with pytest.raises(SchemaUnfit):
            unload_table(incompatible_df, TABLE, lake, file_format=file_format)
        table = unload_table(
            incompatible_df, TABLE, lake, file_format=file_format, mode="overwrite"
        ).table
        assert to_multiset(table.read()) == to_multiset(incompatible_df)


def test_run_log_records_each_run_with_source_schema(spark, lake):
    result = unload_table(stock(spark), TABLE, lake, request_id=41)
    with pytest.raises(SchemaUnfit):
        unload_table(
            stock(spark).selectExpr("array(entry_id) AS entries"),
            TABLE,
            lake,
            file_format="csv",
        )

    succeeded, failed = lake.run_log.runs().orderBy("started_at").collect()
    assert (
        succeeded.state,
        succeeded.request_id,
        succeeded.table_name,
        failed.state,
    ) == ("SUCCEEDED", 41, TABLE, "FAILED")
    assert [tuple(column) for column in succeeded.source_columns] == stock(spark).dtypes
    assert (
        result.source_schema == stock(spark).schema
        and succeeded.started_at < succeeded.ended_at
    )
    totals_df = (
        compute_daily_totals(lake.run_log.counters())
        .groupBy("table_name")
        .sum("invocations", "errors")
    )
    assert to_multiset(totals_df) == {(TABLE, 2, 1): 1}


def test_run_log_filters_by_start_date(lake):
    for day in (1, 2, 3):
        with lake.run_log.recording(
            Run(TABLE, request_id=day, started_at=f"2025-03-0{day}T23:59:59")
        ):
            pass
    assert sorted(
        run.request_id for run in lake.run_log.runs(since=date(2025, 3, 2)).collect()
    ) == [2, 3]
    assert lake.run_log.counters(since=date(2025, 3, 4)).isEmpty()


def test_unload_metrics_are_computed_from_run_log(spark, sample_dir):
    metrics_df = compute_unload_run_metrics(spark, sample_dir).select(
        "table_name", "invocations", "errors"
    )
    expected = {
        ("supply.stock_days", 1, 0),
        ("supply.freight_orders", 1, 0),
        ("supply.depots", 1, 0),
    }
    assert set(to_multiset(metrics_df)) == expected | {("supply.consignments", 1, 1)}


@pytest.mark.parametrize("mode", ["append", "overwrite", "ignore", "errorifexists"])
def test_failed_write_is_retried_once_without_exposing_partial_data(spark, lake, mode):
    attempts = []

    def record_attempt(run):
        files = snapshot_files(lake.root)
        attempts.append(
            (
                run.attempt,
                run.state,
                any(name.startswith("shop/parquet/stock/part-") for name in files),
            )
        )

    result = unload_table(
        FlakySource(stock(spark), failures=1),
        TABLE,
        lake,
        mode=mode,
        on_attempt=record_attempt,
    )
    assert attempts == [(0, "FAILED", False), (1, "SUCCEEDED", True)]
    assert ids(result.table.read()) == ALL_IDS
    first_attempt, second_attempt = lake.run_log.runs().orderBy("attempt").collect()
    assert second_attempt.previous_run_id == first_attempt.run_id


def test_run_fails_when_retries_are_exhausted(spark, lake):
    unload_partition(stock(spark), TABLE, lake, "2025-03-02")
    with pytest.raises(RunFailed, match="broke off"):
        unload_partition(
            FlakySource(stock(spark), failures=2),
            TABLE,
            lake,
            "2025-03-02",
            mode="overwrite",
        )
    assert get_run_states(lake) == ["SUCCEEDED", "FAILED", "FAILED"]
    assert ids(lake.table(TABLE).read()) == [3]


def test_retry_after_partial_commit_does_not_duplicate_rows(spark, lake, monkeypatch):
    table = unload_table(stock(spark).filter("false"), TABLE, lake).table
    inject_failure_once(
        monkeypatch,
        "move",
        lambda _, target: target.startswith(f"{table.path}/part-00001"),
        OSError("lost"),
    )
    unload_table(stock(spark).repartition(3), TABLE, lake)
    assert get_run_states(lake) == ["SUCCEEDED", "FAILED", "SUCCEEDED"]
    assert ids(table.read()) == ALL_IDS
    assert not snapshot_files(f"{lake.control}/staging")


def test_passwords_are_redacted_from_run_log_and_exceptions(spark, lake):
    # The URL and password are dummy test values.
    source = FlakySource(
        stock(spark),
        failures=2,
        message="no answer from jdbc:x://h?Password=made-up&ssl=1",
    )
    with pytest.raises(RunFailed, match=r"Password=\*\*\*&ssl=1") as exc_info:
        unload_table(source, TABLE, lake)
    assert exc_info.value.__cause__ is None and exc_info.value.__suppress_context__
    assert "made-up" not in str(exc_info.value) + str(lake.run_log.runs().collect())


def test_unload_from_folder_and_catalog_sources(spark, lake, tmp_path):
    stock(spark).write.orc(str(tmp_path / "stock.orc"))
    spark.sql("CREATE DATABASE shop")
    try:
        stock(spark).write.saveAsTable(TABLE)
        for source in (
            FolderSource(spark, str(tmp_path), "shop", file_format="orc"),
            CatalogSource(spark),
        ):
            assert (
                ids(unload_table(source, TABLE, lake, mode="overwrite").table.read())
                == ALL_IDS
            )
            for unknown_table in ("shop.other", "other.stock"):
                with pytest.raises(RequestRejected):
                    unload_table(source, unknown_table, lake)
    finally:
        spark.sql("DROP DATABASE shop CASCADE")


@pytest.mark.parametrize(
    "key, value, pushed",
    [
        ("due_day", "2025-03-14", "EqualTo(due_day,2025-03-14)"),
        ("priority", "02", "EqualTo(priority,2)"),
        ("lane", "north", "EqualTo(lane,north)"),
        ("lane", "a\\b", "EqualTo(lane,a\\b)"),
        ("pickup_local", "2025-03-03", "EqualTo(pickup_local,2025-03-03T00:00)"),
    ],
)
def test_partition_filter_is_pushed_down_without_shuffle(
    spark, sample_dir, key, value, pushed
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            select_partition(
                spark.read.parquet(f"{sample_dir}/freight_orders.parquet"), key, value
            )
        )
    assert pushed in plan and "Exchange" not in plan


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_unload_write_uses_single_filtered_scan(
    spark, lake, sample_dir, monkeypatch, mode
):
    plans, original_save = [], DataFrameWriter.save

    def capture_plan_and_save(writer, *args):
        plans.append(physical_plan(writer._df))
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    orders_df = spark.read.parquet(f"{sample_dir}/freight_orders.parquet")
    unload_partition(orders_df, TABLE, lake, "2", key="priority", mode=mode)
    (plan,) = plans
    assert "EqualTo(priority,2)" in plan and "Exchange" not in plan


def test_sorted_write_splits_hot_key_across_files_in_key_order(spark, lake):
    skewed_df = spark.range(4000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, nullif(id % 7, 2), 3) AS day", "id % 50 AS n"
    )
    days = [row.day for row in sort_by_key(skewed_df, "day").collect()]
    assert days == sorted(days, key=lambda day: (day is None, day))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table = unload_table(skewed_df, TABLE, lake, sort_by="day").table
    assert (
        table.read(file_name="file").filter("day = 3").select("file").distinct().count()
        > 2
    )
    expected = {
        (day, days.index(day) + 1, days.index(day) + days.count(day), days.count(day))
        for day in set(days)
    }
    assert set(to_multiset(profile_key_positions(table, "day"))) == expected


def test_key_position_profile_detects_unclustered_table(spark, lake):
    table = unload_table(
        create_report_df(spark, [(1,), (2,), (2,), (1,)], "day int").coalesce(1),
        TABLE,
        lake,
    ).table
    assert set(to_multiset(profile_key_positions(table, "day"))) == {
        (1, 1, 4, 2),
        (2, 2, 3, 2),
    }
