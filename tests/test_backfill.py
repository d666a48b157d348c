"""Tests for multi-partition runs: backfills, resumed backfills, late-data reloads and incremental unloads."""

from importlib import import_module

import pytest

from lakeferry import (
    Lake,
    RequestRejected,
    RunFailed,
    backfill,
    reload_changed_partitions,
    resume_backfill,
    sync_partitions,
    unload_increment,
    unload_partition,
    unload_table,
)
from lakeferry.functions.frames import create_report_df
from lakeferry.lake.layout import FORMATS
from lakeferry.operators.maintenance import (
    compact,
    remove_duplicates,
    repartition_table,
)
from tests.odd_tables import LANES
from tests.support import (
    TABLE,
    SimulatedCrash,
    FlakySource,
    to_multiset,
    inject_failure_once,
    directories,
    ids,
    snapshot_files,
    settings,
    get_run_states,
    stock,
)

DAYS = ["2025-03-01", "2025-03-02", "2025-03-04"]
DATED_IDS = [1, 2, 2, 3, 4, 5]


@pytest.mark.parametrize("file_format", FORMATS)
@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_backfill_matches_per_partition_unloads(
    spark, lake, tmp_path, file_format, mode
):
    result = backfill(stock(spark), TABLE, lake, file_format=file_format, mode=mode)
    reference_lake = Lake(spark, str(tmp_path / "singly"))
    for day in DAYS:
        expected = unload_partition(
            stock(spark), TABLE, reference_lake, day, file_format=file_format
        ).table

    assert result.partitions == DAYS and result.table.finished_partitions() == set(DAYS)
    assert directories(result.table.path) == directories(expected.path)
    assert to_multiset(result.table.read(location="place")) == to_multiset(
        expected.read(location="place")
    )
    assert ids(result.table.read_quarantine()) == [6]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_edge_case_strings_get_separate_partitions(spark, lake, mode):
    df = create_report_df(spark, list(enumerate(LANES)), "entry_id bigint, lane string")
    table = backfill(df, TABLE, lake, key="lane", mode=mode).table
    invalid_lanes = [None, "", "tab\there", "x" * 81]
    assert set(to_multiset(table.read_quarantine().select("lane"))) == {
        (lane,) for lane in invalid_lanes
    }
    assert to_multiset(table.read().select("lane", "lane_key")) == {
        (lane, lane): 1 for lane in LANES if lane not in invalid_lanes
    }
    assert [row.lane_key for row in table.read(["{x}"]).collect()] == ["{x}"]
    assert table.finished_partitions() == set(LANES) - set(invalid_lanes)


def test_overwrite_replaces_only_selected_partitions_with_source_rows(spark, lake):
    table = backfill(stock(spark), TABLE, lake).table
    files_before = snapshot_files(table.path)
    source_df = stock(spark).filter("entry_id IN (4, 5)")
    for _ in range(2):
        result = backfill(
            source_df, TABLE, lake, between=(None, "2025-03-03"), mode="overwrite"
        )
        assert result.partitions == ["2025-03-01"] and ids(table.read()) == [3, 4, 5]
    assert {
        name: stat for name, stat in files_before.items() if "03-01" not in name
    }.items() <= snapshot_files(table.path).items()


@pytest.mark.parametrize(
    "arguments",
    [
        {"values": ["2025-03-01", "2025-02-30"]},
        {"between": ("2025-03-01", "soon")},
        {"between": ("2025-03-02", "2025-03-01")},
        {"values": DAYS, "between": (None, None)},
        {"key": "remark", "values": ["one\ntwo"]},
        {"mode": "ignore"},
    ],
)
def test_invalid_backfills_are_rejected_and_logged(spark, lake, arguments):
    with pytest.raises(RequestRejected):
        backfill(stock(spark), TABLE, lake, **arguments)
    assert directories(lake.root) == ["_control"] and get_run_states(lake) == ["FAILED"]


def test_rejects_source_column_shadowing_partition_column(spark, lake):
    with pytest.raises(RequestRejected, match="hide"):
        backfill(stock(spark).selectExpr("*", "1 AS Snapshot_Day_Key"), TABLE, lake)


def test_large_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 0, id % 20) AS day", "md5(string(id)) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        file_counts = backfill(df, TABLE, lake, key="day").table.file_counts()
    assert file_counts["0"] >= 4 and len(file_counts) == 11


def test_backfill_retry_after_publish_failure_does_not_duplicate_rows(
    spark, lake, monkeypatch
):
    inject_failure_once(
        monkeypatch,
        "move",
        lambda _, target: target.endswith("=2025-03-02"),
        OSError("lost"),
    )
    result = backfill(stock(spark), TABLE, lake)
    assert get_run_states(lake) == ["FAILED", "SUCCEEDED"]
    assert result.partitions == DAYS and ids(result.table.read()) == DATED_IDS


def test_resume_writes_only_incomplete_partitions(spark, lake):
    source = FlakySource(
        stock(spark), failures=1, at="snapshot_day = DATE '2025-03-04' AND on_hand = 1"
    )
    table = unload_partition(stock(spark), TABLE, lake, "2025-03-01").table
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    stock(spark).limit(1).write.options(**no_marker_options).parquet(
        table.partition_path("snapshot_day", "2025-03-02")
    )
    committed_files = snapshot_files(table.partition_path("snapshot_day", "2025-03-01"))
    with pytest.raises(RunFailed):
        resume_backfill(source, TABLE, lake, retries=0)

    assert resume_backfill(source, TABLE, lake).partitions == DAYS[1:]
    assert ids(table.read()) == DATED_IDS
    assert (
        snapshot_files(table.partition_path("snapshot_day", "2025-03-01"))
        == committed_files
    )
    files_after_resume = snapshot_files(table.path)
    assert (
        resume_backfill(source, TABLE, lake).partitions == []
        and snapshot_files(table.path) == files_after_resume
    )


def test_crash_loses_only_in_progress_step(spark, lake, monkeypatch):
    inject_failure_once(
        monkeypatch,
        "mark_finished",
        lambda path: path.endswith("=2025-03-02"),
        SimulatedCrash(),
    )
    with pytest.raises(SimulatedCrash):
        resume_backfill(stock(spark), TABLE, lake, partitions_per_step=1)
    result = resume_backfill(stock(spark), TABLE, lake, partitions_per_step=1)
    assert result.partitions == DAYS[1:] and ids(result.table.read()) == DATED_IDS
    assert get_run_states(lake) == ["STOPPED", "SUCCEEDED"]


def test_pagination_processes_all_partitions(spark, lake, monkeypatch):
    for setting in ("PARTITIONS_PER_PAGE", "VALUES_PER_READ"):
        monkeypatch.setattr(import_module("lakeferry.operators.backfill"), setting, 2)
    df = spark.range(10).selectExpr("id AS entry_id", "id % 5 AS day")
    assert resume_backfill(df, TABLE, lake, key="day").partitions == list("01234")
    table = backfill(df, TABLE, lake, key="day").table
    assert compact(table) == remove_duplicates(table) == list("01234")
    assert sync_partitions(
        df.filter("entry_id < 5"), TABLE, lake, key="day"
    ).reloaded == list("01234")
    assert ids(table.read()) == list(range(5))


@pytest.mark.parametrize(
    "job",
    [
        lambda df, lake: backfill(
            df, TABLE, lake, key="lane", between=(None, None), mode="overwrite"
        ),
        lambda df, lake: resume_backfill(df, TABLE, lake, key="lane"),
        lambda df, lake: sync_partitions(df, TABLE, lake, key="lane"),
        lambda df, lake: reload_changed_partitions(
            df, TABLE, lake, key="lane", arrival="entry_id", since="0"
        ),
    ],
    ids=["range", "resume", "sync", "reload"],
)
def test_selected_rows_are_written_or_quarantined_exactly_once(spark, lake, job):
    lanes = ["north", "x" * 80, "x" * 81, "x" * 81, "", "tab\there"]
    df = create_report_df(spark, list(enumerate(lanes)), "entry_id bigint, lane string")
    table = lake.table(TABLE)
    for _ in range(2):
        assert job(df, lake).quarantined == 4
        assert (ids(table.read()), ids(table.read_quarantine())) == (
            [0, 1],
            [2, 3, 4, 5],
        )


def test_overwrite_replaces_only_quarantined_keys_with_source_rows(spark, lake):
    df = create_report_df(
        spark,
        list(enumerate([None, "a\n", "m", "m\n", "m\t"])),
        "entry_id bigint, lane string",
    )
    assert backfill(df, TABLE, lake, key="lane", between=("m", None)).quarantined == 2
    table = backfill(df, TABLE, lake, key="lane", mode="overwrite").table
    updated_df = df.filter("entry_id <> 3").selectExpr(
        "entry_id + 10 AS entry_id", "lane"
    )
    backfill(updated_df, TABLE, lake, key="lane", between=("m", "n"), mode="overwrite")
    assert ids(table.read_quarantine()) == [0, 1, 3, 14]


@pytest.mark.parametrize(
    "kind, values",
    [
        ("string", ["A", "a\\b", "a]", "é"]),
        ("boolean", ["false", "true", "true", None]),
        ("decimal(5,2)", ["-1", "2.5", "10", "11"]),
        *(
            (dtype, ["-3", "9", "10", "100"])
            for dtype in ("tinyint", "smallint", "int", "bigint")
        ),
        *(
            (dtype, [*DAYS, "2026-01-01"])
            for dtype in ("date", "timestamp", "timestamp_ntz")
        ),
    ],
)
def test_range_backfill_matches_per_partition_unloads_for_each_key_type(
    spark, lake, tmp_path, kind, values
):
    df = create_report_df(
        spark, list(enumerate(values)), "entry_id bigint, text string"
    )
    df = df.selectExpr("entry_id", f"CAST(text AS {kind}) AS part")
    table = backfill(df, TABLE, lake, key="part", between=(values[1], values[2])).table
    for value in set(values[1:3]):
        expected = unload_partition(
            df, TABLE, str(tmp_path / "singly"), value, key="part"
        ).table
    assert ids(table.read()) == [1, 2] and to_multiset(
        table.read(location="place")
    ) == to_multiset(expected.read(location="place"))


def test_reloads_only_partitions_with_late_arriving_rows(spark, lake):
    table = backfill(stock(spark).filter("loaded_at < '2025-03-04'"), TABLE, lake).table
    files_before = snapshot_files(table.partition_path("snapshot_day", "2025-03-02"))
    assert reload_changed_partitions(
        stock(spark), TABLE, lake, since="2025-03-04"
    ).partitions == [DAYS[0], DAYS[2]]
    assert (
        reload_changed_partitions(
            stock(spark), TABLE, lake, since="2026-01-01"
        ).partitions
        == []
    )
    assert ids(table.read()) == DATED_IDS
    assert (
        snapshot_files(table.partition_path("snapshot_day", "2025-03-02"))
        == files_before
    )


def test_increments_write_each_row_exactly_once_for_any_cutoff(spark, lake):
    df, table = stock(spark), lake.table(TABLE)
    steps = [
        (df, "2025-03-01 21:00", [1]),
        (df, "2025-03-01", [1]),
        (df.filter("entry_id <= 3"), None, [1, 2, 2, 3]),
        (df, "2025-03-02 20:00", [1, 2, 2, 3]),
        (df, None, DATED_IDS),
        (df, None, DATED_IDS),
    ]
    files_before = {}
    for source_df, cutoff, expected_ids in steps:
        unload_increment(source_df, TABLE, lake, before=cutoff)
        assert (
            ids(table.read()) == expected_ids
            and files_before.items() <= snapshot_files(table.path).items()
        )
        files_before = snapshot_files(table.path)
    assert ids(table.read_quarantine()) == [6]


def test_failed_increment_does_not_advance_watermark(spark, lake):
    with pytest.raises(RunFailed):
        unload_increment(
            FlakySource(stock(spark), failures=2), TABLE, lake, before="2025-03-03"
        )
    assert ids(unload_increment(stock(spark), TABLE, lake).table.read()) == DATED_IDS


@pytest.mark.parametrize(
    "crash_at", ["receipts/increment-1.json", "=2025-03-02", "increment-000001.json"]
)
def test_crashed_increment_is_recovered_by_next_increment(
    spark, lake, monkeypatch, crash_at
):
    inject_failure_once(
        monkeypatch,
        "move",
        lambda _, target: target.endswith(crash_at),
        SimulatedCrash(),
    )
    with pytest.raises(SimulatedCrash):
        unload_increment(stock(spark), TABLE, lake, before="2025-03-03")
    assert ids(unload_increment(stock(spark), TABLE, lake).table.read()) == DATED_IDS


OTHER_JOBS = {
    "backfill": lambda df, lake: backfill(df, TABLE, lake, mode="overwrite"),
    "sync": lambda df, lake: sync_partitions(df, TABLE, lake),
    "reload": lambda df, lake: reload_changed_partitions(
        df, TABLE, lake, since="2025-03-02"
    ),
    "one day": lambda df, lake: unload_partition(
        df, TABLE, lake, "2025-03-01", mode="overwrite"
    ),
}


@pytest.mark.parametrize("job", OTHER_JOBS)
@pytest.mark.parametrize("after_an_increment", [False, True])
def test_increments_do_not_duplicate_or_skip_rows_after_another_job(
    spark, lake, job, after_an_increment
):
    df, table = stock(spark), lake.table(TABLE)
    if after_an_increment:
        unload_increment(df, TABLE, lake, before="2025-03-01 21:00")
    OTHER_JOBS[job](df.filter("entry_id <> 5"), lake)
    unload_increment(df, TABLE, lake, before="2025-03-03")
    unload_increment(df, TABLE, lake)
    assert (ids(table.read()), ids(table.read_quarantine())) == (DATED_IDS, [6])


def test_crashed_increment_is_recovered_before_another_job_writes(
    spark, lake, monkeypatch
):
    inject_failure_once(
        monkeypatch,
        "move",
        lambda _, target: target.endswith("=2025-03-02"),
        SimulatedCrash(),
    )
    with pytest.raises(SimulatedCrash):
        unload_increment(stock(spark), TABLE, lake, before="2025-03-03")
    sync_partitions(stock(spark), TABLE, lake)
    assert ids(unload_increment(stock(spark), TABLE, lake).table.read()) == DATED_IDS


def test_failed_reload_preserves_checkpoints(spark, lake):
    table = unload_increment(stock(spark), TABLE, lake, before="2025-03-03").table
    control_files = {
        name for name in snapshot_files(table.control) if name.endswith(".json")
    }
    with pytest.raises(RunFailed):
        unload_partition(
            FlakySource(stock(spark), failures=2),
            TABLE,
            lake,
            "2025-03-02",
            mode="overwrite",
        )
    assert {
        name for name in snapshot_files(table.control) if name.endswith(".json")
    } == control_files
    assert ids(unload_increment(stock(spark), TABLE, lake).table.read()) == DATED_IDS


def test_retried_increment_reports_written_partitions(spark, lake, monkeypatch):
    inject_failure_once(
        monkeypatch,
        "move",
        lambda _, target: target.endswith("=2025-03-02"),
        OSError("lost"),
    )
    result = unload_increment(stock(spark), TABLE, lake)
    assert (result.partitions, result.quarantined, ids(result.table.read())) == (
        DAYS,
        1,
        DATED_IDS,
    )


def test_backfill_and_per_partition_unloads_validate_values_consistently(spark, lake):
    lanes = ["x" * 80, "x" * 81, "é" * 41, "tab\there"]
    df = create_report_df(spark, list(enumerate(lanes)), "id int, lane string")
    rejected_lanes = []
    for lane in lanes:
        try:
            unload_partition(df, TABLE, lake, lane, key="lane")
        except RequestRejected:
            rejected_lanes.append(lane)
    expected = to_multiset(lake.table(TABLE).read())
    table = backfill(df, TABLE, lake, key="lane", mode="overwrite").table
    assert to_multiset(table.read()) == expected and {
        row.lane for row in table.read_quarantine().collect()
    } == set(rejected_lanes)
    repartition_table(table, "id")
    assert to_multiset(table.read().drop("id_key")) == to_multiset(df)


def test_full_table_overwrite_clears_quarantine(spark, lake):
    assert backfill(stock(spark), TABLE, lake).quarantined == 1
    table = unload_table(stock(spark), TABLE, lake, mode="overwrite").table
    assert (
        to_multiset(table.read()) == to_multiset(stock(spark))
        and table.read_quarantine().isEmpty()
    )
