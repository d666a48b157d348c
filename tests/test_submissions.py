"""Tests for status lookups of in-progress runs and connector predicate pushdown. All passwords are fake."""

from datetime import date, datetime, timezone
from decimal import Decimal
from threading import Event

import duckdb
import pytest

from lakeferry import (
    ConnectorSource,
    Dispatcher,
    Lake,
    Launcher,
    RequestRejected,
    RunQueue,
    backfill,
    run_state,
    unload_partition,
)
from lakeferry.functions.frames import create_report_df
from lakeferry.operators.submissions import wait_for_run
from lakeferry.sources import DerivedSource, FrameSource
from tests.support import TABLE, FlakySource, to_multiset, stock
from tests.test_launcher import events, payload


def make_instrumented_stock_source(spark, on_open) -> DerivedSource:
    def read_rows(upstream):
        on_open()
        return upstream.rows()

    return DerivedSource(FrameSource(stock(spark)), read_rows)


def test_queue_persists_state_transitions_and_serializes_runs_per_table(spark, lake):
    started_event = Event()
    resume_event = Event()
    observer_lake = Lake(spark, lake.root)
    blocking_source = make_instrumented_stock_source(
        spark, lambda: started_event.set() or resume_event.wait(99)
    )
    failing_source = FlakySource(
        stock(spark), failures=2, message="no way to ?password=made-up"
    )
    with RunQueue(lake, parallel_tables=2) as queue:
        run_ids = [
            queue.submit(blocking_source, TABLE),
            *(
                queue.submit(stock(spark), TABLE, mode=m)
                for m in ("error", None, "odd")
            ),
        ]
        run_ids.append(queue.submit(failing_source, "shop.other"))
        failed_run = wait_for_run(observer_lake, run_ids[-1], 99)
        assert (
            started_event.wait(99)
            and queue.cancel(run_ids[2])
            and not queue.cancel(run_ids[0])
        )
        states = [run_state(observer_lake, run_id).state for run_id in run_ids]
        assert states == ["RUNNING", "WAITING", "STOPPED", "WAITING", "FAILED"]
        resume_event.set()
    assert [run_state(observer_lake, run_id).state for run_id in run_ids] == [
        "SUCCEEDED",
        "FAILED",
        "STOPPED",
        "FAILED",
        "FAILED",
    ]
    assert to_multiset(lake.table(TABLE).read()) == to_multiset(stock(spark))
    assert "no way" in failed_run.error_text and "made-up" not in failed_run.error_text
    assert (
        lake.run_log.runs().filter(f"run_id = {failed_run.attempt_id}").first().attempt
        == 1
    )
    with pytest.raises(RequestRejected):
        run_state(lake, "../runs")


def test_dispatcher_reports_in_progress_run_and_rejects_mismatched_jdbc_url(
    spark, lake, tmp_path
):
    launcher = Launcher(spark, str(tmp_path / "launcher"))
    statuses = []
    source = make_instrumented_stock_source(
        spark, lambda: statuses.extend(dispatcher.statuses().collect())
    )
    dispatcher = Dispatcher(
        launcher,
        {"net": source},
        {"lake://x": lake},
        urls={"net": "jdbc:x://h?password=made-up"},
    )
    launcher.launch(
        events(
            spark,
            {
                1: payload(JdbcUrl="jdbc:x://h?password=other"),
                2: payload(JdbcUrl="jdbc:x://g"),
            },
        )
    )
    dispatcher.run()
    run_id = lake.run_log.runs().first().run_id
    assert {(row.event_id, row.outcome, row.run_id) for row in statuses} == {
        (1, "running", run_id),
        (2, "rejected", None),
    }


def test_connector_with_query_option_pushes_down_predicates(spark, lake, monkeypatch):
    lanes = ["x' OR '1'='1", "x\\' OR 1=1 --", "x", None]
    rows = [
        (
            lane,
            date(2025, 3, n),
            datetime(2025, 3, n),
            datetime(2025, 3, n, tzinfo=timezone.utc),
            Decimal(-n),
            n == 2,
        )
        for n, lane in enumerate(lanes, 1)
    ]
    schema = "lane string, day date, wall timestamp_ntz, at timestamp, fee decimal(9, 2), true boolean"
    connection, queries = duckdb.connect(), []
    connection.register("made", create_report_df(spark, rows, schema).toArrow())
    connection.execute("CREATE SCHEMA shop; SET timezone = 'Asia/Tokyo'")

    def read_from_duckdb(_, option: str, query: str):
        arrow_table = connection.sql(query).arrow().read_all()
        queries.append((option, query, len(arrow_table)))
        return spark.createDataFrame(arrow_table, schema)

    monkeypatch.setattr(ConnectorSource, "_read", read_from_duckdb)
    source = ConnectorSource(spark, "bulk", {}, query_option="query")
    partition_filters = [("lane", lane) for lane in lanes[:2]]
    partition_filters += [
        ("wall", "2025/3/2"),
        ("at", "2025-03-02"),
        ("fee", "-2"),
        ("true", "t"),
    ]
    for index, (key, value) in enumerate(partition_filters):
        connection.execute(f"CREATE VIEW shop.t{index} AS FROM made")
        table = unload_partition(source, f"shop.t{index}", lake, value, key=key).table
        assert table.read().count() == 1 and [count for *_, count in queries[-2:]] == [
            0,
            1,
        ]
    range_result = backfill(
        source,
        "shop.t0",
        lake,
        key="day",
        between=("2025-03-03", None),
        file_format="orc",
    )
    assert queries[-1] == (
        "query",
        """SELECT * FROM shop.t0 WHERE "day" >= DATE '2025-03-03'""",
        2,
    )
    assert range_result.partitions == ["2025-03-03", "2025-03-04"]
    assert not any("\\" in query for _, query, _ in queries)
