"""End-to-end dispatch tests, from raw events to lake files. All connection settings are dummy values."""

import pytest

from lakeferry import Dispatcher, Launcher
from lakeferry.functions.frames import create_report_df
from lakeferry.operators.batch import REQUEST_COLUMNS
from lakeferry.operators.launcher import parse_events
from lakeferry.plans.requests import LAKE_PATHS, dispatch_supply_inbox
from lakeferry.plans.setting import load
from lakeferry.sources import FrameSource
from tests.support import (
    TABLE,
    SimulatedCrash,
    FlakySource,
    to_multiset,
    inject_failure_once,
    ids,
    snapshot_files,
    stock,
)
from tests.test_batch import simulate_requests
from tests.test_launcher import events, payload

ALL_IDS = [1, 2, 2, 3, 4, 5, 6]
DAY_IDS = [1, 2, 2, 4]
GRANT_SCHEMA = "connection_name string, role_name string"


@pytest.fixture
def launcher(spark, tmp_path) -> Launcher:
    return Launcher(spark, str(tmp_path / "launcher"))


@pytest.fixture
def dispatcher(spark, launcher, lake, tmp_path) -> Dispatcher:
    connections = {
        "net": FrameSource(stock(spark)),
        "other": FrameSource(stock(spark).filter("entry_id = 3")),
    }
    return Dispatcher(
        launcher, connections, {"lake://x": lake, "lake://y": str(tmp_path / "second")}
    )


def test_runs_each_submission_once_with_requested_connection_and_lake(
    spark, launcher, dispatcher, lake, tmp_path
):
    payloads = {
        1: payload(SnapshotYN="y"),
        2: payload(),
        3: payload(LakePath="lake://y//", ConnectionName="other"),
        4: payload(LakePath=str(tmp_path / "anywhere"), WriteMode="overwrite"),
        5: payload(ConnectionName="unknown"),
        6: payload(SnapshotYN="y", WriteMode="error"),
        7: payload(RoleName=""),
    }
    launcher.launch(events(spark, payloads))
    dispatcher.run(per_step=2)

    assert set(
        to_multiset(dispatcher.outcomes().select("event_id", "outcome", "rows_after"))
    ) == {
        (1, "written", 4),
        (2, "rejected", None),
        (3, "written", 1),
        (4, "rejected", None),
        (5, "rejected", None),
        (6, "failed", 4),
    }
    assert (
        ids(lake.table(TABLE).read()) == DAY_IDS
        and not (tmp_path / "anywhere").exists()
    )
    assert ids(spark.read.parquet(str(tmp_path / "second/shop/parquet/stock"))) == [3]
    files_before = snapshot_files(str(tmp_path))
    dispatcher.run()
    assert snapshot_files(str(tmp_path)) == files_before


def test_validates_and_forwards_roles_and_links_outcomes_to_runs(
    spark, launcher, lake, monkeypatch
):
    roles = []
    reads = []
    original_outcomes = Dispatcher.outcomes
    source = FlakySource(stock(spark), failures=1)
    monkeypatch.setattr(source, "with_role", lambda role: roles.append(role) or source)
    grants = create_report_df(
        spark,
        [("net", "role"), ("net", "role"), ("other", "admin"), (None, None)],
        GRANT_SCHEMA,
    )
    dispatcher = Dispatcher(launcher, {"net": source}, {"lake://x": lake}, grants)
    launcher.launch(
        events(
            spark,
            {
                1: payload(),
                2: payload(RoleName="admin"),
                3: "{",
                4: payload(),
                5: payload(),
            },
        )
    )
    assert to_multiset(dispatcher.statuses().select("outcome")) == {
        ("waiting",): 4,
        ("unreadable",): 1,
    }

    monkeypatch.setattr(
        Dispatcher, "outcomes", lambda self: reads.append(1) or original_outcomes(self)
    )
    dispatcher.run(per_step=1)
    assert roles == ["role"] * 3 and len(reads) == 1
    statuses_df = dispatcher.statuses().join(lake.run_log.runs(), "run_id", "left")
    assert set(
        to_multiset(statuses_df.select("event_id", "outcome", "attempts", "state"))
    ) == {
        (1, "written", 2, "SUCCEEDED"),
        (2, "rejected", 0, None),
        (3, "unreadable", None, None),
        (4, "written", 1, "SUCCEEDED"),
        (5, "written", 1, "SUCCEEDED"),
    }


def test_sample_inbox_outcomes_match_reference_model(spark, sample_dir):
    grants = set(
        to_multiset(
            load(spark, sample_dir, "connection_roles").select(
                "connection_name", "role_name"
            )
        )
    )
    inbox = (
        parse_events(load(spark, sample_dir, "supply_inbox").distinct())
        .orderBy("sent_at", "event_id")
        .collect()
    )
    expected = {
        row.event_id: ("rejected" if row.status == "launched" else row.status, None)
        for row in inbox
    }
    for path in LAKE_PATHS.values():
        requests = [
            (
                row.event_id,
                *(row[name] for name in REQUEST_COLUMNS),
                str(row.sent_at.date()),
            )
            for row in inbox
            if row.status == "launched"
            and row.lake_path.rstrip("/") == path
            and (row.connection_name, row.role_name) in grants
        ]
        expected |= {
            event_id: tuple(outcome)
            for event_id, *outcome in simulate_requests(sample_dir, requests)
        }
    actual = dispatch_supply_inbox(spark, sample_dir).collect()
    assert sorted(
        (row.event_id, (row.outcome, row.rows_after)) for row in actual
    ) == sorted(expected.items())


@pytest.mark.parametrize("crash_at", ["/1.json", "/2.json", "/3.json", "/stock"])
def test_crash_recovery_does_not_lose_or_duplicate_runs(
    spark, launcher, dispatcher, lake, monkeypatch, crash_at
):
    payloads = {
        1: payload(WriteMode="error"),
        2: payload(ConnectionName="other", WriteMode="overwrite"),
        3: payload(),
    }
    launcher.launch(events(spark, payloads))
    inject_failure_once(
        monkeypatch,
        "move",
        lambda _, target: target.endswith(crash_at),
        SimulatedCrash(),
    )
    with pytest.raises(SimulatedCrash):
        dispatcher.run()
    dispatcher.run()

    assert to_multiset(dispatcher.outcomes().select("outcome", "rows_after")) == {
        ("written", n): 1 for n in (7, 1, 8)
    }
    assert ids(lake.table(TABLE).read()) == sorted([*ALL_IDS, 3])
