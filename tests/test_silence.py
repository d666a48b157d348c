"""Tests for inactivity alarms on tables with no recent successful run."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeferry.streaming.silence import MICROSECOND, InactivityAlarms
from tests.support import inject_failure_once, settings

START = datetime(2025, 3, 8, 16, 30)
HOUR = timedelta(hours=1)
RUN_SCHEMA = "table_name string, started_at timestamp_ntz, state string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a helper that writes run records and runs the streaming query to completion.

    The helper returns all alarms raised so far and the number of tables in the state store.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_runs(
        *runs: tuple, lateness: timedelta = timedelta(0)
    ) -> tuple[list, int]:
        rows = [
            {"table_name": name, "started_at": START + offset, "state": state}
            for name, offset, state in runs
        ]
        pq.write_table(
            pa.Table.from_pylist(rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        monitor = InactivityAlarms(spark, f"{tmp_path}/watch", 10 * HOUR, lateness)
        query = monitor.start(
            spark.readStream.schema(RUN_SCHEMA).parquet(str(input_dir)),
            {"availableNow": True},
        )
        query.awaitTermination()
        alarms = sorted(
            (name, last_success - START, deadline - last_success)
            for name, last_success, deadline in monitor.alarms().collect()
        )
        assert all(timeout == 10 * HOUR for *_, timeout in alarms)
        return [alarm[:2] for alarm in alarms], query.lastProgress.stateOperators[
            0
        ].numRowsTotal

    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    ):
        yield process_runs


def test_inactivity_raises_one_alarm_across_restarts_and_clears_state(
    deliver, monkeypatch
):
    successful_runs = [
        (name, hours * HOUR, "SUCCEEDED")
        for name, hours in (("a", 0), ("a", 0), ("b", 0), ("b", -11))
    ]
    assert deliver(*successful_runs, ("never", 10 * HOUR, "FAILED")) == (
        [("b", -11 * HOUR)],
        2,
    )
    expected_alarms = [("a", 0 * HOUR), ("b", -11 * HOUR)]
    assert deliver(
        ("b", 10 * HOUR, "SUCCEEDED"), ("a", 10 * HOUR + MICROSECOND, "succeeded")
    ) == (expected_alarms, 1)

    inject_failure_once(
        monkeypatch,
        "move",
        lambda _, target: "/alarms/" in target,
        OSError("made to fail"),
    )
    with pytest.raises(Exception, match="made to fail"):
        deliver(("a", 50 * HOUR, "SUCCEEDED"))
    assert deliver(("never", 500 * HOUR, "RUNNING")) == (
        sorted([*expected_alarms, ("a", 50 * HOUR), ("b", 10 * HOUR)]),
        0,
    )


def test_success_within_allowed_lateness_prevents_alarm(deliver):
    initial_runs = [
        ("a", 0 * HOUR, "SUCCEEDED"),
        ("a", 14 * HOUR, "SUCCEEDED"),
        ("b", -20 * HOUR, "SUCCEEDED"),
    ]
    assert deliver(*initial_runs, lateness=8 * HOUR) == ([("b", -20 * HOUR)], 1)
    late_runs = [
        ("a", 7 * HOUR, "SUCCEEDED"),
        initial_runs[-1],
        ("c", 40 * HOUR, "FAILED"),
    ]
    assert deliver(*late_runs, lateness=8 * HOUR) == (
        [("a", 14 * HOUR), ("b", -20 * HOUR)],
        0,
    )
