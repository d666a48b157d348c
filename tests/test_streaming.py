"""Tests that streaming jobs match their batch counterparts across restarts and replayed micro-batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lakeferry import LakeError, backfill
from lakeferry.operators.launcher import summarize_job_events, parse_events
from lakeferry.operators.maintenance import compact
from lakeferry.plans.setting import load
from lakeferry.streaming.base import STATE_STORE_PROVIDER_KEY
from lakeferry.streaming.counters import HOURLY_TOTALS_SQL, HourlyTotals
from lakeferry.streaming.launcher import StreamingLauncher
from lakeferry.streaming.unload import start_unload
from tests.support import (
    TABLE,
    NON_DEFAULT_CONF,
    assert_matches_sql,
    to_multiset,
    inject_failure_once,
    ids,
    settings,
    stock,
)

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
TIMEOUT_SECONDS = 120


class MicroBatchFeed:
    """A file stream source that feeds a table in chunks, one file per micro-batch."""

    def __init__(self, rows, folder: Path):
        self.rows = rows
        self.folder = folder / "feed"
        self.folder.mkdir()

    def deliver(self, rows) -> None:
        rows.coalesce(1).write.mode("append").parquet(str(self.folder))

    def run(self, start_query) -> None:
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema).option(
            "maxFilesPerTrigger", 1
        )
        query = start_query(
            reader.parquet(str(self.folder)), trigger=AVAILABLE_NOW_TRIGGER
        )
        try:
            assert query.awaitTermination(TIMEOUT_SECONDS)
        finally:
            query.stop()

    def run_in_parts(self, start_query, monkeypatch, crash_at: str) -> None:
        """Stream all rows, delivering one chunk twice. The first run fails just before creating ``crash_at``."""
        first_df, second_df, third_df = self.rows.randomSplit([1.0, 1.0, 1.0], seed=1)
        self.deliver(first_df)
        self.deliver(second_df)
        inject_failure_once(
            monkeypatch,
            "move",
            lambda _, target: target.endswith(crash_at),
            OSError("lost"),
        )
        with pytest.raises(StreamingQueryException, match="lost"):
            self.run(start_query)
        self.run(start_query)
        self.replay_last_batch()
        self.deliver(third_df.union(first_df))
        self.run(start_query)

    def replay_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
        (commits_dir,) = self.folder.parent.rglob("commits")
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("crash_at", ["receipts/0.json", "=2025-03-02"])
def test_streaming_unload_is_exactly_once_and_supports_compaction(
    spark, lake, tmp_path, monkeypatch, crash_at
):
    def start_query(stream_df, trigger):
        return start_unload(stream_df, TABLE, lake, trigger=trigger)

    stock_df, table = stock(spark), lake.table(TABLE)
    feed = MicroBatchFeed(stock_df, tmp_path)
    feed.deliver(stock_df.filter("entry_id IN (1, 3, 5)"))
    inject_failure_once(
        monkeypatch,
        "move",
        lambda _, target: target.endswith(crash_at),
        LakeError("not retried"),
    )
    with pytest.raises(StreamingQueryException, match="not retried"):
        feed.run(start_query)
    feed.deliver(stock_df.filter("entry_id IN (2, 4, 6)"))
    feed.run(start_query)
    assert compact(table) == ["2025-03-01"]
    feed.replay_last_batch()
    feed.run(start_query)

    assert to_multiset(table.read()) == to_multiset(
        backfill(stock_df, TABLE, lake, file_format="orc").table.read()
    )
    assert ids(table.read_quarantine()) == [6]


@pytest.mark.parametrize("crash_at", ["launcher/quarantine", "version-000002.json"])
def test_each_event_is_launched_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, crash_at
):
    inbox_df = load(spark, odd_dir, "request_inbox")
    job = StreamingLauncher(spark, str(tmp_path / "launcher"))
    MicroBatchFeed(inbox_df, tmp_path).run_in_parts(job.start, monkeypatch, crash_at)

    expected_df = parse_events(inbox_df.distinct())
    assert to_multiset(job.launcher.events()) == to_multiset(expected_df)
    assert to_multiset(job.jobs()) == to_multiset(summarize_job_events(expected_df))
    totals_df = job.launcher.counters().groupBy("metric_name").sum("metric_value")
    error_count = expected_df.filter("status <> 'launched'").count()
    assert dict(totals_df.collect()) == {
        "Invocation count": expected_df.count(),
        "Error": error_count,
    }
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_hourly_totals_include_late_data_without_double_counting(
    spark, odd_dir, tmp_path, monkeypatch
):
    with settings(spark, NON_DEFAULT_CONF):
        job = HourlyTotals(spark, str(tmp_path / "totals"))
        assert job.totals().isEmpty()
        MicroBatchFeed(load(spark, odd_dir, "run_counters"), tmp_path).run_in_parts(
            job.start, monkeypatch, "version-000002.json"
        )
        assert_matches_sql(job.totals(), HOURLY_TOTALS_SQL, odd_dir)
