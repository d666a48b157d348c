"""Run the launcher on a stream of request events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeferry.functions.frames import cached
from lakeferry.operators.launcher import Launcher, summarize_job_events, parse_events
from lakeferry.storage.records import StateTable
from lakeferry.streaming.base import Trigger, deduplicate_stream, start

JOB_SCHEMA = """
    account_id bigint, job_name string, event_count bigint, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz"""


class StreamingLauncher:
    """A ``Launcher`` wrapper that stores streaming progress and an up-to-date ``jobs`` table in the same directory."""

    def __init__(
        self, spark: SparkSession, folder: str, renamed: Mapping[str, str] | None = None
    ):
        self.launcher = Launcher(spark, folder, renamed)
        self._jobs = StateTable(
            spark, f"{self.launcher.folder}/jobs", StructType.fromDDL(JOB_SCHEMA)
        )
        self._progress = f"{self.launcher.folder}/_stream"

    def start(
        self, events_df: DataFrame, trigger: Trigger | None = None
    ) -> StreamingQuery:
        """Launch or quarantine each event exactly once, even with late or duplicate events.

        Events are parsed before deduplication so that passwords never reach the state store.
        """
        parsed_df = parse_events(events_df, self.launcher.renamed)
        return start(
            deduplicate_stream(parsed_df),
            self._handle,
            f"{self._progress}/checkpoint",
            trigger,
        )

    def jobs(self) -> DataFrame:
        """Return the persisted ``summarize_job_events`` totals for all events processed so far."""
        return self._jobs.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as events_df:
            # The batch must be evaluated for the state store to commit, even if a replay has nothing to write.
            if events_df.count():
                self.launcher.record(
                    events_df, receipt=f"{self._progress}/receipts/{batch_id}.json"
                )
            self._jobs.update(
                lambda existing_df: _merge_job_stats(
                    existing_df, summarize_job_events(events_df)
                ),
                sequence=batch_id,
            )


def _merge_job_stats(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return (
        new_df.unionByName(existing_df)
        .groupBy("account_id", "job_name")
        .agg(
            expr("sum(event_count) AS event_count"),
            expr("min(first_sent_at) AS first_sent_at"),
            expr("max(last_sent_at) AS last_sent_at"),
        )
    )
