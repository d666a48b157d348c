"""Raise one alarm whenever a table goes too long without a successful run.

Inactivity produces no rows, so each table has an event-time timeout, and runs from all tables advance the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import create_empty_df
from lakeferry.functions.times import epoch_micros, from_epoch_micros
from lakeferry.lake.formats import read_files
from lakeferry.storage.delivery import StagedCommit
from lakeferry.storage.files import FileSystemClient
from lakeferry.streaming.base import Trigger, start

ALARM_SCHEMA = (
    "table_name string, last_success_at timestamp_ntz, alarm_at timestamp_ntz"
)
MICROSECOND = timedelta(microseconds=1)
# Spark's watermarks and timeouts use milliseconds. We pass microseconds instead, which overflows in the year 2262.
_MAX_TIMESTAMP_MICROS = (2**63 - 1) // 1000


class InactivityAlarms:
    """A persisted table of successful runs with no further success for their table within ``limit``, and that deadline.

    Event time is the maximum ``started_at`` seen across all tables and run states. Each alarm is written once, when
    the watermark passes its deadline. The table's streaming state is then cleared until its next successful run.

    :param lateness: the watermark delay, which also delays alarms. A successful run behind the watermark still
        counts unless its own deadline has also passed, but it cannot retract an alarm.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: timedelta,
        lateness: timedelta = timedelta(0),
    ):
        if limit <= timedelta(0) or lateness < timedelta(0):
            raise RequestRejected(
                "the limit must be positive, and the lateness not negative"
            )
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = FileSystemClient(spark, folder)
        self._limit = limit // MICROSECOND
        self._lateness = lateness // MICROSECOND

    def start(
        self, runs_df: DataFrame, trigger: Trigger | None = None
    ) -> StreamingQuery:
        """Monitor a stream with ``table_name``, ``started_at`` and ``state`` columns, resuming from the checkpoint."""
        # Only rows with a null table name have an event time, and they are filtered out after advancing the watermark.
        # This stops Spark from dropping successful runs as late data.
        event_time_expr = f"timestamp_millis(IF(table_name IS NULL, least(greatest(last, 0), {_MAX_TIMESTAMP_MICROS}), NULL)) AS clock"
        intervals_df = _aggregate_success_intervals(runs_df, self._limit).selectExpr(
            "*", event_time_expr
        )
        inactive_df = (
            intervals_df.withWatermark("clock", f"{self._lateness} milliseconds")
            .where("clock IS NULL")
            .groupBy("table_name")
            .applyInPandasWithState(
                _make_state_update_func(self._limit),
                "table_name string, last long",
                "firsts array<long>, lasts array<long>",
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        time_exprs = {"last_success_at": "last", "alarm_at": f"last + {self._limit}"}
        alarms_df = inactive_df.selectExpr(
            "table_name",
            *(
                f"{from_epoch_micros(expr)} AS {name}"
                for name, expr in time_exprs.items()
            ),
        )
        return start(alarms_df, self._store, f"{self._folder}/_checkpoint", trigger)

    def alarms(self) -> DataFrame:
        schema = StructType.fromDDL(ALARM_SCHEMA)
        folder = f"{self._folder}/alarms"
        if not self._files.exists(folder):
            return create_empty_df(self._spark, schema)
        return read_files(self._spark, folder, "parquet", schema).select(*schema.names)

    def _store(self, alarms_df: DataFrame, batch_id: int) -> None:
        commit = StagedCommit(
            self._files,
            f"{self._folder}/_staging",
            f"{self._folder}/_receipts/{batch_id}.json",
        )
        if commit.is_staged:
            # The batch must be evaluated for the state store to commit, even if a replay has nothing to write.
            alarms_df.write.format("noop").mode("append").save()
        # Unlike an unpartitioned write, a partitioned write creates no data file for an empty batch.
        commit.stage(
            alarms_df.selectExpr("*", "date(alarm_at) AS day")
            .write.partitionBy("day")
            .parquet
        )
        commit.publish_each(lambda day: f"{self._folder}/alarms/{day}")


def _aggregate_success_intervals(runs_df: DataFrame, limit_micros: int) -> DataFrame:
    """Pre-aggregate each table's successful runs to the ``first`` and ``last`` per time bin, before the shuffle.

    The bin width equals the inactivity limit, so no gap within a bin can trigger an alarm, and a busy table shuffles as
    few rows as a quiet one. All runs are also aggregated under a null ``table_name``.
    """

    def aggregate_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = pa.table(batch).group_by(["table_name", "bin"], use_threads=False)
            bounds = bins.aggregate([("at", "min"), ("at", "max")]).select(
                ["table_name", "at_min", "at_max"]
            )
            yield from bounds.rename_columns(
                ["table_name", "first", "last"]
            ).to_batches()

    run_times_df = runs_df.where("started_at IS NOT NULL").selectExpr(
        "explode(IF(state = 'SUCCEEDED', array(NULL, table_name), array(NULL))) AS table_name",
        f"{epoch_micros('started_at')} AS at",
    )
    binned_df = run_times_df.selectExpr("*", f"at - pmod(at, {limit_micros}) AS bin")
    return binned_df.mapInArrow(
        aggregate_bins, "table_name string, first long, last long"
    )


def _make_state_update_func(limit_micros: int) -> Callable[..., Iterator[pd.DataFrame]]:
    """Build a function that sessionizes a table's successes, keeping each session until the watermark closes it."""

    def update_state(
        key: tuple[str], batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        sessions = list(zip(*state.get)) if state.exists else []
        for batch in batches:
            incoming = zip(batch["first"].tolist(), batch["last"].tolist())
            intervals, sessions = [
                *sessions,
                *(
                    bounds
                    for bounds in incoming
                    if bounds[1] + limit_micros >= watermark
                ),
            ], []
            for first, last in sorted(intervals):
                if sessions and first <= sessions[-1][1] + limit_micros:
                    sessions[-1] = sessions[-1][0], max(sessions[-1][1], last)
                else:
                    sessions.append((first, last))
        closed_session_ends = [
            last for _, last in sessions if last + limit_micros < watermark
        ]
        if open_sessions := sessions[len(closed_session_ends) :]:
            state.update(tuple(map(list, zip(*open_sessions))))
            state.setTimeoutTimestamp(max(open_sessions[0][1] + limit_micros, 1))
        else:
            state.remove()
        if closed_session_ends:
            yield pd.DataFrame({"table_name": key[0], "last": closed_session_ends})

    return update_state
