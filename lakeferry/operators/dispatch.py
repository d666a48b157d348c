"""Dispatch the launcher's submissions as unloads, using the connection and lake that each one specifies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, when

from lakeferry.functions.frames import iter_pages
from lakeferry.functions.passwords import mask_passwords
from lakeferry.lake.run_log import Run, read_json_records
from lakeferry.lake.tables import Lake
from lakeferry.operators.batch import (
    MAX_PARALLEL_TABLES,
    REQUEST_COLUMNS,
    BatchStep,
    run_grouped_by_table,
    run_step,
)
from lakeferry.operators.launcher import Launcher
from lakeferry.operators.requests import LAKE_ROOT_SQL
from lakeferry.sources import Source
from lakeferry.storage.claims import claim
from lakeferry.storage.files import FileSystemClient
from lakeferry.storage.shared import checkpoint_dataframe

OUTCOME_SCHEMA = "event_id bigint, outcome string, rows_after bigint, error_text string, run_id bigint, attempts int"
SUBMISSIONS_PER_STEP = 1000

# A single sort key that orders events by time and then by id, so there are no ties at a page boundary.
_EVENT_POSITION_SQL = f"""CAST(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', sent_at) AS DECIMAL(18, 0)) * {2**64}
    + CAST(event_id AS DECIMAL(19, 0))"""


class Dispatcher:
    """Runs a launcher's submissions and stores their outcomes in the launcher's directory.

    Events are untrusted input. They can only reference allowlisted connections and lakes, so they
    cannot supply their own credentials or overwrite an arbitrary directory.

    :param connections: the source for each ``connection_name``.
    :param lakes: the lake, or its root, for each ``lake_path`` without its trailing slashes.
    :param grants: the allowed pairs of ``connection_name`` and ``role_name``. If omitted, all are allowed.
        The role is passed to the source.
    :param urls: the URL that events must specify for each of these connections. The password need not match.
    """

    def __init__(
        self,
        launcher: Launcher,
        connections: Mapping[str, Source],
        lakes: Mapping[str, str | Lake],
        grants: DataFrame | None = None,
        urls: Mapping[str, str] | None = None,
    ):
        self._grants = grants
        self._urls = {name: mask_passwords(url) for name, url in (urls or {}).items()}
        self._launcher = launcher
        self._spark = launcher.spark
        self._files = FileSystemClient(self._spark, launcher.folder)
        self._outcomes = f"{launcher.folder}/outcomes"
        self._starts = f"{launcher.folder}/starts"
        self._connections = dict(connections)
        self._lakes = {path: Lake.at(self._spark, root) for path, root in lakes.items()}

    def run(
        self,
        per_step: int = SUBMISSIONS_PER_STEP,
        parallel_tables: int = MAX_PARALLEL_TABLES,
    ) -> None:
        """Run all pending submissions, in the order sent within each table and in parallel across tables.

        Each outcome is persisted as soon as it is known. After a crash only in-flight submissions are
        retried, and a retried append writes only the missing data, so nothing is duplicated.
        The pending set is computed once, so a step rereads neither the history nor earlier steps' outcomes.

        :param per_step: the number of submissions to fetch at a time.
        """
        with claim(self._files, f"{self._launcher.folder}/_claims", "dispatch") as lock:
            pending_df = checkpoint_dataframe(self._with_refusals(self._waiting()))
            rejected_df = pending_df.filter("refusal IS NOT NULL")
            if not rejected_df.isEmpty():
                outcome_exprs = (
                    "'rejected' AS outcome",
                    "refusal AS error_text",
                    "0 AS attempts",
                )
                rejected_df.selectExpr("event_id", *outcome_exprs).write.json(
                    f"{self._outcomes}/refused", mode="append"
                )
            for page in iter_pages(
                pending_df.filter("refusal IS NULL"), "position", per_step
            ):
                lock.require_held()
                run_grouped_by_table(
                    self._spark,
                    page,
                    lambda row: row.table_name,
                    self._carry_out,
                    parallel_tables,
                )

    def outcomes(self) -> DataFrame:
        """Return each dispatched event's result as ``run_steps`` reports it, its last ``run_id`` and ``attempts``."""
        return read_json_records(
            self._spark, self._files, self._outcomes, OUTCOME_SCHEMA
        )

    def statuses(self) -> DataFrame:
        """Return one row per event with its outcome, ``waiting``, ``running``, or the reason it was not launched.

        A running event has its attempt's ``run_id``. After an application crash it stays running until the next ``run``.
        """
        events_df = self._launcher.events().select("event_id", "status", "job_name")
        starts_df = read_json_records(
            self._spark,
            self._files,
            self._starts,
            "event_id bigint, run_id bigint, at string",
        )
        latest_df = starts_df.groupBy("event_id").agg(
            max_by("run_id", "at").alias("started")
        )
        joined_df = events_df.join(self.outcomes(), "event_id", "left").join(
            latest_df, "event_id", "left"
        )
        status_sql = "CASE WHEN status != 'launched' THEN status WHEN started IS NULL THEN 'waiting' ELSE 'running' END"
        status_columns = {
            "outcome": expr(f"coalesce(outcome, {status_sql})"),
            "run_id": coalesce("run_id", "started"),
        }
        return joined_df.withColumns(status_columns).drop("started")

    def _waiting(self) -> DataFrame:
        pending_df = self._launcher.submissions().join(
            self.outcomes().select("event_id"), "event_id", "left_anti"
        )
        access_exprs = (
            "connection_name",
            "jdbc_url",
            "role_name",
            f"{LAKE_ROOT_SQL} AS root",
        )
        return pending_df.selectExpr(
            "event_id",
            "sent_at",
            f"{_EVENT_POSITION_SQL} AS position",
            *access_exprs,
            *REQUEST_COLUMNS,
        )

    def _with_refusals(self, pending_df: DataFrame) -> DataFrame:
        is_allowed = col("connection_name").isin(list(self._connections)) & col(
            "root"
        ).isin(list(self._lakes))
        rejection_reason = when(~is_allowed, "the connection or the lake is not listed")
        for name, url in self._urls.items():
            is_url_mismatch = (col("connection_name") == name) & (
                col("jdbc_url") != url
            )
            rejection_reason = rejection_reason.when(
                is_url_mismatch, "the URL is not that of the connection"
            )
        if self._grants is None:
            return pending_df.withColumn("refusal", rejection_reason)
        join_keys = ["connection_name", "role_name"]
        joined_df = pending_df.join(
            self._grants.select(*join_keys, lit(True).alias("granted")).distinct(),
            join_keys,
            "left",
        )
        return joined_df.withColumn(
            "refusal",
            rejection_reason.when(
                col("granted").isNull(), "the connection lacks the role"
            ),
        )

    def _carry_out(self, submission: Row) -> None:
        """Run one submission. A missing value defaults to the date the event was sent, however long it was queued."""
        event_id = submission.event_id
        sent_date = submission.sent_at.date()
        attempts: list[Run] = []

        def record_start(run: Run) -> None:
            start_record = {
                "event_id": event_id,
                "run_id": run.run_id,
                "at": run.started_at,
            }
            self._files.write_json(
                f"{self._starts}/{sent_date}/run-{run.run_id}.json", start_record
            )

        outcome = run_step(
            self._connections[submission.connection_name].with_role(
                submission.role_name
            ),
            self._lakes[submission.root],
            BatchStep(event_id, *(submission[column] for column in REQUEST_COLUMNS)),
            today=sent_date,
            delivery_id=f"event-{event_id}-{submission.sent_at:%Y%m%dT%H%M%S%f}",
            on_start=record_start,
            on_attempt=attempts.append,
        )
        record = {
            "event_id": event_id,
            "run_id": attempts[-1].run_id if attempts else None,
            "attempts": len(attempts),
        }
        self._files.write_json(
            f"{self._outcomes}/{sent_date}/{event_id}.json", record | asdict(outcome)
        )
