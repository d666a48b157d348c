"""Submit unloads asynchronously and query their status."""

from __future__ import annotations

import logging
import re
import threading
import time
import uuid
from collections import deque
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame

from lakeferry.errors import RequestRejected
from lakeferry.functions.passwords import mask_passwords
from lakeferry.lake.run_log import Run, utc_now
from lakeferry.lake.tables import Lake
from lakeferry.operators.batch import with_job_context
from lakeferry.operators.launcher import JOB_QUOTA, JOB_SUFFIX
from lakeferry.operators.selection import get_session_date
from lakeferry.operators.unload import unload
from lakeferry.sources import Source
from lakeferry.storage.records import VersionLog

WAITING, RUNNING, SUCCEEDED, FAILED, STOPPED = (
    "WAITING",
    "RUNNING",
    "SUCCEEDED",
    "FAILED",
    "STOPPED",
)
POLL_INTERVAL_SECONDS = 0.1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunState:
    """The status of a submitted run. ``attempt_id`` identifies its latest attempt in the run log."""

    run_id: str
    job_name: str
    state: str = WAITING
    changed_at: str = field(default_factory=utc_now)
    attempt_id: int | None = None
    error_text: str | None = None

    @property
    def has_ended(self) -> bool:
        return self.state not in (WAITING, RUNNING)


def run_state(lake: Lake, run_id: str) -> RunState:
    """Return a run's persisted state. Any application can read it, but it goes stale if the submitter crashes."""
    record = (
        _get_state_history(lake, run_id).latest()
        if re.fullmatch("[0-9a-f]+", run_id)
        else None
    )
    if record is None:
        raise RequestRejected(f"there is no run {run_id!r}")
    return RunState(**record)


def wait_for_run(lake: Lake, run_id: str, timeout: float) -> RunState:
    """Poll until the run ends or ``timeout`` seconds elapse, then return its state."""
    deadline = time.monotonic() + timeout
    while (
        not (state := run_state(lake, run_id)).has_ended and time.monotonic() < deadline
    ):
        time.sleep(POLL_INTERVAL_SECONDS)
    return state


class RunQueue:
    """Runs unloads in the background, sequentially (FIFO) per table and concurrently across tables.

    Exiting the ``with`` block waits for all runs to finish.

    :param parallel_tables: the maximum number of tables processed at once. Queued runs do not occupy a worker.
    """

    def __init__(self, lake: Lake, parallel_tables: int = JOB_QUOTA):
        self._lake = lake
        self._pool = ThreadPoolExecutor(parallel_tables)
        self._lock = threading.Lock()
        self._waiting: dict[str, deque[tuple[RunState, Callable[[], None]]]] = {}

    def __enter__(self) -> RunQueue:
        return self

    def __exit__(self, *_: object) -> None:
        self._pool.shutdown()

    def submit(self, source: Source | DataFrame, table: str, **settings: Any) -> str:
        """Enqueue a run as ``WAITING`` and return its ID. ``settings`` go to ``unload``; invalid ones fail the run."""
        state = RunState(uuid.uuid4().hex, mask_passwords(f"{table}{JOB_SUFFIX}"))
        # Pin the default partition value to the submission date, however long the run stays queued.
        settings = {
            **settings,
            "today": settings.get("today") or get_session_date(self._lake.spark),
        }
        run_job = with_job_context(
            self._lake.spark, lambda: self._carry_out(state, source, table, settings)
        )
        self._store(state)
        with self._lock:
            if table not in self._waiting:
                self._pool.submit(self._work_off, table)
            self._waiting.setdefault(table, deque()).append((state, run_job))
        return state.run_id

    def cancel(self, run_id: str) -> bool:
        """Mark a run as ``STOPPED`` if it is still queued, and return whether it was cancelled."""
        with self._lock:
            matches = [
                (queue, entry)
                for queue in self._waiting.values()
                for entry in queue
                if entry[0].run_id == run_id
            ]
            for queue, entry in matches:
                queue.remove(entry)
                self._store(entry[0], state=STOPPED)
        return bool(matches)

    def _work_off(self, table: str) -> None:
        while True:
            with self._lock:
                if not self._waiting[table]:
                    del self._waiting[table]
                    return
                state, run_job = self._waiting[table].popleft()
            try:
                run_job()
            except Exception as error:
                log.error(
                    "could not store how run %s ended: %s",
                    state.run_id,
                    mask_passwords(str(error)),
                )

    def _carry_out(
        self,
        current_state: RunState,
        source: Source | DataFrame,
        table: str,
        settings: dict[str, Any],
    ) -> None:
        def mark_running(attempt: Run) -> None:
            nonlocal current_state
            current_state = self._store(
                current_state, state=RUNNING, attempt_id=attempt.run_id
            )

        try:
            unload(source, table, self._lake, on_start=mark_running, **settings)
        except Exception as error:
            self._store(
                current_state,
                state=FAILED,
                error_text=mask_passwords(f"{type(error).__name__}: {error}"),
            )
        else:
            self._store(current_state, state=SUCCEEDED)

    def _store(self, current_state: RunState, **changes: Any) -> RunState:
        new_state = replace(current_state, changed_at=utc_now(), **changes)
        _get_state_history(self._lake, current_state.run_id).add(asdict(new_state))
        return new_state


def _get_state_history(lake: Lake, run_id: str) -> VersionLog:
    return VersionLog(lake.files, f"{lake.control}/submissions/{run_id}", "state")
