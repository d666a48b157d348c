"""Shared execution logic for jobs that modify a table: locking, run logging and retries."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack, nullcontext
from typing import TypeVar

from pyspark.sql import DataFrame

from lakeferry.errors import LakeError, RunFailed
from lakeferry.functions.passwords import mask_passwords
from lakeferry.lake.progress import WatermarkStore
from lakeferry.lake.rewrites import recover_pending_rewrites
from lakeferry.lake.run_log import Run
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.sources import Source, as_source

MAX_RETRIES = 1

Result = TypeVar("Result")


def resolve_source_and_table(
    source: Source | DataFrame, table: str, root: str | Lake, file_format: str | None
) -> tuple[Source, LakeTable]:
    """Resolve the arguments to a source and a lake table. A rejected request is logged as a failed run."""
    source = as_source(source)
    lake = Lake.at(source.spark, root)
    with lake.run_log.recording_refusal(table):
        return source, lake.table(table, file_format)


def recover_interrupted_runs(table: LakeTable) -> None:
    """Complete any file changes, rewrites and watermark updates left pending by an interrupted run."""
    table.changes.finish_pending()
    recover_pending_rewrites(table)
    WatermarkStore(table).finish_pending()


def run_with_table_lock(
    table: LakeTable,
    operation: Callable[[Run], Result],
    *,
    retries: int = MAX_RETRIES,
    request_id: int | None = None,
    on_start: Callable[[Run], None] | None = None,
    on_attempt: Callable[[Run], None] | None = None,
    undoable: bool = True,
) -> Result:
    """Run ``operation`` under an exclusive table lock, logging each attempt and retrying on failure.

    A ``LakeError`` is not retried, since the request would only be rejected again.

    :param on_start: called with each attempt's run record when it starts.
    :param on_attempt: called with each attempt's run record when it ends.
    :param undoable: whether to track the files the run adds and replaces, if the table has change tracking enabled.
    """
    run_log = table.lake.run_log
    with ExitStack() as stack:
        with run_log.recording_refusal(table.name, request_id):
            stack.enter_context(table.lake.claim(table.name))
        run = Run(str(table.name), request_id)
        first_run_id = run.run_id
        while True:
            try:
                with run_log.recording(run):
                    if on_start:
                        on_start(run)
                    recover_interrupted_runs(table)
                    with (
                        table.recording_changes(first_run_id, run.run_id)
                        if undoable
                        else nullcontext()
                    ):
                        return operation(run)
            except LakeError:
                raise
            except Exception as error:
                if run.attempt >= retries:
                    # Database errors may include the connection URL; don't chain one that would leak a password.
                    cause = error if mask_passwords(str(error)) == str(error) else None
                    raise RunFailed(
                        f"the run on {table.name} failed: {run.error_text}"
                    ) from cause
            finally:
                if on_attempt:
                    on_attempt(run)
            run = Run(
                run.table_name, request_id, run.attempt + 1, previous_run_id=run.run_id
            )
