"""Roll back a run without reading the source, by removing the files it added and restoring those it replaced."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import create_report_df
from lakeferry.lake.changes import ERASURE, UNDO, ChangeLogEntry
from lakeferry.lake.layout import parse_partition_directory
from lakeferry.lake.releases import ReleasedPartitions
from lakeferry.lake.run_log import Run
from lakeferry.lake.schemas import evolve_schema
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.operators.runs import run_with_table_lock
from lakeferry.storage.files import parallel_map


@dataclass(frozen=True)
class UndoResult:
    """The number of files an undo removed and restored. Both are zero if the run was already undone."""

    table: LakeTable
    taken_out: int = 0
    brought_back: int = 0


def keep_changes(table: LakeTable) -> LakeTable:
    """Enable change tracking so that all later runs on the table, from any application, can be undone.

    Once enabled, overwrites move old files to ``table.changes.archive`` instead of deleting them. Use a storage
    lifecycle policy to expire the archive; a run whose archived files have expired can no longer be undone.
    """
    table.files.make_folder(table.changes.folder)
    return table


def read_change_log(table: LakeTable, after: int = 0) -> DataFrame:
    """Return one row per run or undo step: ``step_no``, ``run_id``, ``kind``, ``files_added``, ``files_removed``."""
    steps = enumerate(table.changes.steps(after), after + 1)
    rows = [
        (n, step["run_id"], step["kind"], len(step["added"]), len(step["removed"]))
        for n, step in steps
    ]
    schema = (
        "step_no int, run_id bigint, kind string, files_added int, files_removed int"
    )
    return create_report_df(table.spark, rows, schema)


def undo_run(lake: Lake, run_id: int) -> UndoResult:
    """Remove the rows a run added and restore those it replaced. This is idempotent.

    No rows are read or written, and other runs' files are untouched, even if they contain identical rows. Passing
    any attempt's ID undoes all attempts of that run. Incremental watermarks are not rolled back; run a sync to
    reload missing data.

    :raises RequestRejected: if the run's changes were not tracked; if a later run replaced or compacted its files and
        must be undone first; if a released partition would lose rows; or if erased rows might be restored.
    """
    with lake.run_log.recording_refusal(None):
        if not lake.files.exists(lake.outset_path(run_id)):
            raise RequestRejected(f"the changes of run {run_id} were not kept")
    initial_state = lake.files.read_json(lake.outset_path(run_id))
    table = lake.table(initial_state["table"], initial_state["format"])

    def attempt_undo(run: Run) -> UndoResult:
        steps = table.changes.steps(after=initial_state["steps"])
        run_steps = [
            step for step in steps if step["run_id"] == initial_state["run_id"]
        ]
        if not run_steps or run_steps[-1]["kind"] == UNDO:
            return UndoResult(table)
        added, replaced = _compute_net_changes(table, run_steps)
        if replaced and any(step["kind"] == ERASURE for step in steps):
            raise RequestRejected(
                f"undoing run {run_id} might bring back rows that have been erased since"
            )
        partitions = filter(
            None,
            (
                parse_partition_directory(path.split("/")[-2])
                for path in (*added, *replaced)
            ),
        )
        ReleasedPartitions(table).require_unreleased(value for _, value in partitions)
        applied_run_ids = {step["run_id"] for step in steps} - {
            step["run_id"] for step in steps if step["kind"] == UNDO
        }
        metadata = _resolve_metadata_after_undo(
            table,
            initial_state["description"],
            applied_run_ids == {initial_state["run_id"]},
        )
        table.require_claim()
        table.changes.swap(UNDO, initial_state["run_id"], replaced, added, metadata)
        return UndoResult(table, len(added), len(replaced))

    return run_with_table_lock(table, attempt_undo, undoable=False)


def _compute_net_changes(
    table: LakeTable, steps: Sequence[ChangeLogEntry]
) -> tuple[list[str], dict[str, str]]:
    """Return the net files added by ``steps``, and the other runs' files they removed, mapped to archive paths."""
    added, replaced, exists = {}, {}, table.changes.exists
    for step in steps:
        replaced |= {
            path: archive_path
            for path, archive_path in step["removed"].items()
            if added.pop(path, None) is None
        }
        added |= step["added"]
    existing_paths = [
        path
        for path, path_exists in zip(added, parallel_map(exists, added))
        if path_exists
    ]
    # A file that is still at its staging path was never published.
    if not all(exists(added[path]) for path in added.keys() - set(existing_paths)):
        raise RequestRejected(
            "a later run has replaced or merged this run's files; undo that one first"
        )
    if not all(parallel_map(exists, replaced.values())):
        raise RequestRejected("the files that this run replaced are no longer kept")
    return existing_paths, replaced


def _resolve_metadata_after_undo(
    table: LakeTable, previous_metadata: dict | None, is_latest_run: bool
) -> dict | None:
    """Return table metadata compatible with both the restored files and later runs' files, or None if unchanged."""
    current_metadata = table.description()
    if previous_metadata is None or previous_metadata == current_metadata:
        return None
    if is_latest_run:
        return previous_metadata
    if {**previous_metadata, "schema": None} != {**current_metadata, "schema": None}:
        raise RequestRejected(
            "later runs have written the table in another layout; undo those first"
        )
    schemas = (
        StructType.fromJson(metadata["schema"])
        for metadata in (previous_metadata, current_metadata)
    )
    return {
        **current_metadata,
        "schema": evolve_schema(*schemas, by_position=table.file_format == "csv")[
            0
        ].jsonValue(),
    }
