"""Sync a partitioned table with a source that has no change tracking."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeferry.lake import writes
from lakeferry.lake.keys import Bounds
from lakeferry.lake.run_log import Run
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.operators.backfill import (
    collect_partition_rows,
    loading,
    reload_quarantine,
    reload_partitions,
)
from lakeferry.operators.reconcile import compare_checksums
from lakeferry.operators.runs import (
    MAX_RETRIES,
    resolve_source_and_table,
    run_with_table_lock,
)
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY
from lakeferry.sources import Source


@dataclass(frozen=True)
class SyncResult:
    """The partitions that were reloaded, and those retained despite having no rows in the source.

    ``quarantined`` counts the source rows in the range whose key cannot be used as a partition directory name.
    """

    table: LakeTable
    reloaded: list[str]
    only_in_lake: list[str]
    quarantined: int = 0


def sync_partitions(
    source: Source | DataFrame,
    table: str,
    root: str | Lake,
    *,
    key: str = DEFAULT_PARTITION_KEY,
    between: Bounds = (None, None),
    file_format: str | None = None,
    retries: int = MAX_RETRIES,
) -> SyncResult:
    """Overwrite or create only the partitions whose content differs from the source.

    Unlike a reload by arrival time, this also detects in-place updates and deletes, and partitions that
    were appended twice. It scans each side once and shuffles only checksums. Partitions purged from the
    source are retained, since the lake may hold the only copy, and released partitions only have missing
    rows appended. On the lake side, only partition directories in the range are listed and read.

    :param between: the inclusive lower and upper partition values to compare; None leaves that side unbounded.
    """
    source, target = resolve_source_and_table(source, table, root, file_format)

    def attempt_sync(run: Run) -> SyncResult:
        with source.open(target.name) as source_table:
            run.saw(source_table.schema)
            key_column = source_table.key(key)
            schema, _ = target.merged_schema(source_table.schema, key)
            source_df = writes.with_directory_column(
                source_table.partitions(key_column, between=between), key_column
            )
            values_in_range = [
                value
                for value in target.partitions().values()
                if key_column.is_within(value, *between)
            ]
            target_df = (
                target.read(values_in_range, schema=schema)
                if values_in_range
                else source_df.filter("false")
            )
            mismatches = collect_partition_rows(
                compare_checksums(
                    source_df, target_df, key_column.directory_column
                ).filter("NOT equal")
            )
            reloaded = reload_partitions(
                target,
                source_table,
                key_column,
                [row[0] for row in mismatches if row.source_rows],
            )
            with loading(target, source_table, key_column):
                quarantined_count = reload_quarantine(
                    target, source_table, key_column, between
                )
            return SyncResult(
                target,
                reloaded,
                [row[0] for row in mismatches if not row.source_rows],
                quarantined_count,
            )

    return run_with_table_lock(target, attempt_sync, retries=retries)
