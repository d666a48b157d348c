"""Backfill many partitions in one run, producing the same layout as one unload per partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from lakeferry.functions.frames import iter_pages
from lakeferry.lake import rewrites, writes
from lakeferry.lake.formats import Options, validate_save_mode
from lakeferry.lake.keys import Bounds, KeyColumn
from lakeferry.lake.progress import WatermarkStore
from lakeferry.lake.releases import ReleasedPartitions, append_missing_rows
from lakeferry.lake.run_log import Run
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.operators.runs import (
    MAX_RETRIES,
    resolve_source_and_table,
    run_with_table_lock,
)
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY
from lakeferry.sources import Source, SourceTable

PARTITIONS_PER_PAGE = 100_000
PARTITIONS_PER_STEP = 100
# Maximum number of values pushed down to a source in one predicate.
VALUES_PER_READ = 1000


@dataclass(frozen=True)
class BackfillResult:
    """The target table, the partition values written by the run, and the number of rows it quarantined."""

    table: LakeTable
    partitions: list[str]
    quarantined: int = 0


def backfill(
    source: Source | DataFrame,
    table: str,
    root: str | Lake,
    *,
    key: str = DEFAULT_PARTITION_KEY,
    values: Sequence[str] | None = None,
    between: Bounds | None = None,
    file_format: str | None = None,
    mode: str | None = None,
    options: Options | None = None,
    retries: int = MAX_RETRIES,
) -> BackfillResult:
    """Unload a list of partitions, a range of partitions or all of them, with one scan and one shuffle.

    A value with no rows gets no directory, and an existing one is left intact even in ``overwrite`` mode. Selected
    rows with an invalid partition key (null, or a string that is empty, too long or contains control characters)
    are quarantined so that no data is lost; an overwrite finds them with a second, filtered read. A range never
    matches a null key. An overwrite never deletes rows from a released partition; it only appends missing ones.

    :param values: partition values as strings, parsed as the key's type; order, formatting and duplicates are ignored.
    :param between: inclusive lower and upper bounds; None leaves that side unbounded.
    :param mode: ``append`` (default) or ``overwrite``.
    """
    source, target = resolve_source_and_table(source, table, root, file_format)
    with target.lake.run_log.recording_refusal(table):
        mode = validate_save_mode(mode, ("append", "overwrite"))
    delivery = target.delivery()

    def run_attempt(run: Run) -> BackfillResult:
        if not delivery.is_staged:
            with source.open(target.name) as origin:
                key_column = _resolve_partition_key(origin, key, run)
                df = origin.partitions(key_column, values, between)
                if mode == "overwrite":
                    with loading(target, origin, key_column, options):
                        written = overwrite_partitions(
                            target, df, key_column, values, options
                        )
                        quarantined = (
                            0
                            if values is not None
                            else reload_quarantine(target, origin, key_column, between)
                        )
                    return BackfillResult(target, written, quarantined)
                writes.stage_partitions(
                    target, df, key_column, delivery, options=options
                )
        WatermarkStore(target).note_other_load()
        return BackfillResult(
            target,
            writes.publish_partitions(target, key, delivery),
            delivery.note["quarantined"],
        )

    return run_with_table_lock(target, run_attempt, retries=retries)


def resume_backfill(
    source: Source | DataFrame,
    table: str,
    root: str | Lake,
    *,
    key: str = DEFAULT_PARTITION_KEY,
    between: Bounds = (None, None),
    file_format: str | None = None,
    partitions_per_step: int = PARTITIONS_PER_STEP,
    retries: int = MAX_RETRIES,
) -> BackfillResult:
    """Run a long backfill that can be interrupted at any time and resumes where it left off when called again.

    Writes the partitions in the range that are not marked as finished, replacing any partially written
    files. Partitions are marked at the end of each step, so an interruption loses at most one step of work.
    Rows in the range with an invalid partition key are quarantined; reruns do not duplicate them.
    """
    source, target = resolve_source_and_table(source, table, root, file_format)
    written: list[str] = []

    def run_attempt(run: Run) -> int:
        with source.open(target.name) as origin:
            key_column = _resolve_partition_key(origin, key, run)
            values_in_range = collect_partition_values(
                origin.partitions(key_column, between=between), key_column
            )
            pending_values = set(values_in_range) - target.finished_partitions()
            for chunk in chunked(sorted(pending_values), partitions_per_step):
                written.extend(reload_partitions(target, origin, key_column, chunk))
            with loading(target, origin, key_column):
                return reload_quarantine(target, origin, key_column, between)

    return BackfillResult(
        target, written, run_with_table_lock(target, run_attempt, retries=retries)
    )


def reload_changed_partitions(
    source: Source | DataFrame,
    table: str,
    root: str | Lake,
    *,
    since: str,
    arrival: str = "loaded_at",
    key: str = DEFAULT_PARTITION_KEY,
    file_format: str | None = None,
    retries: int = MAX_RETRIES,
) -> BackfillResult:
    """Overwrite or create only the partitions that received rows at or after ``since``.

    The affected partitions are found from the arrival and key columns of the late-arriving rows, then pushed
    down to the source as a filter. The quarantine is treated as one more partition: it is reloaded if a late
    row has an invalid partition key. Released partitions are not overwritten; their missing rows are appended.

    :param arrival: the column that records when a row arrived in the source.
    """
    source, target = resolve_source_and_table(source, table, root, file_format)

    def run_attempt(run: Run) -> BackfillResult:
        with source.open(target.name) as origin:
            key_column = _resolve_partition_key(origin, key, run)
            late_df = origin.partitions(origin.key(arrival), between=(since, None))
            written, quarantined = (
                reload_partitions(
                    target,
                    origin,
                    key_column,
                    collect_partition_values(late_df, key_column),
                ),
                0,
            )
            with loading(target, origin, key_column):
                if not late_df.filter(~key_column.usable()).isEmpty():
                    quarantined = reload_quarantine(target, origin, key_column, None)
            return BackfillResult(target, written, quarantined)

    return run_with_table_lock(target, run_attempt, retries=retries)


@contextmanager
def loading(
    target: LakeTable,
    origin: SourceTable,
    key: KeyColumn,
    options: Options | None = None,
) -> Iterator[None]:
    """Wrap a write that overwrites part of the table with rows from the source."""
    with target.admitting(origin.schema, key.name, options):
        WatermarkStore(target).note_other_load()
        yield


def reload_partitions(
    target: LakeTable, origin: SourceTable, key: KeyColumn, values: Sequence[str]
) -> list[str]:
    """Read the given partitions from the source in chunks and write them with ``overwrite_partitions``."""
    written = []
    for chunk in chunked(values, VALUES_PER_READ):
        with loading(target, origin, key):
            written += overwrite_partitions(
                target, origin.partitions(key, chunk), key, chunk
            )
    return written


def overwrite_partitions(
    target: LakeTable,
    df: DataFrame,
    key: KeyColumn,
    values: Sequence[str] | None,
    options: Options | None = None,
) -> list[str]:
    """Overwrite the partitions present in ``df``, which must be among ``values`` if given, and return their values.

    The source may have purged a released partition, so those only have their missing rows appended.
    """
    released = set(ReleasedPartitions(target).values())
    released = sorted(
        released if values is None else released.intersection(map(key.spell, values))
    )
    overwrite_df = df.filter(~key.among(released)) if released else df
    written = writes.reload_partitions(target, overwrite_df, key, options=options)
    return sorted(written + append_missing_rows(target, df, key, released, options))


def reload_quarantine(
    target: LakeTable, origin: SourceTable, key: KeyColumn, between: Bounds | None
) -> int:
    """Reload and count the selected rows with an invalid partition key. In a range, only string keys can be invalid."""
    if between is not None and not key.is_text:
        return 0
    return rewrites.replace_quarantined(
        target, origin.partitions(key, between=between), key
    )


def collect_partition_values(df: DataFrame, key: KeyColumn) -> list[str]:
    """Return the distinct valid partition values in ``df``."""
    values_df = (
        df.filter(key.usable_sql())
        .select(key.name)
        .distinct()
        .selectExpr(f"{key.spelling_sql()} AS value")
    )
    return [row.value for row in collect_partition_rows(values_df)]


def collect_partition_rows(per_partition_df: DataFrame) -> list[Row]:
    """Collect a DataFrame that has one row per partition directory, ordered by its first column."""
    return [
        row
        for page in iter_pages(
            per_partition_df, per_partition_df.columns[0], PARTITIONS_PER_PAGE
        )
        for row in page
    ]


def chunked(values: Sequence[str], size: int) -> Iterator[Sequence[str]]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _resolve_partition_key(origin: SourceTable, key: str, run: Run) -> KeyColumn:
    run.saw(origin.schema)
    return origin.key(key)
