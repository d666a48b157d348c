"""Maintenance jobs that need only the lake: compaction, deduplication, erasure, repartitioning and retention."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted
from lakeferry.functions.skew import INPUT_SPLIT, skew_aware_join
from lakeferry.lake import rewrites
from lakeferry.lake.formats import read_files
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.layout import FORMATS, directory_column
from lakeferry.lake.releases import ReleasedPartitions
from lakeferry.lake.run_log import Run
from lakeferry.lake.tables import LakeTable
from lakeferry.operators.backfill import (
    PARTITIONS_PER_STEP,
    collect_partition_rows,
    chunked,
)
from lakeferry.operators.file_index import prune_indexes
from lakeferry.operators.runs import recover_interrupted_runs, run_with_table_lock
from lakeferry.operators.selection import get_session_date
from lakeferry.storage.files import ScratchPath, is_visible
from lakeferry.storage.shared import checkpoint_dataframe

MAX_FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class ErasureResult:
    """The rewritten partitions by format, and folders left by other runs that may still contain an erased key.

    The library never deletes another run's files, so remove ``leftovers`` with the storage system's own tools.
    """

    partitions: dict[str, list[str]]
    leftovers: list[str]


def compute_file_statistics(table: LakeTable) -> DataFrame:
    """Return ``partition``, ``row_count``, ``files`` and ``largest_file_rows`` for each non-empty partition.

    ``partition`` is the value in the directory name, or empty for an unpartitioned table. No data column is decoded.
    """
    key = table.partition_key()
    partition_sql = quoted(directory_column(key)) if key else "''"
    files_df = (
        table.read(file_name="_file")
        .groupBy(expr(f"{partition_sql} AS partition"), "_file")
        .count()
    )
    return files_df.groupBy("partition").agg(
        expr("sum(count) AS row_count"),
        expr("count(*) AS files"),
        expr("max(count) AS largest_file_rows"),
    )


def compact(
    table: LakeTable,
    max_file_rows: int = MAX_FILE_ROWS,
    partitions_per_step: int = PARTITIONS_PER_STEP,
) -> list[str]:
    """Merge small files and split large ones, preserving every row. Return the rewritten partitions.

    Afterwards no file exceeds ``max_file_rows``, and no partition has more files than it would need
    if they were half full, plus one per bucket. Partitions that already meet both limits are skipped.
    """

    def attempt(run: Run) -> list[str]:
        key = table.partition_key()
        current_file_counts = table.file_counts()
        buckets = table.buckets()
        bucket_count = buckets.count if buckets else 0
        target_file_counts = {
            # Hash partitioning is uneven, so target 75% of the row limit per file.
            stats.partition: math.ceil(stats.row_count / (0.75 * max_file_rows))
            for stats in collect_partition_rows(compute_file_statistics(table))
            if stats.largest_file_rows > max_file_rows
            or current_file_counts[stats.partition]
            > math.ceil(2 * stats.row_count / max_file_rows) + bucket_count
        }
        rewrites.require_canonical_partition_names(table, key, set(target_file_counts))
        for batch in chunked(sorted(target_file_counts), partitions_per_step):
            df = table.read(batch if key else None)
            rewrites.rewrite_with_file_counts(
                table, df, key, {v: target_file_counts[v] for v in batch}, max_file_rows
            )
        return sorted(target_file_counts)

    return run_with_table_lock(table, attempt)


def remove_duplicates(
    table: LakeTable,
    key_columns: Sequence[str] | None = None,
    partitions_per_step: int = PARTITIONS_PER_STEP,
) -> list[str]:
    """Remove duplicates left by repeated appends, rewriting only the affected partitions. Return their values.

    An unpartitioned table is reported as ``""``. The quarantine is deduplicated too. Released partitions
    are skipped: they were verified against the source, so any duplicates in them came from the source.

    Duplicate detection reads only the key columns. Duplicates are combined before the shuffle, so a
    heavily repeated row does not cause skew.

    :param key_columns: the columns that identify a row, matching only for true duplicates; defaults to all.
    """

    def find_duplicates(df: DataFrame, *partition_columns: str) -> DataFrame:
        grouped = df.groupBy(
            *map(quoted, (*partition_columns, *(key_columns or table.schema().names)))
        )
        return grouped.agg(expr("count(*) AS _copies")).filter("_copies > 1")

    def deduplicate(df: DataFrame, *partition_columns: str) -> DataFrame:
        return df.dropDuplicates(
            [*partition_columns, *(key_columns or table.schema().names)]
        )

    def attempt(run: Run) -> list[str]:
        return _rewrite_matching_partitions(
            table,
            find_duplicates,
            deduplicate,
            partitions_per_step,
            spared=set(ReleasedPartitions(table).values()),
        )

    return run_with_table_lock(table, attempt)


def erase_rows(
    table: LakeTable, keys_df: DataFrame, partitions_per_step: int = PARTITIONS_PER_STEP
) -> ErasureResult:
    """Delete rows that match a row of ``keys_df`` on all of its columns, from every format of the table.

    Unloads do not propagate deletes, so rows erased from the warehouse on request remain in earlier
    partitions. Only directories with a matching row are rewritten, including the quarantine. The search
    reads only the key columns, and ``keys_df`` may be any size. Nulls never match. An erasure cannot be
    rolled back, nor can any overwrite before it. Replaced files are pruned from the table's indexes.
    """
    # Checkpoint the keys first, since they may be read from the files that are about to be replaced.
    key_columns = keys_df.columns
    distinct_keys_df = checkpoint_dataframe(keys_df.distinct())
    format_tables = [
        table if name == table.file_format else table.lake.table(table.name, name)
        for name in FORMATS
    ]

    def find_matches(df: DataFrame, *partition_columns: str) -> DataFrame:
        return (
            df.select(*map(quoted, (*partition_columns, *key_columns)))
            .distinct()
            .join(distinct_keys_df, key_columns, "left_semi")
        )

    def drop_matches(df: DataFrame, *partition_columns: str) -> DataFrame:
        return skew_aware_join(
            df, distinct_keys_df, key_columns, INPUT_SPLIT, how="left_anti"
        ).select(*map(quoted, df.columns))

    def may_contain_key(folder: str, df: DataFrame) -> bool:
        """Check for an erased key, conservatively treating partially written or unreadable folders as matches."""
        try:
            return (
                "_temporary" in table.files.names(folder)
                or not find_matches(df).isEmpty()
            )
        except (PySparkException, Py4JJavaError):
            return True

    def attempt(run: Run) -> ErasureResult:
        targets = [
            target for target in format_tables if target is table or target.has_files()
        ]
        for target in targets:
            recover_interrupted_runs(target)
            if not set(key_columns) <= set(target.read_quarantine().columns):
                raise RequestRejected(
                    f"{target.directory} lacks one of the columns {', '.join(key_columns)}"
                )
        for target in format_tables:
            target.changes.note_erasure()
        partitions = {
            target.file_format: _rewrite_matching_partitions(
                target, find_matches, drop_matches, partitions_per_step
            )
            for target in targets
        }
        for target in format_tables:
            prune_indexes(target)
        leftovers = {
            folder
            for target in targets
            for folder, df in _read_leftover_files(target)
            if may_contain_key(folder, df)
        }
        return ErasureResult(partitions, sorted(leftovers))

    return run_with_table_lock(table, attempt, undoable=False)


def _rewrite_matching_partitions(
    table: LakeTable,
    find_matches: Callable[..., DataFrame],
    transform: Callable[..., DataFrame],
    partitions_per_step: int,
    spared: Collection[str] = (),
) -> list[str]:
    """Rewrite the partitions in which ``find_matches`` finds a row and return their values (``""`` if unpartitioned).

    Both callbacks take a DataFrame and, for a partitioned table, the name of the partition directory column.
    """
    key = table.partition_key()
    quarantine_df = table.read_quarantine()
    if not find_matches(quarantine_df).isEmpty():
        rewrites.rewrite_unpartitioned(table, transform(quarantine_df), quarantine=True)
    if key is None:
        if find_matches(table.read()).isEmpty():
            return []
        rewrites.rewrite_unpartitioned(table, transform(table.read()))
        return [""]
    partition_column = directory_column(key)
    matched = collect_partition_rows(
        find_matches(table.read(), partition_column).select(partition_column).distinct()
    )
    affected_partitions = [value for (value,) in matched if value not in spared]
    rewrites.require_canonical_partition_names(table, key, set(affected_partitions))
    for batch in chunked(affected_partitions, partitions_per_step):
        rewrites.rewrite_partitions(
            table, transform(table.read(batch), partition_column), key, batch
        )
    return affected_partitions


def _read_leftover_files(table: LakeTable) -> Iterator[tuple[str, DataFrame]]:
    """Yield (folder, DataFrame) for leftover journals, staging folders and replaced files, using the table's schema."""
    spark, schema = table.spark, table.schema()

    def list_children(folder: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in filter(is_visible, table.files.names(folder))
        ]

    journals = list_children(rewrites.get_journal_root(table))
    for folder in filter(
        table.files.exists, (f"{journal}/rows" for journal in journals)
    ):
        yield folder, read_files(spark, folder, "parquet", schema)
    read_options = {
        **table.dialect(),
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"*.{table.file_format}*",
    }
    for parent in (
        table.lake.staging,
        table.changes.archive,
        *(f"{journal}/files" for journal in journals),
    ):
        for folder in list_children(parent):
            yield folder, read_files(
                spark, folder, table.file_format, schema, read_options
            )


def repartition_table(table: LakeTable, key: str) -> None:
    """Repartition a table by ``key``, whether it is unpartitioned or partitioned by another key.

    Rows whose key is not a valid partition value are quarantined, and quarantined rows that are valid
    under the new key are restored. Partition unloads by ``key`` are accepted from then on. A table with
    released partitions cannot change its key, because their protection depends on it.
    """

    def attempt(run: Run) -> None:
        if table.layouts() != {key}:
            ReleasedPartitions(table).require_unreleased()
        quarantine_df = table.read_quarantine()
        KeyColumn.of(quarantine_df.schema, key)
        table.require_fit(quarantine_df.schema, key)
        df = table.read().select(*map(quoted, quarantine_df.columns))
        # An unpartitioned unload already contains every row; only partitioned tables have a separate quarantine.
        rewrites.rewrite_partitioned_by(
            table, df.union(quarantine_df) if table.partition_key() else df, key
        )

    run_with_table_lock(table, attempt)


def find_expired_partitions(
    table: LakeTable, retention_days: int, today: date | None = None
) -> dict[str, str]:
    """Return the path and value of each daily partition that is more than ``retention_days`` days old.

    Age is based only on the directory name. Partitions whose value is not a date never expire.
    """
    if retention_days < 0:
        raise RequestRejected("the retention period cannot be negative")
    date_key = KeyColumn(_require_partition_key(table), DateType())
    cutoff_date = (today or get_session_date(table.spark)) - timedelta(
        days=retention_days
    )

    def has_expired(value: str) -> bool:
        try:
            return date_key.parse(value) < cutoff_date
        except RequestRejected:
            return False

    return {
        f"{table.path}/{name}": value
        for name, value in table.partitions().items()
        if has_expired(value)
    }


def expire_partitions(
    table: LakeTable,
    retention_days: int,
    workspace: ScratchPath,
    today: date | None = None,
) -> list[str]:
    """Delete the expired partitions of a table in this run's workspace and return their values.

    The library only deletes files it created in the same run. For a persistent lake, pass the
    paths from ``find_expired_partitions`` to the storage system's own tools.
    """

    def attempt(run: Run) -> list[str]:
        if not workspace.holds(table.path):
            raise RequestRejected(
                f"{table.path} was not made by this run, so it is not deleted from"
            )
        expired = find_expired_partitions(table, retention_days, today)
        for path in expired:
            workspace.remove(path)
        return sorted(expired.values())

    return run_with_table_lock(table, attempt)


def _require_partition_key(table: LakeTable) -> str:
    key = table.partition_key()
    if key is None:
        raise RequestRejected(f"{table.directory} is not partitioned")
    return key
