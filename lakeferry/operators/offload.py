"""Offload old partitions from the warehouse to the lake and query both tiers as one table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from lakeferry.functions.frames import quoted
from lakeferry.lake import writes
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.releases import (
    ReleasedPartitions,
    append_missing_rows,
    find_missing_rows,
)
from lakeferry.lake.run_log import Run
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.operators.backfill import (
    VALUES_PER_READ,
    BackfillResult,
    collect_partition_rows,
    chunked,
    collect_partition_values,
)
from lakeferry.operators.reconcile import compare_rows
from lakeferry.operators.runs import (
    MAX_RETRIES,
    resolve_source_and_table,
    run_with_table_lock,
)
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY
from lakeferry.sources import Source


@dataclass(frozen=True)
class ReleaseResult:
    """All partitions released so far, and the old partitions that the warehouse must not purge yet.

    The latter are partitions whose lake copy differs from the source, and released partitions with late-arriving rows.
    """

    table: LakeTable
    released: list[str]
    differing: list[str]

    @property
    def purgeable(self) -> list[str]:
        return sorted(set(self.released) - set(self.differing))


def release_partitions(
    source: Source | DataFrame,
    table: str,
    root: str | Lake,
    *,
    before: str,
    key: str = DEFAULT_PARTITION_KEY,
    file_format: str | None = None,
    retries: int = MAX_RETRIES,
) -> ReleaseResult:
    """Release each partition below ``before`` whose lake copy exactly matches the source, and persist the list.

    The warehouse may purge released partitions, so they are compared row by row rather than by checksum. This function
    does not reload or delete data. A release is permanent: later reloads never remove rows from the partition,
    and any other warehouse row for it, including an updated row, is treated as late-arriving.
    """
    source, target = resolve_source_and_table(source, table, root, file_format)
    releases = ReleasedPartitions(target)

    def run_attempt(run: Run) -> ReleaseResult:
        with source.open(target.name) as source_table:
            run.saw(source_table.schema)
            key_column = source_table.key(key)
            schema, _ = target.merged_schema(source_table.schema, key)
            old_df = source_table.partitions(key_column, between=(None, before)).filter(
                key_column.compared("<", before)
            )
            source_partitions = collect_partition_values(old_df, key_column)
            source_df = writes.with_directory_column(old_df, key_column)
            lake_df = (
                target.read(source_partitions, schema=schema)
                if target.partitions()
                else source_df.filter("false")
            )
            has_missing_rows = expr("any(source_copies > lake_copies)")
            mismatches = collect_partition_rows(
                compare_rows(source_df, lake_df)
                .groupBy(key_column.directory_column)
                .agg(has_missing_rows)
            )
        already_released = set(releases.values())
        differing = [
            value
            for value, is_incomplete in mismatches
            if is_incomplete or value not in already_released
        ]
        return ReleaseResult(
            target,
            releases.add(key, set(source_partitions) - set(differing)),
            differing,
        )

    return run_with_table_lock(target, run_attempt, retries=retries)


def read_released_partitions(table: LakeTable) -> list[str]:
    """Return the persisted list of released partition values."""
    return ReleasedPartitions(table).values()


def append_late_rows(
    source: Source | DataFrame,
    table: str,
    root: str | Lake,
    *,
    file_format: str | None = None,
    retries: int = MAX_RETRIES,
) -> BackfillResult:
    """Append source rows that are missing from released partitions, including duplicates. Reruns are idempotent.

    Rows are identified by content, so a row that arrives after the purge and matches a purged row in every column is
    treated as already loaded. An arrival timestamp column prevents this.
    """
    source, target = resolve_source_and_table(source, table, root, file_format)
    written_partitions: list[str] = []

    def run_attempt(run: Run) -> BackfillResult:
        with source.open(target.name) as source_table:
            run.saw(source_table.schema)
            for batch in chunked(read_released_partitions(target), VALUES_PER_READ):
                key_column = source_table.key(target.partition_key())
                written_partitions.extend(
                    append_missing_rows(
                        target,
                        source_table.partitions(key_column, batch),
                        key_column,
                        batch,
                    )
                )
        return BackfillResult(target, written_partitions)

    return run_with_table_lock(target, run_attempt, retries=retries)


def register_tiered_view(
    warehouse_df: DataFrame,
    table: LakeTable,
    view_name: str,
    key: str = DEFAULT_PARTITION_KEY,
) -> DataFrame:
    """Register a temp view over the released lake partitions and all other warehouse rows, with a ``tier`` column.

    No data is copied, and each row is read from exactly one tier, whether or not the warehouse has been purged.
    Late-arriving rows of a released partition are read from the warehouse until they are loaded into the lake.
    Register the view again after the lake changes.
    """
    released = read_released_partitions(table)
    key_column = KeyColumn.of(warehouse_df.schema, key)
    hot_df, cold_df = warehouse_df.filter(
        ~key_column.among(released) | col(quoted(key)).isNull()
    ), warehouse_df.filter("false")
    if released:
        hot_df = hot_df.union(
            find_missing_rows(table, warehouse_df, key_column, released)
        )
        cold_df = table.read(released).drop(key_column.directory_column)
    tier_dfs = [
        df.withColumn("tier", lit(tier))
        for tier, df in (("warehouse", hot_df), ("lake", cold_df))
    ]
    DataFrame.unionByName(*tier_dfs, allowMissingColumns=True).createOrReplaceTempView(
        view_name
    )
    return table.spark.table(view_name)
