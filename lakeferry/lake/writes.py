"""Write multiple partitions of a table in a single pass over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, lit

from lakeferry.functions.frames import quoted
from lakeferry.lake.formats import Options
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.layout import (
    directory_column,
    parse_partition_directory,
    partition_directory,
)
from lakeferry.lake.tables import LakeTable
from lakeferry.storage.delivery import StagedCommit
from lakeferry.storage.files import parallel_map

# Sentinel for all invalid partition keys. As a control character it is itself invalid, so no valid key collides.
_INVALID_KEY_MARKER = "\x01"


def with_directory_column(rows: DataFrame, key: KeyColumn) -> DataFrame:
    """Filter to rows with a valid partition key and add the partition column."""
    return rows.filter(key.usable_sql()).withColumn(
        key.directory_column, expr(key.spelling_sql())
    )


def with_directory_value(rows: DataFrame, key: KeyColumn, value: str) -> DataFrame:
    """Set the partition column to ``value`` for all rows."""
    return rows.withColumn(key.directory_column, lit(value))


def rebalance(rows: DataFrame, column: str) -> DataFrame:
    """Shuffle rows by the partition column, so that tasks do not each write a small file to every partition.

    Unlike a plain repartition, a rebalance lets Spark split a skewed partition across multiple tasks.
    """
    return rows.hint("rebalance", col(quoted(column)))


def stage_partitions(
    table: LakeTable,
    rows: DataFrame,
    key: KeyColumn,
    commit: StagedCommit,
    *,
    options: Options | None = None,
    note: Mapping[str, Any] | None = None,
) -> None:
    """Stage each row for its partition or the quarantine, and add the ``quarantined`` count to the commit's note."""
    partition_value = expr(
        f"IF({key.usable_sql()}, {key.spelling_sql()}, chr({ord(_INVALID_KEY_MARKER)}))"
    )
    column, note = key.directory_column, dict(note or {})

    def write(staging_dir: str) -> None:
        observation = Observation()
        invalid_count = count_if(col(quoted(column)) == _INVALID_KEY_MARKER).alias(
            "rows"
        )
        rebalanced_df = rebalance(
            rows.withColumn(column, partition_value), column
        ).observe(observation, invalid_count)
        table.write(
            rebalanced_df, staging_dir, "append", partition_by=column, options=options
        )
        quarantine_dir = (
            f"{staging_dir}/{partition_directory(key.name, _INVALID_KEY_MARKER)}"
        )
        note["quarantined"] = (
            observation.get["rows"] if table.files.exists(quarantine_dir) else 0
        )

    with table.admitting(rows.schema, key.name, options):
        commit.stage(write, note)


def publish_partitions(table: LakeTable, key: str, commit: StagedCommit) -> list[str]:
    """Publish the files staged by ``stage_partitions`` and return the sorted partition values."""
    quarantine_dir = partition_directory(key, _INVALID_KEY_MARKER)
    dir_names = commit.publish_each(
        lambda n: table.quarantine_path if n == quarantine_dir else f"{table.path}/{n}"
    )
    return sorted(
        parse_partition_directory(name)[1]
        for name in dir_names
        if name != quarantine_dir
    )


def overwrite_partitions(
    table: LakeTable,
    rows: DataFrame,
    key: str,
    *,
    whole_table: bool = False,
    options: Options | None = None,
) -> list[str]:
    """Overwrite the partitions present in the ``<key>_key`` column of ``rows`` and return their values.

    With dynamic partition overwrite, Spark keeps a partition's old files until all new ones are written and
    leaves other partitions untouched. ``whole_table`` uses static overwrite, which clears the table directory first.
    """
    column = directory_column(key)
    observation = Observation()
    observed_df = rows.observe(
        observation, expr(f"collect_set({quoted(column)}) AS values")
    )
    options = {
        **(options or {}),
        "partitionOverwriteMode": "static" if whole_table else "dynamic",
    }
    table.write(
        observed_df, table.path, "overwrite", partition_by=column, options=options
    )
    partition_values = sorted(observation.get["values"])
    parallel_map(
        lambda value: table.files.mark_finished(table.partition_path(key, value)),
        partition_values,
    )
    return partition_values


def reload_partitions(
    table: LakeTable,
    rows: DataFrame,
    key: KeyColumn,
    *,
    whole_table: bool = False,
    options: Options | None = None,
) -> list[str]:
    """Derive the partition column for source rows with a valid key, then call ``overwrite_partitions``."""
    rebalanced_df = rebalance(with_directory_column(rows, key), key.directory_column)
    return overwrite_partitions(
        table, rebalanced_df, key.name, whole_table=whole_table, options=options
    )


def overwrite_quarantine(
    table: LakeTable, rows: DataFrame, key: KeyColumn, options: Options | None = None
) -> None:
    """Overwrite the quarantine with the rows that have an invalid partition key."""
    invalid_df = rows.filter(f"NOT ({key.usable_sql()})")
    table.write(invalid_df, table.quarantine_path, "overwrite", options=options)


def clear_directory(table: LakeTable, path: str) -> None:
    """Overwrite a table directory, if it exists, with an empty DataFrame. A partitioned write leaves no file behind."""
    if table.files.exists(path):
        empty_df = table.spark.range(0).selectExpr("id", "id AS other", "id AS part")
        table.write(
            empty_df,
            path,
            "overwrite",
            partition_by="part",
            options={"partitionOverwriteMode": "static"},
        )


def empty_directories(table: LakeTable, paths: Sequence[str]) -> None:
    """Run ``clear_directory`` on the paths in parallel. Rollback-enabled runs archive all files in one step instead."""
    if table.changes.run_id is None:
        parallel_map(lambda path: clear_directory(table, path), paths)
    else:
        table.require_claim()
        table.changes.take_out(paths)
