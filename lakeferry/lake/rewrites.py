"""Crash-safe, in-place rewrites of a table using rows read from its own files.

An overwrite deletes the old files before the new ones are in place, and the lake may hold the only copy.
The new rows are therefore written to a journal first. If the overwrite is interrupted, the next run on the
table replays the journal before doing anything else.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted, create_report_df
from lakeferry.lake import writes
from lakeferry.lake.formats import Options, read_files, write_files
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.layout import directory_column, partition_directory
from lakeferry.lake.tables import LakeTable
from lakeferry.storage.delivery import StagedCommit
from lakeferry.storage.files import SUCCESS_MARKER, ScratchPath

RewritePlan = dict[str, Any]


def rewrite_partitions(
    table: LakeTable, df: DataFrame, key: str, values: Sequence[str]
) -> None:
    """Overwrite the partitions in ``values`` with ``df``, which was read from them. A partition may end up empty."""
    _rewrite(table, df, {"kind": "partitions", "key": key, "values": list(values)})


def rewrite_unpartitioned(
    table: LakeTable, df: DataFrame, quarantine: bool = False
) -> None:
    """Overwrite an unpartitioned table, or the table's quarantine if ``quarantine`` is set."""
    _rewrite(table, df, {"kind": "whole", "key": None, "quarantine": quarantine})


def rewrite_with_file_counts(
    table: LakeTable,
    df: DataFrame,
    key: str | None,
    file_counts: Mapping[str, int],
    max_file_rows: int,
) -> None:
    """Rewrite partitions or an unpartitioned table, distributing each evenly across the given number of files."""
    repartitioned_df = (
        _distribute_rows_to_files(df, key, file_counts)
        if key
        else df.repartition(sum(file_counts.values()))
    )
    rewrite_preserving_order(
        table,
        repartitioned_df,
        key and directory_column(key),
        {"maxRecordsPerFile": str(max_file_rows)},
    )


def rewrite_partitioned_by(table: LakeTable, df: DataFrame, key: str) -> None:
    """Rewrite the whole table partitioned by ``key``, quarantining rows with invalid partition values."""
    _rewrite(table, df, {"kind": "layout", "key": key})


def rewrite_preserving_order(
    table: LakeTable,
    df: DataFrame,
    partition_by: str | None,
    options: Options | None = None,
) -> None:
    """Rewrite an unpartitioned table or the partitions in ``df``, preserving its Spark partitioning and row order.

    The final files are staged in the journal, so the data is written only once.
    """

    def write_staged_files(folder: str) -> None:
        table.write(df, folder, "append", partition_by=partition_by, options=options)

    _run_with_journal(
        table,
        lambda journal: _get_journal_delivery(table, journal).stage(write_staged_files),
        {"kind": "moved", "key": partition_by},
    )


def require_canonical_partition_names(
    table: LakeTable, key: str, values: set[str]
) -> None:
    """Reject partition directories that don't use Spark's escaping, as rewriting them would duplicate their rows."""
    for name, value in table.partitions().items():
        if value in values and name != partition_directory(key, value):
            raise RequestRejected(
                f"{table.directory}/{name} is not escaped; repartition the table first"
            )


def recover_pending_rewrites(table: LakeTable) -> None:
    """Complete any rewrites that were interrupted in an earlier run.

    Journals created by this application are deleted. Others are kept and marked as finished.
    """
    files = table.files
    journal_root = get_journal_root(table)
    for name in files.names(journal_root):
        journal = f"{journal_root}/{name}"
        if files.exists(f"{journal}/plan.json") and not files.is_finished(journal):
            plan = files.read_json(f"{journal}/plan.json")
            with table.changes.of_run(plan.get("run_id")):
                _apply_journal(table, journal, plan)
            files.mark_finished(journal)
            if name in table.own_journals:
                table.own_journals.pop(name).remove()


def replace_quarantined(table: LakeTable, df: DataFrame, key: KeyColumn) -> int:
    """Quarantine the rows of ``df`` with invalid partition values, replacing quarantined rows with the same key.

    As in a dynamic partition overwrite, keys absent from ``df`` are unchanged. Returns the number of invalid rows.
    """
    invalid_df = df.filter(~key.usable())
    column = quoted(key.name)
    invalid_count = invalid_df.count()
    if invalid_count:
        quarantined_df = table.read_quarantine(
            table.merged_schema(df.schema, key.name)[0]
        )
        replaced_keys_df = invalid_df.selectExpr(f"{column} AS _replaced").distinct()
        retained_df = quarantined_df.join(
            replaced_keys_df, expr(f"{column} <=> _replaced"), "left_anti"
        )
        rewrite_unpartitioned(
            table,
            retained_df.unionByName(invalid_df, allowMissingColumns=True),
            quarantine=True,
        )
    return invalid_count


def get_journal_root(table: LakeTable) -> str:
    return f"{table.control}/rewrites"


def _rewrite(table: LakeTable, df: DataFrame, plan: RewritePlan) -> None:
    plan = {**plan, "schema": df.schema.jsonValue()}
    _run_with_journal(
        table, lambda journal: write_files(df, f"{journal}/rows", "parquet"), plan
    )


def _run_with_journal(
    table: LakeTable, write_journal: Callable[[str], None], plan: RewritePlan
) -> None:
    journal = ScratchPath(table.files, get_journal_root(table), "journal")
    plan = {**plan, "run_id": table.changes.run_id}
    try:
        write_journal(journal.path)
    except BaseException:
        journal.remove()
        raise
    table.require_claim()
    table.own_journals[journal.name] = journal
    table.files.write_json(f"{journal.path}/plan.json", plan)
    _apply_journal(table, journal.path, plan)
    # Delete the plan first so that a partially deleted journal is never mistaken for a complete one.
    journal.remove(f"{journal.path}/plan.json")
    table.own_journals.pop(journal.name).remove()


def _get_journal_delivery(table: LakeTable, journal: str) -> StagedCommit:
    return table.delivery(f"{journal}/receipt.json", staging=f"{journal}/files")


def _apply_journal(table: LakeTable, journal: str, plan: RewritePlan) -> None:
    if plan["kind"] == "moved":
        _move_staged_files(table, journal, is_partitioned=plan["key"] is not None)
    else:
        _write_from_journal(table, journal, plan)


def _move_staged_files(table: LakeTable, journal: str, is_partitioned: bool) -> None:
    """Publish the staged files. Targets are cleared only once, or a retry would remove files already published."""
    commit = _get_journal_delivery(table, journal)
    if not table.files.exists(f"{journal}/emptied"):
        writes.empty_directories(
            table,
            (
                _get_paths_to_clear(table, commit.names)
                if is_partitioned
                else [table.path]
            ),
        )
        table.files.touch(f"{journal}/emptied")
    if is_partitioned:
        commit.publish_each(lambda name: f"{table.path}/{name}")
    else:
        commit.publish_to(table.path)


def _get_paths_to_clear(table: LakeTable, names: Sequence[str]) -> list[str]:
    """Return these partitions' paths, or the table path if it contains nothing else. Each path costs a Spark job."""
    other_names = set(table.files.names(table.path)) - {
        *names,
        SUCCESS_MARKER,
        f".{SUCCESS_MARKER}.crc",
    }
    return [f"{table.path}/{name}" for name in names] if other_names else [table.path]


def _write_from_journal(table: LakeTable, journal: str, plan: RewritePlan) -> None:
    df = read_files(
        table.spark, f"{journal}/rows", "parquet", StructType.fromJson(plan["schema"])
    )
    key = plan["key"]
    if plan["kind"] == "partitions":
        partition_column = directory_column(key)
        written_partitions = writes.overwrite_partitions(
            table, writes.rebalance(df, partition_column), key
        )
        for value in set(plan["values"]) - set(written_partitions):
            empty_df = df.drop(partition_column).filter("false")
            table.write(empty_df, table.partition_path(key, value), "overwrite")
    elif plan["kind"] == "whole":
        table.write(
            df, table.quarantine_path if plan["quarantine"] else table.path, "overwrite"
        )
    else:
        key_column = KeyColumn.of(df.schema, key)
        writes.overwrite_quarantine(table, df, key_column)
        writes.reload_partitions(table, df, key_column, whole_table=True)
        table.describe(df.schema, key, table.dialect())


def _distribute_rows_to_files(
    df: DataFrame, key: str, file_counts: Mapping[str, int]
) -> DataFrame:
    """Salt and repartition each partition's rows across its target number of files.

    The salt is a hash of the row's scan position, so duplicate rows are spread out and task retries are deterministic.
    The file counts are small enough to broadcast: one row per partition in a single batch.
    """
    partition_column = directory_column(key)
    file_counts_df = create_report_df(
        df.sparkSession,
        list(file_counts.items()),
        f"{quoted(partition_column)} string, _files int",
    )
    hashed_df = df.selectExpr("*", "xxhash64(monotonically_increasing_id()) AS _place")
    salted_df = hashed_df.join(broadcast(file_counts_df), partition_column).selectExpr(
        "*", "pmod(_place, _files) AS _file"
    )
    return salted_df.repartition(
        sum(file_counts.values()), quoted(partition_column), "_file"
    ).drop("_place", "_files", "_file")
