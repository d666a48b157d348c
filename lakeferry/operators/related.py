"""Unload a subset of a table together with its related rows, preserving referential integrity.

The selection is first propagated from parent to child tables with semi-joins: a row is selected if it references a
selected row. Missing parent rows are then added in reverse topological order, without pulling in their other
children. Keys are read from the written output, so the extract keeps referential integrity even if the source changes
between table reads. Keys are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted
from lakeferry.functions.skew import broadcast_or_skew_join
from lakeferry.lake.formats import validate_save_mode
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.operators.unload import unload_table
from lakeferry.sources import DerivedSource, Source, SourceTable
from lakeferry.storage.shared import checkpoint_dataframe


@dataclass(frozen=True)
class Reference:
    """A foreign key from ``columns`` of ``child`` to ``parent_columns`` of ``parent``, which default to the same names."""

    child: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str] | None = None

    @property
    def referred(self) -> Sequence[str]:
        return self.parent_columns or self.columns


def unload_related(
    source: Source,
    table: str,
    root: str | Lake,
    where: Column,
    references: Sequence[Reference],
    *,
    file_format: str | None = None,
    mode: str = "errorifexists",
) -> dict[str, LakeTable]:
    """Unload the rows of ``table`` that match ``where``, and their related rows, as unpartitioned tables.

    A row is written as many times as it occurs in the source, regardless of how many rows it relates to. Foreign keys
    that contain a null or have no parent in the source match nothing. Each table takes one run, plus a second only if
    missing parent rows must be appended. Tables unrelated to the selection are skipped.

    :param references: foreign keys to follow; they must not form a cycle.
    :param mode: ``errorifexists`` or ``overwrite``, since existing rows would break the extract's referential integrity.
    :return: the written tables, keyed by name.
    """
    lake = Lake.at(source.spark, root)
    with lake.run_log.recording_refusal(table):
        mode = validate_save_mode(mode, ("errorifexists", "error", "overwrite"))
        table_order = _sort_tables_topologically(table, references)
    written_tables: dict[str, LakeTable] = {}

    def write_table(name: str, derived_source: Source) -> None:
        save_mode = "append" if name in written_tables else mode
        written_tables[name] = unload_table(
            derived_source, name, lake, file_format=file_format, mode=save_mode
        ).table

    def read_keys(
        name: str, columns: Sequence[str], aliases: Sequence[str]
    ) -> DataFrame:
        return (
            written_tables[name]
            .read()
            .select(*map(quoted, columns))
            .toDF(*aliases)
            .distinct()
        )

    write_table(table, DerivedSource(source, lambda origin: origin.rows(where)))
    satisfied_refs = []
    for name in table_order[table_order.index(table) + 1 :]:
        parent_refs = [
            ref
            for ref in references
            if ref.child == name and ref.parent in written_tables
        ]
        if parent_refs:
            parent_key_sets = [
                read_keys(ref.parent, ref.referred, ref.columns) for ref in parent_refs
            ]
            write_table(
                name,
                DerivedSource(source, partial(_filter_by_key_sets, parent_key_sets)),
            )
            satisfied_refs += parent_refs if len(parent_refs) == 1 else []

    for name in reversed(table_order):
        pending_refs = [
            ref
            for ref in references
            if ref.parent == name
            and ref.child in written_tables
            and ref not in satisfied_refs
        ]
        missing_key_sets = [
            read_keys(ref.child, ref.columns, ref.referred) for ref in pending_refs
        ]
        if name in written_tables:
            missing_key_sets = [
                df.join(
                    read_keys(name, df.columns, df.columns), df.columns, "left_anti"
                )
                for df in missing_key_sets
            ]
            missing_key_sets = [
                df for df in missing_key_sets if not df.dropna().isEmpty()
            ]
        if missing_key_sets:
            write_table(
                name,
                DerivedSource(source, partial(_filter_by_key_sets, missing_key_sets)),
            )
            satisfied_refs = [ref for ref in satisfied_refs if ref.child != name]
    return written_tables


def _filter_by_key_sets(
    key_sets: Sequence[DataFrame], origin: SourceTable
) -> DataFrame:
    """Return the source rows that match any of the DataFrames of distinct keys, joining each on its own columns."""
    df, match_flags = origin.rows(), [
        f"_matches_{index}" for index in range(len(key_sets))
    ]
    if missing_columns := [
        name
        for keys_df in key_sets
        for name in keys_df.columns
        if name not in df.columns
    ]:
        raise RequestRejected(
            f"the source has no column {missing_columns[0]!r} to follow a reference by"
        )
    for keys_df, flag in zip(key_sets, match_flags):
        df = broadcast_or_skew_join(
            df,
            checkpoint_dataframe(keys_df).withColumn(flag, lit(True)),
            keys_df.columns,
            "left",
        )
    return df.filter(" OR ".join(match_flags)).drop(*match_flags)


def _sort_tables_topologically(
    table: str, references: Sequence[Reference]
) -> list[str]:
    graph = TopologicalSorter({table: []})
    for ref in references:
        if isinstance(ref.columns, str) or not 0 < len(ref.columns) == len(
            ref.referred
        ):
            raise RequestRejected(
                f"{ref.child} must refer to {ref.parent} by lists of as many columns"
            )
        graph.add(ref.child, ref.parent)
    try:
        return list(graph.static_order())
    except CycleError as error:
        raise RequestRejected(
            f"the references form a cycle: {', '.join(error.args[1])}"
        ) from None
