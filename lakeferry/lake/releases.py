"""Tracking of partitions released for purging from the warehouse, whose only copy may be in the lake."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted
from lakeferry.lake import writes
from lakeferry.lake.formats import Options
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.progress import WatermarkStore
from lakeferry.lake.tables import LakeTable
from lakeferry.storage.records import VersionLog


class ReleasedPartitions:
    """Append-only list of a table's released partitions, checked by every write that replaces rows."""

    def __init__(self, table: LakeTable):
        self._table = table
        self._records = VersionLog(table.files, table.control, "release")

    def values(self) -> list[str]:
        return (self._records.latest() or {}).get("values", [])

    def add(self, key: str, values: Iterable[str]) -> list[str]:
        """Mark these partition values as released and return the updated list."""
        self._table.require_claim()
        released = sorted({*self.values(), *values})
        self._records.add({"key": key, "values": released})
        return released

    def require_unreleased(self, values: Iterable[str] | None = None) -> None:
        """Reject a destructive write if any of these partitions (all partitions by default) has been released."""
        released = (
            self.values()
            if values is None
            else sorted(set(values).intersection(self.values()))
        )
        if released:
            raise RequestRejected(
                f"{self._table.directory} may hold the only copy of its released {released[0]}"
            )


def find_missing_rows(
    table: LakeTable, df: DataFrame, key: KeyColumn, values: Sequence[str]
) -> DataFrame:
    """Return the source rows in these partitions that are missing from the lake, using EXCEPT ALL semantics.

    This is correct whether the warehouse has purged all, some or none of the released rows. Only lake partitions
    that still have source rows are compared; their partition values, a subset of ``values``, are broadcast.
    """
    source_df = df.filter(key.among(values))
    source_partitions_df = (
        writes.with_directory_column(source_df, key)
        .select(key.directory_column)
        .distinct()
    )
    lake_df = table.read(values, schema=table.merged_schema(df.schema, key.name)[0])
    matched_lake_df = lake_df.join(
        broadcast(source_partitions_df), key.directory_column, "left_semi"
    )
    return source_df.exceptAll(matched_lake_df.select(*map(quoted, df.columns)))


def append_missing_rows(
    table: LakeTable,
    df: DataFrame,
    key: KeyColumn,
    values: Sequence[str],
    options: Options | None = None,
) -> list[str]:
    """Append the result of ``find_missing_rows`` and return the partitions written. A retry appends only the rest."""
    if not values:
        return []
    commit = table.delivery()
    writes.stage_partitions(
        table, find_missing_rows(table, df, key, values), key, commit, options=options
    )
    WatermarkStore(table).note_other_load()
    return writes.publish_partitions(table, key.name, commit)
