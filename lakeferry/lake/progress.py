"""Watermark tracking for incremental loads that stays correct when other jobs write to the same table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column

from lakeferry.lake import writes
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.tables import LakeTable
from lakeferry.storage.delivery import StagedCommit
from lakeferry.storage.records import VersionLog


@dataclass(frozen=True)
class Watermark:
    """High-water mark: the table contains all rows that arrived up to ``value``, inclusive if ``included`` is set.

    ``is_overtaken`` means that another job has loaded rows since, so the table may also contain later rows.
    """

    value: str
    included: bool
    is_overtaken: bool = False

    def rank(self, arrival_column: KeyColumn) -> tuple:
        return arrival_column.parse(self.value), self.included

    def reaches(self, arrival_column: KeyColumn) -> Column:
        return arrival_column.compared("<=" if self.included else "<", self.value)


class WatermarkStore:
    """Stores a table's watermarks and tracks its pending incremental load."""

    def __init__(self, table: LakeTable):
        self._table = table
        self._marks = VersionLog(table.files, table.control, "increment")

    def mark(self) -> Watermark | None:
        record = self._marks.latest()
        if record and self._table.files.exists(self._load_notice()):
            return replace(Watermark(**record), is_overtaken=True)
        return Watermark(**record) if record else None

    def next_delivery(self) -> StagedCommit:
        return self._table.delivery(
            self._table.receipt_path(f"increment-{self._marks.count() + 1}")
        )

    def publish(self, commit: StagedCommit) -> list[str]:
        """Publish a staged incremental load, and only then save the watermark from the commit's metadata."""
        written_partitions = writes.publish_partitions(
            self._table, commit.note["key"], commit
        )
        self._marks.add(commit.note["mark"])
        return written_partitions

    def finish_pending(self) -> None:
        """Complete an interrupted incremental load, so it cannot later duplicate rows written by another job."""
        commit = self.next_delivery()
        if commit.is_staged:
            self.publish(commit)

    def note_other_load(self) -> None:
        """Record a non-incremental load. Every other job must call this before writing source rows to the table.

        The watermark is unchanged, since the job may still fail. The marker file only tells the next
        incremental load to check for existing rows.
        """
        if self._marks.count():
            self._table.files.touch(self._load_notice())

    def _load_notice(self) -> str:
        return f"{self._table.control}/load-after-increment-{self._marks.count()}"
