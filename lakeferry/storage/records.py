"""Durable job state: an append-only log of small JSON records, and a table that is replaced atomically."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.functions.frames import create_empty_df
from lakeferry.storage.claims import claim
from lakeferry.storage.files import FileSystemClient, parallel_map, literal_path


class VersionLog:
    """A directory of immutable, versioned records (``<name>-000001.json``, ...). The highest version is current."""

    def __init__(self, files: FileSystemClient, folder: str, name: str):
        self._files = files
        self._folder = folder
        self._name = name

    def count(self) -> int:
        matches = (
            re.fullmatch(rf"{self._name}-(\d+)\.json", n)
            for n in self._files.names(self._folder)
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def latest(self) -> dict[str, Any] | None:
        version = self.count()
        return self._files.read_json(self._record_path(version)) if version else None

    def since(self, version: int) -> list[dict[str, Any]]:
        """Return the records newer than ``version``."""
        return parallel_map(
            lambda v: self._files.read_json(self._record_path(v)),
            range(version + 1, self.count() + 1),
        )

    def add(self, record: dict[str, Any]) -> None:
        self._files.write_json(self._record_path(self.count() + 1), record)

    def _record_path(self, version: int) -> str:
        return f"{self._folder}/{self._name}-{version:06d}.json"


class StateTable:
    """A Parquet table whose next snapshot can be computed from the current one.

    Snapshots alternate between two directories, and each is committed to the version log only after
    it has been fully written. A failed update therefore leaves the table unchanged, and the table
    never stores more than two snapshots.

    :param schema: the schema of the empty table returned before the first update.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self._folder = folder
        self._files = FileSystemClient(spark, folder)
        self._history = VersionLog(self._files, f"{folder}/_versions", "version")

    def exists(self) -> bool:
        return self._history.count() > 0

    def read(self) -> DataFrame:
        version = self._history.latest()
        if version is None:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(StructType.fromJson(version["schema"]))
        return reader.parquet(literal_path(f"{self._folder}/{version['directory']}"))

    def update(
        self, transform: Callable[[DataFrame], DataFrame], sequence: int | None = None
    ) -> bool:
        """Replace the current snapshot with the result of applying ``transform`` to it, under an exclusive lock.

        :param sequence: a monotonically increasing number, such as a streaming batch ID. An update whose
            number has already been applied is skipped, which makes additive updates idempotent.
        :return: whether the update was applied.
        """
        with claim(self._files, f"{self._folder}/_claims", "update"):
            last_sequence = (self._history.latest() or {}).get("sequence")
            if (
                sequence is not None
                and last_sequence is not None
                and sequence <= last_sequence
            ):
                return False
            self._store(
                transform(self.read()), last_sequence if sequence is None else sequence
            )
        return True

    def extend(self, find_missing_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Append the result of ``find_missing_rows`` on the current snapshot. A failure may leave a partial append."""
        with claim(self._files, f"{self._folder}/_claims", "update"):
            version = self._history.latest()
            missing_df = find_missing_rows(self.read())
            if version is None:
                self._store(missing_df, None)
            else:
                missing_df.write.mode("append").parquet(
                    f"{self._folder}/{version['directory']}"
                )

    def forget_previous(self) -> None:
        """Truncate the previous snapshot to permanently purge the rows that an update deleted."""
        with claim(self._files, f"{self._folder}/_claims", "update"):
            empty_df = create_empty_df(self._spark, self._schema)
            empty_df.write.mode("overwrite").parquet(
                f"{self._folder}/{self._spare_directory()}"
            )

    def _spare_directory(self) -> str:
        return "odd" if self._history.count() % 2 == 0 else "even"

    def _store(self, df: DataFrame, sequence: int | None) -> None:
        directory = self._spare_directory()
        df.write.mode("overwrite").parquet(f"{self._folder}/{directory}")
        self._history.add(
            {
                "directory": directory,
                "schema": df.schema.jsonValue(),
                "sequence": sequence,
            }
        )
