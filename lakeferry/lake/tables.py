"""The data lake and its tables: storage paths, partition layout, reads and writes."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeferry.errors import RequestRejected, SchemaUnfit
from lakeferry.functions.frames import create_empty_df, quoted
from lakeferry.lake.changes import ChangeLog
from lakeferry.lake.formats import (
    Buckets,
    Options,
    validate_format,
    get_dialect_options,
    read_files,
    require_writable_schema,
    write_files,
)
from lakeferry.lake.layout import (
    TableName,
    directory_column,
    parse_partition_directory,
    partition_directory,
)
from lakeferry.lake.run_log import RunLog
from lakeferry.lake.schemas import SchemaChange, evolve_schema, plain
from lakeferry.storage import claims
from lakeferry.storage.delivery import StagedCommit
from lakeferry.storage.files import (
    FileSystemClient,
    ScratchPath,
    parallel_map,
    is_visible,
)
from lakeferry.storage.records import VersionLog

# The partition value that Spark reads as null. No partition is ever written for a null key.
SPARK_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


class Lake:
    """A data lake: a root directory that contains tables.

    Alongside the schema directories, ``_quarantine`` holds rows with invalid partition keys, and
    ``_control`` holds the run log, table schemas, job state and staged files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        claim_wait: float = claims.ACQUIRE_TIMEOUT_SECONDS,
        lease: float = claims.LEASE_SECONDS,
    ):
        if not root or not root.rstrip("/"):
            raise RequestRejected("the lake's root is missing")
        self.spark = spark
        self.root = root.rstrip("/")
        self.control = f"{self.root}/_control"
        self.files = FileSystemClient(spark, self.root)
        self.run_log = RunLog(spark, self.files, f"{self.control}/runs")
        self.staging = f"{self.control}/staging"
        self._claim_wait, self._lease = claim_wait, lease
        self._held: dict[TableName, claims.LeaseLock] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str | Lake) -> Lake:
        return root if isinstance(root, Lake) else cls(spark, root)

    def table(self, name: str | TableName, file_format: str | None = None) -> LakeTable:
        return LakeTable(self, TableName.parse(name), validate_format(file_format))

    @contextmanager
    def claim(self, name: TableName) -> Iterator[None]:
        """Lock a table, across all its file formats, against concurrent runs."""
        with claims.claim(
            self.files,
            f"{self.control}/claims",
            str(name),
            self._claim_wait,
            self._lease,
        ) as lock:
            self._held[name] = lock
            try:
                yield
            finally:
                self._held.pop(name, None)

    def outset_path(self, run_id: int) -> str:
        """Return the path where a rollback-enabled run records its table and that table's initial state."""
        return f"{self.control}/outsets/{int(run_id)}.json"

    def require_claim(self, name: TableName) -> None:
        """Raise if the table was locked and the lease has expired."""
        if name in self._held:
            self._held[name].require_held()


class LakeTable:
    """A source table stored in one file format, either unpartitioned or partitioned by a single key."""

    def __init__(self, lake: Lake, name: TableName, file_format: str):
        self.lake = lake
        self.spark = lake.spark
        self.files = lake.files
        self.name = name
        self.file_format = file_format
        self.directory = f"{name.schema}/{file_format}/{name.table}"
        self.path = f"{lake.root}/{self.directory}"
        self.quarantine_path = f"{lake.root}/_quarantine/{name}.{file_format}"
        self.control = f"{lake.control}/{name}.{file_format}"
        # Journals of interrupted rewrites that this application started and is therefore allowed to delete.
        self.own_journals: dict[str, ScratchPath] = {}
        self._descriptions = VersionLog(self.files, self.control, "description")
        self.changes = ChangeLog(
            self.files, lake.root, f"{self.control}/changes", self._descriptions
        )

    def require_claim(self) -> None:
        self.lake.require_claim(self.name)

    def recording_changes(
        self, run_id: int, attempt_id: int
    ) -> AbstractContextManager[None]:
        """Track one attempt's changes if rollback is enabled for the table. The first attempt uses the run's ID."""
        if not self.changes.is_kept():
            return self.changes.of_run(None)
        if attempt_id != run_id and self.files.exists(self.lake.outset_path(run_id)):
            initial_state = self.files.read_json(self.lake.outset_path(run_id))
        else:
            initial_state = {
                "table": str(self.name),
                "format": self.file_format,
                "run_id": run_id,
            }
            initial_state |= {
                "steps": self.changes.count(),
                "description": self.description(),
            }
        self.files.write_json(self.lake.outset_path(attempt_id), initial_state)
        return self.changes.of_run(run_id)

    def delivery(
        self, receipt: str | None = None, staging: str | None = None
    ) -> StagedCommit:
        """Create a staged commit for this table that publishes files only while the run still holds the lock."""
        log_added_files = self.changes.note_arrivals
        return StagedCommit(
            self.files,
            staging or self.lake.staging,
            receipt,
            self.require_claim,
            log_added_files,
        )

    def write(
        self,
        df: DataFrame,
        folder: str,
        mode: str,
        *,
        partition_by: str | None = None,
        options: Options | None = None,
    ) -> None:
        """Write files in the table's format, dialect and bucketing. Rollback-enabled runs retain overwritten files."""
        self.require_claim()
        options = {**self.dialect(), **(options or {})}
        is_dynamic_overwrite = options.get("partitionOverwriteMode") == "dynamic"
        layout = (
            {"partition_by": partition_by}
            if partition_by
            else {"buckets": self.buckets()}
        )

        def write(path: str) -> None:
            write_files(df, path, self.file_format, mode, options=options, **layout)

        if mode == "overwrite" and self.changes.run_id is not None:
            self.changes.replace(
                folder, write, is_dynamic_overwrite, self.require_claim
            )
        else:
            write(folder)

    def read_folder(self, folder: str, schema: StructType | None = None) -> DataFrame:
        """Read a single directory written by ``write``."""
        return read_files(
            self.spark, folder, self.file_format, self._required(schema), self.dialect()
        )

    def description(self) -> dict[str, Any] | None:
        """Return the latest table metadata saved by ``describe``."""
        return self._descriptions.latest()

    def buckets(self) -> Buckets | None:
        bucket_spec = (self.description() or {}).get("buckets")
        return Buckets(**bucket_spec) if bucket_spec else None

    def data_files(self) -> list[str]:
        """Return the paths of the table's data files, relative to its directory."""
        return self.files.data_files(self.path)

    def dialect(self) -> dict[str, str]:
        """Return the CSV options the table was created with, such as a header or a custom delimiter."""
        return (
            (self._descriptions.latest() or {}).get("dialect", {})
            if self.file_format == "csv"
            else {}
        )

    def has_files(self) -> bool:
        return bool(self._entries()) or any(
            map(is_visible, self.files.names(self.quarantine_path))
        )

    def partition_path(self, key: str, value: str) -> str:
        return f"{self.path}/{partition_directory(key, value)}"

    def receipt_path(self, commit_id: str) -> str:
        if not re.fullmatch(r"[\w-]+", commit_id, re.ASCII):
            raise RequestRejected(f"{commit_id!r} cannot name a delivery")
        return f"{self.control}/receipts/{commit_id}.json"

    def layouts(self) -> set[str | None]:
        """Return the partition keys found in storage, plus None if there are unpartitioned files."""
        return {
            (parse_partition_directory(name) or (None,))[0] for name in self._entries()
        }

    def require_layout(self, key: str | None) -> None:
        """Raise if ``key`` conflicts with the existing layout. Mixed layouts make reads fail or silently miss rows."""
        if self.layouts() - {key}:
            requested_layout = f"partitions of {key}" if key else "whole-table files"
            raise RequestRejected(
                f"{self.directory} has another layout and cannot take {requested_layout}"
            )

    def partition_key(self) -> str | None:
        """Return the table's partition key, or None if it is unpartitioned."""
        layouts = self.layouts()
        if len(layouts) > 1:
            raise RequestRejected(
                f"{self.directory} mixes layouts, so reading it would miss rows"
            )
        return (
            layouts.pop() if layouts else (self._descriptions.latest() or {}).get("key")
        )

    def partitions(self) -> dict[str, str]:
        """Map each partition directory name to its unescaped partition value."""
        parsed = {name: parse_partition_directory(name) for name in self._entries()}
        return {name: partition[1] for name, partition in parsed.items() if partition}

    def file_counts(self) -> dict[str, int]:
        """Count the data files per partition, including empty ones. An unpartitioned table is keyed by ``""``."""
        partitions = self.partitions()
        if not partitions:
            return {"": len(self._entries())}
        counts = parallel_map(
            lambda name: sum(map(is_visible, self.files.names(f"{self.path}/{name}"))),
            partitions,
        )
        return dict(zip(partitions.values(), counts))

    def finished_partitions(self) -> set[str]:
        """Return the values of the partitions that a write has marked as complete."""
        partitions = self.partitions()
        finished_flags = parallel_map(
            lambda name: self.files.is_finished(f"{self.path}/{name}"), partitions
        )
        return {
            value
            for value, is_finished in zip(partitions.values(), finished_flags)
            if is_finished
        }

    def schema(self) -> StructType | None:
        """Return the schema of the data files, inferring it where possible for externally written tables."""
        metadata = self._descriptions.latest()
        if metadata:
            return StructType.fromJson(metadata["schema"])
        if self.file_format == "csv" or not self._entries():
            return None
        partition_columns = {directory_column(key) for key in self.layouts() if key}
        inferred_schema = read_files(self.spark, self.path, self.file_format).schema
        return plain(
            StructType(
                [
                    field
                    for field in inferred_schema
                    if field.name not in partition_columns
                ]
            )
        )

    @contextmanager
    def admitting(
        self,
        schema: StructType,
        key: str | None,
        options: Options | None = None,
        buckets: Buckets | None = None,
    ) -> Iterator[SchemaChange]:
        """Validate the incoming schema, layout and dialect against the table before the block writes the rows.

        New columns are saved only if the block succeeds, so a failed run leaves the schema unchanged.
        """
        merged_schema, change = self.merged_schema(schema, key)
        dialect = get_dialect_options(self.file_format, options)
        if not self.has_files():
            self.describe(
                merged_schema, key, dialect, None if key else buckets or self.buckets()
            )
        elif buckets and buckets != self.buckets():
            raise SchemaUnfit(
                f"{self.directory} is not in these buckets; overwrite it whole"
            )
        elif dialect and dialect != self.dialect():
            raise SchemaUnfit(
                f"{self.directory} is CSV of another dialect; overwrite it whole"
            )
        if change:
            log.warning(
                "%s gains the columns %s; the source lacks %s",
                self.directory,
                *vars(change).values(),
            )
        yield change
        self.describe(merged_schema, key, self.dialect(), self.buckets())

    def merged_schema(
        self, schema: StructType, key: str | None
    ) -> tuple[StructType, SchemaChange]:
        """Return the table's schema merged with ``schema``, and the column changes, without saving anything."""
        self.require_layout(key)
        self.require_fit(schema, key)
        stored_schema = self.schema() if self.has_files() else None
        return evolve_schema(
            stored_schema or schema, schema, by_position=self.file_format == "csv"
        )

    def require_fit(self, schema: StructType, key: str | None) -> None:
        require_writable_schema(schema, self.file_format)
        if key and directory_column(key).lower() in map(str.lower, schema.names):
            raise RequestRejected(
                f"the source's column {directory_column(key)} would hide the partitions"
            )

    def describe(
        self,
        schema: StructType,
        key: str | None,
        dialect: Options,
        buckets: Buckets | None = None,
    ) -> None:
        """Save the table's schema and write settings, so that readers need not merge the schemas of all files."""
        metadata = {
            "schema": plain(schema).jsonValue(),
            "key": key,
            "dialect": dict(dialect),
        }
        metadata |= {"buckets": asdict(buckets)} if buckets else {}
        if metadata != self._descriptions.latest():
            self._descriptions.add(metadata)

    def read(
        self,
        partition_values: Sequence[str] | None = None,
        *,
        schema: StructType | None = None,
        location: str | None = None,
        file_name: str | None = None,
        file_path: str | None = None,
        files: Sequence[str] | None = None,
        options: Options | None = None,
    ) -> DataFrame:
        """Read the table's current rows. Partitioned tables include ``<key>_key`` as a string column.

        :param partition_values: list and read only these partitions.
        :param schema: the file schema, for externally written CSV.
        :param location: add a column of this name with the file's directory, relative to the lake root.
        :param file_name: add a column of this name with the file's name.
        :param file_path: add a column of this name with the file's path, as returned by ``data_files``.
        :param files: read only this subset of ``data_files``.
        :param options: the dialect options, for externally written CSV.
        """
        key = self.partition_key()
        schema = self._required(schema)
        if key:
            schema = StructType(
                [*schema, StructField(directory_column(key), StringType())]
            )
        if files is not None:
            paths = [f"{self.path}/{file}" for file in files]
        elif partition_values is None:
            paths = [self.path] if self.files.exists(self.path) else []
        else:
            requested_values = set(partition_values)
            paths = [
                f"{self.path}/{name}"
                for name, value in self.partitions().items()
                if value in requested_values
            ]
        metadata_cols = {
            location: _file_directory_sql(levels=4 if key else 3),
            file_name: "_metadata.file_name",
        }
        metadata_cols[file_path] = _decode_uri_path(
            f"substring_index(_metadata.file_path, '/', {-2 if key else -1})"
        )
        metadata_cols.pop(None, None)
        if not paths:
            return create_empty_df(
                self.spark,
                StructType(
                    [*schema, *(StructField(n, StringType()) for n in metadata_cols)]
                ),
            )
        options = {"basePath": self.path, **self.dialect(), **(options or {})}
        df = read_files(self.spark, paths, self.file_format, schema, options)
        if metadata_cols:
            df = df.withColumns(
                {name: F.expr(expr) for name, expr in metadata_cols.items()}
            )
        if key and SPARK_NULL_PARTITION in self.partitions().values():
            column = directory_column(key)
            df = df.withColumn(
                column, F.expr(f"coalesce({quoted(column)}, '{SPARK_NULL_PARTITION}')")
            )
        return df

    def read_quarantine(self, schema: StructType | None = None) -> DataFrame:
        """Read the rows that were quarantined because their key is not a valid partition value."""
        if not self.files.exists(self.quarantine_path):
            return create_empty_df(self.spark, self._required(schema))
        return self.read_folder(self.quarantine_path, schema)

    def _required(self, schema: StructType | None) -> StructType:
        schema = schema or self.schema()
        if schema is None:
            raise RequestRejected(
                f"{self.directory} does not exist, or is CSV whose schema must be given"
            )
        return schema

    def _entries(self) -> list[str]:
        return list(filter(is_visible, self.files.names(self.path)))


def _file_directory_sql(levels: int) -> str:
    """Build a SQL expression for the last ``levels`` directories in the path of a row's source file."""
    directory_sql = f"substring_index(substring_index(_metadata.file_path, '/', -{levels + 1}), '/', {levels})"
    return f"{_decode_uri_path(directory_sql)} || '/'"


def _decode_uri_path(path_sql: str) -> str:
    """Build a SQL expression that percent-decodes a path, since Spark reports file paths as URIs."""
    return f"IF(contains({path_sql}, '%'), url_decode(replace({path_sql}, '+', '%2B')), {path_sql})"
