"""The core job: copy one table, or one partition of it, into the lake."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass, replace
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructType

from lakeferry.errors import DestinationExists, RequestRejected
from lakeferry.lake import writes
from lakeferry.lake.formats import (
    Buckets,
    Options,
    validate_save_mode,
    get_dialect_options,
    write_files,
)
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.progress import WatermarkStore
from lakeferry.lake.releases import ReleasedPartitions
from lakeferry.lake.run_log import Run
from lakeferry.lake.schemas import SchemaChange
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.operators.runs import MAX_RETRIES, run_with_table_lock
from lakeferry.operators.selection import (
    DEFAULT_PARTITION_KEY,
    sort_by_key,
    get_session_date,
)
from lakeferry.sources import Source, SourceTable, as_source
from lakeferry.storage.delivery import StagedCommit

WHOLE_TABLE_FLAG = "n"
SINGLE_PARTITION_FLAG = "y"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UnloadResult:
    """The outcome of an unload. ``written`` is false if mode ``ignore`` skipped an existing destination."""

    table: LakeTable
    destination: str
    written: bool
    source_schema: StructType
    schema_change: SchemaChange = SchemaChange()
    run_id: int | None = None


def unload(
    source: Source | DataFrame,
    table: str,
    root: str | Lake,
    *,
    flag: str | None = None,
    file_format: str | None = None,
    mode: str | None = None,
    key: str | None = None,
    value: str | None = None,
    today: date | None = None,
    sort_by: str | None = None,
    buckets: Buckets | None = None,
    options: Options | None = None,
    strict: bool = False,
    retries: int = MAX_RETRIES,
    request_id: int | None = None,
    delivery_id: str | None = None,
    on_start: Callable[[Run], None] | None = None,
    on_attempt: Callable[[Run], None] | None = None,
) -> UnloadResult:
    """Copy ``table`` (``schema.table``) to ``<root>/<schema>/<format>/<table>/[<key>_key=<value>/]``.

    Rows are written as scanned, with no conversion and no shuffle unless ``sort_by`` or ``buckets``
    requires one. Every attempt is recorded in the lake's run log. Passing None selects the default.

    :param flag: ``n`` for the whole table (default), ``y`` for the rows whose ``key`` equals ``value``.
    :param file_format: ``parquet`` (default), ``orc`` or ``csv``.
    :param mode: a Spark save mode, ``append`` by default. It applies only to the destination path, so
        other partitions neither block the write nor are affected by it.
    :param key: the partition key, ``snapshot_day`` by default.
    :param value: the partition value, parsed as the key's type. Defaults to ``today``, then to the session date.
    :param sort_by: a column to sort by, both across and within output files.
    :param buckets: the bucketing for a new or fully overwritten table. All later writes preserve it.
    :param options: additional Spark file writer options, such as ``compression``.
    :param strict: accept only a string key, or a date key with a value formatted as ``yyyy-MM-dd``.
    :param request_id: stored with each attempt in the run log.
    :param delivery_id: an idempotency key that makes an append safe to repeat, even after a crash: a later call
        with the same ID only completes unfinished work. It may contain letters, digits, ``_`` and ``-``.
    :param on_start: called with each attempt's run record when it starts, after the table lock is acquired.
    :param on_attempt: called with each attempt's run record when it ends.
    :raises RequestRejected: for an invalid argument, or a write that would mix layouts or replace a released partition.
    :raises DestinationExists: if the destination exists in mode ``error``, ``errorifexists`` or ``default``.
    :raises SchemaUnfit: if the source schema is incompatible with the format or the table's existing files.
    :raises RunFailed: if reading or writing failed in the first attempt and in every retry.
    """
    source = as_source(source)
    lake = Lake.at(source.spark, root)
    with lake.run_log.recording_refusal(table, request_id):
        target = lake.table(table, file_format)
        mode = validate_save_mode(mode)
        if _is_partition_request(flag):
            key = DEFAULT_PARTITION_KEY if key is None else key
            # Resolve the date once so the row filter, directory and retries stay consistent across midnight.
            value = (
                (today or get_session_date(source.spark)).isoformat()
                if value is None
                else value
            )
        else:
            key = value = None
        if buckets and (key or sort_by):
            raise RequestRejected(
                "a table in buckets has neither partitions nor another order"
            )
        commit_marker_path = (
            None if delivery_id is None else target.receipt_path(delivery_id)
        )
    job = _UnloadJob(
        source,
        target,
        mode,
        key,
        value,
        sort_by,
        buckets,
        options,
        strict,
        commit_marker_path,
    )
    return run_with_table_lock(
        target,
        job.attempt,
        retries=retries,
        request_id=request_id,
        on_start=on_start,
        on_attempt=on_attempt,
    )


def unload_table(
    source: Source | DataFrame, table: str, root: str | Lake, **settings: Any
) -> UnloadResult:
    """Run ``unload`` for the whole table."""
    return unload(source, table, root, flag=WHOLE_TABLE_FLAG, **settings)


def unload_partition(
    source: Source | DataFrame,
    table: str,
    root: str | Lake,
    value: str | None = None,
    **settings: Any,
) -> UnloadResult:
    """Run ``unload`` for one partition. This is idempotent in mode ``overwrite``."""
    return unload(
        source, table, root, flag=SINGLE_PARTITION_FLAG, value=value, **settings
    )


def _is_partition_request(flag: str | None) -> bool:
    normalized_flag = WHOLE_TABLE_FLAG if flag is None else flag.lower()
    if normalized_flag not in (WHOLE_TABLE_FLAG, SINGLE_PARTITION_FLAG):
        raise RequestRejected(
            f"the flag {flag!r} is neither {SINGLE_PARTITION_FLAG} nor {WHOLE_TABLE_FLAG}"
        )
    return normalized_flag == SINGLE_PARTITION_FLAG


@dataclass
class _UnloadJob:
    """A single unload request. Its attempts share one staged commit, so retries never duplicate rows."""

    source: Source
    target: LakeTable
    mode: str
    key: str | None
    value: str | None
    sort_by: str | None
    buckets: Buckets | None
    options: Options | None
    strict: bool
    receipt: str | None
    _is_emptied: bool = False

    @cached_property
    def _delivery(self) -> StagedCommit:
        """The staged commit for an append. Created lazily so its commit marker is read under the table lock."""
        return self.target.delivery(self.receipt)

    @cached_property
    def _replacement(self) -> StagedCommit:
        """The staged commit for a full overwrite. It has no commit marker, since a later run rereads the source."""
        return self.target.delivery()

    def attempt(self, run: Run) -> UnloadResult:
        return replace(self._deliver(run), run_id=run.run_id)

    def _deliver(self, run: Run) -> UnloadResult:
        """Write and publish the data. Once files are staged, retries publish them without reading the source."""
        if self._replacement.is_staged:
            return self._replace_table()
        if self._delivery.is_staged:
            metadata = self._delivery.note
            schema_change = SchemaChange(*map(tuple, metadata["change"]))
            result = UnloadResult(
                self.target,
                metadata["destination"],
                True,
                StructType.fromJson(metadata["schema"]),
                schema_change,
            )
        else:
            with self.source.open(self.target.name) as source_table:
                run.saw(source_table.schema)
                log.info(
                    "%s has the schema %s",
                    self.target.name,
                    source_table.schema.simpleString(),
                )
                result = self._write(source_table)
        if self._delivery.is_staged:
            WatermarkStore(self.target).note_other_load()
            self._delivery.publish_to(result.destination)
        return result

    def _write(self, source_table: SourceTable) -> UnloadResult:
        target, schema = self.target, source_table.schema
        key = self._key_column(source_table)
        destination = (
            target.partition_path(key.name, key.directory_value(self.value))
            if key
            else target.path
        )

        if self.mode == "overwrite":
            ReleasedPartitions(target).require_unreleased(
                [key.spell(self.value)] if key else None
            )
        if self.mode == "overwrite" and key is None:
            self._stage_replacement(self._rows(source_table, key))
            return self._replace_table()

        target.require_layout(self.key)
        if self.mode not in ("append", "overwrite") and target.files.exists(
            destination
        ):
            if self.mode == "ignore":
                return UnloadResult(target, destination, False, schema)
            raise DestinationExists(destination)

        with target.admitting(
            schema, self.key, self.options, self.buckets
        ) as schema_change:
            df = self._rows(source_table, key)
            if self.mode == "overwrite":
                self._overwrite_partition(df, key, destination)
            else:
                metadata = {
                    "destination": destination,
                    "schema": schema.jsonValue(),
                    "change": astuple(schema_change),
                }
                self._delivery.stage(
                    lambda staging_dir: target.write(
                        df, staging_dir, "append", options=self.options
                    ),
                    metadata,
                )
        return UnloadResult(target, destination, True, schema, schema_change)

    def _stage_replacement(self, df: DataFrame) -> None:
        """Stage the full replacement table with its own dialect options, leaving the existing table in place."""
        target = self.target
        if target.files.feeds(target.path, df):
            raise RequestRejected(
                f"{target.path} cannot be overwritten with rows that are read from it"
            )
        # Catalogs that register the table rely on its bucketing, so preserve it unless the caller overrides it.
        layout = {"buckets": self.buckets or target.buckets(), "options": self.options}
        metadata = df.schema, layout["buckets"]
        self._replacement.stage(
            lambda staging_dir: write_files(
                df, staging_dir, target.file_format, **layout
            ),
            metadata,
        )

    def _replace_table(self) -> UnloadResult:
        target, (schema, buckets) = self.target, self._replacement.note
        if not self._is_emptied:
            WatermarkStore(target).note_other_load()
            writes.clear_directory(target, target.path)
            # The new files contain every row, including those previously quarantined.
            writes.clear_directory(target, target.quarantine_path)
            target.describe(
                schema,
                None,
                get_dialect_options(target.file_format, self.options),
                buckets,
            )
            self._is_emptied = True
        self._replacement.publish_to(target.path)
        return UnloadResult(target, target.path, True, schema)

    def _key_column(self, source_table: SourceTable) -> KeyColumn | None:
        if self.key is None:
            return None
        key = source_table.key(self.key)
        if self.strict and not key.is_text:
            if (
                not isinstance(key.data_type, DateType)
                or key.spell(self.value) != self.value
            ):
                raise RequestRejected(
                    f"{key.name} must be a text column, or a date given as yyyy-MM-dd"
                )
        return key

    def _rows(self, source_table: SourceTable, key: KeyColumn | None) -> DataFrame:
        df = source_table.partitions(key, [self.value]) if key else source_table.rows()
        return sort_by_key(df, self.sort_by) if self.sort_by else df

    def _overwrite_partition(
        self, df: DataFrame, key: KeyColumn, destination: str
    ) -> None:
        """Overwrite the partition, keeping its old files until the new ones are complete. Empty input clears it."""
        partition_df = writes.with_directory_value(df, key, key.spell(self.value))
        WatermarkStore(self.target).note_other_load()
        if not writes.overwrite_partitions(
            self.target, partition_df, key.name, options=self.options
        ):
            self.target.write(
                df.filter("false"), destination, "overwrite", options=self.options
            )
