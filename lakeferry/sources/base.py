"""The source interface and the implementations that Spark natively reads in parallel."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from lakeferry.errors import RequestRejected
from lakeferry.lake.formats import validate_format
from lakeferry.lake.keys import Bounds, KeyColumn
from lakeferry.lake.layout import TableName
from lakeferry.storage.files import FileSystemClient, literal_path


class SourceTable:
    """An open source table. Its schema is resolved, but its rows are read lazily."""

    is_remote = False

    def __init__(self, df: DataFrame):
        self.frame = df

    @property
    def schema(self) -> StructType:
        return self.frame.schema

    def key(self, name: str) -> KeyColumn:
        """Return the named key column, used to build predicates that this source supports."""
        return KeyColumn.of(self.schema, name, self.is_remote)

    def rows(self, predicate: Column | None = None) -> DataFrame:
        return self.frame if predicate is None else self.frame.filter(predicate)

    def partitions(
        self,
        key: KeyColumn,
        values: Sequence[str] | None = None,
        between: Bounds | None = None,
    ) -> DataFrame:
        """Return the rows matching the given partition values or range, or all rows if neither is given."""
        return self.rows(key.selection(values, between))


class Source(ABC):
    """Base class for opening tables by name. Each attempt reopens its table to pick up the current schema."""

    spark: SparkSession

    @abstractmethod
    def open(self, name: TableName) -> AbstractContextManager[SourceTable]:
        """Open a table for the duration of a ``with`` block. Raise ``RequestRejected`` if the name is unknown."""

    def with_role(self, role: str) -> Source:
        """Return this source configured with an access role. Sources without role support ignore it."""
        return self


class FrameSource(Source):
    """A source that returns the same DataFrame for any table name."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self._frame = df

    @contextmanager
    def open(self, name: TableName) -> Iterator[SourceTable]:
        yield SourceTable(self._frame)


class DerivedSource(Source):
    """A source that applies a transform to another source's tables.

    The transform runs within each attempt, so its errors count as attempt failures.
    """

    def __init__(self, source: Source, transform: Callable[[SourceTable], DataFrame]):
        self.spark = source.spark
        self._source, self._derive = source, transform

    @contextmanager
    def open(self, name: TableName) -> Iterator[SourceTable]:
        with self._source.open(name) as source_table:
            yield SourceTable(self._derive(source_table))


class CatalogSource(Source):
    """A source that reads tables from the session catalog."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @contextmanager
    def open(self, name: TableName) -> Iterator[SourceTable]:
        identifier = f"`{name.schema}`.`{name.table}`"
        if not self.spark.catalog.tableExists(identifier):
            raise RequestRejected(f"the catalog has no table {name}")
        yield SourceTable(self.spark.table(identifier))


class FolderSource(Source):
    """A single-schema source backed by a folder with one ``<table>.parquet`` (or ``.orc``) file or directory per table.

    :param tables: allowlist of tables that may be unloaded; defaults to all tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        tables: Collection[str] | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._schema = schema
        self._tables = tables
        self._file_format = validate_format(file_format)
        self._files = FileSystemClient(spark, folder)

    @contextmanager
    def open(self, name: TableName) -> Iterator[SourceTable]:
        path = f"{self._folder}/{name.table}.{self._file_format}"
        is_allowed = name.schema == self._schema and (
            self._tables is None or name.table in self._tables
        )
        if not is_allowed or not self._files.exists(path):
            raise RequestRejected(f"the source has no table {name}")
        yield SourceTable(self.spark.read.load(literal_path(path), self._file_format))


def as_source(source: Source | DataFrame) -> Source:
    return FrameSource(source) if isinstance(source, DataFrame) else source


def reapply_filter(df: DataFrame, predicate: Column | None) -> DataFrame:
    """Reapply a pushed-down predicate in Spark, since databases may ignore case and padding.

    The added term is always false. It stops the optimizer from dropping a predicate it has already pushed down.
    """
    return (
        df if predicate is None else df.filter(predicate | (spark_partition_id() < 0))
    )
