"""Read tables through a warehouse's native Spark connector."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, when

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted
from lakeferry.lake.keys import Bounds, KeyColumn
from lakeferry.lake.layout import TableName
from lakeferry.sources.base import Source, SourceTable, reapply_filter


@dataclass(frozen=True)
class ConnectorSource(Source):
    """A source that reads tables through any Spark data source on the classpath.

    Bulk connectors export from the warehouse to a staging directory in parallel, which is the fastest way to
    extract a very large table. Spark tries to push down the partition filter, but not every connector supports it.

    :param connector: the data source name passed to ``spark.read.format``.
    :param options: connector-specific options, such as the URL and staging directory.
    :param table_option: the option key for the table name.
    :param query_option: the option key for a query. If set, the connector receives a standard SQL query with the
        partition filter instead of the table name, so only matching rows are exported from the warehouse.
    :param role_option: the option key for the access role. If set, reads without a role are rejected.
    :param column_types: Spark types for columns that the connector returns untyped. A value that cannot
        be cast fails the run.
    """

    spark: SparkSession
    connector: str
    options: Mapping[str, str] = field(repr=False)
    table_option: str = "dbtable"
    _: KW_ONLY
    query_option: str | None = None
    role: str | None = None
    role_option: str | None = None
    column_types: Mapping[str, str] = field(default_factory=dict)

    def with_role(self, role: str) -> ConnectorSource:
        return replace(self, role=role)

    @contextmanager
    def open(self, name: TableName) -> Iterator[SourceTable]:
        if self.role_option and not self.role:
            raise RequestRejected("the role under which the connector reads is missing")

        def read_query(predicate: str | None) -> DataFrame:
            return self._read(
                self.query_option,
                f"SELECT * FROM {name}" + (f" WHERE {predicate}" if predicate else ""),
            )

        yield (
            _QueryBackedTable(read_query)
            if self.query_option
            else _RemoteTable(self._read(self.table_option, str(name)))
        )

    def _read(self, option_key: str, option_value: str) -> DataFrame:
        read_options = {
            option_key: option_value,
            **({self.role_option: self.role} if self.role_option else {}),
        }
        df = (
            self.spark.read.format(self.connector)
            .options(**{**self.options, **read_options})
            .load()
        )
        return df.select(*(self._typed(column) for column in df.columns))

    def _typed(self, name: str) -> Column:
        column = col(quoted(name))
        data_type = self.column_types.get(name)
        if data_type is None:
            return column
        # Raise explicitly, since a plain cast either fails or returns null depending on the session's ANSI mode.
        cast_error = when(
            column.isNotNull(),
            raise_error(f"{name} holds a value that is no {data_type}"),
        )
        return coalesce(column.try_cast(data_type), cast_error).alias(name)


class _RemoteTable(SourceTable):
    is_remote = True

    def rows(self, predicate: Column | None = None) -> DataFrame:
        return reapply_filter(super().rows(predicate), predicate)


class _QueryBackedTable(_RemoteTable):
    """A table read through SQL queries. An initial zero-row query resolves the schema."""

    def __init__(self, read_query: Callable[[str | None], DataFrame]):
        super().__init__(read_query("1 = 0"))
        self._query = read_query

    def rows(self, predicate: Column | None = None) -> DataFrame:
        return _RemoteTable(self._query(None)).rows(predicate)

    def partitions(
        self,
        key: KeyColumn,
        values: Sequence[str] | None = None,
        between: Bounds | None = None,
    ) -> DataFrame:
        predicate = key.selection(values, between)
        return _RemoteTable(self._query(key.standard_sql(values, between))).rows(
            predicate
        )
