"""Test helpers for comparing results, building sample tables and injecting failures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.frames import create_report_df
from lakeferry.sources import FrameSource, SourceTable
from lakeferry.storage.files import FileSystemClient

TABLE = "shop.stock"
STOCK_SCHEMA = "entry_id bigint, snapshot_day date, on_hand int, remark string, loaded_at timestamp_ntz"

# Both settings differ from Spark's defaults. The time zone has a DST gap from 02:00 to 03:00 on 2025-03-09.
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}


def stock(spark: SparkSession) -> DataFrame:
    """Return three days of stock data with a duplicate, a late-arriving row, a null date and edge-case strings."""
    rows = [
        (1, date(2025, 3, 1), 5, None, datetime(2025, 3, 1, 20)),
        (2, date(2025, 3, 1), None, "", datetime(2025, 3, 1, 21)),
        (2, date(2025, 3, 1), None, "", datetime(2025, 3, 1, 21)),
        (3, date(2025, 3, 2), -7, ' a,"b"\r\n', datetime(2025, 3, 2, 20)),
        (4, date(2025, 3, 1), 9, "late", datetime(2025, 3, 4, 8)),
        (5, date(2025, 3, 4), 1, "\\N", datetime(2025, 3, 4, 20)),
        (6, None, 3, "no day", datetime(2025, 3, 4, 21)),
    ]
    return create_report_df(spark, rows, STOCK_SCHEMA)


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return Counter(
        zip(
            *(
                [_to_hashable(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return "NaN" if value != value else value


def ids(rows: DataFrame) -> list[int]:
    return sorted(row.entry_id for row in rows.collect())


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).arrow().read_all()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = query_duckdb(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert to_multiset(actual_df) == to_multiset(expected)


def snapshot_files(directory: str) -> dict[str, tuple[int, int]]:
    """Map each file under a directory, except dotfiles, to its size and mtime for change detection."""
    files = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and not path.name.startswith(".")
    )
    return {
        str(path.relative_to(directory)): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in files
    }


def directories(parent_dir: str) -> list[str]:
    return sorted(path.name for path in Path(parent_dir).iterdir() if path.is_dir())


def get_run_states(lake) -> list[str]:
    return [run.state for run in lake.run_log.runs().orderBy("started_at").collect()]


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class FlakySource(FrameSource):
    """A source whose first ``failures`` reads fail inside a Spark task, on a row matching the predicate ``at``."""

    def __init__(
        self,
        df: DataFrame,
        failures: int,
        at: str = "entry_id = 3",
        message: str = "broke off",
    ):
        super().__init__(df.repartition(2))
        self._failures = failures
        self._broken = self._frame.filter(
            f"IF(({at}) AND spark_partition_id() >= 0, raise_error('{message}'), 1) = 1"
        )

    @contextmanager
    def open(self, name) -> Iterator[SourceTable]:
        self._failures -= 1
        yield SourceTable(self._broken if self._failures >= 0 else self._frame)


class SimulatedCrash(BaseException):
    """A simulated application crash, which bypasses all retry handling."""


def inject_failure_once(
    monkeypatch, method_name: str, predicate, error: BaseException
) -> None:
    """Patch a ``FileSystemClient`` method to raise on the first call whose arguments satisfy ``predicate``."""
    original_method = getattr(FileSystemClient, method_name)
    pending_errors = [error]

    def fail_once(self, *args):
        if predicate(*args) and pending_errors:
            raise pending_errors.pop()
        return original_method(self, *args)

    monkeypatch.setattr(FileSystemClient, method_name, fail_once)
