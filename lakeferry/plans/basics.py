"""Plans for the individual unload steps (scan, filter, sort, write) and for each save mode."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from lakeferry.errors import DestinationExists
from lakeferry.lake.formats import read_files, write_files
from lakeferry.lake.layout import TableName
from lakeferry.operators.selection import (
    DEFAULT_PARTITION_KEY,
    sort_by_key,
    select_partition,
)
from lakeferry.operators.unload import unload_table
from lakeferry.plans.setting import (
    DEPOTS_TABLE,
    FREIGHT_TABLE,
    STOCK_TABLE,
    TODAY,
    get_or_create_root,
    get_or_create_lake,
    load,
    warehouse,
)

ALL_STOCK_SQL = "SELECT * FROM stock_days"
ALL_FREIGHT_SQL = "SELECT * FROM freight_orders"
ALL_LINE_ITEMS_SQL = "SELECT * FROM lineitem"


def scan_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and columns of the stock table, including duplicates."""
    with warehouse(spark, data_dir).open(TableName.parse(STOCK_TABLE)) as table:
        return table.rows()


ONE_DEPOT_SQL = "SELECT * FROM stock_days WHERE depot_id = 101"


def select_one_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one partition of a numeric key, with the value passed as a string."""
    return select_partition(load(spark, data_dir, STOCK_TABLE), "depot_id", "101")


TODAYS_STOCK_SQL = "SELECT * FROM stock_days WHERE snapshot_day = DATE '2025-04-01'"


def select_todays_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select today's partition, the default when no key or value is given."""
    return select_partition(load(spark, data_dir, STOCK_TABLE), today=TODAY)


STOCK_BY_DAY_SQL = "SELECT * FROM stock_days ORDER BY snapshot_day NULLS LAST"


def sort_stock_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stock table by its partition key."""
    return sort_by_key(load(spark, data_dir, STOCK_TABLE), DEFAULT_PARTITION_KEY)


def line_items_as_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write line items as headerless CSV, without lake metadata, and read them back."""
    return _write_and_read_back(load(spark, data_dir, "lineitem"), root, "csv")


def line_items_as_orc(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write line items as ORC, without lake metadata, and read them back."""
    return _write_and_read_back(load(spark, data_dir, "lineitem"), root, "orc")


def line_items_as_parquet(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write line items as Parquet, without lake metadata, and read them back."""
    return _write_and_read_back(load(spark, data_dir, "lineitem"), root, "parquet")


FREIGHT_TWICE_SQL = (
    "SELECT * FROM freight_orders UNION ALL SELECT * FROM freight_orders"
)


def append_twice(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload again in ``append`` mode, which adds files and so duplicates every row."""
    return _unload_twice(spark, data_dir, root, FREIGHT_TABLE, FREIGHT_TABLE, "append")


def overwrite_earlier_unload(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload again in ``overwrite`` mode, which replaces both the existing data and its schema."""
    return _unload_twice(
        spark, data_dir, root, DEPOTS_TABLE, FREIGHT_TABLE, "overwrite"
    )


def ignore_second_unload(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload again in ``ignore`` mode, which skips the write because the destination exists."""
    return _unload_twice(spark, data_dir, root, FREIGHT_TABLE, DEPOTS_TABLE, "ignore")


def refuse_second_unload(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload again in ``errorifexists`` mode, which fails and leaves the existing destination intact."""
    return _unload_twice(
        spark, data_dir, root, FREIGHT_TABLE, DEPOTS_TABLE, "errorifexists"
    )


def _write_and_read_back(
    df: DataFrame, root: str | None, file_format: str
) -> DataFrame:
    path = get_or_create_root(df.sparkSession, root)
    write_files(df, path, file_format)
    return read_files(df.sparkSession, path, file_format, df.schema)


def _unload_twice(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    first_table: str,
    second_table: str,
    second_mode: str,
) -> DataFrame:
    """Unload two source tables to the same destination and return its final contents."""
    lake = get_or_create_lake(spark, root)
    destination = unload_table(
        load(spark, data_dir, first_table), FREIGHT_TABLE, lake
    ).table
    with suppress(DestinationExists):
        unload_table(
            load(spark, data_dir, second_table), FREIGHT_TABLE, lake, mode=second_mode
        )
    return destination.read()
