"""Shared constants and helpers for the plans' source tables and target lakes."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeferry.lake.tables import Lake
from lakeferry.sources import FolderSource
from lakeferry.storage.files import literal_path
from lakeferry.storage.shared import create_workspace

# Source warehouse schema, tables and run date used by the plans.
SOURCE_SCHEMA = "supply"
STOCK_TABLE = "supply.stock_days"
FREIGHT_TABLE = "supply.freight_orders"
CONSIGNMENTS_TABLE = "supply.consignments"
DEPOTS_TABLE = "supply.depots"
TODAY = date(2025, 4, 1)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, ignoring any schema prefix in the name."""
    return spark.read.parquet(
        literal_path(f"{data_dir}/{table_name.rpartition('.')[2]}.parquet")
    )


def warehouse(
    spark: SparkSession, data_dir: str, tables: Collection[str] | None = None
) -> FolderSource:
    return FolderSource(spark, data_dir, SOURCE_SCHEMA, tables)


def get_or_create_root(spark: SparkSession, root: str | None) -> str:
    return root or create_workspace(spark).path


def get_or_create_lake(spark: SparkSession, root: str | None = None) -> Lake:
    return Lake(spark, get_or_create_root(spark, root))
