"""Plans that profile warehouse tables to help configure their unloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.ranges import range_bounds
from lakeferry.operators.key_discovery import discover_keys
from lakeferry.operators.profiling import (
    profile_arrival_delays,
    profile_keys,
    profile_partitions,
)
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY
from lakeferry.plans.setting import FREIGHT_TABLE, STOCK_TABLE, load

CANDIDATE_KEYS = (
    "depot_id",
    "lane",
    "priority",
    "hazardous",
    "due_day",
    "pickup_local",
)
READ_RANGES = 32

KEY_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, count(*) AS partition_count,
           (SELECT count(*) FROM freight_orders) - CAST(coalesce(sum(size), 0) AS BIGINT) AS unreachable_rows,
           min(size) AS smallest_rows, list_sort(list(size))[(count(*) + 1) // 2] AS median_rows,
           max(size) AS largest_rows
    FROM (SELECT count(*) AS size FROM freight_orders WHERE CAST({key} AS VARCHAR) <> '' GROUP BY {key})"""
    for key in CANDIDATE_KEYS
)


def freight_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile partition counts and sizes for each candidate partition key of the freight orders."""
    return profile_keys(load(spark, data_dir, FREIGHT_TABLE), CANDIDATE_KEYS)


def freight_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal unique keys that could be used to merge or reconcile freight orders."""
    keys_df = discover_keys(load(spark, data_dir, FREIGHT_TABLE)).keys
    key_columns_expr = "array_join(key_columns, ',') AS key_columns"
    return keys_df.selectExpr(
        key_columns_expr, "size(key_columns) AS column_count", "rows_with_null"
    )


def stock_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and approximate distinct counts of entries and articles per day."""
    distinct_columns = {
        "distinct_entries": "entry_id",
        "distinct_articles": "article_id",
    }
    return profile_partitions(
        load(spark, data_dir, STOCK_TABLE), DEFAULT_PARTITION_KEY, distinct_columns
    )


def stock_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``article_id`` range bounds that split the stock table evenly across 32 connections."""
    return range_bounds(load(spark, data_dir, STOCK_TABLE), "article_id", READ_RANGES)


ARRIVAL_DELAYS_SQL = """
    WITH late AS (
        SELECT snapshot_day, CAST(CAST(loaded_at AS DATE) - snapshot_day AS INT) AS days_late
        FROM stock_days WHERE snapshot_day IS NOT NULL)
    SELECT days_late, count(*) AS row_count, count(DISTINCT snapshot_day) AS days_affected,
           (SELECT count(*) FILTER (other.days_late <= late.days_late) / count(*) FROM late other) AS share_arrived
    FROM late GROUP BY days_late"""


def stock_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay in days between each stock row's snapshot date and its arrival in the warehouse."""
    return profile_arrival_delays(
        load(spark, data_dir, STOCK_TABLE), DEFAULT_PARTITION_KEY, "loaded_at"
    )
