"""Plans for multi-partition writes, catalog registration, incremental loads, deletion and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakeferry.functions.frames import union_all
from lakeferry.functions.times import to_utc_date
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.operators.backfill import backfill
from lakeferry.operators.catalog import register_table
from lakeferry.operators.incremental import unload_increment
from lakeferry.operators.maintenance import erase_rows, expire_partitions
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY
from lakeferry.operators.sync import sync_partitions
from lakeferry.plans.setting import (
    CONSIGNMENTS_TABLE,
    FREIGHT_TABLE,
    STOCK_TABLE,
    TODAY,
    get_or_create_lake,
    load,
    warehouse,
)
from lakeferry.storage.shared import checkpoint_dataframe, create_workspace

DAY_RANGE_SQL = """
    SELECT *, CAST(snapshot_day AS VARCHAR) AS snapshot_day_key FROM stock_days
    WHERE snapshot_day BETWEEN DATE '2025-02-24' AND DATE '2025-03-10'"""


def day_range(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Backfill 15 days in one run, producing the same layout as one partition unload per day."""
    date_range = ("2025-02-24", "2025-03-10")
    return backfill(
        warehouse(spark, data_dir),
        STOCK_TABLE,
        get_or_create_lake(spark, root),
        between=date_range,
    ).table.read()


PRIORITY_LIST_SQL = """
    SELECT *, CAST(priority AS VARCHAR) AS priority_key FROM freight_orders WHERE priority IN (1, 2, 9, 32767)"""


def priority_list(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill selected values of a numeric key. ``02`` and ``2`` map to one partition, which is written once."""
    source = warehouse(spark, data_dir)
    lake = get_or_create_lake(spark, root)
    return backfill(
        source,
        FREIGHT_TABLE,
        lake,
        key="priority",
        values=["1", "02", "2", "9", "32767"],
    ).table.read()


ALL_DEPOTS_SQL = "SELECT *, CAST(depot_id AS VARCHAR) AS depot_id_key FROM stock_days WHERE depot_id IS NOT NULL"


def every_depot(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill all partitions of a skewed key. Stock in transit has a null depot and is quarantined."""
    return backfill(
        warehouse(spark, data_dir),
        STOCK_TABLE,
        get_or_create_lake(spark, root),
        key="depot_id",
    ).table.read()


LANE_TOTALS_SQL = r"""
    WITH routed AS (
        SELECT IF(strlen(lane) BETWEEN 1 AND 80 AND NOT regexp_matches(lane, '[\x00-\x1F\x7F]'), lane, NULL)
               AS lane_key, charge
        FROM freight_orders)
    SELECT lane_key,
           'lane_key=' || array_to_string(list_transform(string_split(lane_key, ''),
               lambda c: IF(contains('"#%''*/:=?[\]^{', c), printf('%%%02X', ascii(c)), c)), '') AS dir_name,
           count(*) AS row_count, CAST(sum(charge) AS DECIMAL(28, 4)) AS charge_total
    FROM routed GROUP BY lane_key"""


def every_lane(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill by a string key with edge-case values, and return totals per directory and for quarantined rows."""
    source = warehouse(spark, data_dir)
    lake = get_or_create_lake(spark, root)
    table = backfill(source, FREIGHT_TABLE, lake, key="lane", file_format="orc").table
    partitioned_df = table.read(location="place").selectExpr(
        "lane_key", "split_part(place, '/', 4) AS dir_name", "charge"
    )
    combined_df = partitioned_df.unionByName(
        table.read_quarantine().select("charge"), allowMissingColumns=True
    )
    return combined_df.groupBy("lane_key", "dir_name").agg(
        expr("count(*) AS row_count"), expr("sum(charge) AS charge_total")
    )


BOOKING_DAYS_SQL = """
    SELECT *, CAST(booked_at AT TIME ZONE 'UTC' AS DATE) AS snapshot_day,
           CAST(snapshot_day AS VARCHAR) AS snapshot_day_key
    FROM freight_orders WHERE booked_at IS NOT NULL"""


def freight_by_booking_day(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill orders with a partition key derived from the UTC date of ``booked_at``. Nulls are quarantined."""
    orders_df = load(spark, data_dir, FREIGHT_TABLE).withColumn(
        DEFAULT_PARTITION_KEY, expr(to_utc_date("booked_at"))
    )
    return backfill(
        orders_df, FREIGHT_TABLE, get_or_create_lake(spark, root)
    ).table.read()


INCREMENT_CUTOFFS = ("2025-03-01", "2025-03-15", "2025-03-15", None)
INCREMENTS_SQL = """
    WITH added AS (
        SELECT CASE WHEN loaded_at < TIMESTAMP '2025-03-01' THEN 1 WHEN loaded_at < TIMESTAMP '2025-03-15' THEN 2
                    ELSE 4 END AS run_no,
               CAST(snapshot_day AS VARCHAR) AS snapshot_day_key, count(*) AS rows_added
        FROM stock_days WHERE snapshot_day IS NOT NULL GROUP BY ALL)
    SELECT *, CAST(sum(rows_added) OVER (PARTITION BY snapshot_day_key ORDER BY run_no) AS BIGINT) AS rows_after
    FROM added"""


def stock_in_increments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run four incremental unloads and count the rows each adds per day. The third finds no new rows."""
    source = warehouse(spark, data_dir)
    lake = get_or_create_lake(spark, root)
    snapshots = []
    for run_no, cutoff in enumerate(INCREMENT_CUTOFFS, start=1):
        result = unload_increment(source, STOCK_TABLE, lake, before=cutoff)
        # A DataFrame's file listing is fixed at creation, and appends do not modify existing files.
        snapshots.append(
            result.table.read(result.partitions).selectExpr(
                f"{run_no} AS run_no", "snapshot_day_key"
            )
        )
    counts_df = union_all(snapshots).groupBy("run_no", "snapshot_day_key").count()
    return counts_df.selectExpr(
        "run_no",
        "snapshot_day_key",
        "count - lag(count, 1, 0) OVER (PARTITION BY snapshot_day_key ORDER BY run_no) AS rows_added",
        "count AS rows_after",
    )


REGISTERED_DAYS_SQL = """
    SELECT *, CAST(snapshot_day AS VARCHAR) AS snapshot_day_key FROM stock_days
    WHERE snapshot_day BETWEEN DATE '2025-02-27' AND DATE '2025-03-03'"""


def registered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register partitions through February in the catalog, add the rest, and query five days spanning both loads."""
    workspace = create_workspace(spark)
    source = warehouse(spark, data_dir)
    lake = Lake(spark, workspace.path)
    table_name = workspace.name.replace("-", "_")
    register_table(
        backfill(source, STOCK_TABLE, lake, between=(None, "2025-02-28")).table,
        table_name,
    )
    register_table(
        backfill(source, STOCK_TABLE, lake, between=("2025-03-01", None)).table,
        table_name,
    )
    return spark.table(table_name).filter(
        "snapshot_day_key BETWEEN '2025-02-27' AND '2025-03-03'"
    )


REMAINING_ORDERS_SQL = """
    SELECT * FROM freight_orders
    WHERE order_id NOT IN (SELECT order_id FROM consignments WHERE receiver IS NULL AND order_id IS NOT NULL)"""


def orders_after_erasure(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload orders by priority, then delete from the lake those with a null consignment receiver in the warehouse."""
    table = backfill(
        warehouse(spark, data_dir),
        FREIGHT_TABLE,
        get_or_create_lake(spark, root),
        key="priority",
    ).table
    erase_rows(
        table,
        load(spark, data_dir, CONSIGNMENTS_TABLE)
        .filter("receiver IS NULL")
        .select("order_id"),
    )
    return table.read().drop("priority_key").unionByName(table.read_quarantine())


RETENTION_DAYS = 30
RETENTION_SQL = """
    SELECT CAST(snapshot_day AS VARCHAR) AS snapshot_day_key, snapshot_day < DATE '2025-03-02' AS expired,
           count(*) AS rows_before, count(*) FILTER (snapshot_day >= DATE '2025-03-02') AS rows_after
    FROM stock_days WHERE snapshot_day IS NOT NULL GROUP BY snapshot_day"""


def stock_with_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill into a workspace, expire partitions older than 30 days, and count rows before and after."""
    workspace = create_workspace(spark)
    table = backfill(warehouse(spark, data_dir), STOCK_TABLE, workspace.path).table
    counts_before_df = checkpoint_dataframe(_count_rows_per_day(table, "rows_before"))
    expired_partitions = expire_partitions(table, RETENTION_DAYS, workspace, TODAY)
    return counts_before_df.join(
        _count_rows_per_day(table, "rows_after"), "snapshot_day_key", "left"
    ).select(
        "snapshot_day_key",
        col("snapshot_day_key").isin(expired_partitions).alias("expired"),
        "rows_before",
        expr("coalesce(rows_after, 0) AS rows_after"),
    )


def _count_rows_per_day(table: LakeTable, count_column: str) -> DataFrame:
    return (
        table.read()
        .groupBy("snapshot_day_key")
        .agg(expr(f"count(*) AS {count_column}"))
    )


SYNCED_STOCK_SQL = """
    SELECT *, CAST(snapshot_day AS VARCHAR) AS snapshot_day_key FROM (
        SELECT * FROM stock_days_later
        UNION ALL SELECT * FROM stock_days ANTI JOIN stock_days_later USING (snapshot_day))
    WHERE snapshot_day IS NOT NULL"""


def stock_after_sync(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill stock, then sync a later snapshot with updated rows. Days purged from the source stay in the lake."""
    lake = get_or_create_lake(spark, root)
    backfill(warehouse(spark, data_dir), STOCK_TABLE, lake)
    return sync_partitions(
        load(spark, data_dir, "stock_days_later"), STOCK_TABLE, lake
    ).table.read()
