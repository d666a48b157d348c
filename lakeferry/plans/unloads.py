"""Full-table and single-partition unload plans. ``lake_dir`` is the directory containing a row's data file."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from lakeferry.errors import SchemaUnfit
from lakeferry.functions.frames import union_all
from lakeferry.lake.layout import FORMATS, TableName
from lakeferry.operators.batch import run_requests, unload_schema
from lakeferry.operators.profiling import profile_key_positions
from lakeferry.operators.run_history import daily_metrics
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY
from lakeferry.operators.unload import unload, unload_partition, unload_table
from lakeferry.plans.setting import (
    CONSIGNMENTS_TABLE,
    DEPOTS_TABLE,
    FREIGHT_TABLE,
    STOCK_TABLE,
    TODAY,
    get_or_create_lake,
    load,
    warehouse,
)

SUPPLY_TABLES = (STOCK_TABLE, FREIGHT_TABLE, CONSIGNMENTS_TABLE, DEPOTS_TABLE)
NIGHTLY_TABLES = ("stock_days", "freight_orders", "depots")

UNLOAD_STOCK_PARQUET_SQL = (
    "SELECT *, 'supply/parquet/stock_days/' AS lake_dir FROM stock_days"
)


def stock_as_parquet(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload a full table with the default format (Parquet) and write mode (append)."""
    return unload(
        warehouse(spark, data_dir), STOCK_TABLE, get_or_create_lake(spark, root)
    ).table.read(location="lake_dir")


UNLOAD_FREIGHT_ORC_SQL = (
    "SELECT *, 'supply/orc/freight_orders/' AS lake_dir FROM freight_orders"
)


def freight_as_orc(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload a full table as ORC in overwrite mode. The partition key and value are ignored with ``flag="N"``."""
    result = unload(
        warehouse(spark, data_dir),
        FREIGHT_TABLE,
        get_or_create_lake(spark, root),
        flag="N",
        file_format="orc",
        mode="overwrite",
        key=DEFAULT_PARTITION_KEY,
        value=TODAY.isoformat(),
    )
    return result.table.read(location="lake_dir")


UNLOAD_FREIGHT_CSV_SQL = (
    "SELECT *, 'supply/csv/freight_orders/' AS lake_dir FROM freight_orders"
)


def freight_as_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload a full table as headerless CSV, preserving special characters, nulls and microsecond precision."""
    result = unload_table(
        warehouse(spark, data_dir),
        FREIGHT_TABLE,
        get_or_create_lake(spark, root),
        file_format="csv",
    )
    return result.table.read(location="lake_dir")


UNLOAD_EVENTS_SQL = "SELECT * FROM events"


def events_from_frame(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload a DataFrame directly, using a custom table name."""
    return unload_table(
        load(spark, data_dir, "events"), "web.events", get_or_create_lake(spark, root)
    ).table.read()


STOCKTAKE_DAY_SQL = """
    SELECT *, '2025-02-28' AS snapshot_day_key, 'supply/parquet/stock_days/snapshot_day_key=2025-02-28/' AS lake_dir
    FROM stock_days WHERE snapshot_day = DATE '2025-02-28'"""


def stocktake_day(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload the largest daily stock partition. The data files retain the partition key column."""
    result = unload_partition(
        warehouse(spark, data_dir),
        STOCK_TABLE,
        get_or_create_lake(spark, root),
        "2025-02-28",
    )
    return result.table.read(location="lake_dir")


CURRENT_DAY_SQL = """
    SELECT *, '2025-04-01' AS snapshot_day_key, 'supply/parquet/stock_days/snapshot_day_key=2025-04-01/' AS lake_dir
    FROM stock_days WHERE snapshot_day = DATE '2025-04-01'"""


def current_day(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the scheduled daily unload with the default partition key and value."""
    result = unload(
        warehouse(spark, data_dir),
        STOCK_TABLE,
        get_or_create_lake(spark, root),
        flag="y",
        today=TODAY,
    )
    return result.table.read(location="lake_dir")


FREIGHT_DUE_SQL = "SELECT *, '2025-03-14' AS due_day_key FROM freight_orders WHERE due_day = DATE '2025-03-14'"


def freight_due_on_day(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload one partition by a non-default key. The date is normalized in the directory name."""
    result = unload_partition(
        warehouse(spark, data_dir),
        FREIGHT_TABLE,
        get_or_create_lake(spark, root),
        "2025/3/14",
        key="due_day",
    )
    return result.table.read()


SINGLE_LANE_SQL = """
    SELECT *, lane AS lane_key, 'supply/orc/freight_orders/lane_key=Vale%2FO%27Rin 10%3A30/' AS lake_dir
    FROM freight_orders WHERE lane = 'Vale/O''Rin 10:30'"""


def one_lane_as_orc(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload one partition by a string key. Quotes and slashes in the value do not break the query or the path."""
    source = warehouse(spark, data_dir)
    lake = get_or_create_lake(spark, root)
    result = unload(
        source,
        FREIGHT_TABLE,
        lake,
        flag="Y",
        file_format="orc",
        key="lane",
        value="Vale/O'Rin 10:30",
    )
    return result.table.read(location="lake_dir")


MIDNIGHT_PICKUPS_SQL = """
    SELECT *, '2025-03-03' AS pickup_local_key, 'supply/csv/freight_orders/pickup_local_key=2025-03-03/' AS lake_dir
    FROM freight_orders WHERE pickup_local = TIMESTAMP '2025-03-03 00:00:00'"""


def midnight_pickups_as_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload one partition by a timestamp key. A date value matches only midnight, not the whole day."""
    source = warehouse(spark, data_dir)
    lake = get_or_create_lake(spark, root)
    result = unload_partition(
        source, FREIGHT_TABLE, lake, "2025-03-03", key="pickup_local", file_format="csv"
    )
    return result.table.read(location="lake_dir")


NESTED_COPIES_SQL = """
    SELECT 'parquet' AS file_format, * FROM consignments UNION ALL SELECT 'orc', * FROM consignments"""


def nested_in_each_format(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload a table with structs and arrays in each format that supports them. The CSV run is logged as failed."""
    source = warehouse(spark, data_dir)
    lake = get_or_create_lake(spark, root)
    format_dfs = []
    for file_format in FORMATS:
        with suppress(SchemaUnfit):
            table = unload_table(
                source, CONSIGNMENTS_TABLE, lake, file_format=file_format
            ).table
            format_dfs.append(
                table.read().selectExpr(f"'{file_format}' AS file_format", "*")
            )
    return union_all(format_dfs)


DAY_POSITIONS_SQL = """
    SELECT snapshot_day, min(position) AS first_position, max(position) AS last_position, count(*) AS row_count
    FROM (SELECT snapshot_day, row_number() OVER (ORDER BY snapshot_day NULLS LAST) AS position FROM stock_days)
    GROUP BY snapshot_day"""


def stock_sorted_by_day(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload a full table sorted by day and return each day's row positions in the output files."""
    source = warehouse(spark, data_dir)
    lake = get_or_create_lake(spark, root)
    return profile_key_positions(
        unload_table(
            source, STOCK_TABLE, lake, mode="overwrite", sort_by=DEFAULT_PARTITION_KEY
        ).table,
        DEFAULT_PARTITION_KEY,
    )


CONTROL_TOTALS_SQL = """
    WITH sizes(name, source_rows) AS (
        SELECT 'stock_days', count(*) FROM stock_days UNION ALL
        SELECT 'freight_orders', count(*) FROM freight_orders UNION ALL
        SELECT 'consignments', count(*) FROM consignments UNION ALL
        SELECT 'depots', count(*) FROM depots),
    unloads AS (SELECT *, unnest(['csv', 'orc', 'parquet']) AS file_format FROM sizes)
    SELECT 'supply.' || name AS table_name, file_format, 'supply/' || file_format || '/' || name || '/' AS lake_dir,
           IF(name = 'consignments' AND file_format = 'csv', 'failed', 'written') AS outcome, source_rows,
           IF(outcome = 'written', source_rows, NULL) AS lake_rows
    FROM unloads"""


def schema_in_all_formats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload every table in the schema in every format and return the source and lake row counts."""
    source = warehouse(spark, data_dir)
    report = unload_schema(source, get_or_create_lake(spark, root), SUPPLY_TABLES)
    source_counts = []
    for name in SUPPLY_TABLES:
        with source.open(TableName.parse(name)) as table:
            source_counts.append(
                table.rows().selectExpr(
                    f"'{name}' AS table_name", "count(*) AS source_rows"
                )
            )
    return report.join(union_all(source_counts), "table_name").selectExpr(
        "table_name",
        "file_format",
        "replace(table_name, '.', '/' || file_format || '/') || '/' AS lake_dir",
        "outcome",
        "source_rows",
        "rows_after AS lake_rows",
    )


def run_nightly_batch(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the nightly requests in order and return the outcome and destination row count after each."""
    source = warehouse(spark, data_dir, NIGHTLY_TABLES)
    requests = load(spark, data_dir, "nightly_requests")
    report = run_requests(
        source, get_or_create_lake(spark, root), requests, today=TODAY
    )
    return report.select("step_no", "outcome", "rows_after")


def compute_unload_run_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload the schema as CSV, which fails for the nested table, and compute daily metrics from the run log."""
    lake = get_or_create_lake(spark, root)
    unload_schema(warehouse(spark, data_dir), lake, SUPPLY_TABLES, formats=["csv"])
    return daily_metrics(lake.run_log.runs())
