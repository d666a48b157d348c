"""Plans for restricted-access extracts: subsetting by depot and column-level encryption of order instructions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lakeferry.functions.frames import union_all
from lakeferry.lake.layout import FORMATS
from lakeferry.operators.encryption import KeyVault, unload_encrypted
from lakeferry.operators.related import Reference, unload_related
from lakeferry.plans.setting import (
    CONSIGNMENTS_TABLE,
    DEPOTS_TABLE,
    FREIGHT_TABLE,
    STOCK_TABLE,
    get_or_create_root,
    get_or_create_lake,
    load,
    warehouse,
)

SUPPLY_REFERENCES = (
    Reference(FREIGHT_TABLE, ["depot_id"], DEPOTS_TABLE),
    Reference(STOCK_TABLE, ["depot_id"], DEPOTS_TABLE),
    Reference(CONSIGNMENTS_TABLE, ["order_id"], FREIGHT_TABLE),
)

NORTHERN_ROWS_SQL = """
    WITH chosen AS (SELECT depot_id FROM depots WHERE district IN ('N1', 'N2')),
    orders AS (SELECT order_id FROM freight_orders SEMI JOIN chosen USING (depot_id))
    SELECT table_name, row_id, count(*) AS copies FROM (
        SELECT 'supply.depots' AS table_name, depot_id AS row_id FROM chosen
        UNION ALL SELECT 'supply.freight_orders', order_id FROM orders
        UNION ALL SELECT 'supply.stock_days', entry_id FROM stock_days SEMI JOIN chosen USING (depot_id)
        UNION ALL SELECT 'supply.consignments', consignment_id FROM consignments SEMI JOIN orders USING (order_id))
    GROUP BY ALL"""


def northern_extract(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Unload two districts' depots with their orders, consignments and stock, and count lake rows per table and ID."""
    source = warehouse(spark, data_dir)
    is_northern = col("district").isin("N1", "N2")
    tables = unload_related(
        source,
        DEPOTS_TABLE,
        get_or_create_lake(spark, root),
        is_northern,
        SUPPLY_REFERENCES,
    )
    dfs_by_table = {name: table.read() for name, table in tables.items()}
    id_dfs = (
        df.select(lit(name).alias("table_name"), df[0].alias("row_id"))
        for name, df in dfs_by_table.items()
    )
    return (
        union_all(id_dfs)
        .groupBy("table_name", "row_id")
        .agg(count("*").alias("copies"))
    )


READABLE_INSTRUCTIONS_SQL = """
    SELECT unnest(['csv', 'orc', 'parquet']) AS file_format, order_id, depot_id, readable,
           IF(readable, instructions, NULL) AS instructions
    FROM (SELECT *, coalesce(depot_id > min(depot_id) OVER (), true) AS readable FROM freight_orders)"""


def instructions_after_forgetting(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    key_folder: str | None = None,
) -> DataFrame:
    """Unload orders in every format with instructions encrypted per depot, delete the first depot's key, and decrypt."""
    source = warehouse(spark, data_dir)
    lake = get_or_create_lake(spark, root)
    vault = KeyVault(spark, get_or_create_root(spark, key_folder))
    encryption_args = ("depot_id", ["instructions"])
    tables = [
        unload_encrypted(
            source, FREIGHT_TABLE, lake, vault, *encryption_args, file_format=fmt
        ).table
        for fmt in FORMATS
    ]
    vault.forget(
        load(spark, data_dir, FREIGHT_TABLE)
        .agg(F.min("depot_id").alias("depot_id"))
        .dropna()
    )
    encrypted_df = union_all(
        table.read().withColumn("file_format", lit(table.file_format))
        for table in tables
    )
    return vault.decrypt(encrypted_df, *encryption_args).select(
        "file_format", "order_id", "depot_id", "readable", "instructions"
    )
