"""Plans for clustering, data skipping with file indexes, bucketed joins and run rollback."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lakeferry.functions.frames import create_report_df, union_all
from lakeferry.lake.formats import Buckets
from lakeferry.lake.tables import LakeTable
from lakeferry.operators.backfill import backfill
from lakeferry.operators.bucket_joins import join_in_buckets
from lakeferry.operators.clustering import candidate_files, cluster
from lakeferry.operators.file_index import FileIndex
from lakeferry.operators.maintenance import compute_file_statistics
from lakeferry.operators.undo import keep_changes, undo_run
from lakeferry.operators.unload import unload_partition, unload_table
from lakeferry.plans.setting import (
    CONSIGNMENTS_TABLE,
    DEPOTS_TABLE,
    FREIGHT_TABLE,
    STOCK_TABLE,
    get_or_create_lake,
    load,
    warehouse,
)
from lakeferry.storage.shared import checkpoint_dataframe

FILTER_COLUMNS = ("depot_id", "article_id")
CLUSTERED_FILE_COUNT = 64

# Covers only the ``clustered_stock`` columns that do not depend on how rows are distributed across files.
STOCK_PER_VALUE_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS key_column, {column} AS key_value, count(*) AS row_count,
           CAST(sum(on_hand) AS BIGINT) AS on_hand_total
    FROM stock_days GROUP BY {column}""" for column in FILTER_COLUMNS)


def clustered_stock(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster the stock table by depot and article, and report how many files a filter on each value must scan."""
    table = _build_clustered_stock_table(spark, data_dir, root, FILTER_COLUMNS)
    value_stats_df = union_all(
        candidate_files(table, column, "sum(on_hand) AS on_hand_total").select(
            lit(column).alias("key_column"), "*"
        )
        for column in FILTER_COLUMNS
    )
    largest_file_rows = (
        compute_file_statistics(table).select("largest_file_rows").scalar()
    )
    total_files = lit(len(table.data_files())).cast("long")
    return value_stats_df.withColumns(
        {"total_files": total_files, "largest_file_rows": largest_file_rows}
    )


def _build_clustered_stock_table(
    spark: SparkSession, data_dir: str, root: str | None, columns: Sequence[str]
) -> LakeTable:
    table = unload_table(
        warehouse(spark, data_dir), STOCK_TABLE, get_or_create_lake(spark, root)
    ).table
    cluster(
        table,
        columns,
        file_rows=max(math.ceil(table.read().count() / CLUSTERED_FILE_COUNT), 1),
    )
    return table


def _build_day_and_depot_indexes(
    spark: SparkSession, data_dir: str, root: str | None
) -> list[FileIndex]:
    columns = ("snapshot_day", "depot_id")
    table = _build_clustered_stock_table(spark, data_dir, root, columns)
    indexes = [FileIndex(table, column) for column in columns]
    for index in indexes:
        index.refresh()
    return indexes


STOCKTAKE_WEEK_SQL = """
    SELECT * FROM stock_days
    WHERE snapshot_day BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AND (depot_id = 101 OR depot_id IS NULL)"""


def stocktake_week_from_few_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read one week of stock in the main depot or in transit, pruning files with the day and depot indexes."""
    day_index, depot_index = _build_day_and_depot_indexes(spark, data_dir, root)
    return (
        (
            day_index.between("2025-02-24", "2025-03-02")
            & (depot_index.among(["101"]) | depot_index.is_null())
        )
        .find()
        .rows
    )


CONTROL_COUNTS_SQL = """
    SELECT unnest(['february', 'february in depots', 'all other rows']) AS selection,
           unnest([count(*) FILTER (is_february), count(depot_id) FILTER (is_february),
                   count(*) FILTER (is_february IS NOT TRUE)]) AS row_count
    FROM (SELECT *, snapshot_day BETWEEN DATE '2025-02-01' AND DATE '2025-02-28' AS is_february FROM stock_days)"""


def control_counts_from_summaries(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count rows from index statistics to reconcile with the warehouse. Only files that may partially match are read."""
    day_index, depot_index = _build_day_and_depot_indexes(spark, data_dir, root)
    is_february = day_index.between("2025-02-01", "2025-02-28")
    predicates = {
        "february": is_february,
        "february in depots": is_february & ~depot_index.is_null(),
        "all other rows": ~is_february,
    }
    counts = [(name, predicate.count().rows) for name, predicate in predicates.items()]
    return create_report_df(spark, counts, "selection string, row_count bigint")


ORDERS_WITHOUT_RECEIVER_SQL = """
    SELECT * FROM freight_orders WHERE order_id IN (SELECT order_id FROM consignments WHERE receiver IS NULL)"""


def orders_without_receiver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Look up all ids of another table at once, in a lake copy whose files are in the order of the depots."""
    table = unload_table(
        warehouse(spark, data_dir),
        FREIGHT_TABLE,
        get_or_create_lake(spark, root),
        sort_by="depot_id",
    ).table
    index = FileIndex(table, "order_id")
    index.refresh()
    return index.find_all(
        load(spark, data_dir, CONSIGNMENTS_TABLE).filter("receiver IS NULL")
    ).rows


STOCK_WITH_DEPOTS_SQL = """
    SELECT depot_id, depot_name, district, entry_id, snapshot_day, article_id, on_hand
    FROM stock_days FULL JOIN depots USING (depot_id)"""


def stock_with_depots_in_buckets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run a bucketed full outer join, keeping stock in transit and idle depots. Only skewed depot IDs are shuffled."""
    source = warehouse(spark, data_dir)
    lake = get_or_create_lake(spark, root)
    prefix = f"lake_{uuid.uuid4().hex}"
    tables = [
        unload_table(source, name, lake, buckets=Buckets("depot_id", 8)).table
        for name in (STOCK_TABLE, DEPOTS_TABLE)
    ]
    joined_df = join_in_buckets(
        *tables, (f"{prefix}_stock", f"{prefix}_depots"), "full", split_frequent=True
    )
    return joined_df.select(
        "depot_id",
        "depot_name",
        "district",
        "entry_id",
        "snapshot_day",
        "article_id",
        "on_hand",
    )


UNDONE_RUNS_SQL = """
    WITH standing AS (
        SELECT snapshot_day, on_hand, IF(snapshot_day = DATE '2025-02-03', [1, 5, 6, 7], range(1, 8)) AS steps
        FROM stock_days WHERE snapshot_day IS NOT NULL
        UNION ALL SELECT snapshot_day, on_hand, [2, 3, 4] FROM stock_days_later WHERE snapshot_day = DATE '2025-02-03'
        UNION ALL SELECT snapshot_day, on_hand, [3, 4, 5] FROM stock_days WHERE snapshot_day = DATE '2025-02-28'
        UNION ALL SELECT snapshot_day, on_hand, range(4, 8) FROM stock_days_later
        WHERE snapshot_day = DATE '2025-04-02')
    SELECT CAST(step AS INT) AS step_no, CAST(snapshot_day AS VARCHAR) AS snapshot_day_key, count(*) AS row_count,
           CAST(sum(on_hand) AS BIGINT) AS on_hand_total
    FROM (SELECT *, unnest(steps) AS step FROM standing) GROUP BY ALL"""


def stock_while_undoing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return daily totals after each step: a backfill, two bad runs, a valid run, and rollbacks of the bad runs.

    The first bad run overwrites a partition that the warehouse has purged, and the second appends duplicates to another.
    The second is rolled back twice to show that rollback is idempotent.
    """
    stock_df = load(spark, data_dir, STOCK_TABLE)
    later_stock_df = load(spark, data_dir, "stock_days_later")
    lake = get_or_create_lake(spark, root)
    table = keep_changes(lake.table(STOCK_TABLE))
    snapshots = []
    run_ids = []

    def record_snapshot() -> None:
        grouped_by_day = table.read().groupBy(
            lit(len(snapshots) + 1).alias("step_no"), "snapshot_day_key"
        )
        snapshots.append(
            checkpoint_dataframe(
                grouped_by_day.agg(
                    expr("count(*) AS row_count"), expr("sum(on_hand) AS on_hand_total")
                )
            )
        )

    backfill(stock_df, STOCK_TABLE, lake)
    record_snapshot()
    runs = (
        (later_stock_df, "2025-02-03", "overwrite"),
        (stock_df, "2025-02-28", "append"),
        (later_stock_df, "2025-04-02", "append"),
    )
    for source_df, day, mode in runs:
        run_ids.append(
            unload_partition(source_df, STOCK_TABLE, lake, day, mode=mode).run_id
        )
        record_snapshot()
    overwrite_run_id, duplicate_run_id, _ = run_ids
    for run_id in (overwrite_run_id, duplicate_run_id, duplicate_run_id):
        undo_run(lake, run_id)
        record_snapshot()
    return union_all(snapshots)
