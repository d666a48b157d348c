"""Change data and history derived from daily stock snapshots. A stock position is keyed by depot and article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakeferry.functions.temporal_joins import as_of_join
from lakeferry.functions.times import to_utc_date
from lakeferry.operators.backfill import backfill
from lakeferry.operators.merge import get_latest_rows
from lakeferry.operators.snapshots import (
    compute_snapshot_changes,
    build_validity_periods,
)
from lakeferry.operators.turnover import DailySketches
from lakeferry.plans.setting import (
    FREIGHT_TABLE,
    STOCK_TABLE,
    get_or_create_root,
    get_or_create_lake,
    load,
    warehouse,
)

POSITION_KEY = ("depot_id", "article_id")
TRACKED_COLUMNS = ("on_hand", "unit_cost", "blocked", "bin_label")
VERSION_COLUMNS = ("loaded_at", "entry_id")

_DAILY_POSITIONS_SQL = """
    calendar AS (
        SELECT snapshot_day, row_number() OVER (ORDER BY snapshot_day) AS day_no
        FROM (SELECT DISTINCT snapshot_day FROM stock_days WHERE snapshot_day IS NOT NULL)),
    daily AS (
        SELECT day_no, (depot_id, article_id) AS place, (on_hand, unit_cost, blocked, bin_label) AS state,
               depot_id, article_id, on_hand, unit_cost, blocked, bin_label
        FROM stock_days JOIN calendar USING (snapshot_day)
        QUALIFY row_number() OVER (PARTITION BY place, day_no ORDER BY loaded_at DESC, entry_id DESC) = 1)"""

STOCK_CHANGES_SQL = f"""
    WITH {_DAILY_POSITIONS_SQL},
    changes AS (
        SELECT today.*, IF(yesterday.day_no IS NULL, 'insert', 'update') AS change_kind
        FROM daily today LEFT JOIN daily yesterday
          ON yesterday.day_no = today.day_no - 1 AND yesterday.place IS NOT DISTINCT FROM today.place
        WHERE yesterday.day_no IS NULL OR yesterday.state IS DISTINCT FROM today.state
        UNION ALL
        SELECT yesterday.* REPLACE (yesterday.day_no + 1 AS day_no), 'delete'
        FROM daily yesterday ANTI JOIN daily today
          ON today.day_no = yesterday.day_no + 1 AND today.place IS NOT DISTINCT FROM yesterday.place)
    SELECT depot_id, article_id, snapshot_day AS change_day, change_kind, on_hand, unit_cost, blocked, bin_label
    FROM changes JOIN calendar USING (day_no)"""


def stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily position inserts, updates and deletes for consumers that do not need full snapshots."""
    return compute_snapshot_changes(
        load(spark, data_dir, STOCK_TABLE),
        POSITION_KEY,
        TRACKED_COLUMNS,
        VERSION_COLUMNS,
    )


STOCK_HISTORY_SQL = f"""
    WITH {_DAILY_POSITIONS_SQL},
    islands AS (SELECT *, day_no - row_number() OVER (PARTITION BY place, state ORDER BY day_no) AS island FROM daily),
    versions AS (
        SELECT depot_id, article_id, on_hand, unit_cost, blocked, bin_label, island,
               min(day_no) AS first_no, max(day_no) AS last_no
        FROM islands GROUP BY ALL)
    SELECT depot_id, article_id, opening.snapshot_day AS valid_from, closing.snapshot_day AS valid_to,
           on_hand, unit_cost, blocked, bin_label
    FROM versions JOIN calendar opening ON opening.day_no = first_no
    LEFT JOIN calendar closing ON closing.day_no = last_no + 1"""


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each position, from which any daily snapshot can be reconstructed."""
    return build_validity_periods(stock_changes(spark, data_dir), POSITION_KEY)


ORDERS_WITH_STOCK_SQL = """
    WITH standing AS (
        SELECT * FROM stock_days WHERE snapshot_day IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY depot_id, article_id, snapshot_day ORDER BY loaded_at DESC, entry_id DESC) = 1),
    totals AS (
        SELECT depot_id, snapshot_day AS stock_day, count(*) AS positions, CAST(sum(on_hand) AS BIGINT) AS on_hand_total
        FROM standing GROUP BY ALL),
    dated AS (
        SELECT *, (SELECT max(stock_day) FROM totals
                   WHERE totals.depot_id = own.depot_id AND stock_day < CAST(own.booked_at AS DATE)) AS stock_day
        FROM freight_orders own)
    SELECT order_id, depot_id, booked_at, stock_day, positions, on_hand_total
    FROM dated LEFT JOIN totals USING (depot_id, stock_day)"""


def orders_with_stock(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """As-of join each order to its depot's last stock snapshot before the UTC booking date, with no lookback limit."""
    table = backfill(
        warehouse(spark, data_dir),
        STOCK_TABLE,
        get_or_create_lake(spark, root),
        between=(None, None),
    ).table
    latest_positions = get_latest_rows(
        table.read(), [*POSITION_KEY, "snapshot_day"], VERSION_COLUMNS
    )
    totals = latest_positions.groupBy(
        "depot_id", col("snapshot_day").alias("stock_day")
    ).agg(expr("count(*) AS positions"), expr("sum(on_hand) AS on_hand_total"))
    orders = load(spark, data_dir, FREIGHT_TABLE).select(
        "order_id", "depot_id", "booked_at"
    )
    dated_orders = orders.withColumn("booking_day", expr(to_utc_date("booked_at")))
    return as_of_join(
        dated_orders, totals, ["depot_id"], "booking_day", "stock_day", strict=True
    ).drop("booking_day")


# Exact counts. The sketches match them as long as no week's distinct article count exceeds the sketch capacity.
WEEKLY_TURNOVER_SQL = """
    WITH weeks AS (
        SELECT CAST(date_trunc('week', snapshot_day) AS DATE) AS week, list(DISTINCT article_id) AS articles
        FROM stock_days WHERE snapshot_day IS NOT NULL GROUP BY ALL)
    SELECT earlier.week AS earlier_week, later.week AS later_week,
           len(list_intersect(earlier.articles, later.articles)) AS kept_articles,
           len(later.articles) - kept_articles AS gained_articles,
           len(earlier.articles) - kept_articles AS lost_articles
    FROM weeks earlier JOIN weeks later ON earlier.week < later.week"""


def weekly_article_turnover(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store daily article sketches and compute turnover between every pair of weeks from the sketches alone."""
    sketches = DailySketches(spark, get_or_create_root(spark, folder))
    sketches.add(load(spark, data_dir, STOCK_TABLE), "article_id")
    week_pairs = (
        sketches.days()
        .selectExpr("sort_array(collect_set(trunc(day, 'week'))) AS weeks")
        .selectExpr("weeks", "posexplode(weeks) AS (number, later_first)")
        .selectExpr("explode(slice(weeks, 1, number)) AS earlier_first", "later_first")
        .selectExpr(
            "*", "earlier_first + 6 AS earlier_last", "later_first + 6 AS later_last"
        )
    )
    count_exprs = (f"{name} AS {name}_articles" for name in ("kept", "gained", "lost"))
    return sketches.compare(week_pairs).selectExpr(
        "earlier_first AS earlier_week", "later_first AS later_week", *count_exprs
    )
