"""Plans that audit lake object listings and convert legacy CSV unloads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.operators import inventory
from lakeferry.operators.backfill import backfill
from lakeferry.operators.csv_conversion import convert_lines
from lakeferry.plans.setting import (
    STOCK_TABLE,
    TODAY,
    get_or_create_lake,
    load,
    warehouse,
)
from lakeferry.sources.listing import list_objects

INVENTORY_SQL = """
    WITH parts AS (
        SELECT *, string_split(object_key, '/') AS p, IF(len(p) = 5, p[4], NULL) AS level,
               strpos(level, '_key=') AS cut
        FROM lake_objects)
    SELECT lake_path, p[1] AS schema_name, p[2] AS file_format, p[3] AS table_name,
           left(level, cut - 1) AS partition_key, substr(level, cut + 5) AS partition_value,
           count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
           count(*) FILTER (size_bytes < 1048576) AS small_files, max(modified_at) AS last_modified
    FROM parts
    WHERE len(p) IN (4, 5) AND NOT list_contains(p, '') AND p[2] IN ('csv', 'orc', 'parquet')
      AND left(p[-1], 1) NOT IN ('_', '.') AND (level IS NULL OR (cut > 1 AND length(level) > cut + 4))
    GROUP BY ALL"""


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and partitions in each lake, with file counts and sizes."""
    return inventory.inventory(load(spark, data_dir, "lake_objects"))


LAYOUT_VIOLATIONS_SQL = """
    WITH parts AS (SELECT *, string_split(object_key, '/') AS p FROM lake_objects),
    classified AS (
        SELECT lake_path, array_to_string(p[1:3], '/') || '/' AS table_dir, p[1:-2] AS directory, size_bytes,
               p[-1] AS name,
               CASE WHEN list_contains(p[4:-2], '_temporary') THEN 'temporary'
                    WHEN left(p[-1], 1) IN ('', '_', '.') THEN 'hidden'
                    WHEN len(p) = 4 THEN 'whole'
                    WHEN len(p) = 5 AND contains(p[4], '_key=') THEN 'partitioned'
                    ELSE 'misplaced' END AS kind
        FROM parts WHERE len(p) >= 4 AND p[1] <> '' AND p[2] IN ('csv', 'orc', 'parquet') AND p[3] <> ''),
    marked AS (
        SELECT *, kind IN ('whole', 'partitioned') AS is_data,
               bool_or(name = '_SUCCESS') OVER (PARTITION BY lake_path, directory) AS has_marker
        FROM classified),
    tables AS (
        SELECT lake_path, table_dir, bool_or(kind = 'whole') AND bool_or(kind = 'partitioned') AS mixed_layout,
               count(*) FILTER (kind = 'temporary') AS temporary_objects,
               count(*) FILTER (kind = 'misplaced') AS misplaced_objects,
               count(*) FILTER (is_data AND size_bytes = 0) AS empty_files,
               count(DISTINCT directory) FILTER (is_data AND NOT has_marker) AS unmarked_dirs
        FROM marked GROUP BY ALL)
    SELECT * FROM tables
    WHERE mixed_layout OR temporary_objects > 0 OR misplaced_objects > 0 OR empty_files > 0 OR unmarked_dirs > 0"""


def layout_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with layout violations that would cause incorrect reads."""
    return inventory.layout_faults(load(spark, data_dir, "lake_objects"))


_DAY_SIZES_SQL = r"""
    matched AS (
        SELECT lake_path, size_bytes, regexp_extract(object_key,
            '^([^/]+/(?:csv|orc|parquet)/[^/]+/)([^/]+)_key=(\d{4}-\d\d-\d\d)/[^/_.][^/]*$',
            ['table_dir', 'key', 'day']) AS m
        FROM lake_objects),
    days AS (
        SELECT lake_path, m.table_dir, m.key AS partition_key, try_cast(m.day AS DATE) AS partition_day,
               CAST(sum(size_bytes) AS BIGINT) AS total_bytes
        FROM matched WHERE try_cast(m.day AS DATE) >= DATE '0001-01-01' GROUP BY ALL)"""

MISSING_DAYS_SQL = f"""
    WITH {_DAY_SIZES_SQL},
    expected AS (
        SELECT lake_path, table_dir, partition_key,
               CAST(unnest(generate_series(min(partition_day), DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE)
               AS partition_day
        FROM days GROUP BY lake_path, table_dir, partition_key),
    absent AS (
        SELECT *, partition_day - CAST(row_number() OVER (
                   PARTITION BY lake_path, table_dir, partition_key ORDER BY partition_day) AS INT) AS gap
        FROM expected ANTI JOIN days USING (lake_path, table_dir, partition_key, partition_day))
    SELECT lake_path, table_dir, partition_key, min(partition_day) AS first_day, max(partition_day) AS last_day,
           CAST(count(*) AS INT) AS missing_days, max(partition_day) = DATE '2025-03-31' AS ongoing
    FROM absent GROUP BY lake_path, table_dir, partition_key, gap"""


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing daily partitions through yesterday."""
    return inventory.missing_days(
        load(spark, data_dir, "lake_objects"), through=TODAY - timedelta(days=1)
    )


UNLOADED_GAPS_SQL = """
    WITH days AS (SELECT DISTINCT snapshot_day AS present FROM stock_days WHERE snapshot_day <= DATE '2025-03-31'),
    gaps AS (
        SELECT present + 1 AS first_day,
               coalesce(lead(present) OVER (ORDER BY present) - 1, DATE '2025-03-31') AS last_day
        FROM days)
    SELECT 'supply/parquet/stock_days/' AS table_dir, 'snapshot_day' AS partition_key, first_day, last_day,
           CAST(last_day - first_day + 1 AS INT) AS missing_days, last_day = DATE '2025-03-31' AS ongoing
    FROM gaps WHERE first_day <= last_day"""


def gaps_after_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the stock table, list the lake's files on the executors, and find missing daily partitions."""
    lake = backfill(
        warehouse(spark, data_dir), STOCK_TABLE, get_or_create_lake(spark, root)
    ).table.lake
    gaps_df = inventory.missing_days(
        list_objects(spark, [lake.root]), through=TODAY - timedelta(days=1)
    )
    return gaps_df.drop("lake_path")


SIZE_ANOMALIES_SQL = f"""
    WITH {_DAY_SIZES_SQL},
    judged AS (
        SELECT *, quantile_disc(total_bytes, 0.5) OVER earlier AS usual_bytes, count(*) OVER earlier AS known
        FROM days
        WINDOW earlier AS (PARTITION BY lake_path, table_dir, partition_key ORDER BY partition_day
                           ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
    SELECT * EXCLUDE (known), IF(total_bytes > 3 * usual_bytes, 'large', 'small') AS verdict
    FROM judged WHERE known = 7 AND (total_bytes > 3 * usual_bytes OR 3 * total_bytes < usual_bytes)"""


def size_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily partitions whose size is an outlier relative to the median of the previous seven."""
    return inventory.size_anomalies(load(spark, data_dir, "lake_objects"))


FEE_POSTINGS = "ledger.fee_postings"
FEE_POSTING_SCHEMA = "posting_id bigint not null, snapshot_day date, amount decimal(12,2), settled boolean, memo string"
FEE_POSTING_PATTERNS = {"posting_id": r"\d{1,18}"}

FEE_POSTINGS_SQL = r"""
    WITH matched AS (
        SELECT file_key, line_no, regexp_extract(line_text,
            '(?s)^()' || repeat('("(?:[^"\\]|\\.)*"|[^,"]*),', 4) || '("(?:[^"\\]|\\.)*"|[^,"]*)$',
            ['start', 'a', 'b', 'c', 'd', 'e']) AS m
        FROM lake_csv_lines),
    decoded AS (
        SELECT file_key, line_no, list_transform([m.a, m.b, m.c, m.d, m.e], lambda f:
            IF(starts_with(f, '"'), regexp_replace(substr(f, 2, length(f) - 2), '(?s)\\(.)', '\1', 'g'),
               nullif(f, ''))) AS f
        FROM matched),
    judged AS (
        SELECT *, coalesce(regexp_full_match(f[1], '\d{1,18}')
            AND (f[2] IS NULL OR (regexp_full_match(f[2], '\d{4}-\d\d-\d\d') AND f[2] >= '0001'
                                  AND try_cast(f[2] AS DATE) IS NOT NULL))
            AND (f[3] IS NULL OR regexp_full_match(f[3], '-?\d{1,10}(\.\d\d?)?'))
            AND (f[4] IS NULL OR f[4] IN ('true', 'false')), false) AS is_good
        FROM decoded)
    SELECT file_key, line_no, is_good,
           CAST(IF(is_good, f[1], NULL) AS BIGINT) AS posting_id,
           CAST(IF(is_good, f[2], NULL) AS DATE) AS snapshot_day,
           CAST(IF(is_good, f[3], NULL) AS DECIMAL(12, 2)) AS amount,
           CAST(IF(is_good, f[4], NULL) AS BOOLEAN) AS settled,
           IF(is_good, f[5], NULL) AS memo
    FROM judged"""


def convert_fee_postings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert the legacy CSV unloads of fee postings, and return each line flagged as valid or invalid."""
    lines_df = load(spark, data_dir, "lake_csv_lines")
    schema = StructType.fromDDL(FEE_POSTING_SCHEMA)
    result = convert_lines(
        lines_df,
        FEE_POSTINGS,
        get_or_create_lake(spark, root),
        schema,
        FEE_POSTING_PATTERNS,
    )
    valid_df = result.table.read().selectExpr(
        "file_key", "line_no", "true AS is_good", *schema.names
    )
    invalid_df = result.bad_lines.selectExpr("file_key", "line_no", "false AS is_good")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)
