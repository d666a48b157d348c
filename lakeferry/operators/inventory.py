"""Reports on a listing of lake objects, such as an object store's inventory.

A listing has one row per object: ``lake_path`` (the root), ``object_key`` (the path relative to it),
``size_bytes`` and ``modified_at``. Every report aggregates by directory first, so only one row per
task and directory is shuffled, regardless of how many files a directory contains.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeferry.functions.times import ISO_DATE_PATTERN
from lakeferry.lake.layout import FORMATS, KEY_SEPARATOR
from lakeferry.storage.files import SUCCESS_MARKER

SMALL_FILE_BYTES = 1024 * 1024

_TABLE_DIR_PATTERN = f"^[^/]+/(?:{'|'.join(FORMATS)})/[^/]+/"
_TABLE_DIR_SQL = "substring_index(directory, '/', 3) || '/' AS table_dir"
_DAY_SERIES_WINDOW = (
    "PARTITION BY lake_path, table_dir, partition_key ORDER BY partition_day"
)


def directories(objects: DataFrame) -> DataFrame:
    """Return one row per root and directory (with trailing slash), summarizing the objects directly in it.

    ``file_count`` and the sizes cover visible files: those whose name starts with neither ``_`` nor ``.``.
    """
    with_name_df = objects.selectExpr(
        "*", "substring_index(object_key, '/', -1) AS name"
    )
    with_directory_df = with_name_df.selectExpr(
        "*",
        "left(object_key, length(object_key) - length(name)) AS directory",
        "left(name, 1) NOT IN ('', '_', '.') AS visible",
    )
    return with_directory_df.groupBy("lake_path", "directory").agg(
        expr("count(*) AS object_count"),
        expr(f"bool_or(name = '{SUCCESS_MARKER}') AS marked"),
        expr("count_if(visible) AS file_count"),
        expr("sum(IF(visible, size_bytes, 0)) AS total_bytes"),
        expr(f"count_if(visible AND size_bytes < {SMALL_FILE_BYTES}) AS small_files"),
        expr("count_if(visible AND size_bytes = 0) AS empty_files"),
        expr("max(IF(visible, modified_at, NULL)) AS last_modified"),
    )


def inventory(objects: DataFrame) -> DataFrame:
    """Return the names, file counts and sizes of each table or partition directory with data files.

    Names are not normalized, so the same date in two formats produces two rows. ``partition_key`` and
    ``partition_value`` are null for unpartitioned files.
    """
    partition_pattern = f"(?:(?!{KEY_SEPARATOR})[^/])++{KEY_SEPARATOR}[^/]+/"
    data_dirs_df = _find_data_directories(
        objects, rf"{_TABLE_DIR_PATTERN}(?:{partition_pattern})?\z"
    )
    with_partition_df = data_dirs_df.selectExpr(
        "*", "nullif(split_part(directory, '/', 4), '') AS level"
    )
    return with_partition_df.selectExpr(
        "lake_path",
        "split_part(directory, '/', 1) AS schema_name",
        "split_part(directory, '/', 2) AS file_format",
        "split_part(directory, '/', 3) AS table_name",
        f"substring_index(level, '{KEY_SEPARATOR}', 1) AS partition_key",
        f"substr(level, instr(level, '{KEY_SEPARATOR}') + {len(KEY_SEPARATOR)}) AS partition_value",
        "file_count",
        "total_bytes",
        "small_files",
        "last_modified",
    )


def layout_faults(objects: DataFrame) -> DataFrame:
    """Return one row per table directory whose layout would cause incorrect reads, with counts by issue.

    ``mixed_layout``: unpartitioned files alongside partitions. ``temporary_objects``: leftovers from a
    failed write. ``misplaced_objects``: files in a non-partition subdirectory. ``empty_files``: zero-byte
    data files. ``unmarked_dirs``: directories with data files but no success marker (an incomplete write).
    """
    table_dirs_df = (
        directories(objects)
        .filter(f"directory RLIKE r'{_TABLE_DIR_PATTERN}'")
        .selectExpr("*", _TABLE_DIR_SQL)
    )
    relative_paths_df = table_dirs_df.selectExpr(
        "*", "substr(directory, length(table_dir)) AS below"
    )
    classified_df = relative_paths_df.selectExpr(
        "*",
        rf"""CASE WHEN contains(below, '/_temporary/') THEN 'temporary'
                  WHEN file_count = 0 THEN 'hidden'
                  WHEN below = '/' THEN 'whole'
                  WHEN below RLIKE r'^/[^/]*{KEY_SEPARATOR}[^/]*/\z' THEN 'partitioned'
                  ELSE 'misplaced' END AS kind""",
    )
    is_data_dir = "kind IN ('whole', 'partitioned')"
    table_issues_df = classified_df.groupBy("lake_path", "table_dir").agg(
        expr(
            "bool_or(kind = 'whole') AND bool_or(kind = 'partitioned') AS mixed_layout"
        ),
        expr("sum(IF(kind = 'temporary', object_count, 0)) AS temporary_objects"),
        expr("sum(IF(kind = 'misplaced', file_count, 0)) AS misplaced_objects"),
        expr(f"sum(IF({is_data_dir}, empty_files, 0)) AS empty_files"),
        expr(f"count_if({is_data_dir} AND NOT marked) AS unmarked_dirs"),
    )
    return table_issues_df.filter(
        "mixed_layout OR temporary_objects + misplaced_objects + empty_files + unmarked_dirs > 0"
    )


def list_day_partitions(objects: DataFrame) -> DataFrame:
    """Return one row per partition that has data files and a valid ``yyyy-MM-dd`` date as its value.

    A table's date series is bounded by the calendar, so windows over it do not grow with the lake's size.
    """
    pattern = rf"{_TABLE_DIR_PATTERN}([^/]+){KEY_SEPARATOR}{ISO_DATE_PATTERN}/\z"
    partitions_df = _find_data_directories(objects, pattern).selectExpr(
        "lake_path",
        _TABLE_DIR_SQL,
        f"regexp_extract(directory, r'{pattern}', 1) AS partition_key",
        "try_cast(substr(directory, -11, 10) AS DATE) AS partition_day",
        "total_bytes",
    )
    return partitions_df.filter("partition_day IS NOT NULL")


def missing_days(objects: DataFrame, through: date) -> DataFrame:
    """Return one row per range of missing dates between a daily table's first partition and ``through``.

    ``ongoing`` flags a gap that extends to ``through``: the table is no longer being unloaded.
    """
    end_date_sql = f"DATE '{through.isoformat()}'"
    gaps_df = (
        list_day_partitions(objects)
        .filter(f"partition_day <= {end_date_sql}")
        .selectExpr(
            "lake_path",
            "table_dir",
            "partition_key",
            "date_add(partition_day, 1) AS first_day",
            f"coalesce(date_sub(lead(partition_day) OVER ({_DAY_SERIES_WINDOW}), 1), {end_date_sql}) AS last_day",
        )
    )
    return gaps_df.filter("first_day <= last_day").selectExpr(
        "*",
        "datediff(last_day, first_day) + 1 AS missing_days",
        f"last_day = {end_date_sql} AS ongoing",
    )


def size_anomalies(objects: DataFrame, history: int = 7, factor: int = 3) -> DataFrame:
    """Return daily partitions more than ``factor`` times larger or smaller than their rolling median.

    ``usual_bytes`` is the median size of the previous ``history`` partitions; days with less history are
    skipped. A ``small`` verdict suggests an empty extract, and ``large`` suggests duplicate appends.
    """
    window_sql = (
        f"{_DAY_SERIES_WINDOW} ROWS BETWEEN {history} PRECEDING AND 1 PRECEDING"
    )
    history_df = list_day_partitions(objects).selectExpr(
        "*", f"collect_list(total_bytes) OVER ({window_sql}) AS earlier"
    )
    baseline_df = history_df.filter(f"size(earlier) = {history}").selectExpr(
        "* EXCEPT (earlier)",
        f"sort_array(earlier)[{(history - 1) // 2}] AS usual_bytes",
    )
    verdict_sql = f"""CASE WHEN total_bytes > {factor}BD * usual_bytes THEN 'large'
                       WHEN {factor}BD * total_bytes < usual_bytes THEN 'small' END"""
    return baseline_df.selectExpr("*", f"{verdict_sql} AS verdict").filter(
        "verdict IS NOT NULL"
    )


def _find_data_directories(objects: DataFrame, pattern: str) -> DataFrame:
    """Return the directories that contain visible files and match ``pattern``.

    ``directory`` deliberately depends on ``file_count`` to block predicate pushdown. Otherwise Spark would
    push its filters below the aggregation, where they run once per object instead of once per directory.
    """
    directories_df = directories(objects).withColumn(
        "directory", expr("IF(file_count > 0, directory, '')")
    )
    return directories_df.filter(f"regexp_instr(directory, r'{pattern}') > 0")
