"""Profile a table before or after partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted, create_report_df
from lakeferry.functions.skew import with_preceding_aggregates
from lakeferry.lake.formats import read_files
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.tables import LakeTable

# HyperLogLog sketches with 2^15 buckets estimate a distinct count with a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def profile_keys(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Report the partition count, skew and unpartitionable rows for each candidate partition key.

    ``unreachable_rows`` counts rows with a null or empty key. ``smallest_rows``, ``median_rows`` (the lower median)
    and ``largest_rows`` are partition sizes. All candidates are profiled in one scan. The median needs
    only a count per distinct size, and n rows yield at most about sqrt(2n) distinct sizes.
    """
    keys = [KeyColumn.of(df.schema, name) for name in candidates]
    stack_args = ", ".join(
        f"'{key.name}', nullif({key.spelling_sql()}, '')" for key in keys
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(keys)}, {stack_args}) AS (key_column, value)", "1L AS size"
    )
    placeholders_df = create_report_df(
        df.sparkSession,
        [(key.name, None, 0) for key in keys],
        "key_column string, value string, size bigint",
    )
    sizes_df = (
        unpivoted_df.unionByName(placeholders_df)
        .groupBy("key_column", "value")
        .agg(expr("sum(size) AS size"))
    )
    partition_size_sql = "IF(value IS NULL, NULL, size)"
    return sizes_df.groupBy("key_column").agg(
        expr("count(value) AS partition_count"),
        expr("sum(IF(value IS NULL, size, 0)) AS unreachable_rows"),
        expr(f"min({partition_size_sql}) AS smallest_rows"),
        expr(
            f"CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY {partition_size_sql}) AS BIGINT) AS median_rows"
        ),
        expr(f"max({partition_size_sql}) AS largest_rows"),
    )


def profile_partitions(
    df: DataFrame, key: str, distinct_columns: Mapping[str, str]
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts of other columns for each value of ``key``.

    A row count far above the distinct ID count suggests a duplicate load. Only a fixed-size sketch per task and
    partition is shuffled, whereas exact counts would shuffle every ID.

    :param distinct_columns: maps each output column name to the integer or string column to count.
    """
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_sketch_agg({quoted(column)}, {DISTINCT_SKETCH_BITS})) AS {quoted(name)}"
        )
        for name, column in distinct_columns.items()
    ]
    return df.groupBy(quoted(key)).agg(expr("count(*) AS row_count"), *estimates)


def profile_arrival_delays(
    df: DataFrame, date_column: str, arrival_column: str
) -> DataFrame:
    """Report how many days late rows arrive in the source, to help size the reload lookback window.

    For each ``days_late``, returns ``row_count``, ``days_affected`` (partitions with such rows) and ``share_arrived``,
    the cumulative share of rows. The final window function sees one row per delay, regardless of table size.
    """
    days_late = expr(
        f"datediff(CAST({quoted(arrival_column)} AS DATE), {quoted(date_column)}) AS days_late"
    )
    delays_df = (
        df.groupBy(quoted(date_column), days_late)
        .count()
        .filter("days_late IS NOT NULL")
        .groupBy("days_late")
        .agg(expr("sum(count) AS row_count"), expr("count(*) AS days_affected"))
    )
    return delays_df.selectExpr(
        "*",
        "sum(row_count) OVER (ORDER BY days_late) / sum(row_count) OVER () AS share_arrived",
    )


def profile_key_positions(table: LakeTable, key: str) -> DataFrame:
    """Return the row position range of each ``key`` value in a whole-table Parquet unload, to verify clustering.

    Rows are numbered from 1 across files in name order. A value's rows are contiguous if and only if
    ``last_position - first_position + 1`` equals its ``row_count``. Only one row per file and value is shuffled.
    """
    if table.file_format != "parquet" or table.partition_key():
        raise RequestRejected(f"{table.directory} is no whole-table Parquet unload")
    df = read_files(table.spark, table.path, "parquet", table.schema()).selectExpr(
        f"{quoted(key)} AS value", "_metadata.file_name", "_metadata.row_index"
    )
    ranges_df = df.groupBy("file_name", "value").agg(
        expr("min(row_index) AS first_index"),
        expr("max(row_index) AS last_index"),
        expr("count(*) AS size"),
    )
    # A file's first range starts at index 0, so the number of rows before that range is the file's offset.
    cumulative_df = with_preceding_aggregates(
        ranges_df, [], ["file_name", "first_index"], sums={"rows_before": "size"}
    )
    offsets_df = cumulative_df.filter("first_index = 0").selectExpr(
        "file_name", "rows_before AS file_offset"
    )
    return (
        cumulative_df.join(offsets_df, "file_name")
        .groupBy(col("value").alias(key))
        .agg(
            expr("min(file_offset + first_index) + 1 AS first_position"),
            expr("max(file_offset + last_index) + 1 AS last_position"),
            expr("sum(size) AS row_count"),
        )
    )
