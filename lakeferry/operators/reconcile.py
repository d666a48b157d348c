"""Reconcile a lake copy with its source. All checks are read-only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, StructField, VariantType

from lakeferry.functions.frames import quoted


def compare_totals(
    source_df: DataFrame, lake_df: DataFrame, key: str, measure: str
) -> DataFrame:
    """Compare source and lake row counts and sums of ``measure`` for each value of ``key``.

    ``status`` is ``missing`` (no lake rows), ``short`` (fewer rows than the source), ``surplus`` (more rows),
    ``different`` (same count, different sum) or ``ok``. Rows with a null key belong to no partition and
    are excluded. The check is cheap: it reads only two columns and aggregates them before the shuffle.
    """
    key_column = quoted(key)
    measure_column = quoted(measure)
    source_sum = quoted(f"source_{measure}")
    lake_sum = quoted(f"lake_{measure}")
    totals_df = (
        _union_sides(
            source_df.select(key_column, measure_column),
            lake_df.select(key_column, measure_column),
        )
        .filter(f"{key_column} IS NOT NULL")
        .groupBy(key_column)
        .agg(
            expr("count_if(NOT _in_lake) AS source_rows"),
            expr("count_if(_in_lake) AS lake_rows"),
            expr(f"sum(IF(_in_lake, NULL, {measure_column})) AS {source_sum}"),
            expr(f"sum(IF(_in_lake, {measure_column}, NULL)) AS {lake_sum}"),
        )
    )
    return totals_df.selectExpr(
        "*",
        f"""CASE WHEN lake_rows = 0 THEN 'missing'
                 WHEN lake_rows < source_rows THEN 'short'
                 WHEN lake_rows > source_rows THEN 'surplus'
                 WHEN NOT {source_sum} <=> {lake_sum} THEN 'different'
                 ELSE 'ok' END AS status""",
    )


def compare_checksums(source_df: DataFrame, lake_df: DataFrame, key: str) -> DataFrame:
    """Compare row counts and checksums for each value of ``key``, and report whether the two sides are ``equal``.

    The checksum is the sum of 64-bit row hashes, so it is order-independent but sensitive to duplicates.
    All source columns are read, but only one partial sum per task and key value is shuffled.
    """
    row_hash_sql = f"CAST(xxhash64({', '.join(map(_hash_input_sql, source_df.schema))}) AS DECIMAL(28, 0))"
    return (
        _union_sides(source_df, lake_df.select(*map(quoted, source_df.columns)))
        .groupBy(quoted(key))
        .agg(
            expr("count_if(NOT _in_lake) AS source_rows"),
            expr("count_if(_in_lake) AS lake_rows"),
            expr(
                f"sum({row_hash_sql} * IF(_in_lake, -1, 1)) = 0 AND 2 * count_if(_in_lake) = count(*) AS equal"
            ),
        )
    )


def compare_rows(source_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence count differs between the source and the lake.

    The comparison is exact, null-safe and needs no key. Nulls differ from empty strings. The result has the source
    columns plus ``source_copies`` and ``lake_copies``, and is empty if both sides match.
    """
    columns = [quoted(name) for name in source_df.columns]
    return (
        _union_sides(source_df, lake_df.select(*columns))
        .groupBy(*columns)
        .agg(
            expr("count_if(NOT _in_lake) AS source_copies"),
            expr("count_if(_in_lake) AS lake_copies"),
        )
        .filter("source_copies <> lake_copies")
    )


def _union_sides(source_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Union the source and lake rows, tagged with an ``_in_lake`` flag.

    Aggregating a union takes one shuffle and, unlike a join, combines duplicates map-side.
    """
    return source_df.selectExpr("*", "false AS _in_lake").unionByName(
        lake_df.selectExpr("*", "true AS _in_lake")
    )


def _hash_input_sql(field: StructField) -> str:
    """Build the SQL hash arguments for a column.

    Spark's hash skips nulls, so atomic columns get a null indicator and nested columns are serialized as JSON.
    """
    column = quoted(field.name)
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    ):
        return f"{column}, {column} IS NULL"
    timestamp_format = "'yyyy-MM-dd HH:mm:ss.SSSSSS'"
    options = f"map('timeZone', 'UTC', 'timestampFormat', {timestamp_format}, 'timestampNTZFormat', {timestamp_format})"
    return f"to_json(struct({column}), {options})"
