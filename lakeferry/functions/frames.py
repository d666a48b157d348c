"""Helpers for SQL quoting and for creating, paginating and caching DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per run, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    values_by_col = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values_by_col), schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns)


def iter_pages(rows: DataFrame, sort_col: str, page_size: int) -> Iterator[list[Row]]:
    """Yield rows, such as partitions or requests, in pages of ``page_size`` using keyset pagination on ``sort_col``.

    Ties at a page boundary stay on the same page, which may then exceed ``page_size``. The input is recomputed for
    each page.
    """
    sort_key = col(quoted(sort_col))
    remaining_df = rows
    while (
        len(
            page := remaining_df.orderBy(sort_key.asc_nulls_last())
            .limit(page_size + 1)
            .collect()
        )
        > page_size
    ):
        last_key = page[page_size - 1][sort_col]
        if last_key is None:
            page = remaining_df.orderBy(sort_key.asc_nulls_last()).collect()
            break
        yield (
            page[:page_size]
            if page[page_size][sort_col] != last_key
            else remaining_df.filter(sort_key <= last_key).orderBy(sort_key).collect()
        )
        remaining_df = rows.filter((sort_key > last_key) | sort_key.isNull())
    if page:
        yield page


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
