"""Filter and sort a table's rows by its partition key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.functions.frames import quoted
from lakeferry.lake.keys import KeyColumn

DEFAULT_PARTITION_KEY = "snapshot_day"


def get_session_date(spark: SparkSession) -> date:
    """Return the current date in the session time zone."""
    return spark.sql("VALUES (current_date())").collect()[0][0]


def select_partition(
    df: DataFrame,
    key: str = DEFAULT_PARTITION_KEY,
    value: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Return the rows whose key equals ``value`` (today by default), parsed as the key's type.

    A null key never matches, and a date matches a timestamp key only at midnight.
    """
    if value is None:
        value = (today or get_session_date(df.sparkSession)).isoformat()
    return df.filter(KeyColumn.of(df.schema, key).among([value]))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort the rows globally by ``key``, ascending with nulls last.

    ``orderBy`` would send all rows with the same key to one task, so a tie-breaker spreads skewed keys across
    tasks. It hashes the row's content and input partition ID, which keeps it deterministic across task retries.
    """
    sort_order = col(quoted(KeyColumn.of(df.schema, key).name)).asc_nulls_last()
    hash_columns = [
        quoted(field.name)
        for field in df.schema
        if _is_hashable(field.dataType.simpleString())
    ]
    salted_df = df.selectExpr(
        "*",
        f"xxhash64(spark_partition_id(), {', '.join(hash_columns)}) AS _tie_breaker",
    )
    return (
        salted_df.repartitionByRange(sort_order, "_tie_breaker")
        .drop("_tie_breaker")
        .sortWithinPartitions(sort_order)
    )


def _is_hashable(type_name: str) -> bool:
    return "map<" not in type_name and "variant" not in type_name
