"""Upsert snapshot extracts into a table that holds the latest row for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from lakeferry.functions.frames import quoted
from lakeferry.storage.records import StateTable


def get_latest_rows(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Null is treated as a regular key value.

    Spark also applies the one-row-per-key limit before the shuffle (``WindowGroupLimit``), so each task
    shuffles only one candidate per key, even for skewed keys.
    """
    window_spec = Window.partitionBy(*map(quoted, key)).orderBy(
        *(desc(quoted(name)) for name in version)
    )
    return (
        df.withColumn("_rank", row_number().over(window_spec))
        .filter("_rank = 1")
        .drop("_rank")
    )


def upsert_latest(
    table: StateTable, extract_df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> None:
    """Insert new keys from the extract and replace existing rows for which it has a higher version.

    The upsert is idempotent and independent of extract order, and a failed merge leaves the table
    unchanged. Rows whose first version column is null belong to no snapshot and are ignored.
    """
    updates_df = extract_df.filter(f"{quoted(version[0])} IS NOT NULL")
    table.update(
        lambda current_df: get_latest_rows(
            current_df.unionByName(updates_df, allowMissingColumns=True), key, version
        )
    )
