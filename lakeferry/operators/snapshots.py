"""Change data capture from daily snapshots. Keeping only changes avoids repeating unchanged rows every day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import DateType

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted, create_report_df
from lakeferry.lake.keys import KeyColumn
from lakeferry.operators.backfill import collect_partition_values
from lakeferry.operators.merge import get_latest_rows
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY


def compute_snapshot_changes(
    snapshots_df: DataFrame,
    key_columns: Sequence[str],
    tracked_columns: Sequence[str],
    version_columns: Sequence[str],
    day: str = DEFAULT_PARTITION_KEY,
) -> DataFrame:
    """Return one row per key and ``change_day`` on which the key was inserted, updated or deleted.

    Each snapshot is compared with the previous non-empty one, so a day that was never unloaded produces
    no deletes. A ``delete`` carries the last known values. Rows with a null date are ignored.

    Same-day corrections are deduplicated before the shuffle, leaving at most one row per key and day.
    Even a skewed key's window is therefore bounded by the number of snapshot dates.

    :param key_columns: the columns that identify a row across snapshots, compared null-safely.
    :param tracked_columns: the columns compared to detect updates.
    :param version_columns: the columns used to deduplicate a key within a day; the highest version is kept.
    """
    quoted_keys = list(map(quoted, key_columns))
    tracked_sql = ", ".join(map(quoted, tracked_columns))
    dated_df = snapshots_df.filter(f"{quoted(day)} IS NOT NULL").selectExpr(
        *quoted_keys,
        f"{quoted(day)} AS _day",
        f"struct({tracked_sql}) AS _values",
        f"struct({', '.join(map(quoted, version_columns))}) AS _version",
    )
    daily_df = get_latest_rows(dated_df, [*key_columns, "_day"], ["_version"]).join(
        broadcast(_build_snapshot_calendar(snapshots_df, day)), "_day"
    )
    window_sql = f"OVER (PARTITION BY {', '.join(quoted_keys)} ORDER BY _day)"
    classified_df = daily_df.selectExpr(
        "*",
        f"""CASE WHEN NOT lag(_next_day) {window_sql} <=> _day THEN 'insert'
                 WHEN NOT lag(_values) {window_sql} <=> _values THEN 'update' END AS _on_day""",
        f"IF(lead(_day) {window_sql} <=> _next_day, NULL, 'delete') AS _on_next_day",
    )
    changes_df = classified_df.filter(
        "_on_day IS NOT NULL OR _on_next_day IS NOT NULL"
    ).selectExpr(
        *quoted_keys,
        "stack(2, _day, _on_day, _next_day, _on_next_day) AS (change_day, change_kind)",
        "_values.*",
    )
    return changes_df.filter("change_kind IS NOT NULL")


def build_validity_periods(
    changes_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 rows with ``valid_from`` and an exclusive ``valid_to`` from ``compute_snapshot_changes`` output.

    ``valid_to`` is null for versions in the latest snapshot. The window reuses the input's partitioning.
    """
    quoted_keys = list(map(quoted, key_columns))
    value_columns = [
        quoted(name)
        for name in changes_df.columns
        if name not in (*key_columns, "change_day", "change_kind")
    ]
    periods_df = changes_df.selectExpr(
        "*",
        f"lead(change_day) OVER (PARTITION BY {', '.join(quoted_keys)} ORDER BY change_day) AS valid_to",
    )
    return periods_df.filter("change_kind <> 'delete'").selectExpr(
        *quoted_keys, "change_day AS valid_from", "valid_to", *value_columns
    )


def get_snapshot_as_of(periods_df: DataFrame, day: date) -> DataFrame:
    """Return the latest snapshot on or before ``day`` from ``build_validity_periods`` output."""
    has_started = col("valid_from") <= day
    has_ended = coalesce(col("valid_to") <= day, lit(False))
    return periods_df.filter(has_started & ~has_ended).drop("valid_from", "valid_to")


def _build_snapshot_calendar(snapshots_df: DataFrame, day: str) -> DataFrame:
    """Pair each snapshot date with the next one. The result is small, with at most one row per calendar day."""
    date_column = KeyColumn.of(snapshots_df.schema, day)
    if not isinstance(date_column.data_type, DateType):
        raise RequestRejected(f"{day} is no date column")
    dates = [
        date_column.parse(value)
        for value in collect_partition_values(snapshots_df, date_column)
    ]
    return create_report_df(
        snapshots_df.sparkSession,
        list(zip(dates, [*dates[1:], None])),
        "_day date, _next_day date",
    )
