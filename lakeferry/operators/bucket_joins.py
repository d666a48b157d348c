"""Shuffle-free joins between tables with matching bucket specs.

A bucketed join runs one task per bucket, and that task cannot be split, so skewed keys can optionally be joined
separately. Files are sorted by the join key, which lets a bucket's task skip the row groups filled by a skewed key.
Those rows are read by a non-bucketed scan with regular input splits, and are the only ones shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, when

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted, create_report_df, union_all
from lakeferry.functions.skew import MIN_HOT_KEY_FRACTION
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.tables import LakeTable
from lakeferry.operators.catalog import register_table

_SALT_COLUMN = "_join_cell"


@dataclass(frozen=True)
class SkewedKey:
    """A skewed key's string value and the number of parts its rows are split into per side; 0 if a side has no rows."""

    value: str
    left_parts: int
    right_parts: int

    @property
    def has_pairs(self) -> bool:
        return self.left_parts > 0 and self.right_parts > 0


def join_in_buckets(
    left: LakeTable,
    right: LakeTable,
    names: tuple[str, str],
    how: str = "inner",
    *,
    split_frequent: bool = False,
) -> DataFrame:
    """Register two tables under ``names`` and join them on their bucket columns without a shuffle.

    Tables with mismatched bucket specs are rejected, because Spark would silently shuffle them.

    :param split_frequent: handle nulls and the keys from ``find_skewed_keys`` outside the bucketed join. The result is
        unchanged for every join type. Costs two extra scans of both key columns, which this call runs eagerly.
    """
    keys = _resolve_join_keys(left, right)
    bucketed_dfs = [
        register_table(table, name) for table, name in zip((left, right), names)
    ]
    if not split_frequent:
        # Force a sort-merge join; Spark would otherwise broadcast a side it estimates to be small.
        return _join_on_keys(bucketed_dfs[0].hint("merge"), bucketed_dfs[1], keys, how)

    skewed_keys = find_skewed_keys(left, right)
    unbucketed_dfs = (left.read(), right.read())
    matched_keys = [key for key in skewed_keys if key.has_pairs]
    skewed_values = [key.value for key in skewed_keys]
    unmatched_values = [key.value for key in skewed_keys if not key.has_pairs]
    non_skewed_dfs = []
    unmatched_dfs = []
    empty_dfs = []
    for bucketed_df, df, key in zip(bucketed_dfs, unbucketed_dfs, keys):
        is_null = isnull(quoted(key.name))
        non_skewed_dfs.append(
            bucketed_df.select(*map(quoted, df.columns)).filter(
                ~is_null & ~key.among(skewed_values)
            )
        )
        unmatched_dfs.append(df.filter(is_null | key.among(unmatched_values)))
        empty_dfs.append(df.filter("false"))
    # Spark optimizes a join with an empty side into a projection or prunes it, depending on the join type.
    joined_dfs = [
        _join_on_keys(non_skewed_dfs[0].hint("merge"), non_skewed_dfs[1], keys, how),
        _join_on_keys(unmatched_dfs[0], empty_dfs[1], keys, how),
        _join_on_keys(empty_dfs[0], unmatched_dfs[1], keys, how),
    ]
    if how.lower().endswith("semi"):
        matched_df = unbucketed_dfs[0].filter(
            keys[0].among([key.value for key in matched_keys])
        )
        joined_dfs.append(_join_on_keys(matched_df, empty_dfs[1], keys, "left_anti"))
    elif matched_keys and not how.lower().endswith("anti"):
        salted_dfs = (
            _salt_rows(df, key, matched_keys, side)
            for df, key, side in zip(unbucketed_dfs, keys, ("left", "right"))
        )
        joined_dfs.append(
            _join_on_keys(*salted_dfs, keys, "inner", _SALT_COLUMN).drop(_SALT_COLUMN)
        )
    return reduce(DataFrame.union, joined_dfs)


def find_skewed_keys(left: LakeTable, right: LakeTable) -> list[SkewedKey]:
    """Return the keys whose row count on either side exceeds half the average input of a bucket's task.

    Such a key makes up at least the same fraction of its own side, so the approximate first pass cannot miss it, and
    yields at most two candidates per bucket and side. A second pass counts the candidates exactly.
    """
    keys = _resolve_join_keys(left, right)
    dfs = (left.read(), right.read())
    min_fraction = max(0.5 / left.buckets().count, MIN_HOT_KEY_FRACTION)
    key_dfs = [
        df.selectExpr(f"{key.spelling_sql()} AS value").dropna()
        for df, key in zip(dfs, keys)
    ]
    candidates = {
        value
        for key_df in key_dfs
        for value in key_df.freqItems(["value"], min_fraction).first()[0]
    }
    candidate_col = when(col("value").isin(sorted(candidates)), col("value"))
    all_keys_df = union_all(
        key_df.withColumn("side", lit(side)) for side, key_df in enumerate(key_dfs)
    )
    counts = Counter(
        {
            (value, side): n
            for value, side, n in all_keys_df.groupBy(candidate_col, "side")
            .count()
            .collect()
        }
    )
    rows_per_part = max(counts.total() * min_fraction, 1)
    parts_by_value = {
        value: [math.ceil(counts[value, side] / rows_per_part) for side in (0, 1)]
        for value in candidates
    }
    return [
        SkewedKey(value, *parts)
        for value, parts in sorted(parts_by_value.items())
        if max(parts) > 1
    ]


def _salt_rows(
    df: DataFrame, key: KeyColumn, skewed_keys: list[SkewedKey], side: str
) -> DataFrame:
    """Salt one side's rows for the skewed keys, so that each pair of left and right parts shares exactly one salt.

    A row's part is derived from its position in the scan, so duplicates are spread too. Each row is replicated once per
    part of the other side, so only once unless the key is also skewed there. One row per skewed key is broadcast.
    """
    schema = "_join_value string, _left_parts int, _right_parts int"
    parts_df = create_report_df(
        df.sparkSession,
        [(k.value, k.left_parts, k.right_parts) for k in skewed_keys],
        schema,
    )
    other_side = "right" if side == "left" else "left"
    return (
        df.filter(key.among([k.value for k in skewed_keys]))
        .join(broadcast(parts_df), expr(f"{key.spelling_sql()} = _join_value"))
        .selectExpr(
            "*",
            f"pmod(xxhash64(monotonically_increasing_id()), _{side}_parts) AS _{side}_part",
        )
        .selectExpr(
            "*", f"explode(sequence(0L, _{other_side}_parts - 1)) AS _{other_side}_part"
        )
        .selectExpr(
            *map(quoted, df.columns),
            f"_left_part * _right_parts + _right_part AS {_SALT_COLUMN}",
        )
    )


def _join_on_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[KeyColumn],
    how: str,
    *extra_cols: str,
) -> DataFrame:
    """Join on the keys and any extra columns. A key with the same name on both sides appears once, as in SQL USING."""
    left_cols, right_cols = ([key.name, *extra_cols] for key in keys)
    on = (
        left_cols
        if left_cols == right_cols
        else [left_df[a] == right_df[b] for a, b in zip(left_cols, right_cols)]
    )
    return left_df.join(right_df, on, how)


def _resolve_join_keys(left: LakeTable, right: LakeTable) -> list[KeyColumn]:
    left_spec = left.buckets()
    right_spec = right.buckets()
    if not left_spec or not right_spec or left_spec.count != right_spec.count:
        raise RequestRejected(
            f"{left.directory} and {right.directory} are not in as many buckets"
        )
    keys = [
        KeyColumn.of(left.schema(), left_spec.column),
        KeyColumn.of(right.schema(), right_spec.column),
    ]
    if keys[0].data_type != keys[1].data_type:
        raise RequestRejected(
            f"{left_spec.column} and {right_spec.column} differ in type, so equal values lie in other buckets"
        )
    return keys
