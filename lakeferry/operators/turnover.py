"""Estimate retained, new and churned IDs between any two date ranges using daily Theta sketches.

A Theta sketch stores the smallest hashes of a set. Unlike HyperLogLog, it supports intersection and
difference as well as union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    spark_partition_id,
    theta_sketch_agg,
    theta_union_agg,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted
from lakeferry.functions.ranges import MERGE_GROUPS
from lakeferry.functions.temporal_joins import interval_join
from lakeferry.lake.keys import KeyColumn
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY
from lakeferry.storage.records import StateTable
from lakeferry.storage.shared import checkpoint_dataframe

SKETCH_SIZE_BITS = 16
RANGE_COLUMNS = ("earlier_first", "earlier_last", "later_first", "later_last")


class DailySketches:
    """A persistent table with one Theta sketch per day.

    :param size_bits: each sketch keeps ``2**size_bits`` 8-byte hashes. Counts are exact for sets up to that size. For
        larger sets the standard error is at most ``2**(-size_bits / 2)`` of the union of both ranges: 0.4% by default.
    """

    def __init__(
        self, spark: SparkSession, folder: str, size_bits: int = SKETCH_SIZE_BITS
    ):
        self._table = StateTable(
            spark, folder, StructType.fromDDL("day date, sketch binary")
        )
        self._size_bits = size_bits

    def add(
        self,
        df: DataFrame,
        id_column: str,
        day: str = DEFAULT_PARTITION_KEY,
        *,
        replace: bool = False,
    ) -> None:
        """Merge the IDs of new or late-arriving rows into the daily sketches. This is idempotent.

        Rows with a null date or ID are skipped. IDs are compared as strings, so their type can safely be widened.

        :param replace: overwrite the stored sketches for the dates in ``df``; use this after a reload.
        """
        if not isinstance(KeyColumn.of(df.schema, day).data_type, DateType):
            raise RequestRejected(f"{day} must be a date")
        id_hash = xxhash64(expr(KeyColumn.of(df.schema, id_column).spelling_sql()))
        # Aggregate in two stages so that a single task does not merge every partial sketch of a high-volume day.
        partial_sketches_df = (
            df.filter(f"{quoted(day)} IS NOT NULL AND {quoted(id_column)} IS NOT NULL")
            .select(
                col(quoted(day)).alias("day"),
                id_hash.alias("id"),
                spark_partition_id().alias("task"),
            )
            .groupBy("day", col("task") % MERGE_GROUPS)
            .agg(theta_sketch_agg("id", self._size_bits).alias("sketch"))
        )
        new_df = checkpoint_dataframe(self._united(partial_sketches_df, "day"))

        def merge_sketches(stored_df: DataFrame) -> DataFrame:
            return self._united(
                (
                    stored_df.join(new_df, "day", "left_anti") if replace else stored_df
                ).union(new_df),
                "day",
            )

        self._table.update(merge_sketches)

    def days(self) -> DataFrame:
        """Return the estimated ``distinct_ids`` and the ``sketch_bytes`` for each stored ``day``."""
        estimate_expr = "theta_sketch_estimate(sketch) AS distinct_ids"
        return self._table.read().selectExpr(
            "day", estimate_expr, "length(sketch) AS sketch_bytes"
        )

    def compare(self, pairs_df: DataFrame) -> DataFrame:
        """Add ID counts to each pair of ranges: ``kept`` (both), ``gained`` (later only) and ``lost`` (earlier only).

        The sketch union is computed once per distinct range, however many pairs use it. A range with no stored days,
        or with a null bound, is treated as empty.

        :param pairs_df: inclusive date bounds in ``RANGE_COLUMNS``. Other columns pass through.
        """
        sketches_df = self._table.read()
        ranges_df = (
            pairs_df.selectExpr(
                f"stack(2, {', '.join(RANGE_COLUMNS)}) AS (first, last)"
            )
            .dropna()
            .distinct()
        )
        intervals_df = ranges_df.selectExpr("*", "last + 1 AS end")
        range_days_df = interval_join(
            sketches_df.select("day"), intervals_df, [], "day", "first", "end"
        )
        range_sketches_df = checkpoint_dataframe(
            self._united(
                range_days_df.join(sketches_df.hint("shuffle_hash"), "day"),
                "first",
                "last",
            )
        )
        joined_df = pairs_df
        for side in ("earlier", "later"):
            join_keys = [f"{side}_first", f"{side}_last"]
            joined_df = joined_df.join(
                range_sketches_df.toDF(*join_keys, f"_{side}").hint("merge"),
                join_keys,
                "left",
            )

        def build_difference_sql(left: str, right: str) -> str:
            return f"IF({right} IS NULL, {left}, theta_difference({left}, {right}))"

        sketch_exprs = {
            "kept": "theta_intersection(_earlier, _later)",
            "gained": build_difference_sql("_later", "_earlier"),
            "lost": build_difference_sql("_earlier", "_later"),
        }
        estimate_exprs = (
            f"coalesce(theta_sketch_estimate({sketch}), 0) AS {name}"
            for name, sketch in sketch_exprs.items()
        )
        return joined_df.selectExpr(*map(quoted, pairs_df.columns), *estimate_exprs)

    def _united(self, sketches_df: DataFrame, *group_columns: str) -> DataFrame:
        return sketches_df.groupBy(*group_columns).agg(
            theta_union_agg("sketch", self._size_bits).alias("sketch")
        )
