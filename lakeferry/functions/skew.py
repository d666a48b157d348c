"""Window aggregations and joins that stay parallel when keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from lakeferry.functions.frames import quoted
from lakeferry.storage.shared import checkpoint_dataframe

# Minimum support accepted by Spark's ``freqItems``, as a fraction of all rows.
MIN_HOT_KEY_FRACTION = 1e-4

# Salt expression for duplicate rows or rows without an id, which can still be distributed by input partition.
INPUT_SPLIT = "spark_partition_id()"

# Broadcast threshold for ``broadcast_or_skew_join``, measured as JSON, which is larger than Spark's internal rows.
BROADCAST_BYTES = 32 << 20


def with_preceding_aggregates(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, excluding the current row.

    Equivalent to a window from UNBOUNDED PRECEDING to 1 PRECEDING, without sending a large group to a single task.
    Rows are range-partitioned by (partition_cols, order_cols) into blocks of similar size. The window runs within each
    block, and totals from earlier blocks are carried forward for groups that span several blocks.

    :param order_cols: columns that define a deterministic order within each group.
    :param sums: maps output column names to integer expressions to sum; 0 for a group's first row.
    :param maxima: maps output column names to expressions to take the maximum of; null for a group's first row.
    """
    aggregations = {name: ("sum", expr) for name, expr in (sums or {}).items()}
    aggregations |= {name: ("max", expr) for name, expr in (maxima or {}).items()}
    # Range boundaries are sampled, so checkpoint to ensure both downstream plans see the same blocks.
    blocks_df = checkpoint_dataframe(
        rows.repartitionByRange(*partition_cols, *order_cols).selectExpr(
            "*", "spark_partition_id() AS _block"
        )
    )
    blocks_df = blocks_df.selectExpr(
        "*", f"struct({', '.join(partition_cols) or '0'}) AS _group"
    )
    # Sorting on a leading numeric hash is much faster than comparing the group columns directly.
    partition_clause = "PARTITION BY xxhash64(_group), _group"

    frame_clause = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_totals_df = blocks_df.groupBy("_group", "_block").agg(
        *[
            F.expr(f"{agg_func}({expr}) AS {name}")
            for name, (agg_func, expr) in aggregations.items()
        ]
    )
    block_window = f"OVER ({partition_clause} ORDER BY _block {frame_clause})"
    carryover_df = block_totals_df.selectExpr(
        "_group",
        "_block",
        f"count(*) {block_window} AS _earlier_blocks",
        *[
            f"{agg_func}({name}) {block_window} AS _carried_{name}"
            for name, (agg_func, _) in aggregations.items()
        ],
    ).filter("_earlier_blocks > 0")

    # Only the first group in a block can continue from an earlier block, so at most one row per block is broadcast.
    joined_df = blocks_df.join(broadcast(carryover_df), ["_group", "_block"], "left")
    row_window = f"OVER ({partition_clause}, _block ORDER BY {', '.join(order_cols)} {frame_clause})"
    merge_templates = {
        "sum": "coalesce({}, 0) + coalesce({}, 0)",
        "max": "greatest({}, {})",
    }
    return joined_df.selectExpr(
        *rows.columns,
        *[
            merge_templates[agg_func].format(
                f"{agg_func}({expr}) {row_window}", f"_carried_{name}"
            )
            + f" AS {name}"
            for name, (agg_func, expr) in aggregations.items()
        ],
    )


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per join key, salting hot keys to avoid skew.

    Hot keys, at most two per shuffle partition, are detected in a single pass without a shuffle. Their rows
    are salted and the matching lookup rows are replicated for each salt; all other keys join normally.
    Adaptive query execution alone would not split this join when the lookup table is the direct output of
    an aggregation.

    :param rows: read twice, so preferably a scan or a checkpoint.
    :param spread_by: expression hashed to derive the salt. It should vary within a key, as a row id does.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cast_keys = (
        f"CAST({quoted(name)} AS {rows.schema[name].dataType.simpleString()})"
        for name in on
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    (hot_keys,) = (
        rows.selectExpr(f"{key_hash} AS key")
        .freqItems(["key"], max(0.5 / num_salts, MIN_HOT_KEY_FRACTION))
        .collect()[0]
    )
    is_hot = (
        f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_keys)})"
        if hot_keys
        else "false"
    )
    salted_df = rows.selectExpr(
        "*", f"IF({is_hot}, int(pmod(xxhash64({spread_by}), {num_salts})), 0) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def broadcast_or_skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Use a broadcast join if the measured size of ``lookup_df`` is small enough, otherwise ``skew_aware_join``.

    The columns of ``rows`` come first in the result, in their original order.

    :param lookup_df: read twice, so preferably a scan or a checkpoint.
    """
    (size_bytes,) = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    if size_bytes <= BROADCAST_BYTES:
        joined_df = rows.join(broadcast(lookup_df), list(on), how)
    else:
        joined_df = skew_aware_join(rows, lookup_df.hint("merge"), on, INPUT_SPLIT, how)
    return joined_df.select(
        *map(quoted, dict.fromkeys([*rows.columns, *joined_df.columns]))
    )
