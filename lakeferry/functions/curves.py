"""Hilbert curve ordering for clustering rows on multiple columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit

from lakeferry.storage.shared import checkpoint_dataframe

# With more dimensions, a typical number of files yields too few splits per dimension to be useful.
MAX_DIMENSIONS = 4
MAX_RANK_BITS = 12
SAMPLES_PER_RANK = 32


def with_ranks(
    df: DataFrame, expressions: dict[str, str], bits: int, row_count: int
) -> DataFrame:
    """Add a quantile rank column, from 0 to ``2**bits - 1``, for each expression. Nulls rank lowest.

    Ranks are evenly distributed regardless of data type or skew, and equal values get the same rank. Boundaries are
    estimated from about ``SAMPLES_PER_RANK`` sampled rows per rank. Ranks are assigned by a binary search that runs
    in generated code.
    """
    num_ranks = 1 << bits
    sample_df = df.sample(
        min(SAMPLES_PER_RANK * num_ranks / max(row_count, 1), 1.0), seed=0
    )
    sorted_df = sample_df.agg(
        *(
            expr(f"sort_array(collect_list(array({sql}))) AS {name}")
            for name, sql in expressions.items()
        )
    )
    bounds_template = "transform(sequence(1L, {1} - 1), rank -> get({0}, int(rank * size({0}) div {1}))[0]) AS {0}"
    bounds_df = checkpoint_dataframe(
        sorted_df.selectExpr(
            *(bounds_template.format(name, num_ranks) for name in expressions)
        )
    )
    bounds_by_col = {name: bounds_df.select(name).scalar() for name in expressions}

    df = df.withColumns(dict.fromkeys(expressions, lit(0)))
    for step in (1 << bit for bit in reversed(range(bits))):
        is_above = {
            name: coalesce(
                get(bounds_by_col[name], col(name) + (step - 1)) < expr(sql),
                expr(sql).isNotNull(),
            )
            for name, sql in expressions.items()
        }
        df = df.withColumns(
            {
                name: col(name) + step * is_above[name].cast("int")
                for name in expressions
            }
        )
    return df


def with_hilbert_index(
    df: DataFrame, coordinate_cols: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Add each row's Hilbert index on a grid with ``2**bits`` cells per dimension.

    Unlike Z-order, consecutive cells are always adjacent, so a contiguous index range never jumps to distant values.
    """
    dimensions = len(coordinate_cols)
    state_col = f"{output_col}_turn"
    digit_mask = (1 << dimensions) - 1
    transitions_sql = f"array({', '.join(map(str, curve_turns(dimensions)))})"
    df = df.withColumns({output_col: lit(0).cast("long"), state_col: lit(0)})
    next_index = expr(f"({output_col} << {dimensions}) | ({state_col} & {digit_mask})")
    for bit in reversed(range(bits)):
        corner_sql = " + ".join(
            f"getbit({column}, {bit}) * {1 << axis}"
            for axis, column in enumerate(coordinate_cols)
        )
        df = df.withColumns(
            {
                output_col: next_index,
                state_col: expr(
                    f"{transitions_sql}[int(({state_col} & ~{digit_mask}) + {corner_sql})]"
                ),
            }
        )
    return df.withColumn(output_col, next_index).drop(state_col)


@cache
def curve_turns(dimensions: int) -> list[int]:
    """Build the state transition table for the Hilbert curve (Hamilton, 2006).

    A state encodes the rotation and reflection of the current hypercube. Index ``state << dimensions | corner`` maps to
    ``next_state << dimensions | position``, where ``position`` is the corner's order along the curve in that hypercube.
    """
    num_corners = 1 << dimensions

    def gray_code(position: int) -> int:
        return position ^ position >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> dimensions - shift) % num_corners

    transitions = [0] * (dimensions * num_corners * num_corners)
    for state in range(dimensions * num_corners):
        axis, entry = divmod(state, num_corners)
        for position in range(num_corners):
            subcube_entry = gray_code((position - 1) & ~1) if position else 0
            odd_position = (position - 1) | 1
            subcube_axis = (
                (odd_position ^ odd_position + 1).bit_length() - 1 if position else 0
            )
            next_state = (axis + subcube_axis + 1) % dimensions * num_corners + (
                entry ^ rotate_left(subcube_entry, axis + 1)
            )
            transitions[
                state * num_corners
                + (entry ^ rotate_left(gray_code(position), axis + 1))
            ] = (next_state * num_corners + position)
    return transitions
