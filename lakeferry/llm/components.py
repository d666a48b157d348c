"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, xxhash64

from lakeferry.llm.steps import Steps


def connected_components(links: DataFrame, steps: Steps) -> DataFrame:
    """``node`` and ``component``, the least node reachable from it, for every linked node but those least ones.

    A chain of n nodes takes about log n passes. Each pass is stored, and no task gathers a node's neighbours.

    :param links: two columns of ids.
    """
    one, other = links.columns
    edges = links.select(
        greatest(one, other).alias("high"), F.least(one, other).alias("low")
    )
    edges = steps.store(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = steps.store(_large_star(steps.store(_small_star(edges))))
    return edges.selectExpr("high AS node", "low AS component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    # Grouped by node alone, this would share a stage with the join after it, whose hot keys could then not be split.
    least = edges.groupBy(xxhash64("high"), "high").agg(F.min("low").alias("least"))
    return least.selectExpr("high AS node", "least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the least of them."""
    joined = edges.join(_get_min_neighbours(edges), col("high") == col("node"))
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its least one."""
    joined = edges.join(_get_min_neighbours(edges), col("low") == col("node"), "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether each node that has a smaller neighbour has no other."""
    ends = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        ends.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .count()
        == 0
    )
