"""Trace retries and resubmissions back to their original run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from lakeferry.functions.skew import skew_aware_join
from lakeferry.storage.shared import checkpoint_dataframe

_SUCCEEDED_PREDICATE = "state = 'SUCCEEDED'"


def rerun_chains(runs: DataFrame) -> DataFrame:
    """Return each run's ``root_run_id`` and ``depth``, the size of its chain, and whether any run in it succeeded.

    A run's parent is its ``previous_run_id`` if that run exists and started earlier, which rules out cycles.
    Roots are found by pointer jumping: each iteration links a run to its ancestor's ancestor, so a chain of n
    runs takes about log2(n) iterations. Only runs with a parent are processed, each iteration checkpoints only
    the links it updated, and the joins are salted because many runs may share a parent or a root.
    """
    updated_df, has_unresolved = _checkpoint_links(_build_parent_links(runs))
    links_df = updated_df
    while has_unresolved:
        resolved_df = links_df.filter("settled")
        updated_df, has_unresolved = _checkpoint_links(
            _advance_ancestors(updated_df.filter("NOT settled"), links_df)
        )
        links_df = resolved_df.union(updated_df)

    descendant_stats_df = links_df.groupBy(col("ancestor").alias("run_id")).agg(
        expr("count(*) AS descendants"), expr("bool_or(succeeded) AS any_succeeded")
    )
    roots_df = runs.join(links_df, "run_id", "left_anti").join(
        descendant_stats_df, "run_id", "left"
    )
    chains_df = roots_df.selectExpr(
        "run_id AS root_run_id",
        "1 + coalesce(descendants, 0) AS chain_runs",
        f"{_SUCCEEDED_PREDICATE} OR coalesce(any_succeeded, false) AS chain_succeeded",
    )
    reruns_df = links_df.selectExpr("run_id", "ancestor AS root_run_id", "depth")
    root_runs_df = chains_df.selectExpr(
        "root_run_id AS run_id",
        "root_run_id",
        "0 AS depth",
        "chain_runs",
        "chain_succeeded",
    )
    return root_runs_df.unionByName(
        skew_aware_join(
            reruns_df,
            chains_df.filter("chain_runs > 1"),
            ["root_run_id"],
            spread_by="run_id",
        )
    )


def _build_parent_links(runs: DataFrame) -> DataFrame:
    """Return one link per run that has a parent. A link is ``settled`` once its ancestor is known to be a root."""
    children_df = runs.filter("previous_run_id IS NOT NULL").selectExpr(
        "run_id",
        "started_at",
        "previous_run_id AS ancestor",
        f"{_SUCCEEDED_PREDICATE} AS succeeded",
    )
    parents_df = runs.selectExpr(
        "run_id AS ancestor",
        "started_at AS ancestor_started_at",
        "previous_run_id IS NULL AS settled",
    )
    return (
        skew_aware_join(
            children_df, parents_df, ["ancestor"], spread_by="run_id", how="inner"
        )
        .filter(
            "ancestor_started_at < started_at OR (ancestor_started_at = started_at AND ancestor < run_id)"
        )
        .selectExpr("run_id", "ancestor", "1 AS depth", "settled", "succeeded")
    )


def _advance_ancestors(unresolved_df: DataFrame, links_df: DataFrame) -> DataFrame:
    next_links_df = links_df.selectExpr(
        "run_id AS ancestor",
        "ancestor AS next_ancestor",
        "depth AS next_depth",
        "settled AS next_settled",
    )
    return skew_aware_join(
        unresolved_df, next_links_df, ["ancestor"], spread_by="run_id"
    ).selectExpr(
        "run_id",
        "coalesce(next_ancestor, ancestor) AS ancestor",
        "depth + coalesce(next_depth, 0) AS depth",
        "coalesce(next_settled, true) AS settled",
        "succeeded",
    )


def _checkpoint_links(links_df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint the links and return them with a flag, observed in the same pass, for whether any are unresolved."""
    observation = Observation()
    checkpointed_df = checkpoint_dataframe(
        links_df.observe(observation, expr("count_if(NOT settled) AS open"))
    )
    return checkpointed_df, observation.get["open"] > 0
