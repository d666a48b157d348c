"""Tests that skew-aware windows and joins match the standard ones and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from lakeferry.functions.skew import skew_aware_join, with_preceding_aggregates
from lakeferry.operators.merge import get_latest_rows
from tests.support import to_multiset, physical_plan, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def hot_rows(spark):
    """Build a skewed DataFrame where half the rows have key 0, an eighth have a null key, and most tie on ``at``."""
    return spark.range(6000, numPartitions=6).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 8 = 1 THEN NULL ELSE id % 301 END AS key",
        "IF(id % 5 = 0, id % 13, 7) AS at",
        "nullif(pmod(hash(id), 1000) - 500, 3 * (id % 2)) AS amount",
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("group", [["key"], []])
def test_preceding_aggregates_match_standard_window(spark, group):
    partition_clause = "PARTITION BY key" if group else ""
    over_clause = f"OVER ({partition_clause} ORDER BY at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = hot_rows(spark).selectExpr(
        "*", f"coalesce(sum(amount) {over_clause}, 0)", f"max(amount) {over_clause}"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        result_df = with_preceding_aggregates(
            hot_rows(spark),
            group,
            ["at", "id"],
            sums={"sum": "amount"},
            maxima={"max": "amount"},
        )
        assert to_multiset(result_df) == to_multiset(expected_df)
        assert (
            get_max_partition_fraction(
                result_df.filter("sum IS NOT NULL OR max IS NULL OR sum + max > 0")
            )
            < 0.3
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    lookup_df = spark.range(0, 200).selectExpr("id AS key", "string(id) AS name")
    with settings(spark, MANY_PARTITIONS_CONF):
        result_df = skew_aware_join(
            hot_rows(spark), lookup_df, ["key"], spread_by="id", how=how
        )
        assert to_multiset(result_df) == to_multiset(
            hot_rows(spark).join(lookup_df, "key", how)
        )
        assert get_max_partition_fraction(result_df) < 0.3


def test_skew_aware_join_matches_hot_key_across_integer_types(spark):
    skewed_df = hot_rows(spark).selectExpr("id", "int(key) AS key")
    lookup_df = spark.range(200).selectExpr("id AS key")
    with settings(spark, MANY_PARTITIONS_CONF):
        assert to_multiset(
            skew_aware_join(skewed_df, lookup_df, ["key"], spread_by="id", how="inner")
        ) == to_multiset(skewed_df.join(lookup_df, "key"))


def test_get_latest_rows_applies_group_limit_before_shuffle(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        post_shuffle_plan, pre_shuffle_plan = physical_plan(
            get_latest_rows(hot_rows(spark), ["key"], ["at", "id"])
        ).split("Exchange")
    assert (
        "WindowGroupLimit" in post_shuffle_plan
        and "WindowGroupLimit" in pre_shuffle_plan
    )
