"""Tests for bucketed joins that split skewed keys, compared with a regular Spark join."""

import pytest
from pyspark.sql.functions import lit, posexplode, spark_partition_id

from lakeferry import Buckets, Lake, join_in_buckets, unload_table
from lakeferry.operators.bucket_joins import find_skewed_keys
from tests.support import TABLE, NON_DEFAULT_CONF, to_multiset, physical_plan, settings


def side(spark, key_counts: dict, first_key: int, value_column: str):
    """Build a join input with keys repeated per ``key_counts`` (including duplicate rows), plus 40 unique keys."""
    keys = [key for key, count in key_counts.items() for _ in range(count)] + list(
        map(str, range(first_key, first_key + 40))
    )
    exploded_df = spark.range(1).select(posexplode(lit(keys)))
    return exploded_df.selectExpr(f"pos % 3 AS {value_column}", "col AS lane")


def unload_bucketed_tables(lake, left_df, right_df, count=4):
    return [
        unload_table(df, name, lake, buckets=Buckets(df.columns[1], count)).table
        for df, name in ((left_df, TABLE), (right_df, "shop.other"))
    ]


@pytest.fixture(scope="module")
def lanes(spark, tmp_path_factory):
    """Return two bucketed tables with matched and unmatched join keys skewed on the left, right or both sides."""
    left_df = side(
        spark,
        {"both": 70, "it's ${left}": 70, "": 2, "only left": 70, None: 9},
        0,
        "weight",
    )
    right_df = side(
        spark,
        {"both": 70, "it's ${left}": 2, "": 70, "only right": 70, None: 9},
        20,
        "price",
    )
    return unload_bucketed_tables(
        Lake(spark, str(tmp_path_factory.mktemp("lake"))), left_df, right_df
    )


def test_finds_skewed_keys_and_split_counts(lanes):
    split_counts = {
        key.value: (key.left_parts, key.right_parts) for key in find_skewed_keys(*lanes)
    }
    assert split_counts == {
        "both": (2, 2),
        "it's ${left}": (2, 1),
        "": (1, 2),
        "only left": (2, 0),
        "only right": (0, 2),
    }


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_skew_join_matches_regular_join(lanes, how):
    joined_df = join_in_buckets(
        *lanes, ("lanes_left", "lanes_right"), how, split_frequent=True
    )
    expected_df = lanes[0].read().join(lanes[1].read(), "lane", how)
    assert joined_df.dtypes == expected_df.dtypes and to_multiset(
        joined_df
    ) == to_multiset(expected_df)


def test_skewed_key_is_split_without_shuffling_other_keys(spark, lake):
    # The skewed timestamp falls in the ambiguous DST fall-back hour of the non-default time zone.
    timestamp_template = "timestamp_seconds(1762075800 + {})"
    left_df = spark.range(9000).selectExpr(
        "id", f"{timestamp_template.format('IF(id % 3 = 0, 0, id)')} AS booked_at"
    )
    right_df = spark.range(900).selectExpr(
        "id AS other_id", f"{timestamp_template.format('id')} AS seen_at"
    )
    tables = unload_bucketed_tables(lake, left_df, right_df, count=16)
    names = ("instants_left", "instants_right")
    large_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "31",
    }
    with settings(spark, NON_DEFAULT_CONF | large_join_conf):
        unsplit_df, split_df = (
            join_in_buckets(*tables, names, "left", split_frequent=flag)
            for flag in (False, True)
        )
        assert to_multiset(split_df) == to_multiset(unsplit_df)
        max_partition_sizes = [
            max(to_multiset(df.select(spark_partition_id())).values())
            for df in (unsplit_df, split_df)
        ]
        assert max_partition_sizes[0] > 3000 and max_partition_sizes[1] < 1000
        shuffles = [
            line
            for line in physical_plan(split_df).splitlines()
            if "Exchange hashpartitioning" in line
        ]
        assert len(shuffles) == 2 and all("_join_cell" in line for line in shuffles)


def test_outer_join_preserves_rows_when_one_side_is_empty(spark, lake):
    df = spark.range(20).selectExpr("id", "id % 2 AS key")
    tables = unload_bucketed_tables(lake, df.filter("false"), df)
    assert (
        join_in_buckets(
            *tables, ("empty_left", "filled_right"), "full", split_frequent=True
        ).count()
        == 20
    )
