"""Tests for incremental reclustering as rows are appended."""

import pytest

from lakeferry import RequestRejected, backfill, cluster, recluster, unload_table
from lakeferry.cli import main
from lakeferry.operators.clustering import unclustered_rows
from tests.support import TABLE, to_multiset, snapshot_files

CLUSTER_COLUMNS = ["x", "y"]


def points(spark, rows_per_day: dict[int, int]):
    when_clauses = " ".join(
        f"WHEN {day} THEN {count}" for day, count in rows_per_day.items()
    )
    df = spark.range(1000).selectExpr(
        "id div 200 AS day", "id * 7 % 31 AS x", "nullif(id % 13, 0) AS y", "id"
    )
    return df.filter(f"id % 200 < CASE day {when_clauses} END")


def test_recluster_rewrites_only_partitions_above_unclustered_threshold(spark, lake):
    table = backfill(points(spark, {0: 90, 1: 90, 2: 90}), TABLE, lake, key="day").table
    cluster(table, CLUSTER_COLUMNS, file_rows=30)
    backfill(points(spark, {1: 10, 2: 11, 3: 1}), TABLE, lake, key="day")
    assert set(to_multiset(unclustered_rows(table, CLUSTER_COLUMNS))) == {
        ("1", 10, 100),
        ("2", 11, 101),
        ("3", 1, 1),
    }
    assert (
        unclustered_rows(table, ["x", "id"])
        .filter("unclustered_rows = row_count")
        .count()
        == 4
    )

    expected_rows = to_multiset(table.read())
    untouched_files = [snapshot_files(table.partition_path("day", day)) for day in "01"]
    assert recluster(table, CLUSTER_COLUMNS[::-1], file_rows=30) == ["2", "3"]
    assert (
        to_multiset(table.read()) == expected_rows
        and [snapshot_files(table.partition_path("day", day)) for day in "01"]
        == untouched_files
    )
    assert recluster(table, CLUSTER_COLUMNS) == []
    assert set(to_multiset(unclustered_rows(table, CLUSTER_COLUMNS))) == {
        ("1", 10, 100)
    }
    with pytest.raises(RequestRejected):
        recluster(table, CLUSTER_COLUMNS, max_unclustered=1)


def test_recluster_rewrites_unpartitioned_table_when_appends_exceed_threshold(
    spark, lake, capsys
):
    command = [
        "recluster",
        TABLE,
        "--root",
        lake.root,
        "--by",
        *CLUSTER_COLUMNS,
        "--max-unclustered",
        "0.25",
    ]
    for row_count, expected_rewrites in ((0, 0), (90, 1), (20, 0), (20, 1)):
        table = unload_table(points(spark, {0: row_count}), TABLE, lake).table
        assert (
            main(command) == 0
            and f"rewrote {expected_rewrites} directories" in capsys.readouterr().out
        )
    assert len(table.data_files()) == 1 and table.read().count() == 130
