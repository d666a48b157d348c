"""Tests for multi-index filters, compared with a full scan, and for index cleanup after row erasure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeferry import FileIndex, Lake, RequestRejected, unload_table
from lakeferry.functions.frames import create_report_df
from lakeferry.operators.maintenance import erase_rows
from tests.support import TABLE


def tiles(spark):
    """Build 16 partitions forming a 4x4 grid over x and y. Column y is partly null in one and all null in another."""
    return spark.range(1600, numPartitions=16).selectExpr(
        "id",
        "id div 400 * 10 + id % 10 AS x",
        "IF(id >= 1500 OR id < 5, NULL, id div 100 % 4 * 10 + id div 10 % 10) AS y",
    )


@pytest.fixture(scope="module")
def indexes(spark, tmp_path_factory):
    """Return stale indexes on x and y that still list overwritten files and are missing the latest file."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    for _ in range(2):
        table = unload_table(tiles(spark), TABLE, lake, mode="overwrite").table
        file_indexes = [FileIndex(table, column) for column in "xy"]
        for index in file_indexes:
            index.refresh()
    unload_table(tiles(spark).filter("id % 7 = 0").coalesce(1), TABLE, lake)
    return file_indexes


FILTERS = {
    "box": (
        lambda x, y: x.between("10", "24") & y.between(None, "19"),
        lambda x, y: 10 <= x <= 24 and y in range(20),
    ),
    "either": (
        lambda x, y: x.among(["3", "99"]) | y.is_null(),
        lambda x, y: x == 3 or y is None,
    ),
    "overlapping": (
        lambda x, y: x.between("0", "19") | x.between("10", "29"),
        lambda x, y: x < 30,
    ),
    "outside": (lambda x, y: ~y.between("0", "14"), lambda x, y: y not in range(15)),
    "nested": (
        lambda x, y: ~(x.between("20", None) & ~y.is_null()) & ~x.among([]),
        lambda x, y: x < 20 or y is None,
    ),
    "backwards": (lambda x, y: x.between("30", "9"), lambda x, y: False),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filter_matches_full_scan_and_reads_only_required_files(indexes, name):
    build_filter, predicate = FILTERS[name]
    query = build_filter(*indexes)
    files = {
        file: pq.read_table(Path(query.table.path, file)).to_pylist()
        for file in query.table.data_files()
    }
    matches = {
        file: [row["id"] for row in rows if predicate(row["x"], row["y"])]
        for file, rows in files.items()
    }
    (unindexed_file,) = (file for file, rows in files.items() if len(rows) != 100)

    find_result = query.find()
    count_result = query.count()
    assert sorted(row.id for row in find_result.rows.collect()) == sorted(
        sum(matches.values(), [])
    )
    assert set(find_result.files) == {file for file in files if matches[file]} | {
        unindexed_file
    }
    assert (
        count_result.rows == sum(map(len, matches.values()))
        and count_result.total_files == 17
    )
    assert set(count_result.files) == {
        file for file in files if 0 < len(matches[file]) < 100
    } | {unindexed_file}


def test_counts_single_value_files_from_index_and_rejects_invalid_filter_usage(
    spark, lake, indexes
):
    df = spark.range(30, numPartitions=3).selectExpr(
        "id", "IF(id = 10, NULL, IF(id < 25, 'a', 'b')) AS lane"
    )
    index = FileIndex(unload_table(df, TABLE, lake, file_format="csv").table, "lane")
    index.refresh()
    count_result = index.among(["a"]).count()
    assert (count_result.rows, len(count_result.files)) == (24, 2)
    with pytest.raises(RequestRejected):
        index.is_null() & indexes[0].is_null()
    with pytest.raises(TypeError):
        bool(index.is_null())


def test_erased_values_are_purged_from_index_files(spark, lake):
    table = unload_table(tiles(spark).coalesce(2), TABLE, lake).table
    index = FileIndex(table, "id")
    index.refresh()
    erase_rows(table, create_report_df(spark, [(0,), (1599,)], "id bigint"))
    assert not any(
        pq.read_metadata(file).num_rows
        for file in Path(table.control, "indexes").rglob("part-*.parquet")
    )
    assert index.refresh() and index.between(None, None).count().rows == 1598
    assert [row.id for row in index.find(["0", "1"]).rows.collect()] == [1]
