"""Tests for read-optimized layouts: file indexes, clustering and bucketing."""

import itertools
import math
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from lakeferry import (
    Buckets,
    FileIndex,
    RequestRejected,
    SchemaUnfit,
    backfill,
    cluster,
    join_in_buckets,
    unload_partition,
    unload_table,
)
from lakeferry.functions.curves import with_hilbert_index
from lakeferry.functions.frames import create_report_df
from lakeferry.operators.clustering import candidate_files
from lakeferry.operators.maintenance import compact, erase_rows
from lakeferry.plans import layouts
from tests.support import (
    TABLE,
    NON_DEFAULT_CONF,
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    inject_failure_once,
    snapshot_files,
    physical_plan,
    settings,
    stock,
)


def make_orders_df(spark, start=0, end=6000):
    """Build orders with IDs scattered across files, a third of the rows in one depot, and lanes that need escaping."""
    return spark.range(start, end, numPartitions=3).selectExpr(
        "IF(id % 97 = 0, NULL, id * 7919 % 100003) AS order_id",
        "IF(id % 3 = 0, 7, nullif(pmod(xxhash64(id), 30), 0)) AS depot_id",
        "'a b+%/é[' || id % 11 AS lane",
        "timestamp_micros(1741487400000000 + id * 1000001) AS booked_at",
    )


def read_values_per_file(table, column):
    return [
        pq.ParquetFile(Path(table.path, file)).read([column])[column].to_pylist()
        for file in table.data_files()
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_index_lookup_matches_full_scan_and_reads_only_matching_files(
    spark, lake, file_format
):
    table = backfill(
        make_orders_df(spark, 0, 3000), TABLE, lake, key="lane", file_format=file_format
    ).table
    index = FileIndex(table, "order_id")
    lookup_ids = [7919, 4000 * 7919 % 100003, 2, -1]

    def count_scanned_files() -> int:
        result = index.find(list(map(str, lookup_ids)))
        assert (
            to_multiset(result.rows)
            == to_multiset(table.read().filter(col("order_id").isin(lookup_ids)))
            != {}
        )
        return len(result.files)

    initial_files = table.data_files()
    assert (
        index.refresh(files_per_step=6) == sorted(initial_files)
        and count_scanned_files() == 1
    )
    backfill(
        make_orders_df(spark, 3000), TABLE, lake, key="lane", file_format=file_format
    )
    assert count_scanned_files() == 1 + 11
    assert (
        set(index.refresh()) == set(table.data_files()) - set(initial_files)
        and count_scanned_files() == 2
    )
    backfill(
        make_orders_df(spark),
        TABLE,
        lake,
        key="lane",
        values=["a b+%/é[1"],
        file_format=file_format,
        mode="overwrite",
    )
    index.prune()
    assert count_scanned_files() == 2 and index.summaries().count() == 20


def test_index_has_no_false_negatives_and_skips_pruned_files(spark, lake):
    table = backfill(make_orders_df(spark), TABLE, lake, key="depot_id").table
    unload_partition(make_orders_df(spark), TABLE, lake, "99", key="depot_id")
    index = FileIndex(table, "order_id")
    assert len(index.find(["7919"]).files) == 30 == len(index.refresh())
    keys_df = (
        make_orders_df(spark)
        .filter("depot_id IN (7, 8)")
        .selectExpr("int(order_id) AS order_id")
    )
    result = index.find_all(keys_df)
    assert to_multiset(result.rows.select("order_id")) == to_multiset(keys_df.dropna())
    assert len(result.files) <= 2 + 27 * keys_df.count() / 10_000
    key_per_file_df = (
        table.read()
        .groupBy("depot_id")
        .agg(expr("min_by(order_id, hash(order_id)) AS order_id"))
    )
    assert (
        len(index.find_all(key_per_file_df).files) == 29 and index.find([]).files == []
    )

    matching_files = index.find(["7919"]).files
    for file in set(table.data_files()) - set(matching_files):
        Path(table.path, file).write_text("Deliberately corrupted for the test.")
    assert index.find(["07919"]).rows.count() == 1


def test_timestamp_point_and_range_lookups_are_time_zone_independent(spark, lake):
    table = unload_table(make_orders_df(spark), TABLE, lake, file_format="orc").table
    with settings(spark, NON_DEFAULT_CONF):
        index = FileIndex(table, "booked_at")
        index.refresh()
        point_result = index.find(["2025-03-09 02:30:01.000001"])
        range_result = index.find_between("2025-03-09 04:00", None)
        assert [
            (result.rows.count(), len(result.files))
            for result in (point_result, range_result)
        ] == [(1, 1), (600, 1)]
    with pytest.raises(RequestRejected):
        FileIndex(table, "absent")


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    columns = list("wxyz"[:dimensions])
    grid = list(itertools.product(range(1 << bits), repeat=dimensions))
    cells_df = create_report_df(
        spark, grid, ", ".join(f"{column} int" for column in columns)
    )
    path = sorted(
        with_hilbert_index(cells_df, columns, bits, "place")
        .select("place", *columns)
        .collect()
    )
    assert [cell.place for cell in path] == list(range(len(grid)))
    assert all(
        math.dist(cell[1:], next_cell[1:]) == 1
        for cell, next_cell in zip(path, path[1:])
    )


def test_clustering_enables_file_skipping_on_each_column_and_splits_hot_keys(
    spark, lake
):
    duplicates_df = (
        make_orders_df(spark, 3, 4)
        .withColumn("copy", expr("explode(sequence(1, 2000))"))
        .drop("copy")
    )
    orders_df = make_orders_df(spark).union(duplicates_df)
    table = unload_table(orders_df, TABLE, lake).table
    cluster(table, ["depot_id", "order_id"], file_rows=125)
    assert (
        to_multiset(table.read()) == to_multiset(orders_df)
        and table.read().dtypes == orders_df.dtypes
    )
    for column in ("depot_id", "order_id"):
        values_per_file = read_values_per_file(table, column)
        assert len(values_per_file) == 64 and max(map(len, values_per_file)) <= 250
        bounds = [
            (min(non_null), max(non_null))
            for values in values_per_file
            if (non_null := set(values) - {None})
        ]
        stats = candidate_files(table, column).collect()
        for value, _, candidates in stats:
            matches = (
                [None in values for values in values_per_file]
                if value is None
                else [low <= value <= high for low, high in bounds]
            )
            assert candidates == sum(matches)
        assert (
            sum(
                count * (candidates / 64 - count / 8000)
                for _, count, candidates in stats
            )
            / 8000
            < 0.25
        )


@pytest.mark.parametrize(
    "key, method, at",
    [(None, "touch", "emptied"), ("depot_id", "move", "stock/depot_id_key=8/")],
)
def test_interrupted_clustering_is_recovered_by_next_run(
    spark, lake, monkeypatch, key, method, at
):
    orders_df = make_orders_df(spark).filter("depot_id IN (7, 8, 9)")
    table = (
        backfill(orders_df, TABLE, lake, key=key)
        if key
        else unload_table(orders_df, TABLE, lake, file_format="csv")
    ).table
    expected_rows = to_multiset(table.read())
    untouched_files = snapshot_files(f"{table.path}/depot_id_key=9")
    inject_failure_once(
        monkeypatch, method, lambda *paths: at in paths[-1], SimulatedCrash()
    )
    with pytest.raises(SimulatedCrash):
        cluster(
            table,
            ["lane", "booked_at", "order_id"],
            file_rows=300,
            partitions=["7", "8"],
        )
    compact(table, max_file_rows=450)
    assert (
        to_multiset(table.read()) == expected_rows
        and snapshot_files(f"{table.path}/depot_id_key=9") == untouched_files
    )
    assert len(table.data_files()) >= 8


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_clustered_stock_meets_file_and_scan_overhead_limits(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = layouts.clustered_stock(spark, data_dir).checkpoint()
    assert_matches_sql(
        result_df.select(result_df.columns[:4]), layouts.STOCK_PER_VALUE_SQL, data_dir
    )
    for column in layouts.FILTER_COLUMNS:
        stats = result_df.filter(col("key_column") == column).collect()
        total_rows = sum(row.row_count for row in stats)
        assert all(
            row.total_files <= 64
            and row.largest_file_rows <= math.ceil(total_rows / 32)
            for row in stats
        )
        fractions = [
            (row.row_count / total_rows, row.candidate_files / row.total_files)
            for row in stats
        ]
        assert (
            sum(
                row_fraction * (file_fraction - row_fraction)
                for row_fraction, file_fraction in fractions
            )
            <= 0.25
        )


def test_bucketing_is_preserved_across_jobs_and_joins_without_shuffle(spark, lake):
    left_df = make_orders_df(spark, 0, 900)
    right_df = make_orders_df(spark, 0, 500).selectExpr(
        "order_id AS id", "lane AS other"
    )
    left_table = unload_table(
        left_df.filter("depot_id = 7"), TABLE, lake, buckets=Buckets("order_id", 5)
    ).table
    right_table = unload_table(
        right_df, "shop.other", lake, file_format="orc", buckets=Buckets("id", 5)
    ).table
    table_names = ("bucketed_left", "bucketed_right")

    def assert_bucketed_join(expected_left_df) -> None:
        joined_df = join_in_buckets(left_table, right_table, table_names, "full")
        assert to_multiset(joined_df) == to_multiset(
            expected_left_df.join(right_df, expr("order_id = id"), "full")
        )
        assert "Exchange" not in physical_plan(joined_df)
        assert all(
            values == sorted(values, key=lambda order_id: order_id or -1)
            for values in read_values_per_file(left_table, "order_id")
        )

    files_before = snapshot_files(left_table.path)
    unload_table(left_df.filter("depot_id IS DISTINCT FROM 7"), TABLE, lake)
    assert files_before.items() < snapshot_files(left_table.path).items()
    assert_bucketed_join(left_df)
    assert (
        compact(left_table) == [""]
        and len(left_table.data_files()) == 5
        and compact(left_table) == []
    )
    erase_rows(left_table, create_report_df(spark, [(8,)], "depot_id bigint"))
    assert_bucketed_join(left_df.filter("depot_id IS DISTINCT FROM 8"))

    unload_table(left_df, TABLE, lake, mode="overwrite", buckets=Buckets("order_id", 3))
    with pytest.raises(RequestRejected, match="as many buckets"):
        join_in_buckets(left_table, right_table, table_names)
    unload_table(
        right_df,
        "shop.other",
        lake,
        file_format="orc",
        mode="overwrite",
        buckets=Buckets("id", 3),
    )
    assert_bucketed_join(left_df)
    assert not [
        table.name
        for table in spark.catalog.listTables()
        if table.name.startswith("buckets_")
    ]


def test_hot_bucket_is_split_across_tasks_and_incompatible_layouts_are_rejected(
    spark, lake
):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        table = unload_table(
            make_orders_df(spark).filter("depot_id = 7"),
            TABLE,
            lake,
            buckets=Buckets("depot_id", 4),
        ).table
    bucket_ids = [re.search(r"_(\d+)\.c", file)[1] for file in table.data_files()]
    assert len(bucket_ids) > 1 and len(set(bucket_ids)) == 1
    with pytest.raises(SchemaUnfit):
        unload_table(make_orders_df(spark), TABLE, lake, buckets=Buckets("depot_id", 8))
    for rejected_job in (
        lambda: cluster(table, ["order_id"]),
        lambda: unload_table(stock(spark), TABLE, lake),
        lambda: unload_partition(
            stock(spark),
            "shop.other",
            lake,
            "2025-03-01",
            buckets=Buckets("entry_id", 4),
        ),
    ):
        with pytest.raises(RequestRejected):
            rejected_job()
