"""Tests for database reads, using Spark's bundled Derby in memory so that no server is needed."""

import uuid

import pytest

from lakeferry import (
    ConnectorSource,
    unload_partition,
    unload_table,
)
from lakeferry.functions.frames import create_report_df
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.layout import TableName
from tests.support import TABLE, to_multiset, ids, physical_plan

NAME = TableName.parse(TABLE)


def create_test_database(df, column_types=None) -> str:
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    df.write.jdbc(
        url,
        TABLE,
        properties={"createTableColumnTypes": column_types} if column_types else {},
    )
    return url


def sizes(df) -> list[int]:
    return [
        row[1]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def test_connector_pushes_down_predicate_and_rechecks_results(spark, lake):
    lanes_df = create_report_df(
        spark, [(1, "north"), (2, "north "), (3, "south")], "entry_id int, lane string"
    )
    source = ConnectorSource(
        spark, "jdbc", {"url": create_test_database(lanes_df, "lane VARCHAR(20)")}
    )
    assert ids(
        unload_partition(source, TABLE, lake, "north", key="lane").table.read()
    ) == [1]
    assert ids(unload_table(source, TABLE, lake, mode="overwrite").table.read()) == [
        1,
        2,
        3,
    ]
    with source.open(NAME) as table:
        assert "*EqualTo(lane,north)" in physical_plan(
            table.rows(KeyColumn.of(table.schema, "lane").among(["north"]))
        )
