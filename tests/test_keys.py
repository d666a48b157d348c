"""Tests that Python and Spark produce the same canonical string and directory name for a partition value."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry import RequestRejected
from lakeferry.functions.frames import create_report_df
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.layout import (
    parse_partition_directory,
    partition_directory,
    partition_directory_sql,
)
from tests.support import NON_DEFAULT_CONF, directories, settings

# Each case is (data type, user input, equivalent Spark SQL literal, canonical string).
KEY_FORMAT_CASES = [
    (DateType(), "2025/3/1", "DATE '2025-03-01'", "2025-03-01"),
    (DateType(), "0001-01-01", "DATE '0001-01-01'", "0001-01-01"),
    (ShortType(), "+002", "2S", "2"),
    (
        LongType(),
        "-9223372036854775808",
        "-9223372036854775808L",
        "-9223372036854775808",
    ),
    (BooleanType(), "T", "true", "true"),
    (DecimalType(12, 2), "01234.500", "CAST(1234.5 AS DECIMAL(12, 2))", "1234.50"),
    (DecimalType(38, 9), "-0", "CAST(0 AS DECIMAL(38, 9))", "0.000000000"),
    (DecimalType(38, 0), "9" * 38, f"{'9' * 38}BD", "9" * 38),
    (
        TimestampNTZType(),
        "2025-03-03 00:00:00",
        "TIMESTAMP_NTZ '2025-03-03'",
        "2025-03-03",
    ),
    (
        TimestampNTZType(),
        "2025-03-09T2:30",
        "TIMESTAMP_NTZ '2025-03-09 02:30'",
        "2025-03-09 02:30:00",
    ),
    (
        TimestampType(),
        "2025-11-02 09:30:10.500",
        "TIMESTAMP '2025-11-02 09:30:10.5Z'",
        "2025-11-02 09:30:10.5",
    ),
    (TimestampType(), "2025-03-03", "TIMESTAMP '2025-03-03 00:00:00Z'", "2025-03-03"),
    (StringType(), " 007\\'", r"' 007\\\''", " 007\\'"),
]


@pytest.mark.parametrize("data_type, typed, literal, spelling", KEY_FORMAT_CASES)
def test_python_and_spark_format_and_filter_keys_consistently(
    spark, data_type, typed, literal, spelling
):
    key = KeyColumn("k", data_type)
    assert key.spell(typed) == spelling
    with settings(spark, NON_DEFAULT_CONF):
        df = spark.sql(f"VALUES ({literal}), (NULL) AS t(k)")
        assert [
            row[0]
            for row in df.filter(key.among([typed]))
            .selectExpr(key.spelling_sql())
            .collect()
        ] == [spelling]


@pytest.mark.parametrize(
    "data_type, text",
    [
        (DateType(), "2025-02-29"),
        (DateType(), "2025"),
        (DateType(), "2025-03-01 junk"),
        (DateType(), "2025-03-01\n"),
        (ShortType(), "32768"),
        (IntegerType(), "1.0"),
        (IntegerType(), "1_0"),
        (IntegerType(), "١"),
        (DecimalType(4, 2), "1.234"),
        (DecimalType(4, 2), "100"),
        (BooleanType(), "maybe"),
        (TimestampNTZType(), "2025-03-01 24:00"),
        (TimestampNTZType(), "2025-03-01 00:00:00.0000001"),
        (StringType(), ""),
    ],
)
def test_rejects_invalid_value_for_key_type(data_type, text):
    with pytest.raises(RequestRejected):
        KeyColumn("k", data_type).spell(text)


@pytest.mark.parametrize("data_type", [DoubleType(), ArrayType(IntegerType())])
def test_rejects_floating_point_and_nested_key_columns(data_type):
    with pytest.raises(RequestRejected):
        KeyColumn.of(StructType([StructField("k", data_type)]), "k")


@given(st.text(min_size=1))
def test_partition_directory_is_single_path_segment_and_round_trips(value):
    name = partition_directory("day", value)
    assert "/" not in name and parse_partition_directory(name) == ("day", value)


def test_partition_directory_names_match_spark(spark, tmp_path):
    values = [
        "".join(map(chr, range(start, start + 16))) for start in range(1, 144, 16)
    ] + ["港口😀"]
    df = create_report_df(
        spark, [(1, value) for value in values], "id int, k_key string"
    )
    df.write.partitionBy("k_key").parquet(str(tmp_path / "out"))
    names = [partition_directory("k", value) for value in values]
    assert directories(str(tmp_path / "out")) == sorted(names)
    assert [
        row[0]
        for row in df.selectExpr(partition_directory_sql("'k'", "k_key")).collect()
    ] == names
