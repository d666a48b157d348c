"""Round-trip tests for the supported file formats."""

from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from lakeferry import RunFailed, SchemaUnfit, unload_table
from lakeferry.functions.frames import create_report_df
from lakeferry.lake.formats import CSV_FILE_SIZE_OPTIONS, read_files, write_files
from lakeferry.lake.layout import FORMATS
from tests.support import (
    TABLE,
    NON_DEFAULT_CONF,
    to_multiset,
    snapshot_files,
    settings,
    stock,
)

FLAT_SCHEMA = """
    b boolean, t tinyint, s smallint, i int, l bigint, f float, d double, n decimal(38,10), `odd.name` string,
    day date, instant timestamp, wall timestamp_ntz"""


def flat_rows(spark):
    def utc_datetime(*fields):
        return datetime(*fields, tzinfo=timezone.utc)

    rows = [
        (
            True,
            127,
            32767,
            2**31 - 1,
            2**63 - 1,
            3.4028234e38,
            1.7976931348623157e308,
            Decimal("9" * 28 + ".9999999999"),
            "x",
            date(9999, 12, 31),
            utc_datetime(2025, 11, 2, 9, 30, 0, 1),
            datetime(2025, 3, 9, 2, 30, 0, 999999),
        ),
        (
            False,
            -128,
            -32768,
            -(2**31),
            -(2**63),
            1.4e-45,
            5e-324,
            Decimal("-0.0000000001"),
            "",
            date(1, 1, 1),
            utc_datetime(1901, 1, 1),
            datetime(1, 1, 1),
        ),
        (
            None,
            0,
            0,
            0,
            0,
            float("nan"),
            float("-inf"),
            Decimal(0),
            None,
            None,
            None,
            None,
        ),
        (None,) * 12,
    ]
    return create_report_df(spark, rows, FLAT_SCHEMA)


@pytest.mark.parametrize("file_format", FORMATS)
def test_primitive_types_round_trip_across_time_zones(spark, lake, file_format):
    with settings(spark, NON_DEFAULT_CONF):
        table = unload_table(
            flat_rows(spark), TABLE, lake, file_format=file_format
        ).table
    assert table.read().schema == flat_rows(spark).schema
    assert to_multiset(table.read()) == to_multiset(flat_rows(spark))


def test_csv_round_trips_special_characters(spark, tmp_path):
    characters = ['"', "\\", ",", "\n", "\r", " ", "\t", "\x00", "#", "N", "😀"]
    strings = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(characters, repeat=length)
        ),
    ]
    df = create_report_df(
        spark, list(zip(strings, reversed(strings))), "first string, last string"
    )
    write_files(df, str(tmp_path / "out"), "csv")
    assert to_multiset(
        read_files(spark, str(tmp_path / "out"), "csv", df.schema)
    ) == to_multiset(df)


def test_csv_is_plain_text_without_header(spark, lake):
    table = unload_table(
        stock(spark).filter("entry_id < 3").coalesce(1), TABLE, lake, file_format="csv"
    ).table
    (file,) = Path(table.path).glob("*.csv")
    assert file.read_text().splitlines()[:2] == [
        "1,2025-03-01,5,,2025-03-01T20:00:00.000000",
        '2,2025-03-01,,"",2025-03-01T21:00:00.000000',
    ]


def test_reads_csv_written_with_spark_defaults(spark, lake):
    df = flat_rows(spark).select("l", "day", "instant").filter("l < 0")
    table = lake.table(TABLE, "csv")
    df.write.csv(table.path)
    assert to_multiset(table.read(schema=df.schema)) == to_multiset(df)


def test_forwards_writer_options(spark, lake):
    options = {"header": "true", "compression": "gzip"}
    table = unload_table(
        stock(spark), TABLE, lake, file_format="csv", options=options
    ).table
    assert any(name.endswith(".csv.gz") for name in snapshot_files(table.path))
    assert to_multiset(table.read(options=options)) == to_multiset(stock(spark))


def test_csv_rejects_lossy_writes(spark, lake):
    with pytest.raises(SchemaUnfit):
        unload_table(
            spark.sql("SELECT 1 AS id, map(1, 2) AS pairs"),
            TABLE,
            lake,
            file_format="csv",
        )
    with pytest.raises(RunFailed, match="one column"):
        unload_table(stock(spark).select("on_hand"), TABLE, lake, file_format="csv")
    assert not lake.files.exists(f"{lake.root}/shop")


def test_glob_characters_in_root_path_are_treated_literally(spark, tmp_path):
    table = unload_table(stock(spark), TABLE, str(tmp_path / "la ke[1]{a}%41")).table
    assert to_multiset(table.read(location="place").select("place")) == {
        ("shop/parquet/stock/",): 7
    }


def test_single_task_csv_write_respects_max_records_per_file(spark, lake, monkeypatch):
    monkeypatch.setitem(CSV_FILE_SIZE_OPTIONS, "maxRecordsPerFile", "3")
    assert unload_table(
        stock(spark).coalesce(1), TABLE, lake, file_format="csv"
    ).table.file_counts() == {"": 3}
