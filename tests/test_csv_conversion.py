"""Tests for CSV line conversion. The malformed lines are synthetic."""

from pyspark.sql.types import StructType

from lakeferry.functions.frames import create_report_df
from lakeferry.lake.formats import write_files
from lakeferry.operators.csv_conversion import convert_lines, parse_lines
from tests.support import TABLE, to_multiset, get_run_states
from tests.test_formats import flat_rows

LINE_SCHEMA = "file_key string, line_no bigint, line_text string"


def make_lines_df(spark, lines):
    return create_report_df(
        spark, [("file", n, line) for n, line in enumerate(lines, start=1)], LINE_SCHEMA
    )


def test_lake_csv_round_trips_all_scalar_types(spark, tmp_path):
    df = flat_rows(spark)
    write_files(df, str(tmp_path / "out"), "csv")
    lines_df = make_lines_df(
        spark, [row.value for row in spark.read.text(str(tmp_path / "out")).collect()]
    )
    parsed_df = (
        parse_lines(lines_df, df.schema)
        .filter("is_good")
        .drop("file_key", "line_no", "line_text", "is_good")
    )
    assert to_multiset(parsed_df) == to_multiset(df)


def test_writes_valid_records_and_preserves_malformed_lines(spark, lake):
    memo = 'long \\" ' * 200_000
    lines = ["1,", '2,""', f'3,"{memo}"', ",x", "id,memo", '4,"open', "300,x"]
    schema = StructType.fromDDL("id tinyint not null, memo string")
    result = convert_lines(make_lines_df(spark, lines), TABLE, lake, schema)

    assert result.table.path == f"{lake.root}/shop/parquet/stock" and get_run_states(
        lake
    ) == ["SUCCEEDED"]
    valid_rows = {
        ("file", 1, 1, None),
        ("file", 2, 2, ""),
        ("file", 3, 3, memo.replace("\\", "")),
    }
    assert set(to_multiset(result.table.read())) == valid_rows
    assert to_multiset(result.bad_lines) == {
        ("file", n, lines[n - 1]): 1 for n in range(4, 8)
    }
