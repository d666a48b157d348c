"""Lossless reading and writing of CSV, ORC and Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType, VariantType

from lakeferry.errors import RequestRejected, SchemaUnfit
from lakeferry.functions.frames import quoted
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.layout import FORMATS
from lakeferry.storage.files import FileSystemClient, literal_path

DEFAULT_FORMAT = "parquet"
DEFAULT_MODE = "append"

# Spark's save modes. The last three are aliases of one another.
SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists", "default")

# Spark's default CSV dialect (commas, no header, backslash escapes, null as an empty field, empty string as ""),
# without the lossy defaults: whitespace trimming, line break normalization and millisecond timestamp precision.
CSV_DIALECT = {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
# Write-only: without a pattern, Spark parses these timestamps faster and at full precision.
CSV_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Multiline CSV is not splittable, so each file is read by a single task and must stay small.
CSV_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": "1000000"}
# Writer options that affect the physical layout of the files but not their contents.
_WRITE_ONLY_OPTIONS = (
    "compression",
    "codec",
    "maxrecordsperfile",
    "partitionoverwritemode",
)
_CSV_UNSUPPORTED_TYPES = (StructType, ArrayType, MapType, BinaryType, VariantType)

Options = Mapping[str, str]


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec: hash ``column`` into ``count`` buckets. Each file is sorted and has its bucket ID in its name.

    Tables with the same bucket count on the join key are joined without a shuffle. Aim for a few hundred MB per bucket.
    """

    column: str
    count: int

    def require_fit(self, schema: StructType) -> None:
        KeyColumn.of(schema, self.column)
        if self.count < 1:
            raise RequestRejected("a table needs at least one bucket")


def validate_format(file_format: str | None) -> str:
    return _validate_choice("file format", file_format, DEFAULT_FORMAT, FORMATS)


def validate_save_mode(mode: str | None, allowed: Sequence[str] = SAVE_MODES) -> str:
    return _validate_choice("save mode", mode, DEFAULT_MODE, allowed)


def _validate_choice(
    label: str, value: str | None, default: str, allowed: Sequence[str]
) -> str:
    choice = default if value is None else value.lower()
    if choice not in allowed:
        raise RequestRejected(f"the {label} {value!r} is none of {', '.join(allowed)}")
    return choice


def require_writable_schema(schema: StructType, file_format: str) -> None:
    unsupported_columns = [
        field.name
        for field in schema
        if isinstance(field.dataType, _CSV_UNSUPPORTED_TYPES)
    ]
    if file_format == "csv" and unsupported_columns:
        raise SchemaUnfit(
            f"CSV cannot hold the nested or binary columns {', '.join(unsupported_columns)}"
        )


def get_dialect_options(file_format: str, options: Options | None) -> dict[str, str]:
    """Return the writer options needed to read the files back. Only CSV needs any, as it is not self-describing."""
    normalized = (
        {name.lower(): str(value) for name, value in (options or {}).items()}
        if file_format == "csv"
        else {}
    )
    return {
        "sep" if name == "delimiter" else name: value
        for name, value in normalized.items()
        if name not in _WRITE_ONLY_OPTIONS
    }


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str | None = None,
    mode: str | None = None,
    *,
    partition_by: str | None = None,
    buckets: Buckets | None = None,
    options: Options | None = None,
) -> None:
    """Write ``rows`` to ``path`` using the given file format and Spark save mode."""
    file_format = validate_format(file_format)
    mode = validate_save_mode(mode)
    require_writable_schema(rows.schema, file_format)
    if mode == "overwrite" and FileSystemClient(rows.sparkSession, path).feeds(
        path, rows
    ):
        raise RequestRejected(
            f"{path} cannot be overwritten with rows that are read from it"
        )
    if file_format == "csv":
        rows = _reject_single_column_nulls(
            rows, [name for name in rows.columns if name != partition_by]
        )
    defaults = (
        CSV_DIALECT | CSV_TIME_FORMATS | CSV_FILE_SIZE_OPTIONS
        if file_format == "csv"
        else {}
    )
    options = {**defaults, **(options or {})}
    if buckets:
        _write_bucketed(rows, path, file_format, mode, buckets, options)
    else:
        rows.write.options(**options).save(path, file_format, mode, partition_by)


def _write_bucketed(
    rows: DataFrame,
    path: str,
    file_format: str,
    mode: str,
    buckets: Buckets,
    options: Options,
) -> None:
    """Write bucketed files, rebalancing by bucket ID so tasks don't each write every bucket. Large buckets are split.

    Spark only supports bucketing for catalog tables. The temporary table is external, so dropping it keeps the files.
    """
    buckets.require_fit(rows.schema)
    spark = rows.sparkSession
    temp_name = f"buckets_{uuid.uuid4().hex}"
    bucketed_df = rows.withColumn(
        temp_name, pmod(F.hash(quoted(buckets.column)), lit(buckets.count))
    )
    writer = (
        bucketed_df.hint("rebalance", col(temp_name))
        .drop(temp_name)
        .write.options(**options)
    )
    writer = writer.bucketBy(buckets.count, buckets.column).sortBy(buckets.column)
    try:
        writer.saveAsTable(
            temp_name,
            file_format,
            mode,
            path=FileSystemClient(spark, path).qualified(path),
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_name}")


def read_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: str,
    schema: StructType | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read files written by ``write_files``. Columns are resolved by name, or by position for CSV."""
    if schema is None and file_format == "csv":
        raise SchemaUnfit("headerless CSV cannot be read without its schema")
    defaults = (
        {"mergeSchema": "true"} if schema is None else get_read_options(file_format)
    )
    paths = [paths] if isinstance(paths, str) else paths
    reader = spark.read.options(**{**defaults, **(options or {})})
    return reader.load([literal_path(path) for path in paths], file_format, schema)


def get_read_options(file_format: str) -> dict[str, str]:
    """Return the reader options needed for a lossless round trip in this format."""
    if file_format != "csv":
        return {}
    # With Spark's default nullValue, "", empty strings would be read as null. A random sentinel matches
    # no real value, so only unquoted empty fields become null.
    return {
        **CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }


def _reject_single_column_nulls(
    rows: DataFrame, stored_columns: list[str]
) -> DataFrame:
    """Fail on nulls in a single-column table: they would be written as blank lines, which readers skip."""
    if len(stored_columns) != 1:
        return rows
    error_message = "CSV cannot hold a null in a table of one column"
    return rows.filter(
        f"{quoted(stored_columns[0])} IS NOT NULL OR raise_error('{error_message}') IS NULL"
    )
