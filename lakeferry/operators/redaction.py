"""Archive logs with database passwords redacted from connection URLs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeferry.functions.frames import quoted
from lakeferry.functions.passwords import mask_passwords_sql
from lakeferry.lake.formats import read_files, write_files


def redact_passwords(log_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Mask passwords in the given string columns. Masking is idempotent."""
    return log_df.withColumns(
        {column: expr(mask_passwords_sql(quoted(column))) for column in columns}
    )


def archive_log(
    log_df: DataFrame, columns: Collection[str], path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write a redacted copy of the log as Parquet, without a shuffle, and return a DataFrame over the written files."""
    write_files(redact_passwords(log_df, columns), path, "parquet", mode)
    return read_files(log_df.sparkSession, path, "parquet", log_df.schema)
