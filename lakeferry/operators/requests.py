"""Validate a log of unload requests in bulk, using the rules that ``unload`` applies to a single request."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeferry.functions.passwords import mask_passwords_sql
from lakeferry.lake.formats import DEFAULT_FORMAT, DEFAULT_MODE, SAVE_MODES, read_files
from lakeferry.lake.keys import is_valid_partition_value_sql
from lakeferry.lake.layout import FORMATS, IDENTIFIER_PATTERN, partition_directory_sql
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY
from lakeferry.operators.unload import SINGLE_PARTITION_FLAG, WHOLE_TABLE_FLAG

# Request options with defaults applied, as Spark SQL expressions over the request log's columns.
SNAPSHOT_FLAG_SQL = f"lower(coalesce(snapshot_yn, '{WHOLE_TABLE_FLAG}'))"
IS_PARTITION_SQL = f"{SNAPSHOT_FLAG_SQL} = '{SINGLE_PARTITION_FLAG}'"
FILE_FORMAT_SQL = f"coalesce(file_format, '{DEFAULT_FORMAT}')"
WRITE_MODE_SQL = f"lower(coalesce(write_mode, '{DEFAULT_MODE}'))"
PARTITION_KEY_SQL = f"coalesce(day_partition_key, '{DEFAULT_PARTITION_KEY}')"
VALUE = "coalesce(day_partition_value, CAST(CAST(received_at AS DATE) AS STRING))"
LAKE_ROOT_SQL = "trim(TRAILING '/' FROM lake_path)"

MANDATORY_COLUMNS = ("table_name", "lake_path", "jdbc_url", "role_name")


def resolve_requests(requests: DataFrame, *, any_value: bool = False) -> DataFrame:
    """Return one row per request with either its validation error or its resolved options and ``destination``.

    ``problem`` names the first failed check: ``missing``, ``table``, ``flag``, ``format``, ``mode`` or
    ``partition``. Flag, format and mode are case-insensitive; whitespace is not trimmed. The URL's password is masked.

    :param any_value: also accept partition values that ``unload`` rejects for their length or control characters,
        e.g. for a log of requests executed by another tool.
    """
    is_valid_sql = (
        f"{VALUE} != ''" if any_value else is_valid_partition_value_sql(VALUE)
    )
    is_missing_sql = " OR ".join(
        f"coalesce({column}, '') = ''" for column in MANDATORY_COLUMNS
    )
    problem_sql = rf"""CASE
        WHEN {is_missing_sql} THEN 'missing'
        WHEN NOT table_name RLIKE r'^{IDENTIFIER_PATTERN}\.{IDENTIFIER_PATTERN}\z' THEN 'table'
        WHEN {SNAPSHOT_FLAG_SQL} NOT IN {(WHOLE_TABLE_FLAG, SINGLE_PARTITION_FLAG)} THEN 'flag'
        WHEN lower({FILE_FORMAT_SQL}) NOT IN {FORMATS} THEN 'format'
        WHEN {WRITE_MODE_SQL} NOT IN {SAVE_MODES} THEN 'mode'
        WHEN {IS_PARTITION_SQL} AND NOT ({is_valid_sql} AND {PARTITION_KEY_SQL} RLIKE r'^{IDENTIFIER_PATTERN}\z') THEN 'partition' END"""
    destination_sql = f"""concat_ws('/',
        {LAKE_ROOT_SQL}, substring_index(table_name, '.', 1), lower({FILE_FORMAT_SQL}), substring_index(table_name, '.', -1),
        IF({IS_PARTITION_SQL}, {partition_directory_sql(PARTITION_KEY_SQL, VALUE)}, NULL), '')"""
    validated_df = requests.distinct().selectExpr("*", f"{problem_sql} AS problem")
    return validated_df.selectExpr(
        "* EXCEPT (jdbc_url)",
        f"{mask_passwords_sql('jdbc_url')} AS jdbc_url",
        f"IF(problem IS NULL, lower({FILE_FORMAT_SQL}), NULL) AS resolved_format",
        f"IF(problem IS NULL, {WRITE_MODE_SQL}, NULL) AS resolved_mode",
        f"IF(problem IS NULL, {destination_sql}, NULL) AS destination",
    )


def validate_and_write_requests(
    requests: DataFrame,
    path: str,
    mode: str = "errorifexists",
    *,
    any_value: bool = False,
) -> DataFrame:
    """Write the resolved requests to ``<folder>/verdict=valid`` and ``verdict=quarantined``, in one pass.

    :return: both, as read back.
    """
    validated_df = resolve_requests(requests, any_value=any_value)
    output_df = validated_df.selectExpr(
        "*", "IF(problem IS NULL, 'valid', 'quarantined') AS verdict"
    )
    output_df.write.parquet(path, mode, partitionBy="verdict")
    return read_files(requests.sparkSession, path, "parquet", output_df.schema)
