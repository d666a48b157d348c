"""Register lake tables in the Spark catalog so they can be queried by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted, sql_string_literal
from lakeferry.lake.formats import Buckets, get_read_options
from lakeferry.lake.layout import directory_column
from lakeferry.lake.tables import LakeTable


def register_table(table: LakeTable, name: str) -> DataFrame:
    """Register the table's directory as an external table in the session catalog, or update the existing entry.

    No data is copied, and dropping the entry leaves the files in place. The call is idempotent; repeat it after
    later unloads to pick up new partitions and columns. Filters on ``<key>_key`` prune partitions in the
    catalog, so other partitions are not even listed. Spark relies on the catalog for the bucket spec, so
    re-register the table in every catalog after an overwrite that changes its bucketing.

    :param name: ``table`` or ``database.table``.
    :return: the registered table, read through the catalog.
    """
    spark = table.spark
    schema = table.schema()
    key = table.partition_key()
    if schema is None:
        raise RequestRejected(f"{table.directory} has no known schema to register")
    identifier = ".".join(map(quoted, name.split(".")))
    table.files.make_folder(table.path)

    if (
        spark.catalog.tableExists(identifier)
        and _get_registered_buckets(table, identifier) != table.buckets()
    ):
        spark.sql(f"DROP TABLE {identifier}")
    if spark.catalog.tableExists(identifier):
        existing_columns = {
            column.lower() for column in spark.table(identifier).columns
        }
        new_fields = StructType(
            [field for field in schema if field.name.lower() not in existing_columns]
        )
        if new_fields:
            spark.sql(f"ALTER TABLE {identifier} ADD COLUMNS ({new_fields.toDDL()})")
    else:
        partition_fields = (
            [StructField(directory_column(key), StringType())] if key else []
        )
        read_options = get_read_options(table.file_format) | table.dialect()
        options = {
            "path": table.path,
            **{option.lower(): value for option, value in read_options.items()},
        }
        options_sql = ", ".join(
            f"{sql_string_literal(option)} {sql_string_literal(value)}"
            for option, value in options.items()
        )
        spark.sql(
            f"CREATE TABLE {identifier} ({StructType([*schema, *partition_fields]).toDDL()}) USING {table.file_format}"
            + (f" PARTITIONED BY ({quoted(directory_column(key))})" if key else "")
            + _bucket_clause(table.buckets())
            + f" OPTIONS ({options_sql})"
        )
    if key:
        spark.catalog.recoverPartitions(identifier)
    spark.catalog.refreshTable(identifier)
    return spark.table(identifier)


def _bucket_clause(buckets: Buckets | None) -> str:
    if not buckets:
        return ""
    return f" CLUSTERED BY ({quoted(buckets.column)}) SORTED BY ({quoted(buckets.column)}) INTO {buckets.count} BUCKETS"


def _get_registered_buckets(table: LakeTable, identifier: str) -> Buckets | None:
    """Return the bucket spec of the catalog entry, which must be an external table located at the table's directory."""
    details = {
        name: value
        for name, value, _ in table.spark.sql(
            f"DESCRIBE TABLE EXTENDED {identifier}"
        ).collect()
    }
    if (
        details.get("Location", "").rstrip("/") != table.files.qualified(table.path)
        or details["Type"] != "EXTERNAL"
    ):
        raise RequestRejected(f"the catalog's {identifier} is another table")
    num_buckets = details.get("Num Buckets")
    return (
        Buckets(details["Bucket Columns"].strip("[`]"), int(num_buckets))
        if num_buckets
        else None
    )
