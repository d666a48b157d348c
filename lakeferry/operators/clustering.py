"""Cluster a table's files so that a filter on any one of several columns can skip most of them.

A plain sort only helps filters on the first column. With a Hilbert curve over d columns, each of n files covers about
1 / n**(1/d) of every column's rows, which enables data skipping through Parquet and ORC statistics or a ``FileIndex``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructType,
    VariantType,
)

from lakeferry.errors import RequestRejected
from lakeferry.functions.curves import (
    MAX_DIMENSIONS,
    MAX_RANK_BITS,
    with_hilbert_index,
    with_ranks,
)
from lakeferry.functions.frames import quoted
from lakeferry.functions.skew import with_preceding_aggregates
from lakeferry.lake import rewrites
from lakeferry.lake.layout import directory_column, partition_directory
from lakeferry.lake.run_log import Run
from lakeferry.lake.tables import LakeTable
from lakeferry.operators.backfill import (
    PARTITIONS_PER_STEP,
    collect_partition_rows,
    chunked,
)
from lakeferry.operators.maintenance import MAX_FILE_ROWS
from lakeferry.operators.runs import run_with_table_lock
from lakeferry.storage.files import parallel_map
from lakeferry.storage.records import VersionLog
from lakeferry.storage.shared import checkpoint_dataframe

# Strings are clustered by a prefix of this length, which bounds the size of the sample.
CLUSTERING_PREFIX_LENGTH = 64
MAX_UNCLUSTERED_FRACTION = 0.1


def cluster(
    table: LakeTable,
    columns: Sequence[str],
    *,
    file_rows: int = MAX_FILE_ROWS,
    partitions: Sequence[str] | None = None,
    partitions_per_step: int = PARTITIONS_PER_STEP,
) -> None:
    """Rewrite a table in place in Hilbert order, with about ``file_rows`` rows per file and the same rows and schema.

    A partitioned table keeps its partitions and is clustered within each. The rows are shuffled once, written once to
    a staging location and then moved into place. If the move is interrupted, the next run on the table completes it.

    :param partitions: for a partitioned table, cluster only these. ``recluster`` finds the ones that need it.
    """
    _cluster_partitions(
        table,
        columns,
        lambda: partitions if table.partition_key() else None,
        file_rows,
        partitions_per_step,
    )


def recluster(
    table: LakeTable,
    columns: Sequence[str],
    *,
    max_unclustered: float = MAX_UNCLUSTERED_FRACTION,
    file_rows: int = MAX_FILE_ROWS,
    partitions_per_step: int = PARTITIONS_PER_STEP,
) -> list[str]:
    """Cluster the partitions with too many unclustered rows and return them (``""`` for an unpartitioned table).

    Filters must scan files from later loads in full, but rewriting a partition for every late row would cost more, so
    it is rewritten only once its unclustered fraction exceeds ``max_unclustered``. For an append-only table, this caps
    write amplification across all calls at ``1 / max_unclustered``. It is safe to call after every load.
    """
    if not 0 <= max_unclustered < 1:
        raise RequestRejected(
            "the share of unclustered rows must be at least 0 and below 1"
        )

    def find_stale_partitions() -> list[str]:
        is_stale = col("unclustered_rows") > col("row_count") * max_unclustered
        return [
            row.partition
            for row in collect_partition_rows(
                unclustered_rows(table, columns).filter(is_stale)
            )
        ]

    return _cluster_partitions(
        table, columns, find_stale_partitions, file_rows, partitions_per_step
    )


def unclustered_rows(table: LakeTable, columns: Sequence[str]) -> DataFrame:
    """Return ``unclustered_rows`` and ``row_count`` for each ``partition`` with rows not clustered by these columns.

    Unclustered rows are identified by file name, so it does not matter which job or tool wrote them. No column is
    decoded, and files in other partitions are not opened.
    """
    key = table.partition_key()
    directories = table.partitions() or {"": ""}

    def list_new_files(directory: str) -> list[str]:
        record = _records(table, directory).latest()
        clustered_files = (
            record["files"] if record and record["columns"] == sorted(columns) else []
        )
        return sorted(set(_files_in(table, directory)) - set(clustered_files))

    new_files = {
        value: files
        for value, files in zip(
            directories.values(), parallel_map(list_new_files, directories)
        )
        if files
    }
    partition = expr(
        f"{quoted(directory_column(key))} AS partition" if key else "'' AS partition"
    )
    unclustered = table.read(
        files=[file for files in new_files.values() for file in files]
    ).groupBy(partition)
    all_rows = table.read(list(new_files) if key or not new_files else None).groupBy(
        partition
    )
    counts_df = unclustered.agg(expr("count(*) AS unclustered_rows"))
    return counts_df.join(all_rows.agg(expr("count(*) AS row_count")), "partition")


def _cluster_partitions(
    table: LakeTable,
    columns: Sequence[str],
    select_partitions: Callable[[], Iterable[str] | None],
    file_rows: int,
    partitions_per_step: int,
) -> list[str]:
    """Cluster the partitions from ``select_partitions``, which is called under the table lock to avoid races."""
    if file_rows < 1:
        raise RequestRejected("a file must be allowed a row")
    all_selected: set[str] = set()

    def rewrite_partitions(key: str | None, values: Sequence[str] | None) -> None:
        df = table.read(values)
        partition_column = key and directory_column(key)
        if row_count := df.count():
            sorted_df = sort_by_curve(
                df,
                columns,
                math.ceil(row_count / file_rows),
                row_count,
                partition_column,
            )
            rewrites.rewrite_preserving_order(table, sorted_df, partition_column)
            parallel_map(
                record_clustered_files,
                [partition_directory(key, value) for value in values] if key else [""],
            )

    def record_clustered_files(directory: str) -> None:
        _records(table, directory).add(
            {"columns": sorted(columns), "files": _files_in(table, directory)}
        )

    def attempt(run: Run) -> list[str]:
        _require_orderable(table.read().schema, columns)
        if table.buckets():
            raise RequestRejected(
                f"{table.directory} is in buckets, which decide its files"
            )
        key = table.partition_key()
        requested = select_partitions()
        existing = set(table.partitions().values()) if key else {""}
        selected = existing if requested is None else existing.intersection(requested)
        rewrites.require_canonical_partition_names(table, key, selected)
        all_selected.update(selected)
        for values in chunked(sorted(selected), partitions_per_step):
            rewrite_partitions(key, values if key else None)
        return sorted(all_selected)

    return run_with_table_lock(table, attempt)


def _records(table: LakeTable, directory: str) -> VersionLog:
    """Return the log of files written by each clustering run in a partition directory (``""`` for the table root)."""
    return VersionLog(
        table.files, f"{table.control}/clustered/{directory or 'whole'}", "files"
    )


def _files_in(table: LakeTable, directory: str) -> list[str]:
    if not directory:
        return table.data_files()
    return [
        f"{directory}/{name}"
        for name in table.files.data_files(f"{table.path}/{directory}")
    ]


def sort_by_curve(
    df: DataFrame,
    columns: Sequence[str],
    num_partitions: int,
    row_count: int,
    partition_column: str | None = None,
) -> DataFrame:
    """Range-partition the rows about evenly, sorted by ``partition_column`` if given and then by Hilbert index.

    Rows with a skewed value are split by the other columns. Ties on all columns are broken by input position, so no
    partition is oversized.
    """
    bits = min(num_partitions.bit_length() + 1, MAX_RANK_BITS)
    key_exprs = {
        f"_curve_rank_{axis}": _clustering_key_sql(df.schema, name)
        for axis, name in enumerate(columns)
    }
    indexed_df = with_hilbert_index(
        with_ranks(df, key_exprs, bits, row_count),
        list(key_exprs),
        bits,
        "_curve_position",
    )
    sort_keys = [
        *([quoted(partition_column)] if partition_column else []),
        "_curve_position",
        *map(expr, key_exprs.values()),
    ]
    numbered_df = indexed_df.drop(*key_exprs).withColumn(
        "_curve_tie", monotonically_increasing_id()
    )
    sorted_df = numbered_df.repartitionByRange(
        num_partitions, *sort_keys, "_curve_tie"
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.drop("_curve_position", "_curve_tie")


def candidate_files(table: LakeTable, column: str, *aggregates: str) -> DataFrame:
    """Measure data skipping on ``column``: return ``row_count`` and ``candidate_files`` for each ``key_value``.

    A file is a candidate for values within its min/max range, and for null if it contains one. A sweep line over the
    sorted values and file bounds avoids joining values to files.

    :param aggregates: additional aggregates per value, as Spark SQL expressions.
    """
    df = table.read(file_path="_measured_file")
    column_sql = quoted(column)
    per_value_df = df.groupBy(expr(f"{column_sql} AS key_value")).agg(
        *map(expr, ("count(*) AS row_count", *aggregates))
    )
    ranges_sql = f"array_compact(array(IF(count({column_sql}) > 0, array(min({column_sql}), max({column_sql})), NULL),"
    ranges_sql += f" IF(any({column_sql} IS NULL), array(NULL, NULL), NULL))) AS spans"
    bounds_df = (
        df.groupBy("_measured_file")
        .agg(expr(ranges_sql))
        .selectExpr("explode(spans) AS span")
        .selectExpr("stack(2, span[0], -1, span[1], 1) AS (key_value, side)")
    )
    events_df = checkpoint_dataframe(
        per_value_df.withColumn("side", lit(0)).unionByName(
            bounds_df, allowMissingColumns=True
        )
    )
    cumulative_df = with_preceding_aggregates(
        events_df, [], ["key_value", "side"], sums={"candidate_files": "-side"}
    )
    return cumulative_df.filter("side = 0").drop("side")


def _require_orderable(schema: StructType, columns: Sequence[str]) -> None:
    if not 1 <= len(set(columns)) == len(columns) <= MAX_DIMENSIONS:
        raise RequestRejected(
            f"a table is clustered by 1 to {MAX_DIMENSIONS} different columns"
        )
    for name in columns:
        data_type = schema[name].dataType if name in schema.names else None
        if not isinstance(data_type, AtomicType) or isinstance(data_type, VariantType):
            raise RequestRejected(
                f"the table has no column {name!r} that files can be arranged by"
            )


def _clustering_key_sql(schema: StructType, name: str) -> str:
    is_variable_length = isinstance(schema[name].dataType, (StringType, BinaryType))
    return (
        f"substr({quoted(name)}, 1, {CLUSTERING_PREFIX_LENGTH})"
        if is_variable_length
        else quoted(name)
    )
