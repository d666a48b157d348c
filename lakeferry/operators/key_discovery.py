"""Discover every minimal set of columns that uniquely identifies a table's rows.

Candidates are tested in order of size. Two rows that match on a candidate usually match on other columns too. All their
matching columns form an agree set, no subset of which can be a key. Only candidates not yet pruned by an agree set are
tested: a few hundred instead of the thousands of combinations of a dozen columns.

Matching pairs are found by hashing each row's values in the candidate columns: first within blocks of rows, which needs
no shuffle, and then across all rows, a few candidates at a time. A candidate with no duplicate hashes is a key.
Candidates are rejected only after comparing actual values, so hash collisions cannot change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_overlap,
    broadcast,
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType, StructField

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted, create_report_df
from lakeferry.storage.shared import create_workspace, written

SETS_PER_SCAN = 256
# Matching row pairs to compare per rejected candidate. One is enough, but more prune later tests.
PAIRS_PER_SET = 512
DIGEST_BYTES = 32
BLOCK_ROWS = 1 << 17
HASHES_PER_GROUP = 1 << 19
# Each shuffle carries one hash per row for half as many sets as there are columns, or this many hashes for small tables.
SMALL_SHUFFLE_HASHES = 1 << 22
# For up to this many columns with at least this distinct ratio, materialize the rows with duplicate values separately.
NARROWING_COLUMNS, NEARLY_UNIQUE = 4, 0.85

_PAIR_SCHEMA = "set_no long, one long, other long"

ColumnSet = frozenset[int]


@dataclass(frozen=True)
class UniqueKeys:
    """The result of key discovery.

    ``keys`` has ``key_columns``, in table order, and ``rows_with_null``, the number of distinct rows with a null in
    any key column. ``tested`` holds the number of column sets tested in each scan.
    """

    keys: DataFrame
    tested: list[int]


def discover_keys(
    rows: DataFrame,
    *,
    max_columns: int | None = None,
    sets_per_scan: int = SETS_PER_SCAN,
) -> UniqueKeys:
    """Find all minimal unique keys: column sets that are unique across rows and have no unique proper subset.

    Exact duplicate rows count once. Null equals null and NaN equals NaN. With fewer than two distinct rows, every
    column is a key. The source is read once; scans read a copy in which long strings are replaced by digests.
    Disk usage is that copy plus one shuffle at a time, regardless of the number of keys.

    :param max_columns: exclude keys with more than this many columns.
    """
    if not rows.columns or any(
        "map<" in dtype or "variant" in dtype for _, dtype in rows.dtypes
    ):
        raise RequestRejected(
            "keys are sought among columns that can be compared; leave out maps and variants"
        )
    names = [f"c{index}" for index in range(len(rows.columns))]
    distinct_df = (
        rows.selectExpr(*map(_comparison_key_sql, rows.schema)).toDF(*names).distinct()
    )
    workspace = create_workspace(rows.sparkSession, "keys")

    def materialize(df: DataFrame) -> DataFrame:
        return written(df, f"{workspace.path}/{uuid4().hex}")

    try:
        numbered_df = materialize(
            distinct_df.withColumn("row_no", monotonically_increasing_id())
        )
        tables = _build_pruned_tables(
            _NumberedTable(numbered_df, names, numbered_df.count(), materialize)
        )
        candidates, confirmed, tested_counts = (
            {frozenset([index]) for index in range(len(names))},
            set(),
            [],
        )
        while pending_sets := sorted(
            candidates - confirmed, key=lambda columns: (len(columns), sorted(columns))
        ):
            batch = [
                columns
                for columns in pending_sets
                if len(columns) == len(pending_sets[0])
            ][:sets_per_scan]
            for agree_set in _find_agree_sets(tables, batch):
                candidates = refine_candidates(
                    candidates, agree_set, len(names), max_columns or len(names)
                )
            confirmed |= candidates.intersection(batch)
            tested_counts.append(len(batch))
        keys = sorted(
            map(sorted, confirmed), key=lambda columns: (len(columns), columns)
        )
        null_counts = _count_rows_with_nulls(numbered_df, names, keys)
    finally:
        workspace.remove()

    report_rows = zip(
        ([rows.columns[index] for index in key] for key in keys), null_counts
    )
    report_schema = "key_columns array<string>, rows_with_null bigint"
    return UniqueKeys(
        create_report_df(rows.sparkSession, list(report_rows), report_schema),
        tested_counts,
    )


def refine_candidates(
    candidates: set[ColumnSet], agree_set: ColumnSet, width: int, max_columns: int
) -> set[ColumnSet]:
    """Return the minimal sets that can still be keys, given two rows that match on exactly ``agree_set``."""
    rejected = {columns for columns in candidates if columns <= agree_set}
    remaining = candidates - rejected
    difference_set = set(range(width)) - agree_set
    extended = {
        columns | {index}
        for columns in rejected
        if len(columns) < max_columns
        for index in difference_set
    }
    return remaining | {
        columns
        for columns in extended
        if not any(candidate <= columns for candidate in remaining)
    }


@dataclass(frozen=True)
class _NumberedTable:
    """Distinct rows with the columns ``names`` and ``row_no``, plus a callback to materialize intermediate results."""

    rows: DataFrame
    names: Sequence[str]
    count: int
    store: Callable[[DataFrame], DataFrame]


def _build_pruned_tables(table: _NumberedTable) -> dict[ColumnSet, _NumberedTable]:
    """Map selected column sets to the only rows that can violate the uniqueness of their supersets.

    Entries are ordered by row count, with the full table last. A row with a unique value in a column cannot match
    another row on any set that includes that column.
    """
    pruned_tables = {}
    if table.count * len(table.names) > SMALL_SHUFFLE_HASHES:
        distinct_counts = table.rows.select(
            *(approx_count_distinct(xxhash64(name), 0.03) for name in table.names)
        ).first()
        for index in sorted(
            range(len(distinct_counts)), key=lambda index: -distinct_counts[index]
        )[:NARROWING_COLUMNS]:
            if distinct_counts[index] >= NEARLY_UNIQUE * table.count:
                hash_col = xxhash64(table.names[index])
                duplicates_df = table.store(
                    table.rows.groupBy(hash_col.alias("hash"))
                    .count()
                    .filter("count > 1")
                    .select("hash")
                )
                pruned_df = table.store(
                    table.rows.join(duplicates_df, hash_col == col("hash"), "left_semi")
                )
                pruned_tables[frozenset([index])] = replace(
                    table, rows=pruned_df, count=pruned_df.count()
                )
    return dict(sorted(pruned_tables.items(), key=lambda entry: entry[1].count)) | {
        frozenset(): table
    }


def _find_agree_sets(
    tables: Mapping[ColumnSet, _NumberedTable], column_sets: Sequence[ColumnSet]
) -> list[ColumnSet]:
    """Return the agree set of at least one matching row pair for each non-unique column set."""
    agree_sets: set[ColumnSet] = set()
    checked: set[ColumnSet] = set()

    def filter_pending(candidates: Iterable[ColumnSet]) -> list[ColumnSet]:
        return [
            cols
            for cols in candidates
            if cols not in checked
            and not any(cols <= agree_set for agree_set in agree_sets)
        ]

    def verify_pairs(
        table: _NumberedTable, candidates: Sequence[ColumnSet], pairs_df: DataFrame
    ) -> None:
        comparisons = _compare_row_pairs(table, pairs_df)
        agree_sets.update(agree_set for _, agree_set in comparisons)
        # Hash collisions are inconclusive, so fall back to grouping by value.
        for columns in filter_pending(
            {candidates[set_no] for set_no, _ in comparisons}
        ):
            agree_sets.update(
                agree_set
                for _, agree_set in _compare_row_pairs(
                    table, _find_pairs_by_value(table, columns)
                )
            )
            checked.add(columns)

    for required_columns, table in tables.items():
        table_candidates = filter_pending(
            columns for columns in column_sets if required_columns <= columns
        )
        batch_size = max(
            len(table.names) // 2, SMALL_SHUFFLE_HASHES // max(table.count, 1), 1
        )
        if len(table_candidates) > batch_size:
            verify_pairs(
                table, table_candidates, _find_local_pairs(table, table_candidates)
            )
        while batch := filter_pending(table_candidates)[:batch_size]:
            verify_pairs(table, batch, _find_global_pairs(table, batch))
            checked.update(batch)
    return sorted(agree_sets, key=len, reverse=True)


def _compare_row_pairs(
    table: _NumberedTable, pairs_df: DataFrame
) -> list[tuple[int, ColumnSet]]:
    """Compare a sample of each column set's row pairs and return distinct (set index, agree set) tuples."""
    sampled_df = table.store(
        pairs_df.groupBy("set_no", expr(f"pmod(xxhash64(one, other), {PAIRS_PER_SET})"))
        .agg(min_by(struct("set_no", "one", "other"), "one").alias("pair"))
        .select("pair")
    )
    if sampled_df.isEmpty():
        return []
    # The broadcast is bounded by ``PAIRS_PER_SET`` pairs per column set in this scan.
    pair_rows_df = broadcast(
        sampled_df.selectExpr("pair", "explode(array(pair.one, pair.other)) AS row_no")
    )
    values = struct(*table.names)
    names = table.names
    paired_df = (
        table.rows.join(pair_rows_df, "row_no")
        .groupBy("pair")
        .agg(F.min(values).alias("one"), F.max(values).alias("other"))
    )
    agree_set_sql = ", ".join(
        f"IF(one.{name} <=> other.{name}, {index}, NULL)"
        for index, name in enumerate(names)
    )
    comparisons = (
        paired_df.selectExpr("pair.set_no", f"array_compact(array({agree_set_sql}))")
        .distinct()
        .collect()
    )
    return [(set_no, frozenset(columns)) for set_no, columns in comparisons]


def _find_local_pairs(
    table: _NumberedTable, column_sets: Sequence[ColumnSet]
) -> DataFrame:
    """Find row pairs with equal hashes within each block. These rule out most sets that are far from unique."""

    def find_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for set_no, hashes, row_nos in _hash_column_sets(batches, column_sets):
            yield _to_pair_batch(set_no, row_nos[_find_duplicate_hash_pairs(hashes)])

    return _hash_columns(table, column_sets).mapInArrow(find_pairs, _PAIR_SCHEMA)


def _find_global_pairs(
    table: _NumberedTable, column_sets: Sequence[ColumnSet]
) -> DataFrame:
    """Find at least one row pair per set with duplicate hashes. Hashes are shuffled as arrays, partitioned by value."""
    num_partitions = table.count // HASHES_PER_GROUP + 1

    def partition_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for set_no, hashes, row_nos in _hash_column_sets(batches, column_sets):
            # One pair per block and column set is enough, and keeps a frequent value from skewing a group.
            if len(pair_indices := _find_duplicate_hash_pairs(hashes)):
                hashes, row_nos = hashes[pair_indices[0]], row_nos[pair_indices[0]]
            partition_ids = (hashes % num_partitions).astype(
                np.min_scalar_type(num_partitions)
            )
            order = partition_ids.argsort(kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(partition_ids[order])) + 1)
            yield pa.record_batch(
                {
                    "set_no": [set_no] * len(groups),
                    "part": [int(partition_ids[group[0]]) for group in groups],
                    "hashes": [hashes[group].tobytes() for group in groups],
                    "row_nos": [row_nos[group].tobytes() for group in groups],
                }
            )

    def find_pairs(group: pa.Table) -> pa.Table:
        hashes, row_nos = (
            np.frombuffer(b"".join(group[name].to_pylist()), np.int64)
            for name in ("hashes", "row_nos")
        )
        return pa.Table.from_batches(
            [
                _to_pair_batch(
                    group["set_no"][0].as_py(),
                    row_nos[_find_duplicate_hash_pairs(hashes)],
                )
            ]
        )

    hashes_df = _hash_columns(table, column_sets).mapInArrow(
        partition_hashes, "set_no long, part long, hashes binary, row_nos binary"
    )
    return hashes_df.groupBy("set_no", "part").applyInArrow(find_pairs, _PAIR_SCHEMA)


def _find_pairs_by_value(table: _NumberedTable, columns: ColumnSet) -> DataFrame:
    groups = table.rows.groupBy(*(table.names[index] for index in columns))
    pairs_df = groups.agg(
        F.min("row_no").alias("one"), F.max("row_no").alias("other")
    ).filter("one != other")
    return pairs_df.selectExpr("0L AS set_no", "one", "other")


def _hash_columns(table: _NumberedTable, column_sets: Sequence[ColumnSet]) -> DataFrame:
    column_indices = sorted(frozenset().union(*column_sets))
    return table.rows.select(
        "row_no",
        *(xxhash64(lit(i), table.names[i]).alias(str(i)) for i in column_indices),
    )


def _hash_column_sets(
    batches: Iterable[pa.RecordBatch], column_sets: Sequence[ColumnSet]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set index, row hashes, row numbers) for each block of rows and column set."""
    for block in _blocks(batches):
        column_arrays = {name: block[name].to_numpy() for name in block.column_names}
        for set_no, columns in enumerate(column_sets):
            yield set_no, sum(
                column_arrays[str(index)] for index in columns
            ), column_arrays["row_no"]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _find_duplicate_hash_pairs(hashes: np.ndarray) -> np.ndarray:
    """Return up to ``PAIRS_PER_SET`` index pairs with equal hashes; empty only if all hashes are distinct."""
    sorted_hashes = np.sort(hashes)
    tie_indices = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    tie_indices = tie_indices[:: len(tie_indices) // PAIRS_PER_SET + 1]
    return (
        hashes.argsort()[tie_indices[:, None] + [0, 1]]
        if len(tie_indices)
        else np.empty((0, 2), np.int64)
    )


def _to_pair_batch(set_no: int, row_nos: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "set_no": np.full(len(row_nos), set_no),
            "one": row_nos[:, 0],
            "other": row_nos[:, 1],
        }
    )


def _count_rows_with_nulls(
    numbered_df: DataFrame, names: Sequence[str], keys: Sequence[Sequence[int]]
) -> list[int]:
    """Count the rows with a null in each key. Rows are aggregated by null pattern first to keep the join small."""
    if not keys:
        return []
    null_indices_sql = ", ".join(
        f"IF({name} IS NULL, {index}, NULL)" for index, name in enumerate(names)
    )
    patterns_df = numbered_df.groupBy(
        expr(f"array_compact(array({null_indices_sql}))").alias("nulls")
    ).count()
    keys_df = create_report_df(
        numbered_df.sparkSession, list(enumerate(keys)), "key_no int, key array<int>"
    )
    null_keys_df = patterns_df.join(broadcast(keys_df), arrays_overlap("nulls", "key"))
    counts = dict(null_keys_df.groupBy("key_no").sum("count").collect())
    return [counts.get(key_no, 0) for key_no in range(len(keys))]


def _comparison_key_sql(field: StructField) -> str:
    column = quoted(field.name)
    if not isinstance(field.dataType, (StringType, BinaryType)):
        return column
    return f"IF(octet_length({column}) < {DIGEST_BYTES}, binary({column}), unhex(sha2({column}, 256)))"
