"""A data-skipping index for looking up a few values in a large table without opening most of its files.

Each data file gets a summary of one column: its min and max values, and a blocked Bloom filter. A filter consists of
2**depth blocks of 512 bits, and each value sets eight bits in a single block. The blocks are stored as rows of a Parquet
table, sorted by block id rather than by file. The blocks needed to check a value across all files thus lie in a few row
groups, so a lookup need not read whole filters, however large the files are. Parquet, ORC and CSV are all supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, explode, expr, isnull, lit
from pyspark.sql.types import StructType

from lakeferry.errors import RequestRejected
from lakeferry.functions.frames import quoted, create_report_df
from lakeferry.functions.skew import broadcast_or_skew_join
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.run_log import Run
from lakeferry.lake.tables import LakeTable
from lakeferry.operators.backfill import chunked
from lakeferry.operators.runs import run_with_table_lock
from lakeferry.storage.records import StateTable
from lakeferry.storage.shared import checkpoint_dataframe

BLOCK_WORDS = 8
# With at least this many bits per distinct value, the false positive rate is at most one file in 10,000 per value.
BITS_PER_VALUE = 24
MAX_DEPTH = 24
FILES_PER_STEP = 10_000
# Lookups of up to this many values push their block ids down to the index scan. Larger ones read most of it anyway.
MAX_INLINE_VALUES = 20
# Parquet pushdown uses the individual values of an IN list up to this length, but only the min and max of a longer one.
_LISTING_BATCH_SIZE = 10

_WORD_COLUMNS = [f"word_{number}" for number in range(BLOCK_WORDS)]
_BLOCK_SCHEMA = "block bigint, file_id bigint, " + ", ".join(
    f"{word} bigint" for word in _WORD_COLUMNS
)
# A leading 1 followed by ``depth`` bits of the hash, so block ids never collide between filters of different sizes.
_BLOCK_ID_SQL = f"(shiftrightunsigned(xxhash64(value), {64 - MAX_DEPTH}) | {1 << MAX_DEPTH}) >> ({MAX_DEPTH} - depth)"
_BIT_MASKS_SQL = [
    f"shiftleft(1L, int(xxhash64(value, 1) >> {6 * number} & 63))"
    for number in range(BLOCK_WORDS)
]


@dataclass(frozen=True)
class LookupResult:
    """The rows matching a lookup, the files it scans, and the table's total file count."""

    rows: DataFrame
    files: list[str]
    total_files: int


@dataclass(frozen=True)
class CountResult:
    """The number of rows matching a filter, the files scanned to count them, and the table's total file count."""

    rows: int
    files: list[str]
    total_files: int


@dataclass(frozen=True)
class FileFilter:
    """A predicate on indexed columns of one table, with the files for which the summaries determine its result.

    Combine filters with ``&``, ``|`` and ``~``. Unlike SQL's NOT, ``~`` also matches rows where the predicate is null.
    A file in neither list may contain both matching and non-matching rows, or is not indexed yet.

    :param without_match: ``file`` and ``row_count`` of the files in which no row matches.
    :param all_matching: ``file`` and ``row_count`` of the files in which every row matches.
    """

    table: LakeTable
    condition: Column
    without_match: DataFrame
    all_matching: DataFrame

    def __and__(self, other: FileFilter) -> FileFilter:
        return self._with(
            other,
            self.condition & other.condition,
            DataFrame.union,
            DataFrame.intersect,
        )

    def __or__(self, other: FileFilter) -> FileFilter:
        return self._with(
            other,
            self.condition | other.condition,
            DataFrame.intersect,
            DataFrame.union,
        )

    def __invert__(self) -> FileFilter:
        return FileFilter(
            self.table,
            ~coalesce(self.condition, lit(False)),
            self.all_matching,
            self.without_match,
        )

    def __bool__(self) -> bool:
        raise TypeError("combine filters with &, | and ~ instead of and, or and not")

    def find(self, *, file_path: str | None = None) -> LookupResult:
        """Return the matching rows. The predicate is also pushed down to the scan to skip row groups within files.

        :param file_path: if given, add a column with this name containing each row's source file.
        """
        result = _open(self.table, self.without_match, file_path)
        return replace(result, rows=result.rows.filter(self.condition))

    def count(self) -> CountResult:
        """Count the matching rows. Fully matching files are skipped too, so a range scans only its boundary files."""
        table = self.table
        data_files = self.table.data_files()
        files_to_scan = _find_unindexed_files(
            table, self.without_match.union(self.all_matching), data_files
        )
        indexed_counts_df = (
            self.all_matching.distinct()
            .join(_files_to_df(table, data_files), "file", "left_semi")
            .select("row_count")
        )
        scanned_count_df = (
            table.read(files=files_to_scan)
            .filter(self.condition)
            .selectExpr("count(*)")
        )
        (total,) = (
            indexed_counts_df.union(scanned_count_df)
            .selectExpr("sum(row_count)")
            .first()
        )
        return CountResult(total, files_to_scan, len(data_files))

    def _with(
        self,
        other: FileFilter,
        condition: Column,
        combine_unmatched: Callable,
        combine_matched: Callable,
    ) -> FileFilter:
        if other.table.path != self.table.path:
            raise RequestRejected(
                f"a filter on {self.table.directory} cannot take one on {other.table.directory}"
            )
        without_match = combine_unmatched(self.without_match, other.without_match)
        return FileFilter(
            self.table,
            condition,
            without_match,
            combine_matched(self.all_matching, other.all_matching),
        )


class FileIndex:
    """Persisted per-file summaries of one column of a lake table.

    A lookup returns the same rows as a full scan, even after writes since the last ``refresh``, because unindexed
    files are always scanned. Files are identified by path, and every write by this library creates new paths.
    Nulls match only ``is_null``.
    """

    def __init__(self, table: LakeTable, column: str):
        schema = table.schema()
        if schema is None:
            raise RequestRejected(f"{table.directory} has no known schema to index")
        self._table = table
        self._key = KeyColumn.of(schema, column)
        # A value's hash depends on its type, so changing the column's type starts a new index.
        type_name = self._key.data_type.simpleString()
        self._folder = index_dir = f"{_get_indexes_dir(table)}/{column}-{type_name}"
        summary_ddl = f"file string, row_count bigint, null_count bigint, least {type_name}, greatest {type_name}, depth int"
        self._summaries = StateTable(
            table.spark, f"{index_dir}/files", StructType.fromDDL(summary_ddl)
        )
        self._blocks = StateTable(
            table.spark, f"{index_dir}/blocks", StructType.fromDDL(_BLOCK_SCHEMA)
        )

    def summaries(self) -> DataFrame:
        """Return ``row_count``, ``null_count``, ``least``, ``greatest`` and Bloom filter ``depth`` per ``file``."""
        return self._summaries.read()

    def refresh(self, files_per_step: int = FILES_PER_STEP) -> list[str]:
        """Index the files that have no summary yet and return them. Only the indexed column is read, in two passes.

        Each step is committed when it finishes, so an interruption loses at most one step.
        """

        def attempt(run: Run) -> list[str]:
            new_files = _find_unindexed_files(
                self._table, self.summaries(), self._table.data_files()
            )
            for batch in chunked(new_files, files_per_step):
                self._summarise(batch)
            return new_files

        return run_with_table_lock(self._table, attempt, undoable=False)

    def prune(self) -> None:
        """Remove the summaries of deleted files, and compact the blocks from all refreshes into one sort order."""
        run_with_table_lock(
            self._table,
            lambda run: _prune_index(self._table, self._folder),
            undoable=False,
        )

    def among(self, values: Sequence[str]) -> FileFilter:
        """Build a filter for rows whose column equals one of ``values``, which are parsed as the column's type."""
        strings_df = create_report_df(
            self._table.spark,
            [(self._key.spell(value),) for value in values],
            "spelled string",
        )
        lookup_df = strings_df.selectExpr(
            f"{self._key.from_spelling_sql('spelled')} AS value"
        )
        block_filter = (
            _block_filter_sql(lookup_df) if len(values) <= MAX_INLINE_VALUES else "true"
        )
        probes_df = lookup_df.selectExpr(
            "value", f"explode(sequence(0, {MAX_DEPTH})) AS depth"
        )
        summaries_df = self.summaries()
        all_matching_df = summaries_df.filter(
            "null_count = 0 AND least = greatest"
        ).filter(self._end("least").among(values))
        return self._filter(
            self._key.among(values),
            self._ruled_out(summaries_df, probes_df, block_filter),
            all_matching_df,
        )

    def between(self, low: str | None, high: str | None) -> FileFilter:
        """Build a filter for ``low`` to ``high`` inclusive, where None is unbounded. Works best after ``cluster``."""
        summaries_df = self.summaries()
        min_key = self._end("least")
        max_key = self._end("greatest")
        outside_df = summaries_df.filter(
            ~(max_key.between(low, None) & min_key.between(None, high))
        )
        inside_df = summaries_df.filter("null_count = 0").filter(
            min_key.between(low, None) & max_key.between(None, high)
        )
        return self._filter(self._key.between(low, high), outside_df, inside_df)

    def is_null(self) -> FileFilter:
        summaries_df = self.summaries()
        condition = isnull(quoted(self._key.name))
        return self._filter(
            condition,
            summaries_df.filter("null_count = 0"),
            summaries_df.filter("null_count = row_count"),
        )

    def find(
        self, values: Sequence[str], *, file_path: str | None = None
    ) -> LookupResult:
        """Look up the rows whose column equals one of ``values``."""
        return self.among(values).find(file_path=file_path)

    def find_all(
        self, keys_df: DataFrame, *, file_path: str | None = None
    ) -> LookupResult:
        """``find`` for the values in the column of the same name of another table. They are not fetched."""
        name = self._key.name
        data_type = self._key.data_type
        lookup_df = checkpoint_dataframe(
            keys_df.select(
                col(quoted(name)).try_cast(data_type).alias("value")
            ).distinct()
        )
        summaries_df = self.summaries()
        depths = [
            row.depth for row in summaries_df.select("depth").distinct().collect()
        ]
        probes_df = lookup_df.select(
            "value", explode(lit(depths or [0])).alias("depth")
        )
        result = _open(self._table, self._ruled_out(summaries_df, probes_df), file_path)
        return replace(
            result,
            rows=broadcast_or_skew_join(
                result.rows, lookup_df.toDF(name), [name], "left_semi"
            ),
        )

    def find_between(
        self, low: str | None, high: str | None, *, file_path: str | None = None
    ) -> LookupResult:
        """Look up the rows whose column is between ``low`` and ``high`` inclusive."""
        return self.between(low, high).find(file_path=file_path)

    def _end(self, name: str) -> KeyColumn:
        return replace(self._key, name=name)

    def _filter(self, condition: Column, *summary_dfs: DataFrame) -> FileFilter:
        return FileFilter(
            self._table,
            condition,
            *(df.select("file", "row_count") for df in summary_dfs),
        )

    def _summarise(self, files: Sequence[str]) -> None:
        df = self._table.read(files=files, file_path="_indexed_file")
        values_df = df.selectExpr(
            "_indexed_file AS file", f"{quoted(self._key.name)} AS value"
        )
        stats_df = values_df.groupBy("file").agg(
            expr("count(*) AS row_count"),
            expr("count_if(value IS NULL) AS null_count"),
            expr("min(value) AS least"),
            expr("max(value) AS greatest"),
            expr(
                f"approx_count_distinct(value) * {BITS_PER_VALUE} / {64 * BLOCK_WORDS} AS blocks"
            ),
        )
        summaries_df = checkpoint_dataframe(
            _files_to_df(self._table, files)
            .join(stats_df, "file", "left")
            .fillna(0, ["row_count", "null_count"])
            .selectExpr(
                "* EXCEPT (blocks)",
                f"int(least(ceil(log2(greatest(blocks, 1))), {MAX_DEPTH})) AS depth",
            )
        )
        # The broadcast side has only one row per file in this step.
        blocks_df = (
            values_df.filter("value IS NOT NULL")
            .join(
                broadcast(
                    summaries_df.selectExpr(
                        "file", "xxhash64(file) AS file_id", "depth"
                    )
                ),
                "file",
            )
            .groupBy(expr(f"{_BLOCK_ID_SQL} AS block"), "file_id")
            .agg(
                *(
                    expr(f"bit_or({mask}) AS {word}")
                    for word, mask in zip(_WORD_COLUMNS, _BIT_MASKS_SQL)
                )
            )
        )
        self._blocks.extend(lambda _: blocks_df.orderBy("block", "file_id"))
        self._table.require_claim()
        self._summaries.extend(lambda _: summaries_df.coalesce(1))

    def _ruled_out(
        self, summaries_df: DataFrame, probes_df: DataFrame, block_filter: str = "true"
    ) -> DataFrame:
        """Return the summaries of files that contain none of the values, given a probe per ``value`` and ``depth``.

        Blocks are written before the summaries and listed after them, so a concurrent refresh causes no false negatives.
        """
        blocks_df = self._blocks.read().filter(block_filter)
        all_bits_set = " AND ".join(
            f"{word} & {mask} != 0" for word, mask in zip(_WORD_COLUMNS, _BIT_MASKS_SQL)
        )
        hits_df = blocks_df.join(
            probes_df.selectExpr("value", f"{_BLOCK_ID_SQL} AS block"), "block"
        ).filter(all_bits_set)
        might_contain = expr(
            "xxhash64(file) = hit AND value BETWEEN least AND greatest"
        )
        return summaries_df.join(
            hits_df.selectExpr("file_id AS hit", "value"), might_contain, "left_anti"
        )


def prune_indexes(table: LakeTable) -> None:
    """Purge replaced files from every index, since summaries expose data values. Call it under the table lock."""
    for name in table.files.names(_get_indexes_dir(table)):
        _prune_index(table, f"{_get_indexes_dir(table)}/{name}")


def _get_indexes_dir(table: LakeTable) -> str:
    return f"{table.control}/indexes"


def _prune_index(table: LakeTable, index_dir: str) -> None:
    data_files_df = _files_to_df(table, table.data_files()).selectExpr(
        "file", "xxhash64(file) AS file_id"
    )

    def remove_stale_entries(name: str, *sort_keys: str) -> None:
        state_table = StateTable(
            table.spark, f"{index_dir}/{name}", data_files_df.schema
        )
        if state_table.exists():
            state_table.update(
                lambda df: df.join(data_files_df, sort_keys[-1], "left_semi").orderBy(
                    *sort_keys
                )
            )
            state_table.forget_previous()

    # Prune the summaries first: a file with a summary but no blocks would be treated as having no values.
    remove_stale_entries("files", "file")
    remove_stale_entries("blocks", "block", "file_id")


def _open(
    table: LakeTable, skipped_df: DataFrame, file_path: str | None
) -> LookupResult:
    data_files = table.data_files()
    files_to_scan = _find_unindexed_files(table, skipped_df, data_files)
    return LookupResult(
        table.read(files=files_to_scan, file_path=file_path),
        files_to_scan,
        len(data_files),
    )


def _find_unindexed_files(
    table: LakeTable, summaries_df: DataFrame, files: Sequence[str]
) -> list[str]:
    return sorted(
        row.file
        for row in _files_to_df(table, files)
        .join(summaries_df, "file", "left_anti")
        .collect()
    )


def _files_to_df(table: LakeTable, files: Sequence[str]) -> DataFrame:
    return create_report_df(table.spark, [(file,) for file in files], "file string")


def _block_filter_sql(lookup_df: DataFrame) -> str:
    """Build a SQL predicate for the blocks that a small set of values hash to, in Bloom filters of any depth."""
    rows = lookup_df.selectExpr(
        f"transform(sequence(0, {MAX_DEPTH}), depth -> {_BLOCK_ID_SQL})"
    ).collect()
    literals = sorted(
        {f"{block_id}L" for (block_ids,) in rows for block_id in block_ids}
    )
    return (
        " OR ".join(
            f"block IN ({', '.join(batch)})"
            for batch in chunked(literals, _LISTING_BATCH_SIZE)
        )
        or "false"
    )
