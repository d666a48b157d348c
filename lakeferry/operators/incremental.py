"""Incrementally load a partitioned table by appending only the rows that arrived since the last run."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakeferry.functions.frames import quoted
from lakeferry.lake import writes
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.progress import Watermark, WatermarkStore
from lakeferry.lake.run_log import Run
from lakeferry.lake.tables import Lake, LakeTable
from lakeferry.operators.backfill import BackfillResult
from lakeferry.operators.runs import (
    MAX_RETRIES,
    resolve_source_and_table,
    run_with_table_lock,
)
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY
from lakeferry.sources import Source, SourceTable
from lakeferry.storage.shared import checkpoint_dataframe


def unload_increment(
    source: Source | DataFrame,
    table: str,
    root: str | Lake,
    *,
    before: str | None = None,
    arrival: str = "loaded_at",
    key: str = DEFAULT_PARTITION_KEY,
    file_format: str | None = None,
    retries: int = MAX_RETRIES,
) -> BackfillResult:
    """Append rows that arrived since the previous run to their partitions, regardless of partition age.

    The watermark is stored with the table once the rows are committed. A run interrupted between those
    steps is completed by the next run, so no row is appended twice. Rows whose key is not a valid
    partition value are quarantined.

    Backfills, reloads and syncs may run between increments. The next increment then derives a watermark
    for each partition from the lake and appends only the rows that arrived after it.

    :param before: exclusive upper bound on the arrival column. By default all new rows are loaded; set it
        slightly in the past if the source commits rows out of order.
    :param arrival: the non-null column that records when a row arrived in the source.
    """
    source, target = resolve_source_and_table(source, table, root, file_format)
    watermark_store, commit = WatermarkStore(target), target.delivery()

    def attempt(run: Run) -> BackfillResult:
        nonlocal commit
        if commit.is_staged:
            # The first attempt failed while publishing; the retry has already completed that commit by this point.
            return BackfillResult(
                target,
                writes.publish_partitions(target, key, commit),
                commit.note["quarantined"],
            )
        commit, start = watermark_store.next_delivery(), watermark_store.mark()
        with source.open(target.name) as source_table:
            run.saw(source_table.schema)
            key_col, arrival_col = source_table.key(key), source_table.key(arrival)
            end = (
                _get_high_watermark(source_table, arrival_col, start)
                if before is None
                else Watermark(arrival_col.spell(before), False)
            )
            if end is None or (
                start and end.rank(arrival_col) <= start.rank(arrival_col)
            ):
                return BackfillResult(target, [])
            df = source_table.rows(
                end.reaches(arrival_col) & ~start.reaches(arrival_col)
                if start
                else end.reaches(arrival_col)
            )
            if start.is_overtaken if start else target.has_files():
                watermarks_df = _reached(
                    target, source_table, key_col, arrival_col, start
                )
                df = _filter_unloaded_rows(df, watermarks_df, key_col, arrival_col)
                end = replace(
                    end,
                    is_overtaken=not watermarks_df.filter(
                        ~end.reaches(arrival_col)
                    ).isEmpty(),
                )
            writes.stage_partitions(
                target, df, key_col, commit, note={"key": key, "mark": asdict(end)}
            )
        return BackfillResult(
            target, watermark_store.publish(commit), commit.note["quarantined"]
        )

    return run_with_table_lock(target, attempt, retries=retries)


def _reached(
    target: LakeTable,
    source_table: SourceTable,
    key: KeyColumn,
    arrival: KeyColumn,
    start: Watermark | None,
) -> DataFrame:
    """Return the lake's latest arrival after ``start`` for each key value, reading only those two columns."""
    schema = target.merged_schema(source_table.schema, key.name)[0]
    columns = [quoted(key.name), quoted(arrival.name)]
    loaded_df = (
        target.read(schema=schema)
        .select(*columns)
        .union(target.read_quarantine(schema).select(*columns))
    )
    after_start_df = loaded_df.filter(~start.reaches(arrival)) if start else loaded_df
    return checkpoint_dataframe(
        after_start_df.groupBy(columns[0]).agg(F.max(columns[1]).alias(arrival.name))
    )


def _filter_unloaded_rows(
    df: DataFrame, watermarks_df: DataFrame, key: KeyColumn, arrival: KeyColumn
) -> DataFrame:
    bounds_df = watermarks_df.toDF("_reached_key", "_reached")
    is_loaded = expr(
        f"{quoted(key.name)} <=> _reached_key AND {quoted(arrival.name)} <= _reached"
    )
    return df.join(bounds_df, is_loaded, "left_anti")


def _get_high_watermark(
    source_table: SourceTable, arrival: KeyColumn, start: Watermark | None
) -> Watermark | None:
    """Compute the upper bound up front so that every task, including retries, reads the same window."""
    new_rows_df = source_table.rows(~start.reaches(arrival) if start else None)
    max_arrival_df = new_rows_df.agg(F.max(quoted(arrival.name)).alias(arrival.name))
    value = max_arrival_df.selectExpr(arrival.spelling_sql()).collect()[0][0]
    return None if value is None else Watermark(value, True)
