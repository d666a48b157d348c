"""Continuously unload a streaming source into a partitioned lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeferry.lake import writes
from lakeferry.lake.keys import KeyColumn
from lakeferry.lake.progress import WatermarkStore
from lakeferry.lake.run_log import Run
from lakeferry.lake.tables import Lake
from lakeferry.operators.runs import resolve_source_and_table, run_with_table_lock
from lakeferry.operators.selection import DEFAULT_PARTITION_KEY
from lakeferry.streaming.base import Trigger, start


def start_unload(
    stream_df: DataFrame,
    table: str,
    root: str | Lake,
    *,
    key: str = DEFAULT_PARTITION_KEY,
    file_format: str | None = None,
    name: str = "default",
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Append each row of a stream to its partition exactly once, quarantining rows with no valid partition.

    The result is a regular lake table. Spark's file sink would add a metadata log that alone determines which
    files are read, hiding later backfills and breaking on compaction. Instead, each micro-batch is logged as
    a run with a commit receipt, so a batch replayed after a restart only completes the remaining work.

    :param name: distinguishes streams that write to the same table; a new name starts from a fresh checkpoint.
    """
    _, target = resolve_source_and_table(stream_df, table, root, file_format)
    with target.lake.run_log.recording_refusal(table):
        key_column = KeyColumn.of(stream_df.schema, key)
        # The empty block validates the schema and makes the table readable before the first batch.
        with target.lake.claim(target.name), target.admitting(stream_df.schema, key):
            pass
    progress_dir = f"{target.control}/streams/{name}"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        def stage_and_publish(run: Run) -> None:
            run.saw(batch_df.schema)
            commit = target.delivery(receipt=f"{progress_dir}/receipts/{batch_id}.json")
            writes.stage_partitions(target, batch_df, key_column, commit)
            WatermarkStore(target).note_other_load()
            writes.publish_partitions(target, key, commit)

        run_with_table_lock(target, stage_and_publish)

    return start(stream_df, append_batch, f"{progress_dir}/checkpoint", trigger)
