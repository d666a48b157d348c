"""Shared helpers for streaming jobs: deduplication and query startup."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions.frames import quoted

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Keyword arguments for DataStreamWriter.trigger, such as {"availableNow": True} or {"processingTime": "5 minutes"}.
Trigger = Mapping[str, Any]


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle every copy of a row to one task. An aggregation combines duplicates
    before the shuffle, and in update mode it emits the rows seen in the current batch. A row is new if its
    earliest and latest batch timestamps match; replayed batches keep their original timestamp. There is no
    watermark, because late data must not be dropped, so state grows with the number of distinct rows.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*map(quoted, stream_df.columns)).agg(
        expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def start(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, which must be idempotent per batch ID.

    Uses RocksDB to keep state on disk rather than on the executor heap, unless the session configures a state store.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    conf = stream_df.sparkSession.conf
    if conf.get(STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    # The query copies the session config at startup, so the provider can be unset afterwards.
    conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_PROVIDER_KEY)
