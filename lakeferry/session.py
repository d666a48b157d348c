"""SparkSession builder with recommended settings. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Backfills rely on adaptive query execution to split large partitions across tasks.
    "spark.sql.adaptive.enabled": "true",
    # Use Parquet's standard timestamp type, which has statistics for pruning, unlike the INT96 default.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Checkpoint only the changes to streaming state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Redact connection URL passwords in query plans and logs.
    "spark.sql.redaction.string.regex": r"(?i)password=[^&; \t\r\n]*",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Local mode: avoid starting a Spark job to list a few hundred directories, and disable call-site capture.
LOCAL_SPARK_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session using the ``spark-submit`` master, or local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("lakeferry").config(map=SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SPARK_CONF)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
