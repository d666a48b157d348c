"""Working space that survives the loss of an executor: the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeferry.storage.files import FileSystemClient, ScratchPath, literal_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each session to its number of active writes and its original ``SHUFFLE_CLEANUP`` value.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes in the cluster.

    Falls back to a temporary directory only if none is configured and Spark is running in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, label: str = "lake") -> ScratchPath:
    """Return a new scratch path in the shared directory. It is kept until removed, since lazy DataFrames read from it."""
    parent = shared_folder(spark)
    return ScratchPath(FileSystemClient(spark, parent), parent, label)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def written(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table, clean up the shuffle files, and read the table back."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Free disk space by deleting shuffle files as soon as a write finishes, since they are never read again.

    The setting is session-wide, so concurrent queries in other threads also have their shuffle files deleted on
    completion. This does not affect their results. The last write to finish restores the original value.
    """
    with _active_writes_lock:
        count, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP),
        )
        _active_writes[spark] = count + 1, original_value
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            count, original_value = _active_writes.pop(spark)
            if count > 1:
                _active_writes[spark] = count - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP, original_value)
