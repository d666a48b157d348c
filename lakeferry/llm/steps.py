"""Materialise intermediate results as Parquet tables in shared storage, so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry.storage.shared import SHUFFLE_CLEANUP, create_workspace, written

__all__ = ["SHUFFLE_CLEANUP", "Steps", "id_and_text", "rows_without", "stored"]

_active_steps: ContextVar[Steps | None] = ContextVar("taker", default=None)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def rows_without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, keeping all columns. Rows with a null id are kept."""
    rejected_ids = rejected.select(col("doc_id").alias("rejected_id")).hint(
        "shuffle_hash"
    )
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table and read it back. The table persists unless ``Steps.taking_results`` is active."""
    steps = _active_steps.get()
    return (
        steps.store(df)
        if steps
        else written(df, create_workspace(df.sparkSession, "corpus").path)
    )


class Steps:
    """Manages one operator's intermediate tables, and deletes them when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._scratch = create_workspace(spark, "steps")
        self._count = 0

    def __enter__(self) -> Steps:
        return self

    def __exit__(self, *_: object) -> None:
        self._scratch.remove()

    @contextmanager
    def taking_results(self) -> Iterator[None]:
        """Treat the results of operators this thread calls in the block as intermediate tables of this instance."""
        token = _active_steps.set(self)
        try:
            yield
        finally:
            _active_steps.reset(token)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` eagerly. Adaptive query execution can split skewed keys when joining two such tables."""
        self._count += 1
        return written(df, f"{self._scratch.path}/{self._count}")
