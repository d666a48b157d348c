"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeferry.functions.frames import create_report_df

# Disable partition coalescing and auto-broadcast so small inputs use multiple tasks and shuffle joins, like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "count",
    "size",
    "start",
    "spans",
    "words",
    "rejected_id",
    "value",
    "offset",
    "payload",
    "a.b",
)

SYLLABLES = {
    "aa": "ka lo mi tu re".split(),
    "bb": "sch ün ber zei pf".split(),
    "cc": "да но ли ту ре".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 6)))
        for _ in range(num_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    return (
        create_report_df(spark, rows, schema)
        .repartition(3)
        .select("*", *(lit(-1).alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
