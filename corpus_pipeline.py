"""Build a deduplicated, decontaminated and mixed training corpus from a directory of raw documents.

Each stage consumes the output of the previous stage. Results are checkpointed to Parquet, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves its input columns.

All stages accept nulls in any column, extra columns and empty tables. The first stage drops texts that are null or
contain no letters. Rows with a null id bypass the filters and are excluded from the mix. Rows that share an id must be
exact duplicates; they are kept or dropped together and appear in the mix once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from lakeferry.llm.decontamination import drop_leaks, find_leaks
from lakeferry.llm.language import filter_by_language_score, train_language_models
from lakeferry.llm.mixing import mix_sources
from lakeferry.llm.near_duplicates import keep_representatives, cluster_near_duplicates
from lakeferry.llm.plans import cycling_weights
from lakeferry.llm.steps import Steps, stored
from lakeferry.llm.substrings import remove_spans, find_duplicate_spans
from lakeferry.llm.words import WORD_PATTERN
from lakeferry.plans.setting import load

MIN_DUPLICATE_WORDS = 50


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labeled documents and drop documents that no model matches confidently."""
    return filter_by_language_score(docs, train_language_models(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    return keep_representatives(
        docs, cluster_near_duplicates(docs, width=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of spans of 50 or more words, and drop documents left with no words."""
    deduped_df = remove_spans(
        docs, find_duplicate_spans(docs, MIN_DUPLICATE_WORDS)
    ).filter(col("text").rlike(WORD_PATTERN))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of the five-word shingles of a ``benchmark`` item of eight or more words."""
    return drop_leaks(docs, find_leaks(docs, load(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and mix sources with cycling weights of 5, 2 and 1. Return one row per shard slot."""
    return mix_sources(docs, cycling_weights).blocks(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The final result is kept in shared storage; intermediate checkpoints are deleted.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    with Steps(spark) as pipeline_steps:
        for _, stage in filter_stages:
            with Steps(spark) as stage_steps, stage_steps.taking_results():
                docs = pipeline_steps.store(stage(spark, docs, sf_dir))
        with pipeline_steps.taking_results():
            mixed_df = final_stage(spark, docs, sf_dir)
        return stored(mixed_df)
