"""Detect benchmark items in documents with size-partitioned MinHash containment search, implemented in Spark SQL.

A short item has very low Jaccard similarity to a long document even when fully contained in it, so fixed-size sketches
would miss it. As in LSH Ensemble (Zhu et al., 2016), both sides are partitioned by size, and each partition's bounds
determine its sketch size. An item's sketch holds its smallest shingle hashes, a few more than the number of shingles
that a match for the partition's largest item may be missing. A document's sketch for a partition holds its hashes up to
the maximum hash in that partition's item sketches. Document sketches are nested, so a single pass probes every partition
whose items could fit in the document. Pairs with enough sketch overlap become candidates, which are then verified
against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from lakeferry.functions.frames import union_all
from lakeferry.llm.similarity import as_fraction
from lakeferry.llm.steps import Steps, id_and_text, rows_without, stored
from lakeferry.llm.words import bind_once, split_words

# Applied to lowercased text, so matching ignores case and punctuation.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Sketch values beyond the number a match may be missing, so that one common phrase does not produce a candidate.
MIN_SKETCH_HITS = 3
# Shingles found in more items than this (e.g. shared instructions) are only used in a sketch as a last resort.
COMMON_SHINGLE_ITEMS = 8
# Shorter items can match clean text by chance, so they are reported but do not cause documents to be dropped.
MIN_ITEM_WORDS = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    max_broadcast_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``containment`` and ``item_words`` for pairs with containment >= ``threshold``.

    A shingle is ``width`` consecutive lowercased alphanumeric words. An item with fewer words is a single shingle and
    must match in full. The result is exact: sketches are large enough to guarantee no false negatives.

    Documents and items whose text is null or has no words never match. Documents with a null ID are skipped; items with
    a null ID are included. Duplicate rows in either input count once, and extra columns are ignored. If either input is
    empty, the result is empty. Verifying a very long candidate document takes about 20 bytes of memory per byte of text.

    :param benchmark: DataFrame with ``item_id`` and ``text`` columns.
    :param max_broadcast_shingles: benchmarks with more shingles use a shuffle join instead of a broadcast join.
    """
    if width < 1:
        raise ValueError("width must be positive")
    min_containment = as_fraction(threshold)
    texts_df = id_and_text(docs).filter(col("doc_id").isNotNull())
    with Steps(docs.sparkSession) as steps:
        items_df = steps.store(
            _with_item_sketches(
                steps.store(_shingle_benchmark_items(benchmark, width)), min_containment
            )
        )
        # Small enough to collect: one row per shingle width and power-of-two size class.
        partitions = (
            items_df.groupBy("width", "size_class")
            .agg(
                F.min("needed").alias("needed"),
                F.max(array_max("sketch")).alias("ceiling"),
                F.sum("size").alias("shingles"),
            )
            .collect()
        )
        widths = sorted({partition.width for partition in partitions}) or [width]
        can_broadcast = (
            sum(partition.shingles for partition in partitions)
            <= max_broadcast_shingles
        )
        join_hint = "broadcast" if can_broadcast else "merge"

        item_hashes_df = items_df.select(
            "item", "least_hits", explode("sketch").alias("value")
        ).hint(join_hint)
        candidates_df = steps.store(
            texts_df.select(
                "doc_id",
                explode(
                    bind_once(
                        _tokenize_text(),
                        lambda words: _build_document_sketch(words, partitions),
                    )
                ).alias("value"),
            )
            .join(item_hashes_df, "value")
            .groupBy("doc_id", "item", "least_hits")
            .agg(count_distinct("value").alias("hits"))
            .filter("hits >= least_hits")
            .select("doc_id", "item")
        )

        doc_shingles = bind_once(
            _tokenize_text(),
            lambda words: concat(
                *(_build_shingles(words, n, _join_words) for n in widths)
            ),
        )
        candidate_docs_df = texts_df.join(
            candidates_df.select("doc_id").distinct().hint("shuffle_hash"), "doc_id"
        )
        item_shingles_df = items_df.select(
            "item", "item_id", "item_words", "size", "needed", "shingles"
        ).hint(join_hint)
        # One row per candidate pair. Join the items first to avoid shuffling each document once per item.
        return stored(
            candidate_docs_df.select("doc_id", doc_shingles.alias("held"))
            .join(
                candidates_df.join(item_shingles_df, "item").hint("shuffle_hash"),
                "doc_id",
            )
            .groupBy("doc_id", "item", "item_id", "item_words", "size", "needed")
            .agg(expr("max(size(array_intersect(held, shingles))) AS shared"))
            .filter("shared >= needed")
            .selectExpr(
                "doc_id", "item_id", "shared / size AS containment", "item_words"
            )
        )


def drop_leaks(
    docs: DataFrame, leaks: DataFrame, min_words: int = MIN_ITEM_WORDS
) -> DataFrame:
    """Drop documents that ``find_leaks`` matched to an item of at least ``min_words`` words, preserving all columns."""
    return rows_without(docs, leaks.filter(col("item_words") >= min_words))


def _tokenize_text() -> Column:
    return split_words(lower(col("text").cast("string")), WORD_PATTERN)


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _build_shingles(
    words: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` consecutive words."""
    shingle_count = size(words) - (width - 1)
    starts = when(shingle_count > 0, sequence(lit(0), shingle_count - 1)).otherwise(
        array().cast("array<int>")
    )
    return transform(
        starts,
        lambda start: combine(*(words[start + offset] for offset in range(width))),
    )


def _shingle_benchmark_items(benchmark_df: DataFrame, width: int) -> DataFrame:
    items_df = benchmark_df.select(
        "item_id", _tokenize_text().alias("words")
    ).distinct()
    words = col("words")
    return union_all(
        items_df.filter(least(size(words), lit(width)) == shingle_width).select(
            xxhash64("item_id", lit("/"), words).alias("item"),
            "item_id",
            size(words).alias("item_words"),
            lit(shingle_width).alias("width"),
            array_distinct(_build_shingles(words, shingle_width, _join_words)).alias(
                "shingles"
            ),
            sort_array(
                array_distinct(_build_shingles(words, shingle_width, xxhash64))
            ).alias("hashes"),
        )
        for shingle_width in range(1, width + 1)
    )


def _with_item_sketches(items_df: DataFrame, min_containment: Fraction) -> DataFrame:
    """Add each item's minimum shingle overlap (``needed``), its ``sketch`` and its minimum hits (``least_hits``)."""
    hashes_df = items_df.selectExpr("item", "explode(hashes) AS value")
    common_hashes_df = (
        hashes_df.groupBy("value").count().filter(f"count > {COMMON_SHINGLE_ITEMS}")
    )
    common_by_item_df = (
        hashes_df.join(common_hashes_df, "value", "left_semi")
        .groupBy("item")
        .agg(collect_list("value").alias("stock"))
    )

    def build_min_overlap_sql(size_sql: str) -> str:
        return f"(({size_sql}) * {min_containment.numerator}L + {min_containment.denominator - 1}) div {min_containment.denominator}"

    max_size_sql = "shiftleft(2L, size_class) - 1"
    sketch_size_sql = f"greatest(least({max_size_sql} - {build_min_overlap_sql(max_size_sql)} + {MIN_SKETCH_HITS}, size(own)), size - needed + 1)"
    sketches_df = items_df.join(common_by_item_df, "item", "left").selectExpr(
        "*",
        "size(shingles) AS size",
        f"{build_min_overlap_sql('size')} AS needed",
        "length(bin(size)) - 1 AS size_class",
        "array_except(hashes, coalesce(stock, array())) AS own",
        f"slice(array_union(own, hashes), 1, {sketch_size_sql}) AS sketch",
        # A match cannot be missing more shingles from the sketch than from the full item.
        "size(sketch) - (size - needed) AS least_hits",
    )
    return sketches_df.drop("hashes", "stock", "own")


def _build_document_sketch(words: Column, partitions: Sequence[Row]) -> Column:
    """Return a document's shingle hashes up to the maximum sketch hash of the partitions whose items could fit in it."""
    sketches = [array().cast("array<long>")]
    for width in sorted({partition.width for partition in partitions}):
        hash_upper_bounds = [
            when(size(words) - (width - 1) >= partition.needed, partition.ceiling)
            for partition in partitions
            if partition.width == width
        ]
        hashes = _build_shingles(words, width, xxhash64)
        sketches.append(
            bind_once(
                array_max(array(*hash_upper_bounds)),
                lambda max_hash: F.filter(hashes, lambda h: h <= max_hash),
            )
        )
    return concat(*sketches)
