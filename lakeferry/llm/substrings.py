"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would cost O(documents * shards), so the data is partitioned by content.
Each sliding window of words has an anchor, its minimum-hash n-gram (minimizer), and identical windows have identical
anchors. Consecutive windows with the same anchor form a passage, which is routed to that anchor's shard, or dropped
if the anchor is unique. Each shard indexes its distinct passages and queries the index with all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lakeferry.functions.frames import quoted
from lakeferry.llm.arrays import changes, lengths_to_offsets, runs, slice_batches
from lakeferry.llm.fm_index import SEPARATOR, FmIndex
from lakeferry.llm.steps import Steps, id_and_text, stored
from lakeferry.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    hash_ngrams,
    hash_words,
    bind_once,
    split_words,
)

# Long enough to be rare in ordinary text. Longer anchors would split adjacent windows into more passages.
ANCHOR_WORDS = 8


def find_duplicate_spans(
    docs: DataFrame,
    window: int = 50,
    *,
    shard_words: int = 400_000,
    max_occurrences: int = 1000,
) -> DataFrame:
    """Find the spans covered by sequences of ``window`` words that already occurred at a smaller id or earlier offset.

    Returns ``doc_id`` and ``spans`` for each document with duplicates: sorted, disjoint, half-open ranges of word
    indices ``[start, end)``. Hashes are only used for partitioning; the words themselves are compared, so the result
    is exact. Matching is sensitive to case and punctuation, but not to the kind of whitespace.

    Null texts and texts shorter than a window have no duplicates. Rows with a null id are skipped. Rows that share an
    id are treated as one document; if their texts differ, their spans are combined. Empty input returns no rows.
    Other columns are ignored. A very long text needs about 30 bytes of memory per input byte.

    :param shard_words: approximate number of words per index, which bounds task memory.
    :param max_occurrences: frequency above which an anchor is treated as a hot key that would skew its shard. Its
        passages are deduplicated, and their windows are hash-partitioned by their full text across extra shards.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = id_and_text(docs).filter(col("doc_id").isNotNull())
    anchored = texts.mapInArrow(
        lambda batches: _anchor_passages(batches, window),
        "anchor long, doc_id long, start int, windows int",
    )
    with Steps(docs.sparkSession) as steps:
        duplicate_anchors = steps.store(
            anchored.groupBy("anchor").count().filter("count > 1")
        )
        is_within_limit = col("count") <= max_occurrences
        num_passages = (
            duplicate_anchors.filter(is_within_limit).agg(F.sum("count")).first()[0]
            or 1
        )
        num_shards = math.ceil(num_passages * 1.5 * window / shard_words)
        shard = when(is_within_limit, pmod(xxhash64("anchor"), lit(num_shards)))
        matched = anchored.join(duplicate_anchors.hint("shuffle_hash"), "anchor")
        locations = steps.store(
            matched.select("doc_id", "start", "windows", shard.alias("shard"))
        )
        skewed_locations = locations.filter("shard IS NULL")
        first_and_last = steps.store(
            _find_first_and_last_occurrences(skewed_locations, texts, window)
        )
        num_extra_shards = math.ceil(
            max(first_and_last.count(), 1) * window / shard_words
        )
        extra_shard_expr = (
            f"{num_shards} + pmod(xxhash64(passage), {num_extra_shards}) AS shard"
        )
        matches = (
            _attach_passages(locations.filter("shard IS NOT NULL"), texts, window)
            .unionByName(
                first_and_last.filter("passage IS NOT NULL").selectExpr(
                    "*", "1 AS windows", extra_shard_expr
                )
            )
            .groupBy("shard")
            .applyInArrow(
                lambda rows: _search_shard(rows, window),
                "doc_id long, start int, end int",
            )
            .selectExpr("doc_id", "array(struct(start, end)) AS intervals")
        )
        return stored(
            _merge_intervals(
                matches.unionByName(
                    _find_intermediate_duplicates(
                        skewed_locations, first_and_last, window
                    )
                )
            )
        )


def _anchor_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor hash, start offset and window count for each run of windows that share an anchor."""
    anchor_words = min(ANCHOR_WORDS, window)
    ngrams_per_window = window - anchor_words + 1
    low_mask = np.uint64(2**32 - 1)
    for batch in slice_batches(batches, "text"):
        ngrams = hash_ngrams(hash_words(batch["text"]), anchor_words)
        # Pack the position into the low 32 bits so the minimum also gives the argmin, with ties going to the leftmost.
        minima = ngrams.values & ~low_mask | np.arange(
            len(ngrams.values), dtype=np.uint64
        )
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        row, start = runs(np.maximum(ngrams.sizes - ngrams_per_window + 1, 0))
        anchor_positions = (minima[ngrams.offsets[row] + start] & low_mask).astype(
            np.int64
        )
        run_starts = np.flatnonzero(changes(anchor_positions))
        yield pa.record_batch(
            {
                "anchor": ngrams.values[anchor_positions[run_starts]].view(np.int64),
                "doc_id": batch["doc_id"].take(row[run_starts]),
                "start": start[run_starts].astype(np.int32),
                "windows": np.diff(run_starts, append=len(anchor_positions)).astype(
                    np.int32
                ),
            }
        )


def _attach_passages(locations: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add the passage text to each location, splitting each document into words only once."""

    def extract_passages(words: Column) -> Column:
        def with_passage(location: Column) -> Column:
            passage = F.slice(
                words, location.start + 1, location.windows + (window - 1)
            )
            return location.withField("passage", array_join(passage, " "))

        # If two texts share an id, a location from one may be out of bounds for the other.
        in_bounds = F.filter(
            "places",
            lambda location: location.start + location.windows + (window - 1)
            <= size(words),
        )
        return transform(in_bounds, with_passage)

    by_document = locations.groupBy("doc_id").agg(
        collect_set(struct("start", "windows", "shard")).alias("places")
    )
    return texts.join(by_document.hint("shuffle_hash"), "doc_id").select(
        "doc_id", inline(bind_once(split_words("text"), extract_passages))
    )


def _search_shard(rows: pa.Table, window: int) -> pa.Table:
    """Return the maximal spans of at least ``window`` words that also occur in an earlier passage of the shard."""
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids = rows["doc_id"].to_numpy()
    starts = rows["start"].to_numpy()
    ranks = changes(doc_ids, starts).cumsum() - 1

    encoded = rows["passage"].combine_chunks().dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    words = pc.split_pattern(encoded.dictionary, " ")
    offsets = words.offsets.to_numpy().astype(np.int64)
    symbols = (
        words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    )
    first_rows = np.unique(passage_ids, return_index=True)[1]
    index = FmIndex(
        np.insert(symbols, offsets[1:], SEPARATOR),
        np.repeat(ranks[first_rows], np.diff(offsets) + 1),
        ranks[-1],
    )

    # All later copies of a passage have the same matching statistics, so query only the first and reuse its result.
    is_duplicate = ranks > ranks[first_rows][passage_ids]
    _, query_rows, row_to_query = np.unique(
        2 * passage_ids + is_duplicate, return_index=True, return_inverse=True
    )
    query_passages = passage_ids[query_rows]
    query_ids, start, end = _find_long_matches(
        index,
        symbols,
        offsets[query_passages],
        offsets[query_passages + 1],
        ranks[query_rows],
        window,
    )
    counts = np.bincount(query_ids, minlength=len(query_rows))
    row, match_offset = runs(counts[row_to_query])
    match_idx = query_ids.argsort(kind="stable")[
        lengths_to_offsets(counts)[row_to_query[row]] + match_offset
    ]
    start, end = (
        (starts[row] + relative[match_idx]).astype(np.int32)
        for relative in (start, end)
    )
    return pa.table({"doc_id": doc_ids[row], "start": start, "end": end})


def _find_long_matches(
    index: FmIndex,
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return matches of at least ``window`` words as three rows: passage index, and start and end within the passage."""
    # One backward search resolves a fully duplicated passage. Windows that start before the matched suffix are
    # searched individually in one vectorized call; most fail within a word or two.
    suffix_lengths = index.matching_statistics(symbols, starts, ends, ranks)
    suffix_matches = np.stack(
        [np.arange(len(ends)), ends - starts - suffix_lengths, ends - starts]
    )[:, suffix_lengths >= window]
    passage_idx, offset = runs(ends - starts - np.maximum(suffix_lengths, window))
    window_starts = starts[passage_idx] + offset
    is_match = (
        index.matching_statistics(
            symbols, window_starts, window_starts + window, ranks[passage_idx]
        )
        == window
    )
    passage_idx = passage_idx[is_match]
    offset = offset[is_match]
    is_run_start = changes(passage_idx, offset - np.arange(len(offset)))
    window_matches = np.stack(
        [
            passage_idx[is_run_start],
            offset[is_run_start],
            offset[np.roll(is_run_start, -1)] + window,
        ]
    )
    return np.concatenate([suffix_matches, window_matches], axis=1)


def _find_first_and_last_occurrences(
    locations: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``passage`` for the first and last occurrence of each window in ``locations``.

    Passages are deduplicated first, so each distinct passage is exploded into windows only once. A window that occurs
    only once needs no search and has a null ``passage``.
    """
    # Packing the position into one number instead of a struct allows map-side hash aggregation before the shuffle.
    position = col("doc_id").cast("decimal(19,0)") * 2**32 + col("start")
    passages = _attach_passages(locations, texts, window)
    return (
        passages.groupBy("passage")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .selectExpr("first", "last", "split(passage, ' ') AS words")
        .selectExpr("*", f"explode(sequence(0, size(words) - {window})) AS step")
        .groupBy(expr(f"array_join(slice(words, step + 1, {window}), ' ') AS passage"))
        .agg(expr("min(first + step) AS first"), expr("max(last + step) AS last"))
        .selectExpr(
            "IF(first < last, passage, NULL) AS passage",
            "explode(array_distinct(array(first, last))) AS at",
        )
        .selectExpr(
            f"int(pmod(at, {2**32})) AS start",
            f"(at - start) div {2**32} AS doc_id",
            "passage",
        )
    )


def _find_intermediate_duplicates(
    locations: DataFrame, first_and_last: DataFrame, window: int
) -> DataFrame:
    """Return per-document ``intervals`` for occurrences between a window's first and last, which are all duplicates."""
    starts = locations.selectExpr(
        "doc_id", "sequence(start, start + windows - 1) AS starts"
    )
    return (
        starts.unionByName(
            first_and_last.select("doc_id", "start"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            array_except(flatten(collect_list("starts")), collect_list("start")).alias(
                "later"
            )
        )
        .filter("size(later) > 0")
        .selectExpr(
            "doc_id",
            f"transform(later, start -> struct(start, start + {window} AS end)) AS intervals",
        )
    )


def _merge_intervals(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals per document. They cover disjoint sets of windows, so none are nested."""
    sorted_intervals = matches.groupBy("doc_id").agg(
        sort_array(flatten(collect_set("intervals"))).alias("found")
    )
    return sorted_intervals.selectExpr(
        "doc_id",
        """zip_with(
            filter(found, (own, i) -> coalesce(own.start > get(found, i - 1).end, true)),
            filter(found, (own, i) -> coalesce(own.end < get(found, i + 1).start, true)),
            (opening, closing) -> struct(opening.start AS start, closing.end AS end)) AS spans""",
    )


def remove_spans(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the spans returned by ``find_duplicate_spans`` from ``text``, keeping all rows and columns of ``docs``.

    Remaining words keep their trailing whitespace, which preserves line breaks. Null texts and texts without spans
    are unchanged.
    """

    def join_remaining_words(words: Column) -> Column:
        starts = concat(array(lit(0)), duplicates.spans["end"])
        ends = concat(duplicates.spans["start"], array(size(words)))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(words, start + 1, greatest(end - start, lit(0))),
        )
        return array_join(flatten(segments), "")

    deduplicated = bind_once(
        split_words(docs["text"], f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
        join_remaining_words,
    )
    text = (
        when(duplicates.spans.isNull() | docs["text"].isNull(), docs["text"])
        .otherwise(deduplicated)
        .alias("text")
    )
    joined = docs.join(
        duplicates.hint("shuffle_hash"), docs["doc_id"] == duplicates.doc_id, "left"
    )
    return joined.select(
        *(
            text if name.lower() == "text" else docs[quoted(name)]
            for name in docs.columns
        )
    )
