"""An inverted index of each document's rarest shingles, in which any two similar documents share a posting list.

Under a global shingle order, the first shingle that two similar sets share falls in the prefix of both (the prefix and
positional filters of Xiao et al., 2008). Ordering by ascending frequency keeps common shingles out of the index.

Shingle counts are pre-aggregated per block of documents and shuffled as arrays, so a text with thousands of duplicates
shuffles each of its shingles once per block rather than once per duplicate.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from lakeferry.llm.arrays import (
    changes,
    to_list_array,
    lengths_to_offsets,
    runs,
    slice_batches,
    flatten_lists,
)
from lakeferry.llm.steps import Steps

_COUNTS_SCHEMA = "block long, part long, shingles array<long>, counts array<long>"

Shingler = Callable[[pa.Array], list[np.ndarray]]


def build_prefix_index(
    texts: DataFrame,
    shingler: Shingler,
    threshold: Fraction,
    n_blocks: int,
    steps: Steps,
) -> DataFrame:
    """Return postings with ``list``, ``doc_id``, ``size`` and ``count``, an upper bound on the posting list's length.

    :param texts: a DataFrame with ``doc_id``, ``text`` and ``is_stray``. Only pairs in which at least one document
        has ``is_stray`` set are considered.
    :param shingler: returns the distinct shingle hashes of each text.
    :param n_blocks: number of hash partitions, for both the documents and their shingles.
    """
    blocked_df = texts.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))
    counts_df = (
        blocked_df.groupBy("block")
        .applyInArrow(
            lambda block: _count_block_shingles(block, shingler, n_blocks),
            _COUNTS_SCHEMA,
        )
        .groupBy("part")
        .applyInArrow(_aggregate_shared_counts, _COUNTS_SCHEMA)
    )
    prefixes_df = steps.store(
        blocked_df.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(
            lambda block, counts: _select_prefix_shingles(
                block, counts, shingler, threshold
            ),
            "list long, doc_id long, is_stray boolean, size long, reach long",
        )
    )
    agg_exprs = (
        "count(*) AS count",
        "min(size) AS smallest",
        "max(IF(is_stray, reach, NULL)) AS stray_reach",
    )
    lists_df = (
        prefixes_df.groupBy("list")
        .agg(*map(expr, agg_exprs))
        .where("count > 1 AND stray_reach >= smallest")
    )
    postings_df = prefixes_df.join(steps.store(lists_df), "list").where(
        "reach >= smallest"
    )
    return postings_df.select("list", "doc_id", "size", "count")


def _compute_shingle_sets(block: pa.Table, shingler: Shingler) -> list[np.ndarray]:
    return [
        hashes
        for batch in slice_batches(block.to_batches(), "text")
        for hashes in shingler(batch["text"])
    ]


def _count_block_shingles(
    block: pa.Table, shingler: Shingler, n_parts: int
) -> pa.Table:
    """Return the block's distinct shingles and their document frequencies, with one row per hash partition."""
    shingles, counts = np.unique(
        np.concatenate(_compute_shingle_sets(block, shingler)), return_counts=True
    )
    order = np.argsort(shingles % n_parts)
    shingles, counts = shingles[order], counts[order]
    starts = np.flatnonzero(changes(shingles % n_parts))
    offsets = np.append(starts, len(shingles))
    keys = {
        "block": np.full(len(starts), block["block"][0].as_py()),
        "part": shingles[starts] % n_parts,
    }
    return pa.table(
        {
            **keys,
            "shingles": to_list_array(offsets, shingles),
            "counts": to_list_array(offsets, counts),
        }
    )


def _aggregate_shared_counts(part: pa.Table) -> pa.Table:
    """Replace per-block counts with totals across all blocks, and drop shingles that occur in only one document."""
    (shingles, offsets), (counts, _) = (
        flatten_lists(part[name].combine_chunks()) for name in ("shingles", "counts")
    )
    inverse = np.unique(shingles, return_inverse=True)[1]
    totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
    offsets = lengths_to_offsets(totals > 1)[offsets]
    shared_columns = [
        to_list_array(offsets, column[totals > 1]) for column in (shingles, totals)
    ]
    return pa.table([part["block"], part["part"], *shared_columns], part.column_names)


def _select_prefix_shingles(
    block: pa.Table, totals: pa.Table, shingler: Shingler, threshold: Fraction
) -> pa.Table:
    """Return each document's prefix: the shingles that could be the rarest it shares with a similar document.

    ``reach`` is the maximum size of such a document, given that only this shingle and more frequent ones are shared.
    """
    (numerator, denominator), shingle_sets = (
        threshold.as_integer_ratio(),
        _compute_shingle_sets(block, shingler),
    )
    shared_shingles, counts = (
        flatten_lists(totals[name].combine_chunks())[0]
        for name in ("shingles", "counts")
    )
    rarest_first = shared_shingles[np.lexsort((shared_shingles, counts))]
    sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
    ranks = pd.Index(rarest_first).get_indexer(np.concatenate(shingle_sets))
    doc_idx, ranks = runs(sizes)[0][ranks >= 0], ranks[ranks >= 0]
    ranks = ranks[np.lexsort((ranks, doc_idx))]

    n_shared = np.bincount(doc_idx, minlength=len(shingle_sets))
    remaining = n_shared[doc_idx] - runs(n_shared)[1]
    in_prefix = remaining * denominator >= sizes[doc_idx] * numerator
    doc_idx, ranks, remaining = (
        doc_idx[in_prefix],
        ranks[in_prefix],
        remaining[in_prefix],
    )
    postings = {
        "list": rarest_first[ranks],
        **{name: block[name].take(doc_idx) for name in ("doc_id", "is_stray")},
    }
    return pa.table(
        {
            **postings,
            "size": sizes[doc_idx],
            "reach": remaining * (numerator + denominator) // numerator
            - sizes[doc_idx],
        }
    )
