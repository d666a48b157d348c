"""Cluster near-duplicate documents using bottom-k MinHash sketches with a single hash function.

1. Sketch each document as its k smallest shingle hashes, and deduplicate documents with identical shingle sets.
2. Build an inverted index of sketch values to find overlapping sketches. Long posting lists are split by the next two
   sketch values.
3. Generate candidate pairs. A short posting list yields all of its pairs. A list that is still long, as in a large
   group of copies, only pairs each member with the list's leader.
4. Estimate each pair's similarity from the sketch of its union, then verify the pairs that may reach the threshold
   against the full shingle sets.
5. Compare members of long lists that did not match their leader with the other members in tiles of bounded size, so
   the leader optimisation loses no links.
6. If too many unmatched members remain for tiling, as when pages share only a footer, re-index the group by each
   member's rarest shingles (prefix filtering). This is exact, and skips common shingles unless a document has few
   others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    array_union,
    bool_or,
    col,
    collect_list,
    expr,
    first,
    lit,
    sort_array,
    struct,
)

from lakeferry.functions.frames import union_all
from lakeferry.llm.arrays import to_list_array, lengths_to_offsets, slice_batches
from lakeferry.llm.components import connected_components
from lakeferry.llm.rarest import build_prefix_index
from lakeferry.llm.similarity import as_fraction, min_required_matches
from lakeferry.llm.steps import Steps, id_and_text, rows_without, stored
from lakeferry.llm.words import hash_ngrams, hash_words

LINK_SCHEMA = "leader long, member long"

# Posting lists longer than this are split or assigned a leader instead of being expanded into all pairs.
MAX_SHORT_POSTING_LIST_SIZE = 8
# Probability that the sketches of a pair exactly at the threshold share no posting list.
CANDIDATE_MISS_PROBABILITY = 4e-7
MIN_SKETCH_SIZE = 64
# With at most this many blocks of unmatched members, tiling replicates each text in a group only a few times.
SMALL_GROUP_BLOCKS = 2
BLOCK_SHINGLES = 300_000
COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over shingles of ``width`` words, with a sketch-based prefilter unless ``is_exact`` is set."""

    width: int
    threshold: Fraction
    is_exact: bool

    @cached_property
    def listed_values(self) -> int:
        """Return the number of leading sketch values to index.

        With high probability, one of this many smallest values in a similar pair's union starts a run of three
        consecutive shared values.
        """
        p_shared, count = float(self.threshold), -2
        # Probabilities of having seen no such run yet and ending in zero, one or two shared values.
        state_probs = 1.0, 0.0, 0.0
        while sum(state_probs) > CANDIDATE_MISS_PROBABILITY:
            state_probs = (
                sum(state_probs) * (1 - p_shared),
                state_probs[0] * p_shared,
                state_probs[1] * p_shared,
            )
            count = count + 1
        return max(count, 2)

    @property
    def sketch_size(self) -> int:
        return (
            MIN_SKETCH_SIZE
            if self.is_exact
            else max(self.listed_values + 2, MIN_SKETCH_SIZE)
        )

    @cached_property
    def least_estimate(self) -> float:
        return (
            0
            if self.is_exact
            else min_required_matches(self.sketch_size, self.threshold)
            / self.sketch_size
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        shingles = hash_ngrams(
            hash_words(texts, fold_case=True), self.width, short_as_one=True
        )
        sorted_hashes = (
            np.sort(shingles.of(row).view(np.int64)) for row in range(len(texts))
        )
        return [
            np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
            for hashes in sorted_hashes
        ]

    def is_reached(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_size * self.threshold.denominator
            >= (size + other_size - intersection_size) * self.threshold.numerator
        )


class CandidateGroups(NamedTuple):
    """Members of long posting lists, grouped by leader.

    ``followers`` has one row per leader and member, with ``is_stray`` set if the member did not match that leader.
    ``blocks`` has the ``stray_blocks`` and ``linked_blocks`` counts for each leader with unmatched members.
    """

    followers: DataFrame
    blocks: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    exact: bool = False,
    block_documents: int = 256,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. ASCII letters
    are lower-cased, and a text with fewer than ``width`` words forms a single shingle. Every link is verified against
    the full sets of 64-bit hashes. Lower thresholds use larger sketches, so that a pair exactly at the threshold is
    missed with a probability of about one in a million.

    Null texts and texts without words have 0 shingles and are never linked, even to each other. Rows with a null id
    are dropped. Rows that share an id produce one row, with the largest shingle count and smallest component id of
    their texts. Other columns are ignored, and empty input produces no rows. A very long text needs about 30 bytes of
    memory per input byte.

    :param exact: find every similar pair by indexing each document by its rarest shingles. This shuffles all shingles.
    :param block_documents: approximate number of documents per block; each tile compares two blocks.
    """
    if width < 1:
        raise ValueError("width must be positive")
    similarity = JaccardSimilarity(width, as_fraction(threshold), exact)
    texts = id_and_text(docs).filter(col("doc_id").isNotNull())
    with Steps(docs.sparkSession) as steps:
        sketches = steps.store(_compute_sketches(texts, similarity))
        distinct_sketches = steps.store(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                first("size").alias("size"),
                first("sketch").alias("sketch"),
            )
        )
        components = connected_components(
            union_all(
                _find_duplicate_links(
                    distinct_sketches, texts, similarity, block_documents, steps
                )
            ),
            steps,
        )

        digest_components = steps.store(
            distinct_sketches.join(
                components, col("doc_id") == col("node"), "left"
            ).selectExpr("digest", "coalesce(component, doc_id) AS component")
        )
        return stored(
            sketches.join(digest_components, "digest", "left")
            .groupBy("doc_id")
            .agg(
                expr("max(size) AS n_shingles"),
                expr("min(coalesce(component, doc_id)) AS component_id"),
            )
        )


def keep_representatives(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by dropping rows whose cluster contains a smaller id. All columns are preserved."""
    return rows_without(docs, classes.filter("doc_id != component_id"))


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = similarity.sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": _get_set_sizes(sets),
                    "digest": pa.array(
                        [
                            hashlib.blake2b(hashes, digest_size=16).digest()
                            for hashes in sets
                        ]
                    ),
                    "sketch": _sets_to_list_array(
                        [hashes[: similarity.sketch_size] for hashes in sets]
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, size long, digest binary, sketch array<long>"
    )


def _get_set_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.array([len(hashes) for hashes in sets], np.int64)


def _sets_to_list_array(sets: Sequence[np.ndarray]) -> pa.Array:
    return to_list_array(lengths_to_offsets(_get_set_sizes(sets)), np.concatenate(sets))


def _find_duplicate_links(
    distinct_sketches: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_documents: int,
    steps: Steps,
) -> Iterator[DataFrame]:
    """Yield DataFrames of verified links that together connect all similar documents."""

    def link_candidates(
        short: DataFrame, long: DataFrame, input_texts: DataFrame
    ) -> tuple[DataFrame, CandidateGroups, DataFrame]:
        """Return the verified links, the candidate groups and the texts that later steps may still need."""
        pairs, followers = _generate_candidate_pairs(short, long, steps)
        pairs = steps.store(pairs.unionByName(followers.drop("size")).distinct())
        sketches = _filter_paired_documents(
            distinct_sketches.select("doc_id", "sketch"), pairs, steps
        )
        filtered_pairs = steps.store(
            _filter_by_estimated_similarity(pairs, sketches, similarity)
        )
        candidate_texts = _filter_paired_documents(
            input_texts.select("doc_id", "text"),
            filtered_pairs.unionByName(followers.drop("size")),
            steps,
        )
        verified_links = steps.store(
            _verify_pairs(filtered_pairs, candidate_texts, similarity)
        )
        return (
            verified_links,
            _build_candidate_groups(followers, verified_links, block_documents, steps),
            candidate_texts,
        )

    unresolved_docs = distinct_sketches.selectExpr("doc_id", "size", "true AS is_stray")
    if not similarity.is_exact:
        links, (followers, blocks), texts = link_candidates(
            *_build_posting_lists(distinct_sketches, similarity.listed_values, steps),
            texts,
        )
        is_small_group = col("stray_blocks") <= SMALL_GROUP_BLOCKS
        yield from (
            links,
            _find_links_in_tiles(
                CandidateGroups(followers, blocks.filter(is_small_group)),
                texts,
                similarity,
            ),
        )
        members = followers.join(blocks.filter(~is_small_group), "leader").groupBy(
            col("member").alias("doc_id")
        )
        unresolved_docs = members.agg(
            expr("max(size) AS size"), expr("any(is_stray) AS is_stray")
        )
    (block_count,) = unresolved_docs.selectExpr(
        f"ceil(sum({_block_fraction_sql(block_documents)}))"
    ).first()
    if block_count:
        texts = steps.store(
            texts.join(unresolved_docs.drop("size").hint("shuffle_hash"), "doc_id")
        )
        entries = build_prefix_index(
            texts, similarity.sets, similarity.threshold, block_count, steps
        )
        is_short = col("count") <= MAX_SHORT_POSTING_LIST_SIZE
        short = entries.filter(is_short).withColumn("is_telling", lit(True))
        links, groups, texts = link_candidates(short, entries.filter(~is_short), texts)
        yield from (links, _find_links_in_tiles(groups, texts, similarity))


def _block_fraction_sql(block_documents: int) -> str:
    """Return a SQL expression for the fraction of a block that one document occupies."""
    return f"greatest(1 / {block_documents}, size / {BLOCK_SHINGLES})"


def _build_posting_lists(
    distinct_sketches: DataFrame, prefix_length: int, steps: Steps
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of the short and long posting lists for leading sketch values shared by multiple documents."""
    postings = distinct_sketches.selectExpr(
        "doc_id",
        "size",
        f"""inline(transform(slice(sketch, 1, {prefix_length}), (value, i) ->
            struct(value, xxhash64(value, get(sketch, i + 1), get(sketch, i + 2)) AS with_next)))""",
    )
    shared_values = steps.store(postings.groupBy("value").count().filter("count > 1"))
    entries = steps.store(
        postings.join(shared_values.hint("shuffle_hash"), "value").selectExpr(
            f"IF(count > {MAX_SHORT_POSTING_LIST_SIZE}, with_next, value) AS list",
            "doc_id",
            "size",
            # One shared posting list only indicates similarity if the set is tiny or the list is keyed on three values.
            f"count > {MAX_SHORT_POSTING_LIST_SIZE} OR size < {prefix_length} AS is_telling",
        )
    )
    long_lists = steps.store(
        entries.groupBy("list").count().filter(f"count > {MAX_SHORT_POSTING_LIST_SIZE}")
    )
    return entries.join(long_lists, "list", "left_anti"), entries.join(
        long_lists, "list"
    )


def _generate_candidate_pairs(
    short: DataFrame, long: DataFrame, steps: Steps
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs from short posting lists and the leader-member pairs from long ones."""
    pairs = (
        short.groupBy("list")
        .agg(
            array_sort(collect_list("doc_id")).alias("ids"),
            bool_or("is_telling").alias("is_telling"),
        )
        .filter("size(ids) > 1")
        .selectExpr("is_telling", "ids", "posexplode(ids) AS (place, leader)")
        .selectExpr(
            "is_telling",
            "leader",
            "explode(slice(ids, place + 2, size(ids))) AS member",
        )
        .groupBy("leader", "member")
        .agg(expr("any(is_telling) OR count(*) > 1 AS is_candidate"))
        .filter("is_candidate")
        .drop("is_candidate")
    )

    # Pick the leader by total posting list length: that document is most likely the original, so it should match the
    # most members.
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    scored_entries = steps.store(
        long.select("list", "doc_id", "size", centrality.alias("central"))
    )
    leaders = steps.store(
        scored_entries.groupBy("list").agg(
            F.max(struct("central", "doc_id"))["doc_id"].alias("leader")
        )
    )
    followers = (
        scored_entries.join(leaders, "list")
        .filter("doc_id != leader")
        .selectExpr("leader", "doc_id AS member", "size")
    )
    return pairs, steps.store(followers.distinct())


def _filter_paired_documents(
    documents: DataFrame, pairs: DataFrame, steps: Steps
) -> DataFrame:
    """Materialise the documents that appear in a pair, so later joins do not shuffle the rest."""
    ids = steps.store(
        pairs.selectExpr("explode(array(leader, member)) AS doc_id").distinct()
    )
    return steps.store(documents.join(ids, "doc_id", "left_semi"))


def _disable_broadcast(documents: DataFrame) -> DataFrame:
    """Force a sort-merge join. Near-duplicates compress so well that file size is a poor estimate of in-memory size."""
    return documents.hint("merge")


def _join_pair_columns(
    pairs: DataFrame, documents: DataFrame, column: str
) -> DataFrame:
    """Join ``column`` onto both sides of each pair. The leader goes last so its value is not shuffled once per member."""
    for side in ("member", "leader"):
        pairs = pairs.join(
            _disable_broadcast(documents).selectExpr(
                f"doc_id AS {side}", f"{column} AS of_{side}"
            ),
            side,
        )
    return pairs


def _filter_by_estimated_similarity(
    pairs: DataFrame, sketches: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the pairs that may reach the threshold, using the smallest hashes of their union as a random sample of it."""
    union_sketch = F.slice(
        sort_array(array_union("of_leader", "of_member")), 1, similarity.sketch_size
    )
    shared_hashes = array_intersect(
        array_intersect("of_leader", "of_member"), union_sketch
    )
    is_candidate = F.size(shared_hashes) >= similarity.least_estimate * F.size(
        union_sketch
    )
    return (
        _join_pair_columns(pairs, sketches, "sketch")
        .filter(is_candidate)
        .select("leader", "member")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "of_leader", "of_member"):
            leader_sets, member_sets = similarity.sets(
                batch["of_leader"]
            ), similarity.sets(batch["of_member"])
            intersection_sizes = _get_set_sizes(
                [
                    np.intersect1d(*sets, assume_unique=True)
                    for sets in zip(leader_sets, member_sets)
                ]
            )
            is_link = similarity.is_reached(
                intersection_sizes,
                _get_set_sizes(leader_sets),
                _get_set_sizes(member_sets),
            )
            yield batch.select(["leader", "member"]).filter(is_link)

    return _join_pair_columns(pairs, texts, "text").mapInArrow(
        verify_batches, LINK_SCHEMA
    )


def _build_candidate_groups(
    followers: DataFrame, links: DataFrame, block_documents: int, steps: Steps
) -> CandidateGroups:
    flagged_followers = steps.store(
        followers.join(
            links.distinct().withColumn("linked", lit(True)),
            ["leader", "member"],
            "left",
        ).selectExpr("leader", "member", "size", "linked IS NULL AS is_stray")
    )
    block_fraction = _block_fraction_sql(block_documents)
    blocks = steps.store(
        flagged_followers.groupBy("leader")
        .agg(
            expr(f"ceil(sum(IF(is_stray, {block_fraction}, 0))) AS stray_blocks"),
            expr(f"ceil(sum(IF(is_stray, 0, {block_fraction}))) AS linked_blocks"),
            F.count("*").alias("followers"),
        )
        .filter("stray_blocks > 0 AND followers > 1")
    )
    return CandidateGroups(flagged_followers, blocks)


def _find_links_in_tiles(
    groups: CandidateGroups, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compare each member that did not match its leader with the other members of its group.

    Unmatched members are hashed into the first blocks and matched members into the rest. Two blocks of matched members
    never need to be compared, so the cost is linear in the group size when most members match their leader.
    """
    pair_hash = "xxhash64(leader, member)"
    tiles = (
        groups.followers.join(groups.blocks, "leader")
        .join(_disable_broadcast(texts).withColumnRenamed("doc_id", "member"), "member")
        .selectExpr(
            "*",
            f"IF(is_stray, pmod({pair_hash}, stray_blocks), stray_blocks + pmod({pair_hash}, linked_blocks)) AS block",
            "explode(sequence(0, stray_blocks + IF(is_stray, linked_blocks, 0) - 1)) AS other",
        )
        # A tile compares all pairs of its documents, so a block only needs its own tile if it is the only block.
        .filter("block != other OR stray_blocks + linked_blocks = 1")
        .selectExpr(
            "leader",
            "least(block, other) AS first",
            "greatest(block, other) AS second",
            "member",
            "text",
        )
    )
    return tiles.groupBy("leader", "first", "second").applyInArrow(
        lambda tile: _link_tile(tile, similarity), LINK_SCHEMA
    )


def _link_tile(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Link each document to the root of its connected component within the tile, giving at most one link each."""
    sets = [
        hashes
        for batch in slice_batches(tile.to_batches(), "text")
        for hashes in similarity.sets(batch["text"])
    ]
    sketches = [hashes[: similarity.sketch_size] for hashes in sets]
    is_candidate = _compute_intersection_sizes(
        sketches
    ) >= similarity.least_estimate * _get_set_sizes(sketches)
    rows = np.flatnonzero((is_candidate & is_candidate.T).sum(axis=1) > 1)
    sets = [sets[row] for row in rows]
    is_link = similarity.is_reached(
        _compute_intersection_sizes(sets),
        _get_set_sizes(sets)[:, None],
        _get_set_sizes(sets),
    )

    root = np.full(len(rows), -1)
    for start in range(len(rows)):
        frontier = [start] if root[start] < 0 else []
        while len(frontier):
            root[frontier] = start
            frontier = np.flatnonzero(is_link[frontier].any(axis=0) & (root < 0))
    ids = tile["member"].to_numpy()[rows]
    return pa.table({"leader": ids[root], "member": ids}).filter(ids[root] != ids)


def _compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the values found in multiple sets."""
    sizes = _get_set_sizes(sets)
    values = np.concatenate([np.empty(0, np.int64), *sets])
    order = values.argsort()
    _, frequencies = np.unique(values[order], return_counts=True)
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    column_idx = np.repeat(np.arange(len(frequencies)), frequencies)
    offsets = lengths_to_offsets(frequencies)

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(frequencies), COLUMN_BATCH_SIZE):
        end = min(start + COLUMN_BATCH_SIZE, len(frequencies))
        incidence = np.zeros((len(sets), end - start), np.float32)
        incidence[
            set_idx[offsets[start] : offsets[end]],
            column_idx[offsets[start] : offsets[end]] - start,
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes
