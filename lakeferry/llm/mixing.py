"""Mix sources according to target weights, producing shards of fixed-length blocks.

Each source's words are concatenated and split into blocks. Every output shard samples its per-source block counts
from a multinomial distribution. A source's draws are numbered consecutively, and a keyed permutation maps each draw
number to a block index, so blocks are sampled without replacement within an epoch. A join on the block index then
fetches the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    ceil,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeferry.functions.frames import create_report_df
from lakeferry.functions.skew import with_preceding_aggregates
from lakeferry.llm.arrays import GOLDEN_GAMMA, runs, mix64
from lakeferry.llm.steps import Steps, id_and_text, stored
from lakeferry.llm.words import bind_once, word_count, split_words

Weights = Mapping[str | None, float] | Callable[[Column], Column]

# The broadcast holds one count per source band and shard range, so its size is bounded for any number of sources
# and shards.
MAX_BANDS = 1024
MAX_RANGES = 256
RANGE_PARTS = 16
DOCUMENTS_PER_RUN = 2048
FEISTEL_ROUNDS = 4
# Decimal sums do not depend on the order of addition, which keeps reruns deterministic.
WEIGHT_TYPE = "decimal(28,15)"
ALLOCATION_COLUMNS = ["range", "source_no", "source_size", "quota", "drawn", "draws"]
SLOT_COLUMNS = ["shard", "slot", "source_no", "block", "length"]


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan that references document spans. Call ``blocks`` to fetch their text."""

    sources: DataFrame  # source_no, source, source_size, target
    documents: (
        DataFrame  # doc_id, source_no, size, offset of its first word within its source
    )
    slots: DataFrame  # shard, slot, source_no, block, length
    block_words: int

    def pieces(self) -> DataFrame:
        """Return one row per document span in a slot: ``n_words`` words from ``first_word``, at offset ``place``."""
        spans = self.documents.filter("size > 0").select(
            "doc_id", "source_no", inline(self._parts())
        )
        span_length = least("n_words", col("length") - col("place"))
        return (
            spans.join(self.slots, ["source_no", "block"])
            .filter(span_length > 0)
            .select(
                "shard",
                "slot",
                "place",
                "doc_id",
                "first_word",
                span_length.alias("n_words"),
            )
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mixed blocks: ``shard``, ``slot``, ``source``, ``n_words``, ``text`` and contributing ``doc_ids``.

        If different texts share an id, a block takes its span from only one of those whose word count matches the
        size planned for that id.
        """

        def build_text_spans(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                return span.withField(
                    "text",
                    array_join(F.slice(words, span.first_word + 1, span.n_words), " "),
                )

            return when(
                F.size(words) == col("size"), transform(self._parts(), with_text)
            )

        packed_blocks = (
            id_and_text(docs)
            .join(self.documents.filter("size > 0").hint("shuffle_hash"), "doc_id")
            .select(
                "doc_id",
                "source_no",
                inline(bind_once(split_words("text"), build_text_spans)),
            )
            .groupBy("source_no", "block")
            .agg(
                array_sort(collect_set(struct("place", "doc_id", "text"))).alias(
                    "parts"
                )
            )
            .withColumn(
                "parts",
                expr(
                    "filter(parts, (part, i) -> NOT part.place <=> get(parts, i - 1).place)"
                ),
            )
        )
        slots = self.slots.join(self.sources.select("source_no", "source"), "source_no")
        return packed_blocks.join(
            slots.hint("shuffle_hash"), ["source_no", "block"]
        ).selectExpr(
            "shard",
            "slot",
            "source",
            "length AS n_words",
            "substring_index(array_join(parts.text, ' '), ' ', int(length)) AS text",
            "filter(parts, part -> part.place < length).doc_id AS doc_ids",
        )

    def _parts(self) -> Column:
        """Return an array column of a document's spans, split at block boundaries."""
        size = self.block_words
        first_word = f"greatest(block * {size} - offset, 0)"
        return expr(
            f"""transform(sequence(offset div {size}, (offset + size - 1) div {size}), block -> struct(
                block,
                greatest(offset - block * {size}, 0) AS place,
                {first_word} AS first_word,
                least((block + 1) * {size} - offset, size) - {first_word} AS n_words))"""
        )


def solve_water_filling(
    total: Fraction, get_level_sums: Callable[[Fraction], tuple[Fraction, Fraction]]
) -> Fraction:
    """Return the level, in words per unit of weight, that allocates ``total`` with no source exceeding its cap.

    :param get_level_sums: given a level, returns the summed caps of the sources that have reached their cap and the
        summed weights of the rest.
    """
    level = Fraction(0)
    while True:
        capped_words, uncapped_weight = get_level_sums(level)
        if not uncapped_weight or total - capped_words <= level * uncapped_weight:
            return level
        level = (total - capped_words) / uncapped_weight


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, sampling each ``source`` according to its weight.

    Each source contributes its target, rounded to a whole word, and no word is sampled more than ``max_repeats``
    times. All blocks are full except the last block of each epoch of a source and the block that reaches its target.
    The plan depends only on the rows and the seed, not on row order or partitioning.

    A null source is treated like any other source. Null and empty texts have size 0 and are never sampled; a source
    with only such texts has target 0. Rows with a null id are dropped, and rows are deduplicated by id. Empty input
    produces an empty mix. Sources are kept in a DataFrame, so there may be as many sources as documents.

    :param weights: a mapping from source to weight, where missing sources get 0; or a function from the source index
        column (zero-based, in code point order, nulls last) to a weight column. Weights are rounded to 15 decimal
        places; null and negative weights are treated as 0.
    """
    with Steps(docs.sparkSession) as steps:
        doc_sizes = steps.store(
            docs.filter(col("doc_id").isNotNull())
            .select(
                col("doc_id").cast("long"),
                col("source").cast("string"),
                word_count("text").alias("size"),
            )
            .groupBy("doc_id")
            .agg(F.max(struct("size", "source")).alias("largest"))
            .select("doc_id", "largest.*")
        )
        sources = stored(
            _with_targets(
                steps.store(_compute_source_weights(doc_sizes, weights)),
                share,
                max_repeats,
            )
        )
        documents = stored(_with_offsets(doc_sizes, sources, seed))
    # Materialise the slots. Otherwise Spark estimates their size from the much smaller sources table and broadcasts them.
    slots = stored(_assign_slots(sources, block_words, shard_blocks, seed))
    return MixPlan(sources.drop("run_count"), documents, slots, block_words)


def _compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(F.count("*") / DOCUMENTS_PER_RUN).alias("run_count"),
    )
    totals = totals.withColumn("is_last", col("source").isNull())
    sources = with_preceding_aggregates(
        totals, [], ["is_last", "source"], sums={"source_no": "1"}
    ).drop("is_last")
    if callable(weights):
        sources = sources.withColumn("weight", weights(col("source_no")))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_report_df(
            doc_sizes.sparkSession, rows, "listed string, weight double"
        )
        sources = sources.join(
            weights_df, col("source").eqNullSafe(col("listed")), "left"
        ).drop("listed")
    return sources.withColumn("weight", greatest("weight", lit(0)).cast(WEIGHT_TYPE))


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate words by weight, capping each source at ``max_repeats`` times its size and redistributing the excess."""
    cap = col("source_size") * max_repeats
    weight = col("weight")

    def get_level_sums(level: Fraction) -> tuple[Fraction, Fraction]:
        is_capped = cap <= weight * float(level)
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        return Fraction(capped_words or 0), Fraction(uncapped_weight or 0)

    level = solve_water_filling(
        (sources.agg(F.sum("source_size")).first()[0] or 0) * Fraction(share),
        get_level_sums,
    )
    target = least(weight * float(level), cap).alias("target")
    return sources.select("source_no", "source", "source_size", target, "run_count")


def _with_offsets(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Compute each document's word offset within its source, with the documents concatenated in random order.

    Documents are hashed into small buckets (the ``run`` column). The cumulative sum is computed within each bucket and
    then over the bucket totals, so no window partition holds more than one bucket of documents, even for the largest
    source.
    """
    bucketed_docs = doc_sizes.join(
        sources, doc_sizes.source.eqNullSafe(sources.source)
    ).selectExpr(
        "doc_id",
        "source_no",
        "size",
        f"pmod(xxhash64(doc_id, {seed}), run_count) AS run",
    )

    def sum_preceding_sizes(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_offsets = (
        bucketed_docs.groupBy("source_no", "run")
        .agg(F.sum("size").alias("size"))
        .select(
            "source_no",
            "run",
            sum_preceding_sizes(Window.partitionBy("source_no").orderBy("run")).alias(
                "run_offset"
            ),
        )
    )
    offset_in_bucket = sum_preceding_sizes(
        Window.partitionBy("source_no", "run").orderBy(
            xxhash64("doc_id", lit(seed)), "doc_id"
        )
    )
    return bucketed_docs.join(bucket_offsets, ["source_no", "run"]).select(
        "doc_id",
        "source_no",
        "size",
        (col("run_offset") + offset_in_bucket).alias("offset"),
    )


def allocate_draws(
    draws: np.ndarray, capacities: Iterable[int], rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """For each capacity, yield multinomial per-source counts that sum to it.

    Probabilities are proportional to each source's remaining draws, and any excess over those is resampled. Individual
    counts are therefore random, while the totals are exact.
    """
    remaining = draws.copy()
    for capacity in capacities:
        counts = np.zeros_like(remaining)
        while shortfall := capacity - counts.sum():
            sampled = np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
            counts += sampled
            remaining -= sampled
        yield counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` through the pseudorandom permutation of ``range(size)`` selected by its ``key``.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range. The
    permutation is never materialised in memory.
    """
    half_bits = ((np.frexp(size.astype(float))[1] + 1) // 2).astype(np.uint64)
    result = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_idx in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64((key[pending] + np.uint64(round_idx)) * GOLDEN_GAMMA + right)
                & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending].astype(np.int64) >= size[pending]]
    return result.astype(np.int64)


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign blocks to slots in three stages: allocate source bands to shard ranges on the driver, split each band's
    allocation among its sources in one task, and split each range's allocation among its shards in another.
    """

    def block_count_sql(words_sql: str) -> str:
        return f"({words_sql} + {block_words - 1}) div {block_words}"

    source_draws = (
        sources.selectExpr("source_no", "source_size", "bigint(rint(target)) AS quota")
        .filter("quota > 0")
        .selectExpr(
            "*",
            f"source_no % {MAX_BANDS} AS band",
            f"quota div source_size * ({block_count_sql('source_size')}) + {block_count_sql('quota % source_size')} AS draws",
        )
    )
    band_draws = np.zeros(MAX_BANDS, np.int64)
    for band, count in source_draws.groupBy("band").sum("draws").collect():
        band_draws[band] = count
    total = int(band_draws.sum())
    shards_per_range = max(math.ceil(total / shard_blocks / MAX_RANGES), 1)
    range_counts = list(
        allocate_draws(
            band_draws,
            _split_into_capacities(total, shards_per_range * shard_blocks),
            np.random.default_rng([seed, 0]),
        )
    )
    sc = sources.sparkSession.sparkContext
    broadcast_counts = sc.broadcast(np.array(range_counts))

    def allocate_band(band: pa.Table) -> pa.Table:
        band_idx = band["band"][0].as_py()
        rng = np.random.default_rng([seed, 1, band_idx])
        return _allocate_to_ranges(
            band.sort_by("source_no"), broadcast_counts.value[:, band_idx], rng
        )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_allocations = pa.Table.from_batches(batches).sort_by("source_no")
        first_shard = range_allocations["range"][0].as_py() * shards_per_range
        yield from _generate_range_slots(
            range_allocations, first_shard, block_words, shard_blocks, seed
        )

    # Each allocation row expands into many slots, so adaptive query execution must not coalesce these partitions.
    num_partitions = max(min(len(range_counts), sc.defaultParallelism), 1)
    allocations = source_draws.groupBy("band").applyInArrow(
        allocate_band, _long_columns_ddl(ALLOCATION_COLUMNS)
    )
    return (
        allocations.repartition(num_partitions, "range")
        .groupBy("range")
        .applyInArrow(generate_slots, _long_columns_ddl(SLOT_COLUMNS))
    )


def _allocate_to_ranges(
    band: pa.Table, capacities: np.ndarray, rng: np.random.Generator
) -> pa.Table:
    """Return one row per range and source, with its ``draws`` in that range and the count ``drawn`` in earlier ones."""
    source_columns = np.stack(
        [band[name].to_numpy() for name in ("source_no", "source_size", "quota")]
    )
    drawn = np.zeros(len(band), np.int64)
    allocations = []
    for range_idx, counts in enumerate(
        allocate_draws(band["draws"].to_numpy(), capacities, rng)
    ):
        active_rows = np.flatnonzero(counts)
        allocations.append(
            np.vstack(
                [
                    np.full(len(active_rows), range_idx),
                    source_columns[:, active_rows],
                    drawn[active_rows],
                    counts[active_rows],
                ]
            )
        )
        drawn += counts
    return pa.table(
        list(np.ascontiguousarray(np.hstack(allocations))), names=ALLOCATION_COLUMNS
    )


def _generate_range_slots(
    allocations: pa.Table,
    first_shard: int,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the slots of one range, one batch per shard."""
    _, sources, sizes, quotas, drawn, draws = (
        allocations[name].to_numpy().copy() for name in ALLOCATION_COLUMNS
    )
    rng = np.random.default_rng([seed, 2, first_shard])
    for shard, (active_rows, counts) in enumerate(
        _allocate_to_shards(draws, shard_blocks, rng), first_shard
    ):
        group_idx, draw_offset = runs(counts)
        row = active_rows[group_idx]
        source, size = sources[row], sizes[row]
        epoch, index = np.divmod(drawn[row] + draw_offset, -(-size // block_words))
        drawn[active_rows] += counts
        length = np.minimum(
            np.minimum(size, quotas[row] - epoch * size) - index * block_words,
            block_words,
        )
        # A source's final partial block stays last in every epoch, so the draw number determines the block length.
        block = index.copy()
        is_full = index < size // block_words
        key = mix64(
            mix64((source + (seed << 32)).astype(np.uint64)) + epoch.astype(np.uint64)
        )
        block[is_full] = permute(
            index[is_full], size[is_full] // block_words, key[is_full]
        )
        slot = rng.permutation(len(source))
        yield pa.record_batch(
            [np.full(len(source), shard), slot, source, block, length],
            names=SLOT_COLUMNS,
        )


def _allocate_to_shards(
    draws: np.ndarray, shard_blocks: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each shard's source indices and counts. Recursing by sub-range skips sources with no draws in it."""
    total = int(draws.sum())
    subrange_blocks = shard_blocks * math.ceil(total / shard_blocks / RANGE_PARTS)
    for counts in allocate_draws(
        draws, _split_into_capacities(total, subrange_blocks), rng
    ):
        active_rows = np.flatnonzero(counts)
        if subrange_blocks == shard_blocks:
            yield active_rows, counts[active_rows]
        else:
            yield from (
                (active_rows[shard_rows], shard_counts)
                for shard_rows, shard_counts in _allocate_to_shards(
                    counts[active_rows], shard_blocks, rng
                )
            )


def _long_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _split_into_capacities(total: int, max_capacity: int) -> Iterator[int]:
    return (min(max_capacity, total - start) for start in range(0, total, max_capacity))
