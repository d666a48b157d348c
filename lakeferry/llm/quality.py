"""A quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from lakeferry.llm.arrays import lengths_to_offsets, slice_batches
from lakeferry.llm.steps import id_and_text
from lakeferry.llm.words import WHITESPACE_BYTES, hash_ngrams, hash_words
from lakeferry.storage.shared import checkpoint_dataframe

# Punctuation runs are separate tokens, so the weight learnt for "###" applies regardless of the adjacent word.
BYTE_CLASS_TABLE = bytes(
    0 if byte in WHITESPACE_BYTES else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)

# Reserved feature indices that no n-gram hashes to: the bias term and two word-independent repetition ratios.
BIAS, REPEATED_NGRAMS, REPEATED_WORDS = range(3)
RESERVED = 3

EXAMPLES_PER_SHARD = 4000
# Shards emit fixed-point updates in multiples of this unit, so their sum does not depend on task completion order.
UNIT = 2.0**-32


@dataclass(frozen=True)
class NgramFeaturizer:
    """Encodes texts as sparse vectors: the square root of each n-gram's relative frequency, for n up to ``order``."""

    order: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        return RESERVED + (1 << self.bits)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features in COO format (row indices, feature indices, values), sorted by row."""
        words = hash_words(texts, classes=BYTE_CLASS_TABLE)
        rows = np.arange(len(texts))
        keys = []
        for n in range(1, self.order + 1):
            ngrams = hash_ngrams(words, n)
            buckets = (ngrams.values >> np.uint64(64 - self.bits)).astype(np.int64)
            keys.append(np.repeat(rows, ngrams.sizes) << self.bits | buckets)
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        row_idx = unique_keys >> self.bits
        totals = np.maximum(np.bincount(row_idx, counts, len(rows)), 1)

        word_rows = np.repeat(rows, words.sizes)
        is_repeat = (words.values[1:] == words.values[:-1]) & (
            word_rows[1:] == word_rows[:-1]
        )
        reserved = np.ones((len(rows), RESERVED))
        reserved[:, REPEATED_NGRAMS] = (
            np.bincount(row_idx, counts - 1, len(rows)) / totals
        )
        reserved[:, REPEATED_WORDS] = np.bincount(
            word_rows[1:], is_repeat, len(rows)
        ) / np.maximum(words.sizes, 1)

        insert_idx = np.repeat(row_idx.searchsorted(rows), RESERVED)
        return (
            np.insert(row_idx, insert_idx, np.repeat(rows, RESERVED)),
            np.insert(
                RESERVED + (unique_keys & ((1 << self.bits) - 1)),
                insert_idx,
                np.tile(np.arange(RESERVED), len(rows)),
            ),
            np.insert(np.sqrt(counts / totals[row_idx]), insert_idx, reserved.ravel()),
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """The FTRL-Proximal optimizer (McMahan et al., 2013). Tracks adjusted and squared gradient sums per feature."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, feature_idx: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update both rows of ``state`` in place with one training example."""
        sums = state[0, feature_idx]
        squares = state[1, feature_idx]
        weights = self.weights(sums, squares)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_squares = squares + gradient**2
        state[0, feature_idx] = (
            sums
            + gradient
            - (np.sqrt(new_squares) - np.sqrt(squares)) / self.alpha * weights
        )
        state[1, feature_idx] = new_squares


@dataclass(frozen=True)
class QualityModel:
    """A model with one weight per hashed feature, so its size depends on ``features.bits`` and not on the corpus."""

    features: NgramFeaturizer
    weights: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 24_000,
    passes: int = 4,
    features: NgramFeaturizer = NgramFeaturizer(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a binary classifier that predicts the ``quality`` label (0 or 1) from the text.

    Examples are hash-partitioned into shards. In each pass, every shard runs the online optimizer over its examples,
    starting from the broadcast state, and the updates are averaged. Training is deterministic.

    Labels that are null or neither 0 nor 1 are ignored, as are those with a null id or no matching document. Labels
    are deduplicated by id, keeping the lowest on conflict. With no training examples, every score is 0.5.

    :param labels: a DataFrame with ``doc_id`` and ``quality``.
    :param max_examples: maximum number of labelled ids, sampled by hash, to broadcast and train on.
    """
    sc = docs.sparkSession.sparkContext
    sampled_labels = (
        labels.filter(
            col("quality").cast("double").isin(0, 1) & col("doc_id").isNotNull()
        )
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(col("quality").cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    n_shards = max(math.ceil(sampled_labels.count() / EXAMPLES_PER_SHARD), 1)
    examples = checkpoint_dataframe(
        id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .repartition(n_shards, "doc_id")
        .sortWithinPartitions(xxhash64("doc_id", lit(1)), "text")
        .select("text", "label")
    )
    n_partitions = examples.rdd.getNumPartitions()

    state = np.zeros((2, features.size))
    for _ in range(passes):
        state_bc = sc.broadcast(state)
        updates_df = examples.mapInArrow(
            lambda batches, start=state_bc: _train_shards(
                batches, start.value, features, optimizer
            ),
            "feature long, sums long, squares long",
        )
        totals = updates_df.groupBy("feature").sum("sums", "squares").toArrow()
        feature_idx, sums, squares = (column.to_numpy() for column in totals.columns)
        state_bc.destroy()
        state[:, feature_idx] += np.stack([sums, squares]) * UNIT / n_partitions
    return QualityModel(features, optimizer.weights(*state).astype(np.float32))


def _train_shards(
    batches: Iterable[pa.RecordBatch],
    start: np.ndarray,
    features: NgramFeaturizer,
    optimizer: FtrlOptimizer,
) -> Iterator[pa.RecordBatch]:
    state = start.copy()
    for batch in slice_batches(batches, "text"):
        row_idx, feature_idx, values = features.of(batch["text"])
        offsets = lengths_to_offsets(np.bincount(row_idx))
        for begin, end, label in zip(offsets, offsets[1:], batch["label"].to_pylist()):
            optimizer.learn(state, feature_idx[begin:end], values[begin:end], label)
    changed_idx = np.flatnonzero((state != start).any(axis=0))
    sums, squares = np.rint(
        (state[:, changed_idx] - start[:, changed_idx]) / UNIT
    ).astype(np.int64)
    yield pa.record_batch({"feature": changed_idx, "sums": sums, "squares": squares})


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of quality 1, for each row, in one scan with no shuffle.

    The score is a function of the full text only. Null and empty texts are scored with the bias term alone. Null and
    duplicate ids pass through, and other columns are ignored. Very long texts need about 40 bytes of memory per byte
    of text.
    """
    features = model.features
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            row_idx, feature_idx, values = features.of(batch["text"])
            margins = np.bincount(row_idx, weights_bc.value[feature_idx] * values)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}
            )

    return id_and_text(docs).mapInArrow(score_batches, "doc_id long, score double")


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
