"""Align the tokens that two tokenizers produce for the same texts, for cross-tokenizer distillation.

Both tokenizations cover the same bytes. An as-of join finds the token on the other side that covers each token's start
offset. When two tokens overlap, one starts within the other, so joining in both directions finds all overlaps.
A pair that ends at the same byte is a link, and closes a group: the minimal token spans that decode to the same text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, explode_outer, expr

from lakeferry.llm.arrays import (
    to_binary_array,
    to_list_array,
    slice_batches,
    flatten_lists,
)
from lakeferry.llm.steps import id_and_text
from lakeferry.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    CachingEncoder,
    BroadcastTokenizer,
)

# Optional output columns, each computed by the ``Alignment`` method of the same name.
OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "array<struct<a: int, b: int, n_bytes: int>>",
    "groups": "string",
    "links": "array<long>",
}
# A link is packed into one 64-bit integer: the A token ID in the high bits, the B token ID in the low bits.
ID_BITS = 32
# Each token needs about a dozen intermediate 64-bit values, so align in small batches to limit memory use.
ALIGNMENT_BATCH_BYTES = 1 << 18
# Separator after an ID in the ``groups`` string: within a side, after side A, after side B, and at the end.
SEPARATORS = (",", "|", ";", "")


class TokenizedBatch(NamedTuple):
    """One tokenizer's output for a batch. Token ``i`` spans the batch's bytes from ``edges[i]`` to ``edges[i + 1]``."""

    ids: np.ndarray
    offsets: np.ndarray
    edges: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, encoded: pa.Array, encoder: CachingEncoder) -> TokenizedBatch:
        ids, offsets = flatten_lists(encoded)
        return cls(ids, offsets, *_decode_tokens(encoder.token_bytes, ids, offsets))

    def starts(self) -> pd.DataFrame:
        doc_indices = np.repeat(np.arange(len(self.texts)), np.diff(self.offsets))
        return pd.DataFrame(
            {"document": doc_indices, "start": self.edges[:-1]}, copy=False
        )


def _decode_tokens(
    token_bytes: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Decode token IDs, returning the tokens' byte offsets and the text between consecutive ``offsets``."""
    _, byte_offsets, data = token_bytes.take(token_ids).buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64, len(token_ids) + 1)
    return byte_offsets, to_binary_array(byte_offsets[offsets], data or b"")


def _find_covering_tokens(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """For each left token, find the index of the last right token in the same document that starts at or before it."""
    return pd.merge_asof(
        left, right.reset_index(names="token"), on="start", by="document"
    )["token"].to_numpy(np.int64)


class Alignment:
    """The overlaps and links between two tokenizations of the same texts. Tokens are indexed across the batch."""

    def __init__(self, a: TokenizedBatch, b: TokenizedBatch):
        self.a, self.b = a, b
        a_starts, b_starts = a.starts(), b.starts()
        a_to_b = _find_covering_tokens(a_starts, b_starts)
        b_to_a = _find_covering_tokens(b_starts, a_starts)
        # Tokens with the same start offset match in both directions, so deduplicate by keeping the A-to-B match.
        unaligned_b = np.flatnonzero(b.edges[:-1] != a.edges[b_to_a])
        self._pairs = np.concatenate(
            [np.arange(len(a.ids)), b_to_a[unaligned_b]]
        ), np.concatenate([a_to_b, unaligned_b])
        has_same_end = a.edges[1:][self._pairs[0]] == b.edges[1:][self._pairs[1]]
        # The matches from each direction are already sorted, so a stable sort only has to merge them.
        self._last_a, self._last_b = (
            np.sort(tokens.compress(has_same_end), kind="stable")
            for tokens in self._pairs
        )
        self.group_offsets = self._last_a.searchsorted(a.offsets)

    def a_ids(self) -> pa.Array:
        return to_list_array(self.a.offsets, self.a.ids.astype(np.int32))

    def b_ids(self) -> pa.Array:
        return to_list_array(self.b.offsets, self.b.ids.astype(np.int32))

    def overlaps(self) -> pa.Array:
        a, b = (np.sort(tokens, kind="stable") for tokens in self._pairs)
        n_bytes = np.minimum(self.a.edges[a + 1], self.b.edges[b + 1]) - np.maximum(
            self.a.edges[a], self.b.edges[b]
        )
        offsets = a.searchsorted(self.a.offsets)
        first_a, first_b = (
            np.repeat(side.offsets[:-1], np.diff(offsets)) for side in (self.a, self.b)
        )
        fields = [
            field.astype(np.int32) for field in (a - first_a, b - first_b, n_bytes)
        ]
        return to_list_array(
            offsets, pa.StructArray.from_arrays(fields, ["a", "b", "n_bytes"])
        )

    def links(self) -> pa.Array:
        packed_ids = (
            self.a.ids[self._last_a].astype(np.int64) << ID_BITS
            | self.b.ids[self._last_b]
        )
        return to_list_array(self.group_offsets, packed_ids)

    def groups(self) -> pa.Array:
        sizes = np.column_stack(
            [np.diff(self._last_a, prepend=-1), np.diff(self._last_b, prepend=-1)]
        ).ravel()
        is_b = np.repeat(np.tile([False, True], len(self._last_a)), sizes)
        ends = sizes.cumsum() - 1
        offsets = self.a.offsets + self.b.offsets
        codes = np.empty(len(is_b), np.int32)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = (
            self.a.ids,
            self.b.ids,
        )
        codes *= len(SEPARATORS)
        codes[ends[0::2]] += SEPARATORS.index("|")
        codes[ends[1::2]] += SEPARATORS.index(";")
        codes[np.unique(offsets[offsets > 0]) - 1] += SEPARATORS.index(
            ""
        ) - SEPARATORS.index(";")
        dict_encoded = pa.array(codes).dictionary_encode()
        ids, separators = np.divmod(dict_encoded.dictionary.to_numpy(), len(SEPARATORS))
        id_strings = pc.binary_join_element_wise(
            pa.array(ids).cast(pa.string()), pa.array(SEPARATORS).take(separators), ""
        )
        texts = _decode_tokens(
            id_strings.cast(pa.large_binary()), dict_encoded.indices, offsets
        )[1]
        return texts.cast(pa.binary()).view(pa.string())


def align_tokens(
    docs: DataFrame,
    tokenizer_a: str,
    tokenizer_b: str,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Return ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``, and ``outputs`` for each row, without a shuffle.

    - ``a_ids``, ``b_ids``: token IDs of the text with a leading space. Special token strings are encoded as plain text.
    - ``overlaps``: the indices ``a`` and ``b`` of each overlapping token pair, in order, and the shared ``n_bytes``.
    - ``groups``: the token IDs formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: the last token IDs of each group, packed as ``a << 32 | b``.

    A text has no tokens if it is null or empty, or if either tokenization does not round-trip exactly. Null and
    duplicate IDs pass through, other columns are ignored, and empty input produces no rows. Texts are never split, so
    a very long one needs about 80 bytes of memory per input byte.

    :param tokenizer_a: path to a byte-level ``.json`` file or a SentencePiece model; likewise for ``tokenizer_b``.
    """
    if not set(outputs) <= OUTPUT_TYPES.keys():
        raise ValueError(f"outputs must be among {', '.join(OUTPUT_TYPES)}")
    tokenizers = [
        BroadcastTokenizer(docs.sparkSession, path)
        for path in (tokenizer_a, tokenizer_b)
    ]

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = dict(zip("ab", (tokenizer.encoder() for tokenizer in tokenizers)))
        for batch in slice_batches(
            _encode_batches(batches, encoders), "text", size=ALIGNMENT_BATCH_BYTES
        ):
            alignment = Alignment(*_build_lossless_tokenizations(batch, encoders))
            counts = {
                "n_a": alignment.a.offsets,
                "n_b": alignment.b.offsets,
                "n_groups": alignment.group_offsets,
            }
            columns = {
                "doc_id": batch["doc_id"],
                **{name: np.diff(offsets) for name, offsets in counts.items()},
            }
            yield pa.record_batch(
                columns | {name: getattr(alignment, name)() for name in outputs}
            )

    prefixed_df = id_and_text(docs).selectExpr(
        "doc_id", "binary(IF(text != '', ' ' || text, '')) AS text"
    )
    outputs_ddl = "".join(f", {name} {OUTPUT_TYPES[name]}" for name in outputs)
    return prefixed_df.mapInArrow(
        align_batches, f"doc_id long, n_a long, n_b long, n_groups long{outputs_ddl}"
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoders: dict[str, CachingEncoder]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", size=ENCODE_BATCH_BYTES):
        for name, encoder in encoders.items():
            texts = (
                pc.binary_replace_slice(batch["text"], 0, 1, "")
                if encoder.model.adds_space
                else batch["text"]
            )
            batch = batch.append_column(name, encoder.encode(texts))
            pa.default_memory_pool().release_unused()
        yield batch


def _build_lossless_tokenizations(
    batch: pa.RecordBatch, encoders: dict[str, CachingEncoder]
) -> list[TokenizedBatch]:
    """Return both tokenizations, with no tokens for any text that fails to round-trip through either tokenizer."""
    tokenizations = [
        TokenizedBatch.of(batch[name], encoder) for name, encoder in encoders.items()
    ]
    is_lossless = pc.and_(
        *(
            pc.equal(side.texts, batch["text"].cast(pa.large_binary()))
            for side in tokenizations
        )
    )
    if not is_lossless.false_count:
        return tokenizations
    lossless_ids = {
        name: pc.if_else(is_lossless, batch[name], pa.scalar([], batch[name].type))
        for name in encoders
    }
    return [
        TokenizedBatch.of(lossless_ids[name], encoder)
        for name, encoder in encoders.items()
    ]


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Build the translation table: ``a_id``, ``b_id``, link ``count``, and ``is_best`` (highest count per ``b_id``).

    In each linked pair one token is a suffix of the other, so the row count is roughly bounded by the size of the two
    vocabularies in bytes, regardless of corpus size. Each task pre-aggregates its links before the shuffle.
    """
    counts_df = (
        aligned_df.select(explode("links").alias("link")).groupBy("link").count()
    )
    pairs_df = counts_df.selectExpr(
        f"int(link >> {ID_BITS}) AS a_id",
        f"int(link % {1 << ID_BITS}) AS b_id",
        "count",
    )
    return pairs_df.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned_df: DataFrame, link_counts_df: DataFrame) -> DataFrame:
    """Score each ``doc_id`` against a ``count_links`` table, returning ``n_links``, ``n_best`` and ``count_sum``.

    A low ratio of best links indicates a text that the two tokenizers segment unusually. Pairs missing from the table
    count as 0. Rows with the same ID, including null, are aggregated together. The table is broadcast because its
    size is bounded by the vocabularies.
    """
    lookup_df = link_counts_df.selectExpr(
        f"(bigint(a_id) << {ID_BITS}) + b_id AS link", "count", "is_best"
    )
    return (
        aligned_df.select("doc_id", explode_outer("links").alias("link"))
        .join(broadcast(lookup_df), "link", "left")
        .groupBy("doc_id")
        .agg(
            expr("count(link) AS n_links"),
            expr("count_if(is_best) AS n_best"),
            expr("coalesce(sum(count), 0) AS count_sum"),
        )
    )
