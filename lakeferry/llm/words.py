"""Word tokenization: Spark column expressions, and vectorized 64-bit hashing of text batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    transform,
)

from lakeferry.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    lengths_to_offsets,
    runs,
    mix64,
    to_utf8_buffer,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

# Maps each byte to a class. A word is a run of bytes of the same class; class 0 marks delimiters.
NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE_BYTES for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Split a text into an array of words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


class HashLists(NamedTuple):
    """One list of hashes per text. The hashes of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]


def hash_words(
    texts: pa.Array, *, fold_case: bool = False, classes: bytes = NON_WHITESPACE_TABLE
) -> HashLists:
    """Hash every word, preserving order. ``fold_case`` lowercases ASCII letters first."""
    data, text_offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(data.translate(classes), np.uint8)
    is_boundary = np.append(changes(byte_classes), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]
    return HashLists(
        _hash_spans(data.lower() if fold_case else data, starts, lengths),
        starts.searchsorted(text_offsets),
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks. Most words fit in the first chunk."""
    u64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = (
        mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        long_span_index, chunk_index = runs(extra_chunk_counts)
        span = long_spans[long_span_index]
        byte_offset = 8 * (chunk_index + 1)
        chunks = (
            u64_view[starts[span] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - byte_offset, 8)]
        )
        chunk_hashes = mix64(
            mix64(chunks) + byte_offset.astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
    return mix64(hashes)


def hash_ngrams(words: HashLists, n: int, *, short_as_one: bool = False) -> HashLists:
    """Hash every word n-gram. A text of 1 to ``n - 1`` words yields no hash, or a single one with ``short_as_one``."""
    sizes = words.sizes
    counts = np.maximum(sizes - n + 1, np.minimum(sizes, 1) if short_as_one else 0)
    # Pad each text with zeros so that n-grams do not cross text boundaries.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], n - 1), 0)
    num_windows = max(len(padded) - n + 1, 0)
    combined = padded[:num_windows].copy()
    for step in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += padded[step : step + num_windows]
    offsets = lengths_to_offsets(counts)
    shift = words.offsets[:-1] + (n - 1) * np.arange(len(sizes)) - offsets[:-1]
    return HashLists(
        mix64(combined[np.arange(offsets[-1]) + np.repeat(shift, counts)]), offsets
    )
