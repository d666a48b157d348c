"""A compressed FM-index over one shard's passages. Queries are batched and vectorized with NumPy."""

from __future__ import annotations

import numpy as np

from lakeferry.llm.arrays import changes, lengths_to_offsets

SEPARATOR = 0

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class WaveletTree:
    """An integer sequence stored as one bit vector per bit position, in the pointerless wavelet matrix layout.

    Uses 1.5 bits per value per level, including the precomputed counts for rank queries.
    """

    def __init__(self, values: np.ndarray, max_value: int):
        self._levels = []
        for bit in reversed(range(max(int(max_value).bit_length(), 1))):
            is_set = (values >> bit & 1).astype(bool)
            words = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            word_ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append(
                (bit, words, word_ranks, len(values) - int(word_ranks[-1]))
            )
            values = np.concatenate([values[~is_set], values[is_set]])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (occurrences before its position), plus an offset that depends only on the value."""
        for bit, words, word_ranks, num_zeros in self._levels:
            one_ranks = _rank(words, word_ranks, positions)
            positions = np.where(
                values >> bit & 1, num_zeros + one_ranks, positions - one_ranks
            )
        return positions

    def count_below(self, bounds: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """For each query, count the values in ``[ranges[0], ranges[1])`` that are less than its bound."""
        counts = np.zeros(len(bounds), np.int64)
        for bit, words, word_ranks, num_zeros in self._levels:
            one_ranks = _rank(words, word_ranks, ranges)
            is_set = bounds >> bit & 1
            zero_ranks = ranges - one_ranks
            counts += is_set * (zero_ranks[1] - zero_ranks[0])
            ranges = np.where(is_set, num_zeros + one_ranks, zero_ranks)
        return counts


def _rank(
    words: np.ndarray, word_ranks: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_idx = positions >> 6
    return word_ranks.take(word_idx) + np.bitwise_count(
        words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Each separator gets a distinct rank, so the longest passage bounds the number of iterations.
    """
    is_separator = text == SEPARATOR
    ranks = np.where(
        is_separator, is_separator.cumsum(), text + is_separator.sum()
    ).astype(np.int64)
    step = 1
    while True:
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        order = keys.argsort()
        is_new_key = changes(keys[order])
        if is_new_key.all():
            return order
        ranks[order] = is_new_key.cumsum()
        step *= 2


class FmIndex:
    """An FM-index holding the Burrows-Wheeler transform of the passages and the passage ordinal of each suffix.

    Both are stored as wavelet trees. Neither the text nor the suffix array is retained.

    :param text: positive symbols, with a ``SEPARATOR`` after each passage.
    :param ordinals: for each symbol, the position of its passage in corpus order.
    :param max_ordinal: the largest ordinal that a query may have.
    """

    def __init__(self, text: np.ndarray, ordinals: np.ndarray, max_ordinal: int):
        suffix_array = build_suffix_array(text)
        frequencies = np.bincount(text)
        symbols = np.arange(len(frequencies))
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], symbols[-1])
        self._ages = WaveletTree(ordinals[suffix_array], max_ordinal)
        self._shift = lengths_to_offsets(frequencies)[:-1] - self._transform.descend(
            symbols, np.zeros_like(symbols)
        )

    def matching_statistics(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ordinals: np.ndarray,
    ) -> np.ndarray:
        """For each query, return the length of the longest suffix of ``stream[start:end]`` found in an earlier passage.

        Backward search prepends one symbol at a time, and continues while the range of matching suffixes contains
        one with a smaller passage ordinal than the query's.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(ends > starts)
        ranges = np.repeat([[0], [self._size]], len(active), axis=1)
        while len(active):
            symbols = stream[ends[active] - lengths[active] - 1]
            prev_match_counts = ranges[1] - ranges[0]
            ranges = self._shift[symbols] + self._transform.descend(symbols, ranges)
            # If every match was extended, so was the one in an earlier passage, and the ordinal check can be skipped.
            is_found = ranges[1] - ranges[0] == prev_match_counts
            to_check = np.flatnonzero(~is_found)
            is_found[to_check] = (
                self._ages.count_below(ordinals[active[to_check]], ranges[:, to_check])
                > 0
            )
            lengths[active] += is_found
            is_found &= ends[active] - lengths[active] > starts[active]
            active = active[is_found]
            ranges = ranges[:, is_found]
        return lengths
