"""Test that word and n-gram hashes are equal exactly when the underlying words are equal."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm import arrays
from lakeferry.llm.words import hash_ngrams, hash_words
from tests.llm.corpora import split

TEXTS = st.lists(st.none() | st.text("aAb\x00é\xa0 \n\t\x1c", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans(), st.booleans())
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n, fold_case, short_as_one):
    word_hashes = hash_words(
        pa.array(["skipped", *texts], pa.string()).slice(1), fold_case=fold_case
    )
    ngram_hashes = hash_ngrams(word_hashes, n, short_as_one=short_as_one)
    pairs = set()
    for row_index, text in enumerate(texts):
        words = split(text.replace("A", "a") if text and fold_case else text)
        expected = list(zip(*(words[offset:] for offset in range(n)))) or (
            [tuple(words)] if words and short_as_one else []
        )
        pairs |= set(zip(expected, ngram_hashes.of(row_index), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_long_word_hashes_depend_on_every_character():
    words = ["x" * position + "y" + "x" * (40 - position) for position in range(41)] + [
        "x" * length for length in range(1, 42)
    ]
    assert len(set(hash_words(pa.array([" ".join(words)])).values)) == len(words)


def test_slice_batches_preserves_rows_and_limits_text_size():
    batch = pa.record_batch(
        {"text": [None, "x" * 3_000_000, *["y" * 300_000] * 10, ""]}
    )
    slices = list(arrays.slice_batches([batch.slice(0, 0), batch], "text"))
    assert pa.Table.from_batches(slices).to_pydict() == batch.to_pydict()
    assert all(
        sum(len(text or "") for text in batch_slice["text"].to_pylist()[1:])
        <= arrays.SLICE_BYTES
        for batch_slice in slices
    )
