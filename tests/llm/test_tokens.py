"""Test encoding, token shards and alignment against full-text tokenization. All texts are synthetic."""

import hashlib
import json
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeferry.errors import DestinationExists
from lakeferry.llm import plans
from lakeferry.llm.alignment import align_tokens, count_links, score_links
from lakeferry.llm.token_shards import Shard, write_token_shards
from lakeferry.llm.tokenizing import (
    ByteLevelModel,
    CachingEncoder,
    SentencePieceModel,
    resolve_tokenizer_path,
)
from lakeferry.llm.wavelet_matrix import WaveletMatrix
from lakeferry.plans.setting import load
from tests import support
from tests.llm.corpora import LARGE_DATA_CONF, collect_by_id, generate_text, table

TEXT_FRAGMENTS = [
    *"the The it 's 'll ' . , ! ... 7 42 é à ü я 港 😀 ▁ <s> <0x41> <|endoftext|> ﬁ \x00".split(
        " "
    ),
    *[" ", " ", " ", "  ", "\n", "\n", "\r", "\t", " ", "\u0085", " ", "　", "\x1c"],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a▁b",
    "x <|endoftext|> <s>",
    "港口 😀\n\n  end ",
    "long" * 5000,
]


def byte_path() -> str:
    return resolve_tokenizer_path(plans.BYTE_VOCABULARY)


def piece_path() -> str:
    return resolve_tokenizer_path(plans.PIECE_VOCABULARY)


@cache
def byte_tokenizer(plain_specials: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(byte_path())
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


@cache
def piece_tokenizer() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_path())


def encode_byte_level(text: str | None, plain_specials: bool = True) -> list[int]:
    return (
        byte_tokenizer(plain_specials).encode(text or "", add_special_tokens=False).ids
    )


@pytest.fixture(scope="module")
def forgetful_encoders() -> list[CachingEncoder]:
    content = Path(byte_path()).read_bytes()
    models = (
        ByteLevelModel(content, True),
        ByteLevelModel(content, False),
        SentencePieceModel(Path(piece_path()).read_bytes()),
    )
    return [CachingEncoder(model, remembered=50) for model in models]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_piecewise_encoding_matches_full_text_encoding(forgetful_encoders, texts):
    plain_encoder, special_encoder, piece_encoder = forgetful_encoders
    assert all(encoder.model.is_piecewise for encoder in forgetful_encoders)
    assert plain_encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_byte_level(text) for text in texts
    ]
    assert special_encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_byte_level(text, False) for text in texts
    ]
    prefixed_texts = pa.array([text and f" {text}" for text in texts], pa.string())
    assert piece_encoder.encode(prefixed_texts).to_pylist() == [
        piece_tokenizer().encode(text) for text in texts
    ]


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding():
    normalizer_config = {"normalizer": {"type": "Prepend", "prepend": "#"}}
    content = json.dumps(json.loads(Path(byte_path()).read_text()) | normalizer_config)
    encoded = CachingEncoder(ByteLevelModel(content.encode(), True)).encode(
        pa.array(["one two.", "three"])
    )
    assert encoded.to_pylist() == [
        encode_byte_level("#one two."),
        encode_byte_level("#three"),
    ]


@pytest.mark.parametrize(
    "size, largest", [(0, 1), (1, 1), (511, 2), (512, 9), (1025, 70_000), (70_000, 300)]
)
def test_wavelet_matrix_queries_match_source_array(size, largest):
    rng = np.random.default_rng(size)
    values = rng.integers(0, largest, size, np.uint32)
    matrix = Shard.from_bytes(
        Shard(np.array([1]), np.array([0, size]), WaveletMatrix.of(values)).to_bytes()
    ).tokens
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    for value in [*values[:5].tolist(), 0, -1, largest, 2**40]:
        start, end = sorted(rng.integers(0, size + 1, 2))
        assert matrix.count(np.array([value]), start, end)[0] == values[
            start:end
        ].tolist().count(value)
        positions = [
            position
            for batch in matrix.occurrences(value, at_once=100)
            for position in batch
        ]
        assert positions == np.flatnonzero(values.astype(np.int64) == value).tolist()


def test_rejects_corrupted_shard():
    content = Shard(
        np.array([1]),
        np.array([0, 999]),
        WaveletMatrix.of(np.arange(999, dtype=np.uint16)),
    ).to_bytes()
    for corrupted in (
        content[:-9],
        content[:-20] + bytes([content[-20] ^ 1]) + content[-19:],
        zstandard.compress(b"x"),
    ):
        with pytest.raises((zstandard.ZstdError, ValueError)):
            Shard.from_bytes(corrupted)


def test_shards_round_trip_in_order_and_support_lookups(spark, tmp_path):
    rng = random.Random(1)
    rows = [(7 * n % 101 - 5, generate_text(rng, n)) for n in range(90)] + list(
        enumerate(EDGE_CASE_TEXTS, 200)
    )
    rows += [(150, "a copy")] * 40 + [(None, "without an id")]
    with support.settings(spark, LARGE_DATA_CONF):
        shards = write_token_shards(
            table(spark, rows), str(tmp_path), byte_path(), 70_000, shard_tokens=1500
        )
    documents = [
        (doc_id, [*encode_byte_level(text), 70_000])
        for doc_id, text in sorted(rows[:-1], key=lambda row: row[0])
    ]
    starts = accumulate((len(ids) for _, ids in documents), initial=0)
    expected = Counter(
        (doc_id, start, len(ids), tuple(ids))
        for (doc_id, ids), start in zip(documents, starts)
    )
    assert support.to_multiset(shards.documents()) == expected
    assert shards.manifest().count() == len(list(tmp_path.glob("shards/*"))) > 8

    stream = [
        (doc_id, offset, ids[offset:][:3])
        for doc_id, ids in documents
        for offset in range(len(ids))
    ]
    counts = Counter(ngram[0] for *_, ngram in stream)
    assert dict(shards.count([*counts, 70_000, -1, 3]).collect()) == counts
    for phrase in (
        stream[500][2],
        stream[500][2][:1],
        [70_000, encode_byte_level("a copy")[0]],
        [2**20],
    ):
        matches = [
            (doc_id, offset, n)
            for n, (doc_id, offset, ngram) in enumerate(stream)
            if ngram[: len(phrase)] == phrase
        ]
        assert support.to_multiset(shards.find(phrase)) == Counter(matches)
    positions = [*range(0, len(stream), 13), len(stream) - 1]
    positions_df = table(
        spark,
        [(position,) for position in (*positions, 0, None, -1, len(stream))],
        "position long",
    )
    assert support.to_multiset(shards.tokens_at(positions_df)) == {
        (n, stream[n][0], stream[n][2][0]): 1 for n in positions
    }
    with pytest.raises(DestinationExists):
        write_token_shards(table(spark, rows), str(tmp_path), byte_path(), 2)


def test_empty_tables(spark, tmp_path):
    shards = write_token_shards(table(spark, []), str(tmp_path), byte_path(), 2)
    assert (
        shards.documents().isEmpty()
        and shards.tokens_at(spark.range(3).toDF("position")).isEmpty()
    )
    aligned_df = align_tokens(table(spark, []), byte_path(), piece_path())
    assert score_links(aligned_df, count_links(aligned_df)).isEmpty()


def test_token_stream_matches_reference_on_sample(spark, sample_dir):
    docs = sorted(
        load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    encoded_docs = [
        np.array([*encode_byte_level(text, False), 2], "<u4") for _, text in docs
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc.doc_id, start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, encoded_docs)
    ]
    assert support.to_multiset(plans.token_stream(spark, sample_dir)) == Counter(
        expected
    )


def align_tokens_by_byte(text: str | None) -> tuple[list, list, list, list]:
    """Return both tokenizers' IDs, their overlaps and alignment groups, based on the token pair covering each byte."""
    tokenizer = piece_tokenizer()
    a_ids = encode_byte_level(f" {text}")
    b_ids = piece_tokenizer().encode(text or "")
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(tokenizer.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], [], [], []
    a_index_by_byte = [
        a
        for a, token_id in enumerate(a_ids)
        for _ in byte_tokenizer(True).id_to_token(token_id)
    ]
    overlaps = Counter(
        zip(
            a_index_by_byte,
            (b for b, token_bytes in enumerate(b_bytes) for _ in token_bytes),
            strict=True,
        )
    )
    groups, previous = [], (-1, -1)
    for a, b in overlaps:
        if a != previous[0] and b != previous[1]:
            groups.append(([], []))
        groups[-1][0].extend(a_ids[previous[0] + 1 : a + 1])
        groups[-1][1].extend(b_ids[previous[1] + 1 : b + 1])
        previous = a, b
    return a_ids, b_ids, [(*pair, count) for pair, count in overlaps.items()], groups


def format_groups(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def test_alignment_matches_bytewise_reference(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=n % 15)) for n in range(150)),
        generate_text(rng, 10_000, "bb"),
    ]
    rows = [*enumerate(texts), (None, "without an id"), (5, texts[5])]
    aligned_rows = align_tokens(table(spark, rows), byte_path(), piece_path()).collect()
    assert Counter(row.doc_id for row in aligned_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in aligned_rows:
        a_ids, b_ids, overlaps, groups = align_tokens_by_byte(dict(rows)[row.doc_id])
        links = [a[-1] << 32 | b[-1] for a, b in groups]
        assert row[1:] == (
            len(a_ids),
            len(b_ids),
            len(groups),
            a_ids,
            b_ids,
            overlaps,
            format_groups(groups),
            links,
        )


def test_texts_without_tokens_and_unseen_links_score_zero(spark):
    no_tokens_df = align_tokens(
        table(spark, [(1, None), (2, "▁")]),
        byte_path(),
        piece_path(),
        ["links", "groups"],
    )
    unseen_links_df = align_tokens(
        table(spark, [(3, "the the")]), byte_path(), piece_path(), ["links", "groups"]
    )
    scores = collect_by_id(
        score_links(
            no_tokens_df.union(unseen_links_df).selectExpr("*", "9 AS n_best"),
            count_links(no_tokens_df),
        )
    )
    assert [scores[doc_id][-3:] for doc_id in (1, 2, 3)] == [
        (0, 0, 0),
        (0, 0, 0),
        (2, 0, 0),
    ]


def test_tokenizer_agreement_matches_reference_on_sample(spark, sample_dir):
    docs = load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    alignments = {doc_id: align_tokens_by_byte(text) for doc_id, text in docs}
    link_counts = Counter(
        (a[-1], b[-1]) for *_, groups in alignments.values() for a, b in groups
    )
    max_counts = Counter()
    for (_, b), count in link_counts.items():
        max_counts[b] = max(max_counts[b], count)
    expected = Counter()
    for doc_id, (a_ids, b_ids, _, groups) in alignments.items():
        link_stats = [(link_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        digest = (
            hashlib.sha256(format_groups(groups).encode()).hexdigest() if groups else ""
        )
        totals = sum(count == max_count for count, max_count in link_stats), sum(
            count for count, _ in link_stats
        )
        expected[
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                len(groups),
                len(link_stats),
                *totals,
                digest,
            )
        ] += 1
    assert support.to_multiset(plans.tokenizer_agreement(spark, sample_dir)) == expected
