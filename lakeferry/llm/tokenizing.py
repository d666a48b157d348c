"""Encode text with a pretrained tokenizer inside Spark tasks.

Tokenizers take about a microsecond per byte, and most words in a corpus are repeats. Texts are therefore split into
pieces at boundaries that no token can span, and a piece is only tokenized if it is missing from the worker's cache.
The resulting ids are identical to those from encoding each text in one call.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeferry.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_lists,
    to_utf8_buffer,
)

# A cache lookup is linear in the cache size, so amortize it over this many bytes of text.
ENCODE_BATCH_BYTES = 6 << 20
# About 50 MB per worker.
MAX_CACHED_PIECES = 1_500_000

# Byte-level vocabularies map these bytes to the same Latin-1 code points, and all others to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_BYTE_TO_CHAR = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    zip(_NON_PRINTABLE_BYTES, range(0x100, 0x200))
)
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}

# Latin or Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
# Detects normalisation: any common SentencePiece text or whitespace normalisation changes this string.
_NORMALISATION_PROBE = "  A  ﬁ \té\n "
# Serialized protobuf ``normalizer_spec {add_dummy_prefix: false}``. Appending it to a model overrides that setting.
_DISABLE_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteLevelModel:
    """A byte-level tokenizer loaded from a Hugging Face ``tokenizers`` ``.json`` file."""

    adds_space = False

    def __init__(self, content: bytes, plain_specials: bool):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._merge = self._tokenizer.model.tokenize
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self.is_piecewise = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                _PLAIN_WORD.fullmatch(token["content"] + "a") for token in added_tokens
            )
        )

    def token_bytes(self) -> list[bytes]:
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        bytes_by_id = [b""] * self.size
        for token, token_id in self._tokenizer.get_vocab().items():
            decoded = token.translate(_CHAR_TO_BYTE).encode("latin-1", "replace")
            bytes_by_id[token_id] = (
                token.encode() if token_id in added_tokens else decoded
            )
        return bytes_by_id

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            (
                [
                    token.id
                    for token in self._merge(
                        text.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
                    )
                ]
                if self.is_piecewise and _PLAIN_WORD.fullmatch(text)
                else self._tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text in texts
        ]


class SentencePieceModel:
    """A tokenizer loaded from a SentencePiece ``.model`` file, with the dummy prefix space disabled where possible."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.size = self._model.get_piece_size()
        round_tripped = b"".join(
            map(self._bytes_of, self.encode([_NORMALISATION_PROBE])[0])
        )
        self.is_piecewise = round_tripped.endswith(_NORMALISATION_PROBE.encode())
        self.adds_space = not self.is_piecewise
        if self.is_piecewise:
            self._model = SentencePieceProcessor(
                model_proto=content + _DISABLE_DUMMY_PREFIX
            )

    def token_bytes(self) -> list[bytes]:
        return list(map(self._bytes_of, range(self.size)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1) if texts else []

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )


class CachingEncoder:
    """Wraps a model with a FIFO cache of encoded pieces. Texts are not split if the model normalises its input."""

    def __init__(
        self,
        model: ByteLevelModel | SentencePieceModel,
        remembered: int = MAX_CACHED_PIECES,
    ):
        self.model = model
        self._remembered = remembered
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array(
            [], pa.large_list(pa.uint16() if model.size <= 1 << 16 else pa.uint32())
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return pa.array(self.model.token_bytes(), pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, treating null as empty and invalid UTF-8 as replacement characters."""
        data, offsets = to_utf8_buffer(texts)
        is_boundary = (
            self._cuts(data)
            if self.model.is_piecewise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(boundaries, data).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return pa.LargeListArray.from_arrays(
            id_offsets[boundaries.searchsorted(offsets)], ids
        )

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._pieces, value_set=distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._pieces) + np.arange(is_miss.sum())
        misses = distinct_pieces.filter(is_miss)
        encoded = self.model.encode(
            [piece.decode(errors="replace") for piece in misses.to_pylist()]
        )
        ids = pa.concat_arrays([self._ids, pa.array(encoded, self._ids.type)])
        self._pieces, self._ids = (
            pa.concat_arrays([self._pieces, misses])[-self._remembered :],
            ids[-self._remembered :],
        )
        return ids.take(cache_indices)

    def _cuts(self, data: bytes) -> np.ndarray:
        """Return a mask of the byte offsets at which the text can be split without changing its tokenization."""
        padded = bytes(3) + data + bytes(1)
        is_boundary = self._separable.take(
            np.ndarray(len(data) + 1, "<u2", padded, 2, (1,))
        )
        candidates = np.flatnonzero(is_boundary)
        byte_values = np.frombuffer(padded, np.uint8)
        third_last, second_last, last = (
            byte_values[shift:].take(candidates) for shift in range(3)
        )
        # How a whitespace run is tokenized depends on what follows it, so never split inside a run or after a
        # multi-character one. Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
        may_be_space = (last > 0x7F) & (
            (second_last == 0xC2) | (third_last >= 0xE1) & (third_last <= 0xE3)
        )
        ends_whitespace_run = (last == ord("\n")) & (
            (second_last <= ord(" ")) | (second_last > 0x7E)
        )
        is_boundary[candidates[may_be_space | ends_whitespace_run]] = False
        return is_boundary

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of the byte pairs that form a word or line boundary and never occur inside a token."""
        table = np.zeros((256, 256), bool)

        def allow_split(before: Iterable[int], after: Iterable[int]) -> None:
            table[np.ix_(list(after), list(before))] = True

        visible_ascii = range(0x21, 0x7F)
        continuation_bytes = range(0x80, 0xC0)
        two_byte_leads = range(0xC3, 0xE0)
        allow_split([*visible_ascii, *continuation_bytes], b" \n")
        allow_split(
            (string.ascii_letters + string.digits).encode(), string.punctuation.encode()
        )
        allow_split(b"\n", [*visible_ascii, *two_byte_leads])
        vocab_bytes = np.frombuffer(to_utf8_buffer(self.token_bytes)[0], np.uint8)
        inner_offsets = np.setdiff1d(
            np.arange(len(vocab_bytes)),
            lengths_to_offsets(pc.binary_length(self.token_bytes).to_numpy()),
        )
        table[vocab_bytes[inner_offsets], vocab_bytes[inner_offsets - 1]] = False
        return table.ravel()


class BroadcastTokenizer:
    """Broadcasts a vocabulary file so that executors do not need a local copy.

    :param path: a Hugging Face ``tokenizers`` ``.json`` file or a SentencePiece model.
    :param plain_specials: whether special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str, plain_specials: bool = True):
        self._is_json = path.endswith(".json")
        self._plain_specials = plain_specials
        self._shared = spark.sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )

    def encoder(self) -> CachingEncoder:
        """Return the worker's encoder; call inside a task. It is cached in the broadcast value for later tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            content = worker_state["content"]
            model = (
                ByteLevelModel(content, self._plain_specials)
                if self._is_json
                else SentencePieceModel(content)
            )
            worker_state["encoder"] = CachingEncoder(model)
        return worker_state["encoder"]
