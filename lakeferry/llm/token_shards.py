"""Store a tokenized corpus in compressed shards that can be searched without decoding the tokens.

    <folder>/shards/*.wm.zst   one wavelet matrix per file, covering consecutive documents
    <folder>/manifest/         Parquet: shard, start, n_tokens, n_documents, first_doc_id, last_doc_id

A shard is a single checksummed Zstandard frame. Its little-endian layout is the header (``HEADER_FORMAT``), the
document ids and then their token counts as 64-bit integers, and the bit planes. A token's position is its zero-based
offset in the whole corpus.

The folder must be accessible from every executor through an Arrow filesystem: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from lakeferry.errors import DestinationExists
from lakeferry.functions.skew import with_preceding_aggregates
from lakeferry.llm.arrays import (
    to_binary_array,
    changes,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    flatten_lists,
)
from lakeferry.llm.steps import Steps, id_and_text
from lakeferry.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    CachingEncoder,
    BroadcastTokenizer,
)
from lakeferry.llm.wavelet_matrix import BitPlane, WaveletMatrix
from lakeferry.storage.files import FileSystemClient, literal_path

# Magic bytes (format name and version), followed by the plane, document and token counts.
HEADER_FORMAT = "<8sQQQ"
MAGIC = b"TOKENWM1"

SHARD_TOKENS = 1 << 24
TOKENS_PER_BATCH = 1 << 20
_WRITE_RESULT_SCHEMA = "place long, shard string, n_tokens long, n_documents long, first_doc_id long, last_doc_id long"
MANIFEST_SCHEMA = "shard string, start long, n_tokens long, n_documents long, first_doc_id long, last_doc_id long"


@dataclass(frozen=True)
class Shard:
    """An in-memory shard. Document ``doc_ids[i]`` spans the token range ``[offsets[i], offsets[i + 1])``."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        header = struct.pack(
            HEADER_FORMAT,
            MAGIC,
            len(self.tokens.planes),
            len(self.doc_ids),
            self.tokens.size,
        )
        doc_metadata = np.concatenate([self.doc_ids, np.diff(self.offsets)]).astype(
            "<i8"
        )
        content = b"".join(
            [header, doc_metadata, *(plane.packed for plane in self.tokens.planes)]
        )
        return zstandard.ZstdCompressor(1, write_checksum=True).compress(content)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> Shard:
        """Deserialize a shard, raising if the data is corrupt, truncated or in another format."""
        content = zstandard.decompress(compressed)
        if not content.startswith(MAGIC):
            raise ValueError("this is no token shard")
        _, n_planes, n_documents, size = struct.unpack_from(HEADER_FORMAT, content)
        doc_metadata = np.frombuffer(
            content, "<i8", 2 * n_documents, struct.calcsize(HEADER_FORMAT)
        )
        packed = np.frombuffer(
            content,
            np.uint8,
            offset=struct.calcsize(HEADER_FORMAT) + doc_metadata.nbytes,
        )
        planes = [
            BitPlane(bits, size)
            for bits in packed.reshape(n_planes, BitPlane.bytes_for(size))
        ]
        return cls(
            doc_metadata[:n_documents],
            lengths_to_offsets(doc_metadata[n_documents:]),
            WaveletMatrix(planes),
        )

    def find(self, phrase: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document indices and start positions of phrase matches, checking the rarest token first."""
        order = self.tokens.count(phrase, 0, self.tokens.size).argsort()
        for candidates in self.tokens.occurrences(int(phrase[order[0]])):
            doc_idx = self.offsets.searchsorted(candidates, "right") - 1
            start = candidates - order[0]
            is_match = (start >= self.offsets[doc_idx]) & (
                start + len(phrase) <= self.offsets[doc_idx + 1]
            )
            for offset in order[1:]:
                is_match[is_match.copy()] = (
                    self.tokens.access(start[is_match] + offset) == phrase[offset]
                )
            yield doc_idx[is_match], start[is_match]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    *,
    plain_specials: bool = True,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each text, append ``end_id``, and write the token ids to an empty folder in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with a null id are skipped. Rows that share an id are all
    written, ordered by text hash. Other columns are ignored, and empty input produces no shards.

    Texts are shuffled once; token ids are never shuffled. Shards are written atomically under content-addressed names,
    and readers rely on the manifest, which is committed last, so failed or retried tasks cannot drop or duplicate
    tokens.

    :param tokenizer: path to a vocabulary file; see ``BroadcastTokenizer``, which also documents ``plain_specials``.
    :param shard_tokens: target number of tokens per shard. Documents are never split, so a shard ends with the
        document that reaches the target. A task needs about 12 bytes of memory per token in a shard.
    """
    if not 0 <= end_id < 2**31 or shard_tokens < 1:
        raise ValueError("end_id must be a token id, and shard_tokens positive")
    spark = docs.sparkSession
    fs = FileSystemClient(spark, folder)
    if fs.names(folder):
        raise DestinationExists(folder)
    broadcast_tokenizer = BroadcastTokenizer(spark, tokenizer, plain_specials)
    fs.make_folder(f"{folder}/shards")
    uri = fs.uri(f"{folder}/shards")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in _group_into_shards(
            _encode_batches(batches, broadcast_tokenizer.encoder(), end_id),
            shard_tokens,
        ):
            yield _write_shard(documents, uri)

    # The input partition id is a tiebreaker, so even duplicate rows can be spread across range partitions.
    sort_keys = ("doc_id", "text_hash", "split")
    sorted_docs = (
        id_and_text(docs)
        .filter(col("doc_id").isNotNull())
        .select(
            "*",
            xxhash64("text").alias("text_hash"),
            spark_partition_id().alias("split"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(monotonically_increasing_id().alias("place"), "doc_id", "text")
    )
    with Steps(spark) as steps:
        written = steps.store(
            sorted_docs.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
        )
        with_preceding_aggregates(
            written, [], ["place"], sums={"start": "n_tokens"}
        ).write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", size=ENCODE_BATCH_BYTES):
        ids, offsets = flatten_lists(encoder.encode(batch["text"]))
        terminated_ids = np.insert(
            ids.astype(np.promote_types(ids.dtype, np.min_scalar_type(end_id))),
            offsets[1:],
            end_id,
        )
        id_lists = pa.LargeListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )
        yield batch.select(["place", "doc_id"]).append_column("ids", id_lists)


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffered, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            ends = flatten_lists(batch["ids"])[1][1:]
            n_rows = min(ends.searchsorted(remaining_tokens) + 1, len(batch))
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - ends[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_tokens = [], shard_tokens
    if buffered:
        yield pa.concat_batches(buffered)


def _write_shard(documents: pa.RecordBatch, folder_uri: str) -> pa.RecordBatch:
    """Write one shard file and return its manifest row."""
    (ids, offsets), doc_ids = (
        flatten_lists(documents["ids"]),
        documents["doc_id"].to_numpy(),
    )
    content = Shard(doc_ids, offsets, WaveletMatrix.of(ids)).to_bytes()
    sort_key = documents["place"][0].as_py()
    name = f"{sort_key:016x}-{hashlib.sha1(content).hexdigest()[:16]}.wm.zst"
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{folder}/{name}")
    row = {
        "place": sort_key,
        "shard": name,
        "n_tokens": len(ids),
        "n_documents": len(doc_ids),
    }
    return pa.RecordBatch.from_pylist(
        [{**row, "first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}]
    )


def _read_shard(folder_uri: str, name: str) -> Shard:
    fs, folder = FileSystem.from_uri(folder_uri)
    with fs.open_input_file(f"{folder}/{name}") as stream:
        return Shard.from_bytes(stream.read())


class TokenShards:
    """Reader for the output of ``write_token_shards``. Each task loads one shard at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._uri = FileSystemClient(spark, folder).uri(f"{folder}/shards")

    def manifest(self) -> DataFrame:
        return self._spark.read.schema(MANIFEST_SCHEMA).parquet(
            literal_path(f"{self._folder}/manifest")
        )

    def documents(self, *, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``, including the end id.

        :param packed: return the ids as one binary value of little-endian unsigned 32-bit integers, the format data
            loaders expect, instead of as an array.
        """

        def decode_shard(shard: Shard, start: int) -> Iterator[dict]:
            tokens = shard.tokens.decode()
            boundaries = [
                *np.flatnonzero(changes(shard.offsets[:-1] // TOKENS_PER_BATCH)),
                len(shard.doc_ids),
            ]
            for first, end in zip(boundaries, boundaries[1:]):
                offsets = shard.offsets[first : end + 1]
                ids = tokens[offsets[0] : offsets[-1]].astype("<i4")
                local_offsets = offsets - offsets[0]
                yield {
                    "doc_id": shard.doc_ids[first:end],
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        to_binary_array(4 * local_offsets, ids).cast(pa.binary())
                        if packed
                        else to_list_array(local_offsets, ids)
                    ),
                }

        ids_type = "binary" if packed else "array<int>"
        return self._from_each_shard(
            decode_shard, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token_id`` present, using two rank queries per plane and shard."""
        query_ids = np.unique(np.array(token_ids, np.int64))

        def count_in_shard(shard: Shard, _: int) -> Iterator[dict]:
            counts = shard.tokens.count(query_ids, 0, shard.tokens.size)
            yield {"token_id": query_ids[counts > 0], "occurrences": counts[counts > 0]}

        counts = self._from_each_shard(
            count_in_shard, "token_id long, occurrences long"
        )
        return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))

    def find(self, phrase: Sequence[int]) -> DataFrame:
        """Return ``doc_id``, document ``offset`` and corpus ``position`` for each phrase match within one document."""
        if not len(phrase):
            raise ValueError("the phrase is empty")
        query_ids = np.array(phrase, np.int64)

        def find_in_shard(shard: Shard, start: int) -> Iterator[dict]:
            for doc_idx, match_starts in shard.find(query_ids):
                offset = match_starts - shard.offsets[doc_idx]
                yield {
                    "doc_id": shard.doc_ids[doc_idx],
                    "offset": offset,
                    "position": start + match_starts,
                }

        return self._from_each_shard(
            find_in_shard, "doc_id long, offset long, position long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``token_id`` for each distinct ``position`` within the corpus.

        Only shards containing a requested position are read. Positions are matched to shards by an equi-join on bins.
        """
        uri = self._uri
        bin_width = self.manifest().agg(F.max("n_tokens")).first()[0] or 1
        bins_expr = f"explode(sequence(start div {bin_width}, (start + n_tokens - 1) div {bin_width})) AS bin"
        positions_with_shard = (
            positions.select(col("position").cast("long"))
            .distinct()
            .selectExpr("position", f"position div {bin_width} AS bin")
            .join(
                self.manifest().selectExpr("shard", "start", "n_tokens", bins_expr),
                "bin",
            )
            .filter("position >= start AND position < start + n_tokens")
        )

        def look_up_tokens(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_cached = lru_cache(1)(_read_shard)
            for batch in batches:
                boundaries = [
                    *np.flatnonzero(changes(batch["start"].to_numpy())),
                    len(batch),
                ]
                for group in (
                    batch[first:end] for first, end in zip(boundaries, boundaries[1:])
                ):
                    shard = read_cached(uri, group["shard"][0].as_py())
                    local_positions = (
                        group["position"].to_numpy() - group["start"].to_numpy()
                    )
                    doc_ids = shard.doc_ids[
                        shard.offsets.searchsorted(local_positions, "right") - 1
                    ]
                    result = {
                        "position": group["position"],
                        "doc_id": doc_ids,
                        "token_id": shard.tokens.access(local_positions),
                    }
                    yield pa.record_batch(result)

        by_shard = positions_with_shard.repartition("start").sortWithinPartitions(
            "position"
        )
        return by_shard.mapInArrow(
            look_up_tokens, "position long, doc_id long, token_id long"
        )

    def _from_each_shard(
        self, process_shard: Callable[[Shard, int], Iterable[dict]], schema: str
    ) -> DataFrame:
        uri = self._uri

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                yield from map(
                    pa.record_batch,
                    process_shard(_read_shard(uri, row["shard"]), row["start"]),
                )

        # Set the partition count explicitly; otherwise Spark would derive it from the size of the manifest.
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.manifest()
            .select("shard", "start")
            .repartitionByRange(n_partitions, "start")
            .mapInArrow(process_partition, schema)
        )
