"""The Zstandard seekable format: independent frames, followed by a skippable frame with a seek table of their sizes.

Any Zstandard decoder can read such a file sequentially. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FRAME_HEADER_FORMAT = "<II"  # magic number, payload size
SEEK_ENTRY_FORMAT = "<II"  # compressed and decompressed size of a frame
FOOTER_FORMAT = "<IBI"  # frame count, flags, magic number


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            FOOTER_FORMAT, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(FRAME_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(
                struct.pack(SEEK_ENTRY_FORMAT, len(frame), len(self._pending))
            )
            self._pending = bytearray()


class FrameReader:
    """Loads the seek table once, then fetches any frame with a single range read."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_bytes = struct.calcsize(FOOTER_FORMAT)
        end = stream.seek(0, os.SEEK_END) - footer_bytes
        n_frames, flags, magic = (
            struct.unpack(FOOTER_FORMAT, self._read(end, footer_bytes))
            if end >= 0
            else (0, 0, 0)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a seek table")
        table_bytes = n_frames * struct.calcsize(SEEK_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            SEEK_ENTRY_FORMAT, self._read(end - table_bytes, table_bytes)
        )
        self._offsets = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        start = self._offsets[index]
        end = self._offsets[index + 1]
        return zstandard.decompress(self._read(start, end - start))

    def _read(self, start: int, size: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(size)
