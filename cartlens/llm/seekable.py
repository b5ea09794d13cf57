"""The Zstandard seekable format: independent frames, followed by a skippable frame with a seek table of their sizes.

Any Zstandard decoder can read such a file sequentially. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# The magic numbers of the skippable frame and of the seek table, and the flag for entries with checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
# Header: magic, size. Entry: compressed size, decompressed size, checksum. Footer: frame count, flags, magic.
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


def _checksum(content: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._file.write(compressed)
        self._entries.append(
            _ENTRY.pack(len(compressed), len(self._frame), _checksum(self._frame))
        )
        self._frame = bytearray()


class SeekableReader:
    """Reads individual frames from a finished file. Raises ``ValueError`` on corrupt data."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file.seek(-_FOOTER.size, os.SEEK_END)
        n_frames, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        file.seek(-_FOOTER.size - n_frames * _ENTRY.size, os.SEEK_END)
        self._entries = list(_ENTRY.iter_unpack(file.read(n_frames * _ENTRY.size)))
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        self._file.seek(self._starts[index])
        try:
            content = self._decompressor.decompress(
                self._file.read(compressed_size), decompressed_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content
