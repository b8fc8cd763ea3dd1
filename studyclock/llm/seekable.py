"""Read and write the Zstandard seekable format: independent frames and a trailing seek table.

The seek table lists each frame's compressed size, decompressed size and checksum. The table and
the metadata before it are stored in skippable frames, so `zstd -d` decompresses such a file to the
concatenated contents of its data frames.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and struct layouts defined by the format specification.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when the seek table is missing or a frame does not match its seek table entry."""


class SeekableWriter:
    def __init__(self, file: BinaryIO, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        self._write(
            _SKIPPABLE_HEADER.pack(METADATA_MAGIC, len(metadata)) + metadata, b""
        )
        footer = _FOOTER.pack(len(self._entries), CHECKSUM_FLAG, FOOTER_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._file.write(
            _SKIPPABLE_HEADER.pack(SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries.append(
            _SEEK_TABLE_ENTRY.pack(len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Random-access reader that loads the seek table eagerly and reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - _FOOTER.size
        footer = (
            self._read(footer_offset, _FOOTER.size)
            if footer_offset > 0
            else bytes(_FOOTER.size)
        )
        n_frames, flags, magic = _FOOTER.unpack(footer)
        if (flags, magic) != (
            CHECKSUM_FLAG,
            FOOTER_MAGIC,
        ) or n_frames * _SEEK_TABLE_ENTRY.size > footer_offset:
            raise CorruptFileError("the file does not end in a seek table")
        seek_table = self._read(
            footer_offset - n_frames * _SEEK_TABLE_ENTRY.size,
            n_frames * _SEEK_TABLE_ENTRY.size,
        )
        compressed_sizes, sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).astype(int).T
        )
        self._offsets = [0, *np.cumsum(compressed_sizes).tolist()]
        self.sizes = sizes[:-1]

    def note(self) -> bytes:
        return self._frame(len(self.sizes))[_SKIPPABLE_HEADER.size :]

    def content(self, index: int) -> bytes:
        try:
            content = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (
            self.sizes[index],
            self._checksums[index],
        ):
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def _frame(self, index: int) -> bytes:
        return self._read(
            self._offsets[index], self._offsets[index + 1] - self._offsets[index]
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
