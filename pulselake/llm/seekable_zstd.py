"""Reader and writer for the Zstandard seekable format.

A file consists of independent frames followed by a seek table of their sizes. The table is stored
in a skippable frame, so any Zstandard decoder can read the file sequentially, while a reader that
supports the format gets random access to individual frames.
"""

import os
from itertools import accumulate
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO

import zstandard

# Magic numbers and layouts from the format's specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER = "<II"
_ENTRY = "<II"
_ENTRY_WITH_CHECKSUM = "<III"
_FOOTER = "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Appends frames to a stream; ``finish`` appends the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries = []

    def add_frame(self, content: bytes) -> int:
        """Write ``content`` as an independently compressed frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table. No frames may be added afterwards."""
        table = b"".join(self._entries) + pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Loads the seek table once and reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file.seek(-calcsize(_FOOTER), os.SEEK_END)
        n_frames, flags, magic = unpack(_FOOTER, file.read(calcsize(_FOOTER)))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        fmt = _ENTRY_WITH_CHECKSUM if flags & _CHECKSUM_FLAG else _ENTRY
        file.seek(-calcsize(_FOOTER) - n_frames * calcsize(fmt), os.SEEK_END)
        sizes = (
            entry[0] for entry in iter_unpack(fmt, file.read(n_frames * calcsize(fmt)))
        )
        self._starts = list(accumulate(sizes, initial=0))

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame. A corrupt frame fails its checksum and raises."""
        start, end = self._starts[index : index + 2]
        self._file.seek(start)
        return self._decompressor.decompress(self._file.read(end - start))
