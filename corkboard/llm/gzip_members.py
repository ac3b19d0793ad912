"""Random access to a single gzip member without holding all of its decompressed data in memory."""

from __future__ import annotations

import io
import zlib
from typing import Any, BinaryIO, NamedTuple

# Each segment needs a checkpoint of the decompressor state, which takes about 40 KB.
SEGMENT_BYTES = 16 * 2**20

_READ_BYTES = 8 * 2**10


class _InflateCheckpoint(NamedTuple):
    """An offset in the compressed file (``place``) and the decompressor state at that offset (``inflater``)."""

    place: int
    inflater: Any


class GzipMember(io.RawIOBase):
    """A seekable, decompressed view of the gzip member at the stream's current offset, up to the first error.

    An initial pass determines the decompressed ``size``, the ``end`` offset in the file and any error (``fault``).
    It saves a checkpoint at the start of each segment, so reads can decompress individual segments on demand.
    """

    def __init__(self, stream: BinaryIO, max_bytes: int):
        self._stream, self._position = stream, 0
        self._marks = [_InflateCheckpoint(stream.tell(), zlib.decompressobj(wbits=31))]
        self.size, self.fault = 0, None
        while not (self.fault or self._marks[-1].inflater.eof):
            self._segment, checkpoint, self.fault = self._inflate(
                self._marks[-1], SEGMENT_BYTES
            )
            self._marks.append(checkpoint)
            self.size += len(self._segment)
            if self.size > max_bytes:
                self.size, self.fault = max_bytes, "too_large"
        self._segment_number, self.end = len(self._marks) - 2, self._marks[-1].place

    def place_in_file(self, position: int) -> int:
        """Return the compressed file offset reached after decompressing the first ``position`` bytes of output."""
        segment_idx, offset = divmod(position, SEGMENT_BYTES)
        return self._inflate(self._marks[segment_idx], offset)[1].place

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self.size)[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self.size:
            return 0
        segment_idx, offset = divmod(self._position, SEGMENT_BYTES)
        if segment_idx != self._segment_number:
            self._segment_number, self._segment = (
                segment_idx,
                self._inflate(self._marks[segment_idx], SEGMENT_BYTES)[0],
            )
        chunk = memoryview(self._segment)[
            offset : offset + min(len(buffer), self.size - self._position)
        ]
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)

    def _inflate(
        self, checkpoint: _InflateCheckpoint, limit: int
    ) -> tuple[bytearray, _InflateCheckpoint, str | None]:
        """Decompress up to ``limit`` bytes from ``checkpoint``. Return the data, the next checkpoint and any error."""
        data = bytearray()
        offset = checkpoint.place
        inflater = checkpoint.inflater.copy()
        error = None
        while len(data) < limit and not (error or inflater.eof):
            self._stream.seek(offset)
            compressed = self._stream.read(_READ_BYTES)
            try:
                chunk = inflater.decompress(compressed, limit - len(data))
            except zlib.error:
                error = "bad_gzip"
            else:
                data += chunk
                offset += len(compressed) - len(
                    inflater.unused_data if inflater.eof else inflater.unconsumed_tail
                )
                error = None if compressed or chunk else "truncated"
        return data, _InflateCheckpoint(offset, inflater), error
