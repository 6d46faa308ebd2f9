"""Chunked readers for archive files and gzip members that may not fit in memory."""

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

from pyarrow import NativeFile

from playmart.llm.tasks import MEGABYTE
from playmart.llm.warc.records import CorruptRecordError

_READ_AHEAD = 4 * MEGABYTE
_SEARCH_STEP = 1 << 16
_MAX_MARKER_BYTES = 16
_INFLATE_STEP = 1 << 13
# Decompressed bytes between checkpoints of the decompressor state, which take about 40 KB each.
_SECTION_BYTES = 16 * MEGABYTE


class FileWindow:
    """Random-access file reader with a read-ahead buffer of a few megabytes."""

    def __init__(self, file: "NativeFile | Member"):
        self.size = file.size()
        self._file = file
        self._start = 0
        self._bytes = b""

    def read(self, offset: int, length: int) -> bytes:
        """Read `length` bytes at `offset`, or fewer at the end of the file."""
        end = min(offset + length, self.size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._bytes):
            self._start, self._bytes = offset, self._file.read_at(
                max(end - offset, _READ_AHEAD), offset
            )
        return self._bytes[offset - self._start : end - self._start]

    def find(self, pattern: re.Pattern[bytes], start: int) -> int:
        """Return the first offset at or after `start` where a short `pattern` matches, or the file size if none."""
        for offset in range(start, self.size, _SEARCH_STEP):
            if match := pattern.search(
                self.read(offset, _SEARCH_STEP + _MAX_MARKER_BYTES)
            ):
                return offset + match.start()
        return self.size


class GzipMember:
    """File-like view of the gzip member at an offset, covering as much as can be decompressed.

    An initial pass determines its `damage`, or its `end` offset if it is intact. Only one section is cached
    at a time; other sections are decompressed on demand from checkpoints saved during that pass.
    """

    def __init__(self, file: FileWindow, offset: int):
        self._file = file
        self._offset = offset
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._starts, self._states = [0], [(offset, self._inflater.copy())]
        self.damage: str | None = None
        section = bytearray()
        try:
            for chunk in self._inflated():
                section += chunk
                if len(section) >= _SECTION_BYTES:
                    self._starts.append(self._starts[-1] + len(section))
                    self._states.append((self._offset, self._inflater.copy()))
                    section.clear()
        except CorruptRecordError as error:
            self.damage = str(error)
        self.end = self._offset - len(self._inflater.unused_data)
        self._starts.append(self._starts[-1] + len(section))
        self._held = len(self._states) - 1
        self._content = section

    def size(self) -> int:
        return self._starts[-1]

    def read_at(self, length: int, offset: int) -> bytes:
        parts, end = [], min(offset + length, self.size())
        while offset < end:
            index = bisect_right(self._starts, offset) - 1
            parts.append(
                self._section(index)[
                    offset - self._starts[index] : end - self._starts[index]
                ]
            )
            offset += len(parts[-1])
        return b"".join(parts)

    def _section(self, index: int) -> memoryview:
        if index != self._held:
            self._offset, state = self._states[index]
            self._inflater, self._held, self._content = state.copy(), index, bytearray()
            chunks = self._inflated()
            while len(self._content) < self._starts[index + 1] - self._starts[index]:
                self._content += next(chunks)
        return memoryview(self._content)

    def _inflated(self) -> Iterator[bytes]:
        while not self._inflater.eof:
            if not (chunk := self._file.read(self._offset, _INFLATE_STEP)):
                raise CorruptRecordError("truncated member")
            self._offset += len(chunk)
            try:
                yield self._inflater.decompress(chunk)
            except zlib.error as error:
                raise CorruptRecordError("corrupt member") from error
