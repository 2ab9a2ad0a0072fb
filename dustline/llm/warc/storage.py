"""Buffered access to archives from Spark tasks, without loading whole files into memory."""

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

WINDOW_BYTES = 8 << 20

_SEARCH_CHUNK_BYTES = 1 << 12
_MAX_MATCH_BYTES = 16


class FileBytes:
    """A file wrapper with ``bytes``-style slicing. Buffers a single window, starting at the last cache miss."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = WINDOW_BYTES):
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._first, self._window = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        if start < self._first or stop > self._first + len(self._window):
            self._first, self._window = start, self._file.read_at(
                max(stop - start, self._window_bytes), start
            )
        return self._window[start - self._first : stop - self._first]


Bytes = bytes | FileBytes


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow filesystem and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(path, safe=":/@")))


def search(data: Bytes, pattern: re.Pattern, start: int, stop: int) -> int:
    """Return the offset of a short pattern's first match in ``[start, stop)``, or ``stop`` if there is none."""
    for offset in range(start, min(stop, len(data)), _SEARCH_CHUNK_BYTES):
        if found := pattern.search(
            data[offset : offset + _SEARCH_CHUNK_BYTES + _MAX_MATCH_BYTES]
        ):
            return min(offset + found.start(), stop)
    return stop


def match(data: Bytes, pattern: re.Pattern, start: int) -> int | None:
    """Match a short pattern at ``start`` and return its end offset, or ``None`` if it does not match."""
    found = pattern.match(data[start : start + _MAX_MATCH_BYTES])
    return start + found.end() if found else None
