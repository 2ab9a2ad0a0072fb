"""Vectorized word and line splitting and hashing for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dustline.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
)

# Lookup tables that flag which byte values are part of a word. Non-ASCII bytes always are.
NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch, ordered by offset, and the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return sizes_to_parent_indices(self.per_text)


class TextBatch:
    """Non-null texts concatenated into one UTF-8 buffer, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        size = int(self.offsets[-1])
        self._padded = terminated.buffers()[2][:size].to_pybytes() + b"\n" * 8
        self.data = np.frombuffer(self._padded, np.uint8, size)
        self._eight_bytes_at = np.ndarray(size + 1, "<u8", self._padded, strides=(1,))

    def marks(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes flagged in the 256-entry ``byte_class`` table."""
        return self.translated(byte_class).view(bool)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through the 256-entry lookup ``table``."""
        return np.frombuffer(self._padded.translate(table), np.uint8, len(self.data))

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def words(self, byte_class: bytes = NOT_WHITESPACE) -> Spans:
        """Return word spans, defined as maximal runs of bytes in ``byte_class``."""
        boundaries = np.flatnonzero(np.diff(self.marks(byte_class), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(starts, ends, self.count_per_text(starts))

    def lines(self) -> Spans:
        """Return line spans, excluding the newlines. An empty text has one empty line."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return Spans(np.append(0, ends + 1)[:-1], ends, self.count_per_text(ends))

    def distinct_words(self) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """Dictionary-encode the words and return the dictionary, the indices and the word count per text."""
        words = self.words()
        offsets = sizes_to_offsets(words.ends - words.starts).astype(np.int32)
        word_bytes = self.data[self.marks(NOT_WHITESPACE)]
        strings = pa.StringArray.from_buffers(
            len(words.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )
        encoded = strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy(), words.per_text

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over the full contents of each byte range."""
        sizes = ends - starts
        hashes = self._load(starts, sizes) + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(sizes > 8)
        if len(long_spans):
            n_extra_blocks = (sizes[long_spans] - 1) // 8
            offsets = 8 * ranges(1, n_extra_blocks)
            span_ids = np.repeat(long_spans, n_extra_blocks)
            block_hashes = mix64(
                self._load(starts[span_ids] + offsets, sizes[span_ids] - offsets)
                ^ mix64(offsets)
            )
            hashes[long_spans] += np.add.reduceat(
                block_hashes, sizes_to_offsets(n_extra_blocks)[:-1]
            )
        return mix64(hashes)

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
