"""Vectorized prefix filter that prunes dissimilar string pairs with no false negatives.

Edit distance never increases when the same number of characters is removed from the end of both strings, the
same suffix is appended to both, or distinct characters are mapped to one class. The distance between two
encoded prefixes is therefore a lower bound.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dustline.llm.support.arrays import binary_array, sizes_to_offsets
from dustline.llm.support.edits import max_edit_distance

_NUM_CHAR_CLASSES = 32
_WORD_BITS = 64
_WIDTHS = _WORD_BITS * np.array([1, 2, 3, 4, 6, 8, 12, 16])
_CHARS_PER_BATCH = 1 << 19


def encode_prefixes(strings: Sequence[str], min_similarity: float) -> pa.BinaryArray:
    """Encode each string's prefix as one byte per character.

    A prefix of about twice the edit limit is enough, because unrelated strings differ in most positions.
    """
    target_widths = (
        2 * (1 - min_similarity) * np.array([len(string) for string in strings])
    )
    widths = _WIDTHS.take(np.searchsorted(_WIDTHS, target_widths), mode="clip")
    text = "".join(
        string[:width].ljust(width) for string, width in zip(strings, widths.tolist())
    )
    char_classes = (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) % _NUM_CHAR_CLASSES
    )
    return binary_array(sizes_to_offsets(widths), char_classes.astype(np.uint8))


class EncodedPrefixes:
    """Wraps the output of :func:`encode_prefixes` for strings with the given ``lengths``."""

    def __init__(self, prefixes: pa.Array, lengths: np.ndarray, min_similarity: float):
        self._lengths = lengths
        self._widths = pc.binary_length(prefixes).to_numpy()
        self._words = np.frombuffer(
            b"".join(prefixes.to_numpy(False)), np.uint8
        ).reshape(-1, _WORD_BITS)
        self._first_words = sizes_to_offsets(self._widths // _WORD_BITS)
        unique_lengths, inverse = np.unique(lengths, return_inverse=True)
        self._limits = np.array(
            [
                max_edit_distance(length, min_similarity)
                for length in unique_lengths.tolist()
            ]
        )[inverse]

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask over the index pairs that is false only where the edit limit is definitely exceeded."""
        longer, shorter = np.where(
            self._lengths[left] < self._lengths[right], (right, left), (left, right)
        )
        length_diffs = self._lengths[longer] - self._lengths[shorter]
        limits = self._limits[longer]
        is_candidate = length_diffs <= limits
        widths = np.minimum(self._widths[left], self._widths[right])
        pending_pairs = np.flatnonzero(is_candidate & (widths > limits))
        for width in np.unique(widths[pending_pairs]).tolist():
            same_width_pairs = pending_pairs[widths[pending_pairs] == width]
            for pairs in np.array_split(
                same_width_pairs, len(same_width_pairs) * width // _CHARS_PER_BATCH + 1
            ):
                first, second = (
                    self._cut(side[pairs], width) for side in (longer, shorter)
                )
                # The cheaper Hamming distance bound is often enough to accept near-duplicates.
                needs_dp = (
                    np.count_nonzero(first != second, axis=1) + length_diffs[pairs]
                    > limits[pairs]
                )
                if len(pairs := pairs[needs_dp]):
                    distances = _edit_distances(
                        first[needs_dp], second[needs_dp], width - length_diffs[pairs]
                    )
                    is_candidate[pairs] = distances <= limits[pairs]
        return is_candidate

    def _cut(self, positions: np.ndarray, width: int) -> np.ndarray:
        word_idx = self._first_words[positions, None] + np.arange(width // _WORD_BITS)
        return self._words.take(word_idx, axis=0).reshape(-1, width)


def _edit_distances(
    first: np.ndarray, second: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return row-wise edit distances between ``first`` and ``second``, truncating the latter to ``prefix_lengths``.

    This is :func:`dustline.llm.support.edits.edit_distance` vectorized across rows. Each word of a DP column
    runs one step behind the previous word, so its carry bits are available when needed.
    """
    n_rows, width = first.shape
    n_words = width // _WORD_BITS
    # An extra padding class matches nothing, leaving each word unchanged until its first real step.
    char_masks = np.concatenate(
        [
            _pack_bits(second == char_class)
            for char_class in range(_NUM_CHAR_CLASSES + 1)
        ]
    )
    char_classes = np.pad(
        first.T[::-1], ((n_words - 1,) * 2, (0, 0)), constant_values=_NUM_CHAR_CLASSES
    )
    mask_offsets = char_classes.astype(np.int64, order="C") * (n_rows * n_words)
    word_idx = np.arange(n_words)[:, None] + n_words * np.arange(n_rows)
    prefix_masks = _pack_bits(np.arange(width) < prefix_lengths[:, None])[word_idx]

    vn, hp_carry, hn_carry = np.zeros((3, n_words, n_rows), np.uint64)
    vp, hp_carry[0], distances = ~vn, 1, np.full(n_rows, width)
    for steps_left in reversed(range(width + n_words - 1)):
        eq = (
            char_masks.take(
                mask_offsets[steps_left : steps_left + n_words] + word_idx, mode="clip"
            )
            | vn
        )
        eq[1:] |= hn_carry[1:]
        d0 = (eq & vp) + vp ^ vp | eq
        hp = _shift_with_carry(vn | ~(d0 | vp), hp_carry)
        hn = _shift_with_carry(vp & d0, hn_carry)
        vp, vn = hn | ~(d0 | hp), d0 & hp
        if (finished_word := n_words - 1 - steps_left) >= 0:
            distances += np.bitwise_count(
                vp[finished_word] & prefix_masks[finished_word]
            )
            distances -= np.bitwise_count(
                vn[finished_word] & prefix_masks[finished_word]
            )
    return distances


def _shift_with_carry(bits: np.ndarray, carries: np.ndarray) -> np.ndarray:
    """Shift each word left with carry-in, then update ``carries`` in place with the previous word's carry-out."""
    shifted = bits << 1 | carries
    np.right_shift(bits[:-1], _WORD_BITS - 1, out=carries[1:])
    return shifted


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, bitorder="little").view("<u8")
