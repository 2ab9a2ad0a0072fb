"""Split texts into pre-tokens, the units within which BPE merges are applied."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from dustline.llm.support.arrays import binary_array, sizes_to_offsets

# The pre-tokenization pattern used by GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_OTHER, _LETTER, _NUMBER, _WHITESPACE = range(4)


def pre_tokenize(texts: list[str], pattern: regex.Pattern) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text as UTF-8 bytes. ``SPLIT_PATTERN`` has a vectorized fast path."""
    if pattern.pattern != SPLIT_PATTERN:
        return pa.array(
            [pattern.findall(text) for text in texts], pa.list_(pa.binary())
        )
    joined = "".join(texts)
    text_offsets = sizes_to_offsets(np.array([len(text) for text in texts], np.int64))
    token_offsets = _find_token_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
    )
    data = np.frombuffer(joined.encode() + b"\0", np.uint8)
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_offsets, text_offsets),
        binary_array(byte_offsets[token_offsets], data),
    )


def _find_token_boundaries(chars: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return each ``SPLIT_PATTERN`` match's start and the last match's end, for texts delimited by ``text_offsets``."""
    char_classes = _build_char_class_table().take(chars)
    is_text_boundary = np.zeros(len(chars) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_class_change = (char_classes[1:] != char_classes[:-1]) & ~is_text_boundary[1:-1]
    is_token_boundary = is_text_boundary.copy()
    # Split off the last character of a whitespace run. If it is a space, attach it to the next token.
    is_token_boundary[1:-1] |= is_class_change & (chars[:-1] != ord(" "))
    is_token_boundary[:-2] |= is_class_change & (char_classes[:-1] == _WHITESPACE)

    apostrophes = np.flatnonzero(is_token_boundary[:-1] & (chars == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[chars[starts + offset] == ord(letter)]
        is_token_boundary[starts + 1], is_token_boundary[starts + len(contraction)] = (
            False,
            True,
        )
    return np.flatnonzero(is_token_boundary)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to ``SPLIT_PATTERN`` character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITESPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
