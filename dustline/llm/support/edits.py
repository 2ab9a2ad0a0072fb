"""Check whether two strings are within a given edit distance."""

import math

_PIECE_CHARS = 8
_MIN_SKIP = 32
_MIN_STRIDE = 16


def max_edit_distance(longer_length: int, min_similarity: float) -> int:
    """Return the largest edit distance that satisfies ``min_similarity``, given the longer string's length."""
    return math.floor((1 - min_similarity) * longer_length + 1e-9)


def within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the strings differ by at most ``limit`` insertions, deletions and substitutions."""
    if abs(len(first) - len(second)) > limit:
        return False
    return (
        _pieces_align(first, second, limit)
        or edit_distance(first, second, limit) <= limit
    )


def _pieces_align(first: str, second: str, limit: int) -> bool:
    """Greedily align common substrings in order and return whether the gaps need at most ``limit`` edits.

    This only gives an upper bound on the edit distance, but it confirms near-duplicates in linear time.
    """
    start = first_end = second_end = _common_prefix_length(first, 0, second, 0)
    edits = 0
    while start < len(first) and edits + start - first_end <= limit + _PIECE_CHARS:
        max_match_start = second_end + 2 * (start - first_end) + _MIN_SKIP
        match_start = second.find(
            first[start : start + _PIECE_CHARS],
            second_end,
            max_match_start + _PIECE_CHARS,
        )
        if match_start < 0:
            start += _PIECE_CHARS // 2
            continue
        match_length = _common_prefix_length(first, start, second, match_start)
        first_gap = start - first_end
        second_gap = match_start - second_end
        while (
            first_gap
            and second_gap
            and first[first_end + first_gap - 1] == second[second_end + second_gap - 1]
        ):
            first_gap = first_gap - 1
            second_gap = second_gap - 1
        edits += max(first_gap, second_gap)
        start = first_end = start + match_length
        second_end = match_start + match_length
    return edits + max(len(first) - first_end, len(second) - second_end) <= limit


def _common_prefix_length(
    first: str, start: int, second: str, second_start: int
) -> int:
    """Return the length of the common prefix of ``first[start:]`` and ``second[second_start:]``."""
    pos, shift = start, second_start - start
    for step in (64, 16, 4, 1):
        while pos + step <= len(first) and second.startswith(
            first[pos : pos + step], pos + shift
        ):
            pos += step
    return pos - start


def edit_distance(first: str, second: str, limit: int | None = None) -> int:
    """Return the Levenshtein distance, or some value above ``limit`` if the distance exceeds it.

    Each DP column is stored as bit vectors (Myers 1999), restricted to the band of rows reachable within the
    limit (Ukkonen 1985). Distances never decrease along a diagonal, so dissimilar strings exit early.
    """
    prefix_length = _common_prefix_length(first, 0, second, 0)
    shorter, longer = sorted((first[prefix_length:], second[prefix_length:]), key=len)
    distance = length_diff = len(longer) - len(shorter)
    limit = len(longer) if limit is None else limit
    band_margin = (limit - length_diff) // 2
    stride = max(limit // 8, _MIN_STRIDE)
    char_masks, top, bottom, top_distance, vp, vn = {}, 0, 0, 0, 0, 0

    def get_distance_at_row(row: int) -> int:
        row_mask = (1 << row - top) - 1
        return top_distance + (vp & row_mask).bit_count() - (vn & row_mask).bit_count()

    for start in range(0, len(shorter), stride):
        if distance > limit:
            break
        end = min(start + stride, len(shorter))
        if (shift := start - band_margin - top) > 0:
            top_distance, top, vp, vn = (
                get_distance_at_row(top + shift),
                top + shift,
                vp >> shift,
                vn >> shift,
            )
            char_masks = {
                char: shifted
                for char, mask in char_masks.items()
                if (shifted := mask >> shift)
            }
        for char in longer[bottom : end + length_diff + band_margin]:
            bit = 1 << bottom - top
            char_masks[char], vp, bottom = (
                char_masks.get(char, 0) | bit,
                vp | bit,
                bottom + 1,
            )
        vp, vn = _advance_dp_columns(
            shorter[start:end], char_masks, vp, vn, bottom - top
        )
        top_distance += end - start
        distance = get_distance_at_row(end + length_diff)
    return distance


def _advance_dp_columns(
    chars: str, char_masks: dict[str, int], vp: int, vn: int, n_rows: int
) -> tuple[int, int]:
    """Advance the DP table by one column per character and return the updated ``vp`` and ``vn``.

    ``vp``/``vn`` and ``hp``/``hn`` mark the rows with positive/negative vertical and horizontal deltas.
    ``d0`` marks the rows with a zero diagonal delta.
    """
    row_mask = (1 << n_rows) - 1
    for char in chars:
        eq = char_masks.get(char, 0) | vn
        d0 = ((eq & vp) + vp ^ vp) | eq
        hp = (vn | row_mask ^ (d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | row_mask ^ (d0 | hp)) & row_mask
        vn = d0 & hp & row_mask
    return vp, vn
