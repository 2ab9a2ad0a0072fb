"""Generate search keys that collide for strings within a small edit distance, but rarely for unrelated ones.

The strategy for each pair depends on the length of its longer string:

- Up to ``MAX_SHORT_LENGTH`` characters, the keys are the deletion neighbourhood: every variant obtained by
  deleting up to the allowed number of characters. This finds every pair.
- For longer strings, a key is a MinHash sample of character n-grams, combined with their quantized positions
  and the quantized string length. The number of keys is derived from the minimum similarity, assuming
  whole-word edits. Scattered single-character edits change more n-grams, so recall is lower for such pairs.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from dustline.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    ranges,
    run_offsets,
)
from dustline.llm.support.edits import max_edit_distance

MAX_SHORT_LENGTH = 14

_WORD_CHARS = 6
_LOW_HALF = np.uint64(2**32 - 1)
_EMPTY = np.uint64(2**64 - 1)

# Assumed probability that a key's positions and length stay in the same grid cells after edits.
_SAME_CELL_PROBABILITY = 0.7

# Small enough for a batch's hashes to fit in the CPU cache.
_CHARS_PER_BATCH = 1 << 16

Keys = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LengthTier:
    """Search parameters for pairs whose longer string has ``shortest`` to ``longest`` characters.

    Each key combines ``per_key`` n-grams of length ``run``, and each hash round yields up to ``per_draw`` keys.
    ``miss_rate`` is the false negative rate allowed at the similarity threshold; it is far lower for closer pairs.
    """

    shortest: int
    longest: float
    run: int
    per_key: int
    per_draw: int
    miss_rate: float

    def keys_needed(self, min_similarity: float) -> int:
        intact_fraction = min_similarity ** (1 + (self.run - 1) / _WORD_CHARS)
        collision_probability = (
            _SAME_CELL_PROBABILITY
            * (intact_fraction / (2 - intact_fraction)) ** self.per_key
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_probability))

    def layout(self, min_similarity: float) -> tuple[int, int]:
        """Return the number of hash rounds and the number of keys per round."""
        n_keys = self.keys_needed(min_similarity)
        n_rounds = math.ceil(n_keys / self.per_draw)
        return n_rounds, math.ceil(n_keys / n_rounds)

    def covers(
        self, lengths: np.ndarray | int, min_similarity: float
    ) -> np.ndarray | bool:
        """Return whether strings of the given lengths can belong to a pair in this tier."""
        min_match_length = self.shortest - max_edit_distance(
            self.shortest, min_similarity
        )
        return (lengths >= max(min_match_length, self.run)) & (lengths <= self.longest)


# Longer strings preserve longer n-grams under edits, and the preserved fraction has lower variance.
LENGTH_TIERS = (
    LengthTier(MAX_SHORT_LENGTH + 1, 39, run=3, per_key=4, per_draw=1, miss_rate=1e-3),
    LengthTier(40, 99, run=5, per_key=3, per_draw=3, miss_rate=1e-3),
    LengthTier(100, 299, run=6, per_key=3, per_draw=12, miss_rate=1e-2),
    LengthTier(300, math.inf, run=7, per_key=3, per_draw=40, miss_rate=1e-2),
)


class HashRound(NamedTuple):
    """An independently searchable subset of a tier's keys. The first tier's rounds also cover short-string keys."""

    tier: LengthTier
    number: int


def list_hash_rounds(min_similarity: float) -> list[HashRound]:
    return [
        HashRound(tier, number)
        for tier in LENGTH_TIERS
        for number in range(tier.layout(min_similarity)[0])
    ]


def estimate_keys_per_round(
    tier: LengthTier, counts_by_length: Mapping[int, int], min_similarity: float
) -> float:
    """Estimate how many keys one hash round of the tier generates, given a histogram of string lengths."""
    n_rounds, n_keys = tier.layout(min_similarity)

    def estimate_keys_per_string(length: int) -> float:
        is_short = tier == LENGTH_TIERS[0] and length <= MAX_SHORT_LENGTH
        deletions = range(
            max_edit_distance(length, min_similarity) + 1 if is_short else 0
        )
        return (
            n_keys * tier.covers(length, min_similarity)
            + sum(math.comb(length, n) for n in deletions) / n_rounds
        )

    return sum(
        count * estimate_keys_per_string(length)
        for length, count in counts_by_length.items()
    )


def is_eligible_for_keys(
    lengths: np.ndarray, min_similarity: float, rounds: Sequence[HashRound]
) -> np.ndarray:
    """Return a mask of the string lengths covered by at least one of the ``rounds``."""
    is_eligible = np.zeros(len(lengths), bool)
    for tier in {hash_round.tier for hash_round in rounds}:
        is_eligible |= tier.covers(lengths, min_similarity) | (
            lengths <= MAX_SHORT_LENGTH
        ) & (tier == LENGTH_TIERS[0])
    return is_eligible


def generate_search_keys(
    strings: Sequence[str],
    min_similarity: float,
    rounds: Sequence[HashRound] | None = None,
) -> Keys:
    """Return parallel arrays of string indices and search keys for the given ``rounds`` (all by default)."""
    rounds = list_hash_rounds(min_similarity) if rounds is None else rounds
    lengths = np.array([len(string) for string in strings], np.int64)

    def iter_batches(mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.flatnonzero(mask)
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(lengths[rows])[:-1] // _CHARS_PER_BATCH)
        ):
            text = "".join([strings[row] for row in rows[start:end].tolist()])
            yield rows[start:end], np.frombuffer(text.encode("utf-32-le"), np.uint32)

    parts = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for tier in dict.fromkeys(hash_round.tier for hash_round in rounds):
        round_numbers = np.array(
            [hash_round.number for hash_round in rounds if hash_round.tier == tier]
        )
        for rows, chars in iter_batches(
            (lengths <= MAX_SHORT_LENGTH) & (tier == LENGTH_TIERS[0])
        ):
            for string_idx, keys in _deletion_keys(
                chars, lengths[rows], min_similarity
            ):
                in_rounds = np.isin(
                    keys % tier.layout(min_similarity)[0], round_numbers
                )
                parts.append((rows[string_idx[in_rounds]], keys[in_rounds]))
        for rows, chars in iter_batches(tier.covers(lengths, min_similarity)):
            string_idx, keys = _sampled_keys(
                chars, lengths[rows], tier, round_numbers, min_similarity
            )
            parts.append((rows[string_idx], keys))
    string_idx, keys = map(np.concatenate, zip(*parts))
    return string_idx, keys.view(np.int64)


def _deletion_keys(
    chars: np.ndarray, lengths: np.ndarray, min_similarity: float
) -> Iterator[Keys]:
    starts = sizes_to_offsets(lengths)[:-1]
    for length in np.unique(lengths[lengths <= MAX_SHORT_LENGTH]).tolist():
        string_idx = np.flatnonzero(lengths == length)
        char_hashes = mix64(chars[starts[string_idx, None] + np.arange(length)])
        for n_retained in range(
            length - max_edit_distance(length, min_similarity), length + 1
        ):
            retained_idx = np.array(
                list(combinations(range(length), n_retained)), np.int64
            )
            yield np.repeat(string_idx, len(retained_idx)), mix64(
                char_hashes[:, retained_idx] @ mix64(np.arange(n_retained))
            ).ravel()


def _sampled_keys(
    chars: np.ndarray,
    lengths: np.ndarray,
    tier: LengthTier,
    round_numbers: np.ndarray,
    min_similarity: float,
) -> Keys:
    """Generate MinHash keys. Each round hashes a string's n-grams into bins and takes the minimum of each bin."""
    n_keys = tier.layout(min_similarity)[1]
    ngram_counts = lengths - tier.run + 1
    starts = sizes_to_offsets(lengths)[:-1]
    n_bins = tier.per_key * n_keys
    multipliers = mix64(round_numbers) | 1
    all_hashes = _hash_char_ngrams(chars, tier.run)
    positions = ranges(0, ngram_counts)
    bin_offsets = np.repeat(n_bins * np.arange(len(lengths)), ngram_counts)
    hashes = all_hashes.take(positions + np.repeat(starts, ngram_counts))
    bin_minima = np.full(
        (len(round_numbers), len(lengths), n_keys, tier.per_key), _EMPTY
    )
    for multiplier, round_minima in zip(multipliers, bin_minima):
        permuted_hashes = hashes * multiplier
        bins = bin_offsets + ((permuted_hashes >> 32) * n_bins >> 32).view(np.int64)
        np.minimum.at(
            round_minima.ravel(),
            bins,
            permuted_hashes << 32 | positions.view(np.uint64),
        )

    is_filled = bin_minima != _EMPTY
    lengths_2d = lengths[:, None]
    drift = max(-math.log(min_similarity), 0.1)
    sample_positions = (bin_minima & _LOW_HALF).view(np.int64) * is_filled
    sample_hashes = mix64(
        all_hashes.take(starts[:, None, None] + sample_positions)
        * multipliers[:, None, None, None]
    )
    positional_hashes = (
        mix64(
            sample_hashes
            + _quantize_on_shifted_grid(
                sample_positions / lengths_2d[..., None] / (2 * drift), sample_hashes
            )
        )
        * is_filled
    )
    keys = sum(positional_hashes[..., k] for k in range(tier.per_key))
    string_idx = np.broadcast_to(np.arange(len(lengths))[:, None], keys.shape)
    return (
        string_idx[keys != 0],
        (keys + _quantize_on_shifted_grid(np.log(lengths_2d) / (3 * drift), keys))[
            keys != 0
        ],
    )


def _hash_char_ngrams(chars: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram at each position by repeatedly combining the hashes of n-grams about half as long."""
    hashes, span = chars * GOLDEN_RATIO_64, 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes = hashes[:-step] * (mix64(np.array([span])) | 1) + hashes[step:]
        span = span + step
    return mix64(hashes)


def _quantize_on_shifted_grid(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Round down on a grid offset by each hash, so that close values do not straddle a cell boundary in every key."""
    return (
        (values + (hashes >> 40).view(np.int64) / 2**24)
        .astype(np.int64)
        .view(np.uint64)
    )
