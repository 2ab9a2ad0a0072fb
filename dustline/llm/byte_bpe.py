"""Byte-level BPE encoding and decoding, with a merge loop that stays fast on very long pre-tokens.

Rescanning a pre-token for its best pair after every merge takes quadratic time. Instead, tokens are kept
in a doubly linked list and merge candidates in a bucket queue keyed by rank. A three-level bitmap tracks
the non-empty buckets, so finding the next rank takes three find-first-set operations regardless of input
length. Pre-tokens are batched into one queue to amortize that lookup over a whole bucket.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame

from dustline.llm.support.arrays import (
    binary_array,
    list_array,
    sizes_to_offsets,
    run_offsets,
)
from dustline.llm.support.batches import Columns, chunks, map_batches, map_texts
from dustline.llm.support.pre_tokens import SPLIT_PATTERN, pre_tokenize

_MAX_CACHED_PRE_TOKENS = 600_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 32
_ROWS_PER_DECODE = 256
_ID_BYTES = 4
_NO_RANK = -1

# Large enough to fill the buckets, but small enough for the linked list to fit in the CPU cache.
_BYTES_PER_QUEUE = 1 << 13


class RankQueue:
    """Bucket priority queue of merge positions, ordered by lowest rank and then by leftmost position."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[int]] = defaultdict(list)
        self._leaves = [0] * (n_ranks // 64 + 1)
        self._branches = [0] * (n_ranks // 4096 + 1)
        self._root = self._lowest = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets[rank]
        if not bucket:
            self._occupy(rank)
        heappush(bucket, position)

    def fill(self, rank: int, positions: list[int]) -> None:
        """Bulk-load an empty bucket. ``positions`` must be non-empty and sorted in ascending order."""
        self._occupy(rank)
        self._buckets[rank].extend(positions)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Yield ``(rank, position)`` until the queue is empty, including entries pushed during iteration."""
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        while root := self._root:
            branch = (root & -root).bit_length() - 1
            branch_bits = branches[branch]
            leaf = (branch << 6) + (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            self._lowest = rank = (
                (leaf << 6) + (leaf_bits & -leaf_bits).bit_length() - 1
            )
            bucket = buckets[rank]
            while bucket and self._lowest == rank:
                yield rank, heappop(bucket)
            if not bucket:
                leaves[leaf] ^= 1 << (rank & 63)
                if not leaves[leaf]:
                    branches[branch] ^= 1 << (leaf & 63)
                    if not branches[branch]:
                        self._root ^= 1 << branch

    def _occupy(self, rank: int) -> None:
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._root |= 1 << (rank >> 12)
        self._lowest = min(self._lowest, rank)


class Vocabulary:
    """Maps byte strings to merge ranks, which also serve as token ids. Must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.size = max(ranks.values()) + 1
        self._broadcasts: dict[SparkContext, Broadcast] = {}

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a ``.tiktoken`` file, which has one base64 token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __reduce__(self):
        return type(self), (self.ranks, self.pattern.pattern)

    def shared(self, sc: SparkContext) -> Broadcast:
        """Reuse one broadcast per context: workers evict any their next task doesn't use, losing the merge cache."""
        if sc not in self._broadcasts:
            self._broadcasts[sc] = sc.broadcast(self)
        return self._broadcasts[sc]

    def encode(self, texts: list[str]) -> pa.ListArray:
        pre_tokens = pre_tokenize(texts, self.pattern)
        dict_encoded = pre_tokens.values.dictionary_encode()
        packed = pa.array(self._packed_ids(dict_encoded.dictionary), pa.binary()).take(
            dict_encoded.indices
        )
        offsets = (
            sizes_to_offsets(pc.binary_length(packed).to_numpy())[
                pre_tokens.offsets.to_numpy()
            ]
            // _ID_BYTES
        )
        return list_array(
            np.diff(offsets), np.frombuffer(packed.buffers()[2], np.int32, offsets[-1])
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        tokens = self._tokens.take(ids.flatten())
        byte_offsets = sizes_to_offsets(
            pc.binary_length(tokens).fill_null(0).to_numpy()
        )
        token_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return binary_array(byte_offsets[token_offsets], tokens.buffers()[2])

    def merge(self, pre_token: bytes) -> list[int]:
        """Return the token ids for a single pre-token."""
        return np.frombuffer(
            self._packed_ids(pa.array([pre_token]))[0], np.int32
        ).tolist()

    def _packed_ids(self, pre_tokens: pa.BinaryArray) -> list[bytes]:
        """Return each pre-token's ids packed as int32. The cache never evicts, as frequent pre-tokens appear early."""
        cache = self._known
        keys = pre_tokens.to_numpy(False)
        packed = list(map(cache.get, keys))
        miss_indices = np.array(
            [row for row, ids in enumerate(packed) if ids is None], np.int64
        )
        for chunk in chunks(pre_tokens.take(miss_indices), _BYTES_PER_QUEUE):
            uncached = keys[miss_indices[chunk]].tolist()
            for row, pre_token, ids in zip(
                miss_indices[chunk].tolist(),
                uncached,
                self._merge_together(uncached).to_numpy(False),
            ):
                packed[row] = ids
                if (
                    len(cache) < _MAX_CACHED_PRE_TOKENS + len(self.ranks)
                    and len(pre_token) <= _MAX_CACHED_PRE_TOKEN_LENGTH
                ):
                    cache[pre_token] = ids
        return packed

    def _merge_together(self, pre_tokens: Sequence[bytes]) -> pa.BinaryArray:
        """Run BPE on a concatenated batch of pre-tokens and return packed ids. Tokens are indexed by start offset."""
        data = b"".join(pre_tokens)
        offsets = sizes_to_offsets(
            np.array([len(pre_token) for pre_token in pre_tokens])
        )
        byte_values = np.frombuffer(data, np.uint8)
        boundary_mask = np.zeros(len(data) + 1, bool)
        boundary_mask[offsets] = True
        pair_ranks = np.where(
            boundary_mask[1:],
            _NO_RANK,
            self._pair_ranks[byte_values, np.roll(byte_values, -1)],
        )
        queue = RankQueue(self.size)
        mergeable = np.flatnonzero(pair_ranks != _NO_RANK)
        mergeable = mergeable[np.argsort(pair_ranks[mergeable], kind="stable")]
        ids = self._byte_ranks[byte_values].tolist()
        pending_ranks = pair_ranks.tolist()
        starts = mergeable.tolist()
        for run_start, run_end in pairwise(run_offsets(pair_ranks[mergeable]).tolist()):
            queue.fill(pending_ranks[starts[run_start]], starts[run_start:run_end])

        get_rank = self.ranks.get
        push = queue.push
        is_boundary = boundary_mask.tobytes()
        prev_pos = list(range(-1, len(data) + 1))
        next_pos = prev_pos[2:]
        for rank, start in queue.drain():
            if pending_ranks[start] != rank:
                continue  # Stale entry: one of the two tokens was merged after this pair was queued.
            right = next_pos[start]
            ids[start], ids[right] = rank, _NO_RANK
            pending_ranks[start] = pending_ranks[right] = None
            end = next_pos[start] = next_pos[right]
            prev_pos[end] = start
            if not is_boundary[end]:
                pending_ranks[start] = rank = get_rank(data[start : next_pos[end]])
                if rank is not None:
                    push(rank, start)
            if not is_boundary[start]:
                left = prev_pos[start]
                pending_ranks[left] = rank = get_rank(data[left:end])
                if rank is not None:
                    push(rank, left)

        merged_ids = np.array(ids, np.int32)
        token_starts = np.flatnonzero(merged_ids != _NO_RANK)
        return binary_array(
            _ID_BYTES * np.searchsorted(token_starts, offsets), merged_ids[token_starts]
        )

    @cached_property
    def _known(self) -> dict[bytes, bytes]:
        """Merge cache, seeded so that each vocabulary entry encodes as one token even if no merges produce it."""
        return {b"": b""} | {
            token: np.int32(rank).tobytes() for token, rank in self.ranks.items()
        }

    @cached_property
    def _byte_ranks(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)])

    @cached_property
    def _pair_ranks(self) -> np.ndarray:
        return np.array(
            [self.ranks.get(pair.to_bytes(2), _NO_RANK) for pair in range(256 * 256)]
        ).reshape(256, 256)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``; other columns are ignored) into ``doc_id`` and ``ids``.

    Each match of the split pattern is encoded independently, and there are no special tokens. Pairs of
    equal rank are merged left to right. Null or empty text produces no token ids. Null and duplicate
    document ids are passed through.
    """
    vocab_broadcast = vocabulary.shared(docs.sparkSession.sparkContext)

    def encode(rows: pa.RecordBatch) -> Columns:
        return {
            "doc_id": rows["doc_id"],
            "ids": vocab_broadcast.value.encode(rows["text"].to_pylist()),
        }

    return map_texts(
        docs.select("doc_id", "text"), encode, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids and return ``doc_id``, ``ids`` and the ``decoded`` bytes, which may not be valid UTF-8.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    vocab_broadcast = vocabulary.shared(encoded.sparkSession.sparkContext)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_DECODE):
                doc_ids, ids = batch.slice(start, _ROWS_PER_DECODE).columns
                yield {
                    "doc_id": doc_ids,
                    "ids": ids,
                    "decoded": vocab_broadcast.value.decode(ids),
                }

    return map_batches(
        encoded.select("doc_id", "ids"),
        decode,
        "doc_id long, ids array<int>, decoded binary",
    )
