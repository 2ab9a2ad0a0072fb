"""Find nodes that share a search key, where each node has many keys and few keys are shared.

An *entry* is a (key, node) pair, and entries with the same key form a *bucket*. Entries are packed into
arrays, at 16 bytes per entry, and shuffled to the *shard* that owns their key range.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dustline.llm.support import linking
from dustline.llm.support.arrays import binary_array, mix64, ranges, run_offsets
from dustline.llm.support.batches import Columns, map_batches, map_texts

ENTRY_BYTES = 16

_SMALL_BUCKET_SIZE = 64
_ENTRIES_PER_SHARD = 1_000_000
_TEXT_BYTES = 2 << 20
_FILTER_SLOTS = 1 << 21

# Maps a batch of texts to its entries, as parallel (keys, nodes) arrays.
ListEntries = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def shared_buckets(
    texts: DataFrame, list_entries: ListEntries, n_entries: float
) -> DataFrame:
    """Return a candidate group per multi-node bucket. The ``n_entries`` estimate only affects partitioning."""
    n_shards = max(
        math.ceil(n_entries / _ENTRIES_PER_SHARD),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    schema = "shard int, entries binary"
    packed = map_texts(
        texts,
        lambda batch: pack(*list_entries(batch["text"]), n_shards),
        schema,
        _TEXT_BYTES,
    )
    return map_batches(
        packed.repartitionById(n_shards, "shard"),
        cohorts_of_shard,
        linking.CANDIDATE_GROUP_SCHEMA,
    )


def pack(keys: np.ndarray, nodes: np.ndarray, n_shards: int) -> Columns:
    """Pack ``entries`` into one row per non-empty ``shard``.

    Large buckets need not be colocated, so they are split to limit skew. The key's own shard gets just enough
    entries to detect a large bucket. The remainder, also above that threshold, goes to an arbitrary shard.
    """
    order = np.argsort(keys.view(np.uint64))
    keys, nodes = keys[order], nodes[order]
    partition_keys = keys.astype(np.uint64)
    offsets = run_offsets(keys)
    hot_buckets = np.flatnonzero(np.diff(offsets) >= 2 * (_SMALL_BUCKET_SIZE + 1))
    starts = offsets[hot_buckets] + _SMALL_BUCKET_SIZE + 1
    sizes = offsets[hot_buckets + 1] - starts
    partition_keys[ranges(starts, sizes)] = np.repeat(
        mix64(keys[starts] ^ nodes[starts]), sizes
    )

    shards = ((partition_keys >> 32) * n_shards >> 32).astype(np.int32)
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order])
    entries = np.column_stack([keys[order], nodes[order]])
    return {
        "shard": shards[order[offsets[:-1]]],
        "entries": binary_array(ENTRY_BYTES * offsets, entries.ravel()),
    }


def cohorts_of_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a shard's candidate groups, identified by member hash for small buckets and by key for large ones."""
    buffer = b"".join(
        entries for batch in batches for entries in batch["entries"].to_pylist()
    )
    entries = np.frombuffer(buffer, np.int64).reshape(-1, 2)
    entries = entries.compress(_flag_possible_duplicates(entries[:, 0]), axis=0)
    keys, nodes = entries.take(np.argsort(entries[:, 0]), axis=0).T

    offsets = run_offsets(keys)
    starts, sizes = offsets[:-1], np.diff(offsets)
    is_small = (sizes > 1) & (sizes <= _SMALL_BUCKET_SIZE)
    is_large = sizes > _SMALL_BUCKET_SIZE
    small_idx = ranges(starts[is_small], sizes[is_small])
    large_idx = ranges(starts[is_large], sizes[is_large])
    small_idx = small_idx[np.lexsort((nodes[small_idx], keys[small_idx]))]
    small_idx = small_idx[run_offsets(keys[small_idx], nodes[small_idx])[:-1]]
    same_key = keys[small_idx[:-1]] == keys[small_idx[1:]]
    positions, group_ids = linking.build_candidate_groups(
        nodes, small_idx[:-1][same_key], small_idx[1:][same_key]
    )
    yield {
        "cohort": np.append(group_ids, keys[large_idx]),
        "node": nodes[np.append(positions, large_idx)],
    }


def _flag_possible_duplicates(keys: np.ndarray) -> np.ndarray:
    """Flag all duplicate keys, with a few false positives. Sorting only keys is much cheaper than sorting entries."""
    sorted_keys = np.sort(keys)
    bitmap = np.zeros(_FILTER_SLOTS, bool)
    bitmap[
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & (_FILTER_SLOTS - 1)
    ] = True
    return bitmap.take(keys & (_FILTER_SLOTS - 1))
