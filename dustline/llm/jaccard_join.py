"""Jaccard similarity self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen 2018).

Each shingle set is reduced to a fixed-length MinHash sketch. A bucket is split by sampling sketch positions
and partitioning its sets by their value at each one, so sets share a bucket as long as they match at the
sampled positions. Each split samples 1 / threshold positions on average, so a similar pair is expected to
survive in one child bucket, while dissimilar pairs are separated. Small buckets are compared by brute
force, and independent runs are added until a pair at the threshold reaches the target recall.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from dustline.llm.support import linking
from dustline.llm.support.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
)
from dustline.llm.support.batches import (
    Columns,
    chunks,
    map_batches,
    map_groups,
    map_texts,
    column_to_numpy,
)
from dustline.llm.support.text import TextBatch
from dustline.runtime.scratch import broadcast_if_small, materialize_as_parquet

_NUM_PERMUTATIONS = 128
_PERMUTATION_MULTIPLIERS = mix64(np.arange(_NUM_PERMUTATIONS)).astype(np.uint32) | 1
_SKETCH_DEVIATIONS = 4.5
_SPLITS_PER_SHUFFLE = 4
_SHUFFLES = 2
_PAIRS_PER_BATCH = 1 << 15
_TOKENS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class ChosenPathSettings:
    """Similarity criteria, target recall and size limits for brute-force comparison."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 48
    block_nodes: int = linking.BLOCK_NODES

    @property
    def runs(self) -> int:
        """Number of runs needed to reach the target recall at the threshold, even at the maximum split depth."""
        extra_draw_prob, n_draws = math.modf(1 / self.threshold)
        survival_prob = 1.0
        for _ in range(_SPLITS_PER_SHUFFLE * _SHUFFLES):
            child_miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - child_miss_prob**n_draws * (
                1 - extra_draw_prob + extra_draw_prob * child_miss_prob
            )
        return (
            1
            if survival_prob == 1
            else math.ceil(math.log(1 - self.recall, 1 - survival_prob))
        )

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching MinHash values. Pairs with fewer are almost certainly below the threshold."""
        stddev = math.sqrt(_NUM_PERMUTATIONS * self.threshold * (1 - self.threshold))
        return _NUM_PERMUTATIONS * self.threshold - _SKETCH_DEVIATIONS * stddev


def link_documents(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Link rows of ``docs`` (``doc_id``, ``text``) whose shingle sets meet the Jaccard similarity threshold.

    Text is lowercased and split on ASCII whitespace; text shorter than a shingle forms a single shingle.
    Every link is verified on the full shingle sets, and identical texts are always linked.

    Returns, for each row, ``doc_id``, ``class_id`` (the smallest id in its connected component), ``n_links``
    (number of other rows directly linked) and ``kept`` (whether ``doc_id`` equals ``class_id``). Text that is
    null or has no words is never linked. Duplicate rows are linked to each other and get identical results.
    A null id is never used as a ``class_id``, and its row is not kept. Other columns are ignored.
    """
    linked = _link_similar_documents(
        docs, settings, count_links=True
    ).withColumnsRenamed({"id": "doc_id", "component_id": "class_id"})
    is_canonical = coalesce(col("doc_id") == col("class_id"), lit(False))
    return linked.select("doc_id", "class_id", "n_links", is_canonical.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per connected component of ``link_documents``, preserving all columns.

    Keeps the row with the smallest id. Exactly one row is kept even if that id is duplicated or all ids are null.
    """
    linked = _link_similar_documents(docs, settings, count_links=False).where(
        col("n_links") > 0
    )
    key_counts = linked.groupBy(
        "component", "id", _row_key("id", "node").alias("key")
    ).count()
    canonical_key = F.min(struct(col("id").isNull(), "id", "key"))["key"].alias("first")
    is_canonical = (col("key") == col("first")).alias("stays")
    duplicate_keys = key_counts.join(
        key_counts.groupBy("component").agg(canonical_key), "component"
    ).select("key", "count", is_canonical)
    duplicate_keys = broadcast_if_small(
        duplicate_keys.where(~col("stays") | (col("count") > 1)).drop("count")
    )

    keyed_docs = docs.select(
        _row_key("doc_id", _text_node_id()).alias("key"), struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    repeated_canonical_keys = duplicate_keys.where("stays")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(repeated_canonical_keys, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("row.*")


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle, including duplicates, and the shingle count per text."""
    batch = TextBatch(pc.utf8_lower(texts))
    words = batch.words()
    counts = np.maximum(words.per_text - n_words + 1, np.minimum(words.per_text, 1))
    # Zero-pad each text so that a short text's only shingle can extend past its last word.
    offsets = sizes_to_offsets(words.per_text + n_words)
    padded_hashes = np.zeros(offsets[-1] + n_words, np.uint64)
    padded_hashes[ranges(offsets[:-1], words.per_text)] = batch.hashes(
        words.starts, words.ends
    )
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(n_words):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    return mix64(rolling_hashes[ranges(offsets[:-1], counts)]), counts


def _text_node_id() -> Column:
    return xxhash64(col("text").cast("string"))


def _row_key(id_col: str, node_col: Column | str) -> Column:
    return xxhash64(col(id_col).cast("long"), node_col)


def _link_similar_documents(
    docs: DataFrame, settings: ChosenPathSettings, count_links: bool
) -> DataFrame:
    texts = docs.select(
        col("doc_id").alias("id"),
        _text_node_id().alias("node"),
        col("text").cast("string"),
    )
    sketches = map_texts(
        texts,
        partial(_compute_minhash_sketches, settings),
        "id long, node long, size long, sketch binary",
    )
    sketches = materialize_as_parquet(sketches, "sketches")
    distinct_sketches = materialize_as_parquet(
        sketches.select("node", "sketch").dropna().distinct(), "distinct-sketches"
    )
    half_distance_settings = replace(
        settings, threshold=(1 + settings.threshold) / 2 + linking.ROUNDING_MARGIN
    )
    make_half_distance_comparator = (
        partial(_make_comparator, half_distance_settings) if count_links else None
    )
    verifier = linking.Verifier(
        partial(_make_comparator, settings),
        make_half_distance_comparator,
        settings.block_nodes,
    )
    return linking.link_rows(
        sketches.drop("sketch"),
        texts.drop("id"),
        _find_candidate_groups(distinct_sketches, settings),
        verifier,
    )


def _compute_minhash_sketches(
    settings: ChosenPathSettings, rows: pa.RecordBatch
) -> Columns:
    """Compute ``_NUM_PERMUTATIONS`` MinHash values per text, keeping the low 16 bits of each."""
    hashes, counts = hash_shingles(rows["text"], settings.shingle_words)
    hashes32 = hashes.astype(np.uint32)
    starts = sizes_to_offsets(counts[counts > 0])[:-1]
    sketches = np.zeros((len(rows), _NUM_PERMUTATIONS), np.uint16)
    if len(hashes32):
        min_hashes = [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in _PERMUTATION_MULTIPLIERS
        ]
        sketches[counts > 0] = np.transpose(min_hashes)
    return {
        "id": rows["id"],
        "node": pa.array(column_to_numpy(rows, "node"), mask=counts == 0),
        "size": pc.binary_length(rows["text"]),
        "sketch": binary_array(
            np.arange(len(rows) + 1) * 2 * _NUM_PERMUTATIONS, sketches
        ),
    }


def _find_candidate_groups(
    sketches: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Return candidate groups of likely matches. All runs are processed together, with several splits per shuffle.

    Bucket sizes are counted without sketches, which are joined back for small buckets and once per set for large ones.
    A bucket that is still large at the maximum depth is dense with matches and becomes a candidate group as is.
    """
    root_paths = sequence(lit(1).cast("long"), lit(settings.runs))
    frontier = sketches.withColumn("paths", root_paths)
    small_buckets = None
    for _ in range(_SHUFFLES):
        assignments = materialize_as_parquet(
            map_batches(
                frontier, partial(_split_buckets, settings), "path long, node long"
            ),
            "paths",
        )
        collisions = materialize_as_parquet(
            linking.filter_duplicate_keys(assignments, "path"), "buckets"
        )
        new_small_buckets = collisions.where(col("count") <= settings.small_bucket)
        small_buckets = (
            new_small_buckets
            if small_buckets is None
            else small_buckets.union(new_small_buckets)
        )
        large_buckets = collisions.where(col("count") > settings.small_bucket).select(
            "path", "node"
        )
        frontier = (
            large_buckets.groupBy("node")
            .agg(collect_list("path").alias("paths"))
            .join(sketches, "node")
        )

    # Many paths produce buckets with the same members, so deduplicate them before the brute-force comparison.
    buckets = (
        small_buckets.groupBy("path")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .select("nodes")
    )
    buckets = buckets.distinct().select(
        xxhash64("nodes").alias("bucket"), explode("nodes").alias("node")
    )
    brute_force = partial(_brute_force_buckets, settings)
    candidate_groups = map_groups(
        buckets.join(sketches, "node"),
        ["bucket"],
        brute_force,
        linking.CANDIDATE_GROUP_SCHEMA,
    )
    return materialize_as_parquet(
        candidate_groups.distinct().union(large_buckets), "cohorts"
    )


def _sketch_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(
        -1, _NUM_PERMUTATIONS
    )


def _split_buckets(
    settings: ChosenPathSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign each set to descendants of its current buckets. A bucket's path hash seeds its sampling."""
    for batch in batches:
        sketches = _sketch_matrix(batch)
        row_indices = sizes_to_parent_indices(batch["paths"].value_lengths().to_numpy())
        paths = mix64(batch["paths"].flatten().to_numpy())
        for _ in range(_SPLITS_PER_SHUFFLE):
            n_draws = (1 / settings.threshold + paths / 2.0**64).astype(np.int64)
            row_indices = np.repeat(row_indices, n_draws)
            seeds = mix64(np.repeat(paths, n_draws) ^ mix64(ranges(0, n_draws)))
            paths = mix64(seeds + sketches[row_indices, seeds % _NUM_PERMUTATIONS])
        yield {
            "path": paths.view(np.int64),
            "node": column_to_numpy(batch, "node")[row_indices],
        }


def _brute_force_buckets(
    settings: ChosenPathSettings, rows: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    sketches = _sketch_matrix(rows)
    nodes = column_to_numpy(rows, "node")
    left, right = linking.enumerate_pairs_in_ranges(offsets[:-1], np.diff(offsets))
    is_candidate = np.zeros(len(left), bool)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        is_candidate[chunk] = (sketches[left[chunk]] == sketches[right[chunk]]).sum(
            axis=1
        ) >= settings.least_agreement
    positions, group_keys = linking.build_candidate_groups(
        nodes, left[is_candidate], right[is_candidate]
    )
    return {"cohort": group_keys, "node": nodes[positions]}


def _make_comparator(
    settings: ChosenPathSettings, rows: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    shingle_sets = []
    for chunk in chunks(rows["text"]):
        hashes, counts = hash_shingles(rows["text"][chunk], settings.shingle_words)
        shingle_sets += [
            pd.unique(hashes[start:end])
            for start, end in pairwise(sizes_to_offsets(counts))
        ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    def compare(left: slice, right: slice) -> np.ndarray:
        intersections = _intersection_sizes(
            shingle_sets[left],
            shingle_sets[right],
            fewest_holders=3 if left == right else 2,
        )
        return (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= settings.threshold
        )

    return compare


def _intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray], fewest_holders: int
) -> np.ndarray:
    """Count shared shingles by multiplying incidence matrices, ignoring those in fewer than ``fewest_holders`` sets."""
    set_indices = sizes_to_parent_indices(
        np.array([len(shingles) for shingles in left + right])
    )
    shingle_ids = pd.factorize(np.concatenate(left + right))[0]
    is_shared = np.bincount(shingle_ids) >= fewest_holders
    set_indices = set_indices[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((len(left), len(right)))
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _TOKENS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _TOKENS_PER_BATCH)
        incidence = np.zeros(
            (len(left) + len(right), min(_TOKENS_PER_BATCH, n_columns - start)),
            np.float32,
        )
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        intersections += incidence[: len(left)] @ incidence[len(left) :].T
    return intersections
