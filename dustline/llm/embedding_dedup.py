"""Near-duplicate detection for embeddings using spherical-cap filters (Becker, Ducas, Gama and Laarhoven 2016).

Each filter is a direction, and a vector passes it if their inner product exceeds a high threshold. Similar
vectors tend to pass the same filters, so candidate pairs come from a join on filter id. There must be far
more filters than vectors, so they are never materialized: each is one codeword per block of coordinates
in a random product code, and list decoding finds exactly the filters that a vector passes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    size,
    when,
    xxhash64,
)

from dustline.llm.support import linking
from dustline.llm.support.arrays import mix64, sizes_to_parent_indices, ranges
from dustline.llm.support.batches import Columns, map_batches, column_to_numpy
from dustline.runtime.scratch import materialize_as_parquet

THRESHOLD = 0.95
RECALL = 0.999

_FILTERS_PER_VECTOR = 3
_FALSE_POSITIVES_PER_FILTER = 0.02
_MIN_FILTERS = 1 << 15
_MAX_CODEWORDS = 1024
_TRIAL_PAIRS = 2_000
_SCORES_PER_BATCH = 1 << 20


class ProductCode:
    """Random product code whose directions combine one unit codeword per block, after a random rotation."""

    def __init__(self, dimension: int, n_blocks: int, n_codewords: int, seed: int):
        rng = np.random.default_rng([seed, dimension])
        rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
        self.seed = seed
        self.n_codewords = n_codewords
        self.blocks = []
        for axes in np.array_split(rotation, n_blocks):
            codewords = _normalize_rows(rng.standard_normal((n_codewords, len(axes))))
            self.blocks.append(codewords @ axes / math.sqrt(n_blocks))

    def decode(
        self, vectors: np.ndarray, cap_threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (vector index, filter id) pairs with an inner product of at least ``cap_threshold``.

        A filter id encodes its codeword indices as base-``n_codewords`` digits. To avoid wasted work, a prefix
        is pruned if even the best codewords in the remaining blocks cannot reach the threshold.
        """
        scores = [vectors @ block.T for block in self.blocks]
        max_scores = [block_scores.max(axis=1) for block_scores in scores]
        vector_indices = np.flatnonzero(sum(max_scores) >= cap_threshold)
        slack = (sum(max_scores) - cap_threshold)[vector_indices]
        filter_ids = np.zeros(len(vector_indices), np.int64)
        max_slack = np.full(len(vectors), -1.0)
        max_slack[vector_indices] = slack
        for block_scores, block_max in zip(scores, max_scores):
            rows, codewords = np.nonzero(
                block_scores >= (block_max - max_slack)[:, None]
            )
            score_gaps = block_max[rows] - block_scores[rows, codewords]
            n_candidates = np.bincount(rows, minlength=len(vectors))
            prefixes = sizes_to_parent_indices(n_candidates[vector_indices])
            candidates = ranges(
                np.searchsorted(rows, vector_indices), n_candidates[vector_indices]
            )
            is_feasible = score_gaps[candidates] <= slack[prefixes]
            prefixes = prefixes[is_feasible]
            candidates = candidates[is_feasible]
            vector_indices = vector_indices[prefixes]
            slack = slack[prefixes] - score_gaps[candidates]
            filter_ids = filter_ids[prefixes] * self.n_codewords + codewords[candidates]
        return vector_indices, filter_ids


@dataclass(frozen=True)
class FilterPlan:
    """Product code shape, cap threshold (``level``) and number of independent codes needed for the target recall."""

    dimension: int
    n_blocks: int
    n_codewords: int
    level: float
    n_codes: int

    @classmethod
    def design(
        cls, dimension: int, n_vectors: int, threshold: float, recall: float
    ) -> "FilterPlan":
        """Size the caps so unrelated vectors rarely collide, with a radius of at least twice the threshold angle.

        The random rotation makes a pair's collision probability depend only on its angle. That probability
        is estimated from random pairs at the similarity threshold.
        """
        dimension = max(dimension, 8)
        cap_thresholds, volumes = _cap_volumes(dimension)
        min_volume = np.interp(max(2 * threshold**2 - 1, 0.0), cap_thresholds, volumes)
        target_volume = min(
            _FALSE_POSITIVES_PER_FILTER / max(n_vectors, 1),
            _FILTERS_PER_VECTOR / _MIN_FILTERS,
        )
        n_filters = _FILTERS_PER_VECTOR / max(target_volume, min_volume)
        n_blocks = max(3, math.ceil(math.log(n_filters, _MAX_CODEWORDS)))
        n_codewords = math.ceil(n_filters ** (1 / n_blocks))
        cap_threshold = float(
            np.interp(
                -_FILTERS_PER_VECTOR / n_codewords**n_blocks, -volumes, cap_thresholds
            )
        )

        left, orthogonal = map(
            _normalize_rows,
            np.random.default_rng(0).standard_normal((2, _TRIAL_PAIRS, dimension)),
        )
        orthogonal = _normalize_rows(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        code = ProductCode(dimension, n_blocks, n_codewords, seed=0)
        collisions = set(zip(*code.decode(left, cap_threshold))) & set(
            zip(*code.decode(right, cap_threshold))
        )
        collision_prob = (len({pair for pair, _ in collisions}) + 1) / (
            _TRIAL_PAIRS + 2
        )
        return cls(
            dimension,
            n_blocks,
            n_codewords,
            cap_threshold,
            math.ceil(math.log(1 - recall, 1 - collision_prob)),
        )

    def filters(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Emit a row for each filter a vector passes, using the hashed filter id as the candidate group key."""
        codes = [
            ProductCode(self.dimension, self.n_blocks, self.n_codewords, seed)
            for seed in range(self.n_codes)
        ]
        chunk_size = _SCORES_PER_BATCH // self.n_codewords
        for batch in batches:
            for rows in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                vectors, nodes = _unit_vectors(
                    rows["vector"], self.dimension
                ), column_to_numpy(rows, "node")
                matches = [
                    (code.seed, *code.decode(vectors, self.level)) for code in codes
                ]
                group_keys = np.concatenate(
                    [mix64(mix64(filter_ids) + seed) for seed, _, filter_ids in matches]
                )
                vector_indices = np.concatenate([indices for _, indices, _ in matches])
                yield {
                    "cohort": group_keys.view(np.int64),
                    "node": nodes[vector_indices],
                }


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_nodes: int = linking.BLOCK_NODES,
) -> DataFrame:
    """Link rows of ``embeddings`` (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Every link is verified in double precision. Pairs exactly at the threshold are found with probability
    ``recall``, more similar pairs with higher probability, and identical vectors always.

    Returns, for each row, ``vec_id``, ``n_links`` (number of other rows directly linked), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether the row has that id). Vectors that
    are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors of
    different dimensions. Duplicate rows are linked to each other and get identical results. A null id is
    never used as a component id, and its row is not kept. Other columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    rows = embeddings.select(
        col("vec_id").alias("id"),
        when(is_valid, xxhash64(vector)).alias("node"),
        when(is_valid, 8 * size(vector)).alias("size"),
        vector.alias("vector"),
    )
    members = materialize_as_parquet(rows.drop("vector"), "vectors")
    n_vectors, max_bytes = members.agg(count("node"), F.max("size")).first()
    plan = FilterPlan.design((max_bytes or 0) // 8, n_vectors, threshold, recall)

    node_vectors = rows.filter(col("node").isNotNull()).select("node", "vector")
    filter_matches = materialize_as_parquet(
        map_batches(
            node_vectors.dropDuplicates(["node"]),
            plan.filters,
            linking.CANDIDATE_GROUP_SCHEMA,
        ),
        "filters",
    )
    candidate_groups = materialize_as_parquet(
        linking.filter_duplicate_keys(filter_matches, "cohort"), "cohorts"
    )

    half_angle_threshold = math.cos(math.acos(threshold) / 2) + linking.ROUNDING_MARGIN
    verifier = linking.Verifier(
        partial(_make_comparator, threshold),
        partial(_make_comparator, half_angle_threshold),
        block_nodes,
    )
    linked = linking.link_rows(members, node_vectors, candidate_groups, verifier)
    is_canonical = coalesce(col("id") == col("component_id"), lit(False))
    return linked.select(
        col("id").alias("vec_id"), "n_links", "component_id", is_canonical.alias("kept")
    )


def _make_comparator(
    threshold: float, rows: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    lengths = rows["vector"].value_lengths().to_numpy()
    vectors = _unit_vectors(rows["vector"], lengths.max())
    return lambda left, right: (vectors[left] @ vectors[right].T >= threshold) & (
        lengths[left, None] == lengths[right]
    )


def _unit_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Zero-pad and L2-normalize the vectors. Scaling by a power of two first prevents overflow when squaring."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = vectors.flatten().to_numpy()
    return _normalize_rows(
        np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cap_volumes(dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return inner-product thresholds from -1 to 1 and the fraction of the sphere covered by the cap at each."""
    cap_thresholds = np.linspace(-1, 1, 40_001)
    density = (1 - cap_thresholds**2) ** ((dimension - 3) / 2)
    return cap_thresholds, np.cumsum(density[::-1])[::-1] / density.sum()
