"""Distance metrics, Z-order keys and nearest-neighbour search within a single tile.

Coordinates are arrays with one row per axis.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

_CELLS_PER_UNIT = 2.0**20
_CANDIDATES_PER_LEAF = 64
_QUERIES_PER_BLOCK = 192
_LEAVES_PER_BATCH = 12


@dataclass(frozen=True)
class Metric:
    """Euclidean distance after dividing coordinate ``i`` by ``scales[axes[i]]``.

    Offsets are computed before scaling so that equal distances stay exactly equal.
    """

    axes: tuple[int, ...]
    scales: tuple[float, ...] = (1.0,)

    def squares(self, offsets: Iterable[np.ndarray]) -> list[np.ndarray]:
        """Return each axis group's contribution to the squared distance."""
        components = {}
        for label, offset in zip(self.axes, offsets):
            if label in components:
                components[label] += offset * offset
            else:
                components[label] = offset * offset
        return [
            components[k] if scale == 1 else components[k] / scale**2
            for k, scale in enumerate(self.scales)
        ]

    def length(self, offsets: Iterable[np.ndarray]) -> np.ndarray:
        first, *others = self.squares(offsets)
        return np.sqrt(sum(others, first))

    def gap(
        self, low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Return the minimum distance between bounding boxes, given their lower and upper corners."""
        return self.length(np.maximum(np.maximum(lows - high, low - highs), 0.0))

    def rescale(self, coords: np.ndarray) -> np.ndarray:
        return coords / np.take(self.scales, self.axes)[:, None]


class Points(NamedTuple):
    ids: np.ndarray
    coords: np.ndarray

    def take(self, rows: np.ndarray) -> "Points":
        return Points(self.ids[rows], self.coords.take(rows, axis=1))

    def box(self) -> tuple[np.ndarray, np.ndarray]:
        return self.coords.min(axis=1, keepdims=True), self.coords.max(
            axis=1, keepdims=True
        )


def z_order_keys(coords: np.ndarray) -> np.ndarray:
    """Return Z-order (Morton) byte keys, which preserve locality and are non-decreasing in each coordinate."""
    dimensions, n_points = coords.shape
    cells = np.floor(np.clip(coords, -(2.0**42), 2.0**42) * _CELLS_PER_UNIT).astype(
        np.int64
    )
    unsigned = (cells ^ np.iinfo(np.int64).min).astype(">i8", order="C")
    interleaved = np.zeros((8 * n_points, dimensions), np.uint8)
    for axis, axis_bytes in enumerate(unsigned.view(np.uint8)):
        interleaved |= _bit_interleave_table(axis, dimensions).take(axis_bytes, axis=0)
    return (
        interleaved.reshape(n_points, 8 * dimensions).view(f"S{8 * dimensions}").ravel()
    )


@cache
def _bit_interleave_table(axis: int, dimensions: int) -> np.ndarray:
    """Build a lookup table that spreads each byte's bits for interleaving with the other axes."""
    bits = np.zeros((256, 8 * dimensions), np.uint8)
    bits[:, axis::dimensions] = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    )
    return np.packbits(bits, axis=1)


def find_k_nearest(
    metric: Metric,
    queries: Points,
    candidates: Points,
    m: int,
    earlier_only: bool,
    max_distance: np.ndarray | float = np.inf,
    thoroughness: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each query's ``m`` nearest candidates within ``max_distance``.

    Self-matches are excluded and ties are broken by lowest id. Missing neighbours have row -1 and
    infinite distance. Each block of queries scans growing batches of leaves, nearest first. A query
    stops once the next leaf is farther than ``thoroughness`` times its current ``m``-th distance.
    """
    rows = np.full((len(queries.ids), m), -1, dtype=np.int32)
    if not len(queries.ids) or not len(candidates.ids):
        return rows, np.full(rows.shape, np.inf)

    leaves = _Leaves.of(metric, candidates, m)
    best_distances = np.repeat(
        np.broadcast_to(max_distance, len(rows))[:, None].astype(float), m, axis=1
    )
    for block in _kd_partition(
        metric.rescale(queries.coords), np.arange(len(rows)), _QUERIES_PER_BLOCK
    ):
        matches = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
        for query_rows, candidate_rows in leaves.visit(
            metric, queries, block, best_distances[:, -1], earlier_only, thoroughness
        ):
            query_batch = queries.take(query_rows)
            if earlier_only:
                candidate_rows = candidate_rows[
                    candidates.ids[candidate_rows] < query_batch.ids.max()
                ]
            candidate_batch = candidates.take(candidate_rows)
            distances = metric.length(
                a[:, None] - b
                for a, b in zip(query_batch.coords, candidate_batch.coords)
            )
            excluded = (
                candidate_batch.ids >= query_batch.ids[:, None]
                if earlier_only
                else candidate_batch.ids == query_batch.ids[:, None]
            )
            np.putmask(distances, excluded, np.inf)
            merged = np.hstack([best_distances[query_rows], distances])
            merged.partition(m - 1, axis=1)
            best_distances[query_rows] = merged[:, :m]
            hits = np.flatnonzero((distances <= merged[:, m - 1, None]) & ~excluded)
            i, j = np.unravel_index(hits, distances.shape)
            matches.append((query_rows[i], candidate_rows[j], distances.take(hits)))

        query, row, distance = map(np.concatenate, zip(*matches))
        nearest = np.flatnonzero(distance <= best_distances[query, -1])
        nearest = nearest[
            np.lexsort(
                (candidates.ids[row[nearest]], distance[nearest], query[nearest])
            )
        ]
        rank = np.arange(len(nearest)) - np.searchsorted(query[nearest], query[nearest])
        nearest, rank = nearest[rank < m], rank[rank < m]
        best_distances[block] = np.inf
        rows[query[nearest], rank], best_distances[query[nearest], rank] = (
            row[nearest],
            distance[nearest],
        )
    return rows, best_distances


class _Leaves(NamedTuple):
    """Candidates grouped into k-d tree leaves, with each leaf's minimum id and bounding box."""

    members: list[np.ndarray]
    first_ids: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, metric: Metric, candidates: Points, m: int) -> "_Leaves":
        eligible_rows = _limit_colocated_points(candidates, m + 1)
        members = list(
            _kd_partition(
                metric.rescale(candidates.coords), eligible_rows, _CANDIDATES_PER_LEAF
            )
        )
        starts = np.cumsum([0, *map(len, members[:-1])])
        ids, coords = candidates.take(np.concatenate(members))
        corners = (
            ufunc.reduceat(coords, starts, axis=1) for ufunc in (np.minimum, np.maximum)
        )
        return cls(members, np.minimum.reduceat(ids, starts), *corners)

    def visit(
        self,
        metric: Metric,
        queries: Points,
        block: np.ndarray,
        bounds: np.ndarray,
        earlier_only: bool,
        thoroughness: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query rows and candidate rows to compare. The caller tightens ``bounds`` between batches."""
        box_distances = metric.gap(*queries.take(block).box(), self.lows, self.highs)
        order, n_visited = np.argsort(box_distances), 0
        while n_visited < len(order) and len(
            block := block[
                bounds[block] * thoroughness >= box_distances[order[n_visited]]
            ]
        ):
            batch = order[n_visited : 3 * n_visited + 6]
            n_visited += len(batch)
            coords = queries.coords[:, block, None]
            distances = metric.gap(
                coords, coords, self.lows[:, None, batch], self.highs[:, None, batch]
            )
            in_range = distances <= bounds[block, None] * thoroughness
            query_mask = in_range.any(axis=1)
            leaf_mask = in_range.any(axis=0)
            query_rows, distances, batch = (
                block[query_mask],
                distances[query_mask][:, leaf_mask],
                batch[leaf_mask],
            )
            while len(batch):
                eligible = distances <= bounds[query_rows, None]
                if earlier_only:
                    eligible &= self.first_ids[batch] < queries.ids[query_rows, None]
                remaining = np.flatnonzero(eligible.any(axis=0))
                current, remaining = (
                    remaining[:_LEAVES_PER_BATCH],
                    remaining[_LEAVES_PER_BATCH:],
                )
                if len(current):
                    yield query_rows[eligible[:, current].any(axis=1)], np.concatenate(
                        [self.members[leaf] for leaf in batch[current]]
                    )
                distances, batch = distances[:, remaining], batch[remaining]


def _limit_colocated_points(points: Points, limit: int) -> np.ndarray:
    """Return the rows of the ``limit`` lowest ids per location. The rest lose every tie, so cannot be neighbours."""
    order = np.lexsort((points.ids, *points.coords))
    sorted_coords = points.coords[:, order]
    exceeds_limit = (sorted_coords[:, limit:] == sorted_coords[:, :-limit]).all(axis=0)
    return np.concatenate([order[:limit], order[limit:][~exceeds_limit]])


def _kd_partition(
    coords: np.ndarray, rows: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Recursively split the rows at the median of the widest axis until no partition exceeds ``max_size``."""
    if len(rows) <= max_size:
        yield rows
        return
    values = coords[:, rows]
    mid = len(rows) // 2
    rows = rows[np.argpartition(values[np.ptp(values, axis=1).argmax()], mid)]
    yield from _kd_partition(coords, rows[:mid], max_size)
    yield from _kd_partition(coords, rows[mid:], max_size)
