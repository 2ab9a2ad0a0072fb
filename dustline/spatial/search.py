"""Nearest-neighbor search configuration and execution within a single tile."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dustline.spatial.kernels.arrays import coordinates, column_to_vector
from dustline.spatial.kernels.geometry import Metric, Points, find_k_nearest

DEFAULT_NUM_NEIGHBORS = 10

# Column holding each row's nearest earlier neighbors, which form its conditioning set in the likelihood.
EARLIER_NEIGHBORS_COL = "earlier"


def extract_points(part: pa.Table) -> Points:
    return Points(column_to_vector(part, "id"), coordinates(part))


@dataclass(frozen=True)
class NeighborSearch:
    """A nearest-neighbor search whose results are stored in the column ``name``.

    ``seekers`` and ``candidates`` name boolean columns that select the query points and the candidate
    neighbors; both default to all rows. With ``thoroughness`` below 1 the search is approximate: it stops
    early, and its distances may exceed the exact ones by a factor of up to ``1 / thoroughness``.
    """

    name: str = EARLIER_NEIGHBORS_COL
    m: int = DEFAULT_NUM_NEIGHBORS
    earlier_only: bool = True
    seekers: str | None = None
    candidates: str | None = None
    thoroughness: float = 1.0

    @property
    def reach(self) -> str:
        """Name of the search radius column, which is NaN unless the point needs a cross-tile search."""
        return f"{self.name}_reach"

    def seeker_rows(self, part: pa.Table) -> np.ndarray:
        return _flagged_row_indices(part, self.seekers)

    def candidate_rows(self, part: pa.Table) -> np.ndarray:
        return _flagged_row_indices(part, self.candidates)

    def open_rows(self, part: pa.Table) -> np.ndarray:
        return np.flatnonzero(~np.isnan(column_to_vector(part, self.reach)))

    def run(
        self,
        metric: Metric,
        query_points: Points,
        part: pa.Table,
        radius: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices (padded with -1) and distances of each query point's nearest rows in ``part``."""
        candidate_indices = self.candidate_rows(part)
        candidate_points = extract_points(part).take(candidate_indices)
        neighbors, distances = find_k_nearest(
            metric,
            query_points,
            candidate_points,
            self.m,
            self.earlier_only,
            radius,
            self.thoroughness,
        )
        return np.append(candidate_indices, -1).astype(np.int32)[neighbors], distances


def _flagged_row_indices(part: pa.Table, flag_col: str | None) -> np.ndarray:
    return (
        np.arange(len(part))
        if flag_col is None
        else np.flatnonzero(column_to_vector(part, flag_col))
    )
