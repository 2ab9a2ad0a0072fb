"""Conditioning sets for multiple outcomes stacked in long format, one row per sample and outcome.

The fit maximizes the mean of two likelihoods of the same joint model. The first conditions each row on
its nearest earlier rows of any outcome, and captures the dependence between outcomes. The second
conditions only on rows of the same outcome. It keeps each outcome's marginal parameters accurate when
strongly correlated outcomes deviate from the model's cross-covariance.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dustline.spatial.kernels.arrays import column_to_matrix, column_to_vector
from dustline.spatial.kernels.conditionals import compute_vecchia_sums
from dustline.spatial.kernels.covariance import Covariance
from dustline.spatial.search import EARLIER_NEIGHBORS_COL, NeighborSearch


def flag_outcomes(points_df: DataFrame, n_outcomes: int) -> DataFrame:
    """Add a boolean indicator column per ``outcome``, for use by :func:`build_per_outcome_searches`."""
    return points_df.withColumns(
        {f"is_outcome_{k}": col("outcome") == k for k in range(n_outcomes)}
    )


def build_per_outcome_searches(
    n_outcomes: int, n_neighbors: int
) -> list[NeighborSearch]:
    flag_cols = (f"is_outcome_{k}" for k in range(n_outcomes))
    return [
        NeighborSearch(
            f"{EARLIER_NEIGHBORS_COL}_{k}",
            n_neighbors,
            seekers=flag_col,
            candidates=flag_col,
        )
        for k, flag_col in enumerate(flag_cols)
    ]


def compute_stacked_sums(
    covariance: Covariance,
    part: pa.Table,
    row_indices: np.ndarray,
    model_matrix: np.ndarray,
    with_gradients: bool,
) -> np.ndarray:
    """Return the flattened sums for ``row_indices``, averaged over the two likelihoods."""
    n_outcomes = covariance.family.outcomes
    total = compute_vecchia_sums(
        covariance,
        part,
        row_indices,
        _prioritize_same_sample_neighbors(part, n_outcomes)[row_indices],
        model_matrix,
        with_gradients,
    ).flatten()
    for k in range(n_outcomes):
        outcome_rows = row_indices[column_to_vector(part, "outcome")[row_indices] == k]
        neighbors = column_to_matrix(part, f"{EARLIER_NEIGHBORS_COL}_{k}")[outcome_rows]
        total += compute_vecchia_sums(
            replace(covariance, outcome=k),
            part,
            outcome_rows,
            neighbors,
            model_matrix,
            with_gradients,
        ).flatten()
    return total / 2


def _prioritize_same_sample_neighbors(part: pa.Table, n_outcomes: int) -> np.ndarray:
    """Break ties among co-located neighbors in favor of the same sample's earlier outcomes, which share its noise."""
    neighbors = column_to_matrix(part, EARLIER_NEIGHBORS_COL).copy()
    id_order = np.argsort(column_to_vector(part, "id"))
    sample_ids = column_to_vector(part, "sample")
    locations = column_to_matrix(part, "loc")
    for lag in range(1, n_outcomes):
        rows = id_order[lag:]
        earlier_rows = id_order[:-lag]
        is_same_sample = (sample_ids[rows] == sample_ids[earlier_rows]) & (
            locations[rows] == locations[earlier_rows]
        ).all(axis=1)
        is_missing_neighbor = is_same_sample & (
            neighbors[rows] != earlier_rows[:, None]
        ).all(axis=1)
        rows = rows[is_missing_neighbor]
        earlier_rows = earlier_rows[is_missing_neighbor]
        last_other_sample_pos = (
            (sample_ids[neighbors[rows]] != sample_ids[rows, None])
            .cumsum(axis=1)
            .argmax(axis=1)
        )
        neighbors[rows, last_other_sample_pos] = earlier_rows
    return neighbors
