"""Conditional distributions of samples given their neighbours, and the resulting likelihood sums.

Small linear systems are solved in vectorised batches, with the batch as the last axis of every array.
The derivatives and Fisher information follow Guinness (2021).
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from dustline.spatial.kernels.arrays import (
    coordinates,
    column_to_matrix,
    column_to_vector,
)
from dustline.spatial.kernels.covariance import Covariance
from dustline.spatial.kernels.sums import Sums

# Sample pairs per batch, sized to fit in the CPU cache.
_BATCH_PAIRS = 25_000


def build_model_matrix(part: pa.Table) -> np.ndarray:
    """Stack an intercept column, any covariates and the outcome into a matrix."""
    columns = [
        column_to_matrix(part, name) for name in ("x", "y") if name in part.column_names
    ]
    return np.hstack([np.ones((len(part), 1)), *columns])


def compute_kriging_weights(
    covariance: Covariance, part: pa.Table, rows: np.ndarray, neighbors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the neighbours' conditional-mean weights and the conditional variance for each of ``rows``."""
    batches = [
        weights[0]
        for _, weights, _ in _iter_whitening_batches(
            covariance, part, rows, neighbors, False
        )
    ]
    weights = np.hstack([np.empty((neighbors.shape[1] + 1, 0)), *batches])
    return (-weights[:-1] / weights[-1]).T, weights[-1] ** -2


def compute_vecchia_sums(
    covariance: Covariance,
    part: pa.Table,
    rows: np.ndarray,
    neighbors: np.ndarray,
    model_matrix: np.ndarray,
    slopes: bool,
) -> Sums:
    """Compute the contribution of ``rows`` to the Vecchia likelihood sums."""
    num_columns = model_matrix.shape[1]
    num_params = slopes * len(covariance.varied)
    logdet, logdet_grad = 0.0, np.zeros(num_params)
    products = np.zeros((1 + num_params, num_columns, num_columns))
    information = np.zeros((num_params, num_params))
    for members, weights, scores in _iter_whitening_batches(
        covariance, part, rows, neighbors, slopes
    ):
        whitened = np.ascontiguousarray(weights.transpose(2, 0, 1)) @ model_matrix.take(
            members.T, axis=0
        )
        products += (whitened.reshape(len(whitened), -1).T @ whitened[:, 0]).reshape(
            products.shape
        )
        logdet -= 2 * np.log(weights[0, -1]).sum()
        logdet_grad += scores[:, -1].sum(axis=1)
        flat_scores = scores.reshape(num_params, members.size)
        information += flat_scores @ flat_scores.T - scores[:, -1] @ scores[:, -1].T / 2
    gram_grad = products[1:] + products[1:].transpose(0, 2, 1)
    sums = Sums(len(rows), logdet, products[0], logdet_grad, gram_grad, information)
    return sums.among(len(covariance.theta), covariance.varied) if slopes else sums


def compute_dense_sums(
    covariance: Covariance,
    coords: np.ndarray,
    model_matrix: np.ndarray,
    slopes: bool,
    repeats: np.ndarray | int = 1,
) -> Sums:
    """Compute the exact likelihood sums, where each row is the mean of ``repeats`` samples.

    The full covariance matrix must fit in memory.
    """
    size = len(model_matrix)
    row, column, packed_indices = _triangular_indices(size)
    pair_cov = covariance.between(
        coords.take(row, axis=1) - coords.take(column, axis=1), slopes=slopes
    )
    diagonal = covariance.total(np.zeros(size, dtype=int), slopes, repeats)
    matrices = np.hstack([pair_cov, diagonal]).take(packed_indices, axis=1)
    logdet = 2 * np.log(np.diag(np.linalg.cholesky(matrices[0]))).sum()
    if not slopes:
        return Sums.without_slopes(
            size, logdet, model_matrix.T @ np.linalg.solve(matrices[0], model_matrix)
        )
    precision = np.linalg.inv(matrices[0])
    solution = precision @ model_matrix
    ratios = precision @ matrices[1:]
    return Sums(
        n=size,
        logdet=logdet,
        gram=model_matrix.T @ solution,
        logdet_slopes=np.trace(ratios, axis1=1, axis2=2),
        gram_slopes=-solution.T @ matrices[1:] @ solution,
        information=np.tensordot(ratios, ratios, axes=([1, 2], [2, 1])) / 2,
    )


@lru_cache(maxsize=1)
def _triangular_indices(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strict lower-triangle indices and each entry's index in packed storage (diagonal last)."""
    row, column = np.tril_indices(size, -1)
    packed_indices = np.diag(len(row) + np.arange(size))
    packed_indices[row, column] = packed_indices[column, row] = np.arange(len(row))
    return row, column, packed_indices


def _iter_whitening_batches(
    covariance: Covariance,
    part: pa.Table,
    rows: np.ndarray,
    neighbors: np.ndarray,
    slopes: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the member indices (neighbours first, target last), whitening weights and scores per batch.

    The weights map a set's values to the standardised residual of its target, and their derivatives
    are stacked after them. Each score is L^-1 A times the weights, where L is the set's Cholesky
    factor and A is a derivative of its covariance matrix.
    """
    coords = coordinates(part)
    is_multi_outcome = covariance.family.outcomes > 1
    size = neighbors.shape[1] + 1
    # Store only the strict lower triangle, in column-major order.
    column, row = np.triu_indices(size, 1)
    column_slices = [slice(*np.searchsorted(column, [j, j + 1])) for j in range(size)]
    batch_size = max(_BATCH_PAIRS // len(row), 1)
    constant_outcomes = np.full((size, 1), covariance.outcome or 0)
    all_outcomes, all_samples = (
        column_to_vector(part, name) if is_multi_outcome else None
        for name in ("outcome", "sample")
    )
    for start in range(0, len(rows), batch_size):
        members = np.vstack(
            [neighbors[start : start + batch_size].T, rows[start : start + batch_size]]
        )
        member_coords = coords.take(members, axis=1)
        outcomes = (
            all_outcomes.take(members)
            if covariance.mixes_outcomes
            else constant_outcomes
        )
        offsets = member_coords.take(row, axis=1) - member_coords.take(column, axis=1)
        pair_cov = covariance.between(offsets, outcomes[row], outcomes[column], slopes)
        if is_multi_outcome:
            samples = all_samples.take(members)
            pair_idx, set_idx = np.divmod(
                np.flatnonzero(samples[row] == samples[column]), members.shape[1]
            )
            pair_outcomes = (
                all_outcomes[members[side[pair_idx], set_idx]] for side in (row, column)
            )
            pair_cov[:, pair_idx, set_idx] += covariance.shared_noise(
                *pair_outcomes, slopes
            )
        diagonal = covariance.total(outcomes, slopes)
        # Zero the covariances of missing neighbours so they get zero weight.
        if len(incomplete_sets := np.flatnonzero(members[-2] < 0)):
            is_present = members[:, incomplete_sets] >= 0
            pair_cov[..., incomplete_sets] *= is_present[row] & is_present[column]

        factor = np.empty((size, *members.shape))
        for j in range(size):
            factor[j, j], factor[j + 1 :, j] = (
                diagonal[0, j],
                pair_cov[0, column_slices[j]],
            )
            factor[j:, j] -= np.einsum("ikb,kb->ib", factor[j:, :j], factor[j, :j])
            factor[j:, j] /= np.sqrt(factor[j, j])
        unit_vector = np.zeros((1, *members.shape))
        unit_vector[0, -1] = 1.0
        weights = _solve_upper(factor, unit_vector)

        scores = diagonal[1:] * weights
        if slopes:
            for j in range(size - 1):
                scores[:, j] += np.einsum(
                    "pib,ib->pb", pair_cov[1:, column_slices[j]], weights[0, j + 1 :]
                )
                scores[:, j + 1 :] += pair_cov[1:, column_slices[j]] * weights[0, j]
            scores = _solve_lower(factor, scores)
            weights = np.vstack(
                [weights, _solve_upper(factor, scores * (unit_vector / 2 - 1))]
            )
        yield members, weights, scores


def _solve_lower(factor: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    for i in range(len(factor)):
        rhs[:, i] -= np.einsum("kb,jkb->jb", factor[i, :i], rhs[:, :i])
        rhs[:, i] /= factor[i, i]
    return rhs


def _solve_upper(factor: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve with the transposed factor, reversing its rows and columns to make it lower triangular."""
    return _solve_lower(factor.transpose(1, 0, 2)[::-1, ::-1], rhs[:, ::-1].copy())[
        :, ::-1
    ]
