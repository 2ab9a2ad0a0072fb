"""Brute-force NumPy reference implementations of the spatial methods, sharing no code with the library."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np


def pairwise_distances(a: np.ndarray, b: np.ndarray, ranges=(1.0,)) -> np.ndarray:
    """Compute distances, scaling the first two coordinates by the first range and any third by the last."""
    squared_diffs = (a - b) ** 2
    return np.sqrt(
        squared_diffs[..., :2].sum(-1) / ranges[0] ** 2
        + squared_diffs[..., 2:].sum(-1) / ranges[-1] ** 2
    )


def nearest(
    loc: np.ndarray, row: int, candidates: np.ndarray, m: int = 10, ranges=(1.0,)
) -> np.ndarray:
    """Return the ``m`` candidates nearest to ``row``, breaking ties by lowest row index."""
    candidates = candidates[candidates != row]
    distances = pairwise_distances(loc[candidates], loc[row], ranges)
    within_cutoff = distances <= (
        np.partition(distances, m)[m] if len(candidates) > m else np.inf
    )
    return candidates[within_cutoff][
        np.argsort(distances[within_cutoff], kind="stable")[:m]
    ]


def matern(distances: np.ndarray, smoothness: float) -> np.ndarray:
    """Compute the Matern correlation as a gamma mixture of Gaussian correlations."""
    log_s = np.arange(-70.0, 5.0, 0.25)
    weights = 0.25 * np.exp(
        smoothness * log_s - np.exp(log_s) - math.lgamma(smoothness)
    )
    knots = np.unique(distances)
    if len(knots) > 20_000:
        knots = np.append(0.0, np.geomspace(1e-6, 60.0, 20_000))
    return np.interp(
        distances, knots, np.exp(-np.outer(knots**2 / 4, np.exp(-log_s))) @ weights
    )


@dataclass(frozen=True)
class GaussianProcess:
    variance: float
    ranges: tuple[float, ...]
    smoothness: float
    nugget: float

    @property
    def is_admissible(self) -> bool:
        is_positive = self.variance > 0 and min(self.ranges) > 0
        return (
            is_positive
            and 0.5 <= self.smoothness <= 2.5
            and self.nugget >= 0.001 * self.variance
        )

    def covariance(self, loc: np.ndarray) -> np.ndarray:
        distances = pairwise_distances(
            loc[..., :, None, :], loc[..., None, :, :], self.ranges
        )
        return self.variance * matern(
            distances, self.smoothness
        ) + self.nugget * np.eye(loc.shape[-2])

    def conditional(
        self,
        loc: np.ndarray,
        residual: np.ndarray,
        row: int,
        conditioning_rows: np.ndarray,
    ):
        """Return the mean and variance of the residual at ``row``, given those at ``conditioning_rows``."""
        joint_cov = self.covariance(loc[np.append(conditioning_rows, row)])
        weights = np.linalg.solve(joint_cov[:-1, :-1], joint_cov[:-1, -1])
        return (
            weights @ residual[conditioning_rows],
            joint_cov[-1, -1] - weights @ joint_cov[:-1, -1],
        )

    def dense_loglik(self, loc: np.ndarray, residual: np.ndarray) -> float:
        joint_cov = self.covariance(loc)
        return (
            -(
                np.linalg.slogdet(2 * np.pi * joint_cov)[1]
                + residual @ np.linalg.solve(joint_cov, residual)
            )
            / 2
        )

    def draw(self, loc: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        return np.linalg.cholesky(self.covariance(loc)) @ rng.standard_normal(len(loc))


@dataclass(frozen=True)
class Samples:
    """Samples ordered by ID. ``ranges`` scales the distances used to select neighbors."""

    loc: np.ndarray
    x: np.ndarray
    y: np.ndarray
    ranges: tuple[float, ...] = (1.0,)

    @property
    def design(self) -> np.ndarray:
        return np.column_stack([np.ones(len(self.y)), self.x])

    @cached_property
    def sets(self) -> list[np.ndarray]:
        """Indices of each sample's ten nearest earlier neighbors and the sample itself, batched by set size."""
        index_sets = [
            np.append(nearest(self.loc, i, np.arange(i), 10, self.ranges), i)
            for i in range(len(self.y))
        ]
        return [indices[None] for indices in index_sets[:10]] + [
            np.array(index_sets[10:])
        ] * (len(index_sets) > 10)

    def whiten(self, process: GaussianProcess) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the whitened design matrix, the whitened outcome and the sum of log conditional variances."""
        model_matrix = np.column_stack([self.design, self.y])
        whitened = []
        logdet = 0.0
        for indices in self.sets:
            precision_row = np.linalg.inv(process.covariance(self.loc[indices]))[:, -1]
            whitened.append(
                np.einsum("nk,nkc->nc", precision_row, model_matrix[indices])
                / np.sqrt(precision_row[:, -1:])
            )
            logdet -= np.log(precision_row[:, -1]).sum()
        whitened = np.vstack(whitened)
        return whitened[:, :-1], whitened[:, -1], logdet

    def loglik(self, process: GaussianProcess, coefficients) -> float:
        design, outcome, logdet = self.whiten(process)
        residuals = outcome - design @ coefficients
        return (
            -(len(residuals) * np.log(2 * np.pi) + logdet + residuals @ residuals) / 2
        )

    def best_loglik(self, initial: GaussianProcess, steps: int = 25) -> float:
        """Return the best log-likelihood from simplex searches started at ``initial`` and at a low-smoothness model."""

        def profile_loglik(params: np.ndarray) -> float:
            smoothness = np.clip(params[0], 0.5, 2.5)
            nugget = max(np.exp(params[1]), 0.001)
            design, outcome, logdet = self.whiten(
                GaussianProcess(1.0, tuple(np.exp(params[2:])), smoothness, nugget)
            )
            residuals = outcome - design @ np.linalg.lstsq(design, outcome)[0]
            return (
                -(
                    len(residuals) * (np.log(2 * np.pi * np.mean(residuals**2)) + 1)
                    + logdet
                )
                / 2
            )

        initial_params = [
            initial.smoothness,
            np.log(initial.nugget / initial.variance),
            *np.log(initial.ranges),
        ]
        low_smoothness_params = [
            0.5,
            np.log(0.001),
            *np.log(initial.ranges) + np.log(2 * initial.smoothness),
        ]
        return max(
            simplex_search(profile_loglik, np.array(start), steps)
            for start in (initial_params, low_smoothness_params)
        )


def simplex_search(
    objective: Callable[[np.ndarray], float], start: np.ndarray, steps: int
) -> float:
    vertices = [
        (objective(point), point)
        for point in (start, *(start + 0.4 * np.eye(len(start))))
    ]
    for _ in range(steps):
        vertices.sort(key=lambda vertex: vertex[0])
        centroid = np.mean([point for _, point in vertices[1:]], axis=0)
        for step_size in (1.5, -0.5):
            point = centroid + step_size * (centroid - vertices[0][1])
            if (value := objective(point)) > vertices[1][0]:
                break
        vertices[0] = (value, point)
    return max(value for value, _ in vertices)


def truncated_mean(mean: float, sd: float, upper: float) -> float:
    z = (upper - mean) / sd
    if z < -30:
        return upper + sd / z
    return mean - sd * math.exp(-z * z / 2) / math.sqrt(2 * math.pi) / (
        math.erfc(-z / math.sqrt(2)) / 2
    )


def imputation_errors(
    samples: Samples, process: GaussianProcess, coefficients, upper: np.ndarray
) -> np.ndarray:
    """For each row with an ``upper`` limit, return its distance from its expected value in standard deviations."""
    mean = samples.design @ coefficients
    all_rows = np.arange(len(upper))
    errors = []
    for row in np.flatnonzero(~np.isnan(upper)):
        neighbors = nearest(samples.loc, row, all_rows, 10, samples.ranges)
        residual_mean, variance = process.conditional(
            samples.loc, samples.y - mean, row, neighbors
        )
        expected = truncated_mean(
            mean[row] + residual_mean, math.sqrt(variance), upper[row]
        )
        errors.append(abs(samples.y[row] - expected) / math.sqrt(variance))
    return np.array(errors)
