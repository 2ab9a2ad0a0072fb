"""Univariate and multivariate Matern covariance models, defined by a parameter vector."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from dustline.spatial.kernels.geometry import Metric
from dustline.spatial.kernels.matern import correlation, correlation_with_gradients

SMOOTHNESS_BOUNDS = (0.5, 2.5)

# Bounds on the nugget-to-variance ratio. The lower bound prevents colocated samples from making the
# covariance singular. It is slightly above 1e-3 so that rounding never takes the ratio below 1e-3.
NUGGET_RATIO_BOUNDS = (1.000001e-3, 1e6)

_MAX_CORRELATION = 0.999

# Maximum change in the log ranges and log relative standard deviations from their initial values.
_LEEWAY = 10.0

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


class CovarianceParameters(NamedTuple):
    """Components of a parameter vector. The first three have one entry per outcome."""

    log_range: np.ndarray | float = 0.0
    log_smoothness: np.ndarray | float = 0.0
    log_nugget_ratio: np.ndarray | float = 0.0
    # Anisotropy: the range of each additional axis group, relative to the first.
    log_stretch: np.ndarray | float = 0.0
    # Standard deviation of each additional outcome's spatial effect, relative to the first.
    log_relative_sd: np.ndarray | float = 0.0
    # Partial correlations between the outcomes' spatial effects, and between their within-sample noise.
    partial_correlation: np.ndarray | float = 0.0
    partial_noise_correlation: np.ndarray | float = 0.0


class CrossCovarianceTerms(NamedTuple):
    """Matern terms for each pair of outcomes, indexed by the last two axes."""

    nugget: np.ndarray
    sill: np.ndarray
    smoothness: np.ndarray
    log_range: np.ndarray


@dataclass(frozen=True)
class CovarianceFamily:
    """A covariance family for ``outcomes`` outcomes. Axes with the same label in ``axes`` share a range."""

    axes: tuple[int, ...]
    outcomes: int = 1

    @property
    def _sizes(self) -> list[int]:
        k = self.outcomes
        return [k, k, k, max(self.axes), k - 1, math.comb(k, 2), math.comb(k, 2)]

    @cached_property
    def is_stretch(self) -> np.ndarray:
        return self.pack(CovarianceParameters(log_stretch=1.0)) > 0

    def pack(self, parameters: CovarianceParameters) -> np.ndarray:
        """Flatten the parameters into a vector, broadcasting scalar components to their full size."""
        return np.concatenate(
            [part + np.zeros(size) for part, size in zip(parameters, self._sizes)]
        )

    def unpack(self, theta: np.ndarray) -> CovarianceParameters:
        spans = pairwise(accumulate(self._sizes, initial=0))
        return CovarianceParameters(*(theta[..., start:end] for start, end in spans))

    def at(
        self, ranges: Sequence[float], smoothness: float, nugget_ratio: float
    ) -> "Covariance":
        """Return the covariance in which all outcomes share these parameters and are uncorrelated."""
        logs = np.log([ranges[0], smoothness, nugget_ratio])
        return Covariance(
            self, self.pack(CovarianceParameters(*logs, np.log(ranges[1:]) - logs[0]))
        )

    def bounds(self, ranges: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper parameter bounds, with a wide margin around ``ranges``."""
        margin = self.pack(
            CovarianceParameters(
                _LEEWAY, 0.0, 0.0, _LEEWAY, _LEEWAY, *[_MAX_CORRELATION] * 2
            )
        )
        low, high = (
            self.at(ranges, *limits).theta
            for limits in zip(SMOOTHNESS_BOUNDS, NUGGET_RATIO_BOUNDS)
        )
        return low - margin, high + margin

    def terms(self, thetas: np.ndarray) -> CrossCovarianceTerms:
        """Compute the cross-covariance terms for a batch of parameter vectors.

        Each pair of outcomes uses their mean smoothness and mean squared inverse range. The cross-sill
        is scaled to keep the joint covariance positive definite (Apanasovich, Genton and Sun, 2012).
        """
        params = self.unpack(thetas)

        def pairwise_mean(values: np.ndarray) -> np.ndarray:
            return (values[:, :, None] + values[:, None, :]) / 2

        # Round to recover values such as 1.5 exactly after the log/exp round trip.
        smoothness = pairwise_mean(np.exp(params.log_smoothness).round(14))
        log_range = -np.log(pairwise_mean(np.exp(-2 * params.log_range))) / 2
        log_weight = _log_gamma(smoothness) + 2 * smoothness * log_range
        log_variance = 2 * np.insert(params.log_relative_sd, 0, 0.0, axis=1)

        def to_correlation(partial: np.ndarray) -> np.ndarray | float:
            if self.outcomes == 1:
                return 1.0
            cholesky = np.tile(np.eye(self.outcomes), (len(thetas), 1, 1))
            cholesky[:, np.tri(self.outcomes, k=-1, dtype=bool)] = partial
            cholesky[..., 1:] *= np.cumprod(
                np.sqrt(1 - cholesky[..., :-1] ** 2), axis=2
            )
            return cholesky @ cholesky.transpose(0, 2, 1)

        log_sill = log_weight + pairwise_mean(
            log_variance - np.diagonal(log_weight, axis1=1, axis2=2)
        )
        sill = to_correlation(params.partial_correlation) * np.exp(log_sill)
        nugget = to_correlation(params.partial_noise_correlation) * np.exp(
            pairwise_mean(log_variance + params.log_nugget_ratio)
        )
        return CrossCovarianceTerms(nugget, sill, smoothness, log_range)


@dataclass(frozen=True)
class Covariance:
    """A covariance with fixed parameters, in units of the variance of the first outcome's spatial effect.

    If all samples have the same outcome, set ``outcome`` to skip the gradients for the other outcomes' parameters.
    """

    family: CovarianceFamily
    theta: np.ndarray
    outcome: int | None = None

    @cached_property
    def varied(self) -> np.ndarray:
        """Indices of the parameters for which gradients are computed."""
        if self.outcome is None:
            return np.arange(len(self.theta))
        mask = np.arange(self.family.outcomes) == self.outcome
        return np.flatnonzero(
            self.family.pack(
                CovarianceParameters(
                    mask, mask, mask, log_stretch=1.0, log_relative_sd=mask[1:]
                )
            )
        )

    @property
    def mixes_outcomes(self) -> bool:
        return self.family.outcomes > 1 and self.outcome is None

    @cached_property
    def stretch(self) -> tuple[float, ...]:
        """Anisotropy ratios: the range of each axis group relative to the first."""
        return (1.0, *np.exp(self.family.unpack(self.theta).log_stretch).tolist())

    @property
    def terms(self) -> CrossCovarianceTerms:
        return CrossCovarianceTerms(*(term[0] for term in self._terms_then_slopes))

    @cached_property
    def _terms_then_slopes(self) -> CrossCovarianceTerms:
        step, n_params = 1e-7, len(self.theta)
        perturbations = (
            step * np.eye(n_params + 1, n_params, -1)[np.append(0, self.varied + 1)]
        )
        terms = np.array(self.family.terms(self.theta + perturbations))
        terms[:, 1:] = (terms[:, 1:] - terms[:, :1]) / step
        return CrossCovarianceTerms(*terms)

    def is_positive_definite(self) -> bool:
        """Check whether the spectral density matrix is positive definite over a wide frequency band."""
        _, sill, smoothness, log_range = self.terms
        power = smoothness + len(self.family.axes) / 2
        log_frequency = np.linspace(-log_range.max() - 8, -log_range.min() + 8, 100)[
            :, None, None
        ]
        log_density = (
            _log_gamma(power) - _log_gamma(smoothness) - 2 * smoothness * log_range
        )
        log_density = log_density - power * np.logaddexp(
            -2 * log_range, 2 * log_frequency
        )
        log_norm = (
            np.diagonal(log_density, axis1=1, axis2=2) + np.log(np.diag(sill))
        ) / 2
        coherence = sill * np.exp(
            log_density - log_norm[:, :, None] - log_norm[:, None, :]
        )
        return bool(np.linalg.eigvalsh(coherence).min() > 0)

    def total(
        self, outcomes: np.ndarray, slopes: bool = False, repeats: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the variance of the mean of ``repeats`` colocated samples, with gradients if ``slopes`` is set."""
        nugget, sill = (
            term[: None if slopes else 1].diagonal(0, 1, 2)
            for term in self._terms_then_slopes[:2]
        )
        return sill.take(outcomes, axis=1) + nugget.take(outcomes, axis=1) / repeats

    def shared_noise(
        self, outcome_a: np.ndarray, outcome_b: np.ndarray, slopes: bool = False
    ) -> np.ndarray:
        """Return the within-sample noise covariance of two outcomes, with gradients if ``slopes`` is set."""
        return self._terms_then_slopes.nugget[
            : None if slopes else 1, outcome_a, outcome_b
        ]

    def between(
        self, offsets: np.ndarray, outcome_a=0, outcome_b=0, slopes: bool = False
    ) -> np.ndarray:
        """Return the covariance between distinct samples, followed by its gradients if ``slopes`` is set.

        ``offsets`` has one row per axis. ``outcome_a`` and ``outcome_b`` are the samples' outcome indices.
        """
        flat_offsets = offsets.reshape(len(offsets), -1)
        n_outcomes = self.family.outcomes
        if not self.mixes_outcomes:
            result = self._between(
                flat_offsets, self.outcome or 0, self.outcome or 0, slopes
            )
        else:
            pair_keys = (
                np.maximum(outcome_a, outcome_b) * n_outcomes
                + np.minimum(outcome_a, outcome_b)
            ).ravel()
            result = np.empty((1 + slopes * len(self.varied), len(pair_keys)))
            for pair_key in np.flatnonzero(np.bincount(pair_keys)):
                pairs = np.flatnonzero(pair_keys == pair_key)
                values = self._between(
                    flat_offsets.take(pairs, axis=1),
                    *divmod(pair_key, n_outcomes),
                    slopes
                )
                for row, row_values in zip(result, values):
                    row[pairs] = row_values
        return result.reshape(len(result), *offsets.shape[1:])

    def _between(
        self, offsets: np.ndarray, outcome_a: int, outcome_b: int, slopes: bool
    ) -> np.ndarray:
        _, sills, smoothness, log_range = (
            term[:, outcome_a, outcome_b] for term in self._terms_then_slopes
        )
        first, *others = Metric(self.family.axes, self.stretch).squares(offsets)
        sill, sq_distance = sills[0], sum(others, first)
        if not slopes:
            return (
                sill
                * correlation(
                    np.sqrt(sq_distance) / math.exp(log_range[0]), smoothness[0]
                )[None]
            )

        sq_distance += 1e-300
        log_t = np.log(sq_distance) / 2 - log_range[0]
        value, grad_log_t, grad_smoothness = correlation_with_gradients(
            log_t, smoothness[0]
        )
        partials = np.stack(
            [
                value,
                grad_smoothness,
                grad_log_t,
                *(grad_log_t * component / sq_distance for component in others),
            ]
        )
        # Apply the chain rule to convert these partial derivatives to parameter gradients.
        jacobian = np.zeros((len(sills), len(partials)))
        jacobian[:, 0], jacobian[1:, 1], jacobian[1:, 2] = (
            sills,
            sill * smoothness[1:],
            -sill * log_range[1:],
        )
        jacobian[1:][self.family.is_stretch[self.varied], 3:] = -sill * np.eye(
            len(others)
        )
        return jacobian @ partials
