"""Sufficient statistics for the likelihood. They are additive across samples, and therefore across tiles."""

import math
from typing import NamedTuple

import numpy as np

# Directions with less than this fraction of a column's sum of squares are treated as numerically zero.
_RANK_TOLERANCE = 1e-11


class ProfileLikelihood(NamedTuple):
    """The log-likelihood maximised over the coefficients and scale.

    ``gradient`` and ``information`` are with respect to the remaining parameters. ``coefficients``
    has one column per outcome column, and ``scale`` is the outcomes' covariance matrix.
    """

    loglik: float
    coefficients: np.ndarray
    scale: np.ndarray
    gradient: np.ndarray
    information: np.ndarray
    # Expected gradient of the optimal log scale with respect to the remaining parameters.
    log_scale_slopes: np.ndarray


class Sums(NamedTuple):
    """Sufficient statistics for covariance C and columns Z = [1, x, y]: log det C, Z' C^-1 Z and their gradients."""

    n: float
    logdet: float
    gram: np.ndarray
    logdet_slopes: np.ndarray
    gram_slopes: np.ndarray
    information: np.ndarray

    @classmethod
    def without_slopes(cls, n: float, logdet: float, gram: np.ndarray) -> "Sums":
        return cls(
            n, logdet, gram, np.zeros(0), np.zeros((0, *gram.shape)), np.zeros((0, 0))
        )

    @classmethod
    def unflatten(cls, flat: np.ndarray, n_columns: int, n_params: int) -> "Sums":
        gram_shape = (n_columns, n_columns)
        shapes = [
            (),
            (),
            gram_shape,
            (n_params,),
            (n_params, *gram_shape),
            (n_params, n_params),
        ]
        chunks = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes]))
        return cls(*(chunk.reshape(shape)[()] for chunk, shape in zip(chunks, shapes)))

    def flatten(self) -> np.ndarray:
        return np.concatenate([np.ravel(field) for field in self])

    def among(self, n_params: int, indices: np.ndarray) -> "Sums":
        """Scatter the derivatives to ``indices`` in a vector of ``n_params`` parameters, zero-filling the rest."""
        embedding = np.eye(n_params)[:, indices]
        gradients = (
            np.tensordot(embedding, grad, axes=1)
            for grad in (self.logdet_slopes, self.gram_slopes)
        )
        return Sums(*self[:3], *gradients, embedding @ self.information @ embedding.T)

    def loglik(self, coefficients: np.ndarray, scale: np.ndarray) -> float:
        """Return the log-likelihood at the given coefficients and scale."""
        quadratic_form = np.trace(
            np.linalg.solve(scale, self._residual_squares(self.gram, coefficients))
        )
        logdet_term = (
            len(scale) * self.logdet
            + self.n * np.linalg.slogdet(2 * math.pi * scale)[1]
        )
        return -float(logdet_term + quadratic_form) / 2

    def profile(self, n_outcomes: int = 1) -> ProfileLikelihood | None:
        """Maximise over coefficients and scale. Return None if the mean fits exactly, as no maximum exists."""
        n, n_terms = self.n, len(self.gram) - n_outcomes
        coefficients = (
            pseudo_inverse(self.gram[:n_terms, :n_terms])[0]
            @ self.gram[:n_terms, n_terms:]
        )
        rss = self._residual_squares(self.gram, coefficients)
        if not (np.diag(rss) > _RANK_TOLERANCE * np.diag(self.gram)[n_terms:]).all():
            return None
        scale = rss / n
        rss_gradient = self._residual_squares(self.gram_slopes, coefficients)
        quadratic_gradient = np.einsum("ab,jab->j", np.linalg.inv(scale), rss_gradient)
        scale_correction = np.outer(self.logdet_slopes, self.logdet_slopes) / (2 * n)
        return ProfileLikelihood(
            loglik=self.loglik(coefficients, scale),
            coefficients=coefficients,
            scale=scale,
            gradient=-(n_outcomes * self.logdet_slopes + quadratic_gradient) / 2,
            information=n_outcomes * (self.information - scale_correction),
            log_scale_slopes=-self.logdet_slopes / n,
        )

    def _residual_squares(
        self, gram: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        n_outcomes = coefficients.shape[1]
        to_residuals = np.vstack([-coefficients, np.eye(n_outcomes)])
        # Shrink the correlations slightly towards zero to keep the outcome covariance invertible
        # when there are many outcome columns and few rows.
        shrinkage = np.where(
            np.eye(n_outcomes, dtype=bool), 1.0, self.n / (self.n + n_outcomes)
        )
        return to_residuals.T @ gram @ to_residuals * shrinkage


def pseudo_inverse(gram: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return a generalised inverse that is insensitive to column scaling, and whether ``gram`` has full rank."""
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    basis = eigenvectors[:, is_nonzero] / norms[:, None]
    return basis / eigenvalues[is_nonzero] @ basis.T, bool(is_nonzero.all())


def uncentre_coefficients(coefficients: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Convert coefficients fitted on columns centred at ``centre`` to coefficients for the original columns."""
    n_terms = len(coefficients)
    intercept = coefficients[0] + centre[n_terms:] - centre[:n_terms] @ coefficients
    return np.vstack([intercept, coefficients[1:]])
