"""The Matern correlation ``2^(1-v) / Gamma(v) * t^v * K_v(t)`` for smoothness v from 0.5 to 2.5.

``K_v(t)`` is the integral of ``exp(-t cosh u) cosh(v u)`` over positive u. It is evaluated with the
trapezoid rule on a grid in log t. Cubic interpolation between grid points has an error below 1e-9.
"""

import math
from functools import cache, lru_cache

import numpy as np

_LOG_START, _LOG_STEP = -25.0, 1 / 64
_LOG_GRID = np.arange(_LOG_START, 4.0, _LOG_STEP)
_NODE_STEP = 0.2
_NODES = np.arange(0.0, 30.0, _NODE_STEP)

# For these smoothness values the correlation has a closed form: a polynomial in t times exp(-t).
_POLYNOMIALS = {0.5: (1.0,), 1.5: (1.0, 1.0), 2.5: (1 / 3, 1.0, 1.0)}


def correlation(t: np.ndarray, smoothness: float) -> np.ndarray:
    """Return the Matern correlation at distance ``t``, given in units of the range."""
    if smoothness in _POLYNOMIALS:
        return np.polyval(_POLYNOMIALS[smoothness], t) * np.exp(-t)
    return correlation_with_gradients(np.log(t + 1e-300), smoothness)[0]


def correlation_with_gradients(
    log_t: np.ndarray, smoothness: float
) -> tuple[np.ndarray, ...]:
    """Return the correlation and its derivatives with respect to log t and the smoothness."""
    s = (np.clip(log_t, _LOG_START, _LOG_GRID[-2]) - _LOG_START) * (1 / _LOG_STEP)
    cell = s.astype(np.intp)
    s -= cell
    coefficients = (
        row.take(cell, mode="clip") for row in _interpolation_table(smoothness)
    )
    value, linear, quadratic, slope, grad_smoothness, grad_smoothness_delta = (
        coefficients
    )
    # Evaluate the cubic and its derivative in place with Horner's rule; `slope` starts as the cubic coefficient.
    slope *= s
    quadratic += slope
    slope += quadratic
    quadratic *= s
    linear += quadratic
    slope *= s
    slope += linear
    return (
        value + s * linear,
        slope * (1 / _LOG_STEP),
        grad_smoothness + s * grad_smoothness_delta,
    )


@cache
def _integration_weights() -> np.ndarray:
    exponents = np.outer(np.cosh(_NODES), np.exp(_LOG_GRID))
    weights = np.where(exponents < 300, _NODE_STEP * np.exp(-exponents), 0.0)
    weights[0] /= 2
    return weights


@lru_cache(maxsize=16)
def _interpolation_table(v: float) -> tuple[np.ndarray, ...]:
    integrands = [
        np.cosh(v * _NODES),
        np.cosh((v - 1) * _NODES),
        _NODES * np.sinh(v * _NODES),
    ]
    bessel, bessel_prev_order, bessel_grad_order = (
        np.stack(integrands) @ _integration_weights()
    )
    factor = np.exp((1 - v) * math.log(2) - math.lgamma(v) + v * _LOG_GRID)
    digamma = (math.lgamma(v + 1e-5) - math.lgamma(v - 1e-5)) / 2e-5

    value = factor * bessel
    slope = -factor * bessel_prev_order * np.exp(_LOG_GRID) * _LOG_STEP
    grad_smoothness = (
        value * (_LOG_GRID - math.log(2) - digamma) + factor * bessel_grad_order
    )
    delta = np.diff(value)
    left_slope = slope[:-1]
    right_slope = slope[1:]
    cubic = (
        value[:-1],
        left_slope,
        3 * delta - 2 * left_slope - right_slope,
        left_slope + right_slope - 2 * delta,
    )
    return (*cubic, grad_smoothness[:-1], np.diff(grad_smoothness))
