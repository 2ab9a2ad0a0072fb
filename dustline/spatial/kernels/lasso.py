"""Lasso solver that works on a precomputed Gram matrix."""

import numpy as np

_MAX_SWEEPS = 100_000


def solve_lasso(
    gram: np.ndarray, target: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise ``beta' gram beta / 2 - target' beta + penalties' |beta|``.

    Coordinate descent identifies the active set and its signs. It converges slowly on nearly
    collinear columns, so the exact solution for the current signs is tried after each sweep.
    """
    nonzero_cols = np.flatnonzero(np.diag(gram) > 0)
    tolerance = (
        1e-10
        * np.sqrt(np.diag(gram))
        * np.abs(target[nonzero_cols] / np.sqrt(np.diag(gram)[nonzero_cols])).max()
    )

    def is_optimal(beta: np.ndarray) -> bool:
        neg_gradient = target - gram @ beta
        kkt_violation = np.where(
            beta == 0,
            np.abs(neg_gradient) - penalties,
            np.abs(neg_gradient - penalties * np.sign(beta)),
        )
        return bool((kkt_violation <= tolerance).all())

    beta = np.zeros(len(target))
    for _ in range(_MAX_SWEEPS):
        for j in nonzero_cols:
            rho = target[j] - gram[j] @ beta + gram[j, j] * beta[j]
            beta[j] = (
                max(rho - penalties[j], 0.0) + min(rho + penalties[j], 0.0)
            ) / gram[j, j]
        active = np.flatnonzero(beta)
        exact_beta = np.zeros(len(beta))
        penalised_target = target - penalties * np.sign(beta)
        exact_beta[active] = np.linalg.lstsq(
            gram[np.ix_(active, active)], penalised_target[active]
        )[0]
        for candidate in (exact_beta, beta):
            if is_optimal(candidate):
                return candidate
    raise ArithmeticError(f"The lasso did not converge in {_MAX_SWEEPS} sweeps.")
