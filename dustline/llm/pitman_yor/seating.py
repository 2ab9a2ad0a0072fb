"""Table count sampling for the Pitman-Yor Chinese restaurant process.

Conditioned on the rest of the model, the c customers of a dish occupy t tables with probability
proportional to ``S(c, t) * weight**t``, where the generalised Stirling number S sums over all such seating
arrangements. Predictions depend on the arrangement only through t, so t is sampled directly, once per dish.
"""

from functools import cache
from itertools import pairwise

import numpy as np

from dustline.llm.support.arrays import run_offsets

MAX_TABULATED_CUSTOMERS = 256


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish.

    Sampling is exact up to ``MAX_TABULATED_CUSTOMERS`` and uses a saddle-point approximation above that.
    """
    weights = np.maximum(weights, 1e-200)
    capped_counts = np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1).astype(np.int16)
    order = np.argsort(capped_counts, kind="stable")
    tables = np.minimum(customers, 1)
    for start, end in pairwise(run_offsets(capped_counts[order])):
        indices = order[start:end]
        n_customers = capped_counts[order[start]]
        if n_customers > MAX_TABULATED_CUSTOMERS:
            tables[indices] = _sample_table_counts_saddle_point(
                customers[indices], weights[indices], discount, rng
            )
        elif n_customers > 1:
            candidates = np.arange(1, n_customers + 1)
            logits = log_stirling(discount)[n_customers, candidates, None] + candidates[
                :, None
            ] * np.log(weights[indices])
            cumulative = np.exp(np.maximum(logits - logits.max(axis=0), -60)).cumsum(
                axis=0
            )
            tables[indices] = 1 + (
                cumulative < rng.random(len(indices)) * cumulative[-1]
            ).sum(axis=0)
    return tables


@cache
def log_stirling(discount: float) -> np.ndarray:
    """Return the log generalised Stirling numbers, indexed by ``[customers, tables]``.

    Uses the recurrence ``S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t)``.
    """
    log_s = np.full((MAX_TABULATED_CUSTOMERS + 1,) * 2, -np.inf)
    log_s[0, 0] = 0
    for n_customers in range(MAX_TABULATED_CUSTOMERS):
        tables = np.arange(1, n_customers + 1)
        existing_table_terms = log_s[n_customers, tables] + np.log(
            n_customers - discount * tables
        )
        log_s[n_customers + 1, 1 : n_customers + 2] = np.logaddexp(
            log_s[n_customers, : n_customers + 1], [*existing_table_terms, -np.inf]
        )
    return log_s


def _sample_table_counts_saddle_point(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    The numbers of tables of each size are treated as independent Poisson variables, exponentially tilted
    so that the expected number of customers matches the observed count.
    """
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(60):
        log_gap = (low + high) / 2
        exceeds_target = weights * -np.expm1(log_gap) > customers * np.exp(
            (1 - discount) * log_gap
        )
        low = np.where(exceeds_target, log_gap, low)
        high = np.where(exceeds_target, high, log_gap)
    expected_extra_tables = weights * -np.expm1(discount * high) / discount
    return 1 + rng.binomial(
        customers - 1, np.minimum(expected_extra_tables / customers, 1)
    )
