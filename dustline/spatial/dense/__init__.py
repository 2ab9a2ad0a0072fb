"""Exact Gaussian process regression per group, used as the baseline for the sparse approximation.

Typical groups are solved in a single task. Larger groups are never collected into one task: they are
first reduced to patches of distinct locations, and patches that are still too large use block factorization.
"""

from dustline.spatial.dense.baseline import dense_vs_vecchia, fit_exact_by_group

__all__ = ["dense_vs_vecchia", "fit_exact_by_group"]
