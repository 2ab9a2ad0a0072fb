"""Multivariate Gaussian process with separate Matern terms and coefficients for each outcome.

Inputs have one row per ``id`` and ``outcome`` name. Outcomes may be observed at different locations.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    size,
    stddev_pop,
    when,
)

from dustline.spatial.fit import fit_groups
from dustline.spatial.frames import with_ordered_ids
from dustline.spatial.model import FEWEST_SAMPLES, Fit, FitError, Settings, matern_terms


@dataclass(frozen=True)
class JointFit:
    """The result of a joint fit, with each outcome's covariance scale factor and coefficients."""

    fit: Fit
    scales: np.ndarray
    coefficients: np.ndarray
    n_samples: Sequence[int]

    @property
    def converged(self) -> bool:
        return self.fit.converged

    @property
    def cross_correlation(self) -> np.ndarray:
        """The correlation matrix of the outcomes' spatial effects at the same location."""
        sill = self.fit.model.covariance.terms.sill
        return sill / np.sqrt(np.outer(np.diag(sill), np.diag(sill)))

    def terms(
        self, outcome: int, covariates: Sequence[str], range_names: Sequence[str]
    ) -> dict[str, float]:
        return {
            **dict(
                zip(
                    ["intercept", *covariates],
                    self.coefficients[outcome].tolist(),
                    strict=True,
                )
            ),
            **matern_terms(
                self.fit.model.covariance,
                float(self.scales[outcome]),
                range_names,
                outcome,
            ),
            "n_samples": float(self.n_samples[outcome]),
        }


def fit_multivariate(
    stacked_df: DataFrame, outcomes: Sequence[str], settings: Settings = Settings()
) -> JointFit:
    """Jointly fit the parameters of all outcomes, using the likelihood in :mod:`dustline.spatial.stacking`.

    Outcomes are correlated through their spatial effects and through their within-sample noise.
    Without the noise correlation, errors shared by a sample's outcomes would bias the spatial terms.
    """
    index_exprs = (when(col("outcome") == name, k) for k, name in enumerate(outcomes))
    observed_df = stacked_df.withColumn("outcome", coalesce(*index_exprs)).dropna(
        subset=["outcome", "y"]
    )
    df = observed_df.select(col("id").alias("sample"), "outcome", "loc", "x", "y")
    df = with_ordered_ids(df, ["sample", "outcome"])

    joint = _fit_joint_regression(df, len(outcomes), settings)
    if not joint.fit.model.covariance.is_positive_definite():
        n_samples = joint.fit.n_samples
        raise FitError(
            "The joint covariance of the outcomes is not positive definite.",
            Fit(n_samples, n_samples),
        )
    return joint


def _fit_joint_regression(
    df: DataFrame, n_outcomes: int, settings: Settings
) -> JointFit:
    """Fit the standardised outcomes in a single regression, with a separate intercept and coefficients for each."""
    stats_df = df.groupBy("outcome").agg(
        count("*"), avg("y"), stddev_pop("y"), F.max(size("x"))
    )
    stats_by_outcome = {outcome: stats for outcome, *stats in stats_df.collect()}
    sizes, means, sds, covariate_counts = map(
        list, zip(*(stats_by_outcome.get(k, (0, 0, 0, 0)) for k in range(n_outcomes)))
    )
    if min(sizes) < FEWEST_SAMPLES or not min(sds):
        requirement = f"A joint fit needs at least {FEWEST_SAMPLES} observed outcomes of each kind, not all equal"
        raise FitError(
            f"{requirement}, but there are {sizes}.", Fit(sum(sizes), sum(sizes))
        )

    outcome = col("outcome")
    design_cols = [lit(1.0), *(get("x", j) for j in range(covariate_counts[0]))]
    block_cols = [
        when(outcome == k, term).otherwise(0.0)
        for k in range(n_outcomes)
        for term in design_cols
    ]
    standardised = (col("y") - lit(means)[outcome]) / lit(sds)[outcome]
    regression_df = df.withColumns({"x": array(*block_cols), "y": standardised})
    fit = fit_groups(regression_df, settings, stacked_outcomes=n_outcomes).only

    model = fit.require_model()
    shared_intercept, *slopes = model.coefficients()
    coefficients = np.reshape(slopes, (n_outcomes, -1)) * np.array(sds)[:, None]
    coefficients[:, 0] += means + shared_intercept * np.array(sds)
    scales = model.scale.item() * np.square(sds)
    unstandardised_trace = tuple(
        loglik - float(np.log(sds) @ sizes) for loglik in fit.trace
    )
    return JointFit(
        replace(fit, trace=unstandardised_trace), scales, coefficients, sizes
    )
