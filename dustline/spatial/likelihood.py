"""Likelihood evaluation, prediction and regression with fixed covariance parameters."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    greatest,
    least,
    log,
    posexplode,
    stddev_pop,
)

from dustline.spatial.kernels.arrays import (
    get_group_id,
    column_to_matrix,
    row_blocks,
    column_to_vector,
    with_columns,
)
from dustline.spatial.kernels.conditionals import compute_kriging_weights
from dustline.spatial.kernels.covariance import Covariance, CovarianceFamily
from dustline.spatial.kernels.geometry import Metric
from dustline.spatial.kernels.lasso import solve_lasso
from dustline.spatial.kernels.sums import Sums, pseudo_inverse, uncentre_coefficients
from dustline.spatial.neighbors import find_neighbors
from dustline.spatial.passes import Trial, evaluate_trials
from dustline.spatial.search import (
    EARLIER_NEIGHBORS_COL,
    DEFAULT_NUM_NEIGHBORS,
    NeighborSearch,
)
from dustline.spatial.tiles import (
    PLANE,
    MetricSpace,
    home_row_indices,
    with_default_group,
)

_CONDITIONALS_SCHEMA = (
    "group long, id long, y double, cond_mean double, cond_variance double"
)


@dataclass(frozen=True)
class Matern:
    """A Gaussian process with known parameters. Coordinate ``i`` has the range ``ranges[axes[i]]``."""

    variance: float
    ranges: tuple[float, ...]
    smoothness: float
    nugget: float
    mean: float = 0.0
    axes: tuple[int, ...] = (0, 0)

    @property
    def covariance(self) -> Covariance:
        return CovarianceFamily(self.axes).at(
            self.ranges, self.smoothness, self.nugget / self.variance
        )

    @property
    def space(self) -> MetricSpace:
        return MetricSpace(
            Metric(
                self.axes,
                tuple(axis_range / self.ranges[0] for axis_range in self.ranges),
            )
        )

    @property
    def centre(self) -> np.ndarray:
        return np.array([0.0, self.mean])

    def loglik(self, sums: Sums) -> float:
        """Compute the log-likelihood from the sufficient statistics of outcomes centred at :attr:`centre`."""
        return (
            sums.loglik(np.zeros((1, 1)), np.array([[self.variance]]))
            if sums.n
            else 0.0
        )


class RegressionResult(NamedTuple):
    """Coefficient estimates and their standard errors, with the intercept first."""

    estimates: np.ndarray
    std_errors: np.ndarray


def vecchia_loglik(
    points: DataFrame,
    model: Matern,
    m: int = DEFAULT_NUM_NEIGHBORS,
    tile_size: int | None = None,
) -> DataFrame:
    """Return each outcome's distribution and ``log_density``, conditional on its ``m`` nearest earlier neighbours.

    The log densities sum to the model's log-likelihood.
    """
    tiles = find_neighbors(
        _outcomes(points),
        [NeighborSearch(EARLIER_NEIGHBORS_COL, m)],
        model.space,
        tile_size=tile_size,
    )
    conditionals_df = tiles.map(
        partial(_compute_conditionals, model, NeighborSearch(EARLIER_NEIGHBORS_COL, m)),
        _CONDITIONALS_SCHEMA,
    )
    residual = col("y") - col("cond_mean")
    variance = col("cond_variance")
    log_density = -0.5 * (log(2 * math.pi * variance) + residual * residual / variance)
    return conditionals_df.withColumn("log_density", log_density).drop("y")


def predict_missing(
    points: DataFrame,
    model: Matern,
    m: int = DEFAULT_NUM_NEIGHBORS,
    tile_size: int | None = None,
) -> DataFrame:
    """Return the predictive distribution of each null outcome, given its ``m`` nearest observed neighbours."""
    return predict_missing_by_group(
        with_default_group(points.drop("group")), {0: model}, m, tile_size
    )


def predict_missing_by_group(
    points: DataFrame,
    models: Mapping[int, Matern],
    m: int = DEFAULT_NUM_NEIGHBORS,
    tile_size: int | None = None,
) -> DataFrame:
    """Like :func:`predict_missing`, for each ``group`` that has a model. All models must have the same axes."""
    modelled_df = _outcomes(points).filter(col("group").isin(list(models)))
    flagged_df = modelled_df.withColumns(
        {"missing": col("y").isNull(), "seen": col("y").isNotNull()}
    )
    metrics = {group: model.space.metric for group, model in models.items()}
    scales = {group: metric.scales for group, metric in metrics.items()}
    space = MetricSpace(next(iter(metrics.values()), PLANE.metric), scales)
    search = NeighborSearch(
        "observed", m, earlier_only=False, seekers="missing", candidates="seen"
    )
    tiles = find_neighbors(flagged_df, [search], space, tile_size=tile_size)
    return tiles.map(
        lambda part: _compute_conditionals(models[get_group_id(part)], search, part),
        _CONDITIONALS_SCHEMA,
    ).drop("y")


def compare_likelihoods(
    points: DataFrame,
    models: Sequence[Matern],
    m: int = DEFAULT_NUM_NEIGHBORS,
    tile_size: int | None = None,
) -> tuple[int, list[float]]:
    """Return the sample count and each model's log-likelihood, using one neighbour search and one pass.

    All models are conditioned on the neighbours found with the first model's metric.
    """
    outcomes_df = points.select("id", "loc", "y")
    tiles = find_neighbors(
        outcomes_df,
        [NeighborSearch(EARLIER_NEIGHBORS_COL, m)],
        models[0].space,
        tile_size=tile_size,
    )
    totals = evaluate_trials(
        tiles, [Trial(0, model.covariance, model.centre) for model in models]
    )
    return int(totals[0].n), [model.loglik(sums) for model, sums in zip(models, totals)]


def gls_coefficients(
    points: DataFrame,
    model: Matern,
    m: int = DEFAULT_NUM_NEIGHBORS,
    tile_size: int | None = None,
) -> RegressionResult | None:
    """Regress ``y`` on ``x`` by generalised least squares. Return None if the coefficients are not unique."""
    design = _whiten(points, model, m, tile_size)
    if design is None:
        return None
    inverse, is_full_rank = pseudo_inverse(design.gram[:-1, :-1])
    if not is_full_rank:
        return None
    to_uncentred = np.eye(len(inverse))
    to_uncentred[0] -= design.centre[:-1]
    estimates = uncentre_coefficients(inverse @ design.gram[:-1, -1:], design.centre)
    return RegressionResult(
        estimates.ravel(), np.sqrt(np.diag(to_uncentred @ inverse @ to_uncentred.T))
    )


def fit_penalized(
    points: DataFrame,
    model: Matern,
    penalties: Sequence[float],
    m: int = DEFAULT_NUM_NEIGHBORS,
    tile_size: int | None = None,
) -> dict[float, np.ndarray]:
    """Return the lasso coefficients (intercept first) for each penalty, or an empty dict for empty input.

    The objective is half the mean squared standardised error, plus the penalty times the L1 norm of the
    coefficients, each weighted by its covariate's standard deviation. It depends on the data only
    through the Gram matrix, so one pass is enough for the whole regularisation path.
    """
    design = _whiten(points, model, m, tile_size)
    if design is None:
        return {}
    moments, path = design.gram / design.n, {}
    for penalty in penalties:
        solution = solve_lasso(
            moments[:-1, :-1], moments[:-1, -1], penalty * design.sd[:-1]
        )
        path[penalty] = uncentre_coefficients(solution[:, None], design.centre).ravel()
    return path


def _outcomes(points: DataFrame) -> DataFrame:
    return points.select(
        *(name for name in ("group", "id", "loc", "y") if name in points.columns)
    )


def _compute_conditionals(
    model: Matern, search: NeighborSearch, part: pa.Table
) -> pa.Table:
    rows = np.intersect1d(
        home_row_indices(part), search.seeker_rows(part), assume_unique=True
    )
    slots = column_to_matrix(part, search.name)
    residuals = np.append(column_to_vector(part, "y") - model.mean, 0.0)
    mean, variance = np.empty((2, len(rows)))
    for block in row_blocks(len(rows)):
        neighbors = slots[rows[block]]
        weights, variance[block] = compute_kriging_weights(
            model.covariance, part, rows[block], neighbors
        )
        mean[block] = model.mean + (weights * residuals[neighbors]).sum(axis=1)
    moments = {"cond_mean": mean, "cond_variance": model.variance * variance}
    return with_columns(part.select(["group", "id", "y"]).take(rows), moments)


class _WhitenedDesign(NamedTuple):
    """The Gram matrix of the centred, whitened model columns, with their original means and standard deviations."""

    n: int
    gram: np.ndarray
    centre: np.ndarray
    sd: np.ndarray


def _whiten(
    points: DataFrame, model: Matern, m: int, tile_size: int | None
) -> _WhitenedDesign | None:
    points = points.select("id", "loc", "x", "y")
    column_stats = sorted(
        points.select(posexplode(array_append("x", col("y"))))
        .groupBy("pos")
        .agg(
            count("*"),
            greatest(F.min("col"), least(F.max("col"), avg("col"))),
            stddev_pop("col"),
        )
        .collect()
    )
    if not column_stats:
        return None
    _, counts, means, sds = zip(*column_stats)
    centre = np.array([0.0, *means])
    tiles = find_neighbors(
        points,
        [NeighborSearch(EARLIER_NEIGHBORS_COL, m)],
        model.space,
        {0: counts[0]},
        tile_size,
    )
    (sums,) = evaluate_trials(tiles, [Trial(0, model.covariance, centre)])
    return _WhitenedDesign(
        counts[0], sums.gram / model.variance, centre, np.array([0.0, *sds])
    )
