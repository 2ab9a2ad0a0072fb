"""Exact (dense) likelihood evaluation and model fitting per group."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dustline.operators.relational import select_existing_columns
from dustline.spatial.climb import Climb
from dustline.spatial.dense.by_size import BLOCK_SIZE, solve_by_size
from dustline.spatial.dense.patches import exact_sums
from dustline.spatial.fit import fit_groups
from dustline.spatial.kernels.arrays import coordinates, get_group_id
from dustline.spatial.kernels.conditionals import (
    compute_dense_sums,
    build_model_matrix,
    compute_vecchia_sums,
)
from dustline.spatial.kernels.covariance import (
    NUGGET_RATIO_BOUNDS,
    Covariance,
    CovarianceFamily,
)
from dustline.spatial.kernels.geometry import Metric
from dustline.spatial.kernels.sums import Sums
from dustline.spatial.likelihood import Matern, vecchia_loglik
from dustline.spatial.model import FEWEST_SAMPLES, Model, Settings
from dustline.spatial.neighbors import find_neighbors
from dustline.spatial.passes import Overview, Trial, evaluate_trials, summarize_groups
from dustline.spatial.search import (
    DEFAULT_NUM_NEIGHBORS,
    NeighborSearch,
    extract_points,
)
from dustline.spatial.tiles import MetricSpace

# Use tight tolerances so the baseline is closer to its optimum than the fits compared against it.
STRICT_SETTINGS = Settings(tolerance=0.003, tolerance_per_sample=1e-6)

_FINITE_DIFFERENCE_STEP = 1e-4


def dense_vs_vecchia(
    points: DataFrame,
    model: Matern,
    m: int = DEFAULT_NUM_NEIGHBORS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each group's exact log-likelihood and its Vecchia approximation with ``m`` neighbours."""
    return solve_by_size(
        points.select("group", "id", "loc", "y"),
        "group",
        "dense_loglik double, sparse_loglik double",
        partial(_compare_small, model, m),
        partial(_compare_large, model, m, block_size),
        block_size,
    )


def fit_exact_by_group(
    points: DataFrame,
    range_names: Sequence[str],
    settings: Settings = STRICT_SETTINGS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Fit an exact regression per group and return its coefficients, Matern parameters and log-likelihood.

    These are null for groups with too few samples or no finite maximum likelihood. The result also
    includes a ``converged`` flag and a ``trace`` of the log-likelihood after each iteration.

    Every group is fitted by maximising its dense likelihood. ``block_size`` only controls whether the
    computation runs in a single task or is distributed across the cluster.
    """
    scalar_columns = ["variance", *range_names, "smoothness", "nugget", "loglik"]
    schema_fields = [
        "coefficients array<double>",
        *(f"{name} double" for name in scalar_columns),
    ]
    return solve_by_size(
        select_existing_columns(points, ["group", "id", "loc", "x", "y"]),
        "group",
        ", ".join([*schema_fields, "converged boolean", "trace array<double>"]),
        partial(_fit_small, range_names, settings),
        partial(_fit_large, range_names, settings, block_size),
        block_size,
    )


def _compare_small(model: Matern, m: int, rows: pa.Table) -> dict:
    covariance = model.covariance
    model_matrix = build_model_matrix(rows) - model.centre
    neighbors, _ = NeighborSearch(m=m).run(
        model.space.metric, extract_points(rows), rows
    )
    sparse_sums = compute_vecchia_sums(
        covariance, rows, np.arange(len(rows)), neighbors, model_matrix, slopes=False
    )
    dense_sums = compute_dense_sums(
        covariance, coordinates(rows), model_matrix, slopes=False
    )
    return {
        "dense_loglik": model.loglik(dense_sums),
        "sparse_loglik": model.loglik(sparse_sums),
    }


def _compare_large(
    model: Matern, m: int, block_size: int, points: DataFrame, sizes: dict[int, int]
) -> dict[int, dict]:
    trials = [Trial(group, model.covariance, model.centre) for group in sizes]
    sparse_logliks = dict(
        vecchia_loglik(points, model, m).groupBy("group").sum("log_density").collect()
    )
    return {
        group: {
            "dense_loglik": model.loglik(sums),
            "sparse_loglik": sparse_logliks[group],
        }
        for group, sums in zip(sizes, exact_sums(points, trials, block_size))
    }


def _fit_small(range_names: Sequence[str], settings: Settings, rows: pa.Table) -> dict:
    if len(rows) < FEWEST_SAMPLES:
        return {}
    rows = rows.sort_by("id")
    family = CovarianceFamily(settings.axes)
    coords = coordinates(rows)
    model_matrix = build_model_matrix(rows)
    _, distances = NeighborSearch().run(
        Metric(settings.axes, settings.scales), extract_points(rows), rows
    )
    summary = Overview.of(model_matrix, 1, distances)
    optimizer = Climb(get_group_id(rows), summary, family, settings)
    centred = model_matrix - summary.centre
    while optimizer.is_active:
        optimizer.observe(
            [
                compute_dense_sums(trial.covariance, coords, centred, True)
                for trial in optimizer.trials()
            ]
        )
    iid_trial = _independent_errors_trial(optimizer.group, summary, settings)
    return _select_best_fit(
        optimizer,
        iid_trial,
        compute_dense_sums(iid_trial.covariance, coords, centred, False),
        range_names,
    )


def _fit_large(
    range_names: Sequence[str],
    settings: Settings,
    block_size: int,
    points: DataFrame,
    sizes: dict[int, int],
) -> dict[int, dict]:
    """Fit large groups. The sparse model's initial values and curvature speed convergence to the same optimum."""
    family = CovarianceFamily(settings.axes)
    space = MetricSpace(Metric(settings.axes, settings.scales))
    initial_models = {
        group: fit.model
        for group, fit in fit_groups(points, settings).by_group.items()
        if fit.model
    }
    if not initial_models:
        return {}
    tiles = find_neighbors(
        points, [NeighborSearch(m=settings.neighbors)], space, sizes
    ).materialized()
    summaries = summarize_groups(tiles, space)
    optimizers = [
        Climb(group, summaries[group], family, settings, model.covariance)
        for group, model in initial_models.items()
    ]
    while active := [optimizer for optimizer in optimizers if optimizer.is_active]:
        trials = [trial for optimizer in active for trial in optimizer.trials()]
        perturbed_trials = [
            perturbed for trial in trials for perturbed in _with_perturbations(trial)
        ]
        dense_batches = batched(
            exact_sums(points, perturbed_trials, block_size),
            len(perturbed_trials) // len(trials),
        )
        for optimizer, dense_sums, sparse_sums in zip(
            active, dense_batches, evaluate_trials(tiles, trials, slopes=True)
        ):
            optimizer.observe([_with_gradients(dense_sums, sparse_sums)])

    iid_trials = [
        _independent_errors_trial(group, summaries[group], settings)
        for group in initial_models
    ]
    return {
        optimizer.group: _select_best_fit(optimizer, trial, sums, range_names)
        for optimizer, trial, sums in zip(
            optimizers, iid_trials, exact_sums(points, iid_trials, block_size)
        )
    }


def _with_perturbations(trial: Trial) -> list[Trial]:
    """Return the trial followed by one finite-difference perturbation per parameter."""
    family = trial.covariance.family
    theta = trial.covariance.theta
    steps = _FINITE_DIFFERENCE_STEP * np.eye(len(theta) + 1, len(theta), -1)
    return [
        trial._replace(covariance=Covariance(family, theta + step)) for step in steps
    ]


def _with_gradients(dense_sums: Sequence[Sums], sparse_sums: Sums) -> Sums:
    base, *perturbed = dense_sums
    logdet_grad = (
        np.array([sums.logdet - base.logdet for sums in perturbed])
        / _FINITE_DIFFERENCE_STEP
    )
    gram_grad = (
        np.array([sums.gram - base.gram for sums in perturbed])
        / _FINITE_DIFFERENCE_STEP
    )
    # Profiling subtracts a scale correction from the information. Offset it so the sparse curvature remains.
    corrections = [
        np.outer(grad, grad) / (2 * base.n)
        for grad in (logdet_grad, sparse_sums.logdet_slopes)
    ]
    return Sums(
        *base[:3],
        logdet_grad,
        gram_grad,
        sparse_sums.information + corrections[0] - corrections[1],
    )


def _independent_errors_trial(
    group: int, summary: Overview, settings: Settings
) -> Trial:
    ranges = summary.spacing * np.array(settings.scales)
    return Trial(
        group,
        CovarianceFamily(settings.axes).at(ranges, 0.5, NUGGET_RATIO_BOUNDS[1]),
        summary.centre,
    )


def _select_best_fit(
    optimizer: Climb, iid_trial: Trial, iid_sums: Sums, range_names: Sequence[str]
) -> dict:
    """Return the better of the optimised fit and the independent-errors fit.

    Without spatial structure the likelihood plateaus, so the optimiser may stop early.
    """
    fit, profile = optimizer.fit, iid_sums.profile()
    if fit.model is None or profile is None:
        return {}
    if profile.loglik > fit.loglik:
        model = Model(
            iid_trial.covariance, profile.scale, profile.coefficients, iid_trial.centre
        )
        fit = replace(fit, model=model, trace=(*fit.trace, profile.loglik))
    estimates = {
        "coefficients": fit.model.coefficients(),
        **fit.model.matern_terms(range_names),
    }
    return {
        **estimates,
        "loglik": fit.loglik,
        "converged": optimizer.at_peak,
        "trace": fit.trace,
    }
