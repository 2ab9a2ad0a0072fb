import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from dustline.plans import models
from dustline.spatial import dense, likelihood
from dustline.spatial.dense import patches
from dustline.spatial.kernels import conditionals, lasso, matern
from dustline.spatial.kernels.arrays import to_list_array
from dustline.spatial.kernels.covariance import Covariance, CovarianceFamily
from tests import brute_force, soil
from tests.brute_force import GaussianProcess, Samples
from tests.builders import points

WORKING_MODEL = GaussianProcess(
    variance=6.0, ranges=(20.0,), smoothness=1.5, nugget=1.0
)
CONSTANT_MEAN_COEFFICIENTS = [25.0, 0, 0, 0, 0, 0]


@pytest.fixture(scope="module")
def samples(damaged_dir) -> Samples:
    return soil.moisture(soil.load(damaged_dir, "soil_samples").dropna())


@pytest.mark.parametrize("smoothness", [0.5, 0.50001, 0.8, 1.0, 1.5, 2.0, 2.5])
def test_matern_correlation(smoothness):
    distances = np.append(0.0, np.geomspace(1e-9, 1e4, 500))
    np.testing.assert_allclose(
        matern.correlation(distances, smoothness),
        brute_force.matern(distances, smoothness),
        atol=1e-9,
    )


def make_censored_inputs(n_samples: int, n_outcomes: int) -> tuple:
    """Build ``settle`` arguments for samples with circular neighbor indices and about half of all values censored."""
    rng = np.random.default_rng(6)
    rows = np.arange(n_samples)
    residuals = rng.normal(size=(n_samples, n_outcomes))
    upper = np.where(rng.random((n_samples, n_outcomes)) < 0.5, 0.0, np.nan)
    neighbors = (rows[:, None] + np.arange(1, 11)) % n_samples
    weights = rng.random((n_samples, 10)) / 20
    return (
        residuals,
        rows,
        upper,
        neighbors,
        weights,
        np.ones(n_samples),
        np.eye(n_outcomes) + 0.5,
        1.0,
    )


def test_lasso_raises_when_max_sweeps_is_reached():
    with mock.patch.object(lasso, "_MAX_SWEEPS", 0), pytest.raises(
        ArithmeticError, match="did not converge"
    ):
        lasso.solve_lasso(np.eye(2), np.ones(2), np.zeros(2))


@pytest.mark.parametrize(
    "family",
    [
        CovarianceFamily((0, 0, 0)),
        CovarianceFamily((0, 0, 1)),
        CovarianceFamily((0, 1, 2), outcomes=3),
    ],
)
def test_gradient_matches_finite_differences(family):
    rng, size = np.random.default_rng(2), 14
    loc = rng.normal(size=(size, 3))
    columns = rng.normal(size=(size, 3))
    sample, outcome = np.divmod(np.arange(size), family.outcomes)
    tile = pa.table({"loc": to_list_array(loc), "sample": sample, "outcome": outcome})
    predecessors = np.where(np.tri(size, size - 1, -1), np.arange(size - 1), -1)
    theta = family.at([1.0] * (max(family.axes) + 1), 1.2, 0.3).theta
    theta += rng.uniform(-0.4, 0.4, len(theta))

    def compute_profile(params: np.ndarray):
        covariance = Covariance(family, params)
        assert covariance.is_positive_definite()
        return conditionals.compute_vecchia_sums(
            covariance, tile, np.arange(size), predecessors, columns, True
        ).profile()

    steps = 1e-4 * np.eye(len(theta))
    numerical_gradient = [
        (compute_profile(theta + step).loglik - compute_profile(theta - step).loglik)
        / 2e-4
        for step in steps
    ]
    np.testing.assert_allclose(
        compute_profile(theta).gradient, numerical_gradient, atol=2e-4
    )
    if family.outcomes == 1:
        dense_profile = conditionals.compute_dense_sums(
            Covariance(family, theta), loc.T, columns, True
        ).profile()
        for actual, expected in zip(compute_profile(theta), dense_profile):
            np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.parametrize(("outcome", "n_varied"), [(0, 4), (1, 5), (2, 5)])
def test_single_outcome_covariance_gives_same_sums_with_fewer_derivatives(
    outcome, n_varied
):
    rng = np.random.default_rng(3)
    size = 14
    family = CovarianceFamily((0, 0, 1), outcomes=3)
    loc = rng.normal(size=(size, 3))
    columns = rng.normal(size=(size, 3))
    rows = np.arange(size)
    tile = pa.table(
        {"loc": to_list_array(loc), "sample": rows, "outcome": np.full(size, outcome)}
    )
    predecessors = np.where(np.tri(size, size - 1, -1), np.arange(size - 1), -1)
    theta = family.at([1.0, 1.0], 1.2, 0.3).theta
    theta += rng.uniform(-0.4, 0.4, len(theta))
    marginal_cov = Covariance(family, theta, outcome)
    joint_cov = Covariance(family, theta)
    assert len(marginal_cov.varied) == n_varied and len(joint_cov.varied) == 18
    results = (
        conditionals.compute_vecchia_sums(cov, tile, rows, predecessors, columns, True)
        for cov in (marginal_cov, joint_cov)
    )
    np.testing.assert_allclose(*(sums.flatten() for sums in results), atol=1e-6)


def test_conditional_densities(spark, damaged_dir, samples):
    result = soil.to_sorted_pandas(models.vecchia_loglik(spark, damaged_dir))
    index_sets = [indices for batch in samples.sets for indices in batch]
    expected = [
        WORKING_MODEL.conditional(samples.loc, samples.y - 25, s[-1], s[:-1])
        for s in index_sets
    ]
    np.testing.assert_allclose(
        result[["cond_mean", "cond_variance"]], np.add(expected, [25, 0]), rtol=1e-11
    )
    assert result.log_density.sum() == pytest.approx(
        samples.loglik(WORKING_MODEL, CONSTANT_MEAN_COEFFICIENTS), rel=1e-11
    )


def test_likelihood_grid(spark, damaged_dir, samples):
    grid = models.likelihood_grid(spark, damaged_dir).collect()
    assert len(grid) == 12
    for range_m, smoothness, n_samples, loglik in grid:
        assert n_samples == len(samples.y)
        assert loglik == pytest.approx(
            samples.loglik(
                GaussianProcess(6, (range_m,), smoothness, 1),
                CONSTANT_MEAN_COEFFICIENTS,
            ),
            rel=1e-9,
        )


def test_distributed_likelihood_aggregation_over_many_tiles(spark, samples):
    points_df = points(spark, samples.loc, y=samples.y)
    _, (loglik,) = likelihood.compare_likelihoods(
        points_df, [models.MOISTURE_MODEL], tile_size=4
    )
    assert loglik == pytest.approx(
        samples.loglik(WORKING_MODEL, CONSTANT_MEAN_COEFFICIENTS), rel=1e-11
    )


def test_gls_coefficients(spark, damaged_dir, samples):
    design, outcome, _ = samples.whiten(WORKING_MODEL)
    expected = [
        np.linalg.lstsq(design, outcome)[0],
        np.sqrt(np.diag(np.linalg.inv(design.T @ design))),
    ]
    result = models.gls_coefficients(spark, damaged_dir).drop("term").collect()
    np.testing.assert_allclose(np.transpose(result), expected, rtol=1e-8)


def test_degenerate_regressions(spark, samples):
    model, x = models.MOISTURE_MODEL, samples.x
    for collinear_column in (np.full(len(x), 0.1), x[:, 0] / 3 - x[:, 1] + 7):
        points_df = points(
            spark, samples.loc, x=np.column_stack([x, collinear_column]), y=samples.y
        )
        assert likelihood.gls_coefficients(points_df, model) is None
    constant_covariate_df = points(
        spark, samples.loc, x=np.column_stack([x, np.full(len(x), 0.1)]), y=samples.y
    )
    assert likelihood.fit_penalized(constant_covariate_df, model, [0.01])[0.01][-1] == 0
    assert likelihood.gls_coefficients(points_df.limit(0), model) is None
    assert likelihood.fit_penalized(points_df.limit(0), model, [1.0]) == {}
    assert likelihood.compare_likelihoods(points_df.limit(0), [model]) == (0, [0.0])


def test_penalized_coefficients_satisfy_kkt_conditions(spark, damaged_dir):
    ph_samples = soil.load_ph_samples(damaged_dir, (32.0, 2.0))
    design, outcome, _ = ph_samples.whiten(
        GaussianProcess(0.1, ph_samples.ranges, 0.5, 0.01)
    )
    lasso_path = models.fit_penalized(spark, damaged_dir).toArrow().to_pandas()
    assert len(lasso_path) == 57 and (lasso_path.estimate == 0).any()
    for penalty, rows in lasso_path.groupby("penalty"):
        beta = rows.estimate.to_numpy()
        l1_weights = penalty * ph_samples.design.std(axis=0)
        neg_gradient = design.T @ (outcome - design @ beta) / len(outcome)
        np.testing.assert_allclose(
            neg_gradient[beta != 0], (l1_weights * np.sign(beta))[beta != 0], atol=1e-6
        )
        assert (np.abs(neg_gradient) <= l1_weights + 1e-6).all()


@pytest.mark.parametrize(
    "hidden", ["scattered", "a whole region", "all but three", "all"]
)
def test_predictions_use_the_nearest_observed_samples(spark, samples, hidden):
    rows = np.arange(len(samples.y))
    is_east = samples.loc[:, 0] > np.median(samples.loc[:, 0])
    is_missing = {
        "scattered": rows % 7 == 0,
        "a whole region": is_east,
        "all but three": rows > 2,
        "all": rows >= 0,
    }[hidden]
    points_df = points(spark, samples.loc, y=samples.y, hide=is_missing).selectExpr(
        "id", "loc", "if(hide, null, y) y"
    )
    result = soil.to_sorted_pandas(
        likelihood.predict_missing(points_df, models.MOISTURE_MODEL, tile_size=20), "id"
    )
    expected = [
        WORKING_MODEL.conditional(
            samples.loc,
            samples.y - 25,
            row,
            brute_force.nearest(samples.loc, row, rows[~is_missing]),
        )
        for row in rows[is_missing]
    ]
    np.testing.assert_allclose(
        result[["cond_mean", "cond_variance"]], np.add(expected, [25, 0]), rtol=1e-11
    )


@pytest.mark.parametrize(("block_size", "steps"), [(1_200, 25), (30, 25), (60, 1)])
def test_dense_and_sparse_likelihood_per_group(spark, block_size, steps):
    rng = np.random.default_rng(4)
    groups = rng.permutation(np.repeat([3, 5, 8, 2**40], [1, 11, 31, 100]))
    loc = rng.integers(0, 20, (len(groups), 2)) * 5.0
    y = rng.normal(25, 2, len(groups))
    loc[::3] += rng.choice([150, 700, 3_000], (len(loc[::3]), 2))
    points_df = points(spark, loc, group=groups, y=y)
    with mock.patch.object(patches, "_LABELLING_STEPS", steps):
        result_df = dense.dense_vs_vecchia(
            points_df, models.MOISTURE_MODEL, block_size=block_size
        )
    rows = sorted(result_df.collect())
    assert [row.n_samples for row in rows] == [1, 11, 31, 100]
    for group, size, dense_loglik, vecchia_loglik in rows:
        group_samples = Samples(
            loc[groups == group], np.empty((size, 0)), y[groups == group]
        )
        assert dense_loglik == pytest.approx(
            WORKING_MODEL.dense_loglik(group_samples.loc, group_samples.y - 25),
            rel=1e-11,
        )
        assert vecchia_loglik == pytest.approx(
            group_samples.loglik(WORKING_MODEL, [25.0]), rel=1e-11
        )
        assert (vecchia_loglik == pytest.approx(dense_loglik, rel=1e-11)) == (
            size <= 11
        )
