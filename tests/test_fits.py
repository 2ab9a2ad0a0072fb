"""Validate fitted models against reference likelihoods, parameter searches and held-out values."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from dustline.jobs import soil_models
from dustline.plans import models
from dustline.spatial import dense, multivariate
from dustline.spatial.neighbors import find_neighbors
from dustline.spatial.passes import Trial
from dustline.spatial.search import NeighborSearch
from tests import brute_force, soil
from tests.brute_force import GaussianProcess, Samples
from tests.builders import collect_multiset, points


def process_from_terms(terms, range_names=("range_m",)) -> GaussianProcess:
    ranges = tuple(terms[name] for name in range_names)
    process = GaussianProcess(
        terms["variance"], ranges, terms["smoothness"], terms["nugget"]
    )
    assert process.is_admissible
    return process


def assert_maximizes_likelihood(
    samples: Samples, process: GaussianProcess, terms, covariates, slack: float = 0.5
):
    loglik = samples.loglik(
        process, [terms[name] for name in ("intercept", *covariates)]
    )
    assert terms["n_samples"] == len(samples.y)
    assert terms.get("loglik", loglik) == pytest.approx(loglik, abs=1e-4)
    assert samples.best_loglik(process) < loglik + slack


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("study"))


@pytest.fixture(scope="module")
def study(spark, small_dir, study_dir) -> dict:
    """Return the study's term estimates, keyed by (model, field, outcome)."""
    terms = {}
    for *key, term, estimate in models.soil_model_study(
        spark, small_dir, study_dir
    ).collect():
        terms.setdefault(tuple(key), {})[term] = estimate
    return terms


@pytest.fixture(scope="module")
def rows(small_dir):
    return soil.load(small_dir, "soil_samples")


@pytest.fixture(scope="module")
def simulated() -> Samples:
    rng = np.random.default_rng(11)
    loc = rng.integers(0, 60, (700, 2)).astype(float)
    x = rng.normal([1e6, 0], [1, 50], (700, 2))
    return Samples(
        loc,
        x,
        x @ [2.0, -0.03] - 2e6 + GaussianProcess(4.0, (5.0,), 1.5, 0.25).draw(loc, rng),
    )


def test_vecchia_fit_maximizes_likelihood(study, rows):
    terms = study["fit_vecchia", None, "moisture"]
    assert_maximizes_likelihood(
        soil.moisture(rows.dropna()),
        process_from_terms(terms),
        terms,
        soil_models.MOISTURE_COVARIATES,
    )


def test_scaled_fit_maximizes_likelihood_with_neighbors_from_fitted_ranges(
    study, small_dir
):
    terms = study["fit_scaled", None, "ph"]
    process = process_from_terms(terms, soil_models.TERRAIN_RANGES)
    assert_maximizes_likelihood(
        soil.load_ph_samples(small_dir, process.ranges),
        process,
        terms,
        soil_models.ASSAYS,
    )


def test_joint_fit_matches_marginal_likelihoods_and_cross_correlation(study, rows):
    covariates = soil_models.NITROGEN_COVARIATES
    residuals = []
    signal_fraction_product = 1.0
    for outcome in soil_models.NITROGEN_OUTCOMES:
        terms = study["fit_multivariate", None, outcome]
        samples = soil.moisture(rows.dropna(), outcome, covariates)
        assert_maximizes_likelihood(
            samples, process_from_terms(terms), terms, covariates, slack=2.0
        )
        residuals.append(samples.y - samples.x @ [terms[name] for name in covariates])
        signal_fraction_product *= terms["variance"] / (
            terms["variance"] + terms["nugget"]
        )
    assert terms["cross_correlation"] == pytest.approx(
        np.corrcoef(*residuals)[0, 1] / signal_fraction_product**0.5, abs=0.15
    )


def test_exact_fits_per_field(study, rows):
    rows_by_field = {
        field: field_rows
        for field, field_rows in rows.dropna().groupby("field_id")
        if len(field_rows) >= 20
    }
    assert {field for model, field, _ in study if model == "fit_exact_by_group"} == set(
        rows_by_field
    )
    for field, field_rows in rows_by_field.items():
        terms, samples = study["fit_exact_by_group", field, "moisture"], soil.moisture(
            field_rows
        )
        coefficients = [
            terms[name] for name in ("intercept", *soil_models.MOISTURE_COVARIATES)
        ]
        process = process_from_terms(terms)
        residual = samples.y - samples.design @ coefficients
        assert terms["loglik"] == pytest.approx(
            process.dense_loglik(samples.loc, residual), abs=1e-5
        )
        for factor in (0.7, 1.4):
            perturbed = replace(
                process,
                ranges=(factor * terms["range_m"],),
                nugget=1.2 * process.nugget,
            )
            assert perturbed.dense_loglik(samples.loc, residual) < terms["loglik"] + 0.1


@pytest.mark.parametrize("model", ["fit_impute_missing", "fit_impute_censored"])
def test_imputed_values_are_consistent_with_fitted_model(
    spark, study, study_dir, rows, model
):
    imputed_pdf = soil.to_sorted_pandas(
        spark.read.parquet(f"{study_dir}/soil_study/{model}_outcomes")
    ).merge(rows)
    upper = np.where(imputed_pdf.moisture.isna(), np.inf, np.nan)
    if model == "fit_impute_missing":
        assert imputed_pdf.imputed.sum() == imputed_pdf.moisture.isna().sum() + 20
        upper[imputed_pdf.imputed] = np.inf
    else:
        assert imputed_pdf.censored.equals(
            imputed_pdf.moisture <= imputed_pdf.moisture.quantile(0.1)
        )
        upper[imputed_pdf.censored] = imputed_pdf.lod[0]
    is_observed = np.isnan(upper)
    assert (
        imputed_pdf.y[is_observed].equals(imputed_pdf.moisture[is_observed])
        and not (imputed_pdf.y > upper).any()
    )
    assert (imputed_pdf.y - imputed_pdf.moisture)[
        ~is_observed
    ].abs().mean() < imputed_pdf.moisture.std() / 2

    terms = study[model, None, "moisture"]
    samples = soil.moisture(imputed_pdf, "y")
    assert process_from_terms(terms) == process_from_terms(imputed_pdf.iloc[0])
    assert_maximizes_likelihood(
        samples, process_from_terms(terms), terms, soil_models.MOISTURE_COVARIATES
    )
    errors = brute_force.imputation_errors(
        samples, process_from_terms(terms), imputed_pdf.coefficients[0], upper
    )
    assert errors.max() < 0.02


@pytest.mark.parametrize("name", soil_models.MODELS)
def test_model_query_matches_study_estimates_and_writes_fit_status(
    spark, small_dir, study, tmp_path, name
):
    expected = {key[1:]: terms for key, terms in study.items() if key[0] == name}
    default_outcome = next(iter(expected))[1]
    result = [
        row.asDict()
        for row in getattr(models, name)(spark, small_dir, str(tmp_path)).collect()
    ]
    for row in result:
        terms = expected.get(
            (row.get("field_id"), row.get("outcome", default_outcome)), {}
        )
        actual = (
            {row["term"]: row["estimate"]}
            if "term" in row
            else {"variance": row["variance"]}
        )
        assert actual == pytest.approx({term: terms.get(term) for term in actual})
    converged_df = spark.read.parquet(f"{tmp_path}/{name}_estimates").where(
        "status = 'converged' AND rounds > 0"
    )
    assert result and converged_df.count() == sum(map(len, expected.values()))


def test_diagnostics_cover_converged_and_failed_fits(
    spark, small_dir, study, rows, tmp_path
):
    for table, row_limit in {
        "soil_samples": None,
        "soil_profiles": 5,
        "archive_readings": 0,
    }.items():
        pq.write_table(
            pq.read_table(f"{small_dir}/{table}.parquet")[:row_limit],
            tmp_path / f"{table}.parquet",
        )
    diagnostics = models.fit_diagnostics(spark, str(tmp_path), str(tmp_path)).collect()
    assert len(diagnostics) == 6 + rows.dropna().field_id.nunique()
    logliks = {
        key[:2]: terms.get("loglik")
        for key, terms in study.items()
        if key[0] != "fit_scaled"
    }
    for row in diagnostics:
        if row[:2] not in logliks:
            assert row[4:] == ("unfitted", 0, None, None, None)
            continue
        assert (row.status, row.rounds, row.n_unsettled) == (
            "converged",
            len(row.loglik_trace),
            0,
        )
        assert (
            row.loglik
            == row.loglik_trace[-1]
            == pytest.approx(logliks[row[:2]] or row.loglik)
        )

    by_model = {row.model: row for row in diagnostics}
    model_rows = rows.dropna(subset=rows.columns.drop("moisture"))
    assert by_model["fit_impute_missing"][2:4] == (
        len(model_rows),
        model_rows.moisture.isna().sum() + 20,
    )
    assert by_model["fit_multivariate"][2:4] == (2 * len(rows.dropna()), 0)


def test_imputation_is_more_accurate_than_substitution(spark, small_dir):
    scores = {
        (row.hidden_as, row.method): row
        for row in models.imputation_accuracy(spark, small_dir).collect()
    }
    assert len(scores) == 4 and scores["missing", "model"].n_hidden == 20
    assert scores["censored", "substitution"].bias > abs(
        scores["censored", "model"].bias
    )
    for mask_type in ("missing", "censored"):
        assert scores[mask_type, "model"].rmse < scores[mask_type, "substitution"].rmse


def test_completed_study_records_fits_and_is_not_recomputed(
    spark, study, study_dir, small_dir
):
    fits_df = spark.read.parquet(f"{study_dir}/soil_study/fits")
    fitted_df = fits_df.where("status <> 'unfitted'")
    n_fields = sum(model == "fit_exact_by_group" for model, _, _ in study)
    assert collect_multiset(fitted_df, "n_covariates", "n_coordinates", "status") == {
        (5, 2, "converged"): 3 + n_fields,
        (4, 2, "converged"): 1,
        (18, 3, "converged"): 1,
    }
    with mock.patch.object(soil_models, "run_together", side_effect=AssertionError):
        assert models.soil_model_study(spark, small_dir, study_dir).count() == sum(
            map(len, study.values())
        )


def test_blockwise_fit_of_large_group_matches_single_task_fit(spark, simulated):
    points_df = points(
        spark, simulated.loc, group=np.zeros(700, int), x=simulated.x, y=simulated.y
    )
    points_df = points_df.where("id < 300")
    single_task_fit, blockwise_fit = (
        dense.fit_exact_by_group(points_df, ["range_m"], block_size=size).first()
        for size in (300, 160)
    )
    residual = (simulated.y - simulated.design @ blockwise_fit.coefficients)[:300]
    assert blockwise_fit.loglik == pytest.approx(
        process_from_terms(blockwise_fit).dense_loglik(simulated.loc[:300], residual),
        abs=1e-5,
    )
    assert blockwise_fit.converged and blockwise_fit.loglik == pytest.approx(
        single_task_fit.loglik, abs=0.01
    )


def test_joint_fit_recovers_negative_correlation_without_colocated_outcomes(spark):
    rng = np.random.default_rng(12)
    loc = rng.random((600, 2)) * 60
    is_outcome_a = rng.random(600) < 0.5
    effect = GaussianProcess(1.0, (6.0,), 1.0, 0.05).draw(loc, rng)
    y = np.where(is_outcome_a, effect, 50 - 9 * effect)
    points_df = points(
        spark,
        loc,
        outcome=np.where(is_outcome_a, "a", "b"),
        x=rng.normal(size=(600, 1)),
        y=y,
    )
    joint_fit = multivariate.fit_multivariate(points_df, ["a", "b"])
    assert joint_fit.converged and joint_fit.cross_correlation[0, 1] < -0.9
    variance_a, variance_b = (
        joint_fit.terms(k, ["noise"], ["range"])["variance"] for k in range(2)
    )
    assert variance_b / variance_a == pytest.approx(81, rel=0.3)


def test_correlated_noise_does_not_bias_marginal_estimates(spark, rows):
    colocated_pdf = rows.dropna().copy()
    colocated_pdf.loc[colocated_pdf.index[::2], ["x_m", "y_m"]] = 0.0
    colocated_pdf["ammonium"] += colocated_pdf.nitrate
    summary_df = soil_models.joint_nitrogen(
        spark.createDataFrame(colocated_pdf)
    ).summary
    for outcome in soil_models.NITROGEN_OUTCOMES:
        terms = dict(
            summary_df.where(col("outcome") == outcome)
            .select("term", "estimate")
            .collect()
        )
        samples = soil.moisture(colocated_pdf, outcome, soil_models.NITROGEN_COVARIATES)
        assert_maximizes_likelihood(
            samples, process_from_terms(terms), terms, soil_models.NITROGEN_COVARIATES
        )
        assert 0.8 < terms["cross_correlation"] < 1
