"""Spatial models of the soil tables and archive readings."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dustline.jobs import air_models, air_predictions, diagnostics, soil_models
from dustline.jobs.diagnostics import ModelRun
from dustline.operators import sampling
from dustline.operators.filters import filter_by_param, filter_by_param_year
from dustline.runtime.scratch import scratch_folder
from dustline.runtime.session import create_local_df
from dustline.schema import CHLORINE_CODE, CHLORINE_NAME, STUDY_YEAR
from dustline.sources.outputs import save_table
from dustline.sources.tables import (
    ACIDITY_TABLE,
    MOISTURE_TABLE,
    read_archive,
    read_table,
)
from dustline.spatial import dense, frames, likelihood, neighbors
from dustline.spatial.kernels.geometry import Metric
from dustline.spatial.likelihood import Matern
from dustline.spatial.tiles import MetricSpace

log = logging.getLogger(__name__)

# Working models for queries that use fixed covariance parameters.
MOISTURE_MODEL = Matern(
    variance=6.0, ranges=(20.0,), smoothness=1.5, nugget=1.0, mean=25.0
)
ACIDITY_MODEL = Matern(
    variance=0.1,
    ranges=soil_models.TERRAIN_SCALES,
    smoothness=0.5,
    nugget=0.01,
    axes=soil_models.TERRAIN_AXES,
)

CANDIDATE_RANGES = (10.0, 20.0, 40.0)
CANDIDATE_SMOOTHNESS = (0.5, 1.0, 1.5, 2.5)
PENALTIES = (1.0, 0.1, 0.01)

# The approximate search only scans cells within this fraction of a sample's search radius.
APPROX_SEARCH_FACTOR = 0.6


def _read_moisture_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MOISTURE_TABLE)


def _read_moisture_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return soil_models.build_moisture_points(_read_moisture_samples(spark, data_dir))


def _read_acidity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return soil_models.build_acidity_points(read_table(spark, data_dir, ACIDITY_TABLE))


def _key_by_sample_id(df: DataFrame) -> DataFrame:
    return df.drop("group").withColumnRenamed("id", "sample_id")


def _chlorine_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = filter_by_param_year(
        read_archive(spark, data_dir), CHLORINE_CODE, STUDY_YEAR
    )
    return frames.censored_air_frame(filter_by_param(readings, CHLORINE_NAME))


def _fit_chlorine(spark: SparkSession, data_dir: str) -> ModelRun:
    frame = _chlorine_frame(spark, data_dir)
    imputed, fit = air_models.fit_censored_slice(frame)
    terms = {CHLORINE_NAME: fit.terms([], air_models.RANGES)}
    return diagnostics.build_model_run(
        frame, fit, terms, imputed.drop("longitude", "latitude")
    )


def _get_model_fitters(
    spark: SparkSession, data_dir: str
) -> dict[str, Callable[[], ModelRun]]:
    soil_fitters = {
        name: partial(soil_models.fit_model, spark, data_dir, name)
        for name in soil_models.MODELS
    }
    return soil_fitters | {
        "fit_chlorine_censored": partial(_fit_chlorine, spark, data_dir)
    }


def _fit_and_save(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> ModelRun:
    """Fit a model and save its estimates, iterations and status."""
    run = _get_model_fitters(spark, data_dir)[name]()
    return diagnostics.save_run(run, output_dir or scratch_folder(spark, "fits"), name)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the moisture model frame (outcome, covariates and coordinates) and log its dimensions."""
    frame = soil_models.build_moisture_frame(_read_moisture_samples(spark, data_dir))
    log.info(
        "The frame has %d rows, %d covariates and %d coordinates.",
        *frames.frame_dimensions(frame),
    )
    return frame


def multi_outcome_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the two nitrogen outcomes with their shared covariates and coordinates."""
    return soil_models.build_nitrogen_frame(_read_moisture_samples(spark, data_dir))


def mask_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask twenty random moisture outcomes, keeping the true values in ``y_true``."""
    observed = _read_moisture_points(spark, data_dir).withColumn("y_true", col("y"))
    masked = sampling.mask_random(observed, "id", "y", soil_models.N_MASKED_OUTCOMES)
    return _key_by_sample_id(masked.select("id", "y_true", "masked", "y"))


def censor_at_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-censor moisture using its tenth percentile as a proxy detection limit."""
    censored = frames.censor_at_quantile(
        _read_moisture_points(spark, data_dir), soil_models.CENSORED_FRACTION
    )
    return _key_by_sample_id(censored.select("id", "y", "censored", "lod"))


def censored_air_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-transformed readings for all elements, each censored at its own detection limit."""
    return frames.censored_air_frame(read_archive(spark, data_dir))


def ordered_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest preceding neighbors of each moisture sample."""
    return _key_by_sample_id(
        neighbors.ordered_neighbors(_read_moisture_points(spark, data_dir))
    )


def approx_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each moisture sample's ten nearest preceding neighbors with a cheaper, approximate search."""
    return _key_by_sample_id(
        neighbors.ordered_neighbors(
            _read_moisture_points(spark, data_dir), thoroughness=APPROX_SEARCH_FACTOR
        )
    )


def scaled_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest preceding neighbors of each acidity sample, scaling elevation separately."""
    space = MetricSpace(Metric(soil_models.TERRAIN_AXES, soil_models.TERRAIN_SCALES))
    return _key_by_sample_id(
        neighbors.ordered_neighbors(_read_acidity_points(spark, data_dir), space=space)
    )


def vecchia_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-sample Vecchia log-likelihood of moisture under the working model."""
    return _key_by_sample_id(
        likelihood.vecchia_loglik(
            _read_moisture_points(spark, data_dir), MOISTURE_MODEL
        )
    )


def likelihood_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the moisture log-likelihood over the grid of candidate range and smoothness values."""
    grid = list(product(CANDIDATE_RANGES, CANDIDATE_SMOOTHNESS))
    models = [
        replace(MOISTURE_MODEL, ranges=(range_m,), smoothness=smoothness)
        for range_m, smoothness in grid
    ]
    n_samples, logliks = likelihood.compare_likelihoods(
        _read_moisture_points(spark, data_dir), models
    )
    rows = [(*candidate, n_samples, loglik) for candidate, loglik in zip(grid, logliks)]
    return create_local_df(
        spark, rows, "range_m double, smoothness double, n_samples long, loglik double"
    )


def gls_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate GLS coefficients and standard errors for moisture under the working covariance."""
    terms = ["intercept", *soil_models.MOISTURE_COVARIATES]
    regression = likelihood.gls_coefficients(
        _read_moisture_points(spark, data_dir), MOISTURE_MODEL
    )
    rows = (
        zip(terms, *regression)
        if regression
        else [(term, None, None) for term in terms]
    )
    return create_local_df(
        spark, rows, "term string, estimate double, std_error double"
    )


def dense_vs_vecchia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each field's exact moisture likelihood with its ten-neighbor Vecchia approximation."""
    points = _read_moisture_points(spark, data_dir).withColumnRenamed(
        "field_id", "group"
    )
    return dense.dense_vs_vecchia(points, MOISTURE_MODEL).withColumnRenamed(
        "group", "field_id"
    )


def predict_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing moisture from the ten nearest observed samples, with the prediction variance."""
    points = soil_models.build_moisture_points(
        _read_moisture_samples(spark, data_dir), observed_only=False
    )
    return _key_by_sample_id(likelihood.predict_missing(points, MOISTURE_MODEL))


def fit_vecchia(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the Vecchia moisture regression and return its coefficients and Matern parameters."""
    return _fit_and_save(spark, data_dir, output_dir, "fit_vecchia").summary.select(
        "term", "estimate"
    )


def fit_impute_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the missing and twenty masked moisture outcomes; return the data with the final model."""
    return _fit_and_save(spark, data_dir, output_dir, "fit_impute_missing").result


def fit_impute_censored(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute censored and missing moisture outcomes; return the data with the final model."""
    return _fit_and_save(spark, data_dir, output_dir, "fit_impute_censored").result


def imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both imputation models' bias and error on held-out outcomes with a substitution baseline."""
    return soil_models.evaluate_imputation(_read_moisture_samples(spark, data_dir))


def fit_exact_by_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the exact (dense) moisture regression for each field."""
    return _fit_and_save(spark, data_dir, output_dir, "fit_exact_by_group").result


def fit_multivariate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit nitrate and ammonium jointly and return their estimates and cross-correlation."""
    return _fit_and_save(spark, data_dir, output_dir, "fit_multivariate").summary.drop(
        "field_id"
    )


def fit_scaled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the Vecchia pH regression with a separate range for elevation and return its estimates."""
    return _fit_and_save(spark, data_dir, output_dir, "fit_scaled").summary.select(
        "term", "estimate"
    )


def fit_penalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso regression of pH on the assays under the working covariance, for three penalties."""
    terms = ["intercept", *soil_models.ASSAYS]
    lasso_path = likelihood.fit_penalized(
        _read_acidity_points(spark, data_dir), ACIDITY_MODEL, PENALTIES
    )
    rows = [
        (penalty, *entry)
        for penalty, estimates in lasso_path.items()
        for entry in zip(terms, estimates)
    ]
    return create_local_df(spark, rows, "penalty double, term string, estimate double")


def soil_model_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the parameters, coefficients and fit metrics of all six soil models."""
    return soil_models.run_soil_study(
        spark, data_dir, output_dir or scratch_folder(spark, "study")
    )


def fit_chlorine_censored(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute 2021 chlorine readings below their detection limit; return the data with the final model."""
    return _fit_and_save(spark, data_dir, output_dir, "fit_chlorine_censored").result


def fit_by_param_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a censored spatiotemporal model per element and year, returning one row per model."""
    frame = censored_air_frame(spark, data_dir)
    return air_models.fit_by_param_year(
        frame, output_dir or scratch_folder(spark, "fits")
    )


def fit_all_elements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all readings, with censored values imputed by a joint model of all elements."""
    imputed, fit = air_models.fit_all_elements(censored_air_frame(spark, data_dir))
    folder = output_dir or scratch_folder(spark, "fits")
    save_table(
        diagnostics.build_fit_diagnostics(spark, fit).drop("field_id"),
        folder,
        "fit_all_elements_diagnostics",
    )
    return imputed


def fit_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report size, iterations, likelihood trace, convergence and unconverged values per soil and chlorine fit."""
    return diagnostics.fit_and_diagnose_models(
        spark,
        _get_model_fitters(spark, data_dir),
        output_dir or scratch_folder(spark, "fits"),
    )


def predict_chlorine_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the expected chlorine concentration and its uncertainty per grid cell and day of 2021."""
    folder = f"{output_dir or scratch_folder(spark, 'fits')}/chlorine_map"
    air_predictions.fit_and_save_model(_chlorine_frame(spark, data_dir), folder)
    return air_predictions.predict_maps(
        spark, folder, date(STUDY_YEAR, 1, 1), date(STUDY_YEAR, 12, 31)
    )


def cross_validate_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions for the 2021 chlorine readings, with folds grouped by site."""
    folder = f"{output_dir or scratch_folder(spark, 'fits')}/cross_validation"
    return air_predictions.cross_validate_sites(
        _chlorine_frame(spark, data_dir), folder
    )
