"""Out-of-sample prediction with the space-time model: daily maps and cross-validation on held-out sites.

The input is :func:`dustline.spatial.frames.censored_air_frame` filtered to a single element.
"""

import math
from collections.abc import Mapping
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
)

from dustline.jobs.air_models import (
    MODEL_TERMS,
    RANGES,
    SPACE_TIME,
    as_points,
    fit_censored_slice,
    space_time,
)
from dustline.operators.relational import union_by_name
from dustline.operators.sampling import assign_folds
from dustline.runtime.scratch import broadcast_if_small, materialize
from dustline.runtime.session import create_local_df
from dustline.schema import DEFAULT_SEED
from dustline.sources.outputs import save_table
from dustline.spatial.fit import fit_groups
from dustline.spatial.likelihood import Matern, predict_missing_by_group
from dustline.spatial.model import Fit, Settings

MODEL = "model"
COMPLETED = "completed"
MAPS = "maps"
FOLD_FITS = "fold_fits"
FOLD_ERRORS = "fold_errors"
HELD_OUT = "held_out"

_FIT_SCHEMA = ", ".join(
    [
        "fold int",
        *(f"{term} double" for term in MODEL_TERMS),
        "status string, rounds int, n_unsettled long",
    ]
)


def fit_and_save_model(
    readings: DataFrame, model_dir: str, settings: Settings = SPACE_TIME
) -> None:
    """Fit the model and save it to ``model_dir`` with the observed and imputed readings used for prediction."""
    imputed_df, fit = fit_censored_slice(readings, settings)
    save_table(imputed_df.drop(*MODEL_TERMS), model_dir, COMPLETED)
    save_table(
        _build_fit_table(readings.sparkSession, {0: fit}).drop("fold"), model_dir, MODEL
    )


def predict_maps(
    spark: SparkSession, model_dir: str, start_date: date, end_date: date
) -> DataFrame:
    """Write and return daily maps using the model saved by :func:`fit_and_save_model`, without refitting.

    The grid covers every one-degree cell that contains a reading, plus its eight neighbours. Each cell
    centre gets the predictive distribution of a new log reading and the expected ``concentration``.
    """
    terms = spark.read.parquet(f"{model_dir}/{MODEL}").first()
    readings = spark.read.parquet(f"{model_dir}/{COMPLETED}")
    cells = readings.select(
        *((floor(axis) + 0.5).alias(axis) for axis in ("longitude", "latitude"))
    ).distinct()
    for axis in cells.columns:
        cells = cells.withColumn(
            axis, explode(array(*(col(axis) + offset for offset in (-1, 0, 1))))
        )
    grid = cells.distinct().withColumn(
        "fact_date", explode(sequence(lit(start_date), lit(end_date)))
    )

    single_group = {"group": lit(0).cast("long")}
    train_df = readings.withColumns({**single_group, "y": col("log_value")})
    maps = _predict(
        grid.withColumns(single_group), train_df, {0: _build_matern_process(terms)}
    ).drop("group")
    concentration = exp(col("cond_mean") + col("cond_variance") / 2)
    term_cols = {term: lit(terms[term]) for term in MODEL_TERMS}
    return save_table(
        maps.withColumns({"concentration": concentration, **term_cols}), model_dir, MAPS
    )


def cross_validate_sites(
    readings: DataFrame,
    output_dir: str,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
    settings: Settings = SPACE_TIME,
) -> DataFrame:
    """Run k-fold cross-validation grouped by site, producing an out-of-fold prediction for every reading.

    Returns the readings with their ``fold``, predictive distribution, probability of being below the limit
    (``prob_below``) and the fold's model terms. Predictions and terms are null if the training folds cannot
    be fitted. Also writes fit diagnostics to ``fold_fits`` and error metrics to ``fold_errors``. All folds
    are fitted in the same passes over the data.
    """
    spark = readings.sparkSession
    folds = list(range(1, n_folds + 1))
    readings = materialize(readings)
    readings = readings.join(
        broadcast_if_small(assign_folds(readings, "site_code", n_folds, seed)),
        "site_code",
    )
    other_folds = array_remove(lit(folds), col("fold")).cast("array<long>")
    fits = fit_groups(
        as_points(readings.withColumn("group", explode(other_folds))),
        settings,
        impute=True,
    )
    fits_by_fold = {fold: fits.by_group.get(fold, Fit(0, 0)) for fold in folds}
    fits_df = save_table(_build_fit_table(spark, fits_by_fold), output_dir, FOLD_FITS)

    models = {
        fold: _build_matern_process(fit.terms([], RANGES))
        for fold, fit in fits_by_fold.items()
        if fit.model
    }
    target_df = readings.withColumn("group", col("fold").cast("long"))
    limit_z_score = (col("log_limit") - col("cond_mean")) / sqrt("cond_variance")
    # The fit table has one row per fold, so it is safe to broadcast.
    predictions = _predict(target_df, fits.completed, models).join(
        broadcast(fits_df), "fold"
    )
    reading_cols = [
        "network",
        "site_code",
        "fact_date",
        "fold",
        "censored",
        "log_limit",
        "log_value",
    ]
    prediction_cols = [
        "cond_mean",
        "cond_variance",
        _normal_cdf(limit_z_score).alias("prob_below"),
    ]
    held_out = save_table(
        predictions.select(*reading_cols, *prediction_cols, *MODEL_TERMS),
        output_dir,
        HELD_OUT,
    )
    save_table(compute_prediction_errors(held_out), output_dir, FOLD_ERRORS)
    return held_out


def compute_prediction_errors(held_out: DataFrame) -> DataFrame:
    """Compute per-fold bias and RMSE on uncensored readings, and the predicted and actual censored shares."""
    error = col("cond_mean") - col("log_value")
    return held_out.groupBy("fold").agg(
        count("*").alias("n_rows"),
        avg(error).alias("bias"),
        sqrt(avg(error * error)).alias("rmse"),
        avg("prob_below").alias("predicted_censored_share"),
        avg(col("censored").cast("int")).alias("censored_share"),
    )


def _build_fit_table(spark: SparkSession, fits: Mapping[int, Fit]) -> DataFrame:
    rows = [
        (
            fold,
            *map(fit.terms([], RANGES).get, MODEL_TERMS),
            fit.status,
            fit.iterations,
            fit.unrest.unsettled,
        )
        for fold, fit in fits.items()
    ]
    return create_local_df(spark, rows, _FIT_SCHEMA).coalesce(1)


def _build_matern_process(terms: Mapping[str, float]) -> Matern:
    ranges = tuple(terms[name] for name in RANGES)
    return Matern(
        terms["variance"],
        ranges,
        terms["smoothness"],
        terms["nugget"],
        terms["intercept"],
        SPACE_TIME.axes,
    )


def _predict(
    target_df: DataFrame, train_df: DataFrame, models: Mapping[int, Matern]
) -> DataFrame:
    """Predict each target's distribution, conditional on ``y`` of the nearest training rows in its ``group``."""
    df = union_by_name(
        target_df.withColumn("loc", space_time()),
        train_df.select("group", space_time().alias("loc"), "y"),
    )
    df = materialize(df.withColumn("id", monotonically_increasing_id()))
    predictions = predict_missing_by_group(df, models).drop("group")
    return (
        df.where(col("y").isNull())
        .join(predictions, "id", "left")
        .drop("id", "loc", "y")
    )


def _normal_cdf(z: Column) -> Column:
    def cdf(values: pa.Array) -> pa.Array:
        erfc_values = np.vectorize(math.erfc, otypes=[float])(
            values.to_numpy(zero_copy_only=False) / -math.sqrt(2)
        )
        return pa.array(erfc_values / 2, from_pandas=True)

    return arrow_udf(cdf, "double")(z)
