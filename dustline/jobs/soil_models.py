"""Six spatial models of soil moisture, nitrogen and acidity, and the study that compares them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, sqrt, when

from dustline.jobs.diagnostics import (
    SUMMARY_SCHEMA,
    ModelRun,
    build_field_diagnostics,
    build_model_run,
)
from dustline.jobs.stages import run_stage
from dustline.operators.relational import union_by_name
from dustline.operators.sampling import mask_random
from dustline.operators.wide import melt_matrix
from dustline.runtime.scratch import materialize
from dustline.runtime.session import run_together
from dustline.sources.outputs import save_table
from dustline.sources.tables import (
    ACIDITY_TABLE,
    MOISTURE_TABLE,
    read_table,
    table_path,
)
from dustline.spatial import dense, frames, multivariate
from dustline.spatial.fit import fit_groups, fit_vecchia
from dustline.spatial.model import Fit, Settings

COORDINATE_COLUMNS = ("x_m", "y_m")
MOISTURE_COVARIATES = (
    "nitrate",
    "total_nitrogen",
    "ammonium",
    "carbon",
    "nitrous_oxide",
)
NITROGEN_OUTCOMES = ("nitrate", "ammonium")
NITROGEN_COVARIATES = ("moisture", "total_nitrogen", "carbon", "nitrous_oxide")
ASSAYS = tuple(f"assay_{number:02d}" for number in range(1, 19))

PLANE_RANGE = ("range_m",)

# x and y share one range parameter, and elevation has its own. The fit is initialized with 2 metres
# of elevation being roughly equivalent to 32 metres of horizontal distance.
TERRAIN_AXES = (0, 0, 1)
TERRAIN_RANGES = ("range_xy", "range_elevation")
TERRAIN_SCALES = (32.0, 2.0)

N_MASKED_OUTCOMES = 20
CENSORED_FRACTION = 0.1

STUDY = "soil_study"


def build_moisture_frame(samples: DataFrame) -> DataFrame:
    return frames.model_frame(
        samples,
        ["sample_id", "field_id"],
        "moisture",
        MOISTURE_COVARIATES,
        COORDINATE_COLUMNS,
    )


def build_nitrogen_frame(samples: DataFrame) -> DataFrame:
    return frames.multi_outcome_frame(
        samples,
        ["sample_id"],
        NITROGEN_OUTCOMES,
        NITROGEN_COVARIATES,
        COORDINATE_COLUMNS,
    )


def build_moisture_points(samples: DataFrame, observed_only: bool = True) -> DataFrame:
    points = build_moisture_frame(samples).withColumnRenamed("sample_id", "id")
    return points.filter(col("y").isNotNull()) if observed_only else points


def build_acidity_points(profiles: DataFrame) -> DataFrame:
    frame = frames.model_frame(
        profiles, ["sample_id"], "ph", ASSAYS, [*COORDINATE_COLUMNS, "elevation_m"]
    )
    return frame.withColumnRenamed("sample_id", "id").filter(col("y").isNotNull())


def _build_moisture_run(
    points: DataFrame, fit: Fit, completed: DataFrame | None = None
) -> ModelRun:
    return build_model_run(
        points,
        fit,
        {"moisture": fit.terms(MOISTURE_COVARIATES, PLANE_RANGE)},
        completed,
    )


def sparse_moisture(samples: DataFrame) -> ModelRun:
    """Fit a Vecchia model of moisture on five covariates, conditioning on each sample's ten nearest predecessors."""
    points = build_moisture_points(samples)
    return _build_moisture_run(points, fit_vecchia(points))


def _fit_moisture_with_imputation(
    points: DataFrame, flag_cols: list[Column | str]
) -> ModelRun:
    fits = fit_groups(points, impute=True)
    model = fits.only.require_model()
    estimates = {
        "coefficients": model.coefficients(),
        **model.matern_terms(PLANE_RANGE),
    }
    estimate_cols = (lit(value).alias(name) for name, value in estimates.items())
    completed = fits.completed.select(
        col("id").alias("sample_id"), *flag_cols, "y", *estimate_cols
    )
    return _build_moisture_run(points, fits.only, completed)


def moisture_with_missing(samples: DataFrame) -> ModelRun:
    """Fit the moisture model with twenty additional outcomes masked, and impute all missing outcomes."""
    masked = mask_random(
        build_moisture_points(samples, observed_only=False),
        "id",
        "y",
        N_MASKED_OUTCOMES,
    )
    points = materialize(masked.withColumn("missing", col("y").isNull()))
    return _fit_moisture_with_imputation(points, [col("missing").alias("imputed")])


def moisture_with_censored(samples: DataFrame) -> ModelRun:
    """Fit the moisture model with the lowest 10% of outcomes left-censored at a detection limit."""
    censored = frames.censor_at_quantile(
        build_moisture_points(samples, observed_only=False), CENSORED_FRACTION
    )
    points = censored.withColumn("limit", when(col("censored"), col("lod")))
    return _fit_moisture_with_imputation(points, ["censored", "lod"])


def evaluate_imputation(samples: DataFrame) -> DataFrame:
    """Compute the bias and RMSE of the two imputation models on their held-out outcomes.

    Each model is compared with a substitution baseline: the observed mean for missing outcomes, and
    the detection limit for censored ones.
    """
    results = run_together(
        samples.sparkSession,
        {
            "missing": lambda: moisture_with_missing(samples).result,
            "censored": lambda: moisture_with_censored(samples).result,
        },
    )
    observed_mean = results["missing"].filter(~col("imputed")).agg(avg("y")).first()[0]
    held_out = {
        "missing": results["missing"]
        .filter("imputed")
        .withColumn("substitution", lit(observed_mean)),
        "censored": results["censored"]
        .filter("censored")
        .withColumn("substitution", col("lod")),
    }
    predictions = (
        union_by_name(
            *(
                df.withColumn("hidden_as", lit(scenario))
                for scenario, df in held_out.items()
            )
        )
        .withColumnRenamed("y", "model")
        .unpivot(
            ["sample_id", "hidden_as"], ["model", "substitution"], "method", "guess"
        )
    )
    ground_truth = build_moisture_points(samples).select(
        col("id").alias("sample_id"), "y"
    )
    error = col("guess") - col("y")
    return (
        predictions.join(ground_truth, "sample_id")
        .groupBy("hidden_as", "method")
        .agg(
            count("*").alias("n_hidden"),
            avg(error).alias("bias"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def exact_moisture(samples: DataFrame) -> ModelRun:
    """Fit an exact (dense) moisture model to each field. The result has one row per field."""
    points = build_moisture_points(samples)
    fits = dense.fit_exact_by_group(
        points.withColumnRenamed("field_id", "group"), PLANE_RANGE
    )
    fits = materialize(fits.withColumnRenamed("group", "field_id"))
    coefficients = {
        name: col("coefficients")[k]
        for k, name in enumerate(["intercept", *MOISTURE_COVARIATES])
    }
    fitted = fits.filter(col("loglik").isNotNull()).withColumns(
        {**coefficients, "outcome": lit("moisture")}
    )
    summary = melt_matrix(
        fitted, ["field_id", "outcome"], name="term"
    ).withColumnRenamed("value", "estimate")
    return ModelRun(
        points, summary, build_field_diagnostics(fits), fits.drop("converged", "trace")
    )


def joint_nitrogen(samples: DataFrame) -> ModelRun:
    """Fit nitrate and ammonium jointly and estimate the cross-correlation of their spatial effects."""
    points = build_nitrogen_frame(samples).withColumnRenamed("sample_id", "id")
    joint = multivariate.fit_multivariate(points, NITROGEN_OUTCOMES)
    shared_terms = {"cross_correlation": joint.cross_correlation.item(0, 1)}
    terms = {
        name: joint.terms(k, NITROGEN_COVARIATES, PLANE_RANGE) | shared_terms
        for k, name in enumerate(NITROGEN_OUTCOMES)
    }
    return build_model_run(points, joint.fit, terms)


def scaled_acidity(profiles: DataFrame) -> ModelRun:
    """Fit an anisotropic model of pH on eighteen assays, with separate horizontal and elevation ranges."""
    points, (horizontal_scale, vertical_scale) = (
        build_acidity_points(profiles),
        TERRAIN_SCALES,
    )
    fit = fit_vecchia(
        points,
        Settings(axes=TERRAIN_AXES, stretch=(vertical_scale / horizontal_scale,)),
    )
    return build_model_run(points, fit, {"ph": fit.terms(ASSAYS, TERRAIN_RANGES)})


MODELS: dict[str, tuple[str, Callable[[DataFrame], ModelRun]]] = {
    "fit_vecchia": (MOISTURE_TABLE, sparse_moisture),
    "fit_impute_missing": (MOISTURE_TABLE, moisture_with_missing),
    "fit_impute_censored": (MOISTURE_TABLE, moisture_with_censored),
    "fit_exact_by_group": (MOISTURE_TABLE, exact_moisture),
    "fit_multivariate": (MOISTURE_TABLE, joint_nitrogen),
    "fit_scaled": (ACIDITY_TABLE, scaled_acidity),
}
_IMPUTATION_MODELS = ("fit_impute_missing", "fit_impute_censored")


def fit_model(spark: SparkSession, input_dir: str, name: str) -> ModelRun:
    """Fit the named model in ``MODELS`` to its input table."""
    table, fit_fn = MODELS[name]
    return fit_fn(read_table(spark, input_dir, table))


def run_soil_study(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Fit all six models and write the results to ``output_dir/soil_study``, unless it is up to date.

    Writes and returns ``summary``. Also writes ``fits``, with the dimensions and convergence diagnostics
    of each fit, and the observed and imputed outcomes of the two imputation models.
    """
    study_dir = f"{output_dir}/{STUDY}"

    def run_model(name: str) -> tuple[DataFrame, DataFrame]:
        run = fit_model(spark, input_dir, name)
        model_col = lit(name).alias("model")
        if name in _IMPUTATION_MODELS:
            save_table(run.result, study_dir, f"{name}_outcomes")
        _, n_covariates, n_coordinates = map(lit, frames.frame_dimensions(run.points))
        diagnostics = run.diagnostics.withColumns(
            {"n_covariates": n_covariates, "n_coordinates": n_coordinates}
        )
        return run.summary.select(model_col, "*"), diagnostics.select(model_col, "*")

    def fit_and_save_models() -> None:
        runs = run_together(spark, {name: partial(run_model, name) for name in MODELS})
        for name, tables in zip(("summary", "fits"), zip(*runs.values())):
            save_table(union_by_name(*tables).hint("rebalance"), study_dir, name)

    input_paths = [
        table_path(input_dir, name) for name in (MOISTURE_TABLE, ACIDITY_TABLE)
    ]
    run_stage(spark, output_dir, STUDY, input_paths, fit_and_save_models)
    return spark.read.schema(f"model string, {SUMMARY_SCHEMA}").parquet(
        f"{study_dir}/summary"
    )
