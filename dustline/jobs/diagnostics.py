"""Summary and diagnostics tables for model fits: estimates, sample sizes, iterations and convergence."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from dustline.operators.relational import join_null_safe, union_by_name
from dustline.runtime.session import create_local_df, run_together
from dustline.sources.outputs import save_table
from dustline.spatial.model import CONVERGED, NOT_CONVERGED, UNFITTED, Fit, FitError

SUMMARY_SCHEMA = "field_id long, outcome string, term string, estimate double"
_DIAGNOSTICS_SCHEMA = (
    "field_id long, n_rows long, n_imputed long, status string, rounds int, loglik double, "
    "loglik_trace array<double>, n_unsettled long"
)


@dataclass(frozen=True)
class ModelRun:
    """A model's input, long-format estimates, fit diagnostics and optional per-sample or per-field result."""

    points: DataFrame
    summary: DataFrame
    diagnostics: DataFrame
    result: DataFrame | None = None


def build_model_run(
    points: DataFrame,
    fit: Fit,
    terms: Mapping[str, Mapping[str, float | None]],
    result: DataFrame | None = None,
) -> ModelRun:
    """Build a :class:`ModelRun` for a fit pooled across all fields, with ``terms`` keyed by outcome."""
    return ModelRun(
        points,
        build_model_summary(points.sparkSession, terms),
        build_fit_diagnostics(points.sparkSession, fit),
        result,
    )


def build_model_summary(
    spark: SparkSession, terms: Mapping[str, Mapping[str, float | None]]
) -> DataFrame:
    """Return one row per outcome and term for a model pooled across all fields."""
    rows = [
        (None, outcome, *item)
        for outcome, estimates in terms.items()
        for item in estimates.items()
    ]
    return create_local_df(spark, rows, SUMMARY_SCHEMA)


def save_run(run: ModelRun, output_dir: str, name: str) -> ModelRun:
    """Save the estimates, with their fit's status and iteration count, as ``<name>_estimates``."""
    convergence = run.diagnostics.select("field_id", "status", "rounds", "n_unsettled")
    save_table(
        join_null_safe(convergence, run.summary, ["field_id"], "left"),
        output_dir,
        f"{name}_estimates",
    )
    return run


def fit_and_diagnose_models(
    spark: SparkSession, models: Mapping[str, Callable[[], ModelRun]], output_dir: str
) -> DataFrame:
    """Fit and save the models concurrently, then write and return diagnostics. Failed fits are marked ``unfitted``."""

    def try_fit_model(name: str) -> DataFrame:
        try:
            diagnostics = save_run(models[name](), output_dir, name).diagnostics
        except FitError as error:
            diagnostics = build_fit_diagnostics(spark, error.fit)
        return diagnostics.select(lit(name).alias("model"), "*")

    diagnostics_by_model = run_together(
        spark, {name: partial(try_fit_model, name) for name in models}
    )
    return save_table(
        union_by_name(*diagnostics_by_model.values()).hint("rebalance"),
        output_dir,
        "diagnostics",
    )


def build_fit_diagnostics(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return a single diagnostics row for a fit pooled across all fields."""
    convergence = (
        (None, None, None)
        if fit.model is None
        else (fit.loglik, fit.trace, fit.unrest.unsettled)
    )
    row = (
        None,
        fit.n_samples,
        fit.n_samples - fit.n_observed,
        fit.status,
        fit.iterations,
        *convergence,
    )
    return create_local_df(spark, [row], _DIAGNOSTICS_SCHEMA)


def build_field_diagnostics(fits: DataFrame) -> DataFrame:
    """Return diagnostics per ``field_id`` from the output of :func:`dustline.spatial.dense.fit_exact_by_group`."""
    status = when(col("loglik").isNull(), UNFITTED).when(col("converged"), CONVERGED)
    return fits.select(
        "field_id",
        col("n_samples").alias("n_rows"),
        lit(0).cast("long").alias("n_imputed"),
        status.otherwise(NOT_CONVERGED).alias("status"),
        coalesce(array_size("trace"), lit(0)).alias("rounds"),
        "loglik",
        col("trace").alias("loglik_trace"),
        when(col("loglik").isNotNull(), 0).cast("long").alias("n_unsettled"),
    )
