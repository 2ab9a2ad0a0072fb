"""Exploratory report: descriptive tables for a release, plus a per-element summary."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from dustline.operators import audit, distributions, profile, wide
from dustline.operators.distributions import filter_counts_within_sd
from dustline.operators.filters import filter_coded_readings, require_non_empty
from dustline.operators.relational import join_null_safe
from dustline.runtime import files
from dustline.runtime.scratch import materialize
from dustline.runtime.session import run_together
from dustline.schema import CHLORINE_NAME
from dustline.sources.outputs import save_table

log = logging.getLogger(__name__)

NO_CORRELATIONS_MESSAGE = (
    "Fewer than two parameters vary, so there is nothing to correlate."
)

_DIMENSIONS = ("fact_date", "site_code", "poc")


def write_report(
    release: DataFrame, output_dir: str, focus_param: str = CHLORINE_NAME
) -> dict[str, DataFrame]:
    """Write the report tables to ``output_dir`` and return the saved tables, keyed by name.

    Readings without a parameter code are excluded. Site counts are computed for ``focus_param`` only.

    Every table is derived from one of three aggregations of the release: marginal totals by day, site
    and instrument; value counts and detection limits; and the pivoted wide table.
    """
    spark = release.sparkSession
    readings = filter_coded_readings(release)
    group_cols = ["param_name"]
    aggregations = {
        "totals": lambda: materialize(profile.compute_marginals(readings, _DIMENSIONS)),
        "tally": lambda: distributions.get_value_counts_and_mdl(readings, group_cols),
        "correlations": lambda: materialize(
            wide.pairwise_corr(wide.pivot_params(readings))
        ),
    }
    marginals, (value_counts, limits), correlations = run_together(
        spark, aggregations
    ).values()
    require_non_empty(marginals, "No reading has a parameter code.")
    daily_totals, site_totals, poc_totals = (
        marginals.filter(col("margin") == name) for name in _DIMENSIONS
    )

    def build_value_stats() -> DataFrame:
        moments = join_null_safe(
            daily_totals.select(group_cols).distinct(),
            profile.moments_from_counts(value_counts),
            group_cols,
            "left",
        )
        return join_null_safe(moments, limits, group_cols, "left")

    def save_all(builders: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        def save(name: str) -> DataFrame:
            return save_table(builders[name](), output_dir, name)

        return run_together(spark, {name: partial(save, name) for name in builders})

    tables = save_all(
        {
            "poc_counts": lambda: poc_totals.groupBy(*audit.POC_KEY).agg(
                F.sum("n_obs").alias("n_obs")
            ),
            "summary_by_param": lambda: profile.summary_from_marginals(marginals),
            "value_stats": build_value_stats,
            "pairwise_corr": lambda: correlations,
            "date_histogram": lambda: distributions.date_histogram(
                daily_totals, weight="n_obs"
            ),
            "monthly_means": lambda: profile.monthly_means_from_daily(daily_totals),
            "site_counts": lambda: profile.site_counts(
                site_totals, focus_param, weight="n_obs"
            ),
            "density": lambda: distributions.density_from_counts(
                value_counts, limits, group_cols
            ),
        }
    )
    stats = tables["value_stats"]
    tables |= save_all(
        {
            "density_zoomed": lambda: distributions.density_from_counts(
                filter_counts_within_sd(value_counts, stats, group_cols),
                stats,
                group_cols,
            ),
            "poc_usage": lambda: audit.poc_usage(tables["poc_counts"]),
            "multi_poc_params": lambda: audit.multi_poc_params(tables["poc_counts"]),
            "site_count_histogram": lambda: distributions.site_count_histogram(
                tables["site_counts"]
            ),
            "digest": lambda: _build_element_summary(tables),
        }
    )
    if tables["pairwise_corr"].isEmpty():
        log.warning(NO_CORRELATIONS_MESSAGE)
        files.write_bytes(
            spark,
            f"{output_dir}/pairwise_corr/_NOTICE.txt",
            NO_CORRELATIONS_MESSAGE.encode(),
        )
    return tables


def _build_element_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one summary row per element, derived from the saved tables so it stays consistent with them."""
    date_ranges = (
        tables["summary_by_param"]
        .groupBy("param_name")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    poc_stats = (
        tables["poc_counts"]
        .groupBy("param_name")
        .agg(
            F.sum("n_obs").alias("n_obs"), count_distinct(struct("poc")).alias("n_pocs")
        )
    )
    month_counts = (
        tables["monthly_means"]
        .groupBy("param_name")
        .agg(count("year_month").alias("n_months"))
    )
    max_correlations = (
        tables["pairwise_corr"]
        .filter(col("var1") != col("var2"))
        .groupBy(col("var1").alias("param_name"))
        .agg(F.max("correlation").alias("max_correlation"))
    )
    summary = poc_stats
    for stats in (date_ranges, month_counts, tables["value_stats"], max_correlations):
        summary = summary.join(stats, "param_name", "left")
    return summary
