"""Data profiling queries for archive readings that have a parameter code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, map_from_arrays

from dustline.functions import year_of
from dustline.jobs.report import write_report
from dustline.operators import distributions, profile, sampling, wide
from dustline.operators.filters import (
    filter_coded_readings,
    filter_by_param_year,
    nullify_non_finite,
    drop_missing_keys,
)
from dustline.operators.quantiles import exact_quantiles
from dustline.runtime.scratch import materialize, scratch_folder
from dustline.schema import CHLORINE_CODE, CHLORINE_NAME, READINGS, STUDY_YEAR
from dustline.sources.outputs import save_table
from dustline.sources.tables import read_archive, read_feeds

QUANTILES = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}
SAMPLE_SIZE = 100


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_coded_readings(read_archive(spark, data_dir))


def exploratory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all report tables for the archive and return the per-element summary."""
    folder = f"{output_dir}/report" if output_dir else scratch_folder(spark, "report")
    return write_report(read_archive(spark, data_dir), folder)["digest"]


def summary_by_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings, sites, days, ranges, censored fraction and sampling interval per parameter."""
    return profile.summary_by_param(_load_readings(spark, data_dir))


def approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each parameter cheaply by approximating distinct counts and the median detection limit."""
    return profile.approx_summary(_load_readings(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per code and year to check the raw feeds before a build."""
    return profile.approx_feed_quantiles(read_feeds(spark, data_dir))


def prop_below_mdl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of readings below the detection limit by parameter, network and year."""
    with_year = _load_readings(spark, data_dir).withColumn(
        "fact_year", year_of("fact_date")
    )
    return profile.prop_below_mdl(with_year, ["param_name", "network", "fact_year"])


def median_mdl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median detection limit of each parameter that has one."""
    return profile.median_mdl(_load_readings(spark, data_dir))


def value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's mean, standard deviation and median detection limit."""
    return profile.value_stats(_load_readings(spark, data_dir))


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of each parameter's values, one row per probability."""
    by = ["param_name", "units"]
    quantiles = exact_quantiles(
        _load_readings(spark, data_dir), by, "fact_value", QUANTILES
    )
    quantile_map = map_from_arrays(lit(list(QUANTILES.values())), array(*QUANTILES))
    melted = quantiles.select(
        *by, "n_values", explode(quantile_map).alias("probability", "quantile_value")
    )
    return melted.select(*by, "probability", "n_values", "quantile_value")


def site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chlorine readings per site, sorted by descending count."""
    return profile.site_counts(_load_readings(spark, data_dir), CHLORINE_NAME)


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's monthly mean concentration."""
    return profile.monthly_means(_load_readings(spark, data_dir))


def sampling_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed sampling interval and longest gap per site and parameter."""
    return profile.sampling_interval(
        _load_readings(spark, data_dir), ["network", "site_code", "param_name"]
    )


def within_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings within one standard deviation of their parameter's mean."""
    filtered = profile.within_sd(_load_readings(spark, data_dir))
    return filtered.drop("aqs_param_code", "mdl", "longitude", "latitude")


def sample_per_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of readings for each parameter."""
    readings = drop_missing_keys(read_archive(spark, data_dir), "aqs_param_code")
    return sampling.sample_per_group(readings, ["aqs_param_code"], SAMPLE_SIZE)


def preview_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten chlorine readings of 2021."""
    chlorine = filter_by_param_year(
        read_archive(spark, data_dir), CHLORINE_CODE, STUDY_YEAR
    )
    return sampling.preview(nullify_non_finite(chlorine), READINGS.names)


def pivot_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per site and day, with a column for each studied element."""
    return wide.pivot_params(_load_readings(spark, data_dir))


def drop_constant_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the wide table without constant or all-null elements as ``varying_elements``; return column stats."""
    pivoted = materialize(pivot_params(spark, data_dir))
    stats = materialize(wide.screen_columns(pivoted))
    pruned = wide.drop_constant_columns(pivoted, stats)
    save_table(pruned, output_dir or scratch_folder(spark, "wide"), "varying_elements")
    return stats


def pairwise_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each element pair over the site-days where both are present."""
    return wide.pairwise_corr(pivot_params(spark, data_dir))


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's density estimate and median detection limit."""
    return distributions.density(_load_readings(spark, data_dir))


def density_zoomed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each parameter's readings within one standard deviation of its mean."""
    return distributions.density_within_sd(_load_readings(spark, data_dir))


def date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per parameter in 30-day bins to show sampling effort over time."""
    return distributions.date_histogram(_load_readings(spark, data_dir))


def site_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of chlorine reading counts per site to show how evenly sites are monitored."""
    return distributions.site_count_histogram(site_counts(spark, data_dir))
