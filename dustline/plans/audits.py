"""Data quality audits of the archive, the raw feeds and the clean table."""

from pyspark.sql import DataFrame, SparkSession

from dustline.functions import year_of
from dustline.jobs import release_audit
from dustline.operators import audit
from dustline.operators.filters import filter_coded_readings, nullify_non_finite
from dustline.operators.harmonize import normalize_feed
from dustline.operators.lookups import join_params, site_coordinates
from dustline.operators.sampling import preview
from dustline.plans.cleaning import clean_sites, collapse_replicates, param_lookups
from dustline.plans.releases import store_archive, store_clean_table
from dustline.runtime.scratch import broadcast_if_small, scratch_folder
from dustline.runtime.session import run_together
from dustline.schema import (
    CHLORINE_CODE,
    MEASUREMENT_KEY,
    MEASUREMENTS,
    PARTITION_KEY,
    READINGS,
    STUDY_YEAR,
)
from dustline.sources.outputs import save_table
from dustline.sources.release import read_partition, write_measurements
from dustline.sources.tables import read_archive, read_feeds


def _read_archive_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_non_finite(read_archive(spark, data_dir)).withColumn(
        "fact_year", year_of("fact_date")
    )


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicates in the archive by parameter and year."""
    return audit.summarize_duplicates(
        _read_archive_with_year(spark, data_dir), by=PARTITION_KEY
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's duplicate keys with their distinct value counts."""
    return audit.find_duplicate_keys(_read_archive_with_year(spark, data_dir))


def compare_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive and a new build, then audit the 2021 chlorine readings in both."""
    write_tasks = {
        "old_path": lambda: store_archive(spark, data_dir, output_dir),
        "new_path": lambda: store_clean_table(spark, data_dir, output_dir),
    }
    return release_audit.compare_slice(spark, **run_together(spark, write_tasks))


def audit_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive before and after collapsing replicates, then audit both releases."""
    output_dir = output_dir or scratch_folder(spark, "audit")
    collapsed = collapse_replicates(spark, data_dir).select(READINGS.names)
    write_tasks = {
        "old_path": lambda: store_archive(spark, data_dir, output_dir),
        "new_path": lambda: write_measurements(collapsed, f"{output_dir}/collapsed"),
    }
    return release_audit.audit_releases(
        spark, output_dir=output_dir, **run_together(spark, write_tasks)
    )


def poc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive readings by parameter and instrument (POC)."""
    return audit.poc_counts(filter_coded_readings(read_archive(spark, data_dir)))


def poc_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instruments that report each parameter."""
    return audit.poc_usage(poc_counts(spark, data_dir))


def multi_poc_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per instrument for parameters with multiple instruments."""
    return audit.multi_poc_params(poc_counts(spark, data_dir))


def single_reading_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of site-days that already have exactly one reading of a parameter."""
    return audit.single_reading_share(read_archive(spark, data_dir))


def colocated_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the information lost by keeping only the lowest-numbered instrument, per parameter and units."""
    return audit.colocated_agreement(_read_archive_with_year(spark, data_dir))


def missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of archive readings with missing coordinates, per parameter and year."""
    return audit.missing_coordinates(
        filter_coded_readings(_read_archive_with_year(spark, data_dir)),
        by=PARTITION_KEY,
    )


def chlorine_year_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the clean table and count its 2021 chlorine readings with missing coordinates.

    Also saves the first ten readings of that partition as ``chlorine_preview``.
    """
    output_dir = output_dir or scratch_folder(spark, "build")
    path = store_clean_table(spark, data_dir, output_dir)
    chlorine = read_partition(
        spark, path, CHLORINE_CODE, STUDY_YEAR, MEASUREMENTS.names
    )
    save_table(preview(chlorine, MEASUREMENT_KEY), output_dir, "chlorine_preview")
    return audit.missing_coordinates(chlorine)


def site_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each site in the raw feeds matches the site sheets, with its row count."""
    sites = broadcast_if_small(site_coordinates(clean_sites(spark, data_dir)))
    return audit.site_match_audit(read_feeds(spark, data_dir), sites)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows removed by each cleaning rule, per network and year."""
    params = broadcast_if_small(param_lookups(spark, data_dir))
    return audit.cleaning_funnel(read_feeds(spark, data_dir), params)


def release_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site-days added or removed between the archive and a new build, per parameter and year."""
    params = broadcast_if_small(param_lookups(spark, data_dir))
    # Cleaning never drops a site-day of a listed parameter, so the feeds have the same coverage as the build.
    new_readings = join_params(normalize_feed(read_feeds(spark, data_dir)), params)
    return audit.release_coverage(read_archive(spark, data_dir), new_readings)
