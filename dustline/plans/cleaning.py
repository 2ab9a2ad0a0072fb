"""Queries for each cleaning step, from the sheets and raw feeds to deduplicated readings."""

from pyspark.sql import DataFrame, SparkSession

from dustline.functions import year_of
from dustline.operators import dimensions, harmonize, lookups, replicates
from dustline.operators.filters import nullify_non_finite
from dustline.schema import CSN, IMPROVE, MEASUREMENTS
from dustline.sources.tables import (
    PARAM_TABLE,
    read_archive,
    read_feeds,
    read_site_sheets,
    read_table,
)


def parse_site_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site version's start and end dates and derive the recency date used to rank versions."""
    return dimensions.parse_site_dates(read_site_sheets(spark, data_dir)).select(
        "network",
        "sheet_row",
        "start_date",
        "end_date",
        "data_start_date",
        "data_end_date",
        "recency_date",
    )


def clean_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each site in both networks."""
    return dimensions.clean_sites(read_site_sheets(spark, data_dir))


def clean_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid parameters, deduplicated by code pair."""
    return dimensions.clean_params(read_table(spark, data_dir, PARAM_TABLE))


def site_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three lookups from padded site code to coordinates."""
    return lookups.site_lookups(clean_sites(spark, data_dir))


def param_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's codes for the studied elements, with the crosswalk between them."""
    return lookups.param_lookups(clean_params(spark, data_dir))


def scrub_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad site codes and remove exact duplicates and sentinel values from both raw feeds."""
    return harmonize.scrub_feed(read_feeds(spark, data_dir))


def _harmonize_network(spark: SparkSession, data_dir: str, network: str) -> DataFrame:
    sites = dimensions.clean_sites(read_site_sheets(spark, data_dir, [network]))
    lookup_tables = lookups.build_lookups(sites, clean_params(spark, data_dir))
    return harmonize.harmonize(read_feeds(spark, data_dir, [network]), lookup_tables)


def harmonize_csn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSN feed to the common schema, looking up coordinates by site code or alias."""
    return _harmonize_network(spark, data_dir, CSN)


def harmonize_improve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the IMPROVE feed to the common schema, mapping its parameter codes to the shared codes."""
    return _harmonize_network(spark, data_dir, IMPROVE)


def lowest_poc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive readings from the lowest-numbered instrument (POC) for each site and day."""
    return replicates.filter_lowest_poc(
        nullify_non_finite(read_archive(spark, data_dir))
    )


def collapse_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the archive to one averaged reading per site, day, parameter, units and network."""
    collapsed = replicates.collapse_replicates(
        nullify_non_finite(read_archive(spark, data_dir))
    )
    with_year = collapsed.withColumn("fact_year", year_of("fact_date"))
    return with_year.select(*MEASUREMENTS.names, "n_replicates")
