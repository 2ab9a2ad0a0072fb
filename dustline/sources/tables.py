"""Readers for input tables, each stored as ``<name>.parquet`` in the input directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dustline.operators.harmonize import conform_feed_schema
from dustline.operators.relational import union_by_name
from dustline.schema import CSN, IMPROVE, NETWORKS, READINGS, feed_schema

FEED_TABLES = {CSN: "csn_feed", IMPROVE: "improve_feed"}
SITE_TABLES = {CSN: "csn_sites", IMPROVE: "improve_sites"}
PARAM_TABLE = "param_sheet"
ARCHIVE_TABLE = "archive_readings"
WORKBOOK_TABLE = "site_workbooks"
MOISTURE_TABLE = "soil_samples"
ACIDITY_TABLE = "soil_profiles"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the previous release of merged readings, which has not been deduplicated."""
    return spark.read.schema(READINGS).parquet(table_path(folder, ARCHIVE_TABLE))


def read_feeds(
    spark: SparkSession,
    folder: str,
    networks: Sequence[str] = NETWORKS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read the networks' raw feeds, conform them to a common schema and union them."""

    def read_feed(network: str) -> DataFrame:
        reader = spark.read.schema(feed_schema(network))
        return conform_feed_schema(
            reader.parquet(table_path(folder, FEED_TABLES[network])), network, keep
        )

    return union_by_name(*map(read_feed, networks))


def read_site_sheets(
    spark: SparkSession, folder: str, networks: Sequence[str] = NETWORKS
) -> DataFrame:
    """Read and union the networks' site sheets, adding a ``network`` column."""
    return union_by_name(
        *(
            read_table(spark, folder, SITE_TABLES[network]).withColumn(
                "network", lit(network)
            )
            for network in networks
        )
    )
