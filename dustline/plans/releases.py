"""Plans that build, write, refresh and read dimensions and releases."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lower, when, year

from dustline.jobs import build, dimensions, merge
from dustline.operators import audit
from dustline.operators.dimensions import clean_sites
from dustline.operators.harmonize import clean_measurements
from dustline.operators.relational import join_null_safe, union_by_name
from dustline.runtime.scratch import materialize, scratch_folder
from dustline.schema import CHLORINE_CODE, PARTITION_KEY, STUDY_YEAR
from dustline.sources import release, workbooks
from dustline.sources.outputs import save_table
from dustline.sources.tables import WORKBOOK_TABLE, read_archive, read_feeds, read_table

# Inclusive year range covered by the networks' latest download.
LATEST_PERIOD = (2020, 2024)

# Deliveries before this timestamp form the initial load; the rest are merged incrementally.
INITIAL_LOAD_CUTOFF = datetime(2022, 1, 1, tzinfo=UTC)


def read_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The rows of all site workbooks. Unusable ones are listed in ``rejected_workbooks``."""
    sheets = workbooks.read_workbooks(read_table(spark, data_dir, WORKBOOK_TABLE))
    save_table(
        sheets.rejected,
        output_dir or scratch_folder(spark, "workbooks"),
        "rejected_workbooks",
    )
    return sheets.rows.select(
        "workbook_id", "sheet_row", "network", *workbooks.SITE_HEADERS.values()
    )


def sites_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each network's site dimension from its workbooks and write it as gzip CSV."""
    output_dir = output_dir or scratch_folder(spark, "workbooks")
    raw_sites = read_workbooks(spark, data_dir, output_dir)
    sites = materialize(
        clean_sites(
            raw_sites, position=["workbook_id", "sheet_row"], keep=["workbook_id"]
        )
    )
    dimensions.write_site_dimensions(sites, f"{output_dir}/{build.DIMENSIONS}")
    return sites


def _store_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dimensions.Dimensions:
    folder = f"{output_dir}/{build.DIMENSIONS}"
    dimensions.write_dimensions(
        dimensions.dimensions_from_sheets(spark, data_dir), folder
    )
    return dimensions.read_dimensions(spark, folder)


def build_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three dimensions as gzip CSV, read them back and return the union of their entries."""
    dims = _store_dimensions(
        spark, data_dir, output_dir or scratch_folder(spark, "build")
    )
    sites = dims.sites.select(
        concat(lower("network"), lit("_sites")).alias("dimension"),
        col("site_id").alias("entry_id"),
        col("site_code").alias("code"),
        col("site_name").alias("label"),
        col("aqs_site_code").alias("aqs_code"),
        "state_code",
        "county",
        "latitude",
        "longitude",
    )
    params = dims.params.select(
        lit(dimensions.PARAMS).alias("dimension"),
        col("param_id").alias("entry_id"),
        col("param_code").alias("code"),
        col("param_name").alias("label"),
        col("aqs_param_code").alias("aqs_code"),
        "units",
    )
    return union_by_name(sites, params)


def store_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> str:
    """Write the dimensions, build the clean table from them and both feeds, and return its path."""
    output_dir = output_dir or scratch_folder(spark, "build")
    lookups = _store_dimensions(spark, data_dir, output_dir).lookups()
    return build.build_measurements(read_feeds(spark, data_dir), lookups, output_dir)


def store_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> str:
    """Write the archive as a release partitioned by parameter and year, and return its path."""
    output_dir = output_dir or scratch_folder(spark, "archive")
    return release.write_measurements(
        read_archive(spark, data_dir), f"{output_dir}/archive"
    )


def build_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge both feeds into one deduplicated table of element readings, write it and read it back."""
    return release.read_release(spark, store_clean_table(spark, data_dir, output_dir))


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the dimension, clean table and report stages, and return the per-parameter summary."""
    return build.run_all_stages(
        spark, data_dir, output_dir or scratch_folder(spark, "build")
    ).summary


def write_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive partitioned by parameter and year, and return per-partition statistics."""
    measurements = release.read_release(
        spark, store_archive(spark, data_dir, output_dir)
    )
    return audit.summarize_partitions(measurements)


def read_partition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive and read its 2021 chlorine partition without scanning other partitions."""
    path = store_archive(spark, data_dir, output_dir)
    return release.read_partition(spark, path, CHLORINE_CODE, STUDY_YEAR)


def read_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive and read back all readings with a non-null parameter code."""
    return release.read_measurements(spark, store_archive(spark, data_dir, output_dir))


def replace_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite archive partitions with the latest period's data, and return per-partition statistics."""
    path = store_archive(spark, data_dir, output_dir)
    feed = read_feeds(spark, data_dir).filter(year("fact_date").between(*LATEST_PERIOD))
    lookups = dimensions.dimensions_from_sheets(spark, data_dir).lookups()
    release.write_measurements(clean_measurements(feed, lookups), path)

    affected_partitions = merge.get_affected_partitions(feed, lookups).withColumn(
        "replaced", lit(True)
    )
    partition_stats = audit.summarize_partitions(release.read_release(spark, path))
    summary = join_null_safe(
        partition_stats, affected_partitions, PARTITION_KEY, "left"
    ).fillna({"replaced": False})
    return summary.select(
        *PARTITION_KEY, "replaced", "n_rows", "n_values", "min_value", "max_value"
    )


def merge_late_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pre-2022 deliveries, merge in later ones, and label each key with the loads that contained it."""
    target_dir = output_dir or scratch_folder(spark, "merge")
    lookups = dimensions.dimensions_from_sheets(spark, data_dir).lookups()
    feed = read_feeds(spark, data_dir, keep=["delivered_at"])
    is_initial_load = col("delivered_at") < INITIAL_LOAD_CUTOFF
    merge.merge_load(feed.filter(is_initial_load), lookups, target_dir, load=1)
    merge.merge_load(feed.filter(~is_initial_load), lookups, target_dir, load=2)
    seen_in = (
        when(col("last_load") == 1, "first")
        .when(col("first_load") == 2, "second")
        .otherwise("both")
    )
    return (
        merge.read_merged(spark, target_dir)
        .withColumn("seen_in", seen_in)
        .drop(*merge.LOAD_COLUMNS)
    )
