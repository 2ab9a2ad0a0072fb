"""Build, write and read the site and parameter dimension tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dustline.operators.dimensions import clean_params, clean_sites
from dustline.operators.lookups import Lookups, build_lookups
from dustline.operators.relational import union_by_name
from dustline.runtime.session import run_together
from dustline.schema import PARAM_DIMENSION, SITE_DIMENSION
from dustline.sources.dimension_csv import read_dimension_csv, write_dimension_csv
from dustline.sources.tables import (
    PARAM_TABLE,
    SITE_TABLES,
    read_site_sheets,
    read_table,
)
from dustline.sources.workbooks import (
    PARAM_HEADERS,
    SITE_HEADERS,
    read_workbooks,
    scan_workbooks,
)

PARAMS = "params"


@dataclass(frozen=True)
class Dimensions:
    """The site dimension for all networks, labelled by ``network``, and the parameter dimension."""

    sites: DataFrame
    params: DataFrame

    def lookups(self) -> Lookups:
        return build_lookups(self.sites, self.params)


def dimensions_from_sheets(spark: SparkSession, input_dir: str) -> Dimensions:
    """Build the dimensions from the site and parameter sheets in ``input_dir``."""
    return Dimensions(
        clean_sites(read_site_sheets(spark, input_dir)),
        clean_params(read_table(spark, input_dir, PARAM_TABLE)),
    )


def dimensions_from_workbooks(
    spark: SparkSession, site_paths: Mapping[str, str], param_path: str
) -> Dimensions:
    """Build the dimensions from each network's site workbooks and the parameter workbook.

    Raises ``ValueError`` if any workbook is rejected.
    """

    def read_sheet_rows(path: str, headers: Mapping[str, str]) -> DataFrame:
        sheets = read_workbooks(scan_workbooks(spark, path), headers)
        if rejected := sheets.rejected.first():
            raise ValueError(f"Cannot use {rejected.workbook_path}: {rejected.reason}")
        return sheets.rows

    site_rows = union_by_name(
        *(
            read_sheet_rows(path, SITE_HEADERS).withColumn("network", lit(network))
            for network, path in site_paths.items()
        )
    )
    return Dimensions(
        clean_sites(site_rows, position=["workbook_path", "sheet_row"]),
        clean_params(read_sheet_rows(param_path, PARAM_HEADERS)),
    )


def _build_site_writers(
    sites: DataFrame, output_dir: str
) -> dict[str, Callable[[], str]]:
    return {
        name: partial(
            write_dimension_csv,
            sites.filter(col("network") == network).select(SITE_DIMENSION.names),
            output_dir,
            name,
        )
        for network, name in SITE_TABLES.items()
    }


def write_site_dimensions(sites: DataFrame, output_dir: str) -> dict[str, str]:
    """Write one site dimension per network and return the paths, keyed by table name."""
    return run_together(sites.sparkSession, _build_site_writers(sites, output_dir))


def write_dimensions(dimensions: Dimensions, output_dir: str) -> dict[str, str]:
    """Write all three dimensions and return the paths, keyed by table name."""
    writers = _build_site_writers(dimensions.sites, output_dir)
    writers[PARAMS] = partial(
        write_dimension_csv, dimensions.params, output_dir, PARAMS
    )
    return run_together(dimensions.sites.sparkSession, writers)


def read_dimensions(spark: SparkSession, dimensions_dir: str) -> Dimensions:
    """Read the dimensions that :func:`write_dimensions` wrote to ``dimensions_dir``."""
    site_dfs = [
        read_dimension_csv(
            spark, f"{dimensions_dir}/{name}", SITE_DIMENSION
        ).withColumn("network", lit(network))
        for network, name in SITE_TABLES.items()
    ]
    return Dimensions(
        union_by_name(*site_dfs),
        read_dimension_csv(spark, f"{dimensions_dir}/{PARAMS}", PARAM_DIMENSION),
    )
