"""Command-line interface. Run with ``python -m dustline <command> ...`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dustline.jobs import build, dimensions, release_audit, report
from dustline.jobs.air_models import fit_by_param_year
from dustline.operators.audit import summarize_partitions
from dustline.plans import audits, cleaning, models, profiles, releases
from dustline.runtime.session import build_session
from dustline.schema import CSN, IMPROVE
from dustline.sources.outputs import save_table
from dustline.sources.release import read_measurements, read_release
from dustline.spatial.frames import censored_air_frame


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in :mod:`dustline.plans`, keyed by name."""
    return {
        name: function
        for module in (cleaning, releases, audits, profiles, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def run_build(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Build or resume the dimensions, clean table and report from a directory of input tables."""
    return build.run_all_stages(spark, input_dir, output_dir).summary


def run_from_files(
    spark: SparkSession,
    csn_xlsx: str,
    improve_xlsx: str,
    params_xlsx: str,
    downloads: str,
    output_dir: str,
    earlier_release: str | None = None,
) -> DataFrame:
    """Build or resume the dimensions, clean table, duplicate audit and report from the networks' source files."""
    site_workbooks = {CSN: csn_xlsx, IMPROVE: improve_xlsx}
    return build.run_from_files(
        spark, site_workbooks, params_xlsx, downloads, output_dir, earlier_release
    ).summary


def run_audit(
    spark: SparkSession,
    old_release: str,
    new_release: str,
    output_dir: str,
    code: str | None = None,
    year: str | None = None,
) -> DataFrame:
    """Audit two stored releases for duplicates and key changes."""
    return release_audit.audit_releases(
        spark, old_release, new_release, output_dir, code, year and int(year)
    )


def run_dimensions(
    spark: SparkSession,
    csn_xlsx: str,
    improve_xlsx: str,
    params_xlsx: str,
    output_dir: str,
) -> DataFrame:
    """Build the three dimensions from the networks' workbooks."""
    dimension_tables = dimensions.dimensions_from_workbooks(
        spark, {CSN: csn_xlsx, IMPROVE: improve_xlsx}, params_xlsx
    )
    dimensions.write_dimensions(dimension_tables, f"{output_dir}/{build.DIMENSIONS}")
    return dimension_tables.sites.groupBy("network").count()


def run_ingest(spark: SparkSession, downloads: str, output_dir: str) -> DataFrame:
    """Build the clean table from pipe-delimited downloads and the dimensions in the output directory."""
    lookups = dimensions.read_dimensions(
        spark, f"{output_dir}/{build.DIMENSIONS}"
    ).lookups()
    release_path = build.build_from_feed_files(spark, downloads, lookups, output_dir)
    return summarize_partitions(read_release(spark, release_path))


def run_report(spark: SparkSession, release: str, output_dir: str) -> DataFrame:
    """Write the exploratory report of a stored release."""
    readings = read_measurements(spark, release)
    return report.write_report(readings, f"{output_dir}/{build.REPORT}")["digest"]


def run_fit_elements(spark: SparkSession, release: str, output_dir: str) -> DataFrame:
    """Fit or resume fitting the censored model for each element and year in a stored release."""
    return fit_by_param_year(
        censored_air_frame(read_measurements(spark, release)), output_dir
    )


def run_soil_study(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Fit the six soil models, unless the study is up to date."""
    return models.soil_model_study(spark, input_dir, output_dir)


def run_query(
    spark: SparkSession, query: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Run a predefined query and save the result under the query name, alongside any other outputs."""
    query_fn = get_queries()[query]
    output_args = (
        [output_dir] if "output_dir" in inspect.signature(query_fn).parameters else []
    )
    return save_table(query_fn(spark, input_dir, *output_args), output_dir, query)


COMMANDS = {
    "build": run_build,
    "from-files": run_from_files,
    "audit": run_audit,
    "dimensions": run_dimensions,
    "ingest": run_ingest,
    "report": run_report,
    "fit-elements": run_fit_elements,
    "soil-study": run_soil_study,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dustline")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            is_optional = parameter.default is None
            arg_name = (
                f"--{parameter.name.replace('_', '-')}"
                if is_optional
                else parameter.name
            )
            subparser.add_argument(
                arg_name, choices=get_queries() if arg_name == "query" else None
            )
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dustline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    COMMANDS[options.pop("command")](spark, **options).show(truncate=False)
