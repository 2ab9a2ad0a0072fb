"""Pipeline that builds the dimensions, clean table and report from sheets and raw feeds."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dustline.jobs.dimensions import (
    Dimensions,
    dimensions_from_sheets,
    dimensions_from_workbooks,
    read_dimensions,
    write_dimensions,
)
from dustline.jobs.release_audit import compare_slice
from dustline.jobs.report import write_report
from dustline.jobs.stages import run_stage
from dustline.operators.audit import missing_coordinates
from dustline.operators.harmonize import FEED_COLUMNS, clean_measurements
from dustline.operators.lookups import Lookups
from dustline.operators.profile import PARAM_KEY
from dustline.operators.relational import join_null_safe
from dustline.sources import tables
from dustline.sources.feed_files import FeedFiles, read_feed
from dustline.sources.outputs import save_table
from dustline.sources.release import read_measurements, rebuild_release, require_release

DIMENSIONS = "dimensions"
MEASUREMENTS = "measurements"
QUARANTINE = "quarantine"
REPORT = "report"
COORDINATES = "missing_coordinates"
DUPLICATES = "duplicate_audit"

# A stage's input paths and the callable that runs it.
Stage = tuple[Sequence[str], Callable[[], object]]


@dataclass(frozen=True)
class PipelineResult:
    """The report's per-parameter summary and the names of the stages that ran."""

    summary: DataFrame
    stages_run: list[str]


def build_measurements(feed: DataFrame, lookups: Lookups, output_dir: str) -> str:
    """Clean the feed into the release ``output_dir/measurements``, and return its path."""
    return rebuild_release(clean_measurements(feed, lookups), output_dir, MEASUREMENTS)


def ingest_feed_files(
    spark: SparkSession, paths: str | list[str], output_dir: str
) -> FeedFiles:
    """Read downloaded feed files and write rejected lines to ``output_dir/quarantine``."""
    downloads = read_feed(spark, paths)
    save_table(downloads.rejected, output_dir, QUARANTINE)
    return downloads


def build_from_feed_files(
    spark: SparkSession, paths: str | list[str], lookups: Lookups, output_dir: str
) -> str:
    """Run :func:`build_measurements` on the pipe-delimited downloads of both networks."""
    accepted = ingest_feed_files(spark, paths, output_dir).accepted
    return build_measurements(accepted.select(*FEED_COLUMNS), lookups, output_dir)


def run_all_stages(
    spark: SparkSession, input_dir: str, output_dir: str
) -> PipelineResult:
    """Build or refresh the dimensions, clean table and report in ``output_dir``.

    Each stage reads the previous stage's stored output. After an interruption or an input change,
    only incomplete or affected stages are rerun.
    """
    sheets = [*tables.SITE_TABLES.values(), tables.PARAM_TABLE]
    feeds = tables.FEED_TABLES.values()
    stages = _build_stages(
        spark,
        output_dir,
        [tables.table_path(input_dir, name) for name in sheets],
        lambda: dimensions_from_sheets(spark, input_dir),
        [tables.table_path(input_dir, name) for name in feeds],
        lambda lookups: build_measurements(
            tables.read_feeds(spark, input_dir), lookups, output_dir
        ),
    )
    return _run_stages(spark, output_dir, stages)


def run_from_files(
    spark: SparkSession,
    site_workbooks: Mapping[str, str],
    param_workbook: str,
    downloads: str,
    output_dir: str,
    earlier_release: str | None = None,
) -> PipelineResult:
    """Run the :func:`run_all_stages` pipeline on the xlsx site and parameter workbooks and the feed downloads.

    Rejected lines are quarantined, and the summary also counts the readings that have coordinates. If
    ``earlier_release`` is given, its duplicates are compared with those in the new clean table.
    """
    measurements_path = f"{output_dir}/{MEASUREMENTS}"
    stages = _build_stages(
        spark,
        output_dir,
        [*site_workbooks.values(), param_workbook],
        lambda: dimensions_from_workbooks(spark, site_workbooks, param_workbook),
        [downloads],
        lambda lookups: build_from_feed_files(spark, downloads, lookups, output_dir),
    )

    def audit_coordinates() -> None:
        save_table(
            missing_coordinates(read_measurements(spark, measurements_path), PARAM_KEY),
            output_dir,
            COORDINATES,
        )

    def audit_duplicates() -> None:
        save_table(
            compare_slice(spark, earlier_release, measurements_path),
            output_dir,
            DUPLICATES,
        )

    stages[COORDINATES] = [measurements_path], audit_coordinates
    if earlier_release:
        require_release(spark, earlier_release)
        stages[DUPLICATES] = [earlier_release, measurements_path], audit_duplicates
    result = _run_stages(spark, output_dir, stages)
    n_located = (col("n_rows") - col("n_missing")).alias("n_located")
    located_counts = spark.read.parquet(f"{output_dir}/{COORDINATES}").select(
        *PARAM_KEY, n_located
    )
    return PipelineResult(
        join_null_safe(result.summary, located_counts, PARAM_KEY), result.stages_run
    )


def _build_stages(
    spark: SparkSession,
    output_dir: str,
    sheets: Sequence[str],
    clean_sheets: Callable[[], Dimensions],
    feeds: Sequence[str],
    clean_feeds: Callable[[Lookups], object],
) -> dict[str, Stage]:
    dimensions_path, measurements_path, report_path = (
        f"{output_dir}/{name}" for name in (DIMENSIONS, MEASUREMENTS, REPORT)
    )
    return {
        DIMENSIONS: (sheets, lambda: write_dimensions(clean_sheets(), dimensions_path)),
        MEASUREMENTS: (
            [dimensions_path, *feeds],
            lambda: clean_feeds(read_dimensions(spark, dimensions_path).lookups()),
        ),
        REPORT: (
            [measurements_path],
            lambda: write_report(
                read_measurements(spark, measurements_path), report_path
            ),
        ),
    }


def _run_stages(
    spark: SparkSession, output_dir: str, stages: Mapping[str, Stage]
) -> PipelineResult:
    stages_run = []
    for name, (input_paths, action) in stages.items():
        if run_stage(spark, output_dir, name, input_paths, action):
            stages_run.append(name)
    return PipelineResult(
        spark.read.parquet(f"{output_dir}/{REPORT}/summary_by_param"), stages_run
    )
