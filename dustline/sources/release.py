"""Read and write releases: Parquet tables of readings partitioned as ``aqs_param_code=<code>/fact_year=<year>``."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from dustline.functions import blank_to_null, year_of
from dustline.functions.text import NULL_PARTITION
from dustline.operators.filters import (
    NoRowsError,
    nullify_non_finite,
    require_non_empty,
)
from dustline.operators.relational import select_existing_columns
from dustline.runtime import files
from dustline.runtime.session import create_local_df, session_settings
from dustline.schema import MEASUREMENTS, PARTITION_KEY
from dustline.sources.outputs import table_to_replace

# Columns required to audit a single parameter-year partition.
SLICE_COLUMNS = (
    "site_code",
    "poc",
    "fact_date",
    "aqs_param_code",
    "fact_value",
    "mdl",
    "longitude",
    "latitude",
)

_CODE_PREFIX = "aqs_param_code="

_WRITE_SETTINGS = {
    # Opening a file costs more than writing 1 MB of rows, so avoid coalescing a small release into few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Each task sorts its rows by partition key, using about ten times their shuffle size in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def _write(readings: DataFrame, path: str, overwrite_mode: str) -> None:
    """Write partitioned Parquet, rebalancing to avoid small files and split large partitions across tasks."""
    output_df = nullify_non_finite(readings).withColumns(
        {
            "aqs_param_code": blank_to_null("aqs_param_code"),
            "fact_year": year_of("fact_date"),
        }
    )
    writer = output_df.hint("rebalance", *PARTITION_KEY).write.option(
        "partitionOverwriteMode", overwrite_mode
    )
    with session_settings(readings.sparkSession, _WRITE_SETTINGS):
        writer.parquet(path, mode="overwrite", partitionBy=PARTITION_KEY)


def write_measurements(readings: DataFrame, path: str) -> str:
    """Write the readings to the release at ``path`` and return the path.

    Dynamic partition overwrite replaces each parameter-year present in ``readings`` and leaves the
    others unchanged, so the write is idempotent and safe to retry after an interruption.
    """
    files.make_folder(readings.sparkSession, path)
    _write(readings, path, "dynamic")
    return path


def rebuild_release(readings: DataFrame, folder: str, name: str) -> str:
    """Overwrite the entire release ``name`` in ``folder`` with ``readings`` and return its path."""
    path = table_to_replace(readings.sparkSession, folder, name)
    _write(readings, path, "static")
    return path


def read_release(
    spark: SparkSession, path: str, schema: StructType = MEASUREMENTS
) -> DataFrame:
    """Read all rows of a release, restoring parameter code and year from the partition paths."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def require_release(spark: SparkSession, path: str) -> None:
    if not any(
        name.startswith(_CODE_PREFIX) for name in files.list_child_names(spark, path)
    ):
        raise NoRowsError(f"There is no release at {path}: it has no parameter folder.")


def open_release(
    spark: SparkSession, path: str, code: str | None = None, year: int | None = None
) -> DataFrame:
    """Read the measurement columns present in a release, optionally filtered by ``code`` and ``year``."""
    require_release(spark, path)
    df = select_existing_columns(
        read_release(spark, path), spark.read.parquet(path).columns
    )
    for column, value in zip(PARTITION_KEY, (code, year)):
        df = df if value is None else df.filter(col(column) == value)
    return df


def _code_folders(spark: SparkSession, path: str) -> dict[str, str]:
    return {
        unquote(name.removeprefix(_CODE_PREFIX)): f"{path}/{name}"
        for name in files.list_child_names(spark, path)
        if name.startswith(_CODE_PREFIX) and name != _CODE_PREFIX + NULL_PARTITION
    }


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows with a non-null parameter code. Raise ``NoRowsError`` if there are none."""
    if not _code_folders(spark, path):
        raise NoRowsError(f"The release at {path} has no parameter folder.")
    measurements = read_release(spark, path).filter(col("aqs_param_code").isNotNull())
    return require_non_empty(
        measurements, f"The release at {path} has no row with a parameter code."
    )


def read_partition(
    spark: SparkSession,
    path: str,
    code: str,
    year: int,
    columns: Sequence[str] = SLICE_COLUMNS,
) -> DataFrame:
    """Read one parameter-year partition without scanning others. Missing ``columns`` are omitted."""
    code_dir = _code_folders(spark, path).get(code)
    if code_dir is None or not files.list_child_names(
        spark, f"{code_dir}/fact_year={year}"
    ):
        return select_existing_columns(
            create_local_df(spark, [], MEASUREMENTS), columns
        )
    partition_df = spark.read.parquet(f"{code_dir}/fact_year={year}")
    return select_existing_columns(
        partition_df.withColumns({"aqs_param_code": lit(code), "fact_year": lit(year)}),
        columns,
    )
