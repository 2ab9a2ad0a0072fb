"""Streaming sources over directories of incoming Parquet files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dustline.operators.harmonize import conform_feed_schema
from dustline.operators.relational import union_by_name
from dustline.schema import READINGS, feed_schema


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def watch_feeds(
    spark: SparkSession,
    paths_by_network: Mapping[str, str],
    files_per_batch: int | None = None,
    extra_cols: Sequence[str] = ("delivered_at",),
) -> DataFrame:
    """Stream raw rows from each network's directory and union them on their shared columns."""
    return union_by_name(
        *(
            conform_feed_schema(
                _read_parquet_stream(
                    spark, path, feed_schema(network), files_per_batch
                ),
                network,
                extra_cols,
            )
            for network, path in paths_by_network.items()
        )
    )


def watch_readings(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream readings in the common schema from ``path``."""
    return _read_parquet_stream(spark, path, READINGS, files_per_batch)
