"""Helpers for starting checkpointed streaming queries and writing micro-batches idempotently.

Each micro-batch writes to a directory named after its batch ID, overwriting any output from a failed attempt.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dustline.runtime import files
from dustline.runtime.session import create_local_df, session_settings
from dustline.sources.outputs import save_table

_BATCH_PREFIX = "batch="

# State with one row per reading outgrows the heap, so use RocksDB with changelog checkpointing.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    store: str,
    process_batch: Callable[[DataFrame, int], object],
    *,
    mode: str = "append",
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. If it is unset, process all available data and stop.

    ``settings`` apply to the query unless the session has already configured them.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(stream_df.sparkSession, settings or {}):
        return writer.start(checkpointLocation=f"{store}/checkpoint")


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Write ``df`` to the table's partition for ``batch_id`` and return the stored rows."""
    return save_table(df, table_path, f"{_BATCH_PREFIX}{batch_id}")


def read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read all batches of an append-only table, including the ``batch`` partition column."""
    if not files.exists(spark, table_path):
        return create_local_df(spark, [], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").parquet(table_path)


def read_snapshot(
    spark: SparkSession,
    table_path: str,
    schema: StructType | str,
    before: int | None = None,
) -> DataFrame:
    """Read the latest committed batch of a table that stores a full snapshot per batch.

    Partially written snapshots are skipped. If ``before`` is set, only lower batch IDs are considered.
    """
    batch_ids = [
        int(name.removeprefix(_BATCH_PREFIX))
        for name in files.list_child_names(spark, table_path)
        if name.startswith(_BATCH_PREFIX)
    ]
    for batch_id in sorted(batch_ids, reverse=True):
        path = f"{table_path}/{_BATCH_PREFIX}{batch_id}"
        if (before is None or batch_id < before) and files.exists(
            spark, f"{path}/_SUCCESS"
        ):
            return spark.read.schema(schema).parquet(path)
    return create_local_df(spark, [], schema)
