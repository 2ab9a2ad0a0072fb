"""Materialize intermediate results so they survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="dustline-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint only if its size is within ``limit_bytes``.

    Spark estimates an aggregate's size from its input, so it would shuffle an entire fact table
    before discovering that the other side is tiny. Tables over the limit use a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    return materialize_and_check_size(df, limit_bytes)[0]


def materialize_and_check_size(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> tuple[DataFrame, bool]:
    """Return the result of :func:`broadcast_if_small` and whether the broadcast hint was applied."""
    df = materialize(df)
    can_broadcast = estimate_size_bytes(df) <= limit_bytes
    return broadcast(df) if can_broadcast else df, can_broadcast


def estimate_size_bytes(df: DataFrame) -> int:
    """Conservatively estimate the size of a DataFrame of scalars, strings, structs and numeric arrays."""
    row_bytes = sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        lit(0).cast("long"),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return 16 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType):
        return 32 + 8 * coalesce(array_size(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    return lit(16)
