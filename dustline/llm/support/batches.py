"""Helpers for running NumPy code over a DataFrame in bounded-size Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dustline.llm.support.arrays import sizes_to_offsets, run_offsets
from dustline.runtime.memory import release_memory
from dustline.runtime.session import ship_library

CHUNK_BYTES = 1 << 20

# Keep batches small: each is copied several times off-heap when it is sent to the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Columns = dict[str, np.ndarray | pa.Array | list]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Return a hash key that distinguishes documents with null or duplicate ids. Identical rows share a key."""
    return xxhash64("doc_id", text_or_empty())


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return np.asarray(batch[name])


def configure_session(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size, unless one is already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column dicts, casting its output to ``schema``."""
    configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices that exceed ``chunk_bytes`` by at most one text. Texts are never split."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(byte_offsets // chunk_bytes).tolist())
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the rows of ``df`` in chunks, replacing null ``text`` with an empty string."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in chunks(batch["text"], chunk_bytes):
                yield func(batch[chunk])

    return map_batches(
        df.withColumn("text", text_or_empty()), process_partition, schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` in chunks, replacing null texts with empty strings."""
    configure_session(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.string()).fill_null("")
            yield pa.concat_arrays(
                [func(texts[chunk]) for chunk in chunks(texts, chunk_bytes)]
            )
        release_memory()

    return arrow_udf(run, return_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func(rows, group_offsets)`` to batches of complete groups.

    This avoids a Python call per small group. Keys must be integers, and the caller must bound the group size.
    """

    def get_group_offsets(rows: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(column_to_numpy(rows, key) for key in keys))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            rows = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            group_starts = get_group_offsets(rows)[:-1]
            if len(group_starts) > 1:
                yield func(rows[: group_starts[-1]], group_starts)
            pending_group = rows[group_starts[-1] :]
        if pending_group is not None:
            yield func(pending_group, get_group_offsets(pending_group))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )
