"""Distributed block Cholesky likelihood sums for patches whose covariance matrix is too large for one task.

The matrix is stored as a DataFrame of square blocks, bordered by the model matrix. Each factorisation
step uses a few joins to eliminate one block column across all patches. After the last step, the
remaining border block gives the whitened cross-products. Each task holds only a few blocks, but the
total cost is inherently cubic in the patch size.
"""

import io
import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, broadcast, col, explode, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema

from dustline.runtime.scratch import materialize
from dustline.runtime.session import create_local_df
from dustline.spatial.kernels.arrays import column_to_matrix
from dustline.spatial.kernels.covariance import Covariance
from dustline.spatial.kernels.sums import Sums
from dustline.spatial.tiles import to_struct_type

# Block row index of the model matrix, chosen to sort after all other rows.
_BORDER_INDEX = 2**31 - 1
_BLOCK_SCHEMA = "patch long, i int, j int, block binary, logdet double"


def blocked_sums(
    locations: DataFrame,
    covariances: Mapping[int, Covariance],
    sizes: Mapping[int, int],
    block_size: int,
) -> dict[int, Sums]:
    """Compute the likelihood sums per ``patch`` from its ``loc``, ``repeats`` and ``means`` columns."""
    strip_counts = {
        patch: math.ceil(size / block_size) for patch, size in sizes.items()
    }
    parallelism = locations.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, sum(count**2 for count in strip_counts.values()) // 8
    )

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "patch", "i", "j")

    corners = [
        (patch, _BORDER_INDEX, _BORDER_INDEX, _encode(np.zeros((1, 1))), None)
        for patch in sizes
    ]
    blocks = _map_blocks(
        repartition_by_block(_pair_block_locations(locations, strip_counts)),
        partial(_covariance_block, covariances),
    )
    blocks = materialize(
        blocks.unionByName(
            create_local_df(locations.sparkSession, corners, _BLOCK_SCHEMA)
        )
    )
    logdets = dict.fromkeys(sizes, 0.0)
    # Hint sort-merge joins to prevent broadcasting: there are few blocks, but each one is large.
    for step in range(max(strip_counts.values())):
        block_column = blocks.where(col("j") == step).drop("logdet")
        pivots = _map_blocks(block_column.where(col("i") == step), _invert_factor)
        pivots = pivots.select("patch", col("block").alias("pivot"), "logdet")
        below_diagonal = block_column.where(col("i") > step).join(
            pivots.hint("merge"), "patch"
        )
        panel = materialize(
            _map_blocks(repartition_by_block(below_diagonal), _scale_by_pivot)
        )
        for patch, logdet in (
            panel.where(col("i") == _BORDER_INDEX).select("patch", "logdet").collect()
        ):
            logdets[patch] += logdet

        trailing = blocks.where(col("j") > step)
        for side, index in (("left", "i"), ("right", "j")):
            factors = panel.select(
                "patch", col("i").alias(index), col("block").alias(side)
            )
            join_keys = ["patch", index]
            trailing = trailing.repartition(num_partitions, *join_keys).join(
                factors.hint("merge"), join_keys, "left"
            )
        blocks = materialize(_map_blocks(trailing, _eliminate))

    return {
        corner.patch: Sums.without_slopes(
            sizes[corner.patch], logdets[corner.patch], -_decode(corner.block)
        )
        for corner in blocks.collect()
    }


def _pair_block_locations(
    locations: DataFrame, strip_counts: Mapping[int, int]
) -> DataFrame:
    """Return the row and column locations for each block on or below the diagonal."""

    def encode_strip(table: pa.Table) -> pa.Table:
        values = np.hstack(
            [column_to_matrix(table, name) for name in ("loc", "repeats", "means")]
        )
        encoded = pa.array([_encode(values.T)])
        return (
            table.select(["patch", "j", "strips"])
            .slice(0, 1)
            .append_column("right", encoded)
        )

    counts_df = broadcast(
        create_local_df(
            locations.sparkSession, strip_counts.items(), "patch long, strips int"
        )
    )
    strips = materialize(
        locations.join(counts_df, "patch")
        .withColumn("j", pmod(F.hash("loc"), "strips"))
        .groupBy("patch", "j")
        .applyInArrow(encode_strip, "patch long, j int, strips int, right binary")
    )
    block_rows = array_append(sequence("j", col("strips") - 1), _BORDER_INDEX)
    left_strips = strips.select(
        "patch", col("j").alias("i"), col("right").alias("left")
    )
    pairs = strips.withColumn("i", explode(block_rows)).join(
        left_strips.hint("merge"), ["patch", "i"], "left"
    )
    return pairs.where(col("left").isNotNull() | (col("i") == _BORDER_INDEX))


def _map_blocks(blocks: DataFrame, func: Callable[[dict], dict]) -> DataFrame:
    """Apply ``func`` to each block record and merge the returned fields into it."""
    schema = to_arrow_schema(to_struct_type(_BLOCK_SCHEMA))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([cell | func(cell)], schema)

    return blocks.mapInArrow(map_batches, _BLOCK_SCHEMA)


def _covariance_block(covariances: Mapping[int, Covariance], cell: dict) -> dict:
    covariance = covariances[cell["patch"]]
    num_axes = len(covariance.family.axes)
    right = _decode(cell["right"])
    if cell["i"] == _BORDER_INDEX:
        return {"block": _encode(right[num_axes + 1 :])}
    block = covariance.between(
        _decode(cell["left"])[:num_axes, :, None] - right[:num_axes, None]
    )[0]
    if cell["i"] == cell["j"]:
        np.fill_diagonal(
            block, covariance.terms.sill + covariance.terms.nugget / right[num_axes]
        )
    return {"block": _encode(block)}


def _invert_factor(cell: dict) -> dict:
    factor = np.linalg.cholesky(_decode(cell["block"]))
    return {
        "block": _encode(np.linalg.inv(factor)),
        "logdet": 2 * float(np.log(np.diag(factor)).sum()),
    }


def _scale_by_pivot(cell: dict) -> dict:
    return {"block": _encode(_decode(cell["block"]) @ _decode(cell["pivot"]).T)}


def _eliminate(cell: dict) -> dict:
    if cell["left"] is None:
        return {}
    return {
        "block": _encode(
            _decode(cell["block"]) - _decode(cell["left"]) @ _decode(cell["right"]).T
        )
    }


def _encode(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def _decode(content: bytes) -> np.ndarray:
    return np.load(io.BytesIO(content))
