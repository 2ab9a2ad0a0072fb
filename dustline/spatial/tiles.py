"""Spatial partitioning of points into compact tiles of bounded size, one per Spark partition."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dustline.runtime.memory import release_memory
from dustline.runtime.scratch import materialize
from dustline.runtime.session import ship_library
from dustline.spatial.kernels.arrays import coordinates, split_groups, column_to_vector
from dustline.spatial.kernels.geometry import Metric, z_order_keys

# Points per tile. Tiles are made smaller than the maximum when cores would otherwise be idle.
MAX_TILE_SIZE = 100_000
MIN_TILE_SIZE = 2_500

# The driver holds statistics for every group, so jobs with more groups process them in batches.
MAX_GROUPS = 512

# Each Arrow batch is copied when it leaves the Python worker, so tiles are emitted in several batches.
_ROWS_PER_BATCH = 10_000

PartitionFunction = Callable[[pa.Table], pa.Table | None]


@dataclass(frozen=True)
class MetricSpace:
    """A distance ``metric`` with optional per-group overrides of its ``scales``."""

    metric: Metric
    scales: Mapping[int, tuple[float, ...]] = field(default_factory=dict)

    def of(self, group_id: int) -> Metric:
        return replace(
            self.metric, scales=self.scales.get(group_id, self.metric.scales)
        )


PLANE = MetricSpace(Metric(axes=(0, 0)))


@dataclass(frozen=True)
class Tiles:
    """A DataFrame with up to ``count`` partitions, each holding exactly the rows of one ``tile``.

    Each row is owned by its ``home`` tile and may be replicated to other tiles as a neighbor.
    """

    frame: DataFrame
    count: int

    @classmethod
    def gather(cls, df: DataFrame, tile_count: int) -> "Tiles":
        """Repartition the rows by their ``tile`` column."""
        return cls(df.repartitionById(tile_count, "tile"), tile_count)

    def map(self, function: PartitionFunction, schema: StructType | str) -> DataFrame:
        """Apply ``function`` to each group within each tile, without a shuffle."""
        schema = to_struct_type(schema)
        return self.frame.mapInArrow(
            partial(_map_tile, function, to_arrow_schema(schema)), schema
        )

    def rewritten(self, function: PartitionFunction, schema: StructType) -> "Tiles":
        """Lazily transform the tiles. ``function`` must preserve the group and return rows in ``slot`` order."""
        return _LazyTiles(self.map(function, schema), self.count, self, function)

    def materialized(self) -> "Tiles":
        return Tiles(materialize(self.frame), self.count)


@dataclass(frozen=True)
class _LazyTiles(Tiles):
    """Tiles defined by lazily applying ``rewrite`` to ``source``."""

    source: Tiles
    rewrite: PartitionFunction

    def map(self, function: PartitionFunction, schema: StructType | str) -> DataFrame:
        """Fuse both steps into one call. Otherwise each needs a Python worker with its own copy of the tile."""
        return self.source.map(
            partial(
                _apply_chained,
                self.rewrite,
                to_arrow_schema(self.frame.schema),
                function,
            ),
            schema,
        )


def _apply_chained(
    first: PartitionFunction,
    schema: pa.Schema,
    second: PartitionFunction,
    part: pa.Table,
) -> pa.Table | None:
    part = combine_tables([first(part)], schema)
    return second(part) if len(part) else None


def to_struct_type(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def _conform_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """Select and cast columns to match ``schema``, filling missing columns with nulls."""
    columns = [
        (
            table[schema_field.name]
            if schema_field.name in table.column_names
            else pa.nulls(len(table), schema_field.type)
        )
        for schema_field in schema
    ]
    return pa.table(columns, schema=schema)


def combine_tables(tables: Iterable[pa.Table | None], schema: pa.Schema) -> pa.Table:
    """Concatenate zero or more tables into one with the given ``schema``, skipping ``None``."""
    conformed = [
        _conform_to_schema(table, schema) for table in tables if table is not None
    ]
    return pa.concat_tables([schema.empty_table(), *conformed]).combine_chunks()


def get_tile_id(part: pa.Table) -> int:
    return part["tile"][0].as_py()


def home_row_indices(part: pa.Table) -> np.ndarray:
    return np.flatnonzero(
        column_to_vector(part, "home") == column_to_vector(part, "tile")
    )


def with_default_group(points_df: DataFrame) -> DataFrame:
    return (
        points_df
        if "group" in points_df.columns
        else points_df.withColumn("group", lit(0).cast("long"))
    )


def group_sizes(points_df: DataFrame) -> dict[int, int]:
    """Count the points in each group. Raise ``ValueError`` if there are more than ``MAX_GROUPS`` groups."""
    sizes = dict(
        with_default_group(points_df)
        .groupBy("group")
        .count()
        .orderBy("group")
        .take(MAX_GROUPS + 1)
    )
    if len(sizes) > MAX_GROUPS:
        raise ValueError(f"Work on at most {MAX_GROUPS} groups at a time.")
    return sizes


def partition_into_tiles(
    points_df: DataFrame,
    space: MetricSpace,
    sizes: Mapping[int, int] | None = None,
    tile_size: int | None = None,
) -> Tiles:
    """Range-partition the points into evenly sized tiles along a Z-order curve.

    ``sizes`` gives the point count per group. Range boundaries adapt to the data, so a dense cluster, or
    even a single location, can span many tiles. Small groups and the rows of one ``sample`` are never split.
    """
    spark = points_df.sparkSession
    ship_library(spark)
    points_df, sizes = with_default_group(points_df), (
        group_sizes(points_df) if sizes is None else sizes
    )
    n_points = sum(sizes.values())
    max_tile_size = tile_size or MAX_TILE_SIZE
    tile_count = max(
        math.ceil(n_points / max_tile_size),
        min(n_points // MIN_TILE_SIZE, spark.sparkContext.defaultParallelism),
        1,
    )
    if tile_count == 1:
        partitioned_df = points_df.repartition(1)
    else:
        z_order_udf = arrow_udf(
            lambda group, loc: _compute_z_order_keys(space, group, loc), "binary"
        )
        is_large_group = col("group").isin(
            [
                group
                for group in sizes
                if sizes[group] > min(MIN_TILE_SIZE, max_tile_size)
            ]
        )
        tiebreaker_col = "sample" if "sample" in points_df.columns else "id"
        within_group_keys = (
            when(is_large_group, col(name)) for name in ("curve", "loc", tiebreaker_col)
        )
        keyed_df = points_df.withColumn("curve", z_order_udf("group", "loc"))
        partitioned_df = keyed_df.repartitionByRange(
            tile_count, "group", *within_group_keys
        ).drop("curve")
    return Tiles(
        partitioned_df.withColumns(
            {"tile": spark_partition_id(), "home": spark_partition_id()}
        ),
        tile_count,
    )


def _compute_z_order_keys(
    space: MetricSpace, group: pa.Array, loc: pa.Array
) -> pa.Array:
    group_ids, group_indices = np.unique(group.to_numpy(), return_inverse=True)
    scales = np.array([space.of(group_id).scales for group_id in group_ids.tolist()])
    keys = z_order_keys(
        coordinates(pa.table({"loc": loc}))
        / scales[:, space.metric.axes][group_indices].T
    )
    fixed_width_keys = pa.Array.from_buffers(
        pa.binary(keys.itemsize), len(keys), [None, pa.py_buffer(keys.tobytes())]
    )
    return fixed_width_keys.cast(pa.binary())


def _map_tile(
    function: PartitionFunction, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from _map_partitions(function, schema, _split_batches_by_group(list(batches)))
    release_memory()


def _split_batches_by_group(batches: list[pa.RecordBatch]) -> Iterable[pa.Table]:
    return split_groups(pa.Table.from_batches(batches)) if batches else ()


def _map_partitions(
    function: PartitionFunction, schema: pa.Schema, parts: Iterable[pa.Table]
) -> Iterator[pa.RecordBatch]:
    # The parts are a sorted copy and the input batches are no longer referenced, so release their memory.
    release_memory()
    for part in parts:
        if (result := function(part)) is not None:
            yield from _conform_to_schema(result, schema).to_batches(_ROWS_PER_BATCH)
