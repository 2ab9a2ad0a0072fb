"""Halo exchange: fetch candidate neighbours that lie outside a point's own tile.

Each unresolved point sends a request to every tile whose bounding box is within its search radius and
receives copies of its nearest points in that tile. Hot tiles are salted across several tasks.

Bounding boxes are stored in DataFrames. Consecutive tiles are spatially close, so their boxes are merged
recursively into a hierarchy of compact parent boxes. Requests are joined to this hierarchy top-down and
are compared with only a few boxes per level, regardless of the number of tiles.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    nth_value,
    sqrt,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from dustline.runtime.memory import release_memory
from dustline.runtime.scratch import broadcast_if_small, materialize
from dustline.spatial.kernels.arrays import (
    get_group_id,
    to_list_array,
    split_groups,
    column_to_vector,
    with_columns,
)
from dustline.spatial.search import NeighborSearch, extract_points
from dustline.spatial.tiles import (
    MAX_TILE_SIZE,
    MetricSpace,
    Tiles,
    combine_tables,
    get_tile_id,
)

_BOXES_PER_RUN = 16
_ROUNDING_MARGIN = 1 + 1e-9

_SEARCH_KEY = ["search", "group"]
_BOX_SCHEMA = "search int, group long, tile int, size long, first_id long, low array<double>, high array<double>"
_REQUEST_SCHEMA = (
    "search int, group long, asked_by int, id long, loc array<double>, reach double, "
    "last_id long, scales array<double>, thoroughness double"
)


def fetch_halo_points(
    tiles: Tiles,
    columns: Sequence[str],
    searches: Sequence[NeighborSearch],
    space: MetricSpace,
    tile_size: int | None,
) -> DataFrame:
    """Return ``columns`` for all points another tile may need, with ``tile`` set to the requesting tile."""
    requests = address_requests(tiles, searches, space)
    num_salts = ceil(count("*") / (tile_size or MAX_TILE_SIZE))
    salt_counts = broadcast_if_small(
        requests.groupBy("tile").agg(num_salts.alias("shares"))
    )

    def group_by_salted_tile(df: DataFrame, salt_expr: str) -> GroupedData:
        salted_df = (
            df.join(salt_counts, "tile")
            .withColumn("share", expr(salt_expr))
            .drop("shares")
        )
        return salted_df.repartition(tiles.count, "tile", "share").groupBy(
            "tile", "share"
        )

    points = tiles.frame.select(*columns)
    schema = points.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def serve_tile(tile_requests: pa.Table, tile_points: pa.Table) -> pa.Table:
        halo_points = combine_tables(
            _serve_requests(searches, space, tile_requests, tile_points), arrow_schema
        )
        release_memory()
        return halo_points

    salted_requests = group_by_salted_tile(requests, "pmod(xxhash64(id), shares)")
    replicated_points = group_by_salted_tile(
        points, "explode(sequence(0L, shares - 1))"
    )
    return salted_requests.cogroup(replicated_points).applyInArrow(serve_tile, schema)


def address_requests(
    tiles: Tiles, searches: Sequence[NeighborSearch], space: MetricSpace
) -> DataFrame:
    """Pair each unresolved point with every other tile that may contain one of its neighbours."""
    required_columns = {
        "group",
        "tile",
        "id",
        "loc",
        *(name for s in searches for name in (s.candidates, s.reach)),
    }
    projected = Tiles(
        tiles.frame.select(
            *(name for name in tiles.frame.columns if name in required_columns)
        ),
        tiles.count,
    )
    axes = range(len(space.metric.axes))
    max_neighbors = max(search.m for search in searches)
    boxes = _drop_duplicate_location_boxes(
        projected.map(partial(_bounding_boxes, searches), _BOX_SCHEMA), max_neighbors
    )
    levels = [broadcast_if_small(boxes)]
    while _BOXES_PER_RUN ** len(levels) < tiles.count:
        levels.append(broadcast_if_small(_build_parent_boxes(levels[-1], axes)))

    requests = projected.map(partial(_build_requests, searches, space), _REQUEST_SCHEMA)
    requests = requests.withColumns(
        {"tile": lit(0), "is_short": col("reach") == np.inf}
    )
    requests = _route_to_child_boxes(requests, levels.pop(), axes)
    while levels:
        requests = materialize(_route_to_child_boxes(requests, levels.pop(), axes))
        requests = requests.where("not is_short").union(
            _tighten_search_radius(requests.where("is_short"), max_neighbors, axes)
        )
    remote_requests = requests.where(col("tile") != col("asked_by"))
    radius = when(col("is_short"), np.inf).otherwise(col("reach")).alias("reach")
    return materialize(
        remote_requests.select(*_SEARCH_KEY, "tile", "asked_by", "id", "loc", radius)
    )


def _parent_box_id() -> Column:
    return (col("tile") / _BOXES_PER_RUN).cast("int")


def _build_parent_boxes(boxes: DataFrame, axes: range) -> DataFrame:
    bounds = (
        array(*(agg_func(col(name)[k]) for k in axes)).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    )
    return boxes.groupBy(*_SEARCH_KEY, _parent_box_id().alias("tile")).agg(
        F.min("first_id").alias("first_id"), *bounds
    )


def _route_to_child_boxes(
    requests: DataFrame, boxes: DataFrame, axes: range
) -> DataFrame:
    """Route each request to the child boxes that are within its search radius and contain an eligible point."""
    requests = requests.drop("first_id", "low", "high").withColumnRenamed("tile", "run")
    joined_df = requests.join(
        boxes.withColumn("run", _parent_box_id()), [*_SEARCH_KEY, "run"]
    ).drop("run")
    return joined_df.where(
        (col("first_id") <= col("last_id")) & _is_within_radius(axes)
    )


def _tighten_search_radius(requests: DataFrame, m: int, axes: range) -> DataFrame:
    """Bound the search radius for points with too few neighbours.

    Any ``m`` boxes other than the point's own are guaranteed to contain ``m`` candidates.
    """
    loc, low, high = map(col, ("loc", "low", "high"))
    max_distance = _scaled_norm(
        [greatest(loc[k] - low[k], high[k] - loc[k]) for k in axes]
    )
    window = Window.partitionBy(*_SEARCH_KEY, "id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    radius_bound = (
        nth_value(max_distance, m + 1).over(window.orderBy(max_distance))
        * _ROUNDING_MARGIN
    )
    return requests.withColumn("reach", least("reach", radius_bound)).where(
        _is_within_radius(axes)
    )


def _is_within_radius(axes: range) -> Column:
    """Check whether a box is within the search radius.

    Approximate searches shrink the radius only for points that already have a full set of neighbours.
    """
    loc, low, high = map(col, ("loc", "low", "high"))
    min_distance = _scaled_norm(
        [greatest(low[k] - loc[k], loc[k] - high[k], lit(0.0)) for k in axes]
    )
    return (
        min_distance
        <= col("reach")
        * when(col("is_short"), 1.0).otherwise(col("thoroughness"))
        * _ROUNDING_MARGIN
    )


def _scaled_norm(offsets: list[Column]) -> Column:
    scaled = [offset / col("scales")[k] for k, offset in enumerate(offsets)]
    return sqrt(sum(offset * offset for offset in scaled))


def _bounding_boxes(searches: Sequence[NeighborSearch], part: pa.Table) -> pa.Table:
    boxes = []
    for search_id, search in enumerate(searches):
        points = extract_points(part).take(search.candidate_rows(part))
        if size := len(points.ids):
            low, high = (corner.ravel() for corner in points.box())
            box_key = {
                "search": search_id,
                "group": get_group_id(part),
                "tile": get_tile_id(part),
            }
            boxes.append(
                {
                    **box_key,
                    "size": size,
                    "first_id": points.ids.min(),
                    "low": low,
                    "high": high,
                }
            )
    return pa.Table.from_pylist(boxes)


def _drop_duplicate_location_boxes(boxes: DataFrame, m: int) -> DataFrame:
    """Of the tiles that one crowded place fills, only the first can hold anybody's neighbour."""
    preceding_count = F.sum("size").over(
        Window.partitionBy(*_SEARCH_KEY, "low", "high").orderBy("first_id")
    ) - col("size")
    is_candidate = (col("low") != col("high")) | (preceding_count <= m)
    return (
        boxes.withColumn("useful", is_candidate).where("useful").drop("useful", "size")
    )


def _build_requests(
    searches: Sequence[NeighborSearch], space: MetricSpace, part: pa.Table
) -> pa.Table:
    metric = space.of(get_group_id(part))
    requests = []
    for search_id, search in enumerate(searches):
        queries = part.take(search.open_rows(part))
        size = len(queries)
        request_columns = {
            "search": np.full(size, search_id),
            "asked_by": queries["tile"],
            "reach": queries[search.reach],
            "last_id": (
                queries["id"]
                if search.earlier_only
                else np.full(size, np.iinfo(np.int64).max)
            ),
            "scales": to_list_array(
                np.tile(np.take(metric.scales, metric.axes), (size, 1))
            ),
            "thoroughness": np.full(size, search.thoroughness),
        }
        requests.append(with_columns(queries, request_columns))
    return pa.concat_tables(requests)


def _serve_requests(
    searches: Sequence[NeighborSearch],
    space: MetricSpace,
    requests: pa.Table,
    points: pa.Table,
) -> list[pa.Table]:
    parts = {get_group_id(part): part for part in split_groups(points)}
    return [
        _select_requested_points(searches, space, batch, parts[get_group_id(batch)])
        for batch in split_groups(requests)
    ]


def _select_requested_points(
    searches: Sequence[NeighborSearch],
    space: MetricSpace,
    requests: pa.Table,
    part: pa.Table,
) -> pa.Table:
    tile_row_keys = []
    for search_id, search in enumerate(searches):
        queries = requests.filter(column_to_vector(requests, "search") == search_id)
        rows, _ = search.run(
            space.of(get_group_id(part)),
            extract_points(queries),
            part,
            column_to_vector(queries, "reach"),
        )
        requesting_tiles = column_to_vector(queries, "asked_by").astype(np.int64)[
            :, None
        ]
        tile_row_keys.append((requesting_tiles * len(part) + rows)[rows >= 0])
    tile, row = np.divmod(np.unique(np.concatenate(tile_row_keys)), len(part))
    return with_columns(part.take(row), {"tile": tile})
