"""Distributed exact nearest-neighbour search that avoids comparing all pairs.

1. Each tile runs a local search. A point is resolved if its search ball lies inside the tile's
   Z-order key range, which holds for nearly all points in large tiles.
2. Unresolved points query the tiles their search ball overlaps; see :mod:`dustline.spatial.exchange`.
3. The results are added to the requesting tile as halo points, and the search is rerun for its unresolved points.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from dustline.operators.relational import select_existing_columns, union_by_name
from dustline.spatial.exchange import fetch_halo_points
from dustline.spatial.kernels.arrays import (
    get_group_id,
    to_list_array,
    column_to_matrix,
    column_to_vector,
    with_columns,
)
from dustline.spatial.kernels.geometry import z_order_keys
from dustline.spatial.search import (
    DEFAULT_NUM_NEIGHBORS,
    NeighborSearch,
    extract_points,
)
from dustline.spatial.tiles import (
    PLANE,
    MetricSpace,
    Tiles,
    partition_into_tiles,
    home_row_indices,
)

_EDGES_SCHEMA = "id long, neighbor_rank int, neighbor_id long, distance double"


def find_neighbors(
    points: DataFrame,
    searches: Sequence[NeighborSearch],
    space: MetricSpace = PLANE,
    group_sizes: Mapping[int, int] | None = None,
    tile_size: int | None = None,
) -> Tiles:
    """Return tiles containing their home points and halo copies of any neighbours from other tiles.

    Rows are indexed by ``slot`` within each tile and group. Each search adds a column with the
    slots of a row's neighbours, sorted by distance and padded with -1.
    """
    tiles = partition_into_tiles(points, space, group_sizes, tile_size)
    neighbor_fields = [
        StructField(search.name, ArrayType(IntegerType())) for search in searches
    ]
    output_schema = StructType(
        [*tiles.frame.schema, StructField("slot", IntegerType()), *neighbor_fields]
    )
    if tiles.count == 1:
        return tiles.rewritten(
            partial(_search_home_tile, searches, space), output_schema
        )

    local_schema = StructType(
        [
            *output_schema,
            *(StructField(search.reach, DoubleType()) for search in searches),
        ]
    )
    local_tiles = tiles.rewritten(
        partial(_search_home_tile, searches, space), local_schema
    ).materialized()
    halo_df = fetch_halo_points(
        local_tiles, tiles.frame.columns, searches, space, tile_size
    )
    tiles_with_halo = Tiles.gather(
        union_by_name(local_tiles.frame, halo_df), tiles.count
    )
    return tiles_with_halo.rewritten(
        partial(_search_with_halo, searches, space), output_schema
    )


def ordered_neighbors(
    points: DataFrame,
    m: int = DEFAULT_NUM_NEIGHBORS,
    space: MetricSpace = PLANE,
    thoroughness: float = 1.0,
    tile_size: int | None = None,
) -> DataFrame:
    """Return an edge list linking each point to its ``m`` nearest neighbours with a lower id.

    Ties are broken by lowest id. The result is exact unless ``thoroughness`` is lowered.
    """
    search = NeighborSearch(m=m, thoroughness=thoroughness)
    locations_df = select_existing_columns(points, ["group", "id", "loc"])
    tiles = find_neighbors(locations_df, [search], space, tile_size=tile_size)
    return tiles.map(partial(_list_edges, search, space), _EDGES_SCHEMA)


def _search_home_tile(
    searches: Sequence[NeighborSearch], space: MetricSpace, part: pa.Table
) -> pa.Table:
    """Add each search's local neighbours, and the search radius for points that must query other tiles."""
    metric = space.of(get_group_id(part))
    points = extract_points(part)
    scaled_coords = metric.rescale(points.coords)
    keys = z_order_keys(scaled_coords)
    min_key = keys[keys.argmin()]
    max_key = keys[keys.argmax()]
    new_columns = {"slot": np.arange(len(part))}
    for search in searches:
        query_rows = search.seeker_rows(part)
        slots = np.full((len(part), search.m), -1, dtype=np.int32)
        slots[query_rows], distances = search.run(metric, points.take(query_rows), part)

        centre = scaled_coords[:, query_rows]
        radius = distances[:, -1] * search.thoroughness
        padded_radius = radius + 1e-12 * (radius + np.abs(centre))
        is_resolved = (z_order_keys(centre - padded_radius) > min_key) & (
            z_order_keys(centre + padded_radius) < max_key
        )
        search_radius = np.full(len(part), np.nan)
        search_radius[query_rows[~is_resolved]] = distances[~is_resolved, -1]
        new_columns |= {search.name: to_list_array(slots), search.reach: search_radius}
    return with_columns(part, new_columns)


def _search_with_halo(
    searches: Sequence[NeighborSearch], space: MetricSpace, arrived: pa.Table
) -> pa.Table:
    """Rerun the searches for unresolved points, then drop halo points that are not used as neighbours."""
    # Halo rows have no slot, so they follow the home rows. Deduplicate by id: several tasks may send the same point.
    distinct_rows = np.sort(
        np.unique(column_to_vector(arrived, "id"), return_index=True)[1]
    )
    required_columns = {
        "group",
        "tile",
        "home",
        "id",
        "loc",
        *(name for s in searches for name in (s.candidates, s.reach)),
    }
    part = arrived.select(
        [name for name in arrived.column_names if name in required_columns]
    ).take(distinct_rows)
    metric = space.of(get_group_id(part))
    home_rows = home_row_indices(part)
    # The extra last entry here and in `new_slots` is a sentinel for slot -1 (missing neighbour).
    keep_mask = np.zeros(len(part) + 1, dtype=bool)
    keep_mask[home_rows] = True
    results = {}
    for search in searches:
        slots = np.full((len(part), search.m), -1, dtype=np.int32)
        slots[home_rows] = column_to_matrix(
            _take_sorted_rows(arrived.select([search.name]), distinct_rows[home_rows]),
            search.name,
        )
        unresolved_rows = search.open_rows(part)
        slots[unresolved_rows], _ = search.run(
            metric, extract_points(part).take(unresolved_rows), part
        )
        keep_mask[slots] = True
        results[search.name] = slots
    output_rows = np.flatnonzero(keep_mask[:-1])
    new_slots = np.append(np.cumsum(keep_mask[:-1]) - 1, -1).astype(np.int32)
    neighbor_columns = {
        search.name: to_list_array(new_slots[results.pop(search.name)[output_rows]])
        for search in searches
    }
    output_table = _take_sorted_rows(
        arrived.drop_columns(list(neighbor_columns)), distinct_rows[output_rows]
    )
    return with_columns(
        output_table, {"slot": new_slots[output_rows], **neighbor_columns}
    )


def _take_sorted_rows(table: pa.Table, rows: np.ndarray) -> pa.Table:
    """Select rows by sorted index, using a zero-copy slice for any contiguous prefix, such as a tile's home rows."""
    prefix_len = np.count_nonzero(rows == np.arange(len(rows)))
    return (
        table[:prefix_len]
        if prefix_len == len(rows)
        else pa.concat_tables([table[:prefix_len], table.take(rows[prefix_len:])])
    )


def _list_edges(search: NeighborSearch, space: MetricSpace, part: pa.Table) -> pa.Table:
    points = extract_points(part)
    slots = column_to_matrix(part, search.name)
    rows, ranks = np.nonzero(slots >= 0)
    queries = points.take(rows)
    neighbors = points.take(slots[rows, ranks])
    distances = space.of(get_group_id(part)).length(queries.coords - neighbors.coords)
    return pa.table(
        {
            "id": queries.ids,
            "neighbor_rank": ranks + 1,
            "neighbor_id": neighbors.ids,
            "distance": distances,
        }
    )
