"""Tests for worker memory overhead when processing a tile."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from dustline.spatial import likelihood, neighbors, passes
from dustline.spatial.kernels.arrays import (
    coordinates,
    to_list_array,
    column_to_matrix,
    split_groups,
    with_columns,
)
from dustline.spatial.kernels.covariance import CovarianceFamily
from dustline.spatial.kernels.geometry import Metric, z_order_keys
from dustline.spatial.search import EARLIER_NEIGHBORS_COL, NeighborSearch
from dustline.spatial.tiles import MAX_TILE_SIZE, MetricSpace, Tiles

AXES = (0, 0, 0)


@pytest.fixture(scope="module")
def tile() -> pa.Table:
    rng = np.random.default_rng(8)
    slots = np.arange(MAX_TILE_SIZE)
    zeros = np.zeros(MAX_TILE_SIZE, int)
    neighbor_slots = np.maximum(slots[:, None] - np.arange(1, 11), -1).astype(np.int32)
    random_columns = {
        name: to_list_array(rng.random((MAX_TILE_SIZE, width)))
        for name, width in (("loc", 3), ("x", 18), ("y", 1))
    }
    return pa.table(
        {
            "group": zeros,
            "tile": zeros,
            "home": zeros,
            "slot": slots,
            EARLIER_NEIGHBORS_COL: to_list_array(neighbor_slots),
            **random_columns,
        }
    )


def measure_peak_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_split_groups_is_zero_copy_for_sorted_tile(tile):
    (partition,) = split_groups(tile)
    assert np.shares_memory(
        column_to_matrix(partition, "x"), tile["x"].chunk(0).values.to_numpy()
    )


def test_z_order_keys_allocates_less_than_one_byte_per_bit(tile):
    coords = coordinates(tile)
    assert measure_peak_bytes(lambda: z_order_keys(coords)) < 64 * coords.size


def test_z_order_keys_interleaves_coordinate_bits():
    cells = np.random.default_rng(9).integers(-(2**50), 2**50, (3, 50))
    bits = ([f"{cell + 2**63:064b}" for cell in point] for point in cells.T.tolist())
    expected = (
        int("".join(map("".join, zip(*axis_bits))), 2).to_bytes(24)
        for axis_bits in bits
    )
    assert z_order_keys(cells / 2**20).tobytes() == b"".join(expected)


def test_summarize_partition_processes_one_column_at_a_time(tile):
    assert (
        measure_peak_bytes(
            lambda: passes._summarize_partition(MetricSpace(Metric(AXES)), tile)
        )
        < 2 * tile.nbytes
    )


def test_pass_materializes_columns_for_one_trial_at_a_time(tile):
    trials = [
        passes.Trial(0, CovarianceFamily(AXES).at([0.1], 0.5, 0.2), np.zeros(20))
    ] * 2
    assert (
        measure_peak_bytes(lambda: passes.sums_of_part(trials, False, tile))
        < 1.5 * tile.nbytes
    )


def test_tile_rewrite_and_map_are_fused_into_one_map_in_arrow(spark):
    tiles = Tiles.gather(
        spark.range(12).selectExpr("id", "id % 3 AS group", "int(id % 2) AS tile"), 2
    )
    filtered_tiles = tiles.rewritten(
        lambda partition: partition.filter(partition["id"].to_numpy() > 7),
        tiles.frame.schema,
    )
    first_ids_df = filtered_tiles.map(
        lambda partition: pa.table({"id": [partition["id"][0].as_py()]}), "id long"
    )
    assert (
        first_ids_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("MapInArrow")
        == 1
    )
    assert sorted(row.id for row in first_ids_df.collect()) == [8, 9, 10, 11]


def test_summarize_partition_keeps_one_copy_of_distances(tile):
    narrow_tile = tile.drop_columns("x")
    distance_bytes = 8 * column_to_matrix(tile, EARLIER_NEIGHBORS_COL).size
    assert (
        measure_peak_bytes(
            lambda: passes._summarize_partition(MetricSpace(Metric(AXES)), narrow_tile)
        )
        < 2 * distance_bytes
    )
    loc = column_to_matrix(tile, "loc")
    neighbor_slots = column_to_matrix(tile, EARLIER_NEIGHBORS_COL)
    distances = np.linalg.norm(loc[neighbor_slots] - loc[:, None], axis=2)[
        neighbor_slots >= 0
    ]
    summary = passes.Overview.of_figures(
        passes._summarize_partition(MetricSpace(Metric(AXES)), narrow_tile)
    )
    assert summary.spacing == pytest.approx(np.exp(np.log(distances).mean()), rel=1e-12)


def test_prediction_weights_are_computed_in_small_batches(tile):
    partition = with_columns(
        tile, {"id": tile["slot"], "y": column_to_matrix(tile, "y")[:, 0]}
    )
    model = likelihood.Matern(6.0, (0.1,), 0.5, 1.0, axes=AXES)
    weight_bytes = 8 * column_to_matrix(tile, EARLIER_NEIGHBORS_COL).size
    assert (
        measure_peak_bytes(
            lambda: likelihood._compute_conditionals(model, NeighborSearch(), partition)
        )
        < 1.5 * weight_bytes
    )


def test_search_with_halo_does_not_copy_local_rows(tile):
    row_indices = np.arange(len(tile))
    search = NeighborSearch()
    # The last three rows are halo rows. Only the middle one is ordered before the single unresolved row.
    ids = np.where(row_indices == len(tile) - 2, -1, row_indices)
    search_radii = np.where(row_indices == 0, np.inf, np.nan)
    tile_with_halo = with_columns(
        tile,
        {
            "id": ids,
            "home": (row_indices >= len(tile) - 3).astype(int),
            search.reach: search_radii,
        },
    )
    result = neighbors._search_with_halo(
        [search], MetricSpace(Metric(AXES)), tile_with_halo
    )
    assert result["id"].to_pylist() == [*range(len(tile) - 3), -1]
    assert result[EARLIER_NEIGHBORS_COL][0].as_py() == [len(tile) - 3] + [-1] * 9
    assert np.shares_memory(
        result["x"].chunk(0).values.to_numpy(), column_to_matrix(tile, "x")
    )
