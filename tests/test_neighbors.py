import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dustline.plans import models
from dustline.spatial import exchange, neighbors
from dustline.spatial.kernels.geometry import (
    Metric,
    Points,
    find_k_nearest,
    z_order_keys,
)
from dustline.spatial.tiles import MAX_TILE_SIZE, MetricSpace, _map_tile
from tests import brute_force
from tests.builders import collect_multiset, points

_RNG = np.random.default_rng(5)
_RANDOM_POINTS = _RNG.normal(size=(900, 2)) * 50

LAYOUTS = {
    "ties on a grid": _RNG.integers(-9, 9, (900, 2)),
    "far clusters": _RANDOM_POINTS.round() + 1e4 * _RNG.integers(-3, 3, (900, 2)),
    "one crowded place": np.where(_RNG.random((900, 1)) < 0.6, 3.0, _RANDOM_POINTS),
    "a speck and an outlier": np.vstack([_RANDOM_POINTS * 1e-12, [[-1e15, 1e15]]]),
    "ordered along a line": np.column_stack([-np.arange(900.0), np.zeros(900)]),
    "fewer than ten": _RANDOM_POINTS[:7],
}


def expected_edges(loc: np.ndarray, ranges=(1.0,), groups=None) -> set:
    groups = np.zeros(len(loc)) if groups is None else groups
    return {
        (row, rank, neighbor)
        for row in range(len(loc))
        for rank, neighbor in enumerate(
            brute_force.nearest(
                loc, row, np.flatnonzero(groups[:row] == groups[row]), 10, ranges
            ),
            1,
        )
    }


def collect_edges(neighbors_df) -> set:
    edge_counts = collect_multiset(neighbors_df, "id", "neighbor_rank", "neighbor_id")
    assert set(edge_counts.values()) <= {1}
    return set(edge_counts)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_search_across_many_tiles_is_exact(spark, layout):
    loc = LAYOUTS[layout]
    neighbors_df = neighbors.ordered_neighbors(
        points(spark, loc), tile_size=len(loc) // 12 + 2
    )
    assert collect_edges(neighbors_df) == expected_edges(loc)


def test_search_respects_groups_and_per_axis_scales(spark):
    loc = _RNG.integers(0, 12, (600, 3))
    groups = _RNG.choice([-5, 2, 2, 2, 2**60, 2**60 + 1], 600)
    space = MetricSpace(Metric((0, 0, 1), (8.0, 2.0)))
    neighbors_df = neighbors.ordered_neighbors(
        points(spark, loc, group=groups), space=space, tile_size=70
    )
    assert collect_edges(neighbors_df) == expected_edges(loc, (8.0, 2.0), groups)


def test_empty_input_returns_no_neighbors(spark):
    assert neighbors.ordered_neighbors(points(spark, _RANDOM_POINTS).limit(0)).isEmpty()


def test_duplicate_locations_do_not_skew_tile_sizes(spark):
    skewed_df = points(
        spark, np.where(_RNG.random((6_000, 1)) < 0.5, 0.5, _RNG.random((6_000, 2)))
    )
    tiles = neighbors.find_neighbors(
        skewed_df, [neighbors.NeighborSearch()], tile_size=500
    )
    assert max(collect_multiset(tiles.frame, "tile").values()) < 1_200


def test_approximate_search_returns_full_neighbor_count_with_high_recall(
    spark, medium_dir
):
    samples_df = models.model_frame(spark, medium_dir).withColumnRenamed(
        "sample_id", "id"
    )
    exact, approx = (
        neighbors.ordered_neighbors(
            samples_df, thoroughness=search_factor, tile_size=400
        )
        .toArrow()
        .to_pandas()
        for search_factor in (1.0, models.APPROX_SEARCH_FACTOR)
    )
    assert len(approx.drop_duplicates(["id", "neighbor_id"])) == len(exact)
    assert (approx.neighbor_id < approx.id).all()
    assert (
        approx.distance <= approx.id.map(exact.groupby("id").distance.max())
    ).mean() > 0.98


def test_approximate_search_sends_fewer_requests(spark):
    points_df = points(spark, _RNG.random((12_000, 2)))
    request_counts = []
    original_address_requests = exchange.address_requests

    def address_requests_spy(*args):
        requests_df = original_address_requests(*args)
        request_counts.append(requests_df.count())
        return requests_df

    with mock.patch.object(exchange, "address_requests", address_requests_spy):
        for search_factor in (1.0, models.APPROX_SEARCH_FACTOR):
            neighbors.ordered_neighbors(
                points_df, thoroughness=search_factor, tile_size=1_500
            )
    assert request_counts[1] < 0.7 * request_counts[0]


@pytest.mark.parametrize(
    "layout", ["far clusters", "one crowded place", "ordered along a line"]
)
def test_requests_are_routed_through_multilevel_bounding_box_index(spark, layout):
    with mock.patch.object(exchange, "_BOXES_PER_RUN", 4):
        neighbors_df = neighbors.ordered_neighbors(
            points(spark, LAYOUTS[layout]), tile_size=25
        )
    assert collect_edges(neighbors_df) == expected_edges(LAYOUTS[layout])


@settings(deadline=None, max_examples=40, database=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 600),
    st.integers(1, 40),
    st.integers(1, 12),
    st.booleans(),
)
def test_search_within_a_tile(seed, size, extent, m, earlier_only):
    loc = np.random.default_rng(seed).integers(0, extent, (size, 2)).astype(float)
    all_points = Points(np.arange(size), loc.T)
    neighbor_indices, _ = find_k_nearest(
        Metric((0, 0)), all_points, all_points, m, earlier_only
    )
    for row, actual in enumerate(neighbor_indices):
        candidates = np.arange(row if earlier_only else size)
        assert (
            actual[actual >= 0].tolist()
            == brute_force.nearest(loc, row, candidates, m).tolist()
        )


def test_peak_memory_is_bounded_when_queries_scan_entire_tile():
    loc = np.random.default_rng(6).random((60_000, 2))
    candidates = Points(2 * np.arange(len(loc)), loc.T)
    # Every query but the last has only five candidates with a lower ID, so it never finds ten neighbors.
    queries = Points(np.append(np.full(190, 9), 10**6), loc[:191].T)
    tracemalloc.start()
    neighbor_indices, _ = find_k_nearest(
        Metric((0, 0)), queries, candidates, 10, earlier_only=True
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.sort(neighbor_indices[:-1]) == [-1] * 5 + [0, 1, 2, 3, 4]).all()
    assert (
        neighbor_indices[-1].tolist()
        == np.argsort(np.hypot(*(loc - loc[190]).T))[:10].tolist()
    )
    assert peak_bytes < 20e6


def test_z_order_keys_are_monotonic_in_coordinates():
    low = _RNG.normal(size=(3, 5_000)) * 10.0 ** _RNG.integers(-8, 15, (3, 5_000))
    high = low + _RNG.choice([0.0, 1e-7, 1.0, np.inf], low.shape)
    assert (z_order_keys(low) <= z_order_keys(high)).all()


def test_map_tile_keeps_one_copy_in_memory_and_yields_bounded_batches():
    size, memory_ratios = MAX_TILE_SIZE, []
    schema = pa.schema({"group": pa.int64(), "id": pa.int64()})
    input_batches = (
        pa.record_batch([[0] * 1_000, list(range(n, n + 1_000))], schema)
        for n in range(0, size, 1_000)
    )
    baseline_bytes = pa.total_allocated_bytes()

    def record_memory_usage(tile: pa.Table) -> pa.Table:
        memory_ratios.append(
            (pa.total_allocated_bytes() - baseline_bytes) / tile.nbytes
        )
        return tile

    output_batch_sizes = [
        len(batch) for batch in _map_tile(record_memory_usage, schema, input_batches)
    ]
    assert max(memory_ratios) < 1.5
    assert sum(output_batch_sizes) == size and max(output_batch_sizes) <= size / 10
