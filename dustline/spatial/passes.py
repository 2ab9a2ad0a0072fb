"""Distributed aggregations that reduce tiled samples to per-group statistics."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.spatial.kernels.arrays import (
    coordinates,
    get_group_id,
    column_to_matrix,
    row_blocks,
    split_groups,
    column_to_vector,
    with_columns,
)
from dustline.spatial.kernels.conditionals import (
    build_model_matrix,
    compute_vecchia_sums,
)
from dustline.spatial.kernels.covariance import Covariance
from dustline.spatial.kernels.sums import Sums
from dustline.spatial.search import EARLIER_NEIGHBORS_COL
from dustline.spatial.stacking import compute_stacked_sums
from dustline.spatial.tiles import MetricSpace, Tiles, home_row_indices

SUMS_SCHEMA = "trial int, position int, value double"
_GROUP_STATS_SCHEMA = (
    "group long, position int, n long, total double, low double, high double"
)

# Above this tile count, partial sums are aggregated on the executors before being collected.
_DIRECT_FETCH_TILES = 64


class Trial(NamedTuple):
    """A candidate covariance for a group, and the offsets used to center its model columns."""

    group: int
    covariance: Covariance
    centre: np.ndarray


class Overview(NamedTuple):
    """Summary statistics for a group: counts, model column means and geometric mean neighbor distance."""

    n_samples: int
    n_observed: int
    n_outcomes: int
    centre: np.ndarray
    spacing: float

    @classmethod
    def of(
        cls, model_matrix: np.ndarray, n_outcomes: int, distances: np.ndarray
    ) -> "Overview":
        """Build a summary from a model matrix (outcome columns last) and neighbor distances."""
        return cls.of_figures(
            _compute_summary_stats(
                model_matrix,
                np.arange(len(model_matrix)),
                n_outcomes,
                np.log(distances[distances > 0]),
            )
        )

    @classmethod
    def of_figures(cls, stats: pa.Table) -> "Overview":
        stats = stats.sort_by("position")
        counts, totals, mins, maxs = (
            column_to_vector(stats, name) for name in ("n", "total", "low", "high")
        )
        # Clip the means so that a constant column centers to exactly zero and is detected as empty.
        _, *means, n_outcomes, log_spacing = np.where(
            counts > 0, np.clip(totals / np.maximum(counts, 1), mins, maxs), 0
        )
        return cls(
            int(counts[0]),
            int(counts[-2]),
            int(n_outcomes),
            np.array([0.0, *means]),
            math.exp(log_spacing),
        )


def summarize_groups(tiles: Tiles, space: MetricSpace) -> dict[int, Overview]:
    """Compute summary statistics for each group. The result does not depend on the tiling."""
    partial_stats_df = tiles.map(
        partial(_summarize_partition, space), _GROUP_STATS_SCHEMA
    )
    agg_funcs = {"n": F.sum, "total": F.sum, "low": F.min, "high": F.max}
    stats_df = partial_stats_df.groupBy("group", "position").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    return {
        get_group_id(stats): Overview.of_figures(stats)
        for stats in split_groups(stats_df.toArrow())
    }


def evaluate_trials(
    tiles: Tiles, trials: Sequence[Trial], slopes: bool = False
) -> list[Sums]:
    """Compute the likelihood sums for all trials in a single pass."""
    partial_sums_df = tiles.map(partial(sums_of_part, trials, slopes), SUMS_SCHEMA)
    totals = aggregate_trial_sums(partial_sums_df, tiles.count, len(trials))
    return [
        unflatten_sums(trial, total, slopes) for trial, total in zip(trials, totals)
    ]


def sums_of_part(
    trials: Sequence[Trial],
    slopes: bool,
    part: pa.Table,
    extra: Sequence[float] = (),
) -> pa.Table | None:
    """Return partial sums in long format for each trial of the group in ``part``, with ``extra`` appended."""
    group_id = get_group_id(part)
    home_indices = home_row_indices(part)
    results = []
    for trial_index, trial in enumerate(trials):
        if trial.group == group_id:
            flat_sums = np.append(_trial_sums(trial, part, home_indices, slopes), extra)
            key_columns = {
                "trial": np.full(len(flat_sums), trial_index),
                "position": np.arange(len(flat_sums)),
            }
            results.append(pa.table({**key_columns, "value": flat_sums}))
    return pa.concat_tables(results) if results else None


def aggregate_trial_sums(
    sums_df: DataFrame, tile_count: int, trial_count: int
) -> list[np.ndarray]:
    """Aggregate the partial sums from :func:`sums_of_part` into one array per trial."""
    sums_df = sums_df.select("trial", "position", "value")
    if tile_count > _DIRECT_FETCH_TILES:
        sums_df = sums_df.groupBy("trial", "position").agg(
            F.sum("value").alias("value")
        )
    trial_indices, positions, values = (
        column.to_numpy() for column in sums_df.toArrow().columns
    )
    totals = np.zeros((trial_count, positions.max(initial=-1) + 1))
    np.add.at(totals, (trial_indices, positions), values)
    return list(totals)


def unflatten_sums(trial: Trial, flat_sums: np.ndarray, slopes: bool) -> Sums:
    n_columns = len(trial.centre)
    if not len(flat_sums):
        return Sums.without_slopes(0, 0.0, np.zeros((n_columns, n_columns)))
    return Sums.unflatten(flat_sums, n_columns, slopes * len(trial.covariance.theta))


def _trial_sums(
    trial: Trial, part: pa.Table, row_indices: np.ndarray, slopes: bool
) -> np.ndarray:
    model_matrix = build_model_matrix(part)
    model_matrix -= trial.centre
    if trial.covariance.mixes_outcomes:
        return compute_stacked_sums(
            trial.covariance, part, row_indices, model_matrix, slopes
        )
    return compute_vecchia_sums(
        trial.covariance,
        part,
        row_indices,
        column_to_matrix(part, EARLIER_NEIGHBORS_COL)[row_indices],
        model_matrix,
        slopes,
    ).flatten()


def _summarize_partition(space: MetricSpace, part: pa.Table) -> pa.Table:
    stats = _compute_summary_stats(
        build_model_matrix(part),
        home_row_indices(part),
        column_to_matrix(part, "y").shape[1],
        _log_distances(space, part),
    )
    return with_columns(stats, {"group": np.full(len(stats), get_group_id(part))})


def _log_distances(space: MetricSpace, part: pa.Table) -> np.ndarray:
    """Return the log distances from each row to its neighbors, excluding co-located ones."""
    metric = space.of(get_group_id(part))
    coords = coordinates(part)
    neighbors = column_to_matrix(part, EARLIER_NEIGHBORS_COL)
    log_distances = np.empty(neighbors.size)
    offset = 0
    for block in row_blocks(len(part)):
        distances = metric.length(
            coords.take(neighbors[block], axis=1) - coords[:, block, None]
        )
        positive_distances = distances[(neighbors[block] >= 0) & (distances > 0)]
        np.log(
            positive_distances,
            out=log_distances[offset : offset + len(positive_distances)],
        )
        offset += len(positive_distances)
    return log_distances[:offset]


def _filter_finite(values: np.ndarray) -> np.ndarray:
    is_finite = np.isfinite(values)
    return values if is_finite.all() else values[is_finite]


def _compute_summary_stats(
    model_matrix: np.ndarray,
    row_indices: np.ndarray,
    n_outcomes: int,
    log_distances: np.ndarray,
) -> pa.Table:
    """Return count, sum, min and max for each model column, the outcomes per observed sample, and the log distances."""
    is_observed = np.isfinite(model_matrix[row_indices, -n_outcomes:]).any(axis=1)
    extra_arrays = np.full(is_observed.sum(), float(n_outcomes)), log_distances
    finite_arrays = map(
        _filter_finite,
        chain((column[row_indices] for column in model_matrix.T), extra_arrays),
    )
    return pa.Table.from_pylist(
        [
            {
                "position": position,
                "n": len(values),
                "total": values.sum(),
                "low": values.min(initial=np.inf),
                "high": values.max(initial=-np.inf),
            }
            for position, values in enumerate(finite_arrays)
        ]
    )
