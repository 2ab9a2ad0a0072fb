"""Two reductions that shrink a large group's covariance matrix without changing its likelihood.

First, co-located samples differ only by noise, so they are replaced by their mean with a smaller
nugget. Second, locations whose correlation is within rounding error of zero are split into independent
patches (connected components), whose likelihood sums are additive.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    try_add,
    zip_with,
)

from dustline.runtime.scratch import materialize
from dustline.runtime.session import create_local_df
from dustline.spatial.dense.blocks import blocked_sums
from dustline.spatial.dense.by_size import solve_by_size
from dustline.spatial.kernels.arrays import (
    coordinates,
    get_group_id,
    column_to_matrix,
    column_to_vector,
)
from dustline.spatial.kernels.conditionals import compute_dense_sums
from dustline.spatial.kernels.covariance import Covariance
from dustline.spatial.kernels.matern import correlation
from dustline.spatial.kernels.sums import Sums
from dustline.spatial.passes import Trial

_NEGLIGIBLE_CORRELATION = 1e-14

# If label propagation has not converged after this many iterations, the group is treated as one patch.
_LABELLING_STEPS = 25


def exact_sums(
    points: DataFrame, trials: Sequence[Trial], block_size: int
) -> list[Sums]:
    """Compute the dense likelihood sums per trial, treating each trial's points as a separate ``group``."""
    covariances = {trial_id: trial.covariance for trial_id, trial in enumerate(trials)}
    num_columns = len(trials[0].centre)
    num_axes = len(trials[0].covariance.family.axes)
    locations = materialize(_aggregate_by_location(points, trials))
    labelled_locations = locations.join(
        _label_connected_cells(locations, num_axes), ["group", "cell"]
    )

    def solve_large(df: DataFrame, sizes: dict[int, int]) -> dict[int, dict]:
        group_by_patch = dict(df.select("patch", "group").distinct().collect())
        covariance_by_patch = {
            patch: covariances[group] for patch, group in group_by_patch.items()
        }
        sums_by_patch = blocked_sums(df, covariance_by_patch, sizes, block_size)
        return {
            patch: {"group": group_by_patch[patch], "sums": sums.flatten()}
            for patch, sums in sums_by_patch.items()
        }

    patches = solve_by_size(
        materialize(
            labelled_locations.select("group", "patch", "loc", "repeats", "means")
        ),
        "patch",
        "group long, sums array<double>",
        partial(_solve_patch, covariances),
        solve_large,
        block_size,
    )
    totals = (
        patches.select("group", posexplode("sums"))
        .groupBy("group", "pos")
        .sum("col")
        .toArrow()
    )
    totals = totals.sort_by("pos").rename_columns(["group", "pos", "total"])

    scatter_exprs = (
        F.sum(col("scatter")[k]) for k in range(num_columns * (num_columns + 1) // 2)
    )
    replicate_stats = locations.groupBy("group").agg(
        F.sum("repeats"), F.sum(log("repeats")), array(*scatter_exprs)
    )
    results = {}
    for group, n, log_repeats, upper_triangle in replicate_stats.collect():
        location_sums = Sums.unflatten(
            column_to_vector(totals, "total")[
                column_to_vector(totals, "group") == group
            ],
            num_columns,
            0,
        )
        nugget = covariances[group].terms.nugget.item()
        scatter = np.zeros((num_columns, num_columns))
        scatter[np.triu_indices(num_columns)] = scatter.T[
            np.triu_indices(num_columns)
        ] = upper_triangle
        logdet = (
            location_sums.logdet
            + (n - location_sums.n) * math.log(nugget)
            + log_repeats
        )
        results[group] = Sums.without_slopes(
            n, logdet, location_sums.gram + scatter / nugget
        )
    return [results[trial_id] for trial_id in covariances]


def _reach(covariance: Covariance) -> list[float]:
    """Return the per-axis cutoff distance beyond which the correlation is negligible."""
    scaled_distances = np.arange(1.0, 54.0)
    scaled_cutoff = scaled_distances[
        correlation(scaled_distances, covariance.terms.smoothness.item())
        < _NEGLIGIBLE_CORRELATION
    ][0]
    cutoff = scaled_cutoff * math.exp(covariance.terms.log_range.item())
    return [cutoff * covariance.stretch[label] for label in covariance.family.axes]


def _aggregate_by_location(points: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Compute the sample count, column means, scatter matrix and grid cell per trial and location."""
    trial_rows = [
        (trial.group, i, trial.centre, _reach(trial.covariance))
        for i, trial in enumerate(trials)
    ]
    # Each group has only a few trials, so MAX_GROUPS bounds the broadcast size.
    trials_df = create_local_df(
        points.sparkSession,
        trial_rows,
        "group long, trial long, centre array<double>, reach array<double>",
    )
    raw = concat(lit([1.0]), *(["x"] if "x" in points.columns else []), array("y"))
    centred = [col("raw")[k] - col("centre")[k] for k in range(len(trials[0].centre))]
    scatter_exprs = (
        F.sum(a * b) - F.sum(a) * avg(b)
        for a, b in combinations_with_replacement(centred, 2)
    )
    return (
        points.withColumn("raw", raw)
        .join(broadcast(trials_df), "group")
        .withColumn("group", col("trial"))
        .groupBy(
            "group",
            "loc",
            zip_with("loc", "reach", lambda coord, cutoff: coord / cutoff).alias(
                "scaled"
            ),
        )
        .agg(
            count("*").alias("repeats"),
            array(*map(avg, centred)).alias("means"),
            array(*scatter_exprs).alias("scatter"),
        )
        .withColumn("cell", transform("scaled", lambda coord: floor(coord)))
    )


def _label_connected_cells(places: DataFrame, axes: int) -> DataFrame:
    """Label each occupied cell with its connected component (``patch``), linking cells within the cutoff."""
    bounds = (
        array(*(agg_func(col("scaled")[k]) for k in range(axes))).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    )
    cells = places.groupBy("group", "cell").agg(*bounds)
    cells = materialize(cells.withColumn("node", monotonically_increasing_id()))

    adjacent_cells = (
        array(
            *(try_add(col("cell")[k], lit(offset)) for k, offset in enumerate(offsets))
        )
        for offsets in product((-1, 0, 1), repeat=axes)
    )
    candidates = cells.select(
        "group",
        explode(array(*adjacent_cells)).alias("cell"),
        struct("*").alias("other"),
    )
    low = col("low")
    high = col("high")
    other = col("other")
    gaps = (
        greatest(low[k] - other.high[k], other.low[k] - high[k], lit(0.0))
        for k in range(axes)
    )
    connected_pairs = cells.join(candidates, ["group", "cell"]).filter(
        sum(gap * gap for gap in gaps) <= 1
    )
    edges = materialize(
        connected_pairs.select("group", "cell", "node", other.node.alias("neighbor"))
    )

    labels = cells.withColumn("patch", col("node"))
    for _ in range(_LABELLING_STEPS):
        neighbor_labels = edges.join(
            labels.select(col("node").alias("neighbor"), "patch"), "neighbor"
        )
        min_label = F.min("patch").alias("patch")
        is_growing = (F.min("patch") < F.max("patch")).alias("growing")
        labels = materialize(
            neighbor_labels.groupBy("group", "cell", "node").agg(min_label, is_growing)
        )
        if labels.filter("growing").isEmpty():
            return labels.select("group", "cell", "patch")
    unconverged_groups = (
        labels.filter("growing").groupBy("group").agg(F.min("patch").alias("whole"))
    )
    patch = coalesce("whole", "patch").alias("patch")
    return labels.join(unconverged_groups, "group", "left").select(
        "group", "cell", patch
    )


def _solve_patch(covariances: Mapping[int, Covariance], places: pa.Table) -> dict:
    group = get_group_id(places)
    repeats = column_to_vector(places, "repeats")
    sums = compute_dense_sums(
        covariances[group],
        coordinates(places),
        column_to_matrix(places, "means"),
        False,
        repeats,
    )
    return {"group": group, "sums": sums.flatten()}
