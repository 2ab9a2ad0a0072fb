"""Kernel density estimates and histograms, returned as DataFrames for plotting."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    date_from_unix_date,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from dustline.operators.profile import is_within_sd, moments_from_counts
from dustline.operators.quantiles import quantiles_from_counts, count_values_per_column
from dustline.operators.relational import join_null_safe
from dustline.runtime.scratch import broadcast_if_small, materialize

CURVE_POINTS = 512

# The Gaussian kernel is below 1e-8 of its peak this many bandwidths from its centre.
KERNEL_CUTOFF = 6.1

# Values are binned before evaluating the kernel. At this resolution the error is under 0.1%.
BINS_PER_BANDWIDTH = 32


def density(
    readings: DataFrame,
    by: Sequence[str] = ("param_name",),
    num_points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate and the median detection limit (MDL) per group.

    Each curve has ``num_points`` evenly spaced points spanning the values and the median MDL.
    Groups with fewer than two distinct values are omitted.
    """
    return density_from_counts(*get_value_counts_and_mdl(readings, by), by, num_points)


def density_within_sd(
    readings: DataFrame,
    by: Sequence[str] = ("param_name",),
    num_points: int = CURVE_POINTS,
) -> DataFrame:
    """Estimate the density of values within one standard deviation of the group mean.

    The median MDL is still computed over all readings.
    """
    counts, median_mdls = get_value_counts_and_mdl(readings, by)
    return density_from_counts(
        filter_counts_within_sd(counts, moments_from_counts(counts, by), by),
        median_mdls,
        by,
        num_points,
    )


def get_value_counts_and_mdl(
    readings: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each group's value counts and ``median_mdl``, computed in a single scan."""
    value_counts, mdl_counts = count_values_per_column(
        readings, by, ["fact_value", "mdl"]
    )
    return value_counts, quantiles_from_counts(
        mdl_counts, by, {"median_mdl": 0.5}
    ).drop("n_values")


def filter_counts_within_sd(
    counts: DataFrame, moments: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Filter value counts to values within one standard deviation of the group mean."""
    return (
        join_null_safe(counts, broadcast_if_small(moments), by)
        .filter(is_within_sd("value"))
        .select(counts.columns)
    )


def density_from_counts(
    counts: DataFrame,
    median_mdls: DataFrame,
    by: Sequence[str],
    num_points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute :func:`density` from value counts and each group's ``median_mdl``."""
    kde_params = broadcast_if_small(
        _compute_grid_and_bandwidth(
            counts, median_mdls.select(*by, "median_mdl"), by, num_points
        )
    )
    kernel_sums = _kernel_sums(join_null_safe(counts, kde_params, by), by, num_points)
    grid = kde_params.withColumn(
        "point_index", explode(sequence(lit(0), lit(num_points - 1)))
    )
    x = col("start") + col("point_index") * col("step")
    scale = col("n_values") * col("bandwidth") * math.sqrt(2 * math.pi)
    return join_null_safe(grid, kernel_sums, [*by, "point_index"], "left").select(
        *by,
        "point_index",
        when(col("point_index") == num_points - 1, col("stop")).otherwise(x).alias("x"),
        (coalesce("kernel_sum", lit(0.0)) / scale).alias("density"),
        "bandwidth",
        "median_mdl",
    )


def _compute_grid_and_bandwidth(
    counts: DataFrame, median_mdls: DataFrame, by: Sequence[str], num_points: int
) -> DataFrame:
    """Compute each group's evaluation grid and bandwidth (Silverman's rule of thumb)."""
    quartiles = broadcast_if_small(
        quantiles_from_counts(counts, by, {"q25": 0.25, "q75": 0.75})
    )
    # Shift values by the first quartile to avoid catastrophic cancellation in the variance.
    offset = col("value") - col("q25")
    weight = col("count")
    n = col("n_values")
    sum_of_squares = F.sum(weight * offset * offset) - F.sum(weight * offset) ** 2 / n
    sd = sqrt(try_divide(sum_of_squares, n - 1))
    non_constant_groups = (
        join_null_safe(counts, quartiles, by)
        .groupBy(*by, "n_values", (col("q75") - col("q25")).alias("iqr"))
        .agg(sd.alias("sd"), F.min("value").alias("low"), F.max("value").alias("high"))
        .filter(col("low") < col("high"))
    )
    robust_sd = least("sd", when(col("iqr") > 0, col("iqr") / 1.34))
    start = least("low", "median_mdl")
    stop = greatest("high", "median_mdl")
    return join_null_safe(non_constant_groups, median_mdls, by, "left").select(
        *by,
        "n_values",
        "median_mdl",
        (0.9 * robust_sd * F.pow(n, -0.2)).alias("bandwidth"),
        start.alias("start"),
        stop.alias("stop"),
        ((stop - start) / (num_points - 1)).alias("step"),
    )


def _kernel_sums(counts: DataFrame, by: Sequence[str], num_points: int) -> DataFrame:
    """Sum the weighted kernel at each grid point over the value bins within ``KERNEL_CUTOFF``."""
    offset = (col("value") - col("start")) / col("bandwidth")
    bins = counts.groupBy(
        *by,
        (col("step") / col("bandwidth")).alias("spacing"),
        rint(offset * BINS_PER_BANDWIDTH),
    ).agg(
        (F.sum(offset * col("count")) / F.sum("count")).alias("centre"),
        F.sum("count").alias("weight"),
    )

    first_index = greatest(
        ceil((col("centre") - KERNEL_CUTOFF) / col("spacing")), lit(0)
    )
    last_index = least(
        floor((col("centre") + KERNEL_CUTOFF) / col("spacing")), lit(num_points - 1)
    )
    point_indices = when(
        first_index <= last_index,
        sequence(first_index.cast("int"), last_index.cast("int")),
    )
    distance = col("point_index") * col("spacing") - col("centre")
    return (
        bins.withColumn("point_index", explode(point_indices))
        .groupBy(*by, "point_index")
        .agg(F.sum(col("weight") * exp(-0.5 * distance * distance)).alias("kernel_sum"))
    )


def date_histogram(
    readings: DataFrame,
    by: Sequence[str] = ("param_name",),
    bin_width: int = 30,
    weight: str | None = None,
) -> DataFrame:
    """Count readings per group in bins of ``bin_width`` days, including empty bins.

    All groups share the same right-closed bins, centred on multiples of the width since the Unix
    epoch. If ``weight`` is given, that column is summed instead of counting rows.
    """
    bin_index = ceil((unix_date("fact_date") - bin_width / 2) / bin_width).cast("int")
    counts = materialize(
        readings.filter(col("fact_date").isNotNull())
        .groupBy(*by, bin_index.alias("bin"))
        .agg((F.sum(weight) if weight else count("*")).alias("n_obs"))
    )
    first_bin, last_bin = counts.agg(F.min("bin"), F.max("bin")).first()
    bin_range = sequence(lit(first_bin or 0), lit(last_bin or 0))
    grid = counts.select(*by).distinct().withColumn("bin", explode(bin_range))
    return join_null_safe(grid, counts, [*by, "bin"], "left").select(
        *by,
        date_from_unix_date(col("bin") * bin_width).alias("bin_center"),
        coalesce("n_obs", lit(0)).alias("n_obs"),
    )


def site_count_histogram(site_counts: DataFrame, num_bins: int = 30) -> DataFrame:
    """Count sites in equal-width bins of ``n_obs``.

    Bins are right-closed, with the first and last centred on the minimum and maximum count. If every
    site has the same count there is a single bin.
    """
    frequencies = materialize(site_counts.groupBy("n_obs").count())
    min_obs, max_obs = frequencies.agg(F.min("n_obs"), F.max("n_obs")).first()
    if min_obs is None:
        min_obs, max_obs, num_bins = 0, 0, 0
    elif min_obs == max_obs:
        num_bins = 1
    span = max(max_obs - min_obs, 1)
    num_steps = max(num_bins - 1, 1)

    # Use integer arithmetic so that a count on a bin edge always falls into the lower bin.
    bin_index = call_function(
        "div", 2 * num_steps * (col("n_obs") - min_obs) + (span - 1), lit(2 * span)
    )
    bin_counts = frequencies.groupBy(bin_index.alias("id")).agg(
        F.sum("count").alias("n_sites")
    )
    grid = site_counts.sparkSession.range(0, num_bins, numPartitions=1)
    return grid.join(bin_counts, "id", "left").select(
        col("id").cast("int").alias("bin_index"),
        (min_obs + col("id") * (span / num_steps)).alias("bin_center"),
        coalesce("n_sites", lit(0)).alias("n_sites"),
    )
