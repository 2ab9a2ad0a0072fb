"""Descriptive statistics of readings. Missing input values must be null, never NaN."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    datediff,
    floor,
    get,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from dustline.functions import is_finite, is_sentinel, month_floor, year_of
from dustline.operators.filters import filter_by_param
from dustline.operators.quantiles import exact_quantiles
from dustline.operators.relational import join_null_safe, sort_nulls_last
from dustline.runtime.scratch import broadcast_if_small

PARAM_KEY = ("aqs_param_code", "param_name", "units")

# 2^14 HyperLogLog registers give distinct counts a standard error below 1%.
DISTINCT_SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def below_mdl() -> Column:
    """Return whether a value is strictly below its detection limit (MDL), or null if either is missing."""
    return col("fact_value") < col("mdl")


def share_below_mdl() -> Column:
    """Return the proportion of readings below their MDL, among those with both a value and an MDL."""
    return avg(below_mdl().cast("int"))


def _with_gap_stats(df: DataFrame) -> DataFrame:
    """Add the median and maximum gap between consecutive dates in ``days``.

    The array holds distinct dates, so its size is bounded by the date range.
    """
    next_days = F.slice("days", 2, size("days"))
    gaps = array_compact(
        zip_with(next_days, "days", lambda next_day, day: datediff(next_day, day))
    )
    last_index = size("gaps") - 1
    middle_gaps = [
        get("gaps", round_fn(last_index / 2).cast("int")) for round_fn in (floor, ceil)
    ]
    return (
        df.withColumn("days", sort_array("days"))
        .withColumn("gaps", sort_array(gaps))
        .withColumns(
            {
                "time_res_days": (middle_gaps[0] + middle_gaps[1]) / 2,
                "max_gap_days": array_max("gaps"),
            }
        )
        .drop("gaps")
    )


def compute_marginals(
    readings: DataFrame, dimensions: Sequence[str], by: Sequence[str] = PARAM_KEY
) -> DataFrame:
    """Compute counts, sums, minimums and maximums per group along each dimension in a single scan.

    ``margin`` identifies the dimension a row is grouped by; its other dimensions are null.
    """
    margin = coalesce(*(when(grouping(name) == 0, name) for name in dimensions))
    return readings.groupingSets(
        [[*by, name] for name in dimensions], *by, *dimensions
    ).agg(
        margin.alias("margin"),
        F.count("*").alias("n_obs"),
        F.count("fact_value").alias("n_values"),
        F.sum("fact_value").alias("sum_values"),
        F.count(below_mdl()).alias("n_compared"),
        count_if(below_mdl()).alias("n_below"),
        F.min("fact_value").alias("min_value"),
        F.max("fact_value").alias("max_value"),
        F.min("mdl").alias("min_mdl"),
        F.max("mdl").alias("max_mdl"),
    )


def summary_by_param(readings: DataFrame, by: Sequence[str] = PARAM_KEY) -> DataFrame:
    """Summarize each parameter: reading, site and day counts, ranges, proportion below MDL and sampling interval.

    A null site or date counts as one distinct value.
    """
    return summary_from_marginals(
        compute_marginals(readings, ["fact_date", "site_code"], by), by
    )


def summary_from_marginals(
    marginals: DataFrame, by: Sequence[str] = PARAM_KEY
) -> DataFrame:
    """Compute :func:`summary_by_param` from :func:`compute_marginals` output that includes day and site."""
    is_daily = col("margin") == "fact_date"

    def sum_over_days(name: str) -> Column:
        return F.sum(when(is_daily, col(name)))

    summary = marginals.groupBy(*by).agg(
        sum_over_days("n_obs").alias("n_obs"),
        count_if(col("margin") == "site_code").alias("n_sites"),
        count_if(is_daily).alias("n_days"),
        F.min("fact_date").alias("first_date"),
        F.max("fact_date").alias("last_date"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.min("min_mdl").alias("min_mdl"),
        F.max("max_mdl").alias("max_mdl"),
        try_divide(sum_over_days("n_below"), sum_over_days("n_compared")).alias(
            "prop_below_mdl"
        ),
        collect_list("fact_date").alias("days"),
    )
    return _with_gap_stats(summary).drop("days", "max_gap_days")


def approx_summary(readings: DataFrame, by: Sequence[str] = PARAM_KEY) -> DataFrame:
    """Compute a single-pass profile using fixed-size sketches, for releases too large to count exactly."""

    def estimate_distinct_count(*columns: str) -> Column:
        # Hash first so that null counts as a distinct value.
        return hll_sketch_estimate(
            hll_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_BITS)
        )

    return readings.groupBy(*by).agg(
        F.count("*").alias("n_obs"),
        estimate_distinct_count("site_code").alias("n_sites"),
        estimate_distinct_count("fact_date").alias("n_days"),
        estimate_distinct_count("site_code", "fact_date").alias("n_site_days"),
        percentile_approx("mdl", 0.5, QUANTILE_ACCURACY).alias("median_mdl"),
    )


def approx_feed_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the raw values per network, code and year."""
    quantiles = percentile_approx("fact_value", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        feed.filter(is_finite("fact_value") & ~is_sentinel("fact_value"))
        .groupBy("network", "feed_code", year_of("fact_date").alias("fact_year"))
        .agg(
            F.count("*").alias("n_values"),
            *(quantiles[i].alias(name) for i, name in enumerate(("q10", "q50", "q90"))),
        )
    )


def prop_below_mdl(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each group's readings with both a value and an MDL, and the number and proportion below the MDL."""
    return readings.groupBy(*by).agg(
        F.count("*").alias("n_obs"),
        F.count(below_mdl()).alias("n_compared"),
        count_if(below_mdl()).alias("n_below"),
        share_below_mdl().alias("prop_below_mdl"),
    )


def sampling_interval(readings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's number of sample days and the median and maximum gap between them."""
    # collect_set deduplicates within each task, and the set size is bounded by the date range.
    gap_stats = _with_gap_stats(
        readings.groupBy(*by).agg(collect_set("fact_date").alias("days"))
    )
    return gap_stats.select(
        *by, size("days").cast("long").alias("n_dates"), "time_res_days", "max_gap_days"
    )


def median_mdl(readings: DataFrame, by: Sequence[str] = ("param_name",)) -> DataFrame:
    """Compute the exact median MDL per group, omitting groups without an MDL."""
    return exact_quantiles(readings, by, "mdl", {"median_mdl": 0.5}).drop("n_values")


def value_moments(
    readings: DataFrame, by: Sequence[str] = ("param_name",), column: str = "fact_value"
) -> DataFrame:
    """Compute the mean (``mean_value``) and sample standard deviation (``sd_value``) per group."""
    # Clamp the mean to [min, max]: floating-point error can push it out of range when all values are equal.
    mean = greatest(F.min(column), least(F.max(column), avg(column)))
    return readings.groupBy(*by).agg(
        mean.alias("mean_value"), stddev_samp(column).alias("sd_value")
    )


def moments_from_counts(
    counts: DataFrame, by: Sequence[str] = ("param_name",)
) -> DataFrame:
    """Compute :func:`value_moments` from value counts. Groups without values are omitted."""
    value, weight = col("value"), col("count")
    mean = greatest(
        F.min(value), least(F.max(value), F.sum(weight * value) / F.sum(weight))
    )
    with_mean = join_null_safe(
        counts,
        broadcast_if_small(counts.groupBy(*by).agg(mean.alias("mean_value"))),
        by,
    )
    sum_of_squares = F.sum(weight * (value - col("mean_value")) ** 2)
    return with_mean.groupBy(*by, "mean_value").agg(
        sqrt(try_divide(sum_of_squares, F.sum(weight) - 1)).alias("sd_value")
    )


def value_stats(readings: DataFrame, by: Sequence[str] = ("param_name",)) -> DataFrame:
    """Compute the mean, standard deviation and median MDL per group."""
    return join_null_safe(
        value_moments(readings, by), median_mdl(readings, by), by, "left"
    )


def attach_group_stats(
    readings: DataFrame, by: Sequence[str] = ("param_name",), column: str = "fact_value"
) -> DataFrame:
    """Add the group's ``mean_value`` and ``sd_value`` to each row, broadcasting them if small to avoid a shuffle."""
    return join_null_safe(
        readings, broadcast_if_small(value_moments(readings, by, column)), by
    )


def within_sd(
    readings: DataFrame,
    by: Sequence[str] = ("param_name",),
    column: str = "fact_value",
    k: float = 1.0,
) -> DataFrame:
    """Keep the rows within ``k`` standard deviations of the group mean. Groups with a single value are dropped."""
    return attach_group_stats(readings, by, column).filter(is_within_sd(column, k))


def is_within_sd(column: str, k: float = 1.0) -> Column:
    mean = col("mean_value")
    max_deviation = k * col("sd_value")
    return col(column).between(mean - max_deviation, mean + max_deviation)


def site_counts(
    readings: DataFrame, param_name: str, weight: str | None = None
) -> DataFrame:
    """Count one parameter's readings per site, sorted by count in descending order.

    If ``weight`` is given, that column is summed instead of counting rows.
    """
    count = F.sum(weight) if weight else F.count("*")
    counts = (
        filter_by_param(readings, param_name)
        .groupBy("site_code")
        .agg(count.alias("n_obs"))
    )
    return sort_nulls_last(counts, ["-n_obs", "site_code"])


def monthly_profile(readings: DataFrame) -> DataFrame:
    """Compute the count, mean and proportion below MDL per parameter and month. Supports streaming input."""
    return readings.groupBy(
        "param_name", month_floor("fact_date").alias("year_month")
    ).agg(
        F.count("*").alias("n_obs"),
        avg("fact_value").alias("mean_value"),
        share_below_mdl().alias("prop_below_mdl"),
    )


def monthly_means(readings: DataFrame) -> DataFrame:
    """Compute the mean per parameter and month, omitting months without readings."""
    return monthly_profile(readings).select("param_name", "year_month", "mean_value")


def monthly_means_from_daily(daily_marginals: DataFrame) -> DataFrame:
    """Compute :func:`monthly_means` from the daily rows of :func:`compute_marginals`."""
    mean = try_divide(F.sum("sum_values"), F.sum("n_values")).alias("mean_value")
    return daily_marginals.groupBy(
        "param_name", month_floor("fact_date").alias("year_month")
    ).agg(mean)
