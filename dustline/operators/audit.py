"""Data quality audits for readings: duplicates, instruments, coordinates and rows dropped by cleaning."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dayofyear,
    first,
    floor,
    format_string,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from dustline.functions import year_of
from dustline.functions.text import MISSING_TEXT
from dustline.operators.filters import drop_missing
from dustline.operators.harmonize import normalize_feed, clean_and_collapse_feed
from dustline.operators.lookups import join_sites
from dustline.operators.relational import (
    distinct_rows,
    sort_keys,
    sort_nulls_last,
    union_by_name,
)
from dustline.operators.replicates import instrument_number
from dustline.operators.skew import reduce_per_key
from dustline.schema import AUDIT_KEY, MEASUREMENT_KEY, PARTITION_KEY, SITE_DAY

POC_KEY = ("aqs_param_code", "param_name", "poc")


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def get_audit_key(readings: DataFrame) -> list[str]:
    """Return the ``AUDIT_KEY`` columns that are present in ``readings``."""
    return [name for name in AUDIT_KEY if name in readings.columns]


def summarize_duplicates(
    readings: DataFrame, by: Sequence[str] = (), keys: Sequence[str] | None = None
) -> DataFrame:
    """Count rows, distinct keys, duplicate keys and extra rows, per group or overall."""
    keys = get_audit_key(readings) if keys is None else keys
    key_counts = distinct_rows(
        readings, list(dict.fromkeys([*by, *keys])), count_as="n"
    )
    return key_counts.groupBy(*by).agg(
        _sum_or_zero("n").alias("n_rows"),
        count("*").alias("distinct_keys"),
        count_if(col("n") > 1).alias("dup_keys"),
        _sum_or_zero(col("n") - 1).alias("extra_rows"),
    )


def compare_duplicates(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one duplicate summary row per labelled dataset, including the key columns used."""
    return union_by_name(
        *(
            summarize_duplicates(readings).select(
                lit(label).alias("dataset"),
                lit(", ".join(get_audit_key(readings))).alias("key_cols"),
                "*",
            )
            for label, readings in datasets.items()
        )
    )


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare duplicates in two releases per parameter and year, and count resolved, dropped and added keys.

    A key is resolved if it has multiple old rows and exactly one new row. Each release is audited on its
    own key columns, and keys are matched across releases on their common columns.
    """
    releases = {"old": old, "new": new}
    keys = {
        label: list(dict.fromkeys([*PARTITION_KEY, *get_audit_key(df)]))
        for label, df in releases.items()
    }
    combined = union_by_name(
        *(
            df.select(*keys[label], lit(1).alias(label))
            for label, df in releases.items()
        )
    )

    metrics = {}
    for label, n in zip(releases, map(col, releases)):
        release_metrics = {
            "rows": n,
            "keys": n > 0,
            "dup_keys": n > 1,
            "extra_rows": greatest(n - 1, lit(0)),
        }
        metrics |= {
            f"{label}_{name}": metric.cast("long")
            for name, metric in release_metrics.items()
        }
    sums = [F.sum(name).alias(name) for name in metrics]

    def count_per_key(df: DataFrame, common_keys: list[str]) -> DataFrame:
        all_keys = list(dict.fromkeys([*common_keys, *keys["old"], *keys["new"]]))
        counts = (
            df.groupBy(all_keys)
            .agg(*(count(label).alias(label) for label in releases))
            .withColumns(metrics)
        )
        return (
            counts
            if all_keys == common_keys
            else counts.groupBy(common_keys).agg(*sums)
        )

    counts = reduce_per_key(
        combined, [name for name in keys["old"] if name in keys["new"]], count_per_key
    )
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    return counts.groupBy(*PARTITION_KEY).agg(
        *sums,
        count_if((old_rows > 1) & (new_rows == 1)).alias("n_resolved"),
        count_if(new_rows == 0).alias("n_dropped"),
        count_if(old_rows == 0).alias("n_added"),
    )


def find_duplicate_keys(
    readings: DataFrame, keys: Sequence[str] = AUDIT_KEY
) -> DataFrame:
    """Return the keys with multiple rows. ``n_values > 1`` indicates conflicting values, not just duplicates."""

    def summarize_values(df: DataFrame, by: list[str]) -> DataFrame:
        value_counts = distinct_rows(df, [*by, "fact_value"], count_as="n")
        return value_counts.groupBy(*by).agg(
            F.sum("n").alias("n_rows"),
            count("fact_value").alias("n_values"),
            F.min("fact_value").alias("min_value"),
            F.max("fact_value").alias("max_value"),
        )

    return reduce_per_key(readings, keys, summarize_values).filter(col("n_rows") > 1)


def poc_counts(readings: DataFrame) -> DataFrame:
    """Count readings per parameter and instrument (POC)."""
    return distinct_rows(readings, POC_KEY, count_as="n_obs")


def poc_usage(counts: DataFrame) -> DataFrame:
    """List each parameter's instruments from :func:`poc_counts` output, ranking parameters by instrument count."""
    usage = counts.groupBy("aqs_param_code", "param_name").agg(
        count("*").alias("n_pocs"),
        array_join(sort_array(collect_list("poc")), ", ").alias("pocs"),
        F.sum("n_obs").alias("total_obs"),
    )
    # The unpartitioned window is safe: it has one row per parameter, regardless of the number of readings.
    rank_window = Window.orderBy(
        *sort_keys(["-n_pocs", "aqs_param_code", "param_name"])
    )
    return usage.withColumn(
        "sort_position", row_number().over(rank_window).cast("long")
    )


def multi_poc_params(counts: DataFrame) -> DataFrame:
    """Format :func:`poc_counts` output like ``POC 1: 40; POC 2: 3`` for parameter names with multiple POCs."""
    label = format_string("POC %s: %d", coalesce("poc", lit(MISSING_TEXT)), "n_obs")
    entry = struct(col("poc").isNull(), "poc", label.alias("label"))
    summary = (
        counts.groupBy("param_name", "poc")
        .agg(F.sum("n_obs").alias("n_obs"))
        .groupBy("param_name")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .filter(size("entries") > 1)
        .select("param_name", array_join("entries.label", "; ").alias("poc_counts"))
    )
    return sort_nulls_last(summary, ["param_name"])


def single_reading_share(readings: DataFrame) -> DataFrame:
    """Report how often a site-day has one reading, repeated readings from one instrument, or multiple instruments."""
    by = ["network", "param_name"]

    def count_per_site_day(df: DataFrame, site_day: list[str]) -> DataFrame:
        instruments = distinct_rows(df, [*by, *site_day, "poc"], count_as="n")
        return instruments.groupBy(*by, *site_day).agg(
            F.sum("n").alias("n_rows"), count("*").alias("n_pocs")
        )

    site_days = reduce_per_key(readings, SITE_DAY, count_per_site_day)
    summary = site_days.groupBy(*by).agg(
        count("*").alias("n_site_days"),
        count_if(col("n_rows") == 1).alias("n_single"),
        count_if((col("n_rows") > 1) & (col("n_pocs") == 1)).alias("n_repeated"),
        count_if(col("n_pocs") > 1).alias("n_multi_poc"),
    )
    return summary.withColumn("share_single", col("n_single") / col("n_site_days"))


def colocated_agreement(readings: DataFrame) -> DataFrame:
    """Compare each site-day's lowest-numbered instrument with the others, reporting means and RMS difference."""

    def pair_instruments(df: DataFrame, site_day: list[str]) -> DataFrame:
        key = list(dict.fromkeys([*site_day, *MEASUREMENT_KEY]))
        instruments = (
            df.groupBy(*key, instrument_number().alias("instrument"))
            .agg(avg("fact_value").alias("other"))
            .filter(col("instrument") < math.inf)
        )
        window = Window.partitionBy(*key).orderBy("instrument")
        return instruments.withColumns(
            {
                "lowest": first("other").over(window),
                "position": row_number().over(window),
            }
        ).filter(col("position") > 1)

    pairs = reduce_per_key(
        drop_missing(readings, [*SITE_DAY, "fact_value"]), SITE_DAY, pair_instruments
    )
    difference = col("other") - col("lowest")
    return pairs.groupBy("param_name", "units").agg(
        count("*").alias("n_pairs"),
        avg("lowest").alias("mean_lowest"),
        avg("other").alias("mean_other"),
        sqrt(avg(difference * difference)).alias("rms_difference"),
    )


def missing_coordinates(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count and percentage of readings with a null longitude or latitude."""
    counts = readings.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if(col("longitude").isNull() | col("latitude").isNull()).alias(
            "n_missing"
        ),
    )
    return counts.withColumn(
        "pct_missing", try_divide(100 * col("n_missing"), col("n_rows"))
    )


def site_match_audit(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """Report the raw row count of each site in the feed and how it matched the site dimension."""
    counts = distinct_rows(
        normalize_feed(feed), ["network", "site_code"], count_as="n_rows"
    )
    return join_sites(counts, sites).fillna({"matched_by": "none"})


def cleaning_funnel(feed: DataFrame, params: DataFrame) -> DataFrame:
    """Count raw rows, rows removed by each cleaning rule and remaining rows, per network and year."""
    collapsed = clean_and_collapse_feed(
        feed.withColumn("n_raw", lit(1)), params, {"n_raw": F.sum}, keep_unlisted=True
    )
    n_raw, n_distinct, n_replicates = map(col, ("n_raw", "n_readings", "n_replicates"))
    is_listed = col("param_name").isNotNull()
    return collapsed.groupBy("network", year_of("fact_date").alias("fact_year")).agg(
        _sum_or_zero(n_raw).alias("n_raw"),
        _sum_or_zero(n_raw - n_distinct).alias("n_copies"),
        _sum_or_zero(when(~is_listed, n_distinct)).alias("n_other_params"),
        _sum_or_zero(when(is_listed, n_distinct - n_replicates)).alias("n_other_pocs"),
        _sum_or_zero(when(is_listed, n_replicates - 1)).alias("n_averaged"),
        count_if(is_listed).alias("n_clean"),
    )


def release_coverage(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the site-days in both releases, only the old and only the new, per parameter and year."""
    # Pack each site's days into 64-bit bitmaps to shrink the shuffle. Bit 0 of a null year encodes a null date.
    day = coalesce(dayofyear("fact_date"), lit(0))
    day_bit = call_function("shiftleft", lit(1).cast("long"), day % 64)
    combined = union_by_name(
        old.withColumn("old", day_bit), new.withColumn("new", day_bit)
    )
    bitmaps = combined.groupBy(
        "aqs_param_code",
        year_of("fact_date").alias("fact_year"),
        "network",
        "site_code",
        floor(day / 64),
    ).agg(
        *(
            coalesce(bit_or(release), lit(0)).alias(release)
            for release in ("old", "new")
        )
    )

    n_both = bit_count(col("old").bitwiseAND(col("new")))
    return bitmaps.groupBy("aqs_param_code", "fact_year").agg(
        F.sum(n_both).alias("n_both"),
        F.sum(bit_count("old") - n_both).alias("n_only_old"),
        F.sum(bit_count("new") - n_both).alias("n_only_new"),
    )


def summarize_partitions(release: DataFrame) -> DataFrame:
    """Return the row count, non-null value count and value range of each parameter-year partition."""
    return release.groupBy("aqs_param_code", "fact_year").agg(
        count("*").alias("n_rows"),
        count("fact_value").alias("n_values"),
        F.min("fact_value").alias("min_value"),
        F.max("fact_value").alias("max_value"),
    )
