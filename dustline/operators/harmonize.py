"""Harmonize the raw feeds of both networks into a common readings schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when, xxhash64

from dustline.functions import (
    blank_to_null,
    finite,
    is_sentinel,
    pad_code,
    without_sentinel,
    year_of,
)
from dustline.operators.filters import nullify_sentinels
from dustline.operators.lookups import SITE_KEY, Lookups, join_params, join_sites
from dustline.operators.relational import distinct_rows
from dustline.operators.replicates import (
    AVERAGED_COLUMNS,
    Aggregate,
    collapse_replicates,
)
from dustline.operators.skew import HotKeys
from dustline.runtime.scratch import materialize
from dustline.schema import FEED_CODE_COLUMN, MEASUREMENTS, READINGS, SITE_DAY

# Deduplication key: feed rows that match on these columns are duplicates.
FEED_COLUMNS = (
    "network",
    "site_code",
    "poc",
    "fact_date",
    "feed_code",
    "units",
    "fact_value",
    "mdl",
)


def conform_feed_schema(
    raw_feed: DataFrame, network: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Map a network's raw feed to the common schema, with its parameter code as ``feed_code``."""
    feed = raw_feed.withColumns(
        {"network": lit(network), "feed_code": col(FEED_CODE_COLUMN[network])}
    )
    return feed.select(*FEED_COLUMNS, *extra_columns)


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Pad site codes and nullify blanks, NaN and infinity so that equivalent readings compare equal."""
    return feed.withColumns(
        {
            "site_code": pad_code(blank_to_null("site_code")),
            **{name: blank_to_null(name) for name in ("poc", "feed_code", "units")},
            **{name: finite(name) for name in ("fact_value", "mdl")},
        }
    )


def filter_known_params(feed: DataFrame, lookups: Lookups) -> DataFrame:
    """Keep the feed rows that match the parameter lookup. Apply early to reduce shuffle size."""
    return feed.join(lookups.params, ["network", "feed_code"], "left_semi")


def scrub_feed(feed: DataFrame) -> DataFrame:
    """Normalize and deduplicate a feed, counting occurrences in ``n_copies``, then nullify sentinels.

    Deduplication runs first, so rows that differ only in their sentinel value stay separate and
    each contributes to downstream means.
    """
    return nullify_sentinels(
        distinct_rows(normalize_feed(feed), FEED_COLUMNS, count_as="n_copies")
    )


def harmonize_scrubbed(
    scrubbed: DataFrame, lookups: Lookups, source: DataFrame | None = None
) -> DataFrame:
    """Join parameter metadata and site coordinates to a deduplicated, sentinel-free feed.

    If the site lookup is too large to broadcast, hot keys are detected in the raw ``source`` feed,
    or in a materialized copy of ``scrubbed`` if no source is given.
    """
    hot_keys = None
    if not lookups.sites_are_small:
        if source is None:
            source = scrubbed = materialize(scrubbed)
        hot_keys = HotKeys.find(normalize_feed(source), SITE_KEY)
    return join_sites(
        join_params(scrubbed, lookups.params), lookups.sites, hot_keys
    ).select(READINGS.names)


def harmonize(feed: DataFrame, lookups: Lookups) -> DataFrame:
    """Return deduplicated readings of known parameters, enriched with names, units and coordinates."""
    return harmonize_scrubbed(
        scrub_feed(filter_known_params(feed, lookups)), lookups, feed
    )


def clean_and_collapse_feed(
    feed: DataFrame,
    params: DataFrame,
    carry: Mapping[str, Aggregate],
    keep_unlisted: bool = False,
) -> DataFrame:
    """Scrub a raw feed, join parameter metadata and collapse replicates in a single shuffle.

    See :func:`collapse_replicates` for the result and for ``carry``.
    """
    # Hash the original sentinels and whether units are null. Rows that differ in either are not
    # duplicates, even if they become identical after cleaning.
    sentinels = (
        when(is_sentinel(name), col(name)).otherwise(0.0) for name in AVERAGED_COLUMNS
    )
    normalized = normalize_feed(feed.select(*FEED_COLUMNS, *carry)).withColumns(
        {
            "spelling": xxhash64(isnull("units"), *sentinels),
            **{name: without_sentinel(name) for name in AVERAGED_COLUMNS},
        }
    )
    enriched = join_params(normalized, params, "left" if keep_unlisted else "inner")
    # Site and day are enough to detect every hot key, so detection reads two columns and needs no join.
    return collapse_replicates(
        enriched,
        distinct=True,
        carry=carry,
        hot_keys=HotKeys.find(normalized, SITE_DAY),
    )


def clean_measurements(
    feed: DataFrame, lookups: Lookups, carry: Mapping[str, Aggregate] | None = None
) -> DataFrame:
    """Build the clean measurements table: one row per site, day, parameter, units and network.

    Equivalent to :func:`harmonize` with replicates collapsed. Coordinates are joined last to keep them
    out of the shuffle. By then each site's row count is bounded by the number of days, which limits skew.
    """
    enriched = join_sites(
        clean_and_collapse_feed(feed, lookups.params, carry or {}), lookups.sites
    )
    return enriched.withColumn("fact_year", year_of("fact_date")).select(
        *MEASUREMENTS.names, *carry or ()
    )
