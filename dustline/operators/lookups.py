"""Lookup tables with unique keys, and the joins that enrich readings from them.

No join here forces a broadcast. Site lookups grow with the networks, so they are broadcast only
below a size threshold. Larger ones use a shuffle join that splits hot keys across partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    lower,
    map_from_arrays,
    when,
)

from dustline.functions import first_present, na_to_null, pad_code
from dustline.functions.text import MISSING_TEXT
from dustline.operators.filters import filter_by_params, drop_missing_keys
from dustline.operators.relational import first_per_key
from dustline.operators.skew import HotKeys
from dustline.runtime.scratch import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    materialize_and_check_size,
)
from dustline.runtime.session import run_together
from dustline.schema import CSN, ELEMENT_NAMES, FEED_CODE_COLUMN

MATCH_BY_SITE_CODE = "site"
MATCH_BY_ALIAS = "alias"

SITE_KEY = ("network", "site_code")


@dataclass(frozen=True)
class Lookups:
    """Lookup tables joined to the feeds, from :func:`site_coordinates` and :func:`param_lookups`."""

    sites: DataFrame
    params: DataFrame
    sites_are_small: bool


def build_lookups(
    sites: DataFrame,
    params: DataFrame,
    names: Sequence[str] = ELEMENT_NAMES,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> Lookups:
    """Build lookups from the site and parameter dimensions, limited to the parameters in ``names``.

    Each lookup is materialized once and gets a broadcast hint only if it is small enough.
    """
    builders = {
        "sites": lambda: materialize_and_check_size(
            site_coordinates(sites), broadcast_limit_bytes
        ),
        "params": lambda: broadcast_if_small(param_lookups(params, names)),
    }
    (sites, sites_are_small), params = run_together(
        sites.sparkSession, builders
    ).values()
    return Lookups(sites, params, sites_are_small)


def prune_lookups(readings: DataFrame, lookups: Lookups) -> Lookups:
    """Prune a large site lookup to the sites in the normalized ``readings``, which may allow a broadcast."""
    if lookups.sites_are_small:
        return lookups
    site_keys = broadcast_if_small(readings.select(*SITE_KEY).distinct())
    sites, sites_are_small = materialize_and_check_size(
        lookups.sites.join(site_keys, list(SITE_KEY), "left_semi")
    )
    return Lookups(sites, lookups.params, sites_are_small)


def _build_site_join_keys(sites: DataFrame) -> DataFrame:
    """Key each site by its padded site code and, for CSN, by its padded AQS code as an alias.

    Padded codes can collide, and two sites can share an alias. In both cases the site whose raw code
    sorts first is kept. Null codes sort as NA, so a literal NA keeps its rank after a CSV round trip.
    """
    codes = create_map(
        lit(MATCH_BY_SITE_CODE),
        col("site_code"),
        lit(MATCH_BY_ALIAS),
        when(col("network") == CSN, col("aqs_site_code")),
    )
    keyed_sites = sites.select(
        "*", explode(codes).alias("matched_by", "code")
    ).withColumn("lookup_code", pad_code(na_to_null("code")))
    return first_per_key(
        drop_missing_keys(keyed_sites, "lookup_code"),
        ["network", "matched_by", "lookup_code"],
        [coalesce("site_code", lit(MISSING_TEXT))],
    )


def site_lookups(sites: DataFrame) -> DataFrame:
    """Return coordinates by unique padded code for ``csn_by_site``, ``csn_by_aqs`` and ``improve_by_site``."""
    suffix = when(col("matched_by") == MATCH_BY_ALIAS, "_by_aqs").otherwise("_by_site")
    return _build_site_join_keys(sites).select(
        concat(lower("network"), suffix).alias("lookup"),
        "lookup_code",
        "latitude",
        "longitude",
    )


def site_coordinates(sites: DataFrame) -> DataFrame:
    """Return coordinates per network and site code or alias, with the match type in ``matched_by``.

    Latitude and longitude each fall back to the alias match when missing from the site code match.
    Resolving the fallback here means readings need one join instead of one per lookup.
    """
    is_site_match = col("matched_by") == MATCH_BY_SITE_CODE
    return (
        _build_site_join_keys(sites)
        .groupBy("network", col("lookup_code").alias("site_code"))
        .agg(
            when(bool_or(is_site_match), MATCH_BY_SITE_CODE)
            .otherwise(MATCH_BY_ALIAS)
            .alias("matched_by"),
            *(
                first_present(
                    F.max(when(is_site_match, col(coordinate))), F.max(coordinate)
                ).alias(coordinate)
                for coordinate in ("latitude", "longitude")
            ),
        )
    )


def param_lookups(params: DataFrame, names: Sequence[str] = ELEMENT_NAMES) -> DataFrame:
    """Map each network's ``feed_code`` to a name, default units and AQS code for the parameters in ``names``."""
    selected_params = filter_by_params(params, names).withColumns(
        {name: na_to_null(name) for name in ("param_code", "aqs_param_code", "units")}
    )
    codes = map_from_arrays(
        lit(list(FEED_CODE_COLUMN)), array(*FEED_CODE_COLUMN.values())
    )
    keyed_params = selected_params.select(
        "*", explode(codes).alias("network", "feed_code")
    )
    deduplicated = first_per_key(
        drop_missing_keys(keyed_params, "feed_code"),
        ["network", "feed_code"],
        ["sheet_row"],
    )
    return deduplicated.select(
        "network",
        "feed_code",
        "param_name",
        col("units").alias("default_units"),
        "aqs_param_code",
    )


def join_params(feed: DataFrame, params: DataFrame, how: str = "inner") -> DataFrame:
    """Join parameter names and AQS codes to the feed, and fill missing units with the defaults."""
    joined = feed.join(params, ["network", "feed_code"], how)
    return joined.withColumn("units", first_present("units", "default_units")).drop(
        "default_units"
    )


def join_sites(
    readings: DataFrame, sites: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left-join coordinates by site code or alias. Unmatched readings get null coordinates."""
    return (hot_keys or HotKeys(SITE_KEY, None)).join(readings, sites, "left")
