"""Build model input DataFrames from samples and readings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    log,
    monotonically_increasing_id,
    size,
    when,
)

from dustline.functions import finite
from dustline.operators.filters import filter_coded_readings, drop_missing
from dustline.operators.quantiles import quantile
from dustline.operators.relational import sort_keys
from dustline.operators.replicates import collapse_replicates
from dustline.runtime.scratch import materialize

MODELLED_UNITS = "ug/m^3"


class FrameDimensions(NamedTuple):
    n_rows: int
    n_covariates: int
    n_coordinates: int


def model_frame(
    samples: DataFrame,
    keys: Sequence[str],
    outcome: str,
    covariates: Sequence[str],
    coordinates: Sequence[str],
) -> DataFrame:
    """Select the keys, outcome ``y``, covariates ``x`` and location ``loc`` for each sample.

    Samples with a missing covariate or coordinate are dropped. Missing outcomes are kept as null.
    """
    return drop_missing(samples, [*covariates, *coordinates]).select(
        *keys,
        finite(outcome).alias("y"),
        array(*covariates).alias("x"),
        array(*coordinates).alias("loc")
    )


def multi_outcome_frame(
    samples: DataFrame,
    keys: Sequence[str],
    outcomes: Sequence[str],
    covariates: Sequence[str],
    coordinates: Sequence[str],
) -> DataFrame:
    """Like :func:`model_frame`, but unpivot to one row per ``outcome`` and drop samples missing any outcome."""
    complete_df = drop_missing(
        samples, [*outcomes, *covariates, *coordinates]
    ).withColumns({"x": array(*covariates), "loc": array(*coordinates)})
    unpivoted_df = complete_df.unpivot(
        [*keys, "x", "loc"], list(outcomes), "outcome", "y"
    )
    return unpivoted_df.select(*keys, "outcome", "y", "x", "loc")


def frame_dimensions(df: DataFrame) -> FrameDimensions:
    counts = df.agg(F.count("*"), F.max(size("x")), F.max(size("loc"))).first()
    return FrameDimensions(*(count or 0 for count in counts))


def censor_at_quantile(df: DataFrame, probability: float = 0.1) -> DataFrame:
    """Set ``y`` to null at or below its exact quantile to simulate a detection limit.

    Adds the limit as ``lod`` and a ``censored`` flag. Missing outcomes are not flagged as censored.
    """
    lod = lit(quantile(df, "y", probability)).cast("double")
    is_censored = coalesce(col("y") <= lod, lit(False))
    return df.withColumns(
        {"y": when(~is_censored, col("y")), "censored": is_censored, "lod": lod}
    )


def censored_air_frame(readings: DataFrame, units: str = MODELLED_UNITS) -> DataFrame:
    """Return one geolocated, log-scale reading per element, site and day, censored at its detection limit."""
    valid_df = drop_missing(
        filter_coded_readings(readings), ["site_code", "fact_date"]
    ).filter(col("units") == units)
    clean_df = drop_missing(
        collapse_replicates(valid_df), ["fact_value", "longitude", "latitude"]
    )
    is_censored = col("fact_value") < col("mdl")
    return clean_df.filter(col("mdl") > 0).select(
        "aqs_param_code",
        "param_name",
        "network",
        "site_code",
        "fact_date",
        "longitude",
        "latitude",
        is_censored.alias("censored"),
        when(~is_censored, log("fact_value")).alias("log_value"),
        log("mdl").alias("log_limit"),
    )


def with_ordered_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add an ``id`` increasing with ``order_by``. The result is materialized to keep ids stable on task retry."""
    return materialize(
        df.orderBy(*sort_keys(order_by)).withColumn("id", monotonically_increasing_id())
    )
