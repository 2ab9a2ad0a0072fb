"""Row filters and missing-value handling."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, FloatType

from dustline.functions import finite, is_finite, without_sentinel
from dustline.operators.relational import numeric_columns
from dustline.schema import ELEMENT_NAMES, SENTINELS


class NoRowsError(ValueError):
    """Raised when a job's input has no usable rows."""


def _floating_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]


def drop_missing_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop the rows whose key is null or empty."""
    return df.filter(col(key) != "")


def require_non_empty(df: DataFrame, message: str) -> DataFrame:
    """Return ``df``, or raise :class:`NoRowsError` with ``message`` if it is empty."""
    if df.isEmpty():
        raise NoRowsError(message)
    return df


def filter_by_params(
    df: DataFrame, param_names: Sequence[str] = ELEMENT_NAMES
) -> DataFrame:
    """Keep the rows whose ``param_name`` exactly matches one of ``param_names``."""
    return df.filter(col("param_name").isin(*param_names))


def filter_by_param(df: DataFrame, param_name: str) -> DataFrame:
    return df.filter(col("param_name") == param_name)


def filter_by_param_year(readings: DataFrame, param_code: str, year: int) -> DataFrame:
    """Filter readings to one parameter and year, using a date range to enable data skipping."""
    start_date, end_date = (
        lit(f"{year:04d}-{month_day}").cast("date") for month_day in ("01-01", "12-31")
    )
    return readings.filter(
        (col("aqs_param_code") == param_code)
        & col("fact_date").between(start_date, end_date)
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return df.withColumns({name: finite(name) for name in _floating_columns(df)})


def nullify_sentinels(
    df: DataFrame, sentinels: Sequence[float] = SENTINELS
) -> DataFrame:
    """Replace sentinel values with null in every numeric column."""
    return df.withColumns(
        {name: without_sentinel(name, sentinels) for name in numeric_columns(df)}
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of the columns is null, NaN or infinite."""
    float_columns = _floating_columns(df)
    conditions = [
        is_finite(name) if name in float_columns else col(name).isNotNull()
        for name in columns
    ]
    return df.filter(reduce(and_, conditions, lit(True)))


def filter_coded_readings(readings: DataFrame) -> DataFrame:
    """Prepare readings for profiling: drop rows without a parameter code and nullify non-finite values."""
    return nullify_non_finite(drop_missing_keys(readings, "aqs_param_code"))
