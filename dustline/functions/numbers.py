"""Column expressions for parsing numbers and handling missing values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from dustline.functions.columns import ColumnLike, as_column
from dustline.schema import SENTINELS

# Stricter than a cast, which also accepts "1d", "0x1p3", "NaN" and "Infinity".
_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(number: ColumnLike) -> Column:
    """Check whether a number is finite, returning null for null input.

    Spark sorts NaN above infinity, so one comparison excludes both.
    """
    return F.abs(as_column(number)) < math.inf


def finite(number: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def to_double(text: ColumnLike) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces. Invalid input becomes null."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def is_sentinel(number: ColumnLike, sentinels: Sequence[float] = SENTINELS) -> Column:
    return as_column(number).isin(*sentinels)


def without_sentinel(
    number: ColumnLike, sentinels: Sequence[float] = SENTINELS
) -> Column:
    """Replace missing-value sentinels with null. Other negative numbers are valid and are kept."""
    return when(~is_sentinel(number, sentinels), as_column(number))


def first_present(*columns: ColumnLike) -> Column:
    """Return the first non-null value among the columns."""
    return coalesce(*columns)
