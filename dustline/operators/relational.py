"""Generic DataFrame operations. Null keys compare equal, and results do not depend on row order."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last
from pyspark.sql.types import NumericType

from dustline.functions.columns import ColumnLike, as_column


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_existing_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    exclude: Sequence[str] = (),
    exclude_suffix: str | None = None,
    numeric_only: bool = False,
) -> DataFrame:
    """Select the columns that pass the given filters, ignoring any that are missing from the schema."""
    available_columns = numeric_columns(df) if numeric_only else df.columns
    return df.select(
        [
            name
            for name in (available_columns if columns is None else columns)
            if name in available_columns
            and name not in exclude
            and not (exclude_suffix and name.endswith(exclude_suffix))
        ]
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_rows(
    df: DataFrame, columns: Sequence[str] | None = None, count_as: str | None = None
) -> DataFrame:
    """Return the distinct combinations of ``columns``, with their row counts in ``count_as`` if given."""
    columns = list(columns or df.columns)
    if count_as is None:
        return df.select(columns).distinct()
    return df.groupBy(columns).agg(count("*").alias(count_as))


def sort_keys(order_by: Sequence[ColumnLike]) -> list:
    """Build nulls-last sort expressions. Keys sort ascending, except for names prefixed with ``-``."""

    def to_sort_expr(key: ColumnLike):
        if not isinstance(key, str):
            return as_column(key).asc_nulls_last()
        return desc_nulls_last(key[1:]) if key.startswith("-") else asc_nulls_last(key)

    return [to_sort_expr(key) for key in order_by]


def sort_nulls_last(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Sort with nulls last. See :func:`sort_keys` for how to set each key's direction."""
    return df.orderBy(*sort_keys(order_by))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``.

    Spark applies the limit in every task before the shuffle, so a hot key stays cheap.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_keys(order_by))
    )
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") <= n)
        .drop("_position")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's join key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
