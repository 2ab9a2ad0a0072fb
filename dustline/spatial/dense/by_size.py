"""Dispatch each group to a single-task or distributed solver based on its size."""

from collections.abc import Callable
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from dustline.operators.relational import union_by_name
from dustline.runtime.scratch import broadcast_if_small
from dustline.runtime.session import ship_library
from dustline.spatial.tiles import MAX_GROUPS, to_struct_type

# Maximum dimension of a covariance matrix processed in a single task.
BLOCK_SIZE = 1_200


def solve_by_size(
    df: DataFrame,
    key: str,
    result_schema: str,
    solve_small: Callable[[pa.Table], dict],
    solve_large: Callable[[DataFrame, dict[int, int]], dict[int, dict]],
    size_threshold: int,
) -> DataFrame:
    """Return one row per ``key`` with ``n_samples`` and the solver's ``result_schema`` columns.

    ``solve_small`` runs inside a task on the rows of a single key. ``solve_large`` takes the rows and
    row counts for a batch of keys, launches its own Spark jobs and returns a result per key.
    """
    spark = df.sparkSession
    ship_library(spark)
    schema = to_struct_type(f"{key} long, n_samples long, {result_schema}")
    arrow_schema = to_arrow_schema(schema)

    def solve_group(group: pa.Table) -> pa.Table:
        result = {
            key: group[key][0].as_py(),
            "n_samples": len(group),
            **solve_small(group),
        }
        return pa.Table.from_pylist([result], arrow_schema)

    large_group_sizes = broadcast_if_small(
        df.groupBy(key).count().where(col("count") > size_threshold)
    )
    # Rows are small but expensive to process, so set the partition count explicitly rather than by data size.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    small_groups_df = df.join(large_group_sizes, key, "left_anti").repartition(
        num_partitions, key
    )
    results = [small_groups_df.groupBy(key).applyInArrow(solve_group, schema)]
    for sizes in map(dict, batched(large_group_sizes.toLocalIterator(), MAX_GROUPS)):
        solutions = solve_large(df.where(col(key).isin(*sizes)), sizes)
        batch = [
            {key: value, "n_samples": size, **solutions.get(value, {})}
            for value, size in sizes.items()
        ]
        results.append(spark.createDataFrame(pa.Table.from_pylist(batch, arrow_schema)))
    return union_by_name(*results)
