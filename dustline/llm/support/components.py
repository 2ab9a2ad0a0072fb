"""Connected components of a graph of any size, by randomised contraction (Bögeholz et al. 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from dustline.llm.support.arrays import label_components
from dustline.llm.support.batches import Columns, map_batches, column_to_numpy
from dustline.runtime.scratch import materialize_as_parquet

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in ``edges`` (``node``, ``other``; no self-loops).

    A component's id is one of its nodes. Each iteration merges every node into the lowest-hash node among
    itself and its neighbours. This removes a constant fraction of the nodes regardless of topology, and the
    edges of high-degree nodes are aggregated before the shuffle. Once at most ``edges_per_task`` edges
    remain, a single task labels the rest of the graph. The threshold does not affect component membership.
    """
    edges = materialize_as_parquet(edges.select("node", "other"), "edges")
    merge_mappings = []
    while edges.count() > edges_per_task:
        merge_mappings.append(
            materialize_as_parquet(
                _find_min_rank_neighbours(edges, seed=len(merge_mappings)), "merges"
            )
        )
        edges = materialize_as_parquet(
            _contract_edges(edges, merge_mappings[-1]), "edges"
        )
    components = materialize_as_parquet(
        map_batches(
            edges.coalesce(1), _label_local_components, "node long, component long"
        ),
        "components",
    )
    for mapping in reversed(merge_mappings):
        joined = mapping.join(
            components.withColumnRenamed("node", "target"), "target", "left"
        )
        components = materialize_as_parquet(
            joined.select("node", coalesce("component", "target").alias("component")),
            "components",
        )
    return components


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(name, lit(seed)).alias("rank"), col(name).alias("end"))
            for name in edges.columns
        )
    )
    candidates = edges.select(
        explode(array("node", "other")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.end", "offer.rank").alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.join(mapping, "node").join(
        mapping.toDF("other", "other_target"), "other"
    )
    remapped = remapped.select(
        least("target", "other_target"), greatest("target", "other_target")
    )
    return remapped.toDF("node", "other").filter(col("node") != col("other")).distinct()


def _label_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, endpoints = np.unique(
            [column_to_numpy(edges, "node"), column_to_numpy(edges, "other")],
            return_inverse=True,
        )
        yield {
            "node": nodes,
            "component": nodes[label_components(len(nodes), *endpoints)],
        }
