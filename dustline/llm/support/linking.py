"""Turn candidate groups into verified links without materializing all pairs in a group.

Candidate generation assigns *nodes* (distinct contents) to *candidate groups* (the ``cohort`` column) whose
members should be compared. Groups overlap heavily, and one may contain a large fraction of all nodes, so:

1. Nodes that share groups form *clusters* (the ``crowd`` column), which are split into bounded-size *blocks*.
2. Each block of a large cluster is first compared with one of the cluster's nodes, the *pivot*. Nodes close to
   the pivot form the *core* and are linked without pairwise comparison, so a dense cluster takes linear work.
3. For the remaining pairs, a node is sent to a *tile* (its own block paired with another) only if it shares a
   group with a member of that block. It is shuffled at most once per block, however many candidates it has.
4. Each tile compares its two sides as a matrix. Every pair belongs to one core or one tile, so link counts are
   additive, and a tile returns only those counts and a spanning forest.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dustline.llm.support.arrays import (
    mix64,
    sizes_to_parent_indices,
    ranges,
    label_components,
    sum_by_group,
)
from dustline.llm.support.batches import Columns, map_groups, column_to_numpy
from dustline.llm.support.components import connected_components
from dustline.runtime.scratch import broadcast_if_small, materialize_as_parquet

BLOCK_NODES = 512
BLOCK_BYTES = 4 << 20

CANDIDATE_GROUP_SCHEMA = "cohort long, node long"

# Added to the ``halfway`` threshold so that rounding errors cannot put an unlinked pair in a core.
ROUNDING_MARGIN = 1e-9

# For clusters with fewer blocks, finding a core costs as much as it could save.
_CORE_BLOCK_THRESHOLD = 3

# Takes a batch of tile rows and returns a function that maps two row slices to their boolean link matrix.
ComparatorFactory = Callable[[pa.RecordBatch], Callable[[slice, slice], np.ndarray]]

# Enriches a DataFrame of nodes with the content columns that the comparator needs.
Fetch = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Verifier:
    """Configuration for how an operator compares its nodes.

    ``halfway`` allows half the distance that ``links`` does, so by the triangle inequality any two nodes that
    close to a pivot are linked. Without it, the core is every node connected to the pivot within its block.
    Components are then still exact and are found faster, but link counts only indicate whether a node has links.
    """

    links: ComparatorFactory
    halfway: ComparatorFactory | None = None
    block_nodes: int = BLOCK_NODES


def with_group_totals(rows: DataFrame, key: str, *totals: Column) -> DataFrame:
    """Add per-``key`` aggregates to each row, for groups of any size.

    A window would send all rows of a hot key to one task. So would a join that reuses the aggregate's
    partitioning, which Spark cannot split. Materializing the totals lets Spark split skewed partitions.
    """
    return rows.join(broadcast_if_small(rows.groupBy(key).agg(*totals)), key)


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with the ``count`` for that key."""
    return rows.join(
        broadcast_if_small(rows.groupBy(key).count().filter(col("count") > 1)), key
    )


def enumerate_pairs_in_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs within each range. Intended for short ranges."""
    indices = ranges(starts, sizes)
    n_following = np.repeat(starts + sizes, sizes) - indices - 1
    return np.repeat(indices, n_following), ranges(indices + 1, n_following)


def build_candidate_groups(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions in the pairs and their group ids, with one group per connected component.

    A group's id is a hash of its members, so groups found more than once can be deduplicated.
    """
    positions, endpoints = np.unique([left, right], return_inverse=True)
    labels = label_components(len(positions), *endpoints)
    group_ids = np.zeros(len(positions), np.uint64)
    np.add.at(group_ids, labels, mix64(nodes[positions]))
    return positions, group_ids[labels].view(np.int64)


def find_links(
    cohorts: DataFrame, nodes: DataFrame, fetch_content: Fetch, verifier: Verifier
) -> DataFrame:
    """Verify the pairs of ``nodes`` (``node``, ``weight``, ``size`` in bytes, ...) that share a candidate group.

    Returns one row per node for each core or tile in which it has links: ``node``, ``other`` (a connected
    node, possibly itself) and ``linked`` (the total weight of its matches in that core or tile).
    """
    cohorts = cohorts.select("cohort", "node")
    node_blocks = assign_blocks(
        build_candidate_clusters(cohorts, nodes), verifier.block_nodes
    )
    large_clusters = node_blocks.filter(col("n_blocks") >= _CORE_BLOCK_THRESHOLD)
    if large_clusters.isEmpty():
        return _verify_tiles(fetch_content(plan_tiles(cohorts, node_blocks)), verifier)

    cores = _find_cores(fetch_content(large_clusters), verifier)
    subclusters = node_blocks.select(*nodes.columns, "crowd").join(
        cores.select("node", "core"), "node", "left"
    )
    subclusters = materialize_as_parquet(
        subclusters.withColumn("crowd", xxhash64("crowd", "core")), "crowds"
    )
    links = _verify_tiles(
        fetch_content(
            plan_tiles(cohorts, assign_blocks(subclusters, verifier.block_nodes))
        ),
        verifier,
    )
    cores = with_group_totals(cores, "core", F.sum("weight").alias("total"))
    return links.union(cores.select("node", "core", col("total") - col("weight")))


def build_candidate_clusters(cohorts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``nodes`` that are in a candidate group, with their cluster id (``crowd``) and a null ``core``."""
    min_neighbours = with_group_totals(cohorts, "cohort", F.min("node").alias("first"))
    min_neighbours = min_neighbours.groupBy("node").agg(F.min("first").alias("first"))
    min_neighbours = materialize_as_parquet(
        min_neighbours.join(nodes, "node"), "nearby"
    )
    # Follow the smallest neighbour for two hops, which gives the nodes of a dense group the same cluster id.
    clusters = min_neighbours.join(
        min_neighbours.select("node", "first").toDF("first", "crowd"), "first"
    )
    return clusters.drop("first").withColumn("core", lit(None).cast("long"))


def assign_blocks(clusters: DataFrame, block_nodes: int) -> DataFrame:
    """Add each node's ``block``, along with its cluster's ``n_blocks`` and ``pivot`` (the smallest node)."""
    n_blocks = ceil(
        F.sum(greatest(lit(1 / block_nodes), col("size") / BLOCK_BYTES))
    ).alias("n_blocks")
    with_totals = with_group_totals(
        clusters, "crowd", n_blocks, F.min("node").alias("pivot")
    )
    return materialize_as_parquet(
        with_totals.withColumn("block", xxhash64("crowd", _block_number())), "blocks"
    )


def plan_tiles(cohorts: DataFrame, placed: DataFrame) -> DataFrame:
    """Return the rows of ``placed`` with candidates outside their core, listing candidate blocks in ``partners``."""
    members = cohorts.join(placed.select("node", "core", "block"), "node")
    group_blocks = members.groupBy("cohort", col("core").alias("their_core")).agg(
        collect_set("block").alias("blocks")
    )
    is_outside_core = coalesce(col("core") != col("their_core"), lit(True))
    partners = array_distinct(flatten(collect_list("blocks"))).alias("partners")
    candidate_blocks = (
        members.join(broadcast_if_small(group_blocks), "cohort")
        .filter(is_outside_core)
        .groupBy("node")
        .agg(partners)
    )
    return placed.drop("crowd", "core", "n_blocks", "pivot").join(
        candidate_blocks, "node"
    )


def find_link_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the nodes linked by ``find_links``."""
    return connected_components(links.filter(col("node") != col("other")))


def link_rows(
    members: DataFrame, contents: DataFrame, cohorts: DataFrame, verifier: Verifier
) -> DataFrame:
    """Add ``n_links``, ``component`` (null if unlinked) and ``component_id`` (the smallest id in the
    component) to each row of ``members`` (``id``, ``node``, ``size``).

    Rows with the same node are duplicates and are linked to each other. Rows with a null node are never linked.
    ``contents`` must contain each ``node`` at least once, with the columns that ``verifier`` needs.
    """

    def fetch_content(df: DataFrame) -> DataFrame:
        return contents.join(broadcast_if_small(df), "node").dropDuplicates(["node"])

    rows_by_node = members.filter(col("node").isNotNull()).groupBy("node")
    nodes = rows_by_node.agg(
        count("*").alias("weight"),
        F.min("id").alias("first_id"),
        F.max("size").alias("size"),
    )
    nodes = materialize_as_parquet(nodes, "nodes")
    links = find_links(cohorts, nodes.drop("first_id"), fetch_content, verifier)

    degrees = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    nodes = nodes.join(degrees, "node", "left").join(
        find_link_components(links), "node", "left"
    )
    n_links = col("weight") - 1 + coalesce("linked", lit(0))
    component = coalesce("component", "node").alias("component")
    nodes = nodes.select("node", "first_id", n_links.alias("n_links"), component)
    linked = materialize_as_parquet(nodes.filter(col("n_links") > 0), "linked")
    linked = with_group_totals(
        linked, "component", F.min("first_id").alias("component_id")
    ).drop("first_id")
    unlinked_defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "id"),
    }
    return members.join(broadcast_if_small(linked), "node", "left").withColumns(
        unlinked_defaults
    )


def _block_number() -> Column:
    return pmod(xxhash64("node"), "n_blocks")


def _find_cores(clusters: DataFrame, verifier: Verifier) -> DataFrame:
    """Return ``node``, ``weight`` and ``core`` for each core member. A core's id is its pivot."""
    all_blocks = sequence(lit(0).cast("long"), col("n_blocks") - 1)
    blocks = when(col("node") == col("pivot"), all_blocks).otherwise(
        array(_block_number())
    )
    block_rows = clusters.withColumn("block", explode(blocks))
    schema = "node long, weight long, core long"
    return materialize_as_parquet(
        map_groups(
            block_rows,
            ["pivot", "block"],
            partial(_find_nodes_near_pivot, verifier),
            schema,
        ),
        "cores",
    )


def _find_nodes_near_pivot(
    verifier: Verifier, rows: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    rows = rows.take(
        np.lexsort(
            (column_to_numpy(rows, "node"), sizes_to_parent_indices(np.diff(offsets)))
        )
    )
    compare = (verifier.halfway or verifier.links)(rows)
    # The pivot is the first row of every block; emit it only from block 0 to avoid duplicates.
    in_core = column_to_numpy(rows, "block") == 0
    for pivot, end in pairwise(offsets.tolist()):
        block = slice(pivot, end)
        non_pivots = slice(pivot + 1, end)
        if verifier.halfway:
            in_core[non_pivots] = compare(slice(pivot, pivot + 1), non_pivots)[0]
        else:
            in_core[non_pivots] = (
                label_components(end - pivot, *np.nonzero(compare(block, block)))[1:]
                == 0
            )
    members = rows.select(["node", "weight", "pivot"]).filter(in_core)
    return {
        "node": members["node"],
        "weight": members["weight"],
        "core": members["pivot"],
    }


def _verify_tiles(tile_plan: DataFrame, verifier: Verifier) -> DataFrame:
    tile_rows = tile_plan.withColumn("partner", explode("partners"))
    tile_rows = tile_rows.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    schema = "node long, other long, linked long"
    links = map_groups(
        tile_rows.drop("partners", "partner"),
        ["low", "high"],
        partial(_verify, verifier.links),
        schema,
    )
    return materialize_as_parquet(links, "links")


def _verify(
    comparer: ComparatorFactory, rows: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    in_high_block = column_to_numpy(rows, "block") != column_to_numpy(rows, "low")
    tile_ids = sizes_to_parent_indices(np.diff(offsets))
    rows = rows.take(
        np.lexsort((column_to_numpy(rows, "node"), in_high_block, tile_ids))
    )
    split_offsets = offsets[1:] - sum_by_group(
        tile_ids, in_high_block, len(offsets) - 1
    )
    is_diagonal = (column_to_numpy(rows, "low") == column_to_numpy(rows, "high"))[
        offsets[:-1]
    ]
    nodes = column_to_numpy(rows, "node")
    weights = column_to_numpy(rows, "weight")
    compare = comparer(rows)
    linked_weights = np.zeros(len(rows), np.int64)
    roots = nodes.copy()

    for (start, end), split, same_block in zip(
        pairwise(offsets.tolist()), split_offsets.tolist(), is_diagonal
    ):
        left, right = (
            (slice(start, end),) * 2
            if same_block
            else (slice(start, split), slice(split, end))
        )
        if end - start < 2:
            continue
        src, dst = np.nonzero(compare(left, right))
        dst = dst + (right.start - start)
        src, dst = src[src < dst], dst[src < dst]
        if len(src):
            tile_weights = weights[start:end]
            size = end - start
            linked_weights[start:end] = sum_by_group(
                src, tile_weights[dst], size
            ) + sum_by_group(dst, tile_weights[src], size)
            roots[start:end] = nodes[start + label_components(size, src, dst)]
    return {
        "node": nodes[linked_weights > 0],
        "other": roots[linked_weights > 0],
        "linked": linked_weights[linked_weights > 0],
    }
