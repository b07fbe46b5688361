"""Connected components by iterative local contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from hydrospark.distributed.execution import materialize, register_module_by_value

register_module_by_value(__name__)

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node``, given edges as string columns ``a`` and ``b``.

    Each iteration splits the edges into range partitions of bounded size, merges the connected
    nodes in each partition, and keeps only the edges between different components. If adjacent
    nodes have IDs that sort close together, the first iteration does nearly all the work. Leaders
    are elected by a hash reseeded on every iteration, so even a long chain shrinks geometrically.
    """
    edges = materialize(edges.select("a", "b"))
    leader_maps = []
    while num_edges := edges.count():
        leaders = materialize(
            _elect_leaders(
                edges, math.ceil(num_edges / edges_per_task), len(leader_maps)
            )
        )
        leader_maps.append(leaders)
        if num_edges <= edges_per_task:
            break
        edges = materialize(_contract_edges(edges, leaders))
    if not leader_maps:
        return edges.toDF("node", "component")

    components = leader_maps.pop().toDF("node", "component")
    for leaders in reversed(leader_maps):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def _elect_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Map each node to the member with the lowest hash across its partition-local components."""
    # The final iteration is only complete if all remaining edges are in a single partition.
    partitioned = (
        edges.repartition(1)
        if num_partitions == 1
        else edges.repartitionByRange(num_partitions, "a", "b")
    )
    return (
        partitioned.withColumns(
            {
                f"{endpoint}_draw": xxhash64(lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInPandas(_find_local_components, "node string, leader string, draw long")
        .groupBy("node")
        .agg(F.min(struct("draw", "leader"))["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_cols = ("a_leader", "b_leader")
    return (
        edges.join(leaders.toDF("a", "a_leader"), "a")
        .join(leaders.toDF("b", "b_leader"), "b")
        .select(least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b"))
        .where(col("a") != col("b"))
        .distinct()
    )


def _find_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    hashes = pd.Series(np.r_[edges.a_draw, edges.b_draw], np.r_[edges.a, edges.b])
    hashes = hashes[~hashes.index.duplicated()].sort_values()
    nodes = hashes.index
    roots = _find_component_roots(
        len(nodes), nodes.get_indexer(edges.a), nodes.get_indexer(edges.b)
    )
    yield pd.DataFrame(
        {"node": nodes, "leader": nodes[roots], "draw": hashes.to_numpy()[roots]}
    )


def _find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest zero-based node index in each node's component."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
