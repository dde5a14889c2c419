"""Connected components by iterative graph contraction.

In each step every node selects a leader from itself and its neighbours, and nodes with the same
leader are merged. A chain shrinks to about half its length per step, so the number of steps is
logarithmic in the graph size, and each step processes fewer edges than the previous one. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.sources.scratch import Scratch


class _ContractionStep(NamedTuple):
    leaders: DataFrame
    hubs: list[int]


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list with non-null nodes.

    Returns ``node`` and ``component`` for each node that has an edge to another node. A component is
    labelled with one of its nodes. The result is valid until ``scratch`` is closed.
    """
    edges = edges.toDF("node", "neighbour").filter(col("node") != col("neighbour"))
    both_directions = array(
        struct("node", "neighbour"),
        struct(col("neighbour").alias("node"), col("node").alias("neighbour")),
    )
    directed_edges, edge_count = scratch.store_and_count(
        edges.select(inline(both_directions)).distinct()
    )

    steps: list[_ContractionStep] = []
    while edge_count:
        hot_keys = find_hot_keys(directed_edges, ["node"], edge_count)
        step = _ContractionStep(
            scratch.store(_select_leaders(directed_edges, hot_keys, seed=len(steps))),
            hot_keys,
        )
        steps.append(step)
        directed_edges, edge_count = scratch.store_and_count(
            _contract_edges(directed_edges, step)
        )

    labels = directed_edges.toDF("node", "component").limit(0)
    for step in reversed(steps):
        leader_labels = salted_join(
            step.leaders,
            labels.toDF("leader", "component"),
            ["leader"],
            step.hubs,
            "left",
        )
        labels = leader_labels.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _select_leaders(edges: DataFrame, hot_keys: list[int], seed: int) -> DataFrame:
    """Select each node's leader by highest degree, so a star contracts in one step. Ties are broken by hash."""
    node = col("node")
    priorities = edges.groupBy("node").agg(
        struct(count("*"), xxhash64(lit(seed), node), node).alias("claim")
    )
    return (
        salted_join(edges, priorities, ["node"], hot_keys)
        .select(explode(array("node", "neighbour")).alias("node"), "claim")
        .groupBy("node")
        .agg(F.max("claim")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, step: _ContractionStep) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, dropping self-loops and duplicates."""
    reversed_edges = salted_join(edges, step.leaders, ["node"], step.hubs).select(
        col("neighbour").alias("node"),
        col("node").alias("neighbour"),
        col("leader").alias("far_leader"),
    )
    return (
        salted_join(reversed_edges, step.leaders, ["node"], step.hubs)
        .filter(col("leader") != col("far_leader"))
        .select(col("leader").alias("node"), col("far_leader").alias("neighbour"))
        .distinct()
    )
