"""Multi-source shortest paths between members connected through shared groups.

Members and groups form a bipartite graph, which avoids generating all member pairs within a group. Chains of
degree-2 nodes are first contracted by path doubling, until each node has a shortcut to both ends of its chain. The
search then crosses a whole chain in one step. The number of iterations therefore grows with the logarithm of the
longest chain and with the number of branch nodes on a shortest path, rather than with its hop count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.sources.scratch import Scratch


def nearest_sources(
    memberships: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find each member's nearest source by relaxing edges from all sources until convergence.

    ``memberships`` has distinct rows of ``member`` and ``group``; ``sources`` has distinct ``member``.
    Returns ``member``, ``hops`` and the smallest ``source`` at that distance for each reachable
    member. The result is valid until ``scratch`` is closed.
    """
    nulls = {
        name: lit(None).cast(memberships.schema[name].dataType).alias(name)
        for name in ("member", "group")
    }
    member = struct("member", nulls["group"])
    group = struct(nulls["member"], "group")
    initial_path = struct(lit(0).alias("steps"), col("member").alias("source"))
    distances, frontier_size = scratch.store_and_count(
        sources.select(
            member.alias("node"), initial_path.alias("way"), lit(True).alias("is_fresh")
        )
    )

    both_directions = array(
        *(
            struct(a.alias("node"), b.alias("end"))
            for a, b in ((member, group), (group, member))
        )
    )
    shortcuts, hot_keys = _contract_chains(
        memberships.select(inline(both_directions)), distances.select("node"), scratch
    )
    while frontier_size:
        # A hop spans two edges (member -> group -> member), so relax twice per iteration.
        updates = _relax_edges(shortcuts, distances.filter("is_fresh"), hot_keys)
        updates = updates.union(_relax_edges(shortcuts, updates, hot_keys)).withColumn(
            "is_fresh", lit(True)
        )
        candidates = distances.withColumn("is_fresh", lit(False)).union(updates)
        shortest = candidates.groupBy("node").agg(
            F.min(struct("way", "is_fresh")).alias("best")
        )
        distances, frontier_size = scratch.store_and_measure(
            shortest.select("node", "best.*"), count_if("is_fresh")
        )
    members = distances.filter(col("node.member").isNotNull())
    return members.select(
        "node.member", shiftright("way.steps", 1).alias("hops"), "way.source"
    )


def _contract_chains(
    edges: DataFrame, sources: DataFrame, scratch: Scratch
) -> tuple[DataFrame, list[int]]:
    """Extend each edge to the first source, branch or leaf. Return (``node``, ``end``, ``steps``) rows and hot ``end`` keys."""
    edges, edge_count = scratch.store_and_count(edges)
    hot_keys = find_hot_keys(edges, ["end"], edge_count)
    chain_nodes = (
        edges.groupBy("node")
        .count()
        .filter("count = 2")
        .join(sources, "node", "left_anti")
    )
    chain_nodes = chain_nodes.select(
        col("node").alias("end"), lit(True).alias("is_open")
    )
    paths = salted_join(edges, chain_nodes, ["end"], hot_keys, "left").select(
        "node",
        col("end").alias("first_step"),
        col("node").alias("before_end"),
        "end",
        lit(1).alias("steps"),
        col("is_open").isNotNull().alias("is_open"),
    )
    # Each iteration closes a path in every chain. If none closes, the open paths lie on cycles unreachable from any source.
    previous_open_count = None
    while True:
        paths, open_count = scratch.store_and_measure(paths, count_if("is_open"))
        if not open_count or open_count == previous_open_count:
            return paths.filter("NOT is_open").select("node", "end", "steps"), hot_keys
        previous_open_count = open_count
        paths = paths.filter("NOT is_open").union(_double_paths(paths, hot_keys))


def _double_paths(paths: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Extend each open path with the onward path from its endpoint. These endpoints are never hot keys."""
    head = paths.filter("is_open").alias("head")
    tail = paths.filter(~xxhash64("node").isin(hot_keys)).alias("tail")
    join_condition = expr("head.end = tail.node AND head.before_end != tail.first_step")
    return head.join(tail, join_condition).selectExpr(
        "head.node",
        "head.first_step",
        "tail.before_end",
        "tail.end",
        "head.steps + tail.steps",
        "tail.is_open",
    )


def _relax_edges(
    shortcuts: DataFrame, distances: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Return the shortest path (``way``) to each ``node`` via one shortcut from a node in ``distances``."""
    end_distances = distances.select(col("node").alias("end"), "way")
    extended_path = col("way").withField("steps", col("way.steps") + col("steps"))
    return (
        salted_join(shortcuts, end_distances, ["end"], hot_keys)
        .groupBy("node")
        .agg(F.min(extended_path).alias("way"))
    )
