"""Test the graph operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.support import query_duckdb, assert_rows, collect_rows
from tillscope.operators.components import connected_components
from tillscope.operators.distances import nearest_sources
from tillscope.operators.pagerank import pagerank
from tillscope.shoppers.queries import product_browse_rank
from tillscope.sources.files import Folder
from tillscope.sources.scratch import Scratch


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(900, 1100)),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    with Scratch(spark) as scratch:
        labels = collect_rows(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint"), scratch
            )
        )
    components = defaultdict(list)
    for node, label in sorted(labels):
        components[label].append(node)
    assert sorted(components.values()) == [
        list(range(300)),
        list(range(900, 1100)),
        [2000, 2001],
    ]
    assert all(label in nodes for label, nodes in components.items())


def distances_by_brute_force(groups, sources):
    labels = {source: (0, source) for source in sources}
    while True:
        previous_labels = dict(labels)
        for group in groups:
            if group_labels := [
                previous_labels[member] for member in group if member in previous_labels
            ]:
                candidate = (min(group_labels)[0] + 1, min(group_labels)[1])
                labels.update(
                    {
                        member: min(labels.get(member, candidate), candidate)
                        for member in group
                    }
                )
        if labels == previous_labels:
            return [(member, *label) for member, label in labels.items()]


def assert_nearest_sources(spark, groups, sources) -> int:
    """Check the search against brute force and return the number of tables written (roughly one per iteration)."""
    rows = [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]
    with Scratch(spark) as scratch:
        nearest_df = nearest_sources(
            spark.createDataFrame(rows, "member int, group int"),
            spark.createDataFrame(list(zip(sources)), "member int"),
            scratch,
        )
        assert_rows(
            nearest_df.select("member", "hops", "source"),
            distances_by_brute_force(groups, sources),
        )
        return len(Folder(spark, scratch.path).names())


def test_nearest_sources_breaks_ties_by_lowest_source_id(spark):
    groups = [
        (9, 20),
        (20, 21),
        (21, 22),
        (22, 1),
        (21, *range(30, 80)),
        (79, 80),
        (90, 91),
        (9, 10),
    ]
    assert_nearest_sources(spark, groups, [1, 9, 10, 500])


def test_long_chains_and_cycles_converge_in_few_iterations(spark):
    chain = random.Random(4).sample(range(1000), 1000)
    attached_cycle = pairwise([chain[500], *range(2000, 2050), chain[500]])
    unreachable_cycle = pairwise([*range(3000, 3007), 3000])
    groups = [
        *pairwise(chain),
        *attached_cycle,
        *unreachable_cycle,
        *pairwise(range(4000, 4101)),
    ]
    assert assert_nearest_sources(spark, groups, [chain[0], 4000, 4100]) < 20


def exact_pagerank(weights):
    nodes = sorted({target for _, target in weights})
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        if source is not None:
            adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(nodes, scores))


def assert_matches_exact_pagerank(scores, weights):
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)
    assert scores == pytest.approx(exact_pagerank(weights), rel=0.01)


def test_pagerank_with_hub_linked_to_long_cycle(spark, as_if_large):
    weights = {(None, leaf): 1 for leaf in range(100, 600)} | {
        (leaf, 0): 1 + leaf % 3 for leaf in range(100, 590)
    }
    weights |= {(node, (node + 1) % 12): 1 for node in range(12)} | {
        (100, 101): 5,
        (595, 596): 1,
        (596, 595): 1,
    }
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source int, target int, weight int",
    )
    with Scratch(spark) as scratch:
        assert_matches_exact_pagerank(
            dict(collect_rows(pagerank(edges_df, scratch))), weights
        )


@pytest.mark.parametrize("tables", ["sf0.001", "awkward"])
def test_product_browse_rank(spark, data_dirs, tables):
    statement = "SELECT user_session, event_ts, product_id FROM typed_actions WHERE event_type = 'view'"
    views = sorted(
        view for view in query_duckdb(data_dirs[tables], statement) if None not in view
    )
    weights = Counter((None, product) for *_, product in views)
    weights.update(
        (a[2], b[2]) for a, b in pairwise(views) if a[0] == b[0] and a[2] != b[2]
    )
    assert_matches_exact_pagerank(
        dict(collect_rows(product_browse_rank(spark, data_dirs[tables]))), weights
    )
