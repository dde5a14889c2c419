"""Weighted PageRank with a guaranteed relative error for every node.

One random walk starts at every node. At each step it follows an outgoing edge with probability
``damping`` and otherwise terminates. A node's PageRank is its expected visit count, normalized to sum to 1.
Walks can terminate at dangling nodes: redistributing their mass uniformly would only rescale all visits.

Each node tracks its estimate (``visits``) and its residual (``walkers``). Any multiple of the residual,
even a negative one, can be added to the estimate and propagated one step. Solving for the coefficients of
several steps at once to minimize the residual (GMRES; Saad and Schultz, 1986) takes about half the steps
of power iteration. Once no absolute residual exceeds ``e``, each node's estimate has a relative error of
at most ``e``, since the exact value results from an initial residual of 1 per node.
"""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from tillscope.functions.arithmetic import linear_score
from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.sources.scratch import Scratch

# The steps between two writes run as a single query, in which Spark reuses the shuffled edges.
_STEPS_PER_ITERATION = 8
_STEP_COLUMNS = [f"after_{step}" for step in range(_STEPS_PER_ITERATION + 1)]


def pagerank(
    edges: DataFrame, scratch: Scratch, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with a relative error of at most ``tolerance``.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. Every node must occur
    as a target; a row with a null source only declares its target as a node. The result is valid until
    ``scratch`` is closed.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be from 0 to below 1, and the tolerance positive."
        )
    edges, edge_count = scratch.store_and_count(
        edges.withColumnRenamed("source", "node")
    )
    nodes = edges.select(col("target").alias("node")).distinct()
    edges = edges.dropna(subset="node")
    hot_keys = find_hot_keys(edges, ["node"], edge_count)
    transitions = scratch.store(_build_transitions(nodes, edges, hot_keys, damping))
    state = nodes.withColumns({"visits": lit(0.0), "walkers": lit(1.0)})

    # Allow for error in both a node's visits and the total used to normalize them.
    residual_threshold = tolerance / (2 + tolerance)
    max_residual = 1.0
    total_visits = 1.0
    accelerate = True
    while edge_count and max_residual > residual_threshold:
        steps_df, products = scratch.store_and_measure(
            _propagate_residuals(state, transitions, hot_keys), _inner_products()
        )
        coefficients = _solve_step_coefficients(products) if accelerate else None
        accelerate = coefficients is not None
        state = _apply_step_coefficients(
            steps_df, coefficients if accelerate else np.ones(_STEPS_PER_ITERATION)
        )
        max_residual, total_visits = state.agg(
            F.max(F.abs("walkers")), F.sum("visits")
        ).first()
    return state.select("node", (col("visits") / total_visits).alias("score"))


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, hot_keys: list[int], damping: float
) -> DataFrame:
    """Return each edge's transition probability, plus a self-loop per node to carry its state to the next step."""
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    probability = damping * col("weight") / col("outgoing")
    transitions = salted_join(edges, out_weights, ["node"], hot_keys).select(
        "node", "target", probability, lit(False)
    )
    self_loops = nodes.select("node", "node", lit(0.0), lit(True))
    return transitions.union(self_loops).toDF("node", "target", "chance", "is_home")


def _propagate_residuals(
    state: DataFrame, transitions: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Return each node's ``visits`` and its residual after each propagation step."""
    steps_df = state.withColumnRenamed("walkers", _STEP_COLUMNS[0])
    carry_aggs = {
        name: F.sum(when(col("is_home"), col(name))).alias(name)
        for name in ["visits", *_STEP_COLUMNS]
    }
    for prev_col, next_col in pairwise(_STEP_COLUMNS):
        # A hash join reuses the shuffled edges as is; a sort-merge join would re-sort them at every step.
        steps_df = (
            salted_join(transitions, steps_df.hint("shuffle_hash"), ["node"], hot_keys)
            .groupBy(col("target").alias("node"))
            .agg(
                *map(carry_aggs.get, steps_df.columns[1:]),
                F.sum(col(prev_col) * col("chance")).alias(next_col),
            )
        )
    return steps_df


def _inner_products() -> Column:
    return array(
        *(
            F.sum(col(a) * col(b))
            for a, b in combinations_with_replacement(_STEP_COLUMNS, 2)
        )
    )


def _solve_step_coefficients(inner_products: list[float]) -> np.ndarray | None:
    """Return the coefficients that minimize the sum of squared residuals, or None if they fail to halve it.

    On None, the caller falls back to power iteration, which is slower but never stagnates.
    """
    gram = np.zeros((_STEPS_PER_ITERATION + 1, _STEPS_PER_ITERATION + 1))
    gram[np.triu_indices(_STEPS_PER_ITERATION + 1)] = inner_products
    gram += np.triu(gram, 1).T
    diff_matrix = np.eye(_STEPS_PER_ITERATION, _STEPS_PER_ITERATION + 1) - np.eye(
        _STEPS_PER_ITERATION, _STEPS_PER_ITERATION + 1, 1
    )
    coefficients = np.linalg.lstsq(
        diff_matrix @ gram @ diff_matrix.T, diff_matrix @ gram[:, 0], rcond=1e-13
    )[0]
    residual = _residual_coefficients(coefficients)
    return coefficients if residual @ gram @ residual < gram[0, 0] / 2 else None


def _residual_coefficients(coefficients: np.ndarray) -> np.ndarray:
    return np.append(1, coefficients) - np.append(coefficients, 0)


def _apply_step_coefficients(
    steps_df: DataFrame, coefficients: np.ndarray
) -> DataFrame:
    visits = col("visits") + linear_score(
        dict(zip(_STEP_COLUMNS, coefficients.tolist()))
    )
    residual = linear_score(
        dict(zip(_STEP_COLUMNS, _residual_coefficients(coefficients).tolist()))
    )
    return steps_df.select("node", visits.alias("visits"), residual.alias("walkers"))
