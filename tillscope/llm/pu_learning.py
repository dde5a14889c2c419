"""Train a linear classifier on positive and unlabelled examples, based on Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator" (NeurIPS 2017).

Unlabelled rows are a mixture in which a fraction ``prior`` is positive. The risk on the negative class is
therefore the loss on the unlabelled rows minus ``prior`` times the same loss on the positives. Unlike a true risk,
this estimate can be negative. That indicates overfitting, so the optimiser takes a gradient ascent step on it.
"""

from typing import NamedTuple

import numpy as np
from pyspark import RDD


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's dot product with the weights."""
        return 0.5 + 0.5 * np.tanh(
            np.bincount(self.rows, self.values * weights[self.columns], self.count) / 2
        )

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating every row as negative."""
        means = self.score_sums(weights) / self.count
        return means[0], means[1:]

    def score_sums(
        self, weights: np.ndarray, row_counts: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the sum of the scores followed by its gradient, weighting rows by ``row_counts``."""
        scores = self.scores(weights)
        derivatives = row_counts * scores * (1 - scores)
        gradient = np.bincount(
            self.columns, self.values * derivatives[self.rows], len(weights)
        )
        return np.append((row_counts * scores).sum(), gradient)


class DistributedRows(NamedTuple):
    """A sparse matrix with ``count`` rows, kept on the executors as blocks of deduplicated rows.

    Each block pairs the fields of a :class:`SparseRows`, as a plain tuple, with each row's occurrence count.
    """

    count: int
    blocks: RDD[tuple[tuple, np.ndarray]]

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute :meth:`SparseRows.mean_score` in one Spark job that returns only sums to the driver."""
        block_sums = self.blocks.map(
            lambda block: SparseRows(*block[0]).score_sums(weights, block[1])
        )
        means = block_sums.treeReduce(np.add) / self.count
        return means[0], means[1:]


Rows = SparseRows | DistributedRows


def risk_gradient(
    positives: SparseRows, unlabelled: Rows, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the PU risk gradient, or the negated negative-class gradient when that class's risk is below zero."""
    positive_score, positive_grad = positives.mean_score(weights)
    unlabelled_score, unlabelled_grad = unlabelled.mean_score(weights)
    negative_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_score - prior * positive_score < 0:
        return -negative_grad
    return negative_grad - prior * positive_grad


def fit(
    positives: SparseRows,
    unlabelled: Rows,
    prior: float,
    start: np.ndarray,
    decay: float,
    steps: int = 300,
) -> np.ndarray:
    """Minimise the non-negative risk with L2 penalty ``decay``, using full-batch Adam and linear learning rate decay."""
    weights = start.copy()
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = (
            risk_gradient(positives, unlabelled, prior, weights) + decay * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= 0.2 * (1 - step / steps) * direction
    return weights
