"""Query-aware collision counting, based on Huang et al., "Query-aware locality-sensitive hashing for approximate
nearest neighbor search" (VLDB 2015).

Each hash function is one random projection of the unit vectors, stored as a sorted array. A vector collides with
the query in a projection if it falls within a window centred on the query. Widening the windows replaces rehashing
at a larger radius, and only newly covered entries are read. Vectors that reach the collision threshold are
verified by computing their exact cosine similarity.
"""

import math
from functools import partial
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np

# The window half-width as a multiple of the search radius, and the factor by which the radius grows.
_HALF_WINDOW = 1.36
_RADIUS_GROWTH_FACTOR = 1.5


class LshParams(NamedTuple):
    """LSH parameters: the number of projections, the collisions required to verify a vector, and the seed."""

    projections: int
    threshold: int
    seed: int

    @classmethod
    def for_miss_rate(cls, projections: int, miss_rate: float, seed: int) -> Self:
        """Choose the highest threshold that misses a vector at the radius with probability at most ``miss_rate``."""
        prob = math.erf(_HALF_WINDOW / math.sqrt(2))
        pmf = (
            math.comb(projections, n) * prob**n * (1 - prob) ** (projections - n)
            for n in range(projections)
        )
        return cls(projections, sum(cdf < miss_rate for cdf in accumulate(pmf)), seed)

    def directions(self, dimensions: int) -> np.ndarray:
        """Generate random projection directions, orthogonal within blocks to reduce collision count variance."""
        rng = np.random.default_rng([self.seed, dimensions])
        width = min(dimensions, self.projections)
        blocks = [
            np.linalg.qr(rng.normal(size=(dimensions, width)))[0]
            for _ in range(0, self.projections, width)
        ]
        norms = np.sqrt(rng.chisquare(dimensions, self.projections))
        return np.hstack(blocks)[:, : self.projections] * norms


class CollisionIndex:
    """A cosine similarity index over finite, non-zero vectors of the same dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, params: LshParams):
        self._ids = ids
        self._threshold = params.threshold
        self._vectors, self._norms = _rescale_with_norms(vectors)
        self._directions = params.directions(vectors.shape[1])
        projected = self._directions.T @ (self._vectors / self._norms[:, None]).T
        order = np.argsort(projected, axis=1)
        self._rows = order.astype(np.min_scalar_type(len(ids))).ravel()
        # Shift the sorted arrays into disjoint ranges and concatenate them, so one binary search covers them all.
        self._reach = np.linalg.norm(self._directions, axis=0).max() + 1
        self._shifts = 3 * self._reach * np.arange(params.projections)
        self._sorted = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self.verified = 0

    def search(
        self, query: np.ndarray, k: int, own_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the ``k`` approximate nearest neighbours, excluding ``own_id``."""
        (query,), (norm,) = _rescale_with_norms(query[None])
        get_window = partial(self._window, query / norm @ self._directions)
        unverified = self._ids != own_id
        collisions = np.zeros(len(self._ids), np.int64)
        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        low = high = get_window(0.0)[0]
        radius = 0.1
        while True:
            new_low, new_high = get_window(radius)
            bounds = zip(
                np.append(new_low, high).tolist(),
                np.append(low, new_high).tolist(),
                strict=True,
            )
            new_rows = np.concatenate([self._rows[start:end] for start, end in bounds])
            collisions += np.bincount(new_rows, minlength=len(collisions))
            low, high = new_low, new_high

            candidates = np.flatnonzero(unverified & (collisions >= self._threshold))
            unverified[candidates] = False
            self.verified += len(candidates)
            scores = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            top_ids = np.append(top_ids, self._ids[candidates])
            top_scores = np.append(top_scores, scores)
            nearest = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[nearest]
            top_scores = top_scores[nearest]

            kth_distance = (
                math.sqrt(max(0.0, 2 - 2 * top_scores[-1]))
                if len(top_ids) == k
                else math.inf
            )
            if kth_distance <= radius or not unverified.any():
                return top_ids, top_scores
            radius = min(kth_distance, radius * _RADIUS_GROWTH_FACTOR)

    def _window(
        self, centres: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        low = np.maximum(centres - _HALF_WINDOW * radius, -self._reach) + self._shifts
        high = np.minimum(centres + _HALF_WINDOW * radius, self._reach) + self._shifts
        return np.searchsorted(self._sorted, low, "left"), np.searchsorted(
            self._sorted, high, "right"
        )


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Power-of-two scaling preserves cosines and avoids over/underflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))
