"""Assign each source's blocks to output shards as a global shuffle would, without performing the shuffle.

Shuffling all blocks and splitting them into shards gives each half of the shards a multivariate hypergeometric
sample of the sources. Recursively splitting the halves down to single shards preserves every source's exact quota.
Each tree node has its own seed, so a shard computes its allocation independently in one root-to-leaf traversal.
"""

import numpy as np

from tillscope.llm.arrays import concat_ranges, lengths_to_row_indices, splitmix64

# Maximum population size supported by numpy's hypergeometric sampler.
MAX_BLOCKS = 10**9 - 1

_FEISTEL_ROUNDS = 4


def compute_shard_allocation(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to earlier shards and to this shard."""
    total = int(quotas.sum())
    offsets, counts = np.zeros_like(quotas), quotas
    low, high = 0, num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // num_shards - total * low // num_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing the permutation.

    Uses a Feistel network over the next power of four, cycle walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key) + np.uint64(1)
            left, right = right, left ^ (splitmix64(right + key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def sample_shard(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and block index of each block in a shard, in shuffled order. Shards are disjoint."""
    offsets, counts = compute_shard_allocation(quotas, num_shards, shard, seed)
    sources = lengths_to_row_indices(counts)
    keys = splitmix64(sources) ^ np.uint64(seed)
    blocks = permute(concat_ranges(offsets, counts), quotas[sources], keys)
    order = np.random.default_rng([seed, shard, shard]).permutation(len(blocks))
    return sources[order], blocks[order]
