"""Deep-shallow suffix sorting, based on Manzini and Ferragina (Algorithmica, 2004).

Multikey quicksort sorts the suffixes by their first few bytes, which resolves most of them. Groups that are
still tied share long prefixes, where quicksort is slow, so they are sorted with blind tries that inspect only
the bits where the suffixes differ. Both phases are vectorized across all groups with numpy.
"""

import numpy as np

from tillscope.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    pad_bytes,
    concat_ranges,
    lengths_to_row_indices,
)

SHALLOW_DEPTH = 16


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes, within consecutive buckets.

    Every suffix must be at least ``depth`` bytes long. Returns the suffix array, as indices into ``starts``,
    and the offsets of its runs of equal suffixes.
    """
    text = sliding_uint64_view(pad_bytes(data), ">")
    shallow_depth = min(shallow_depth, depth)
    order, is_boundary = _multikey_quicksort(text, starts, bucket_sizes, shallow_depth)

    group_offsets = np.flatnonzero(is_boundary)
    is_tied = np.diff(group_offsets) > 1
    if depth > shallow_depth and is_tied.any():
        sizes = np.diff(group_offsets)[is_tied]
        positions = concat_ranges(group_offsets[:-1][is_tied], sizes)
        suffix_ids = order[positions]
        tail_keys = [
            _suffix_keys(text, starts[suffix_ids], offset, depth)
            for offset in range(shallow_depth, depth, 8)
        ]
        ranks = _BlindTries(np.column_stack(tail_keys), sizes).ranks()
        by_rank = np.argsort(ranks)
        order[positions] = suffix_ids[by_rank]
        is_boundary[positions[1:]] |= np.diff(ranks[by_rank]) > 0
    return order, np.flatnonzero(is_boundary)


def _suffix_keys(
    text: np.ndarray, starts: np.ndarray, offset: np.ndarray | int, max_depth: int
) -> np.ndarray:
    """Return the eight-byte key at ``offset`` in each suffix, dropping bytes at or beyond ``max_depth``."""
    keys = text[starts + offset].astype(np.uint64)
    if np.max(offset) + 8 > max_depth:
        keys >>= np.uint64(8) * np.maximum(offset + 8 - max_depth, 0).astype(np.uint64)
    return keys


def _multikey_quicksort(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group by three-way partitioning; only the partition equal to the pivot advances to the next key."""
    order = np.empty(len(starts), np.int64)
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[-1] = True
    suffix_ids, offsets, depths = (
        np.arange(len(starts)),
        lengths_to_offsets(sizes)[:-1],
        np.zeros(len(sizes), np.int64),
    )
    rng = np.random.default_rng(0)
    while True:
        is_unsorted = (sizes > 1) & (depths < max_depth)
        done = np.flatnonzero(~is_unsorted & (sizes > 0))
        active = np.flatnonzero(is_unsorted)
        is_active = np.repeat(is_unsorted, sizes)
        order[concat_ranges(offsets[done], sizes[done])] = np.compress(
            ~is_active, suffix_ids
        )
        is_boundary[offsets[done]] = True
        suffix_ids, offsets, sizes, depths = (
            np.compress(is_active, suffix_ids),
            offsets[active],
            sizes[active],
            depths[active],
        )
        if not len(suffix_ids):
            return order, is_boundary

        group_starts = lengths_to_offsets(sizes)[:-1]
        keys = _suffix_keys(
            text, starts[suffix_ids], np.repeat(depths, sizes), max_depth
        )
        pivots = np.repeat(
            keys[group_starts + (rng.random() * sizes).astype(np.int64)], sizes
        )
        less, equal = keys < pivots, keys == pivots
        n_less, n_equal = (
            np.add.reduceat(mask, group_starts, dtype=np.int64)
            for mask in (less, equal)
        )
        suffix_ids = np.concatenate(
            [np.compress(mask, suffix_ids) for mask in (less, equal, ~(less | equal))]
        )
        offsets = np.concatenate(
            [offsets, offsets + n_less, offsets + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, sizes - n_less - n_equal])
        depths = np.concatenate([depths, depths + 8, depths])


class _BlindTries:
    """One binary trie per group of keys. Nodes store only the position of their branching bit, not any text.

    A link is a node index, or ``~key_id`` for a leaf. Each key adds at most one node, indexed by the key's id.
    A node's children are the links at ``2 * node`` and ``2 * node + 1``. Root links follow all child links.
    """

    def __init__(self, keys: np.ndarray, sizes: np.ndarray):
        num_keys = len(keys)
        group_starts = lengths_to_offsets(sizes)[:-1]
        self._keys = keys
        self._key_bits = 64 * keys.shape[1]
        self._root_of = 2 * num_keys + lengths_to_row_indices(sizes)
        self._links = np.concatenate([np.zeros(2 * num_keys, np.int64), ~group_starts])
        self._branch_bit = np.zeros(num_keys, np.int64)
        self._leaf_of = np.arange(num_keys)
        pending = np.delete(np.arange(num_keys), group_starts)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each key's leaf across all tries."""
        num_keys = len(self._keys)
        levels = [np.arange(2 * num_keys, len(self._links))]
        parents = []
        while len(internal := levels[-1][self._links[levels[-1]] >= 0]):
            parents.append(internal)
            levels.append(
                np.concatenate(
                    [2 * self._links[internal], 2 * self._links[internal] + 1]
                )
            )

        leaf_counts = np.ones(len(self._links), np.int64)
        for internal in reversed(parents):
            left = 2 * self._links[internal]
            leaf_counts[internal] = leaf_counts[left] + leaf_counts[left + 1]
        leaf_offsets = np.zeros(len(self._links), np.int64)
        leaf_offsets[levels[0]] = lengths_to_offsets(leaf_counts[levels[0]])[:-1]
        for internal in parents:
            left = 2 * self._links[internal]
            leaf_offsets[left] = leaf_offsets[internal]
            leaf_offsets[left + 1] = leaf_offsets[internal] + leaf_counts[left]

        reachable = np.concatenate(levels)
        leaves = reachable[self._links[reachable] < 0]
        ranks = np.zeros(num_keys, np.int64)
        ranks[~self._links[leaves]] = leaf_offsets[leaves]
        return ranks[self._leaf_of]

    def _insert(self, key_ids: np.ndarray) -> np.ndarray:
        """Insert each key by descending to a leaf and branching at the first bit that differs from that leaf.

        If several keys would split the same link, only one is inserted. The rest are returned for retry.
        """
        leaves = ~self._links[
            self._descend(key_ids, np.full(len(key_ids), self._key_bits))
        ]
        bits = self._first_difference(key_ids, leaves)
        is_duplicate = bits == self._key_bits
        self._leaf_of[key_ids[is_duplicate]] = leaves[is_duplicate]
        key_ids = key_ids[~is_duplicate]
        bits = bits[~is_duplicate]

        links, selected = np.unique(self._descend(key_ids, bits), return_index=True)
        nodes = key_ids[selected]
        side = self._bit(nodes, bits[selected])
        self._branch_bit[nodes] = bits[selected]
        self._links[2 * nodes + side] = ~nodes
        self._links[2 * nodes + 1 - side] = self._links[links]
        self._links[links] = nodes
        return np.delete(key_ids, selected)

    def _descend(self, key_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the first link on each key's path that points to a leaf or to a branch at or after its stop bit."""
        links = self._root_of[key_ids]
        active = np.arange(len(key_ids))
        while len(active):
            nodes = self._links[links[active]]
            can_descend = (nodes >= 0) & (self._branch_bit[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bit(
                key_ids[active], self._branch_bit[nodes]
            )
        return links

    def _bit(self, key_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._keys[key_ids, bits >> 6].view(np.int64) >> (63 - (bits & 63)) & 1

    def _first_difference(
        self, key_ids: np.ndarray, other_ids: np.ndarray
    ) -> np.ndarray:
        diff_bits = self._keys[key_ids] ^ self._keys[other_ids]
        column = (diff_bits != 0).argmax(axis=1)
        word = diff_bits[np.arange(len(key_ids)), column]
        for shift in (1, 2, 4, 8, 16, 32):
            word |= word >> np.uint64(shift)
        return np.where(
            word == 0, self._key_bits, 64 * (column + 1) - np.bitwise_count(word)
        )
