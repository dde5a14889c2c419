"""Minimizer-based bucketing that co-locates identical text windows without shuffling each window separately.

A window's anchor (minimizer) is the minimum hash of its k-grams. Identical windows have the same anchor, and
adjacent windows usually share one, so a text splits into runs of windows that can be shuffled together. See
Roberts et al., "Reducing storage requirements for biological sequence comparison" (Bioinformatics, 2004).
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tillscope.llm.arrays import (
    binary_array,
    sliding_uint64_view,
    lengths_to_offsets,
    pad_bytes,
    concat_ranges,
    lengths_to_row_indices,
    splitmix64,
    iter_row_slices,
)

_ANCHOR_BYTES = 24
_MAX_RUN_LENGTH = 64
_VALUES_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowRuns(NamedTuple):
    """Runs of consecutive windows. Each bucket ID packs a shard (upper 32 bits) and a hash (lower 32 bits)."""

    starts: np.ndarray
    windows: np.ndarray
    buckets: np.ndarray
    owners: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return WindowRuns(*(column[indices] for column in self))

    def cut(self, max_windows: np.ndarray) -> Self:
        """Split each run ``i`` into chunks of at most ``max_windows[i]`` windows."""
        chunk_counts = -(-self.windows // max_windows)
        run_idx = lengths_to_row_indices(chunk_counts)
        offsets = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            * max_windows[run_idx]
        )
        window_counts = np.minimum(
            max_windows[run_idx], self.windows[run_idx] - offsets
        )
        return WindowRuns(
            self.starts[run_idx] + offsets,
            window_counts,
            self.buckets[run_idx],
            self.owners[run_idx],
        )


class AnchoredText:
    """Concatenated documents, viewed as sliding windows of ``length`` bytes that never cross a document boundary."""

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        length: int,
        shards: int,
    ):
        self._data = pad_bytes(data)
        self._offsets = offsets
        self._doc_ids = doc_ids
        self._length = length
        self._shards = shards

    def runs(self) -> WindowRuns:
        """Group all windows into runs of consecutive windows that share an anchor."""
        anchors = self._anchors()
        after_last_window = np.maximum(
            self._offsets[1:] - self._length + 1, self._offsets[:-1]
        )
        is_boundary = np.zeros(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[
            np.minimum(np.concatenate([self._offsets, after_last_window]), len(anchors))
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        doc_idx = np.searchsorted(self._offsets, starts, "right") - 1
        runs = WindowRuns(
            starts,
            np.diff(boundaries),
            self._buckets(anchors[starts]),
            self._doc_ids[doc_idx],
        )
        runs = runs.take(np.flatnonzero(starts < after_last_window[doc_idx]))
        return runs.cut(np.full(len(runs.starts), _MAX_RUN_LENGTH))

    def scatter(self, runs: WindowRuns, skewed_buckets: np.ndarray) -> WindowRuns:
        """Split runs in skewed buckets into single windows and rebucket each by a hash of all its bytes."""
        runs = runs.cut(
            np.where(np.isin(runs.buckets, skewed_buckets), 1, _MAX_RUN_LENGTH)
        )
        skewed_idx = np.flatnonzero(np.isin(runs.buckets, skewed_buckets))
        words = sliding_uint64_view(self._data)
        hashes = np.zeros(len(skewed_idx), np.uint64)
        for offset in _word_offsets(self._length):
            hashes = splitmix64(
                hashes
                ^ (words[runs.starts[skewed_idx] + offset] & _byte_mask(self._length))
            )
        runs.buckets[skewed_idx] = self._buckets(hashes)
        return runs

    def fragments(self, runs: WindowRuns) -> pa.Array:
        """Return the bytes covered by each run as a binary array."""
        lengths = runs.windows + self._length - 1
        offsets = lengths_to_offsets(lengths)
        data = np.empty(offsets[-1], np.uint8)
        for start, end in iter_row_slices(offsets, _VALUES_PER_CHUNK):
            data[offsets[start] : offsets[end]] = self._data[
                concat_ranges(runs.starts[start:end], lengths[start:end])
            ]
        return binary_array(data, offsets)

    def _anchors(self) -> np.ndarray:
        anchor_bytes = min(_ANCHOR_BYTES, (self._length + 1) // 2)
        kgrams_per_window = self._length - anchor_bytes + 1
        words = sliding_uint64_view(self._data)
        anchors = np.empty(max(0, self._offsets[-1] - self._length + 1), np.uint64)
        for start in range(0, len(anchors), _VALUES_PER_CHUNK):
            count = min(_VALUES_PER_CHUNK, len(anchors) - start)
            word_hashes = (
                words[start : start + count + self._length] & _byte_mask(anchor_bytes)
            ) * _HASH_MULTIPLIER
            word_hashes ^= word_hashes >> np.uint64(32)
            min_hashes = np.zeros(count + kgrams_per_window - 1, np.uint64)
            for offset in _word_offsets(anchor_bytes):
                min_hashes += word_hashes[offset : offset + len(min_hashes)]
                min_hashes *= _HASH_MULTIPLIER
            span = 1
            while step := min(span, kgrams_per_window - span):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                span += step
            anchors[start : start + count] = min_hashes
        return anchors

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        hashes = splitmix64(hashes)
        shard = ((hashes >> np.uint64(32)) * np.uint64(self._shards)) >> np.uint64(32)
        return (shard << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).view(np.int64)


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte words covering a string. The last may overlap to avoid reading past the end."""
    return [*range(0, length - 8, 8), max(0, length - 8)]


def _byte_mask(length: int) -> np.uint64:
    return np.uint64((1 << 8 * min(length, 8)) - 1)
