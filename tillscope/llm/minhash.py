"""MinHash signatures of word shingles, and Bayesian pruning of the resulting candidate pairs.

The pruning follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search"
(VLDB 2012): with a uniform prior and ``m`` matches among ``n`` hashes, the posterior of the similarity is
Beta(m + 1, n - m + 1).
"""

import math
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.arrays import (
    hash_strings,
    get_list_lengths,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    iter_row_slices,
    split_words,
)

NUM_HASHES = 160
_HASHES_PER_STEP = 32
_SHINGLES_PER_CHUNK = 1 << 16
_BAND_MISS_RATE = 1e-5


class Shingles:
    """Shingles of ``width`` lower-cased words for a batch of texts. A shorter or empty text yields one shingle."""

    def __init__(self, texts: pa.Array, width: int):
        words = split_words(pc.utf8_lower(texts))
        encoded = words.flatten().dictionary_encode()
        lengths = get_list_lengths(words)
        padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
        self._width = width
        self._dictionary = encoded.dictionary
        self._codes = np.full(padded_offsets[-1], len(encoded.dictionary))
        self._codes[concat_ranges(padded_offsets[:-1], lengths)] = (
            encoded.indices.to_numpy()
        )
        counts = np.diff(padded_offsets) - width + 1
        self._starts = concat_ranges(padded_offsets[:-1], counts)
        self.offsets = lengths_to_offsets(counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle, deterministic across tasks."""
        word_hashes = np.append(hash_strings(self._dictionary), np.uint64(0))[
            self._codes
        ]
        hashes = np.zeros(len(word_hashes) - self._width + 1, np.uint64)
        for offset in range(self._width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += word_hashes[offset : offset + len(hashes)]
        return splitmix64(hashes[self._starts])

    def numbers(self) -> np.ndarray:
        """Return an integer id per shingle, equal if and only if the words are. Ids are valid only in this batch."""
        ids = np.zeros(len(self._starts), np.int64)
        base = len(self._dictionary) + 1
        for offset in range(self._width):
            if (int(ids.max()) + 1) * base >= 1 << 63:
                ids = np.unique(ids, return_inverse=True)[1]
            ids = ids * base + self._codes[self._starts + offset]
        return ids


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature for each row of shingle hashes.

    A signature keeps 16 bits of the row's minimum under each of :data:`NUM_HASHES` permutations.
    """
    seeds = (
        splitmix64(np.arange(1, 2 * NUM_HASHES + 1))
        .astype(np.uint32)
        .reshape(NUM_HASHES, 2)
    )
    min_hashes = np.empty((NUM_HASHES, len(offsets) - 1), np.uint32)
    for start, end in iter_row_slices(offsets, _SHINGLES_PER_CHUNK):
        values = hashes[offsets[start] : offsets[end]].astype(np.uint32)
        row_starts = offsets[start:end] - offsets[start]
        for row, (multiplier, xor_mask) in zip(min_hashes, seeds, strict=True):
            values *= multiplier | np.uint32(1)
            values ^= xor_mask
            np.minimum.reduceat(values, row_starts, out=row[start:end])
    return np.ascontiguousarray(splitmix64(min_hashes.T), np.uint16)


def min_required_matches(n_hashes: int, threshold: float, tolerance: float) -> int:
    """Return the minimum match count for which P(similarity >= ``threshold``) is at least ``tolerance``."""
    # The upper tail of Beta(m + 1, n - m + 1) at t equals the lower tail of Binomial(n + 1, t) at m.
    trials = n_hashes + 1
    terms = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(n_hashes)
    )
    return next(
        (m for m, posterior in enumerate(accumulate(terms)) if posterior >= tolerance),
        n_hashes,
    )


class CandidateFilter(NamedTuple):
    """Parameters for LSH banding (``band_width`` hashes per band) and pruning (matches ``needed`` after each step)."""

    band_width: int
    needed: tuple[int, ...]

    @classmethod
    def for_threshold(cls, threshold: float, tolerance: float) -> Self:
        """Build a filter with the widest bands that miss at most 1 in 100,000 pairs at or above the threshold."""
        widths = (
            w
            for w in range(1, 17)
            if (1 - threshold**w) ** (NUM_HASHES // w) <= _BAND_MISS_RATE
        )
        steps = range(_HASHES_PER_STEP, NUM_HASHES + 1, _HASHES_PER_STEP)
        return cls(
            max(widths, default=1),
            tuple(min_required_matches(n, threshold, tolerance) for n in steps),
        )

    @property
    def bands(self) -> int:
        return NUM_HASHES // self.band_width

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a bucket key. The result has one row per band."""
        keys = np.zeros((self.bands, len(signatures)), np.uint64)
        for offset in range(self.band_width):
            keys = splitmix64(
                keys
                + signatures[
                    :, offset : self.bands * self.band_width : self.band_width
                ].T
            )
        return keys

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally, dropping each pair as soon as it is unlikely to reach the threshold."""
        matches = np.zeros(len(left), np.int64)
        for step, min_matches in enumerate(self.needed):
            step_hashes = signatures[
                :, step * _HASHES_PER_STEP : (step + 1) * _HASHES_PER_STEP
            ]
            matches += np.count_nonzero(step_hashes[left] == step_hashes[right], axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right
