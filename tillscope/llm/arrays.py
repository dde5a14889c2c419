"""Ragged array utilities for Spark tasks, using Arrow's layout of flat NumPy values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each input key's index into them. Keys must be non-negative."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed_keys = keys << index_bits
    packed_keys |= np.arange(len(keys))
    packed_keys.sort()
    offsets = run_offsets(packed_keys >> index_bits)
    codes = np.empty(len(keys), np.int64)
    codes[packed_keys & ((1 << index_bits) - 1)] = lengths_to_row_indices(
        np.diff(offsets)
    )
    return packed_keys[offsets[:-1]] >> index_bits, codes


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``max_values`` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` interpreted as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def pad_bytes(data: np.ndarray) -> np.ndarray:
    """Append eight zero bytes so that :func:`sliding_uint64_view` has an element for every input byte."""
    return np.concatenate([data, np.zeros(8, np.uint8)])


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, without copying the bytes."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from fixed-width values and row offsets."""
    byte_offsets = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the number of values in each row."""
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integer rows as a binary array of varints (7 bits per byte) to reduce shuffle size for small values."""
    values = values.astype(np.int64, copy=False).view(np.uint64)
    max_value = int(values.max(initial=0))
    if max_value < 128:
        return binary_array(values.astype(np.uint8), offsets)
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, max_value.bit_length(), 7):
        widths += values >= np.uint64(1 << bits)
    starts = lengths_to_offsets(widths)
    encoded = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values >= 128
        encoded[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending_idx = np.flatnonzero(has_more)
        values = values[pending_idx] >> np.uint64(7)
        positions = positions[pending_idx] + 1
    return binary_array(encoded, starts[offsets])


def decode_varints(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint rows into flat values and row offsets. Inverse of :func:`encode_varints`."""
    encoded, byte_offsets = get_bytes_and_offsets(rows)
    if encoded.max(initial=0) < 128:
        return encoded.astype(np.int64), byte_offsets
    last_byte_idx = np.flatnonzero(encoded < 128)
    values = encoded[last_byte_idx].astype(np.int64)
    pending_idx = np.flatnonzero(encoded[last_byte_idx - 1] >= 128)
    positions = last_byte_idx[pending_idx] - 1
    while len(pending_idx):
        values[pending_idx] = values[pending_idx] << 7 | encoded[positions] & 127
        continuation_idx = np.flatnonzero(encoded[positions - 1] >= 128)
        pending_idx = pending_idx[continuation_idx]
        positions = positions[continuation_idx] - 1
    return values, np.searchsorted(last_byte_idx, byte_offsets)


def compress(rows: pa.Array, level: int = 1) -> pa.Array:
    """Compress each row with Zstandard, which compresses text about twice as well as Spark's default shuffle codec."""
    compressor = zstandard.ZstdCompressor(level)
    return pa.array([compressor.compress(row.as_buffer()) for row in rows], pa.binary())


def decompress(rows: pa.Array) -> pa.Array:
    """Decompress rows produced by :func:`compress`."""
    decompressor = zstandard.ZstdDecompressor()
    return pa.array(
        [decompressor.decompress(row.as_buffer()) for row in rows], pa.binary()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    # Arrow emits empty tokens for leading or trailing whitespace and for empty strings, but not for nulls.
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return list_array(words.flatten(), words.offsets.to_numpy())
