"""One shard of an n-gram trie, based on Pibiri and Venturini, "Efficient data structures for massive n-gram
datasets" (SIGIR 2017).

Each level holds the n-grams of one length, sorted by context and then by last word, and is encoded as two
Elias-Fano sequences. ``pointers`` holds the start offset of each context's children. ``labels`` holds each child's
word id plus the last label of the previous context, which keeps the sequence non-decreasing; a word is found by
a successor search for that base plus its id. Probabilities are quantised to one byte each.

Tries are exchanged between tasks as plain :class:`Level` arrays, with many small trees batched into one forest.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillscope.llm.arrays import (
    factorize,
    lengths_to_offsets,
    encode_varints,
    lengths_to_row_indices,
    decode_varints,
)
from tillscope.llm.elias_fano import EliasFano

# Code c decodes to 10 ** -((c / 64) ** 2), a grid that is finest for large probabilities. The last code means zero.
_GRID_STEPS = 64
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITY_OF_CODE = np.append(
    10.0 ** -((np.arange(IMPOSSIBLE) / _GRID_STEPS) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise each positive probability to the nearest one-byte code."""
    codes = np.rint(_GRID_STEPS * np.sqrt(np.abs(np.log10(probabilities))))
    return np.minimum(codes, IMPOSSIBLE - 1).astype(np.uint8)


class Level(NamedTuple):
    """The nodes at one depth of a forest. ``fanouts`` holds the child count of each parent node or tree root."""

    fanouts: np.ndarray
    words: np.ndarray
    counts: np.ndarray | None

    def gaps(self) -> np.ndarray:
        """Delta-encode the word ids within each group of siblings. A first child keeps its absolute id."""
        gaps = np.diff(self.words, prepend=0)
        first_children = lengths_to_offsets(self.fanouts)[:-1][self.fanouts > 0]
        gaps[first_children] = self.words[first_children]
        return gaps


def build_level(
    parents: np.ndarray,
    parent_count: int,
    words: np.ndarray,
    counts: np.ndarray | None = None,
) -> tuple[Level, np.ndarray]:
    """Build a level from the distinct (parent, word) pairs and return it with each input pair's node index."""
    word_bits = int(words.max(initial=0)).bit_length()
    keys, nodes = factorize(parents.astype(np.int64) << word_bits | words)
    fanouts = np.bincount(keys >> word_bits, minlength=parent_count)
    totals = np.bincount(nodes, counts).astype(np.int64, copy=False)
    return Level(fanouts, keys & ((1 << word_bits) - 1), totals), nodes.astype(np.int32)


def merge_forests(forests: Sequence[Sequence[Level]]) -> list[Level]:
    """Merge all trees into one, summing the counts of matching n-grams."""
    merged = []
    nodes = np.zeros(sum(len(forest[0].fanouts) for forest in forests), np.int32)
    node_count = 1
    for levels in zip(*forests, strict=True):
        fanouts, words, counts = map(np.concatenate, zip(*levels, strict=True))
        level, nodes = build_level(np.repeat(nodes, fanouts), node_count, words, counts)
        merged.append(level)
        node_count = len(level.words)
    return merged


def tree_offsets(forest: Sequence[Level]) -> list[np.ndarray]:
    """Return the offsets of each tree, first into the roots and then into the nodes of each level."""
    offsets = [np.arange(len(forest[0].fanouts) + 1)]
    for level in forest:
        offsets.append(lengths_to_offsets(level.fanouts)[offsets[-1]])
    return offsets


def forest_columns(order: int, counted: bool) -> list[str]:
    """Return the names of the binary columns of a packed forest."""
    fields = ("fanouts", "gaps", "counts") if counted else ("fanouts", "gaps")
    return [f"{field}_{depth}" for depth in range(order) for field in fields]


def pack_forest(forest: Sequence[Level], counted: bool) -> dict[str, pa.Array]:
    """Serialise a forest to varint-encoded binary columns, with one row per tree."""
    offsets = tree_offsets(forest)
    columns = {}
    for depth, level in enumerate(forest):
        columns[f"fanouts_{depth}"] = encode_varints(level.fanouts, offsets[depth])
        columns[f"gaps_{depth}"] = encode_varints(level.gaps(), offsets[depth + 1])
        if counted:
            columns[f"counts_{depth}"] = encode_varints(
                level.counts, offsets[depth + 1]
            )
    return columns


def unpack_forest(batch: pa.RecordBatch, order: int, counted: bool) -> list[Level]:
    """Deserialise a forest from any batch of rows produced by :func:`pack_forest`."""
    forest = []
    for depth in range(order):
        fanouts, gaps = (
            decode_varints(batch[f"{field}_{depth}"])[0]
            for field in ("fanouts", "gaps")
        )
        labels = lengths_to_offsets(gaps)
        words = labels[1:] - np.repeat(
            labels[lengths_to_offsets(fanouts)[:-1]], fanouts
        )
        forest.append(
            Level(
                fanouts,
                words,
                decode_varints(batch[f"counts_{depth}"])[0] if counted else None,
            )
        )
    return forest


class _PackedLevel(NamedTuple):
    pointers: EliasFano
    labels: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray


class Trie:
    """A compressed trie. Each level after the first stores a probability per node and a back-off per context."""

    def __init__(self, levels: Sequence[_PackedLevel]):
        self._levels = levels

    @classmethod
    def from_counts(cls, tree: Sequence[Level], discount: float) -> Self:
        """Build a trie with absolute discounting, moving ``discount`` from each count to its context's back-off."""
        levels = []
        for depth, level in enumerate(tree):
            probabilities = backoffs = np.zeros(0, np.uint8)
            if depth:
                context_counts = tree[depth - 1].counts
                probabilities = quantise(
                    (level.counts - discount) / np.repeat(context_counts, level.fanouts)
                )
                backoffs = quantise(
                    np.where(
                        level.fanouts > 0,
                        discount * level.fanouts / context_counts,
                        1.0,
                    )
                )
            pointers, labels = (
                EliasFano.encode(lengths_to_offsets(deltas))
                for deltas in (level.fanouts, level.gaps())
            )
            levels.append(_PackedLevel(pointers, labels, probabilities, backoffs))
        return cls(levels)

    def look_up(self, forest: Sequence[Level]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the quantised node probabilities and context back-offs for each level after the first.

        A missing n-gram has probability zero, and a missing context has a back-off weight of one.
        """
        results = []
        parents = np.zeros(len(forest[0].fanouts), np.int64)
        for depth, (query_level, stored_level) in enumerate(
            zip(forest, self._levels, strict=True)
        ):
            nodes = self._children(stored_level, parents, query_level)
            if depth:
                probabilities = _codes_at(stored_level.probabilities, nodes, IMPOSSIBLE)
                results.append(
                    (probabilities, _codes_at(stored_level.backoffs, parents, CERTAIN))
                )
            parents = nodes
        return results

    @staticmethod
    def _children(
        stored: _PackedLevel, parents: np.ndarray, query: Level
    ) -> np.ndarray:
        """Return each query node's index in the stored level, or -1 if absent, given its parent's stored index."""
        parent_found = parents >= 0
        contexts = parents[parent_found]
        starts = stored.pointers.take(contexts)
        ends = stored.pointers.take(contexts + 1)
        candidates = np.flatnonzero(np.repeat(parent_found, query.fanouts))
        context_idx = lengths_to_row_indices(query.fanouts[parent_found])
        # Label 0 is the first base, so node i has label i + 1 and a context's base is at its first node's index.
        index, is_match = stored.labels.successor(
            stored.labels.take(starts)[context_idx] + query.words[candidates]
        )
        nodes = np.full(len(query.words), -1)
        nodes[candidates] = np.where(
            is_match & (index > starts[context_idx]) & (index <= ends[context_idx]),
            index - 1,
            -1,
        )
        return nodes

    def save(self, uri: str) -> None:
        """Atomically write an uncompressed Arrow file with one row per level."""
        rows = [
            {
                **_sequence_fields("pointers", level.pointers),
                **_sequence_fields("labels", level.labels),
                "probabilities": level.probabilities.tobytes(),
                "backoffs": level.backoffs.tobytes(),
            }
            for level in self._levels
        ]
        batch = pa.RecordBatch.from_pylist(rows)
        file_system, path = _resolve_filesystem(uri)
        temp_path = f"{path}.draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        file_system.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> Self:
        """Memory-map a saved trie, or read the shard into memory if the file system is not local."""
        file_system, path = _resolve_filesystem(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)

        def view_bytes(name: str, depth: int) -> np.ndarray:
            return np.frombuffer(batch[name][depth].as_buffer(), np.uint8)

        def read_sequence(name: str, depth: int) -> EliasFano:
            width = batch[f"{name}_width"][depth].as_py()
            return EliasFano(
                width,
                view_bytes(f"{name}_low", depth),
                view_bytes(f"{name}_high", depth),
            )

        def read_level(depth: int) -> _PackedLevel:
            sequences = read_sequence("pointers", depth), read_sequence("labels", depth)
            return _PackedLevel(
                *sequences,
                view_bytes("probabilities", depth),
                view_bytes("backoffs", depth),
            )

        return cls([read_level(depth) for depth in range(batch.num_rows)])


def _codes_at(codes: np.ndarray, nodes: np.ndarray, default: int) -> np.ndarray:
    found = np.flatnonzero(nodes >= 0)
    result = np.full(len(nodes), default, np.uint8)
    result[found] = codes[nodes[found]]
    return result


def _sequence_fields(name: str, sequence: EliasFano) -> dict:
    return {
        f"{name}_width": sequence.low_width,
        f"{name}_low": sequence.low_bits.tobytes(),
        f"{name}_high": sequence.high_bits.tobytes(),
    }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
