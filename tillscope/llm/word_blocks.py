"""Join every word of a corpus with a lookup table, without exploding to one Spark row per word.

The corpus is stored in dictionary-encoded blocks: each block has a dictionary of its distinct words, and its texts
are indices into it. The join shuffles only the dictionaries, so even the most frequent word is sent once per block,
and the lookup table can be far too large to broadcast. The joined values are mapped back to the texts by index.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    broadcast,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from tillscope.llm.arrays import (
    get_bytes_and_offsets,
    compress,
    decompress,
    hash_strings,
    get_list_lengths,
    list_array,
    lengths_to_offsets,
    encode_varints,
    run_offsets,
    iter_row_slices,
    decode_varints,
)
from tillscope.llm.batches import (
    Batches,
    rebatch_by_size,
    reads_first,
    release_memory,
    releases_memory,
    spool_batches,
)
from tillscope.llm.corpus import MEGABYTE, shard_count
from tillscope.sources.files import TemporaryFolder

_TEXTS_SCHEMA = "doc_ids array<long>, layout array<binary>"
_DICTIONARY_SCHEMA = "shard int, words string, counts array<int>"
_MESSAGES_SCHEMA = "shard int, block long, words binary, sizes binary, values binary"
_RESPONSES_SCHEMA = "shard int, block long, sizes binary, values binary"

_CORPUS_BYTES_PER_SHARD = 32 * MEGABYTE
_WORDS_PER_CHUNK = 1 << 18
_DICTIONARY_COMPRESSION_LEVEL = 5


class Block(NamedTuple):
    """Dictionary-encoded documents. ``lengths`` splits ``codes`` into texts, and each code indexes ``values``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    codes: np.ndarray
    values: pa.ListArray


class WordBlocks:
    """A corpus of ``doc_id`` and ``words``, written in blocks to a temporary directory under ``parent``.

    ``words`` is an array of strings without spaces, or any value that ``split`` converts to one inside a task.
    """

    def __init__(
        self,
        docs: DataFrame,
        parent: str,
        corpus_bytes: int,
        block_bytes: int,
        split: Callable[[pa.Array], pa.ListArray] | None = None,
    ):
        self._spark = docs.sparkSession
        self._folder = TemporaryFolder(self._spark, parent, "words")
        self._shards = shard_count(
            self._spark, corpus_bytes, min(_CORPUS_BYTES_PER_SHARD, 4 * block_bytes)
        )
        indexed_docs = docs.select(
            monotonically_increasing_id().alias("row"), "doc_id", "words"
        )
        pack = partial(_pack_blocks, split, block_bytes, self._shards)
        parts = indexed_docs.mapInArrow(
            pack, f"part string, block long, {_TEXTS_SCHEMA}, {_DICTIONARY_SCHEMA}"
        )
        parts.write.partitionBy("part").parquet(self._folder.path)

    def word_counts(self) -> DataFrame:
        """Return each distinct ``word`` with its ``count``, in one partition per shard.

        Each word belongs to one shard, so dictionaries are shuffled packed and tasks do not grow with the corpus.
        """
        entries = arrays_zip(
            F.split("words", " ").alias("word"), col("counts").alias("count")
        )
        dictionaries = self._read("dictionary", _DICTIONARY_SCHEMA).repartitionById(
            self._shards, "shard"
        )
        words = dictionaries.select("shard", inline(entries))
        return (
            words.groupBy("shard", "word")
            .agg(F.sum("count").alias("count"))
            .drop("shard")
        )

    def join(self, lookup: DataFrame) -> DataFrame:
        """Join with a lookup table of unique ``word`` and integer array ``values``, then delete the dictionaries.

        Returns one row per ``block``, for :func:`read_blocks`. Unmatched words get no values.
        """
        entries = lookup.select("word", "values").mapInArrow(
            partial(_serialize_table_shards, self._shards), _MESSAGES_SCHEMA
        )
        dictionaries = self._read("dictionary", _DICTIONARY_SCHEMA).drop("counts")
        requests = dictionaries.mapInArrow(
            _compress_words, "block long, shard int, words binary"
        )
        (
            entries.unionByName(requests, allowMissingColumns=True)
            .repartitionById(self._shards, "shard")
            .sortWithinPartitions(asc_nulls_first("block"))
            .mapInArrow(_hash_join_shard, _RESPONSES_SCHEMA)
            .write.parquet(f"{self._folder.path}/part=replies")
        )
        self._folder.remove("part=dictionary")
        texts = self._read("texts", _TEXTS_SCHEMA)
        responses = self._read("replies", "shard int, sizes binary, values binary")
        texts, responses = _repartition_by_block(texts, responses)
        sorted_responses = sort_array(
            collect_list(struct("shard", "sizes", "values"))
        ).alias("replies")
        return texts.join(
            responses.groupBy("task").agg(sorted_responses).hint("merge"),
            "task",
            "left",
        ).drop("task")

    def _read(self, part: str, columns_ddl: str) -> DataFrame:
        schema = f"block long, {columns_ddl}"
        if not self._folder.has(f"part={part}"):
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(
            f"{self._folder.path}/part={part}"
        )


def _repartition_by_block(texts: DataFrame, responses: DataFrame) -> list[DataFrame]:
    """Co-partition both DataFrames by a ``task`` id that is unique to each block.

    Packed blocks are small but expensive to process. Hash partitioning and coalescing by size would put many in one task.
    """
    task_ids = texts.select(
        "block", row_number().over(Window.orderBy("block")).alias("task")
    )
    num_tasks = max(1, texts.count())
    return [
        df.join(broadcast(task_ids), "block").repartitionById(num_tasks, "task")
        for df in (texts, responses)
    ]


def read_blocks(
    batches: Batches, value_type: type = np.int64
) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Yield each :meth:`WordBlocks.join` row with its decoded block, inside a task. Values must fit ``value_type``."""
    rows = (
        batch.slice(index, 1)
        for batch in spool_batches(batches)
        for index in range(batch.num_rows)
    )
    return ((row, _read_block(row, value_type)) for row in rows)


def _read_block(row: pa.RecordBatch, value_type: type) -> Block:
    layout = decompress(row["layout"].flatten())
    lengths, shard_ids = (
        _unpack_rows(layout.slice(index, 1), np.int32) for index in (0, 1)
    )
    values = _values_by_code(row["replies"].flatten(), shard_ids, value_type)
    release_memory()
    return Block(
        row["doc_ids"].flatten(),
        lengths,
        _unpack_rows(layout.slice(2), np.int32),
        values,
    )


def _values_by_code(
    responses: pa.StructArray, shards: np.ndarray, value_type: type
) -> pa.ListArray:
    sizes, values = (
        _unpack_rows(decompress(responses.field(name)), value_type)
        for name in ("sizes", "values")
    )
    response_indices = np.empty(len(shards), np.int64)
    response_indices[np.argsort(shards, kind="stable")] = np.arange(len(shards))
    return list_array(values, lengths_to_offsets(sizes)).take(response_indices)


def _unpack_rows(rows: pa.Array, dtype: type) -> np.ndarray:
    """Decode varint rows into one flat array, in chunks because decoding needs far more memory than the data."""
    packed, offsets = get_bytes_and_offsets(rows)
    values = np.empty(np.count_nonzero(packed < 128), dtype)
    position = 0
    for start, end in iter_row_slices(offsets, _WORDS_PER_CHUNK):
        chunk, _ = decode_varints(rows[start:end])
        values[position : position + len(chunk)] = chunk
        position += len(chunk)
    return values


def _assign_shards(words: pa.Array, shards: int) -> np.ndarray:
    return (hash_strings(words) % np.uint64(shards)).astype(np.int32)


def _concat_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(list_array(words.cast(pa.string()), offsets), " ")


@releases_memory
@reads_first
def _pack_blocks(
    split: Callable | None, block_bytes: int, shards: int, batches: Batches
) -> Batches:
    for parts in map(
        partial(_pack_block, split, shards), rebatch_by_size(batches, block_bytes)
    ):
        release_memory()
        yield from parts.to_batches()


def _pack_block(split: Callable | None, shards: int, batch: pa.RecordBatch) -> pa.Table:
    words = split(batch["words"]) if split else batch["words"]
    encoded = words.flatten().dictionary_encode()
    release_memory()
    indices = np.array_split(
        encoded.indices.to_numpy(), len(encoded) // _WORDS_PER_CHUNK + 1
    )
    counts = sum(
        np.bincount(chunk, minlength=len(encoded.dictionary)) for chunk in indices
    ).astype(np.int32)
    shard_ids = _assign_shards(encoded.dictionary, shards)

    # Assign the smallest codes to the most frequent words. Break ties by shard so the shard ids compress well.
    by_code = np.lexsort((shard_ids, -counts))
    index_to_code = np.argsort(by_code)
    chunks = (index_to_code[chunk] for chunk in indices)
    layout = [
        _pack_single_row(get_list_lengths(words)),
        _pack_single_row(shard_ids[by_code]),
        *map(_pack_single_row, chunks),
    ]

    by_shard = by_code[np.argsort(shard_ids[by_code], kind="stable")]
    offsets = run_offsets(shard_ids[by_shard])
    texts = {
        "part": ["texts"],
        "block": batch["row"][:1],
        "doc_ids": list_array(batch["doc_id"], [0, batch.num_rows]),
        "layout": list_array(pa.concat_arrays(layout), [0, len(layout)]),
    }
    dictionary = {
        "part": pa.repeat("dictionary", len(offsets) - 1),
        "block": pa.repeat(batch["row"][0], len(offsets) - 1),
        "shard": shard_ids[by_shard[offsets[:-1]]],
        "words": _concat_words(encoded.dictionary.take(by_shard), offsets),
        "counts": list_array(counts[by_shard], offsets),
    }
    return pa.concat_tables(
        [pa.table(texts), pa.table(dictionary)], promote_options="default"
    )


def _pack_single_row(values: np.ndarray) -> pa.Array:
    return compress(encode_varints(values, [0, len(values)]))


def _pack_values(values: pa.ListArray, offsets: np.ndarray) -> dict[str, pa.Array]:
    sizes = get_list_lengths(values)
    encoded = encode_varints(
        values.flatten().to_numpy(), lengths_to_offsets(sizes)[offsets]
    )
    return {
        "sizes": compress(encode_varints(sizes, offsets)),
        "values": compress(encoded, _DICTIONARY_COMPRESSION_LEVEL),
    }


@reads_first
def _compress_words(batches: Batches) -> Batches:
    for batch in batches:
        yield batch.drop_columns("words").append_column(
            "words", compress(batch["words"], _DICTIONARY_COMPRESSION_LEVEL)
        )


@releases_memory
@reads_first
def _serialize_table_shards(shards: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, 8 * MEGABYTE):
        shard_ids = _assign_shards(batch["word"], shards)
        order = np.argsort(shard_ids, kind="stable")
        offsets = run_offsets(shard_ids[order])
        yield pa.record_batch(
            {
                "shard": shard_ids[order[offsets[:-1]]],
                "block": pa.nulls(len(offsets) - 1, pa.int64()),
                "words": compress(
                    _concat_words(batch["word"].take(order), offsets),
                    _DICTIONARY_COMPRESSION_LEVEL,
                ),
                **_pack_values(batch["values"].take(order), offsets),
            }
        )


@releases_memory
@reads_first
def _hash_join_shard(batches: Batches) -> Batches:
    """Hash join one shard: buffer the lookup entries, which arrive first, then stream the dictionaries as probes."""
    words = pa.array([], pa.binary())
    values = pa.array([], pa.list_(pa.int64()))
    for batch in rebatch_by_size(batches, 2 * MEGABYTE):
        entries, requests = batch.filter(batch["block"].is_null()), batch.filter(
            batch["block"].is_valid()
        )
        if entries.num_rows:
            sizes, flat_values = (
                decode_varints(decompress(entries[name]))[0]
                for name in ("sizes", "values")
            )
            words = pa.concat_arrays(
                [words, pc.split_pattern(decompress(entries["words"]), " ").flatten()]
            )
            values = pa.concat_arrays(
                [values, list_array(flat_values, lengths_to_offsets(sizes))]
            )
        if requests.num_rows:
            probe_words = pc.split_pattern(decompress(requests["words"]), " ")
            matched_values = values.take(pc.index_in(probe_words.flatten(), words))
            packed = _pack_values(matched_values, probe_words.offsets.to_numpy())
            yield pa.record_batch(
                {"shard": requests["shard"], "block": requests["block"], **packed}
            )
