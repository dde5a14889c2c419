"""Byte-pair encoding with a lookup table of distinct words, and decoding with a lookup table of tokens.

A corpus has far fewer distinct words than total words. Spark splits the texts, each distinct word is encoded once,
and its token ids are joined back to every occurrence.
"""

import json
import os
from functools import partial
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    from_json,
    get,
    lit,
    make_valid_utf8,
    transform,
)
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE

from tillscope.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    iter_row_slices,
    split_words,
)
from tillscope.llm.batches import Batches, reads_first, releases_memory
from tillscope.llm.corpus import (
    MEGABYTE,
    Workspace,
    evaluate_once,
    total_text_bytes,
    select_texts,
)
from tillscope.llm.word_blocks import WordBlocks, read_blocks
from tillscope.sources.scratch import shared_root

_MAX_VOCAB_SIZE = 1 << 21
_WORDS_PER_BATCH = 1 << 17
_WORDS_PER_CALL = 128
# Words never contain spaces, and the null characters shield this one from special tokens that strip adjacent spaces.
_WORD_END_TOKEN = "\0 \0"
_WHITESPACE_PROBE = " One two,\tthree\n\n4  é\r\n"
_ENCODED_SCHEMA = "doc_id long, ids array<int>, id_bytes binary"

# Maps each live result of ``encode`` to its source blocks and the tokenizer that produced its ids.
_origins: WeakKeyDictionary[DataFrame, tuple[DataFrame, Tokenizer]] = (
    WeakKeyDictionary()
)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled. Only the driver needs the file.

    It must define a BPE model that drops whitespace, so that a word's ids do not depend on adjacent words, and
    no decoder, so that decoding joins the tokens with spaces.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_ids, *ids_per_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split())
    )
    encodes_words_independently = text_ids == [
        token_id for word_ids in ids_per_word for token_id in word_ids
    ]
    if (
        not isinstance(tokenizer.model, BPE)
        or not encodes_words_independently
        or tokenizer.decoder is not None
    ):
        raise ValueError(
            f"{path} is not a BPE tokenizer that drops white space and has no decoder."
        )
    if tokenizer.get_vocab_size() > _MAX_VOCAB_SIZE:
        raise ValueError(
            f"{path} has more than {_MAX_VOCAB_SIZE} pieces, too many to broadcast."
        )
    return tokenizer


def encode_words(words: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build the lookup table that maps each input ``word`` to its token ``ids``."""
    definition = words.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    return words.select("word").mapInArrow(
        partial(_encode_words, definition), "word string, ids array<int>"
    )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, block_bytes: int = 32 * MEGABYTE
) -> DataFrame:
    """Tokenize each full text without adding special tokens, returning its ``doc_id`` and token ``ids``.

    ``id_bytes`` holds the same ids as little-endian 32-bit integers, the format that training data loaders read.
    Each input row produces one output row, even if its ``doc_id`` is null or duplicated. Null, empty and blank
    texts produce no tokens. Other columns are ignored. The result is backed by compact tables that remain in the
    checkpoint directory.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        texts = select_texts(docs).select(
            "doc_id", make_valid_utf8("text").alias("words")
        )
        blocks = WordBlocks(
            texts, shared_root(spark), total_text_bytes(docs), block_bytes, split_words
        )
        word_lookup = workspace.store(encode_words(blocks.word_counts(), tokenizer))
        joined = blocks.join(word_lookup.withColumnRenamed("ids", "values"))
    encoded = joined.mapInArrow(_gather_token_ids, _ENCODED_SCHEMA)
    _origins[encoded] = joined, tokenizer
    return encoded


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column that joins the tokens for ``ids`` with spaces, including special tokens.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string. All rows and
    columns are preserved, except that an existing ``decoded`` column is replaced.

    Pass the result of :func:`encode` unmodified, and select columns afterwards. Its ids are then decoded in
    batches by the tasks that produce them, which is much faster than looking up one id at a time in Spark.
    """
    tokens_by_id = _get_tokens_by_id(tokenizer)
    blocks, source_tokenizer = _origins.get(encoded, (None, None))
    if source_tokenizer is tokenizer:
        vocab_bc = encoded.sparkSession.sparkContext.broadcast(
            pa.array(tokens_by_id, pa.string())
        )
        return blocks.mapInArrow(
            partial(_decode_blocks, vocab_bc),
            f"{_ENCODED_SCHEMA}, decoded string not null",
        )

    def decode_ids(pieces: Column) -> Column:
        return array_join(transform("ids", lambda token_id: get(pieces, token_id)), " ")

    # Serialize as JSON because a list would be sent to the JVM one element at a time.
    vocab = from_json(lit(json.dumps(tokens_by_id)), "array<string>")
    return encoded.drop("decoded").withColumn(
        "decoded", coalesce(evaluate_once(vocab, decode_ids), lit(""))
    )


def _get_tokens_by_id(tokenizer: Tokenizer) -> list[str | None]:
    """Return the vocabulary indexed by token id. Spark broadcasts it, which avoids exploding ids into rows."""
    id_to_token = {
        token_id: token
        for token, token_id in tokenizer.get_vocab(with_added_tokens=True).items()
    }
    return [
        id_to_token.get(token_id) for token_id in range(max(id_to_token, default=0) + 1)
    ]


@releases_memory
@reads_first
def _encode_words(definition: Broadcast, batches: Batches) -> Batches:
    """Encode words in chunks, terminating each word with an added token, to amortize tokenizer call overhead.

    The tokenizer splits its input on added tokens first, so every word is still encoded independently.
    """
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.add_tokens([AddedToken(_WORD_END_TOKEN, normalized=False)])

    def encode_chunk(words: pa.Array) -> np.ndarray:
        text = _WORD_END_TOKEN.join(words.to_pylist()) + _WORD_END_TOKEN
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    for batch in filter(len, batches):
        chunk_starts = range(0, batch.num_rows, _WORDS_PER_CALL)
        ids = np.concatenate(
            [
                encode_chunk(batch["word"].slice(start, _WORDS_PER_CALL))
                for start in chunk_starts
            ]
        )
        word_ends = np.flatnonzero(ids == tokenizer.token_to_id(_WORD_END_TOKEN))
        offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        yield batch.append_column("ids", list_array(np.delete(ids, word_ends), offsets))


@releases_memory
def _gather_token_ids(batches: Batches) -> Batches:
    for _, block in read_blocks(batches, np.int32):
        offsets = lengths_to_offsets(block.lengths)
        for start, end in iter_row_slices(offsets, _WORDS_PER_BATCH):
            word_ids = block.values.take(block.codes[offsets[start] : offsets[end]])
            id_offsets = word_ids.offsets.to_numpy()[
                offsets[start : end + 1] - offsets[start]
            ]
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids[start:end],
                    "ids": list_array(word_ids.values, id_offsets),
                    "id_bytes": binary_array(
                        word_ids.values.to_numpy().astype("<u4"), id_offsets
                    ),
                }
            )


def _decode_blocks(pieces: Broadcast, batches: Batches) -> Batches:
    for batch in _gather_token_ids(batches):
        tokens = list_array(
            pieces.value.take(batch["ids"].values), batch["ids"].offsets.to_numpy()
        )
        yield batch.append_column("decoded", pc.binary_join(tokens, " "))
