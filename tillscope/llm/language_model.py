"""An n-gram language model over a whole corpus, stored as a sharded Elias-Fano trie.

A text's tokens are its words, with A to Z in lower case, and one end token. The end token is also the context
of the first word. Probabilities are smoothed by interpolated absolute discounting, down to the unigram estimate
``(count + 0.5) / (tokens + 0.5 * (distinct tokens + 1))``. No word or n-gram is pruned.

Nothing that grows with the corpus is broadcast. The vocabulary is a table, and the distinct n-grams of each block
of texts are shuffled to their shards: with counts for training, and as lookup requests for scoring. N-grams are
partitioned by their first word. To avoid skew, a word too frequent for one shard is salted with the next word.
"""

import json
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
)

from tillscope.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    get_list_lengths,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)
from tillscope.llm.batches import Batches, rebatch_by_size
from tillscope.llm.corpus import (
    MEGABYTE,
    Workspace,
    shard_count,
    total_text_bytes,
    select_texts,
)
from tillscope.llm.ngram_trie import (
    PROBABILITY_OF_CODE,
    Level,
    Trie,
    forest_columns,
    build_level,
    merge_forests,
    pack_forest,
    quantise,
    tree_offsets,
    unpack_forest,
)
from tillscope.llm.word_blocks import Block, WordBlocks, read_blocks
from tillscope.operators.totals import with_global_rank
from tillscope.sources.files import Folder
from tillscope.sources.scratch import materialize

# Words are lower-cased, so none can collide with this token.
END_TOKEN = "END"

_MANIFEST_FILE = "model.json"
_BLOCK_BYTES = 6 * MEGABYTE
_SALTED_WORDS_PER_SHARD = 4
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


class Manifest(NamedTuple):
    """Model metadata passed to every task.

    Word ids start at 1 in descending order of count, and 0 is an unknown word. Salted words have the lowest ids.
    Their successors span many shards, so their back-offs are stored here in ``spread_backoffs``; there are at
    most four salted words per shard.
    """

    path: str
    order: int
    tokens: int
    distinct_tokens: int
    shards: int
    spread_backoffs: list[int]

    def own_shard_file(self) -> str:
        """Return the trie file path for the current task, whose partition id is its shard id."""
        return f"{self.path}/trie-{TaskContext.get().partitionId():05}.arrow"


class LanguageModel:
    """A trained model: a folder with a vocabulary table, a file for each shard of the trie, and a manifest."""

    def __init__(self, manifest: Manifest):
        self.manifest = manifest

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str,
        order: int = 3,
        discount: float = 0.9,
        shard_tokens: int = 1_000_000,
        block_bytes: int = _BLOCK_BYTES,
    ) -> Self:
        """Count every n-gram in the documents and save the model to a new folder accessible to all executors.

        Every row is counted, including duplicates, and null text is treated as empty. A model trained on no rows
        gives every text probability 1. ``shard_tokens`` and ``block_bytes`` bound task memory and do not affect
        scores.
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError(
                "The order must be at least 2, and the discount between 0 and 1."
            )
        spark = docs.sparkSession
        folder = Folder(spark, path)
        with Workspace(spark) as workspace:
            blocks = _build_word_blocks(docs, workspace, block_bytes)
            counts = workspace.store(blocks.word_counts())
            with_global_rank(counts, [desc("count"), col("word")], "id").write.parquet(
                f"{folder.uri}/vocabulary"
            )
            vocabulary = _read_vocabulary(spark, folder.uri)

            n_tokens, vocab_size = vocabulary.agg(
                coalesce(F.sum("count"), lit(0)), count("*")
            ).first()
            n_shards = shard_count(spark, n_tokens, shard_tokens)
            salted_words = vocabulary.filter(
                col("count") > n_tokens / (n_shards * _SALTED_WORDS_PER_SHARD)
            )
            salted_counts = np.array(
                sorted((row["count"] for row in salted_words.collect()), reverse=True),
                np.int64,
            )
            model = Manifest(
                folder.uri,
                order,
                n_tokens,
                vocab_size,
                n_shards,
                [0] * len(salted_counts),
            )
            ngrams = _partition_ngrams(
                model, blocks.join(_word_values(vocabulary)), counted=True
            )
            shard_fanouts = ngrams.mapInArrow(
                partial(_build_shard, model, discount, salted_counts),
                "id long, successors long",
            )
            successor_counts = dict(
                workspace.store(shard_fanouts.groupBy("id").sum("successors")).collect()
            )

        fanouts = np.array(
            [successor_counts[word_id] for word_id in range(1, len(salted_counts) + 1)]
        )
        model = model._replace(
            spread_backoffs=quantise(discount * fanouts / salted_counts).tolist()
        )
        folder.create_text(_MANIFEST_FILE, json.dumps(model._asdict()))
        return cls(model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved by :meth:`train`, even if its folder has since been moved."""
        folder = Folder(spark, path)
        return cls(
            Manifest(**json.loads(folder.read_text(_MANIFEST_FILE)))._replace(
                path=folder.uri
            )
        )

    def score(self, docs: DataFrame, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
        """Score the full text of each document.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the text's log10 probability
        under the unigram estimate (``unigram_score``) and under the model (``score``). There is one output row per
        input row, even for null or duplicate ids. A null or empty text is scored as a single end token. Other
        columns are ignored.
        """
        spark, model = docs.sparkSession, self.manifest
        code_cols = [
            f"{kind}_{depth}"
            for depth in range(1, model.order)
            for kind in ("probabilities", "backoffs")
        ]
        with Workspace(spark) as workspace:
            vocabulary = _word_values(_read_vocabulary(spark, model.path))
            blocks = _build_word_blocks(docs, workspace, block_bytes).join(vocabulary)
            requests = _partition_ngrams(model, blocks, counted=False)
            responses = workspace.store(
                requests.mapInArrow(
                    partial(_look_up_ngrams, model), _message_schema(code_cols)
                )
            )
            sorted_responses = sort_array(
                collect_list(struct("shard", *code_cols))
            ).alias("answers")
            joined_blocks = blocks.join(
                responses.groupBy("block").agg(sorted_responses), "block"
            )
            return materialize(
                joined_blocks.mapInArrow(partial(_score_blocks, model), _SCORES_SCHEMA)
            )


def _partition_ngrams(model: Manifest, blocks: DataFrame, counted: bool) -> DataFrame:
    schema = _message_schema(forest_columns(model.order, counted))
    trees = blocks.mapInArrow(partial(_pack_ngrams, model, counted), schema)
    return trees.repartitionById(model.shards, "shard")


def _message_schema(columns: list[str]) -> str:
    return ", ".join(
        ["shard int", "block long", *(f"{column} binary" for column in columns)]
    )


def _build_word_blocks(
    docs: DataFrame, workspace: Workspace, block_bytes: int
) -> WordBlocks:
    texts = select_texts(docs).withColumnRenamed("text", "words")
    return WordBlocks(
        texts, workspace.path, total_text_bytes(docs), block_bytes, _tokenise
    )


def _tokenise(texts: pa.Array) -> pa.ListArray:
    return split_words(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
        )
    )


def _read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word string, count long, id long").parquet(
        f"{path}/vocabulary"
    )


def _word_values(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.select("word", array("id", "count").alias("values"))


def _ids_and_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and training count of each word code; both are 0 for an unknown word."""
    table = np.zeros((len(block.values), 2), np.int64)
    table[get_list_lengths(block.values) > 0] = (
        block.values.flatten().to_numpy().reshape(-1, 2)
    )
    return table[:, 0].copy(), table[:, 1].copy()


class _Ngrams(NamedTuple):
    """A block's n-grams, as one tree per shard.

    ``nodes[depth][p]`` is the node index of the n-gram that starts one token before position ``p``.
    """

    shards: np.ndarray
    forest: list[Level]
    nodes: list[np.ndarray]


def _starts(block: Block, depth: int) -> np.ndarray | slice:
    """Return the positions with at least ``depth`` tokens remaining in their text."""
    if depth <= 1:
        return slice(None)
    return concat_ranges(
        lengths_to_offsets(block.lengths)[:-1], np.maximum(block.lengths - depth + 1, 0)
    )


def _extract_ngrams(model: Manifest, block: Block) -> _Ngrams:
    tokens = _ids_and_counts(block)[0][block.codes]
    # Every text ends with the end token, so rolling also puts one before the block's first word.
    prev_tokens = np.roll(tokens, 1)
    is_salted = prev_tokens <= len(model.spread_backoffs)
    shard_ids = (
        splitmix64(prev_tokens + (tokens * is_salted << 32)) % np.uint64(model.shards)
    ).astype(np.int32)
    shard_mask = np.bincount(shard_ids) > 0

    forest, nodes = [], []
    parents = (np.cumsum(shard_mask, dtype=np.int32) - 1)[shard_ids]
    parent_count = int(shard_mask.sum())
    for depth in range(model.order):
        starts = _starts(block, depth)
        level, node_indices = build_level(
            parents[starts], parent_count, np.roll(prev_tokens, -depth)[starts]
        )
        parents = np.zeros(len(tokens), np.int32)
        parent_count = len(level.words)
        parents[starts] = node_indices
        forest.append(level)
        nodes.append(parents)
    return _Ngrams(np.flatnonzero(shard_mask).astype(np.int32), forest, nodes)


def _pack_ngrams(model: Manifest, counted: bool, batches: Batches) -> Batches:
    def pack_block(row: pa.RecordBatch, block: Block) -> pa.RecordBatch:
        shards, forest, _ = _extract_ngrams(model, block)
        key_cols = {"shard": shards, "block": pa.repeat(row["block"][0], len(shards))}
        return pa.record_batch(key_cols | pack_forest(forest, counted))

    return (pack_block(row, block) for row, block in read_blocks(batches))


def _empty_tree(order: int) -> list[Level]:
    empty = np.zeros(0, np.int64)
    return [
        Level(np.zeros(int(depth == 0), np.int64), empty, empty)
        for depth in range(order)
    ]


def _build_shard(
    model: Manifest, discount: float, spread_counts: np.ndarray, batches: Batches
) -> Batches:
    """Write the shard's trie file and yield the salted words' successor counts. Idempotent across task retries."""
    tree = _empty_tree(model.order)
    for batch in rebatch_by_size(batches, 8 * MEGABYTE):
        tree = merge_forests([tree, unpack_forest(batch, model.order, counted=True)])
    salted_ids = tree[0].words[tree[0].words <= len(spread_counts)]
    tree[0].counts[: len(salted_ids)] = spread_counts[salted_ids - 1]
    Trie.from_counts(tree, discount).save(model.own_shard_file())
    yield pa.record_batch(
        {"id": salted_ids, "successors": tree[1].fanouts[: len(salted_ids)]}
    )


def _look_up_ngrams(model: Manifest, batches: Batches) -> Batches:
    trie = (
        Trie.open(model.own_shard_file())
        if model.tokens
        else Trie.from_counts(_empty_tree(model.order), 0.0)
    )
    for batch in rebatch_by_size(batches, MEGABYTE // 4):
        forest = unpack_forest(batch, model.order, counted=False)
        offsets = tree_offsets(forest)
        response = batch.select(["shard", "block"])
        for depth, (probabilities, backoffs) in enumerate(
            trie.look_up(forest), start=1
        ):
            response = response.append_column(
                f"probabilities_{depth}",
                binary_array(probabilities, offsets[depth + 1]),
            )
            response = response.append_column(
                f"backoffs_{depth}", binary_array(backoffs, offsets[depth])
            )
        yield response


def _score_blocks(model: Manifest, batches: Batches) -> Batches:
    return (
        _score_block(model, block, row["answers"].flatten())
        for row, block in read_blocks(batches)
    )


def _score_block(
    model: Manifest, block: Block, responses: pa.StructArray
) -> pa.RecordBatch:
    nodes = _extract_ngrams(model, block).nodes
    ids, counts = _ids_and_counts(block)
    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    probability = ((counts + 0.5) / (model.tokens + 0.5 * (model.distinct_tokens + 1)))[
        block.codes
    ]
    unigram_scores = np.add.reduceat(np.log10(probability), doc_starts)

    for depth in range(1, model.order):
        starts = np.arange(len(block.codes))[_starts(block, depth)]
        prob_codes = get_bytes_and_offsets(responses.field(f"probabilities_{depth}"))[
            0
        ][nodes[depth][starts]]
        backoff_codes = get_bytes_and_offsets(responses.field(f"backoffs_{depth}"))[0][
            nodes[depth - 1][starts]
        ]
        if depth == 1:
            prev_tokens = np.roll(ids[block.codes], 1)
            salted_indices = np.flatnonzero(
                (prev_tokens > 0) & (prev_tokens <= len(model.spread_backoffs))
            )
            backoff_codes[salted_indices] = np.array(model.spread_backoffs, np.uint8)[
                prev_tokens[salted_indices] - 1
            ]
        targets = starts + depth - 1
        probability[targets] = (
            PROBABILITY_OF_CODE[prob_codes]
            + PROBABILITY_OF_CODE[backoff_codes] * probability[targets]
        )

    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.lengths.astype(np.int64),
            "n_known": np.add.reduceat(
                (counts > 0)[block.codes], doc_starts, dtype=np.int64
            ),
            "unigram_score": unigram_scores,
            "score": np.add.reduceat(
                np.log10(np.minimum(probability, 1.0)), doc_starts
            ),
        }
    )
