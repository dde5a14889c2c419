"""Mix the sources of a corpus to target weights, and partition the result into shuffled shards.

Each source is treated as a stream of words: its documents in a seeded random order, repeated for as many epochs
as its target requires. The stream is truncated at the target and split into blocks, which determines the source's
exact block quota. A hypergeometric splitting tree distributes the quotas across shards. Documents are never
split: each copy is assigned to the block containing its first word, and the last document in a stream is
replaced by the one that best fits the remaining space.

These steps use one narrow row per document and a range-partitioned sort, so a dominant source does not cause
skew. The text itself is only shuffled at the end.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from tillscope.llm.arrays import lengths_to_offsets
from tillscope.llm.batches import Batches
from tillscope.llm.corpus import WORD_PATTERN, document_key, shard_count, text_or_empty
from tillscope.llm.splitting_tree import MAX_BLOCKS, sample_shard
from tillscope.operators.ranking import first_per_key
from tillscope.operators.totals import running_totals
from tillscope.sources.scratch import materialize

Source = str | None

_WORDS_PER_SHARD = 4_000_000


class CorpusStats(NamedTuple):
    """Each document's ``key``, ``source`` and ``size``, and the size of each source, sorted by name with null last."""

    documents: DataFrame
    source_sizes: dict[Source, int]


def compute_corpus_stats(docs: DataFrame, max_sources: int = 100_000) -> CorpusStats:
    """Count words per document and per ``source``. Null is a separate source, and a null text has no words.

    Only one row per source is collected. Raises ``ValueError`` if there are more than ``max_sources`` sources.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    documents = materialize(docs.select(*_join_keys(), word_count.alias("size")))
    sizes = dict(
        documents.groupBy("source.name").sum("size").limit(max_sources + 1).collect()
    )
    if len(sizes) > max_sources:
        raise ValueError(f"The corpus has more than {max_sources} sources.")
    return CorpusStats(
        documents,
        {
            name: sizes[name]
            for name in sorted(sizes, key=lambda name: (name is None, name))
        },
    )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    word_budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``word_budget`` words by weight, capping each source at ``max_epochs`` times its size.

    The excess is redistributed among the other sources. If all reach their cap, the mix is smaller than
    ``word_budget``. A source without a weight gets a target of zero.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    targets = dict.fromkeys(sizes, 0.0)
    allocation_order = sorted(
        (name for name in sizes if weights.get(name)),
        key=lambda name: sizes[name] / weights[name],
    )
    remaining_weights = np.cumsum(
        [weights[name] for name in reversed(allocation_order)]
    )[::-1]
    for name, remaining_weight in zip(allocation_order, remaining_weights, strict=True):
        targets[name] = float(
            min(
                max_epochs * sizes[name], word_budget * weights[name] / remaining_weight
            )
        )
        word_budget -= targets[name]
    return targets


def assign_documents_to_shards(
    stats: CorpusStats,
    targets: Mapping[Source, float],
    shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document copy in the mix: the columns of ``stats.documents``, ``shard`` and ``place``.

    Sorting a shard by ``place`` gives its read order. Each source's word count is within half a document of its
    target, and its documents' copy counts differ by at most one. Block counts differ by at most one between
    shards. The mix is deterministic for a given seed, regardless of input partitioning. Documents without words
    are excluded. Rows with null or duplicate ids are treated as ordinary documents.
    """
    spark = stats.documents.sparkSession
    names = list(stats.source_sizes)
    sizes = np.array(list(stats.source_sizes.values()), np.int64)
    target_words = np.array(
        [round(targets.get(name, 0)) for name in names], np.int64
    ) * (sizes > 0)
    total_words = int(target_words.sum())
    shards = shards or _default_shard_count(targets)
    block_words = max(block_words, -(-total_words // (MAX_BLOCKS - len(names))))
    assignments = spark.range(
        shards,
        numPartitions=min(shards, shard_count(spark, total_words, _WORDS_PER_SHARD)),
    ).mapInArrow(
        partial(_sample_shards, -(-target_words // block_words), shards, seed),
        "stream long, block long, shard int, turn long",
    )
    streams = pa.table(
        {
            "source": pa.array(
                [{"name": name} for name in names], pa.struct({"name": pa.string()})
            ),
            "stream": np.arange(len(names)),
            "words_before": lengths_to_offsets(sizes)[:-1],
            "epoch_words": sizes,
            "stream_words": target_words,
        }
    )

    # compute_corpus_stats has checked the number of sources, so tables with one row per source are safe to broadcast.
    documents = stats.documents.filter("size > 0").join(
        broadcast(spark.createDataFrame(streams)), "source"
    )
    epoch = running_totals(
        documents, [col("stream"), xxhash64(lit(seed), "key"), col("key")], ["size"]
    )
    return (
        _repeat_epoch(
            epoch.withColumn("start", expr("running_size - size - words_before"))
        )
        .withColumn("block", expr(f"word div {block_words}"))
        # Force a sort-merge join: Spark estimates the assignments' size from the shard count and would broadcast them.
        .join(assignments.hint("merge"), ["stream", "block"])
        .withColumn("place", col("turn") * block_words + col("word") % block_words)
        .select(*stats.documents.columns, "shard", "place")
    )


def mix_documents(
    docs: DataFrame,
    stats: CorpusStats,
    targets: Mapping[Source, float],
    shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return a row of ``docs`` for each copy selected by :func:`assign_documents_to_shards`.

    The result has one partition per shard, sorted in read order. Rows with the same id, text and source are
    deduplicated before the join, so an arbitrary one of them supplies the other columns for all their copies.
    """
    shards = shards or _default_shard_count(targets)
    unique_docs = docs.select(*_join_keys(), struct("*").alias("row")).dropDuplicates(
        ["key", "source"]
    )
    copies = unique_docs.join(
        assign_documents_to_shards(stats, targets, shards, block_words, seed),
        ["key", "source"],
    )
    return (
        copies.repartitionById(shards, "shard")
        .sortWithinPartitions("place")
        .select("row.*")
    )


def _repeat_epoch(epoch: DataFrame) -> DataFrame:
    """Repeat an epoch to fill each stream, adding each copy's start offset as ``word``."""
    starts = sequence("start", col("stream_words") - col("size"), "epoch_words")
    copies = epoch.filter("start + size <= stream_words").withColumn(
        "word", explode(starts)
    )

    overflow_docs = epoch.filter("start + size > stream_words % epoch_words")
    gaps = overflow_docs.groupBy("stream").agg(
        F.max(expr("stream_words % epoch_words - start")).alias("gap")
    )
    candidates = overflow_docs.join(broadcast(gaps), "stream").filter("size < 2 * gap")
    best_fit = first_per_key(
        candidates, ["stream"], [F.abs(col("size") - col("gap")), col("start")]
    )
    return copies.unionByName(
        best_fit.withColumn("word", col("stream_words") - col("gap")).drop("gap")
    )


def _join_keys() -> tuple[Column, Column]:
    """Return the ``key`` and ``source`` join keys. The source is wrapped in a struct to make the join null-safe."""
    return document_key().alias("key"), struct(
        col("source").cast("string").alias("name")
    ).alias("source")


def _default_shard_count(targets: Mapping[Source, float]) -> int:
    return max(1, -(-round(sum(targets.values())) // _WORDS_PER_SHARD))


def _sample_shards(
    quotas: np.ndarray, shards: int, seed: int, batches: Batches
) -> Batches:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            streams, blocks = sample_shard(quotas, shards, shard, seed)
            positions = np.arange(len(blocks))
            yield pa.record_batch(
                {
                    "stream": streams,
                    "block": blocks,
                    "shard": np.full(len(blocks), shard, np.int32),
                    "turn": positions,
                }
            )
