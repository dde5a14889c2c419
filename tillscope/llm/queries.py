"""Queries that run the corpus operators on a data directory and summarise the results for comparison between runs."""

import hashlib
import os
from collections.abc import Iterable
from itertools import cycle, groupby, islice, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    floor,
    lit,
    octet_length,
    row_number,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillscope.llm import bpe, mixing, quality, repeats
from tillscope.llm.batches import Batches
from tillscope.llm.chat import format_chats
from tillscope.llm.chat_template import BRACKET_TEMPLATE
from tillscope.llm.corpus import select_texts
from tillscope.llm.jaccard import jaccard_join
from tillscope.llm.language_model import LanguageModel
from tillscope.llm.licences import scan_licences
from tillscope.llm.neighbours import nearest_neighbours
from tillscope.llm.toxicity import score_toxicity, train_toxicity
from tillscope.sources.scratch import make_unique_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"

_CHAT_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the standard tokenizer's path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE
    )


def is_held_out(n_folds: int) -> Column:
    """Return a predicate that is true for documents in the held-out fold of an ``n_folds``-way split."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 1, lit(False))


def standard_targets(sizes: dict[mixing.Source, int]) -> dict[mixing.Source, float]:
    """Compute source targets for a mix of 150% of the corpus, with weights cycling 3, 1, 2 and a two-epoch cap."""
    return mixing.compute_capped_targets(
        sizes,
        dict(zip(sizes, cycle((3, 1, 2)))),
        1.5 * sum(sizes.values()),
        max_epochs=2,
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the formatted output."""
    parts = (
        format_chats(turns, BRACKET_TEMPLATE)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return parts.mapInArrow(_digest_chats, from_arrow_schema(_CHAT_DIGESTS_SCHEMA))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard threshold 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.train(
        docs.where(~is_held_out(5)), make_unique_path(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.manifest.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes duplicated from earlier documents, and hash the remaining text."""
    repeats_df = repeats.find_repeats(
        select_texts(read_table(spark, data_dir, "documents"))
    )
    removed_bytes = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats_df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        sha2(repeats.remove_spans(col("text"), col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask and results for the base and standard policies."""
    metrics_df = quality.write_quality_metrics(
        read_table(spark, data_dir, "documents"),
        make_unique_path(spark, "quality-ledger"),
    )
    return metrics_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes_policy(quality.BASE_POLICY)).alias("base_failed"),
        quality.passes_policy(quality.STANDARD_POLICY).alias("kept"),
        "failures",
    )


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching sentences as evidence."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the corpus.

    Confirmed toxic documents are the positives. The other training labels are used only to estimate the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out(3))
    is_toxic = col("toxic") == 1
    prior = train_labels.agg(avg(is_toxic.cast("double"))).first()[0] or 0.0
    model = train_toxicity(
        docs.where(~is_held_out(3)), train_labels.where(is_toxic), prior
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(3).alias("held_out"), "score", predicted
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer(word_tokenizer_path(tokenizer_dir))
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    hashed_df = encoded_df.select(
        "doc_id", "ids", sha2("id_bytes", 256).alias("ids_sha256")
    )
    return bpe.decode(hashed_df, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target.

    Sampled copies are split evenly across rows with the same key and source.
    """
    corpus_stats = mixing.compute_corpus_stats(read_table(spark, data_dir, "documents"))
    targets = standard_targets(corpus_stats.source_sizes)
    copy_counts = (
        mixing.assign_documents_to_shards(corpus_stats, targets)
        .groupBy("key", "source")
        .count()
    )
    key_window = Window.partitionBy("key", "source").orderBy("size")
    row_copies = floor(
        (coalesce("count", lit(0)) + row_number().over(key_window) - 1)
        / count("*").over(key_window)
    )
    sources = spark.createDataFrame(
        [
            ((name,), size, targets[name])
            for name, size in corpus_stats.source_sizes.items()
        ],
        "source struct<name: string>, source_size long, target double",
    )
    return (
        corpus_stats.documents.join(broadcast(sources), "source")
        .join(copy_counts, ["key", "source"], "left")
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (row_copies * col("size")).alias("taken"),
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % 50 == 0), k=5)


def _digest_chats(batches: Batches) -> Batches:
    """Hash each conversation incrementally, one part at a time. Rows must be sorted by conversation and part."""

    def digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["formatted"])
            for role, text in BRACKET_TEMPLATE.parse(part["formatted"]):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                text = BRACKET_TEMPLATE.unescape(
                    part["formatted"][span["start"] : span["end"]]
                )
                loss_chars += len(text)
                loss_hash.update(text.encode())
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(_CHAT_DIGESTS_SCHEMA.names, values, strict=True))

    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )
    while digests := list(islice(starmap(digest_conversation, conversations), 1000)):
        yield pa.RecordBatch.from_pylist(digests, _CHAT_DIGESTS_SCHEMA)
