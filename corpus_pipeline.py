"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the output of the previous stage, and the data directory. Every stage except the
last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillscope.llm import bpe, jaccard, mixing, quality, repeats
from tillscope.llm.queries import read_table, standard_targets, word_tokenizer_path
from tillscope.sources.scratch import Scratch, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return quality.filter_documents(docs, quality.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and recompute ``n_chars``.

    No rows are dropped, even if their text becomes empty.
    """
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard source mix into shuffled shards, one row per copy. Documents without words are excluded."""
    corpus_stats = mixing.compute_corpus_stats(docs)
    return mixing.mix_documents(
        docs, corpus_stats, standard_targets(corpus_stats.source_sizes)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, BPE ``ids``, ``decoded`` text and ``n_tokens`` for each row. Null text yields no tokens."""
    tokenizer = bpe.load_tokenizer(word_tokenizer_path())
    tokens_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    return tokens_df.select(
        "doc_id", "ids", "decoded", size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenise),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
