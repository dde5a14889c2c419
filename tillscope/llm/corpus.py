"""Shared Spark helpers for the corpus operators: word extraction, document keys and intermediate table storage."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tillscope.sources.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id: long, text_hash: long>"
MEGABYTE = 1 << 20

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * MEGABYTE),
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Build a document's join key. Unlike ``doc_id``, it is never null and distinguishes texts that share an id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the number of shards for a target ``shard_size``. Small inputs get smaller shards for parallelism."""
    min_shards = -(-total_size // shard_size)
    return max(
        1,
        min_shards,
        min(spark.sparkContext.defaultParallelism, 16 * total_size // shard_size),
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


class Workspace(Scratch):
    """A context manager for a sequence of steps that each materialize a table.

    A step's shuffle files are cleaned up once its table is written, since nothing is recomputed from them, so
    peak disk usage is that of the largest step rather than the sum of all steps. Arrow batches are kept small.
    The original session configuration is restored on exit.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._conf = spark.conf

    def __enter__(self) -> Self:
        self._before = {name: self._conf.get(name, None) for name in _STEP_SPARK_CONF}
        for name, value in _STEP_SPARK_CONF.items():
            self._conf.set(name, value)
        return self

    def __exit__(self, *exc_info) -> None:
        for name, value in self._before.items():
            if value is None:
                self._conf.unset(name)
            else:
                self._conf.set(name, value)
        super().__exit__(*exc_info)
