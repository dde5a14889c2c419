"""Document quality rules, with failures stored as a bitmask in a metrics table.

Metrics are computed once per text, and each failed rule sets one bit of ``failures``. A policy is a mask over those
bits, so new policies and rule ablations can be evaluated from the small metrics table without rescanning the texts.
All metrics are row-level Spark expressions, so computing them needs no shuffle and no Python worker.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    inline_outer,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillscope.llm.corpus import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    extract_words,
)

# Failure condition for each rule. Append only: a rule's position sets its bit, which stored metrics depend on.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * n_chars",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "shouting": "100 * n_capitals > 30 * (word_chars - n_non_letters)",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "some_repeated_lines": "100 * n_dup_lines > 10 * n_lines",
    "some_repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "too_long": "n_words > 100000",
}
_RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}
_PHRASE_WORDS = 3


class QualityPolicy(NamedTuple):
    """A named set of rules. A document is kept if it passes all of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(_RULE_BITS[rule] for rule in set(self.rules))


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "word_length",
        "shouting",
        "few_letters",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1",
    (
        *STANDARD_POLICY.rules,
        "some_repeated_lines",
        "some_repeated_phrases",
        "too_long",
    ),
)


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Compute quality metrics over each full text, write them to a new directory and return the stored table.

    The output has one row per input row, including rows with null or duplicate ids; other input columns are ignored.
    Null and empty texts have all-zero metrics and fail only ``too_short``. Columns besides ``doc_id`` and ``failures``:

    - ``n_chars``, ``n_words`` and ``word_chars`` (characters inside words);
    - ``n_symbols`` (characters in ``#*$%&|<>``), ``n_non_letters`` and ``n_capitals``;
    - ``n_lines`` (lines with a word), ``n_dup_lines`` (those duplicating an earlier line) and their ``dup_line_chars``;
    - ``n_repeat_words`` (words covered by trigrams that occur more than once in the text).
    """
    metrics_df = _with_quality_metrics(docs, col("doc_id").cast("long").alias("doc_id"))
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def passes_policy(policy: QualityPolicy) -> Column:
    """Return a predicate that is true for metrics rows that pass the policy."""
    return col("failures").bitwiseAND(policy.mask) == 0


def filter_documents(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules are evaluated inline, so no text is shuffled."""
    return (
        _with_quality_metrics(docs, struct("*").alias("row"))
        .filter(passes_policy(policy))
        .select("row.*")
    )


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = (STANDARD_POLICY,)
) -> DataFrame:
    """Compute the impact of each ``rule`` in each ``policy``. An empty metrics table produces no rows.

    ``failed_docs`` counts the documents that fail the rule. ``regained_docs`` and ``regained_words`` cover those that
    fail no other rule of the policy, and so would be added to ``kept_docs`` if the rule were dropped.
    """
    failure_counts = metrics_df.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(
            lit(policy.version),
            lit(rule),
            lit(policy.mask).cast("long"),
            lit(_RULE_BITS[rule]).cast("long"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failed_bits = col("failures").bitwiseAND(col("mask"))

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        failure_counts.select(
            "*", inline(array(*policy_rules)).alias("policy", "rule", "mask", "bit")
        )
        .groupBy("policy", "rule")
        .agg(
            sum_if("docs", failed_bits == 0).alias("kept_docs"),
            sum_if("docs", failed_bits.bitwiseAND(col("bit")) != 0).alias(
                "failed_docs"
            ),
            sum_if("docs", failed_bits == col("bit")).alias("regained_docs"),
            sum_if("words", failed_bits == col("bit")).alias("regained_words"),
        )
    )


def _with_quality_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # Emit the metrics from a generator to block predicate pushdown. Otherwise Spark would inline the metric
    # expressions into the filter, once per reference.
    metrics_df = docs.select(
        passthrough_col, inline_outer(array(_compute_text_metrics(text_or_empty())))
    )
    failure_bits = (
        when(expr(RULES[name]), bit).otherwise(0).cast("long")
        for name, bit in _RULE_BITS.items()
    )
    return metrics_df.withColumn("failures", reduce(operator.add, failure_bits))


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        marks = parts.marks
        metrics = {
            "n_chars": length(text),
            "n_words": size(words),
            "word_chars": _count_characters(words),
            "n_symbols": regexp_count(marks, lit("[#*$%&|<>]")),
            "n_non_letters": regexp_count(marks, lit(r"[^\p{L}\p{M}]")),
            "n_capitals": regexp_count(marks, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "dup_line_chars": _count_characters(lines)
            - _count_characters(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # Strip ASCII lowercase letters and whitespace first, so the character counts scan a much shorter string.
    stripped = regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")
    return evaluate_once(
        struct(
            extract_words(text).alias("words"),
            lines_with_words.alias("lines"),
            stripped.alias("marks"),
        ),
        build_metrics,
    )


def _count_characters(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated phrases in O(n log n), by sorting so that duplicates are adjacent.

    Integers sort much faster than strings, so phrases are first sorted as longs with the hash in the high bits and
    the position in the low bits. Only phrases that share a hash are then sorted and compared as text.
    """
    last_start = size(words) - _PHRASE_WORDS

    def get_phrase(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _PHRASE_WORDS)),
        ]

    def to_hash_key(start: Column) -> Column:
        return shiftleft(xxhash64(*get_phrase(start)), 32).bitwiseOR(start)

    def to_text_key(hash_key: Column) -> Column:
        start = hash_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_phrase(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_PHRASE_WORDS)),
        )
        return aggregate(increments, lit(0), operator.add)

    candidates = _find_duplicates(
        transform(sequence(lit(0), last_start), to_hash_key),
        lambda key: shiftright(key, 32),
    )
    duplicates = _find_duplicates(
        transform(candidates, to_text_key), lambda key: key.phrase
    )
    return when(
        last_start >= 1,
        evaluate_once(sort_array(duplicates.start), count_covered_words),
    ).otherwise(0)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all array elements whose key occurs more than once. ``key`` must be their leading sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return evaluate_once(sort_array(values), keep_duplicates)
