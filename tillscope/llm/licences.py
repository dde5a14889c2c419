"""Detect licences by sentence matching, following German, Manabe and Inoue, "A sentence-matching method for
automatic license identification of source code files" (ASE 2010).

Each text is split into sentences, which are normalised and labelled with the identifier of the matching licence
sentence. Ordered rules are then matched against the sequence of identifiers, so a licence with a clause added,
removed or reordered is not mistaken for the original. All steps are row-level Spark expressions, with no shuffle.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    inline_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillscope.llm.corpus import evaluate_once, select_texts
from tillscope.llm.licence_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    SENTENCE_START_KEYWORDS,
    ALL_RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

OTHER_TEXT = "other"

_COMMENT_MARKER_PATTERN = r"[ \t\r#*/;%>-]*+"
_SENTENCE_END_PATTERN = "|".join(
    [
        r"[.!?](?<!\b[vV]\.)(?<!\b(?i:inc|ltd|ver)\.)(?=\s)",
        rf"\n(?={_COMMENT_MARKER_PATTERN}(?:\n|{'|'.join(SENTENCE_START_KEYWORDS)}))",
        r":(?<=met:)",
    ]
)


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Detect the licences declared anywhere in each document.

    Returns ``doc_id``, its ``licences`` from most to least restrictive, the first of them as ``licence`` with its
    ``category``, and the sequence of ``sentence_ids`` as evidence. If no licence is detected, the category is
    ``unrecognised`` when licence sentences match no rule, ``proprietary`` when all rights are reserved, and ``none``
    otherwise, including for null and empty texts. There is one output row per input row, even for null or
    duplicate ids. Other columns are ignored.
    """
    text = col("text")
    sentence_ids = when(
        _contains_legal_stem(text, stems), _sentence_ids(text, sentence_patterns, stems)
    ).otherwise(array())
    scan_result = evaluate_once(
        sentence_ids,
        lambda ids: struct(
            ids.alias("sentence_ids"), _match_rules(ids, rules).alias("matched")
        ),
    )
    # Use a generator so that downstream projections and filters do not re-evaluate the text scan.
    scanned_docs = select_texts(docs).select("doc_id", inline_outer(array(scan_result)))

    licence_sentence_ids = array_except(
        "sentence_ids", lit([OTHER_TEXT, ALL_RIGHTS_RESERVED])
    )
    fallback_category = (
        when(size(licence_sentence_ids) > 0, "unrecognised")
        .when(array_contains("sentence_ids", ALL_RIGHTS_RESERVED), "proprietary")
        .otherwise("none")
    )
    return scanned_docs.select(
        "doc_id",
        get("matched", 0)["licence"].alias("licence"),
        coalesce(get("matched", 0)["category"], fallback_category).alias("category"),
        array_distinct("matched.licence").alias("licences"),
        array_remove("sentence_ids", OTHER_TEXT).alias("sentence_ids"),
    )


def _contains_legal_stem(text: Column, stems: Sequence[str]) -> Column:
    return evaluate_once(
        lower(text),
        lambda lowered: reduce(
            operator.or_, (lowered.contains(stem) for stem in stems)
        ),
    )


def _normalise(sentence: Column) -> Column:
    cleaned = regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " ")
    return replace(trim(cleaned), lit("licenc"), lit("licens"))


def _sentence_ids(
    text: Column, patterns: Mapping[str, str], stems: Sequence[str]
) -> Column:
    """Return an identifier for each sentence, skipping fragments such as list numbers and comment markers."""

    def match_patterns(normalised: Column) -> Column:
        return coalesce(
            *(
                when(normalised.rlike(rf"\b(?:{pattern})\b"), name)
                for name, pattern in patterns.items()
            )
        )

    def classify_sentence(sentence: Column) -> Column:
        return coalesce(
            when(
                _contains_legal_stem(sentence, stems),
                evaluate_once(_normalise(sentence), match_patterns),
            ),
            lit(OTHER_TEXT),
        )

    return transform(
        F.filter(
            split(text, _SENTENCE_END_PATTERN),
            lambda fragment: fragment.rlike(r"\p{L}{2}"),
        ),
        classify_sentence,
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the rules that match the sentence sequence, from most to least restrictive."""
    rule_array = array(
        *(
            struct(
                lit(CATEGORIES.index(rule.category)).alias("rank"),
                lit(rule.licence).alias("licence"),
                lit(rule.category).alias("category"),
                lit("".join(f"<{name}>" for name in rule.sentences)).alias("sequence"),
            )
            for rule in rules
        )
    )

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("unused"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = replace(acc.unused, rule.sequence, lit(f"<{OTHER_TEXT}>"))
        updated = make_state(remaining, array_append(acc.matched, rule))
        return when(acc.unused.contains(rule.sequence), updated).otherwise(acc)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    return aggregate(
        rule_array,
        make_state(sequence, F.slice(rule_array, 1, 0)),
        apply_rule,
        lambda acc: sort_array(acc.matched),
    )
