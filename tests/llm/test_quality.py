from collections import Counter

from tests.llm.texts import EDGE_CASE_DOCS, generate_text, words_in
from tests.support import assert_rows, collect_rows
from tillscope.llm import quality

CLEAN_TEXT = generate_text(1, 60, 1000)

# Synthetic low-quality texts, keyed by the rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": CLEAN_TEXT.replace(" ", " | ", 10),
    "repeated_lines": CLEAN_TEXT
    + "".join(f"\nacceptance requirements\nno{i}" for i in range(9)),
    "word_length": CLEAN_TEXT.replace(" ", "ungkeitlich "),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1060))),
}


def metrics_by_brute_force(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(docs, tmp_path):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n\n \n \nx\nx\r\nx ",
        generate_text(2, 100_000, 60),
    ]
    rows = [
        *enumerate(texts + [generate_text(seed, seed, 3) for seed in range(40)]),
        *EDGE_CASE_DOCS,
    ]
    metrics_df = quality.write_quality_metrics(docs(rows), f"{tmp_path}/ledger")
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(
        actual_df, [(doc_id, *metrics_by_brute_force(text)) for doc_id, text in rows]
    )


def test_policies_and_ablations_are_evaluated_from_failure_bitmask(docs, tmp_path):
    rows = list(
        enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, "SHORT AND LOUD", None])
    )
    metrics_df = quality.write_quality_metrics(docs(rows), f"{tmp_path}/ledger")
    bitmasks = [
        failures & quality.STANDARD_POLICY.mask
        for _, failures in sorted(collect_rows(metrics_df, "doc_id", "failures"))
    ]
    assert bitmasks == [1, 2, 4, 8, 16, 32, 64, 0, 33, 1]
    custom_policy = quality.QualityPolicy("calm-1", ("too_short", "shouting"))
    assert_rows(
        quality.compute_ablations(
            metrics_df.select("failures", "n_words"),
            [quality.BASE_POLICY, custom_policy],
        ),
        [
            ("base-1", "too_short", 6, 3, 3, 52),
            ("base-1", "repeated_phrases", 6, 1, 1, 120),
            ("calm-1", "too_short", 6, 3, 2, 49),
            ("calm-1", "shouting", 6, 2, 1, 60),
        ],
    )


def test_filter_preserves_clean_rows_and_computes_metrics_once(docs, capsys):
    df = docs(
        [
            *enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]),
            (0, CLEAN_TEXT),
            (None, CLEAN_TEXT),
            *EDGE_CASE_DOCS,
        ]
    )
    filtered_df = quality.filter_documents(df)
    assert filtered_df.columns == df.columns
    assert_rows(
        filtered_df.select("doc_id", "failures"),
        [(0, "extra"), (0, "extra"), (None, "extra")],
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("regexp_extract_all(coalesce(text") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_handles_empty_input(docs, tmp_path):
    assert (
        quality.compute_ablations(
            quality.write_quality_metrics(docs([]), f"{tmp_path}/ledger")
        ).collect()
        == []
    )
    assert quality.filter_documents(docs([])).collect() == []
