import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_DOCS, generate_text
from tests.support import assert_rows, collect_rows
from tillscope.llm.repeats import find_repeats, remove_repeats
from tillscope.llm.suffix_sort import sort_suffixes


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6), st.integers(1, 70), st.integers(1, 20), st.integers(0, 300)
)
def test_deep_shallow_sort_matches_builtin_sort(
    seed, depth, shallow_depth, first_bucket_size
):
    data = bytes(
        random.Random(seed).choices([0, 1, 128, 255], [40, 1, 1, 1], k=299 + depth)
    )
    bucket_sizes = np.array([first_bucket_size, 300 - first_bucket_size])
    order, run_offsets = sort_suffixes(
        np.frombuffer(data, np.uint8),
        np.arange(300),
        bucket_sizes,
        depth,
        shallow_depth,
    )
    keys = [
        (start >= first_bucket_size, data[start : start + depth]) for start in order
    ]
    assert sorted(order) == list(range(300)) and keys == sorted(keys)
    assert np.diff(run_offsets).tolist() == [
        len(list(group)) for _, group in groupby(keys)
    ]


def spans_by_brute_force(rows, length):
    def get_byte_windows(text):
        data = (text or "").encode()
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    ranked = [
        (float("inf") if doc_id is None else doc_id, text) for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked, key=lambda row: -row[0]):
        min_rank_by_window.update(dict.fromkeys(get_byte_windows(text), rank))
    for (doc_id, _), (rank, text) in zip(rows, ranked):
        duplicate_mask = np.zeros(len((text or "").encode()) + 2, int)
        for start, window in enumerate(get_byte_windows(text), 1):
            if min_rank_by_window[window] < rank:
                duplicate_mask[start : start + length] = 1
        yield doc_id, list(pairwise(np.flatnonzero(np.diff(duplicate_mask)).tolist()))[
            ::2
        ]


def assert_spans(actual_df, rows, length):
    spans = [
        (doc_id, list(map(tuple, repeats)))
        for doc_id, repeats in collect_rows(actual_df, "doc_id", "repeats")
    ]
    assert_rows(spans, spans_by_brute_force(rows, length))


def test_spans_match_brute_force_across_blocks_and_skewed_buckets(docs):
    passage = generate_text(1, 60)
    phrase = "a phrase of some thirty-five bytes "
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 4, 5)} {phrase}{generate_text(-doc_id, 4, 5)}",
        )
        for doc_id in range(100, 220)
    ]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {passage} {generate_text(doc_id + 500, 9)}",
        )
        for doc_id in range(300, 340)
    ]
    rows += [
        (1, passage[:49]),
        (2, passage[100:150]),
        (3, "é" * 40),
        (4, "©" + "é" * 24 + "è"),
        (None, passage),
    ]
    rows += [
        (5, generate_text(5, 20)[:30]),
        (6, generate_text(5, 20)[30:]),
        (7, generate_text(5, 20)),
        (8, 2 * generate_text(8, 20)),
    ]
    rows += [
        (9, "a" * 3000),
        (10, "b" + "a" * 70),
        (11, generate_text(11, 30_000)),
        (12, generate_text(11, 30_000)[-9000:]),
    ]
    rows += [
        (13, generate_text(13, 30)),
        (13, generate_text(13, 30)),
        (14, generate_text(13, 30)),
        (14, generate_text(13, 15)),
        *EDGE_CASE_DOCS,
    ]
    random.Random(0).shuffle(rows)
    assert_spans(
        find_repeats(docs(rows), block_bytes=16_000, crowded_runs=10), rows, 50
    )


@pytest.mark.parametrize("length", [1, 11])
def test_spans_match_brute_force_for_custom_window_lengths(docs, length):
    rows = [(doc_id, generate_text(doc_id, 12, 30)) for doc_id in range(30)]
    assert_spans(find_repeats(docs(rows), length, crowded_runs=5), rows, length)


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(docs):
    shared = "x" * 60
    input_df = docs(
        [(1, f"é{shared}é"), (2, f"keep ©{shared}è this"), (3, None), (4, shared)]
    )
    deduplicated_df = remove_repeats(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(1, f"é{shared}é"), (2, "keep  this"), (3, None), (4, "")]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*row, "extra") for row in expected],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_remove_repeats_is_noop_for_empty_or_short_input(docs, rows):
    assert_rows(remove_repeats(docs(rows)).select("doc_id", "text"), rows)
