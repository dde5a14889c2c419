import math
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_DOCS, generate_text, words_in
from tests.support import assert_rows
from tillscope.llm.elias_fano import EliasFano
from tillscope.llm.language_model import LanguageModel
from tillscope.llm.ngram_trie import PROBABILITY_OF_CODE, quantise

VALUES = st.integers(0, 300) | st.integers(0, 2**50)


@settings(deadline=None)
@given(st.lists(VALUES, min_size=1, max_size=60), st.lists(VALUES, max_size=10))
def test_elias_fano_access_and_successor(values, extra_targets):
    values, targets = sorted(values), [*values, *extra_targets]
    sequence = EliasFano.encode(np.array(values))
    assert sequence.take(np.arange(len(sequence))).tolist() == values
    indices, is_match = sequence.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_match.tolist() == [target in values for target in targets]


def test_elias_fano_is_compact():
    sequence = EliasFano.encode(
        np.cumsum(np.random.default_rng(0).integers(0, 64, 10_000))
    )
    assert 8 * (len(sequence.low_bits) + len(sequence.high_bits)) < 7.1 * 10_000


def test_quantisation_error_is_within_tolerance():
    probabilities = np.logspace(-12, 0, 1000)
    assert PROBABILITY_OF_CODE[quantise(probabilities)] == pytest.approx(
        probabilities, rel=0.14
    )


def scores_by_brute_force(train_rows, rows, order, discount=0.9):
    def iter_token_contexts(text):
        tokens = [None, *(word.encode().lower() for word in words_in(text)), None]
        for i in range(1, len(tokens)):
            yield tokens[i], [
                tuple(tokens[i - length : i]) for length in range(min(order, i + 1))
            ]

    def apply_quantisation(probability):
        return (
            float(PROBABILITY_OF_CODE[quantise(np.array(probability))])
            if probability > 0
            else 0.0
        )

    ngram_counts = defaultdict(Counter)
    totals = Counter()
    for token, contexts in (
        pair for _, text in train_rows for pair in iter_token_contexts(text)
    ):
        totals.update(contexts)
        for context in contexts:
            ngram_counts[context][token] += 1

    for doc_id, text in rows:
        n_tokens = n_in_vocab = unigram_score = score = 0
        for token, contexts in iter_token_contexts(text):
            probability = (ngram_counts[()][token] + 0.5) / (
                totals[()] + 0.5 * (len(ngram_counts[()]) + 1)
            )
            n_tokens = n_tokens + 1
            n_in_vocab = n_in_vocab + (token in ngram_counts[()])
            unigram_score += math.log10(probability)
            for token_counts, total in (
                (ngram_counts[context], totals[context])
                for context in contexts[1:]
                if totals[context]
            ):
                backoff = apply_quantisation(discount * len(token_counts) / total)
                probability = (
                    apply_quantisation((token_counts[token] - discount) / total)
                    + backoff * probability
                )
            score += math.log10(min(probability, 1))
        yield doc_id, n_tokens, n_in_vocab, unigram_score, score


@pytest.mark.parametrize("order, shard_tokens", [(3, 2500), (4, 10**6)])
def test_scores_match_brute_force_regardless_of_trie_sharding(
    spark, docs, tmp_path, order, shard_tokens
):
    train_rows = [
        (i, generate_text(i, i, 40).replace("ba ", "The ")) for i in range(80)
    ]
    train_rows += [
        (100, "hot pair " * 1500),
        (101, generate_text(101, 6000, 400)),
        *EDGE_CASE_DOCS,
    ]
    rows = [
        *train_rows,
        *((200 + i, "THE unseen " + generate_text(-i, 30, 60)) for i in range(20)),
    ]
    LanguageModel.train(
        docs(train_rows),
        f"{tmp_path}/model",
        order,
        shard_tokens=shard_tokens,
        block_bytes=9000,
    )
    (tmp_path / "model").rename(tmp_path / "moved here")
    scores_df = LanguageModel.load(spark, f"{tmp_path}/moved here").score(
        docs(rows), block_bytes=7000
    )
    assert_rows(scores_df, scores_by_brute_force(train_rows, rows, order))


def test_handles_empty_input(docs, tmp_path):
    model = LanguageModel.train(docs([]), str(tmp_path))
    assert_rows(model.score(docs([(1, "two words")])), [(1, 3, 0, 0.0, 0.0)])
    assert model.score(docs([])).collect() == []
