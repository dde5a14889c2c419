import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_DOCS, generate_text, words_in
from tests.support import assert_rows
from tillscope.llm.jaccard import drop_near_duplicates, jaccard_join
from tillscope.llm.minhash import (
    CandidateFilter,
    Shingles,
    min_required_matches,
    compute_signatures,
)


def clusters_by_brute_force(rows, threshold=0.8, shingle_size=5):
    doc_words = [words_in((text or "").lower()) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        for words in doc_words
    ]
    adjacency = [
        {i for i, b in enumerate(shingle_sets) if len(a & b) / len(a | b) >= threshold}
        for a in shingle_sets
    ]
    for (doc_id, _), neighbours in zip(rows, adjacency):
        component = neighbours
        while component != (
            expanded := set().union(*(adjacency[i] for i in component))
        ):
            component = expanded
        ids = [rows[i][0] for i in component]
        yield doc_id, None if None in ids else min(ids), len(neighbours) - 1


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_clusters_and_neighbour_counts_match_brute_force_with_tiled_buckets(
    docs, as_if_large
):
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 200).split()
    long_text = generate_text(3, 40_000)
    texts = [apply_random_edits(base_text, seed, seed % 4) for seed in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [generate_text(seed, 40) for seed in range(100, 130)]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 300),
        long_text[:100_000],
        base_text.upper().replace(" ", "\n"),
    ]
    # Boundary cases: a Jaccard similarity of 4/5 is exactly at the threshold, and 3/4 is below it.
    texts += [
        generate_text(4, 9),
        generate_text(4, 8),
        generate_text(5, 8),
        generate_text(5, 7),
    ]
    rows = [
        *zip(random.Random(0).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_DOCS,
    ]
    assert_rows(jaccard_join(docs(rows), part_size=8), clusters_by_brute_force(rows))


def test_deduplication_keeps_one_full_row_per_cluster(docs):
    base_text = generate_text(1, 200)
    df = docs(
        [
            (7, base_text),
            (3, apply_random_edits(base_text, 1, 1)),
            (3, apply_random_edits(base_text, 1, 1)),
            (9, "other"),
            (4, None),
            (5, ""),
        ]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "key"),
        [(3, "extra"), (9, "extra"), (4, "extra")],
    )


def test_empty_input_returns_no_clusters(docs):
    assert jaccard_join(docs([])).collect() == []


@pytest.mark.parametrize("compared", [32, 160])
def test_min_required_matches_agrees_with_posterior(compared):
    def posterior(matches):
        similarity = np.linspace(0, 1, 200_001)
        likelihood = similarity**matches * (1 - similarity) ** (compared - matches)
        return likelihood[similarity >= 0.8].sum() / likelihood.sum()

    min_matches = min_required_matches(compared, 0.8, 1e-4)
    assert posterior(min_matches - 1) < 1e-4 <= posterior(min_matches)


@pytest.mark.parametrize(
    "shorter, similarity, survivors", [(84, 0.8, 300), (44, 0.4, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shorter, similarity, survivors
):
    shingles = Shingles(
        pa.array(
            [
                generate_text(seed, size)
                for seed in range(300)
                for size in (104, shorter)
            ]
        ),
        5,
    )
    signatures = compute_signatures(shingles.hashes(), shingles.offsets)
    left = np.arange(0, 600, 2)
    match_rates = (signatures[left] == signatures[left + 1]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.std() == pytest.approx(
        np.sqrt(similarity * (1 - similarity) / 160), rel=0.2
    )
    assert (
        len(
            CandidateFilter.for_threshold(0.8, 1e-6).prune(signatures, left, left + 1)[
                0
            ]
        )
        == survivors
    )
