import random

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_DOCS, generate_text
from tests.support import collect_rows
from tillscope.llm import pu_learning
from tillscope.llm.pu_learning import SparseRows, risk_gradient
from tillscope.llm.toxicity import score_toxicity, train_toxicity

# Synthetic toxic terms.
INSULTS = ["grumbleworm", "Snotling!", "FLOOB,", "wazzock", "dunderpate"]


def generate_synthetic_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 60, 300).split()
    if doc_id % 5 == 0:
        words += rng.choices(INSULTS, k=2)
    return " ".join(rng.sample(words, len(words)))


def test_classifies_held_out_documents_without_negative_labels(docs):
    train_rows = [
        (doc_id, generate_synthetic_text(doc_id)) for doc_id in range(1500)
    ] + EDGE_CASE_DOCS
    positives = [(doc_id, None) for doc_id in [*range(0, 1500, 15), 0, None, 77_777]]
    model = train_toxicity(docs(train_rows), docs(positives), prior=0.2)

    held_out = [
        (doc_id, generate_synthetic_text(doc_id)) for doc_id in range(2000, 2500)
    ]
    long_text = generate_text(1, 30_000, 300)
    scores = collect_rows(
        score_toxicity(
            docs(
                [
                    *held_out,
                    (1, long_text),
                    (5, " ".join([long_text, *INSULTS])),
                    *EDGE_CASE_DOCS,
                ]
            ),
            model,
        )
    )
    assert len(scores) == 502 + len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in scores
    )
    flagged = {doc_id for doc_id, score in scores if score >= 0.7}
    assert flagged <= {5, *range(2000, 2500, 5)} and len(flagged) >= 96 and 5 in flagged


def test_feature_selection_is_robust_to_duplicates_of_long_toxic_document(docs):
    duplicate_text = " ".join([*(f"{i}x" for i in range(3000)), *INSULTS])
    train_rows = [(doc_id, generate_synthetic_text(doc_id)) for doc_id in range(1500)]
    train_rows += [(doc_id, duplicate_text) for doc_id in range(5000, 5300)]
    positives = [
        (doc_id, None) for doc_id in [*range(0, 1500, 15), *range(5001, 5300, 3)]
    ]
    model = train_toxicity(docs(train_rows), docs(positives), prior=1 / 3)

    scores = collect_rows(
        score_toxicity(
            docs(
                [
                    (doc_id, generate_synthetic_text(doc_id))
                    for doc_id in range(2000, 2500)
                ]
            ),
            model,
        )
    )
    flagged = {doc_id for doc_id, score in scores if score >= 0.7}
    assert flagged <= set(range(2000, 2500, 5)) and len(flagged) >= 96
    assert len(model.cues) == 2 * len(INSULTS)


def test_every_significant_term_gets_a_weight(docs):
    # Each synthetic toxic term produces two features: a word and a stem.
    insults = " ".join(f"{i}x" for i in range(1200))
    train_rows = [
        (doc_id, f"text {doc_id} {insults if doc_id < 10 else ''}")
        for doc_id in range(100)
    ]
    model = train_toxicity(docs(train_rows), docs(train_rows[:10]), prior=0.1)
    assert len(model.cues) == 2400 and len(model.weights) == 2402


def test_unlabelled_loss_uses_all_rows_of_large_corpus(docs, monkeypatch):
    def fake_fit(positives, unlabelled, prior, initial_weights, decay):
        losses.append(unlabelled.mean_score(initial_weights))
        return initial_weights

    losses = []
    monkeypatch.setattr(pu_learning, "fit", fake_fit)
    texts = [
        (doc_id, f"{generate_text(doc_id, doc_id)} {INSULTS[0] if doc_id < 10 else ''}")
        for doc_id in range(100)
    ]
    copy_counts = np.array([1] * 10 + [2500] * 90)
    train_rows = list(
        enumerate(texts[doc_id][1] for doc_id in np.repeat(range(100), copy_counts))
    )
    model = train_toxicity(docs(train_rows), docs(train_rows[:10]), prior=0.1)

    scores = np.array(
        [score for _, score in sorted(collect_rows(score_toxicity(docs(texts), model)))]
    )
    logit_grads = copy_counts * scores * (1 - scores) / len(train_rows)
    ((loss, gradient),) = losses
    assert loss == pytest.approx(np.average(scores, weights=copy_counts), rel=1e-9)
    assert gradient[[0, 1, -1]] == pytest.approx(
        [logit_grads[:10].sum(), logit_grads[:10].sum(), logit_grads.sum()], rel=1e-9
    )


def test_distributed_weighted_loss_matches_local_loss_on_expanded_rows(spark):
    def make_sparse_rows(values):
        return SparseRows(len(values), np.arange(len(values)), values % 2, values / 10)

    values = np.arange(1, 13)
    weights = np.array([0.5, -2.0])
    blocks_rdd = spark.sparkContext.parallelize(
        [(tuple(make_sparse_rows(chunk)), chunk) for chunk in np.split(values, 6)], 8
    )
    loss, gradient = pu_learning.DistributedRows(values.sum(), blocks_rdd).mean_score(
        weights
    )
    expected_loss, expected_gradient = make_sparse_rows(
        np.repeat(values, values)
    ).mean_score(weights)
    assert loss == pytest.approx(expected_loss) and gradient == pytest.approx(
        expected_gradient
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS])
def test_scores_equal_prior_without_positive_labels(docs, rows):
    model = train_toxicity(docs(rows), docs([]), prior=0.25)
    assert [
        score for _, score in collect_rows(score_toxicity(docs(rows), model))
    ] == pytest.approx([0.25] * len(rows))


def test_empty_positive_documents_produce_no_features(docs):
    docs_df = docs([(1, None), (2, "")])
    assert not len(train_toxicity(docs_df, docs_df, prior=0.5).cues)


def test_gradient_step_increases_risk_estimate_when_below_zero():
    def make_sparse_rows(*values):
        return SparseRows(
            len(values),
            np.arange(len(values)),
            np.zeros(len(values), int),
            np.array(values),
        )

    def compute_negative_risk(weights):
        return (
            unlabelled.scores(weights).mean() - 0.5 * positives.scores(weights).mean()
        )

    positives = make_sparse_rows(1.0)
    unlabelled = make_sparse_rows(-1.0, -1.0)
    overfitted_weights = np.array([3.0])
    updated_weights = overfitted_weights - risk_gradient(
        positives, unlabelled, 0.5, overfitted_weights
    )
    assert (
        compute_negative_risk(overfitted_weights)
        < compute_negative_risk(updated_weights)
        < 0
    )
    assert risk_gradient(positives, unlabelled, 0.5, np.zeros(1)) < 0
