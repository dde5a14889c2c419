"""Test the built-in queries on the smallest sample tables against Python and SQL reference results."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from tests.llm.test_jaccard import clusters_by_brute_force
from tests.llm.test_repeats import spans_by_brute_force
from tests.llm.texts import words_in
from tests.support import assert_matches_sql, assert_rows, collect_rows
from tillscope.llm import queries
from tillscope.specification import get_sql_statement


@pytest.fixture
def data_dir(data_dirs):
    return data_dirs["sf0.001"]


@pytest.fixture
def read(data_dir):
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture
def texts(read):
    return read("documents").set_index("doc_id").text.to_dict()


def test_chat_digests(spark, data_dir, read):
    expected = []
    for conv_id, turns in read("conversations").sort_values("turn").groupby("conv_id"):
        transcript = "".join(turns.role + "\n" + turns.text + "\n").encode()
        loss_text = "".join(turns.text[turns.role == "assistant"])
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    digests_df = queries.compute_chat_digests(
        queries.read_table(spark, data_dir, "conversations")
    )
    assert_rows(digests_df.drop("formatted_chars"), expected)


def test_near_duplicate_classes(spark, data_dir, texts):
    assert_rows(
        queries.near_duplicate_classes(spark, data_dir),
        clusters_by_brute_force(list(texts.items())),
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir, texts
):
    scores = queries.language_model_scores(spark, data_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(texts)
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {
        sum(
            len(words_in(texts[doc_id])) + 1
            for doc_id in scores.doc_id[~scores.held_out]
        )
    }
    assert (
        scores.base_score[scores.held_out].sum()
        < scores.score[scores.held_out].sum()
        < 0
    )


def test_repeated_passages(spark, data_dir, texts):
    expected = []
    for doc_id, spans in spans_by_brute_force(list(texts.items()), 50):
        remaining = bytearray(texts[doc_id].encode())
        original_size = len(remaining)
        for start, end in reversed(spans):
            del remaining[start:end]
        expected.append(
            (
                doc_id,
                original_size,
                original_size - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert_rows(queries.repeated_passages(spark, data_dir), expected)


def test_quality_verdicts(spark, data_dir):
    assert_matches_sql(
        queries.quality_verdicts(spark, data_dir),
        data_dir,
        get_sql_statement(queries.quality_verdicts),
    )


def test_declared_licences(spark, data_dir, texts):
    actual = collect_rows(
        queries.declared_licences(spark, data_dir), "doc_id", "licence"
    )
    assert {doc_id: bool(licence) for doc_id, licence in actual} == {
        doc_id: "License" in texts[doc_id] for doc_id in texts
    }


def test_toxicity_scores_classify_held_out_documents(spark, data_dirs):
    labels = pd.read_parquet(f"{data_dirs['sf0.01']}/labels.parquet")
    scores = (
        queries.toxicity_scores(spark, data_dirs["sf0.01"])
        .toPandas()
        .merge(labels)
        .query("held_out")
    )
    confusion_matrix = Counter(zip(scores.toxic, scores.predicted))
    assert (
        confusion_matrix[1, 1] > 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    )


def test_token_digests(spark, data_dir, texts, tokenizer):
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(np.array(ids, "<u4")).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert_rows(queries.token_digests(spark, data_dir), expected)


def test_mixed_words(spark, data_dir, read):
    mix = (
        queries.mixed_words(spark, data_dir)
        .toPandas()
        .merge(read("documents"), "outer", "doc_id")
    )
    assert list(mix["size"]) == [len(words_in(text)) for text in mix.text] and all(
        mix.taken <= 2 * mix["size"]
    )
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    for _, source_docs in mix.groupby("source"):
        assert set(source_docs.source_size) == {source_docs["size"].sum()}
        assert (
            abs(source_docs.taken.sum() - source_docs.target.iloc[0])
            <= source_docs["size"].max() / 2 + 1
        )


def test_mixed_words_splits_copies_across_duplicate_rows(spark, tmp_path):
    pd.DataFrame({"doc_id": [1, 1], "text": "a b", "source": "web"}).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_rows(
        queries.mixed_words(spark, str(tmp_path)),
        [(1, 2, 4, 6.0, 2), (1, 2, 4, 6.0, 4)],
    )


def test_nearest_embeddings(spark, data_dir, read):
    vectors = np.stack(read("embeddings").sort_values("vec_id").embedding).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = {
        (query_id, vec_id)
        for query_id in range(0, len(unit_vectors), 50)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    actual = collect_rows(
        queries.nearest_embeddings(spark, data_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(exact) and len(exact.intersection(actual)) >= 0.9 * len(
        exact
    )
