import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_DOCS, generate_text
from tests.support import collect_rows


@pytest.fixture
def documents(table):
    def create_df(rows):
        full_rows = [
            (doc_id, text, None, None, len(text or "")) for doc_id, text in rows
        ]
        string_fields = dict.fromkeys(("text", "lang", "source"), pa.string())
        return table(full_rows, doc_id=pa.int64(), **string_fields, n_chars=pa.int64())

    return create_df


def test_pipeline_applies_all_stages(spark, documents, tokenizer, tmp_path):
    clean_texts = {i: generate_text(i, 100, 1000) for i in range(10)}
    unique_prefix = generate_text(50, 100, 1000) + "."
    rows = [
        *clean_texts.items(),
        (20, clean_texts[1]),
        (21, clean_texts[2] + " more"),
        (22, unique_prefix + clean_texts[3][:200]),
    ]
    rows += [(23, clean_texts[4].upper()), *EDGE_CASE_DOCS]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")

    result = collect_rows(
        corpus_pipeline.run_pipeline(spark, str(tmp_path)), "doc_id", "ids"
    )
    expected_texts = clean_texts | {22: unique_prefix}
    assert dict(result) == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in expected_texts.items()
    }
    assert len(result) in (16, 17)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_schema(
    spark, documents, name, stage
):
    df = documents(EDGE_CASE_DOCS)
    result_df = stage(spark, df, "unused")
    expected_counts = {
        "quality_rules": [0],
        "near_duplicates": [6],
        "source_mix": range(7, 12),
    }
    assert len(result_df.collect()) in expected_counts.get(name, [len(EDGE_CASE_DOCS)])
    assert name == "bpe_tokens" or result_df.dtypes == df.dtypes


def test_tokenise_consumes_all_input_before_yielding(
    spark, documents, tokenizer, one_way_tasks, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    text = f"{generate_text(0, 50)} " * 400
    ids = tokenizer.encode(text).ids
    tokens_df = corpus_pipeline.tokenise(
        spark, documents([(doc_id, text) for doc_id in range(150)]), "unused"
    )
    assert collect_rows(tokens_df.groupBy("decoded", "n_tokens").count()) == [
        (tokenizer.decode(ids), len(ids), 150)
    ]


def test_tokenise_encodes_and_decodes_in_single_map_in_arrow(spark, documents, capsys):
    corpus_pipeline.tokenise(
        spark, documents([(1, generate_text(0, 50))]), "unused"
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("MapInArrow"), plan.count("lambdafunction")) == (1, 0)


def test_empty_corpus_returns_no_tokens(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
