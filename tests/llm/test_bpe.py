import os
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.texts import EDGE_CASE_DOCS, generate_text
from tests.support import assert_rows, measured_work
from tillscope.llm import bpe

EDGE_CASE_TEXTS = [
    "It's 2024, isn't it?! 's",
    "<|endoftext|> glued<|startoftext|>on <|ENDOFTEXT|> <|endof text|>",
    "a ́ mark after a space, wide　space, ǅ ẞ 山东 \x85",
    "x" * 20_000,
]


def test_encode_and_decode_match_reference_tokenizer(docs, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 140_000),
        *(generate_text(seed, 50).title() for seed in range(40)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCS]
    encoded_rows = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            ids,
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in encoded_rows
    ]
    assert_rows(
        bpe.decode(bpe.encode(docs(rows), tokenizer, block_bytes=100_000), tokenizer),
        expected,
    )


def test_encode_tasks_consume_all_input_before_yielding(docs, tokenizer, one_way_tasks):
    rows = [(seed, generate_text(seed, 50)) for seed in range(24)]
    encoded_df = bpe.encode(docs(rows), tokenizer, block_bytes=1000).select(
        "doc_id", "ids"
    )
    assert_rows(
        encoded_df,
        [
            (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
            for doc_id, text in rows
        ],
    )


def test_deduplicates_words_without_shuffling_one_row_per_word(spark, docs, tokenizer):
    rows = [
        (doc_id, " ".join(f"w{doc_id * 500 + i}" for i in range(1000)))
        for doc_id in range(10)
    ]
    with measured_work(spark) as metrics:
        encoded_rows = (
            bpe.encode(docs(rows), tokenizer, block_bytes=10_000)
            .select("doc_id", "ids")
            .collect()
        )
    assert_rows(
        encoded_rows,
        [
            (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
            for doc_id, text in rows
        ],
    )
    assert metrics["shuffled"] < 500


def test_each_block_is_unpacked_in_its_own_partition(docs, tokenizer):
    encoded_df = bpe.encode(
        docs([(seed, generate_text(seed, 300)) for seed in range(12)]),
        tokenizer,
        block_bytes=600,
    )
    assert sorted(
        row[0] for row in encoded_df.select(spark_partition_id()).collect()
    ) == list(range(12))


def test_decode_uses_given_tokenizer_and_works_after_select(docs, tokenizer):
    encoded_df = bpe.encode(
        docs([*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_DOCS]), tokenizer
    )
    assert_rows(
        bpe.decode(encoded_df.select("*"), tokenizer), bpe.decode(encoded_df, tokenizer)
    )
    other_tokenizer = Tokenizer(
        BPE({"end": tokenizer.token_to_id("<|endoftext|>")}, [])
    )
    assert {
        row.decoded for row in bpe.decode(encoded_df, other_tokenizer).collect()
    } == {"", "end"}


def test_invalid_utf8_is_encoded_as_replacement_characters(table, tokenizer):
    # Synthetic text with deliberately invalid UTF-8 sequences.
    invalid_utf8 = b"caf\xe9 au \xff\xfe lait \xe5\xb1"
    encoded_df = bpe.encode(
        table([(1, invalid_utf8)], doc_id=pa.int64(), text=pa.binary()), tokenizer
    )
    assert_rows(
        encoded_df.select("ids"),
        [(tokenizer.encode(invalid_utf8.decode(errors="replace")).ids,)],
    )


def test_batched_word_encoding_matches_per_word_encoding(table, tokenizer):
    edge_cases = [
        "\0",
        "a\0",
        "\0\0b",
        "\u3000",
        "\u0301",
        "<|endoftext|",
        ">",
        "<|endoftext|>",
        "it",
        "'s",
        "ΟΔΟΣ",
        "Σ",
    ]
    words = [*edge_cases, *(f"word{i}" for i in range(600))]
    encoded_df = bpe.encode_words(
        table([(word,) for word in words], word=pa.string()), tokenizer
    )
    assert_rows(
        encoded_df,
        [
            (word, tokenizer.encode(word, add_special_tokens=False).ids)
            for word in words
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_input_without_words(docs, tokenizer, rows):
    decoded_df = bpe.decode(bpe.encode(docs(rows), tokenizer), tokenizer)
    assert_rows(decoded_df, [(doc_id, [], b"", "") for doc_id, _ in rows])


def test_decodes_row_spanning_multiple_batches(table, tokenizer, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    ids = list(range(500))
    decoded_df = bpe.decode(table([(ids,)], ids=pa.list_(pa.int32())), tokenizer)
    assert_rows(decoded_df.select("decoded"), [(tokenizer.decode(ids),)])


def test_decode_skips_unknown_ids_and_preserves_other_columns(table, tokenizer):
    encoded_df = table(
        [([0, None, 999_999, 256], "old"), (None, "old")],
        ids=pa.list_(pa.int32()),
        decoded=pa.string(),
    )
    assert_rows(
        bpe.decode(encoded_df, tokenizer).select("decoded", "row"),
        [("! !</w>", "extra"), ("", "extra")],
    )


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="drops white space"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
