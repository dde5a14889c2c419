import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import words_in
from tillscope.llm.arrays import (
    compress,
    decompress,
    lengths_to_offsets,
    encode_varints,
    split_words,
    decode_varints,
)
from tillscope.llm.batches import rebatch_by_group, rebatch_by_size
from tillscope.llm.corpus import Workspace


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 200), max_size=8),
        max_size=5,
    )
)
def test_compressed_varints_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    offsets = lengths_to_offsets(list(map(len, rows)))
    decoded = decode_varints(decompress(compress(encode_varints(values, offsets))))
    assert [array.tolist() for array in decoded] == [values.tolist(), offsets.tolist()]


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé", max_size=8), max_size=5))
def test_splits_words_on_ascii_whitespace_only(texts):
    assert split_words(pa.array(texts, pa.string())).to_pylist() == list(
        map(words_in, texts)
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(-1, 6), max_size=40), st.integers(1, 9), st.integers(1, 100)
)
def test_rebatching_preserves_rows_and_does_not_split_groups(
    values, batch_rows, byte_limit
):
    keys = [None if value < 0 else value for value in sorted(values)]
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    by_size = [
        batch["key"].to_pylist() for batch in rebatch_by_size(batches, byte_limit)
    ]
    by_group = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, ["key"], byte_limit)
    ]
    assert sum(by_size, []) == sum(by_group, []) == keys
    assert all(0 < 8 * len(batch) < byte_limit + 8 for batch in by_size)
    assert all(by_group) and sum(len(set(batch)) for batch in by_group) == len(
        set(keys)
    )


def test_workspace_restores_session_config(spark, setting):
    setting("spark.sql.parquet.compression.codec", "gzip")
    original_conf = spark.conf.getAll
    with Workspace(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf
