from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_DOCS, generate_text, words_in
from tests.support import collect_rows
from tillscope.llm.mixing import (
    compute_capped_targets,
    mix_documents,
    compute_corpus_stats,
)
from tillscope.llm.splitting_tree import sample_shard, compute_shard_allocation


@pytest.fixture
def sourced(table):
    return lambda rows: table(
        rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


@pytest.mark.parametrize(
    "quotas, shards", [([700, 0, 1, 64, 235], 7), ([3], 5), ([0, 0], 2), ([17, 4], 1)]
)
def test_splitting_tree_assigns_each_block_once_and_balances_shards(quotas, shards):
    shard_blocks = [
        list(zip(*sample_shard(np.array(quotas), shards, shard, seed=1)))
        for shard in range(shards)
    ]
    assert sorted(sum(shard_blocks, [])) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert max(map(len, shard_blocks)) - min(map(len, shard_blocks)) <= 1


def test_shard_allocation_follows_hypergeometric_distribution():
    allocations = [
        compute_shard_allocation(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(allocations) == pytest.approx(60, abs=0.5)
    assert np.var(allocations) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_capped_targets_redistribute_excess():
    sizes = {"a": 10, "b": 40, None: 100, "unweighted": 50}
    weights = {"a": 3, "b": 2, None: 1}
    assert compute_capped_targets(sizes, weights, 180, 2) == {
        "a": 20,
        "b": 80,
        None: 80,
        "unweighted": 0,
    }
    assert compute_capped_targets(sizes, weights, 999, 2) == {
        "a": 20,
        "b": 80,
        None: 200,
        "unweighted": 0,
    }


def test_mix_meets_source_targets_and_is_deterministic(sourced, setting):
    sources = ["hot", "hot", "é", None, "off"]
    rows = [(i, generate_text(i, 5 + i % 20), sources[i % 5]) for i in range(400)]
    rows += [
        (500, generate_text(1, 50_000), "long"),
        *((*row, "odd") for row in EDGE_CASE_DOCS),
    ]
    df = sourced(rows)
    corpus_stats = compute_corpus_stats(df)
    assert list(corpus_stats.source_sizes) == ["hot", "long", "odd", "off", "é", None]
    epochs = {"hot": 0.5, "long": 1, "odd": 2, "é": 1.3, None: 2.5}
    targets = {
        source: n_epochs * corpus_stats.source_sizes[source]
        for source, n_epochs in epochs.items()
    }
    mixed_df = mix_documents(df, corpus_stats, targets, shards=4, block_words=32)
    assert mixed_df.columns == df.columns

    mixed_rows = collect_rows(mixed_df, "doc_id", "text", "source")
    for source, target in targets.items():
        assert (
            abs(
                sum(
                    len(words_in(text))
                    for _, text, row_source in mixed_rows
                    if row_source == source
                )
                - target
            )
            <= 13
        )
    sample_counts = Counter(mixed_rows)
    for row, count in Counter(rows).items():
        n_epochs = epochs.get(row[2], 0) * bool(words_in(row[1]))
        assert np.floor(n_epochs) <= sample_counts[row] / count <= np.ceil(n_epochs)
    assert {"hot", "é", None} <= {source for *_, source in mixed_rows[:60]}

    setting("spark.sql.shuffle.partitions", "5")
    rerun_df = mix_documents(
        df, compute_corpus_stats(sourced(rows[::-1])), targets, shards=4, block_words=32
    )
    assert collect_rows(rerun_df, "doc_id", "text", "source") == mixed_rows


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_returns_empty_mix(sourced, rows):
    assert (
        mix_documents(
            sourced(rows), compute_corpus_stats(sourced(rows)), {"a": 10}, shards=2
        ).collect()
        == []
    )


def test_rejects_too_many_sources(sourced):
    with pytest.raises(ValueError, match="more than 1 sources"):
        compute_corpus_stats(sourced([(1, "x", "a"), (2, "y", "b")]), max_sources=1)
