import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows, collect_rows
from tillscope.llm.collision_index import CollisionIndex, LshParams
from tillscope.llm.neighbours import measure_recall, nearest_neighbours


@pytest.fixture
def vectors(table):
    return lambda rows: table(rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def test_recall_against_brute_force_with_many_duplicate_vectors(vectors):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 32)) * rng.uniform(0.1, 10, (3000, 1))
    points[::3] = points[0]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    df = vectors(list(enumerate(points.tolist())))
    results = collect_rows(
        nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), segment_rows=1500, block_queries=80
        )
    )

    assert sorted(row[:2] for row in results) == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 6)
    ]
    assert [score for *_, score in results] == pytest.approx(
        [unit_vectors[a] @ unit_vectors[b] for a, _, b, _ in results], abs=1e-12
    )
    hits = 0
    for query_id, _, neighbour_id, _ in results:
        exact_ranking = np.argsort(
            -(unit_vectors @ unit_vectors[query_id]).round(12), kind="stable"
        )
        hits += neighbour_id in exact_ranking[exact_ranking != query_id][:5]
    assert hits >= 0.95 * len(results)
    assert [row[2] for row in sorted(results) if row[0] == 60] == [0, 3, 6, 9, 12]


def test_verifies_only_candidates_with_high_collision_counts():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(200, 48)), 10, axis=0) + rng.normal(
        0, 0.2, (2000, 48)
    )
    index = CollisionIndex(
        np.arange(2000), points, LshParams.for_miss_rate(64, 0.05, seed=0)
    )
    assert set(index.search(points[70], 5, own_id=70)[0]) < set(range(71, 80))
    assert index.verified < 20


def test_recall_is_measured_against_all_vectors(vectors):
    df = vectors([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.2]), (4, [-1.0, 0.0])])
    neighbours_df = df.filter("vec_id IN (2, 4)").selectExpr("1 AS query_id", "vec_id")
    assert measure_recall(neighbours_df, df, df.filter("vec_id = 1"), k=2) == 0.5


def test_handles_edge_case_vectors(vectors):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0]),
        (None, [1.0, 0.0]),
    ]
    df = vectors([*rows, *enumerate(invalid_vectors, 10)])
    neighbours_df = nearest_neighbours(df, df.filter("vec_id != 2"))
    assert_rows(
        neighbours_df,
        [
            (1, 1, 2, 0.0),
            (1, 2, 3, -1.0),
            (1, 3, 3, -1.0),
            (3, 1, 2, 0.0),
            (3, 2, 1, -1.0),
        ],
    )


def test_handles_empty_input(vectors):
    df = vectors([(1, [1.0])])
    assert (
        nearest_neighbours(df, vectors([])).collect()
        == nearest_neighbours(vectors([]), df).collect()
        == []
    )
    assert_rows(nearest_neighbours(df, df, exclude_own=False), [(1, 1, 1, 1.0)])
