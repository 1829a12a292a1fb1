import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadsift.llm.top_k import SortedLists, quantize, top_inner_products
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            candidate_id: sum(a * b for a, b in zip(query, vector))
            for candidate_id, vector in candidates.items()
        }
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), candidate_id)
            for candidate_id, score in scores.items()
        )
        top_k = [
            (candidate_id, -score)
            for score, candidate_id in ranked
            if candidate_id != query_id
        ][:k]
        rows += [(query_id, rank, *neighbor) for rank, neighbor in enumerate(top_k, 1)]
    return sorted(rows)


def search(spark, rows: list[tuple], k: int, **options) -> list[tuple]:
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "id", "tile", "score", "rank"
    )
    return sorted(
        map(tuple, top_inner_products(vectors_df, vectors_df, k, **options).collect())
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    rows=st.integers(1, 400),
    width=st.integers(1, 4),
    k=st.integers(1, 30),
)
def test_early_termination_preserves_scores_and_ties(seed, rows, width, k):
    vectors = np.random.default_rng(seed).integers(-3, 4, (rows, width))
    positions, scores, _ = SortedLists(vectors).best(
        vectors[0], k, np.arange(rows) == 0
    )
    expected = brute_force_top_k(
        {0: vectors[0].tolist()}, dict(enumerate(vectors.tolist())), k
    )
    assert list(zip(positions, scores)) == [row[2:] for row in expected]


def test_early_termination_scans_small_fraction_of_lists():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (100_000, 2))
    assert (
        SortedLists(vectors).best(np.array([5, -3]), 5, np.zeros(100_000, bool))[2]
        < 2500
    )


def test_blockwise_search_matches_brute_force(spark, small_partitions):
    vectors = np.random.default_rng(1).integers(-40, 40, (240, 8))
    vectors[::3] = vectors[0]
    vectors = dict(enumerate(vectors.tolist(), -100))
    assert search(
        spark, list(vectors.items()), 5, block_values=600
    ) == brute_force_top_k(vectors, vectors, 5)


@pytest.mark.parametrize("large", [2**12 + 1, 2**27 + 1, 2**62])
def test_large_components_do_not_lose_precision(spark, large):
    vectors = {1: [large, 1], 2: [large, 2], 3: [large, 3], 4: [-large, 0]}
    assert search(spark, list(vectors.items()), 3) == brute_force_top_k(
        vectors, vectors, 3
    )


def test_handles_null_duplicate_empty_and_ragged_input(spark):
    valid_vectors = {1: [1, 2, 3], 2: [0, 0, 0], 3: [5], 4: [], 5: [-1, -1, 0]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2, 3]),
        (5, [9, 9, 9]),
        (6, None),
        (7, [1, None, 1]),
        (None, [9, 9, 9]),
    ]
    assert search(spark, rows, 10) == brute_force_top_k(
        valid_vectors, valid_vectors, 10
    )
    assert search(spark, [(1, [2])], 5) == search(spark, [], 5) == []
    assert search(spark, [(1, [2])], 5, skip_own_id=False) == [(1, 1, 1, 4)]
    assert search(spark, [(1, []), (2, [])], 5) == [(1, 1, 2, 0), (2, 1, 1, 0)]


def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001, 1e30],),
        ([math.nan],),
        ([1.0, -math.inf],),
        ([1.0, None],),
        (None,),
        ([],),
    ]
    actual = (
        spark.createDataFrame(rows, "embedding array<float>")
        .select(quantize("embedding"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        [128, -1, 2**63 - 1],
        None,
        None,
        None,
        None,
        [],
    ]
