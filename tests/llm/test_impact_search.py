"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from stationcast.llm import impact_search
from tests.llm.made_up import INVALID_VECTORS, make_vector_rows, make_vectors_df


def brute_force_search(rows, queries, k):
    def score(left, right):
        return sum(math.floor(64 * a) * math.floor(64 * b) for a, b in zip(left, right))

    results = []
    for query_id, query in queries:
        scored = sorted(
            (-score(query, row), vec_id) for vec_id, row in rows if vec_id != query_id
        )
        results += [
            (query_id, rank, hit_id, -neg_score)
            for rank, (neg_score, hit_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def build_shard(matrix):
    return {"ids": np.arange(len(matrix)), **impact_search.build_segments(64, matrix)}


@pytest.mark.parametrize("magnitude", [0, 0.01, 1, 50, 1e6])
@pytest.mark.parametrize("k", [1, 20, 299, 300])
def test_shard_search_is_exact_at_any_magnitude(magnitude, k):
    matrix = magnitude * np.array([row for _, row in make_vector_rows(300)])
    rows = list(enumerate(matrix.tolist()))
    actual = impact_search.search_segments(
        k, build_shard(matrix), np.arange(9), matrix[:9]
    )
    expected = [
        (query, row, score)
        for query, _, row, score in brute_force_search(rows, rows[:9], k)
    ]
    assert sorted(zip(actual["query"], actual["row"], actual["score"])) == sorted(
        expected
    )


def test_segments_are_impact_ordered_and_search_terminates_early():
    matrix = np.random.default_rng(1).normal(0, 1 / 8, (4000, 64))
    shard = build_shard(matrix)
    assert (np.diff(np.abs(shard["impacts"])) <= 0).all()
    # Set the lowest-impact postings out of range so the search fails if it reads them.
    shard["postings"][
        shard["offsets"][np.argmax(np.abs(shard["impacts"]) == 1)] :
    ] = 60_000
    queries = np.floor(64 * matrix[:20]).astype(int)
    candidates = impact_search.generate_candidates(10, shard, np.arange(20), queries)
    assert sum(len(rows) for _, rows in candidates) < 0.05 * 20 * 4000


def test_top_k_handles_ties_duplicates_and_invalid_vectors_across_shards_and_blocks(
    spark,
):
    rows = [
        *make_vector_rows(200),
        (3, [0.5] * 16),
        (900, [0.0] * 16),
        (901, []),
        (902, [2.0]),
        (902, [2.0]),
    ]
    queries = [*rows[:15], *rows[-5:], (999, [0.25] * 40)]
    index = impact_search.build_index(
        make_vectors_df(spark, rows + INVALID_VECTORS), shard_rows=60
    )
    result_df = impact_search.top_k(
        index, make_vectors_df(spark, queries + INVALID_VECTORS), 20, block_queries=8
    )
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(result_df.collect()) == brute_force_search(rows, queries, 20)


@pytest.mark.parametrize(("indexed", "asked"), [(0, 2), (2, 0), (1, 1), (3, 3)])
def test_top_k_handles_empty_input_and_fewer_than_k_rows(spark, indexed, asked):
    rows = make_vector_rows(3)
    index = impact_search.build_index(make_vectors_df(spark, rows[:indexed]))
    result_df = impact_search.top_k(index, make_vectors_df(spark, rows[:asked]), 20)
    assert sorted(result_df.collect()) == brute_force_search(
        rows[:indexed], rows[:asked], 20
    )


def test_rejects_vectors_that_would_overflow_scores():
    with pytest.raises(ValueError, match="too long"):
        build_shard(np.array([[1e30]]))
