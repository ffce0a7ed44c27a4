"""Tests for multi-index hashing: exact Hamming radius search, and recall against brute force."""

import numpy as np
import pytest

from stationcast.llm import jobs, multi_index
from tests.comparison import assert_same_rows
from tests.llm.made_up import INVALID_VECTORS, make_vector_rows, make_vectors_df
from tests.made_up import read_pandas_table


def brute_force_search(rows, queries, k):
    def cosine(left, right):
        return (
            sum(a * b for a, b in zip(left, right))
            / np.linalg.norm(left)
            / np.linalg.norm(right)
        )

    results = []
    for query_id, query in queries:
        scored = sorted(
            (-cosine(query, row), vec_id) for vec_id, row in rows if vec_id != query_id
        )
        results += [
            (query_id, rank, hit_id, -neg_score)
            for rank, (neg_score, hit_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize("width", [3, 21, 64, 100])
def test_probing_retrieves_exactly_the_codes_within_each_radius(width):
    matrix = np.array([row for _, row in make_vector_rows(700, width)])
    shard = multi_index.build_tables(multi_index.learn_rotation(matrix, 0), matrix)
    for radius in range(0, 66):
        for code, rows in zip(
            shard["codes"],
            multi_index.search_within_radius(shard, shard["codes"][:4], radius),
        ):
            within_radius = np.bitwise_count(shard["codes"] ^ code) <= radius
            assert rows.tolist() == np.flatnonzero(within_radius).tolist()


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(0).normal(size=(500, 8)) * [9, 5, 3, 1, 1, 1, 1, 1]
    projection = multi_index.learn_rotation(sample, 0)["projection"]
    assert projection.T @ projection == pytest.approx(np.eye(8))
    assert np.abs(sample @ projection).sum() > 1.3 * np.abs(sample).sum()


def test_max_radius_matches_brute_force_on_edge_case_rows(spark):
    rows = [*make_vector_rows(200), (3, [0.5] * 16), (902, [2.0]), (902, [2.0])]
    queries = [*rows[:15], *rows[-3:], (999, [0.25] * 40)]
    invalid_rows = [*INVALID_VECTORS, (900, [0.0] * 16), (901, [])]
    index = multi_index.build_index(
        make_vectors_df(spark, rows + invalid_rows), sample_rows=50, shard_rows=60
    )
    queries_df = make_vectors_df(spark, queries + invalid_rows)
    result_df = multi_index.find_nearest(
        index, queries_df, 5, radius=64, block_queries=8
    )
    assert_same_rows(
        result_df.drop("distance").collect(), brute_force_search(rows, queries, 5)
    )
    assert (
        multi_index.measure_recall(
            result_df, multi_index.find_nearest_brute_force(index, queries_df, 5)
        )
        == 1
    )


@pytest.mark.parametrize(("indexed", "asked"), [(0, 2), (2, 0), (4, 4)])
def test_radius_expands_when_too_small_and_empty_input_returns_no_rows(
    spark, indexed, asked
):
    rows = make_vector_rows(4)
    index = multi_index.build_index(make_vectors_df(spark, rows[:indexed]))
    result_df = multi_index.find_nearest(
        index, make_vectors_df(spark, rows[:asked]), 5, radius=0
    ).drop("distance")
    assert_same_rows(
        result_df.collect(), brute_force_search(rows[:indexed], rows[:asked], 5)
    )


def test_job_recall_is_at_least_90_percent(spark, medium_tables):
    embeddings_pdf = read_pandas_table(medium_tables, "embeddings")
    rows = [
        (row.vec_id, row.embedding.astype(float)) for row in embeddings_pdf.itertuples()
    ]
    expected = brute_force_search(rows, [row for row in rows if row[0] % 50 == 0], 5)
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    actual = jobs.nearest_neighbours(spark, medium_tables).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected_scores]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    for row in hits:
        assert row.score == pytest.approx(
            expected_scores[row.query_id, row.vec_id], abs=1e-14
        )
