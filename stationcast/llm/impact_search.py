"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Each vector component is a posting whose *impact* is its quantized value. Postings with the same
dimension and impact form a *segment*, and segments are processed in descending order of absolute
impact (Anh and Moffat, "Pruned query evaluation using pre-computed impacts", 2006).

A row's remaining score is bounded by the norm of its unprocessed residual times the query norm.
The exact scores of the current top k rows give a lower bound on the final k-th score, so any row
that cannot reach this threshold is safely pruned. A query terminates early once only a few
candidates remain, and those are rescored exactly. See `vectors` for which rows are eligible.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from stationcast.llm.arrays import lengths_to_offsets, runs
from stationcast.llm.vectors import (
    QUERIES_PER_BLOCK,
    ROWS_PER_SHARD,
    Arrays,
    ShardedIndex,
    build_shards,
    concat_results,
    keep_top_k,
    get_count_and_width,
    search_shards,
    filter_valid_vectors,
)

SCALE = 64
IMPACT_LEVELS = 63

# Try pruning after each level once at most this fraction of the total squared impact remains.
_PRUNING_CHECK_THRESHOLD = 1 / 48
# Rescoring this many candidates per result is cheaper than processing another impact level.
_CANDIDATES_PER_RESULT = 16
_QUERY_BATCH_SIZE = 256
_PRODUCT_BATCH_SIZE = 1 << 20


def build_index(
    df: DataFrame, scale: float = SCALE, shard_rows: int = ROWS_PER_SHARD
) -> ShardedIndex:
    """Build a sharded index of the vectors, quantizing each component x to `floor(scale * x)`.

    Fails if a vector's norm is large enough that its scores could overflow 64 bits.
    """
    df = filter_valid_vectors(df)
    num_rows, num_dims = get_count_and_width(df)
    return build_shards(
        df, num_rows, num_dims, partial(build_segments, scale), shard_rows
    )


def top_k(
    index: ShardedIndex,
    queries: DataFrame,
    k: int,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find up to `k` rows with the highest inner product for each query.

    Queries use the same scale as the indexed rows. Returns `query_id`, `rank` (1-based), `vec_id`
    and `score`. Ties are broken by ascending `vec_id`.
    """
    search_fn = partial(search_segments, k)
    return search_shards(
        index, filter_valid_vectors(queries), search_fn, "score long", k, block_queries
    )


def build_segments(scale: float, matrix: np.ndarray) -> Arrays:
    """Build a shard's segments in processing order, plus its full integer vectors for rescoring."""
    values = _quantize(matrix, scale)
    max_abs = max(1, int(np.abs(values).max()))
    step = -(-max_abs // IMPACT_LEVELS)
    levels = np.abs(values) // step
    row_idx, dim_idx = np.nonzero(levels)
    impacts = (np.sign(values) * levels)[row_idx, dim_idx]
    segment_keys = (-np.abs(impacts) * matrix.shape[1] + dim_idx) * 2 + (impacts < 0)
    order = np.argsort(segment_keys, kind="stable")
    starts, lengths = runs(segment_keys[order])
    return {
        "scale": np.float64(scale),
        "step": np.int64(step),
        "values": values.astype(np.min_scalar_type(-max_abs - 1)),
        "dimensions": dim_idx[order[starts]],
        "impacts": impacts[order[starts]] * step,
        "offsets": lengths_to_offsets(lengths),
        "postings": row_idx[order].astype(np.min_scalar_type(len(values))),
    }


def search_segments(
    k: int, shard: Arrays, ids: np.ndarray, matrix: np.ndarray
) -> Arrays:
    """Return the exact top `k` results within one shard for each query."""
    queries = _quantize(matrix, shard["scale"])[:, : shard["values"].shape[1]]
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        for query_idx, row_idx in generate_candidates(
            k, shard, ids[batch], queries[batch]
        ):
            scores = _exact_scores(shard, queries[batch], query_idx, row_idx)
            results.append(
                keep_top_k(
                    {"query": start + query_idx, "row": row_idx, "score": scores}, k
                )
            )
    return concat_results(results)


def generate_candidates(
    k: int, shard: Arrays, ids: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (query, row) index pairs that remain after pruning, as queries terminate."""
    dimensions, impacts, offsets = (
        shard[name] for name in ("dimensions", "impacts", "offsets")
    )
    postings = shard["postings"].astype(np.intp)
    sq_impacts = np.diff(offsets) * impacts.astype(float) ** 2

    active, weights = np.arange(len(queries)), queries.T.astype(np.float32, order="C")
    partial_scores = np.where(
        shard["ids"][:, None] == ids, np.float32(-np.inf), np.float32(0)
    )
    for start, length in zip(*runs(np.abs(impacts))):
        for segment in range(start, start + length):
            rows = postings[offsets[segment] : offsets[segment + 1]]
            partial_scores[rows] += (
                float(impacts[segment]) * weights[dimensions[segment]]
            )
        if (
            0
            < sq_impacts[start + length :].sum()
            <= _PRUNING_CHECK_THRESHOLD * sq_impacts.sum()
        ):
            is_candidate = _candidate_mask(
                k, shard, queries[active], partial_scores, abs(impacts[start])
            )
            is_done = is_candidate.sum(axis=1) <= _CANDIDATES_PER_RESULT * k
            query_idx, row_idx = np.nonzero(is_candidate[is_done])
            yield active[is_done][query_idx], row_idx
            active, weights, partial_scores = (
                a.compress(~is_done, axis=-1) for a in (active, weights, partial_scores)
            )
            if not len(active):
                return
    min_impact = abs(impacts[-1]) if len(impacts) else 1
    query_idx, row_idx = np.nonzero(
        _candidate_mask(k, shard, queries[active], partial_scores, min_impact)
    )
    yield active[query_idx], row_idx


def _candidate_mask(
    k: int,
    shard: Arrays,
    queries: np.ndarray,
    partial_scores: np.ndarray,
    min_processed_impact: int,
) -> np.ndarray:
    """Return a mask of (query, row) pairs whose score upper bound reaches the top-k threshold."""
    partial_scores = np.ascontiguousarray(partial_scores.T)
    is_candidate = partial_scores > -np.inf
    if partial_scores.shape[1] <= k:
        return is_candidate
    top_rows = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
    top_scores = _exact_scores(
        shard, queries, np.repeat(np.arange(len(queries)), k), top_rows.ravel()
    )
    thresholds = np.where(
        is_candidate.sum(axis=1) >= k, top_scores.reshape(-1, k).min(axis=1), -np.inf
    )

    magnitudes = np.abs(shard["values"].astype(np.int64))
    residuals = np.where(
        magnitudes >= min_processed_impact, magnitudes % shard["step"], magnitudes
    )
    # Partial scores are accumulated in float32, so allow for the worst-case rounding error.
    rounding_error = (
        (magnitudes.shape[1] + 8)
        * np.finfo(np.float32).eps
        * np.linalg.norm(magnitudes, axis=1)
    )
    residual_bounds = (np.linalg.norm(residuals, axis=1) + rounding_error).astype(
        np.float32
    )
    upper_bounds = partial_scores + np.outer(
        np.linalg.norm(queries, axis=1).astype(np.float32), residual_bounds
    )
    return is_candidate & (upper_bounds >= thresholds.astype(np.float32)[:, None])


def _exact_scores(
    shard: Arrays, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(row_idx), np.int64)
    batch_size = 1 + _PRODUCT_BATCH_SIZE // queries.shape[1]
    for start in range(0, len(row_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "pd,pd->p", queries[query_idx[batch]], shard["values"][row_idx[batch]]
        )
    return scores


def _quantize(matrix: np.ndarray, scale: float) -> np.ndarray:
    values = np.floor(scale * matrix)
    if np.linalg.norm(values, axis=1).max() >= 2**31:
        raise ValueError("A vector is too long for 64-bit scores; use a smaller scale")
    return values.astype(np.int64)
