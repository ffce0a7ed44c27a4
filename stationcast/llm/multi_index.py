"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Vectors are encoded as binary codes using a rotation learned with iterative quantisation (Gong and
Lazebnik, 2011). Each code is split into substrings, with one hash table per substring. By the
pigeonhole principle, two codes within a Hamming radius are within a fraction of that radius in at
least one substring, so probing each table to that distance retrieves *every* code in the radius
(Norouzi, Punjani and Fleet, 2012). The candidates are then reranked by exact cosine similarity.

The radius needed for a target recall depends on the data, so it is calibrated against brute-force
search. Zero vectors are excluded; see `vectors` for the other row validation rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import lengths_to_offsets, concat_ranges
from stationcast.llm.vectors import (
    QUERIES_PER_BLOCK,
    ROWS_PER_SHARD,
    Arrays,
    ShardedIndex,
    as_matrix,
    build_shards,
    concat_results,
    get_count_and_width,
    search_shards,
    filter_valid_vectors,
)

CODE_BITS = 64

_ROTATION_STEPS = 30
_RESULT_FIELDS = "score double, distance int"


def build_index(
    vectors_df: DataFrame,
    sample_rows: int = 4096,
    shard_rows: int = ROWS_PER_SHARD,
    seed: int = 0,
) -> ShardedIndex:
    """Learn the encoding from up to `sample_rows` hash-sampled vectors, then index every row."""
    vectors_df = _filter_nonzero_vectors(vectors_df)
    num_rows, dim = get_count_and_width(vectors_df)
    sample = as_matrix(
        _sample_by_hash(vectors_df, sample_rows, seed).toArrow()["embedding"], dim
    )
    build_fn = partial(build_tables, learn_rotation(_l2_normalize(sample), seed))
    return build_shards(vectors_df, num_rows, dim, build_fn, shard_rows)


def radius_for_recall(
    index: ShardedIndex,
    vectors_df: DataFrame,
    k: int,
    target_recall: float = 0.99,
    sample_rows: int = 256,
    seed: int = 1,
) -> int:
    """Return the smallest radius whose recall@k meets `target_recall` on `sample_rows` queries."""
    ground_truth = find_nearest_brute_force(
        index,
        _sample_by_hash(_filter_nonzero_vectors(vectors_df), sample_rows, seed),
        k,
    )
    return (
        ground_truth.agg(F.ceil(F.percentile("distance", target_recall))).first()[0]
        or 0
    )


def find_nearest(
    index: ShardedIndex,
    queries: DataFrame,
    k: int,
    radius: int,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find each query's `k` nearest neighbours within `radius`, expanding it if too few match.

    Returns `query_id`, `rank` (1-based), `vec_id`, `score` (double-precision cosine similarity) and
    `distance` (Hamming distance between the codes). Ties are broken by ascending `vec_id`.
    """
    search_fn = partial(_search_tables, k, radius)
    return search_shards(
        index,
        _filter_nonzero_vectors(queries),
        search_fn,
        _RESULT_FIELDS,
        k,
        block_queries,
    )


def find_nearest_brute_force(
    index: ShardedIndex, queries: DataFrame, k: int
) -> DataFrame:
    """Find the exact neighbours by exhaustive search, to measure the recall of `find_nearest`."""
    search_fn = partial(_search_all, k)
    return search_shards(
        index,
        _filter_nonzero_vectors(queries),
        search_fn,
        _RESULT_FIELDS,
        k,
        QUERIES_PER_BLOCK,
    )


def measure_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if `ground_truth` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    joined_df = ground_truth.join(hits, ["query_id", "vec_id"], "left").fillna(
        0, ["hit"]
    )
    return joined_df.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]


def learn_rotation(sample: np.ndarray, seed: int) -> Arrays:
    """Return the sample mean (`centre`) and a `projection` minimising binary quantisation error."""
    centre = sample.sum(axis=0) / max(len(sample), 1)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
    projected = centred @ components
    num_bits = components.shape[1]
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_bits, num_bits))
    )[0]
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return {"centre": centre, "projection": components @ rotation}


def build_tables(coding: Arrays, matrix: np.ndarray) -> Arrays:
    """Build one shard's binary codes and the hash tables mapping substring values to rows.

    Each table has about as many buckets as the shard has rows. The tables are stored contiguously.
    """
    unit_vectors = _l2_normalize(matrix)
    codes = _encode(coding, unit_vectors)
    num_bits = coding["projection"].shape[1]
    num_substrings = -(-num_bits // max(8, len(codes).bit_length()))
    widths = (num_bits + np.arange(num_substrings)) // num_substrings
    buckets = _buckets(codes, widths).ravel()
    return {
        **coding,
        "units": unit_vectors,
        "codes": codes,
        "widths": widths,
        "offsets": lengths_to_offsets(
            np.bincount(buckets, minlength=num_substrings << widths.max())
        ),
        "rows": np.argsort(buckets, kind="stable") // num_substrings,
    }


def search_within_radius(
    shard: Arrays, codes: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """For each query code, yield the indices of all shard rows within Hamming distance `radius`."""
    widths = shard["widths"]
    offsets = shard["offsets"]
    # sum(radii + 1) > radius, so a code within the radius can't exceed every per-substring radius.
    radii = (radius - np.arange(len(widths))) // len(widths)
    flip_masks = np.arange(1 << widths.max())
    is_probed = (np.bitwise_count(flip_masks) <= radii[:, None]) & (
        flip_masks >> widths[:, None] == 0
    )
    substring_idx, probe_masks = np.nonzero(is_probed)
    for code, query_buckets in zip(codes, _buckets(codes, widths)):
        probe_buckets = query_buckets[substring_idx] ^ probe_masks
        candidates = shard["rows"][
            concat_ranges(
                offsets[probe_buckets],
                offsets[probe_buckets + 1] - offsets[probe_buckets],
            )
        ]
        matches = candidates[
            np.bitwise_count(shard["codes"][candidates] ^ code) <= radius
        ]
        yield np.flatnonzero(np.bincount(matches))


def _search_tables(
    k: int, radius: int, shard: Arrays, ids: np.ndarray, matrix: np.ndarray
) -> Arrays:
    unit_vectors = _l2_normalize(matrix)[:, : shard["units"].shape[1]]
    codes = _encode(shard, unit_vectors)
    pending_queries = list(range(len(ids)))
    results = []
    while pending_queries:
        current_queries = pending_queries
        pending_queries = []
        for query_idx, candidates in zip(
            current_queries, search_within_radius(shard, codes[current_queries], radius)
        ):
            candidates = candidates[shard["ids"][candidates] != ids[query_idx]]
            if len(candidates) >= k or radius >= shard["widths"].sum():
                results.append(
                    _rerank(
                        k,
                        shard,
                        candidates,
                        query_idx,
                        unit_vectors[query_idx],
                        codes[query_idx],
                    )
                )
            else:
                pending_queries.append(query_idx)
        radius += len(shard["widths"])
    return concat_results(results)


def _search_all(k: int, shard: Arrays, ids: np.ndarray, matrix: np.ndarray) -> Arrays:
    unit_vectors = _l2_normalize(matrix)[:, : shard["units"].shape[1]]
    results = [
        _rerank(
            k,
            shard,
            np.flatnonzero(shard["ids"] != ids[query_idx]),
            query_idx,
            unit_vectors[query_idx],
            code,
        )
        for query_idx, code in enumerate(_encode(shard, unit_vectors))
    ]
    return concat_results(results)


def _rerank(
    k: int,
    shard: Arrays,
    candidates: np.ndarray,
    query_idx: int,
    unit_vector: np.ndarray,
    code: np.uint64,
) -> Arrays:
    # Avoid matmul: it may round identical rows differently, so their scores would no longer tie.
    scores = np.einsum("rd,d->r", shard["units"].take(candidates, axis=0), unit_vector)
    if len(candidates) > k:
        is_top_k = scores >= np.partition(scores, -k)[-k]
        candidates = candidates[is_top_k]
        scores = scores[is_top_k]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return {
        "query": np.full(len(top_k), query_idx),
        "row": candidates[top_k],
        "score": scores[top_k],
        "distance": np.bitwise_count(shard["codes"][candidates[top_k]] ^ code).astype(
            np.int32
        ),
    }


def _encode(coding: Arrays, unit_vectors: np.ndarray) -> np.ndarray:
    sign_bits = ((unit_vectors - coding["centre"]) @ coding["projection"] > 0).astype(
        np.uint64
    )
    return (sign_bits << np.arange(sign_bits.shape[1], dtype=np.uint64)).sum(axis=1)


def _buckets(codes: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return the bucket index of each code's substrings in the shard's concatenated hash tables."""
    substring_values = (
        codes.view(np.int64)[:, None] >> lengths_to_offsets(widths)[:-1]
        & (1 << widths) - 1
    )
    return (np.arange(len(widths)) << widths.max()) + substring_values


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _filter_nonzero_vectors(vectors_df: DataFrame) -> DataFrame:
    return filter_valid_vectors(vectors_df).filter(
        F.exists("embedding", lambda value: value != 0)
    )


def _sample_by_hash(vectors_df: DataFrame, num_rows: int, seed: int) -> DataFrame:
    return vectors_df.orderBy(F.xxhash64(F.lit(seed), "vec_id", "embedding")).limit(
        num_rows
    )
