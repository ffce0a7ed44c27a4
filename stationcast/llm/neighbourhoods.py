"""Group a corpus into candidate neighbourhoods so that every pair of similar texts shares one.

A single signature tree over the whole corpus would have saturated bitmaps near its root. Spark
therefore first determines which texts belong in the same tree using prefix filtering, which has no
false negatives (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008):
under a global shingle ordering, the prefixes of two similar sets must overlap. Rare shingles sort
first, so boilerplate generates no candidates, and a text with enough unique shingles is not
assigned to any neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.execution import materialize, register_package_by_value
from stationcast.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
    sums,
    iter_text_slices,
)
from stationcast.llm.blocks import BLOCK_SCHEMA, reduce_blocks, partition_into_blocks
from stationcast.llm.words import shingle_sets
from stationcast.operators.joins import lookup_join

SHINGLES_PER_SHARD = 1_000_000

# These columns together form a 128-bit digest of a shingle set.
DIGEST_COLUMNS = ["digest_a", "digest_b"]

# A shingle is hot if it occurs in at least this many texts of one slice. The most frequent are
# counted in the first scan and broadcast. All others are counted by shuffling every occurrence.
HOT_SHINGLE_MIN_TEXTS = 8
MAX_HOT_SHINGLES = 500_000

# Shuffled shingle hashes are truncated to the bit length of the total count plus this many bits.
# Collisions may add false positive candidates, but never cause false negatives.
_SPARE_BITS = 8
_MAX_BITS = 56

_STATS_COLUMNS = ["key", "size", *DIGEST_COLUMNS, "shingle", "texts"]


@dataclass(frozen=True)
class ShingleSetStats:
    """Shingle set statistics from a single scan of a table with `key` and `text` columns.

    `by_key` holds each text's `size` and `DIGEST_COLUMNS`. `distinct` holds the same for each
    distinct non-empty set, with its smallest `key`. `hot` holds the hot shingles and their
    approximate document frequency (`texts`).
    """

    by_key: DataFrame
    distinct: DataFrame
    hot: pa.Table
    total: int


def compute_shingle_stats(texts: DataFrame, words: int) -> ShingleSetStats:
    """Compute shingle set statistics with `words` words per shingle. Keys must be unique."""
    arrow_schema = pa.schema([(name, pa.int64()) for name in _STATS_COLUMNS])

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                shingles, sizes = shingle_sets(text_slice, words)
                offsets = lengths_to_offsets(sizes)
                digests = (
                    sums(hashes, offsets).view(np.int64)
                    for hashes in (shingles, mix64(shingles))
                )
                set_stats = {
                    "key": batch["key"][row_slice],
                    "size": sizes,
                    **dict(zip(DIGEST_COLUMNS, digests)),
                }
                values, counts = np.unique(shingles.view(np.int64), return_counts=True)
                is_hot = counts >= HOT_SHINGLE_MIN_TEXTS
                hot_counts = {"shingle": values[is_hot], "texts": counts[is_hot]}
                tables = [
                    arrow_schema.empty_table(),
                    pa.table(set_stats),
                    pa.table(hot_counts),
                ]
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    register_package_by_value()
    schema = ", ".join(f"{name} long" for name in _STATS_COLUMNS)
    stats_df = materialize(
        texts.select("key", "text").mapInArrow(compute_partition_stats, schema)
    )
    by_key = stats_df.filter("key IS NOT NULL").select("key", "size", *DIGEST_COLUMNS)
    distinct_sets = (
        by_key.filter("size > 0")
        .groupBy("size", *DIGEST_COLUMNS)
        .agg(F.min("key").alias("key"))
    )
    hot_df = (
        stats_df.filter("key IS NULL")
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
    )
    top_shingles = (
        hot_df.orderBy(F.desc("texts"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    )
    total_shingles = by_key.agg(F.sum("size")).first()[0] or 0
    return ShingleSetStats(
        by_key,
        materialize(distinct_sets),
        top_shingles.sort_by("shingle"),
        total_shingles,
    )


def find_neighbourhoods(
    texts: DataFrame,
    stats: ShingleSetStats,
    words: int,
    threshold: Fraction,
    shingles_per_shard: int,
) -> DataFrame:
    """Return each neighbourhood's `anchor` with the `key` and `size` of its distinct sets.

    Sets that share a prefix shingle are grouped under their smallest key, so near-duplicates, which
    share many such shingles, still appear together in only one or two neighbourhoods.
    """
    shards = 1 + stats.total // shingles_per_shard
    bits = min(stats.total.bit_length() + _SPARE_BITS, _MAX_BITS)
    partition_fn = partial(_partition_shingles, stats.hot, words, bits, shards)
    shingle_blocks = texts.select("key", "text").mapInArrow(partition_fn, BLOCK_SCHEMA)
    shared_shingles = reduce_blocks(
        shingle_blocks, partial(_emit_shared_shingles, shards), BLOCK_SCHEMA
    )
    sizes = stats.distinct.select("key", "size").coalesce(shards)
    prefixes = reduce_blocks(
        shared_shingles.union(
            sizes.mapInArrow(partial(_partition_set_sizes, shards), BLOCK_SCHEMA)
        ),
        partial(_shared_prefixes, threshold),
        "shingle long, key long, size long, is_early boolean",
    )
    prefixes = materialize(prefixes)

    key_ranges = prefixes.groupBy("shingle").agg(
        F.min("key").alias("anchor"),
        F.max("key").alias("last"),
        F.max("is_early").alias("any_early"),
    )
    anchors = key_ranges.filter("anchor < last AND any_early").select(
        "shingle", "anchor"
    )
    return (
        lookup_join(prefixes, anchors, ["shingle"])
        .select("anchor", "key", "size")
        .distinct()
    )


def _rank(doc_freqs: np.ndarray) -> np.ndarray:
    """Map document frequencies to one-byte, log-scaled sort ranks. A frequency of 1 maps to 0."""
    return (4 * np.log2(doc_freqs)).astype(np.uint8)


def _partition_shingles(
    hot: pa.Table, words: int, bits: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition (key, shingle, rank) rows by shingle, salting hot ones as their rank is known."""
    hot_shingles = np.append(hot["shingle"].to_numpy(), np.iinfo(np.int64).max)
    hot_ranks = _rank(np.append(hot["texts"].to_numpy(), 1))
    for batch in batches:
        for row_slice, text_slice in iter_text_slices(batch["text"]):
            keys = batch["key"][row_slice].to_numpy()
            shingles, sizes = shingle_sets(text_slice.take(np.argsort(keys)), words)
            keys = np.repeat(np.sort(keys), sizes)
            hot_idx = np.searchsorted(hot_shingles, shingles.view(np.int64))
            ranks = hot_ranks[hot_idx] * (
                hot_shingles[hot_idx] == shingles.view(np.int64)
            )
            shingles >>= np.uint64(64 - bits)
            partition_keys = shingles + (keys * ranks).view(np.uint64)
            yield partition_into_blocks(partition_keys, shards, [keys, shingles, ranks])


def _emit_shared_shingles(
    shards: int, _: int, blocks: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Count a shard's shingles and repartition those found in multiple texts by text key."""
    rows = np.hstack(list(blocks))
    keys, shingles, ranks = rows
    unranked_idx = np.flatnonzero(ranks == 0)
    _, shingle_idx, doc_freqs = np.unique(
        shingles[unranked_idx], return_inverse=True, return_counts=True
    )
    ranks[unranked_idx] = _rank(doc_freqs)[shingle_idx]
    shared_idx = np.flatnonzero(ranks)
    rows = rows[:, shared_idx[np.argsort(keys[shared_idx])]]
    yield partition_into_blocks(mix64(rows[0]), shards, rows)


def _partition_set_sizes(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition distinct set sizes by key as rank-0 rows, which sort before the set's shingles."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        sizes = batch["size"].to_numpy()
        yield partition_into_blocks(
            mix64(keys), shards, [keys, sizes, np.zeros_like(keys)]
        )


def _shared_prefixes(
    threshold: Fraction, _: int, blocks: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct set's prefix shingles, excluding those that occur in only one text.

    `is_early` flags the shorter indexing prefix. The first shingle shared by two similar sets always
    falls within the smaller set's indexing prefix.
    """
    rows = np.hstack(list(blocks))
    order = np.lexsort((rows[2] << np.uint64(_MAX_BITS) | rows[1], rows[0]))
    keys, shingles, ranks = (row[order].view(np.int64) for row in rows)
    starts, lengths = runs(keys)
    has_size = ranks[starts] == 0
    starts = starts[has_size]
    shared_counts = lengths[has_size] - 1

    row_idx = concat_ranges(starts + 1, shared_counts)
    set_idx = segment_ids(shared_counts)
    set_sizes = shingles[starts][set_idx]
    suffix_lengths = (starts + shared_counts + 1)[set_idx] - row_idx
    numerator = threshold.numerator
    denominator = threshold.denominator
    columns = {
        "shingle": shingles[row_idx],
        "key": keys[row_idx],
        "size": set_sizes,
        "is_early": suffix_lengths * (denominator + numerator)
        >= 2 * numerator * set_sizes,
    }
    yield pa.record_batch(columns).filter(
        suffix_lengths * denominator >= numerator * set_sizes
    )
