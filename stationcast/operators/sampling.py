"""Deterministic samples, splits and folds based on key hashes, independent of partitioning."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import materialize
from stationcast.functions.draws import seeded_bucket, seeded_digest
from stationcast.operators.ranking import with_row_numbers
from stationcast.schema import SEED

SAMPLE_CAP = 10_000
SPLIT_WEIGHTS = (0.8, 0.2)

# Larger samples are filtered by distributed row numbers, because `limit` ends in a single task.
MAX_SINGLE_TASK_SAMPLE = 1_000_000

_SPLIT_BUCKETS = 100
_DIGEST_DIGITS = 32


def cap_sample(
    df: DataFrame, keys: Sequence[str], n: int = SAMPLE_CAP, seed: int = SEED
) -> DataFrame:
    """Sample exactly `n` rows by smallest seeded digest, or return all rows if there are at most `n`.

    For a given seed, a smaller sample is a subset of every larger one.
    """
    row_count = df.count()
    if row_count <= n:
        return df
    hashed = df.withColumn("digest", seeded_digest("sample", seed, keys))
    candidates = _prefilter_by_digest(hashed, row_count, n)
    order_cols = ["digest", *keys]
    if n <= MAX_SINGLE_TASK_SAMPLE:
        return candidates.orderBy(*order_cols).limit(n).drop("digest")
    numbered = with_row_numbers(candidates, [], order_cols, "draw_no")
    return numbered.filter(F.col("draw_no") <= n).drop("digest", "draw_no")


def _prefilter_by_digest(hashed: DataFrame, rows: int, n: int) -> DataFrame:
    """Filter by a digest threshold that keeps at least `n` rows, and usually not many more.

    A top-n over the full table would shuffle `n` rows from every partition to one task. Digests are
    uniformly distributed, so a threshold six standard deviations above the expected n-th digest
    almost always keeps enough rows. If the count falls short, retry with a higher threshold.
    """
    fraction = (n + 6 * math.sqrt(n) + 10) / rows
    while fraction < 1:
        threshold = f"{int(fraction * 16**_DIGEST_DIGITS):0{_DIGEST_DIGITS}x}"
        candidates = materialize(hashed.filter(F.col("digest") < threshold))
        if candidates.count() >= n:
            return candidates
        fraction *= 4
    return hashed


def split_index(
    keys: Sequence[str], weights: Sequence[float] = SPLIT_WEIGHTS, seed: int = SEED
) -> Column:
    """Return each row's split index. Split boundaries are rounded to the nearest percent."""
    bucket = seeded_bucket("split", seed, keys, _SPLIT_BUCKETS)
    bounds = (
        round(_SPLIT_BUCKETS * cum_weight / sum(weights))
        for cum_weight in itertools.accumulate(weights)
    )
    return sum(
        ((bucket >= bound).cast("int") for bound in bounds if bound < _SPLIT_BUCKETS),
        F.lit(0),
    )


def is_held_out(keys: Sequence[str], seed: int = SEED) -> Column:
    """Return whether a row is in the test set of the default 80/20 split."""
    return split_index(keys, SPLIT_WEIGHTS, seed) == 1


def train_test_split(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> list[DataFrame]:
    """Split all rows of `df` into disjoint subsets, sized roughly in proportion to `weights`.

    Without `keys`, use Spark's `randomSplit`, which is reproducible only for the same partitioning.
    """
    if not keys:
        return df.randomSplit([float(weight) for weight in weights], seed)
    assigned_split = split_index(keys, weights, seed)
    return [df.filter(assigned_split == index) for index in range(len(weights))]


def fold_index(keys: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Return each row's zero-based cross-validation fold index."""
    return seeded_bucket("fold", seed, keys, num_folds)
