"""Random draws that are hashes of a row's key.

`rand` and `randomSplit` depend on how rows happen to be partitioned. A hash gives the same draw
after a repartition, a retried task or a rerun. Each use names its `purpose`, which makes draws for
different purposes independent of one another.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.values import ColumnOrName, as_column

_FRACTION_BITS = 52

# A Poisson count of mean 1 exceeds this once in 16 billion draws.
_MAX_POISSON_COUNT = 12


def seeded_digest(purpose: str, seed: int, keys: Sequence[ColumnOrName]) -> Column:
    """The hex MD5 of `purpose:seed:key`, which any other tool can reproduce."""
    parts = (as_column(key).cast("string") for key in keys)
    return F.md5(F.concat_ws(":", F.lit(f"{purpose}:{seed}"), *parts))


def seeded_bucket(
    purpose: str, seed: int, keys: Sequence[ColumnOrName], buckets: int
) -> Column:
    """The first eight digits of `seeded_digest` as a number, modulo `buckets`."""
    leading = F.substring(seeded_digest(purpose, seed, keys), 1, 8)
    return (F.conv(leading, 16, 10).cast("bigint") % buckets).cast("int")


def uniform(purpose: str, seed: int, keys: Sequence[ColumnOrName]) -> Column:
    """A uniform draw strictly between 0 and 1."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys), 64 - _FRACTION_BITS
    )
    return (bits + 0.5) / 2.0**_FRACTION_BITS


def standard_normal(purpose: str, seed: int, keys: Sequence[ColumnOrName]) -> Column:
    """A normal draw of mean 0 and deviation 1, by the Box-Muller transform."""
    radius = F.sqrt(2 * unit_exponential(f"{purpose}:radius", seed, keys))
    return radius * F.cos(math.tau * uniform(f"{purpose}:angle", seed, keys))


def unit_exponential(purpose: str, seed: int, keys: Sequence[ColumnOrName]) -> Column:
    """An exponential draw of mean 1."""
    return -F.log(uniform(purpose, seed, keys))


def unit_poisson(purpose: str, seed: int, keys: Sequence[ColumnOrName]) -> Column:
    """A Poisson count of mean 1: the number of cumulative probabilities that a uniform passes."""
    draw = uniform(purpose, seed, keys)
    masses = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    return sum((draw > passed).cast("int") for passed in itertools.accumulate(masses))
