"""Helpers for building large expressions as SQL strings.

Every Column operation is a call into the JVM. An expression with hundreds of nodes takes seconds
to build through the Column API, but only milliseconds as a single SQL string.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark analyses sums recursively, so chaining a few hundred terms causes a stack overflow.
_MAX_CHAIN_TERMS = 64


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """Format the value as an exact SQL double literal. A bare `0.1` would parse as a decimal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def constant(value: object, data_type: str) -> Column:
    """Build a large nested constant that folds to one literal; `lit` creates one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sum_sql(terms: Iterable[str]) -> str:
    """Return SQL that sums the terms left to right within parenthesised groups of up to 64."""
    partial_sums = (
        f"({' + '.join(batch)})" for batch in itertools.batched(terms, _MAX_CHAIN_TERMS)
    )
    return f"({' + '.join(partial_sums)})"


def step_function(
    name: str, bounds: Sequence[float], values: Sequence[float]
) -> Column:
    """Map the column to `values[i]`, where `bounds[i]` is the first bound it does not exceed.

    `bounds` must be ascending. `values` has one extra entry for inputs above the last bound.
    """

    def build_binary_search(low: int, high: int) -> str:
        if low == high:
            return double_sql(values[low])
        mid = (low + high) // 2
        branches = (
            f"{build_binary_search(low, mid)}, {build_binary_search(mid + 1, high)}"
        )
        return f"if({quoted(name)} <= {double_sql(bounds[mid])}, {branches})"

    return F.expr(build_binary_search(0, len(bounds)))
