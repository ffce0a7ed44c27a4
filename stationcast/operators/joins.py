"""Broadcast and salted lookup joins for large tables with potentially skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from stationcast.execution import materialize, get_target_parallelism

# About 50 MB in memory for a lookup table with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

# Minimum fraction of rows for a key to count as hot, which allows at most 500 hot keys.
HOT_KEY_SHARE = 0.002


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join `rows` to a `lookup` that has one narrow row per key.

    The lookup is materialized and counted unless `lookup_rows` gives an upper bound on its size.
    Small lookups are broadcast to avoid shuffling `rows`; larger ones fall back to `salted_join`.
    """
    if lookup_rows is None:
        lookup = materialize(lookup)
        lookup_rows = lookup.count()
    if lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, how, keys_from)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys (including null) to spread their rows across all tasks.

    Hot keys are detected in one pass over the key columns, and only their lookup rows are replicated.
    If `rows` is expensive to compute, set `keys_from` to scan a cheaper table with the same keys.
    """
    key_hash = F.xxhash64(*key)
    hashes = (rows if keys_from is None else keys_from).select(key_hash.alias("hash"))
    hot_hashes = hashes.freqItems(["hash"], HOT_KEY_SHARE).first()[0]
    num_salts = F.when(
        key_hash.isin(hot_hashes), get_target_parallelism(rows.sparkSession)
    ).otherwise(1)
    hash_columns = (
        _quote_identifier(field.name)
        for field in rows.schema
        if _is_hashable(field.dataType)
    )
    # The partition id spreads even exact duplicates and, unlike a random salt, is stable on retry.
    salted = rows.withColumn(
        "salt", F.pmod(F.hash(F.spark_partition_id(), *hash_columns), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join, or Spark would broadcast the lookup if it underestimated its size.
    return salted.join(replicated_lookup.hint("merge"), [*key, "salt"], how).drop(
        "salt"
    )


def _is_hashable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_hashable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
