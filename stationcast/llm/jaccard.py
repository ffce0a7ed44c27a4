"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Documents with identical shingle sets are deduplicated before the join. The sets are grouped into
`neighbourhoods`, which are packed into *tiles* of bounded size, and a `signature_tree` finds all
links (similar pairs) in each tile. A neighbourhood too large for one tile is split into blocks,
and each tile is then a pair of blocks.

A text that is null or has no words has an empty set and no links. Texts are not truncated, and
shingles are compared by 64-bit hashes. `doc_id` may be null or duplicated, in which case rows are
keyed by both id and text. Empty input produces an empty result.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import materialize
from stationcast.llm.arrays import as_bytes
from stationcast.llm.components import connected_components, local_connected_components
from stationcast.llm.frames import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from stationcast.llm.neighbourhoods import (
    DIGEST_COLUMNS,
    SHINGLES_PER_SHARD,
    find_neighbourhoods,
    compute_shingle_stats,
)
from stationcast.llm.signature_tree import find_similar_sets
from stationcast.llm.words import shingle_sets
from stationcast.operators.joins import lookup_join, salted_join

SHINGLES_PER_BLOCK = 250_000

# Minimum weight of a set, in shingles. Bounds the number of sets, and therefore pairs, per tile.
_MIN_WEIGHT = 250


class JaccardJoin:
    """Self-join that links documents with a Jaccard similarity of at least `threshold`.

    `words` is the shingle length. `docs` is scanned several times, so materialize it first if it
    is expensive to compute.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        block_shingles: int = SHINGLES_PER_BLOCK,
        shard_shingles: int = SHINGLES_PER_SHARD,
    ) -> None:
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        if words < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "words must be at least 1, and threshold above 0 and at most 1"
            )
        self._words = words
        self._block_shingles = block_shingles

        # Prefer unique ids as the join key: they take far fewer shuffle bytes than hashes.
        n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
        key = (
            F.col("doc_id").cast("long")
            if n_ids == n_rows
            else F.xxhash64("doc_id", "text")
        )
        self._rows = pack_passthrough_columns(
            docs, key=key, doc_id=F.col("doc_id"), text=F.col("text")
        )
        self._texts = (
            self._rows
            if n_ids == n_rows
            else materialize(self._rows.dropDuplicates(["key"]))
        )

        self._census = compute_shingle_stats(self._texts, words)
        members = find_neighbourhoods(
            self._texts, self._census, words, self._threshold, shard_shingles
        )
        weight = F.greatest("size", F.lit(_MIN_WEIGHT))
        members = materialize(members.withColumn("weight", weight))
        # Tiles only need the candidate texts, so materialize them to join the corpus just once.
        texts = self._texts.select("key", "text")
        keys = members.select("key").distinct()
        self._candidates = materialize(lookup_join(texts, keys, ["key"]))

        is_large = (F.sum("weight") > block_shingles).alias("is_large")
        members = lookup_join(
            members, members.groupBy("anchor").agg(is_large), ["anchor"]
        )
        self._small = members.filter("NOT is_large")
        self._large = members.filter("is_large")
        self._small_weight, self._any_large = members.agg(
            F.sum(F.when(~F.col("is_large"), F.col("weight"))), F.max("is_large")
        ).first()

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the smallest reachable id) per row.

        Pairs already known to be connected are skipped, so the cost of a near-duplicate cluster
        is linear in its size.
        """
        return self._for_each_row(
            self._labels, F.col("first.doc_id").alias("component_id")
        )

    def keep_one_of_each(self) -> DataFrame:
        """Deduplicate `docs`, keeping a single row with the smallest id in each component."""
        duplicates = self._labels.filter("key != first.key").select(
            "key", F.lit(True).alias("goes")
        )
        flagged = lookup_join(
            self._texts.select("key", PASSTHROUGH_COLUMN), duplicates, ["key"], "left"
        )
        return unpack_passthrough_columns(flagged.filter("goes IS NULL"))

    def membership(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `set_id` (null for the empty set) per row.

        If ids are unique, `set_id` is the smallest `doc_id` with the same shingle set.
        """
        sets = self._census.distinct.select(
            *DIGEST_COLUMNS, F.col("key").alias("set_id")
        )
        return self._for_each_row(self._for_each_text(sets), F.col("set_id"))

    def links(self) -> DataFrame:
        """Return all links between distinct sets as `set_a` < `set_b` with their `similarity`."""
        unsettled = self._large.withColumn("is_settled", F.lit(False))
        tiles = self._packed_tiles().unionByName(self._block_pair_tiles(unsettled))
        similar_pairs = self._join_tiles(tiles, all_links=True)
        return similar_pairs.toDF("set_a", "set_b", "similarity").distinct()

    def link_counts(self) -> DataFrame:
        """Return `membership` plus `n_links`, the number of other rows linked to each row."""
        members = materialize(self.membership())
        set_counts = (
            members.dropna(subset="set_id")
            .groupBy("set_id")
            .agg(F.count("*").alias("copies"))
        )
        symmetric_links = self.links().selectExpr(
            "stack(2, set_a, set_b, set_b, set_a) AS (own, set_id)"
        )
        neighbour_counts = salted_join(
            materialize(symmetric_links), set_counts, ["set_id"]
        ).select("own", "copies")
        partial_counts = set_counts.withColumn("copies", F.col("copies") - 1).union(
            neighbour_counts
        )
        link_totals = partial_counts.groupBy("set_id").agg(
            F.sum("copies").alias("n_links")
        )
        with_counts = salted_join(members, link_totals, ["set_id"], "left").fillna(
            0, ["n_links"]
        )
        return with_counts.select(*members.columns, "n_links")

    def _for_each_text(self, by_digest: DataFrame) -> DataFrame:
        """Join each text's `key` and `size` to the per-set columns in `by_digest`."""
        return salted_join(self._census.by_key, by_digest, DIGEST_COLUMNS, "left").drop(
            *DIGEST_COLUMNS
        )

    def _for_each_row(self, by_key: DataFrame, result_col: Column) -> DataFrame:
        """Map per-text results back to input rows as `doc_id`, `n_shingles` and `result_col`."""
        if self._texts is self._rows:
            rows = by_key.withColumnRenamed("key", "doc_id")
        else:
            rows = salted_join(self._rows.select("key", "doc_id"), by_key, ["key"])
        return rows.select("doc_id", F.col("size").alias("n_shingles"), result_col)

    @cached_property
    def _labels(self) -> DataFrame:
        """Each text's `key`, `size` and `first` (id and key of its component's representative)."""
        sets = self._census.distinct.select(*DIGEST_COLUMNS, F.col("key").alias("node"))
        labels = self._for_each_text(
            sets.join(self._roots().hint("merge"), "node", "left")
        )
        labels = labels.select(
            "key", "size", F.coalesce("root", "node", "key").alias("root")
        )
        if self._texts is self._rows:
            return labels.withColumn(
                "first", F.expr("struct(root AS doc_id, root AS key)")
            )
        labels = materialize(
            labels.join(self._texts.select("key", "doc_id").hint("merge"), "key")
        )
        representative = F.min(
            F.struct(F.col("doc_id").isNull(), "doc_id", "key")
        ).alias("first")
        return salted_join(
            labels, labels.groupBy("root").agg(representative), ["root"]
        ).drop("doc_id")

    def _roots(self) -> DataFrame:
        """Compute the connected components of the distinct sets.

        A large neighbourhood is first joined only within blocks, using two partitioning seeds,
        which connects a near-duplicate cluster. Its largest component is then marked `is_settled`,
        and only pairs with at least one set outside that component still need to be compared.
        """
        tiles = self._packed_tiles()
        if not self._any_large:
            return connected_components(self._join_tiles(tiles))
        for seed in range(2):
            blocks = self._in_blocks(self._large, ["anchor"], seed)
            tiles = tiles.unionByName(
                _build_tiles(blocks, F.col("block"), F.col("key"))
            )
        roots = connected_components(self._join_tiles(tiles))

        with_roots = self._large.join(
            roots.toDF("key", "root").hint("merge"), "key", "left"
        )
        with_roots = materialize(
            with_roots.withColumn("root", F.coalesce("root", "key"))
        )
        component_sizes = with_roots.groupBy("anchor", "root").count()
        largest = component_sizes.groupBy("anchor").agg(
            F.max(F.struct("count", "root")).alias("largest")
        )
        flagged = lookup_join(with_roots, largest, ["anchor"])
        flagged = flagged.withColumn(
            "is_settled", F.col("root") == F.col("largest.root")
        )
        if flagged.filter("NOT is_settled").isEmpty():
            return roots
        return connected_components(
            self._join_tiles(self._block_pair_tiles(flagged)).union(roots)
        )

    def _packed_tiles(self) -> DataFrame:
        """Hash-partition the small neighbourhoods into tiles, several per tile."""
        n_tiles = 1 + (self._small_weight or 0) // self._block_shingles
        return _build_tiles(
            self._small, F.pmod(F.xxhash64("anchor"), F.lit(n_tiles)), F.col("key")
        )

    def _in_blocks(
        self, members: DataFrame, group_cols: list[str], seed: int
    ) -> DataFrame:
        """Add a `block` column. Set sizes in a block differ by at most 2x, bounding bitmap size."""
        bucketed = members.withColumn(
            "group", F.xxhash64(*group_cols, F.floor(F.log2("size") + seed / 2))
        )
        n_blocks = F.ceil(F.sum("weight") / self._block_shingles).alias("parts")
        with_counts = lookup_join(
            bucketed, bucketed.groupBy("group").agg(n_blocks), ["group"]
        )
        block_index = F.pmod(F.xxhash64(F.lit(seed), "key"), F.col("parts"))
        return with_counts.withColumn(
            "block", F.xxhash64(F.lit(seed), "group", block_index)
        )

    def _block_pair_tiles(self, members: DataFrame) -> DataFrame:
        """Build a tile for each pair of blocks in a neighbourhood that passes the size filter.

        Pairs in which both blocks are marked `is_settled` are skipped.
        """
        members = self._in_blocks(members, ["anchor", "is_settled"], 0)
        blocks = members.groupBy("anchor", "block", "is_settled").agg(
            F.min("size").alias("least"), F.max("size").alias("most")
        )
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        pairs = (
            blocks.filter("NOT is_settled")
            .alias("a")
            .join(blocks.alias("b"), "anchor")
            .filter("b.is_settled OR a.block <= b.block")
            .filter(
                f"least(a.most, b.most) * {denominator} >= greatest(a.least, b.least) * {numerator}"
            )
            .selectExpr(
                "xxhash64(a.block, b.block) AS pair",
                "a.block = b.block AS is_alone",
                "explode(array_distinct(array(a.block, b.block))) AS block",
            )
        )
        side = F.when(F.col("is_alone"), F.col("key")).otherwise(F.col("block"))
        return _build_tiles(lookup_join(members, pairs, ["block"]), F.col("pair"), side)

    def _join_tiles(self, tiles: DataFrame, all_links: bool = False) -> DataFrame:
        """Run the similarity join within each tile and return links from `a` to `b`.

        With `all_links`, return every link and its similarity. Otherwise return only enough edges
        to preserve the connected components.
        """
        words, threshold = self._words, self._threshold

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by(
                [(name, "ascending") for name in ("anchor", "size", "side", "key")]
            )
            shingles, sizes = shingle_sets(
                as_bytes(tile["text"].combine_chunks()), words
            )
            left, right, overlap, _ = find_similar_sets(
                shingles, sizes, tile["side"].to_numpy(), threshold
            )
            keys = tile["key"].to_numpy()
            a, b = keys[left], keys[right]
            if not all_links:
                return pa.table(local_connected_components(a, b), ["a", "b"])
            similarity = overlap / (sizes[left] + sizes[right] - overlap)
            return pa.table(
                {"a": a.clip(max=b), "b": b.clip(min=a), "similarity": similarity}
            )

        schema = "a long, b long, similarity double" if all_links else "a long, b long"
        texts = lookup_join(self._candidates, tiles, ["key"])
        return texts.groupBy("tile").applyInArrow(join_tile, schema)


def _build_tiles(members: DataFrame, tile: Column, side: Column) -> DataFrame:
    """Assign sets to tiles. Sets in the same `tile` are compared unless they share a `side`."""
    return members.select(
        tile.alias("tile"), side.alias("side"), "anchor", "key", "size"
    )
