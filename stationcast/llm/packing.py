"""Pack documents into training sequences with few splits and little padding.

The whole corpus is treated as one bin-packing problem. Spark builds a histogram of piece lengths,
`bin_plan` packs it, and Spark places each piece by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import materialize
from stationcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    iter_text_slices,
)
from stationcast.llm.bin_plan import BinPattern, plan_bins
from stationcast.llm.chunks import ChunkEncoder
from stationcast.llm.frames import (
    pack_passthrough_columns,
    cache_per_worker,
    unpack_passthrough_columns,
)
from stationcast.llm.word_tokenizer import WordTokenizer
from stationcast.operators.ranking import with_row_numbers
from stationcast.sources.tables import create_typed_df

SEQUENCE_LENGTH = 2048

_PIECE_FIELDS = "piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "length long, first_rank long, end_rank long, copies long, first_sequence long, "
    "first_offset long"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split only documents over `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`
    (token IDs as little-endian uint32). A null or empty text produces only `eos_id`. Each row is
    split independently, even if its `doc_id` is null or duplicated.

    `tokenizer_path` must point to a `tokenizers` library file whose tokens never span a word and
    the whitespace after it. Byte-level and word-level BPE both meet this requirement.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: ChunkEncoder(WordTokenizer(tokenizer_json).encode)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                token_ids, offsets = get_encoder().encode(text_slice)
                token_ids = np.insert(token_ids, offsets[1:], eos_id)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                row_idx = segment_ids(piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                piece_lengths = np.minimum(
                    doc_lengths[row_idx] - piece_idx * capacity, capacity
                )
                packed_ids = binary_array(
                    token_ids.astype("<u4"), lengths_to_offsets(piece_lengths)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(row_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": piece_lengths,
                        "ids": packed_ids.cast(pa.binary()),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(tokenize_partition, f"doc_id long, {_PIECE_FIELDS}")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack rows by `length`, adding contiguous, 0-based `sequence_id` and `offset` columns.

    Pieces of equal length are placed in `doc_id`, `piece` order, and duplicate rows are placed
    separately. Raises `ValueError` if a length is null or outside 1 to `capacity`. Other columns
    pass through, unless an output column of the same name overwrites them.
    """
    key_columns = {name: F.col(name) for name in ("length", "doc_id", "piece")}
    keyed_df = materialize(
        pack_passthrough_columns(
            pieces, **key_columns, row=F.monotonically_increasing_id()
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    placements = _build_placements(
        pieces.sparkSession, plan_bins(length_counts, capacity)
    )
    ranked_df = with_row_numbers(
        keyed_df, ["length"], ["doc_id", "piece", "row"], "rank"
    )
    # The plan is safe to broadcast because its size is bounded by the capacity.
    joined_df = ranked_df.join(F.broadcast(placements), "length")
    assigned_df = joined_df.filter("first_rank <= rank AND rank < end_rank")
    output_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) DIV copies"),
        "offset": F.expr("first_offset + (rank - first_rank) % copies * length"),
    }
    return unpack_passthrough_columns(
        assigned_df.withColumns(output_columns), *output_columns
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, token `ids`, `doc_ids` and their `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return grouped_df.select(
        "sequence_id",
        "length",
        F.unhex(
            F.array_join(F.transform("pieces.ids", lambda ids: F.hex(ids)), "")
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_placements(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Return the 1-based rank range, first sequence and offset for each length in each pattern."""
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for contents, num_bins in patterns:
        offset = 0
        for length, copies in contents:
            first_rank = assigned_counts[length] + 1
            placements.append(
                (
                    length,
                    first_rank,
                    first_rank + copies * num_bins,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += copies * num_bins
            offset += copies * length
        sequence_id += num_bins
    return create_typed_df(spark, placements, _PLACEMENT_SCHEMA)
