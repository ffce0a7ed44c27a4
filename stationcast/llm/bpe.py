"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning that encoding the pair's bytes in isolation yields the same two tokens. Of
all tokens that are a suffix of a given prefix, exactly one is therefore compatible with the last
token of the preceding bytes. The *prefix table* stores that token for each byte position, and
backtracking from the end yields the encoding. An entry never depends on later bytes in its piece,
so appending text extends the table, and an edit is re-encoded only from the change to the next
word.

Null text is treated as empty and produces no tokens. Each row is encoded independently and in
full, including duplicates. Other columns pass through, and output columns overwrite existing
columns with the same name.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    list_view,
    iter_weighted_slices,
)
from stationcast.llm.chunks import ChunkEncoder, chunk_starts
from stationcast.llm.frames import map_texts, cache_per_worker, with_struct_fields

# Pre-tokenization pattern. Each match is a piece that is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]

_MAX_CACHED_PAIRS = 500_000
_DECODE_BATCH_SIZE = 2 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file with one base64-encoded token and its rank (token ID) per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some single bytes have no rank")
    return ranks


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize `text` into an `ids` column. Special token strings are treated as plain text."""
    get_encoder = cache_per_worker(docs.sparkSession, partial(_build_encoder, ranks))
    ids = map_texts(
        "text", lambda texts: list_array(*get_encoder().encode(texts)), "array<int>"
    )
    return docs.withColumn("ids", ids)


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `ids` into a binary `decoded` column.

    A null array decodes to empty bytes. An unknown token ID raises an error.
    """
    get_decode_table = cache_per_worker(
        encoded_df.sparkSession, partial(_build_decode_table, ranks)
    )

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(get_decode_table(), id_lists)

    return encoded_df.withColumn("decoded", decode_batch("ids"))


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Apply `encode` followed by `decode`, using one Python worker instead of two."""
    get_encoder = cache_per_worker(docs.sparkSession, partial(_build_encoder, ranks))
    get_decode_table = cache_per_worker(
        docs.sparkSession, partial(_build_decode_table, ranks)
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = list_array(*get_encoder().encode(texts))
        return pa.StructArray.from_arrays(
            [ids, _decode_ids(get_decode_table(), ids)], ["ids", "decoded"]
        )

    result = map_texts("text", encode_and_decode, "ids array<int>, decoded binary")
    return with_struct_fields(docs, result)


def with_prefix_tables(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add `ids` and the prefix table `last_tokens`, to be stored for `append` and `replace`."""
    null_col = F.lit(None)
    return _apply_edit(
        docs, ranks, F.lit(""), null_col, null_col, null_col, F.col("text")
    )


def append(df: DataFrame, ranks: Ranks, suffix_col: str) -> DataFrame:
    """Append `suffix_col` to `text` and update `last_tokens` and `ids`."""
    stored_cols = (F.col("text"), F.col("last_tokens"))
    end_of_text = F.lit(None)
    return _apply_edit(
        df, ranks, *stored_cols, end_of_text, end_of_text, F.col(suffix_col)
    )


def replace(
    df: DataFrame, ranks: Ranks, start_col: str, stop_col: str, replacement_col: str
) -> DataFrame:
    """Replace `text[start_col:stop_col]` with `replacement_col` and update `last_tokens` and `ids`.

    The three arguments are column names. Positions are zero-based character offsets, and null
    means the end of the text.
    """
    return _apply_edit(
        df,
        ranks,
        *map(F.col, ("text", "last_tokens", start_col, stop_col, replacement_col)),
    )


def _build_encoder(ranks: Ranks) -> ChunkEncoder:
    return ChunkEncoder(PrefixCoder(ranks).encode_sorted)


def _build_decode_table(ranks: Ranks) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )


def _decode_ids(decode_table: pa.Array, id_lists: pa.Array) -> pa.Array:
    batches = [pa.array([], pa.large_binary())]
    for rows in iter_weighted_slices(
        np.diff(list_view(id_lists)[1]), _DECODE_BATCH_SIZE
    ):
        token_bytes = decode_table.take(id_lists[rows].flatten())
        if token_bytes.null_count:
            raise ValueError("An id is null or not in the vocabulary")
        data, token_offsets = byte_view(token_bytes)
        batches.append(binary_array(data, token_offsets[list_view(id_lists[rows])[1]]))
    return pa.concat_arrays(batches).cast(pa.binary())


def _apply_edit(df: DataFrame, ranks: Ranks, *input_cols: Column) -> DataFrame:
    get_coder = cache_per_worker(df.sparkSession, partial(PrefixCoder, ranks))

    @F.arrow_udf("text string, last_tokens array<int>, ids array<int>")
    def edit_batch(*columns: pa.Array) -> pa.Array:
        texts, tables, id_lists = [], [], []
        for row in zip(*columns):
            text, table, start, stop, replacement = (value.as_py() for value in row)
            text = text or ""
            start = len(text[:start].encode())
            stop = max(start, len(text[:stop].encode()))
            data, table = get_coder().splice(
                text.encode(), table or [], start, stop, (replacement or "").encode()
            )
            texts.append(data)
            tables.append(np.array(table, np.int32))
            id_lists.append(np.array(get_coder().read_back(table), np.int32))
        list_arrays = (
            pa.array(values, pa.list_(pa.int32())) for values in (tables, id_lists)
        )
        fields = [pa.array(texts, pa.string()), *list_arrays]
        return pa.StructArray.from_arrays(fields, ["text", "last_tokens", "ids"])

    dtypes = ("string", "array<int>", "long", "long", "string")
    return with_struct_fields(
        df,
        edit_batch(*(column.cast(dtype) for column, dtype in zip(input_cols, dtypes))),
    )


class PrefixCoder:
    """Builds, extends and reads prefix tables for a single vocabulary."""

    def __init__(self, ranks: Ranks) -> None:
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._longest = max(self._lengths.values())
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._remembered: dict[int, bool] = {}
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            self._recover_merge(token, ranks)

        # Map each token prefix to the tokens that are suffixes of it, longest first.
        token_info = {token: (rank, len(token)) for token, rank in ranks.items()}
        prefixes = {token[:end] for token in ranks for end in range(1, len(token) + 1)}
        self._endings = {
            prefix: tuple(
                token_info[prefix[i:]]
                for i in range(len(prefix))
                if prefix[i:] in token_info
            )
            for prefix in prefixes
        }

    def extend(self, piece: bytes, table: list[int]) -> list[int]:
        """Extend `table`, which covers a prefix of `piece`, in place to cover the whole piece."""
        get_suffixes = self._endings.get
        get_cached = self._remembered.get
        start = max(0, len(table) + 1 - self._longest)
        for end in range(len(table) + 1, len(piece) + 1):
            while (suffixes := get_suffixes(piece[start:end])) is None:
                start += 1
            for token, length in suffixes:
                if length == end:
                    break
                prev_token = table[-length]
                is_compatible = get_cached(prev_token << 32 | token)
                if is_compatible or (
                    is_compatible is None and self._remember(prev_token, token)
                ):
                    break
            table.append(token)
        return table

    def read_back(self, table: list[int]) -> list[int]:
        """Backtrack through a prefix table to recover the token IDs."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= self._lengths[ids[-1]]
        return ids[::-1]

    def encode_sorted(self, texts: list[bytes]) -> list[list[int]]:
        """Encode texts in order, reusing entries for the prefix shared with the previous text."""
        encoded, prev_piece, table = [], b"", []
        for text in texts:
            first_piece, *remaining_pieces = self._pieces(text)
            common_prefix_len = 0
            for prev_byte, byte in zip(prev_piece, first_piece):
                if prev_byte != byte:
                    break
                common_prefix_len += 1
            prev_piece = first_piece
            table = self.extend(first_piece, table[:common_prefix_len])
            ids = self.read_back(table)
            for piece in remaining_pieces:
                ids += self.read_back(self.extend(piece, []))
            encoded.append(ids)
        return encoded

    def splice(
        self, text: bytes, table: list[int], start: int, stop: int, replacement: bytes
    ) -> tuple[bytes, list[int]]:
        """Replace `text[start:stop]` with `replacement` and return the new text and its table."""
        if len(table) != len(text):
            raise ValueError("The prefix table does not belong to this text")
        boundaries = np.flatnonzero(chunk_starts(np.frombuffer(text, np.uint8)))
        left = int(boundaries[boundaries + 1 < start].max(initial=0))
        right = int(boundaries[boundaries >= stop].min(initial=len(text)))
        old_ends = {
            pos: pos + len(piece) for pos, piece in self._placed(text[left:right], left)
        }

        new_entries = []
        for pos, piece in self._placed(
            text[left:start] + replacement + text[stop:right], left
        ):
            reusable_end = min(start, old_ends.get(pos, pos), pos + len(piece))
            new_entries += self.extend(piece, table[pos:reusable_end])
        return (
            text[:start] + replacement + text[stop:],
            table[:left] + new_entries + table[right:],
        )

    def _pieces(self, text: bytes) -> list[bytes]:
        matches = self._pattern.findall(text.decode(errors="surrogateescape"))
        if len(matches) == 1:
            return [text]
        return [match.encode(errors="surrogateescape") for match in matches]

    def _placed(self, text: bytes, pos: int) -> Iterator[tuple[int, bytes]]:
        for piece in self._pieces(text):
            yield pos, piece
            pos += len(piece)

    def _recover_merge(self, token: bytes, ranks: Ranks) -> None:
        """Infer the merge that produces `token`, since ranks do not include merge rules.

        It is the unique split of the token that remains after applying all earlier merges.
        """
        rank = ranks[token]
        for split in range(1, len(token)):
            pair = ranks.get(token[:split], rank), ranks.get(token[split:], rank)
            is_known = (
                self._lengths[part] == 1 or part in self._halves for part in pair
            )
            if all(is_known) and self._compatible(*pair):
                self._halves[rank], self._merged[pair] = pair, rank
                return
        raise ValueError(f"No merge of earlier tokens gives {token!r}")

    def _remember(self, left: int, right: int) -> bool:
        if len(self._remembered) >= _MAX_CACHED_PAIRS:
            self._remembered.clear()
        is_compatible = self._remembered[left << 32 | right] = self._compatible(
            left, right
        )
        return is_compatible

    def _compatible(self, left: int, right: int) -> bool:
        """Check that no earlier merge crosses the boundary between two tokens.

        Undoes both tokens' merges in reverse order, testing the boundary pair at each step.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins the tie.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False
