"""Test packing against the reference tokenizer, an optimal packer and naive best fit."""

import itertools
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from stationcast.llm import jobs, packing
from stationcast.llm.bin_plan import best_fit_decreasing, fix_dominant_sets, plan_bins
from stationcast.llm.chunks import resolve_tokenizer_path
from stationcast.llm.word_tokenizer import WordTokenizer
from tests.brute_force import to_pandas
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.made_up import read_pandas_table

CAPACITY = 40


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


def reference_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), piece_ids.tobytes()


def expand_bin_patterns(patterns):
    for contents, num_bins in patterns:
        yield from [
            [length for length, count in contents for _ in range(count)]
        ] * num_bins


@cache
def fewest_bins(items, loads=()):
    if not items:
        return len(loads)
    candidates = (
        (*loads[:i], load + items[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    )
    return min(
        fewest_bins(items[1:], tuple(sorted(c)))
        for c in candidates
        if max(c) <= CAPACITY
    )


def assert_contiguous(layout, capacity):
    layout = layout.sort_values(["sequence_id", "offset"])
    end_offsets = layout.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == layout.offset + layout.length
    ).all() and end_offsets.max() <= capacity
    assert layout.sequence_id.unique().tolist() == list(
        range(layout.sequence_id.max() + 1)
    )


@given(st.lists(st.integers(1, CAPACITY) | st.integers(9, 22), max_size=9))
@settings(deadline=None, max_examples=600)
def test_fix_dominant_sets_preserves_optimal_bin_count(items):
    fixed, remaining = fix_dominant_sets(Counter(items), CAPACITY)
    bins = list(expand_bin_patterns(fixed))
    remaining_items = tuple(Counter(remaining).elements())
    assert sorted(itertools.chain(remaining_items, *bins)) == sorted(items)
    assert all(sum(lengths) <= CAPACITY for lengths in bins)
    assert len(bins) + fewest_bins(remaining_items) == fewest_bins(tuple(items))


def test_fix_dominant_sets_handles_sets_of_up_to_three_items():
    fixed, remaining = fix_dominant_sets(Counter([99, 70, 30, 50, 26, 22, 24]), 100)
    assert (
        list(expand_bin_patterns(fixed)) == [[99], [70, 30], [50, 26, 24], [22]]
        and not remaining
    )


@given(st.lists(st.integers(1, CAPACITY) | st.integers(3, 7), max_size=60))
@settings(deadline=None)
def test_histogram_best_fit_matches_naive_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    planned_bins = list(
        expand_bin_patterns(best_fit_decreasing(Counter(items), CAPACITY))
    )
    assert sorted(map(sum, planned_bins)) == sorted(loads)
    assert sorted(itertools.chain(*planned_bins)) == sorted(items)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    counts = {length: 10**10 // (100 + length) for length in range(1, 2049)}
    patterns = plan_bins(counts, 2048)
    total_tokens = sum(length * count for length, count in counts.items())
    assert len(patterns) < 3 * 2048
    assert sum(pattern.bins for pattern in patterns) < 1.001 * total_tokens / 2048


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_plain_word_fast_path_matches_reference_token_ids(name):
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    word_tokenizer = WordTokenizer(reference.to_str())
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(" aÉßЖ.,\n'", repeat=n)
    ]
    texts += [f" x{chr(code_point)}{chr(code_point)}," for code_point in range(0x500)]
    assert word_tokenizer.has_shortcut
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_tokenizer.encode([text.encode() for text in texts]) == expected


def test_fast_path_is_disabled_when_tokenizer_special_cases_plain_words(tokenizer_path):
    with_replace, with_added_token = (
        Tokenizer.from_file(tokenizer_path) for _ in range(2)
    )
    with_replace.normalizer = normalizers.Replace("ab", "x")
    with_added_token.add_tokens(["word"])
    assert not any(
        WordTokenizer(t.to_str()).has_shortcut for t in (with_replace, with_added_token)
    )


def test_edge_case_rows_are_split_packed_and_assembled(spark, tokenizer_path):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    packed_df = packing.pack(
        packing.tokenize_and_split(docs_df, tokenizer_path, 300), 300
    )
    expected = list(reference_pieces(make_edge_case_rows(), tokenizer_path, 300))
    assert_same_rows(packed_df.drop("sequence_id", "offset").collect(), expected)
    layout = to_pandas(packed_df).sort_values("offset")
    assert_contiguous(layout, 300)
    sequences_df = packing.assemble_sequences(packed_df).select("sequence_id", "ids")
    assert dict(sequences_df.collect()) == {
        sequence_id: b"".join(group.ids)
        for sequence_id, group in layout.groupby("sequence_id")
    }


def test_pack_keeps_duplicate_pieces_and_rejects_invalid_lengths(spark):
    pieces_df = spark.range(1000).selectExpr("1 AS doc_id", "0 AS piece", "3 AS length")
    packed_df = packing.pack(with_conflicting_columns(pieces_df), 10)
    assert_contiguous(to_pandas(packed_df), 10)
    assert packed_df.selectExpr("count(*)", "max(sequence_id)").first() == (1000, 333)
    assert_columns_preserved(packed_df, "offset")
    with pytest.raises(ValueError, match="1000 pieces"):
        packing.pack(pieces_df, 2)


def test_empty_input_produces_no_pieces(spark):
    assert jobs.packing_layout(documents(spark, [])).collect() == []


def test_job_packs_all_tokens_with_low_padding_overhead(
    spark, medium_tables, tokenizer_path
):
    layout = to_pandas(jobs.packed_sequences(spark, medium_tables))
    rows = read_pandas_table(medium_tables, "documents")[["doc_id", "text"]].itertuples(
        index=False
    )
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(rows, tokenizer_path, 2048)
    ]
    assert sorted(layout.iloc[:, :5].itertuples(index=False)) == sorted(expected)
    assert_contiguous(layout, 2048)
    assert layout.sequence_id.nunique() <= 1.005 * layout.length.sum() / 2048 + 1
