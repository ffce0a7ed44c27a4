"""Tests for word hashing, packed blocks and sorted hash arrays."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm.arrays import as_bytes, argsort_hashes, mix64, iter_text_slices
from stationcast.llm.blocks import decode_block, partition_into_blocks
from stationcast.llm.hash_arrays import ShardedHashMap
from stationcast.llm.words import shingle_sets, word_hashes
from tests.llm.made_up import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbé \t\n\x00\x1f", max_size=40) | st.text("ab", min_size=9)
)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = word_hashes(as_bytes(pa.array(["skipped", *texts]))[1:])
    words = [word for text in texts for word in words_of(text)]
    assert counts.tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_set_sizes_match_reference(texts, width):
    shingles, sizes = shingle_sets(as_bytes(pa.array(texts, pa.string())), width)
    expected_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    assert sizes.tolist() == [len(shingle_set) for shingle_set in expected_sets]
    assert len(set(shingles)) == len(set().union(*expected_sets))


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_argsort_orders_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_slices_keep_texts_intact_and_isolate_oversized_text():
    parts = iter_text_slices(pa.array(["ab", None, "cd", "efghijk", "l"]), limit=4)
    assert [part.to_pylist() for _, part in parts] == [
        [b"ab", b"", b"cd"],
        [b"efghijk"],
        [b"l"],
    ]


@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300), st.just(0))))
@settings(deadline=None)
def test_block_round_trip_preserves_row_order_within_shards(rows):
    columns = np.array(rows, np.uint64).reshape(-1, 3).T
    blocks = partition_into_blocks(columns[1], 3, columns).to_pylist()
    unpacked = [
        tuple(row)
        for block in blocks
        for row in decode_block(block["block"]).T.tolist()
    ]
    assert unpacked == sorted(rows, key=lambda row: row[1] % 3)


@pytest.mark.parametrize(
    ("count", "key_bytes"), [(0, 4), (1, 8), (1000, 8), (300_000, 4)]
)
def test_hash_map_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, count, key_bytes
):
    hashes = mix64(np.arange(2 * count + 3))
    values = np.stack([1 + np.arange(count) % 700, np.full(count, 2**40)])
    hash_map = ShardedHashMap(tmp_path.as_uri(), shards=3, width=2, key_bytes=key_bytes)
    for shard in range(3):
        in_shard = hashes[:count] % 3 == shard
        hash_map.write(shard, hashes[:count][in_shard], values[:, in_shard])
    actual = hash_map.look_up(hashes % 3, hashes)
    assert np.array_equal(actual, np.pad(values, [(0, 0), (0, count + 3)]))
    assert (
        sum(hash_map.first_values(shard).sum() for shard in range(3)) == values[0].sum()
    )
