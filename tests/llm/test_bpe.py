"""Tests for byte-level BPE against tiktoken, and incremental updates against full re-encoding."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stationcast.llm import bpe, jobs
from stationcast.llm.arrays import as_bytes, list_array
from stationcast.llm.chunks import ChunkEncoder, resolve_tokenizer_path
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.made_up import read_pandas_table

TEXTS = st.text(max_size=30) | st.text("aeths' \n  .1=é", max_size=60)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(jobs.BYTE_RANKS))


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def coder(ranks):
    return bpe.PrefixCoder(ranks)


@given(
    batches=st.lists(st.lists(TEXTS, min_size=1)),
    memo_bytes=st.sampled_from([0, 10**6]),
)
@settings(deadline=None)
def test_encoding_matches_tiktoken_regardless_of_cache_size(
    coder, expected, batches, memo_bytes
):
    encoder = ChunkEncoder(coder.encode_sorted, memo_bytes)
    for texts in batches:
        encoded = list_array(*encoder.encode(as_bytes(pa.array(texts))))
        assert encoded.to_pylist() == [expected(text) for text in texts]


def test_every_token_encodes_to_its_rank(coder, ranks):
    assert all(coder.extend(token, [])[-1] == rank for token, rank in ranks.items())


def test_multilingual_vocabulary_matches_tiktoken():
    ranks = bpe.read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    text = "Здравствуйте, 世界! Ça va très bien, danke schön.   aaaaaaaaa"
    assert bpe.PrefixCoder(ranks).encode_sorted([text.encode()]) == [
        make_tiktoken_encoder(ranks)(text)
    ]


def test_prefix_table_stores_last_token_of_each_prefix(coder, expected):
    word = " antidisestablishmentarianism"
    last_tokens = [expected(word[:end])[-1] for end in range(1, len(word) + 1)]
    assert coder.extend(word.encode(), []) == last_tokens


@given(before=TEXTS, old=TEXTS, new=TEXTS, after=TEXTS)
@settings(deadline=None, max_examples=500)
def test_spliced_prefix_table_matches_full_rebuild(
    coder, expected, before, old, new, after
):
    stored = coder.splice(b"", [], 0, 0, (before + old + after).encode())
    spliced = coder.splice(
        *stored, len(before.encode()), len((before + old).encode()), new.encode()
    )
    assert spliced == coder.splice(b"", [], 0, 0, (before + new + after).encode())
    assert coder.read_back(spliced[1]) == expected(before + new + after)


def test_edit_recomputes_only_nearby_entries(coder, monkeypatch):
    def spy_extend(piece, table):
        computed_counts.append(len(piece) - len(table))
        return original_extend(piece, table)

    stored = coder.splice(b"", [], 0, 0, b"some words " * 500)
    computed_counts = []
    original_extend = coder.extend
    monkeypatch.setattr(coder, "extend", spy_extend)
    coder.splice(*stored, 1108, 1108, b"l")
    assert sum(computed_counts) == len("lds")


def test_edge_case_rows_round_trip_losslessly(spark, ranks, expected):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()).coalesce(1)
    )
    result_df = bpe.decode(bpe.encode(docs_df, ranks), ranks)
    assert result_df.select("doc_id", "ids", "decoded").collect() == [
        (doc_id, expected(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert_columns_preserved(result_df, "ids")
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []


def test_stored_prefix_tables_support_append_and_replace(spark, ranks, expected):
    rows = [
        (1, "un café", "s", 0, 2, "deux"),
        (2, None, "new", None, None, None),
        (3, "it'", "s", 9, 1, "!"),
    ]
    docs_df = documents(
        spark, rows, "suffix string, start int, stop int, other string"
    ).coalesce(1)
    appended_df = bpe.append(
        bpe.with_prefix_tables(with_conflicting_columns(docs_df), ranks),
        ranks,
        "suffix",
    )
    edited_rows = bpe.replace(appended_df, ranks, "start", "stop", "other").collect()
    assert [(row.text, row.ids, row.result) for row in edited_rows] == [
        (text, expected(text), "result") for text in ("deux cafés", "new", "it's!")
    ]


def test_decode_returns_empty_for_null_and_rejects_unknown_ids(spark, ranks):
    def decode(ids):
        return bpe.decode(
            spark.sql(f"SELECT CAST({ids} AS array<int>) AS ids"), ranks
        ).first()

    assert decode("NULL").decoded == b""
    with pytest.raises(PythonException):
        decode("array(99999)")


def test_job_returns_token_count_and_checksums_per_document(
    spark, small_tables, expected
):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert sorted(jobs.encode_and_decode(spark, small_tables).collect()) == [
        (
            row.doc_id,
            len(ids := expected(row.text)),
            sha256(" ".join(map(str, ids))),
            sha256(row.text),
        )
        for row in read_pandas_table(small_tables, "documents")
        .sort_values("doc_id")
        .itertuples()
    ]
