"""Test the corpus pipeline on a synthetic corpus that exercises every filtering stage."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationcast.operators import joins
from stationcast.sources.tables import create_typed_df
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

EXTRA_COLUMNS = "lang string, source string, n_chars long"
FOOTER = prose(777, 8)

CLEAN = {n: prose(n, 100 + n, "aa" if n % 2 else "bb") for n in range(60)}
JUNK = {n: junk(n, 80) for n in range(100, 130)}
NO_LANGUAGE = {200: None, 201: "", 202: "12 34 56", 203: "日本語のテキストです"}
DUPLICATES = {300: CLEAN[41], 301: f"{CLEAN[43]} Kalo."}


def corpus(spark, rows, get_lang=None):
    records = [
        (n, text, get_lang and get_lang(n), None, text and len(text) or None)
        for n, text in rows
    ]
    return documents(spark, records, EXTRA_COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def get_lang(n):
        return None if n in NO_LANGUAGE else "bb" if n in CLEAN and n % 2 == 0 else "aa"

    folder = tmp_path_factory.mktemp("corpus")
    with_footers = {n: f"{CLEAN[n]}\n{FOOTER}" for n in range(10)}
    rows = (CLEAN | with_footers | JUNK | NO_LANGUAGE | DUPLICATES).items()
    corpus(spark, rows, get_lang).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n in CLEAN)) for n in CLEAN | JUNK]
    create_typed_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tables, tmp_path):
    pieces = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    outputs = {
        name: pd.read_parquet(tmp_path / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        list(docs) == ["doc_id", "text", "lang", "source", "n_chars"]
        for docs in outputs.values()
    )
    assert sorted(outputs["language_id"].doc_id) == [*CLEAN, *JUNK, *DUPLICATES]
    assert sorted(outputs["quality"].doc_id) == [*CLEAN, *DUPLICATES]
    assert (
        outputs["line_dedup"].set_index("doc_id").text.to_dict() == CLEAN | DUPLICATES
    )
    assert outputs["line_dedup"].n_chars.equals(outputs["line_dedup"].text.str.len())
    assert outputs["near_duplicates"].set_index("doc_id").text.to_dict() == CLEAN
    assert sorted(piece.doc_id for piece in pieces) == list(CLEAN)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tables, stage):
    docs_df = with_conflicting_columns(
        corpus(spark, make_edge_case_rows(), lambda n: "aa" if n else None)
    )
    result_df = stage(spark, docs_df, tables)
    if stage is corpus_pipeline.pack_sequences:
        assert result_df.where("piece = 0").count() == len(make_edge_case_rows())
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_columns_preserved(result_df)
    assert stage(spark, corpus(spark, []), tables).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.drop_common_lines, 12),
        (corpus_pipeline.drop_near_duplicates, 1),
    ],
)
def test_map_column_is_preserved_when_broadcast_is_disabled(
    spark, tables, monkeypatch, stage, kept
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    docs_df = corpus(spark, [(n, FOOTER) for n in range(12)])
    result_df = stage(
        spark, docs_df.withColumn("tags", F.create_map(F.lit("id"), "doc_id")), tables
    )
    assert sorted(row.tags["id"] for row in result_df.collect()) == list(range(kept))


def test_classifiers_without_training_data_do_not_reject_text(spark, tables):
    docs_df = corpus(spark, [(900, "some text"), (901, "12 34")])
    assert corpus_pipeline.keep_known_languages(
        spark, docs_df, tables
    ).collect() == docs_df.head(1)
    assert (
        corpus_pipeline.keep_good_quality(spark, docs_df, tables).collect()
        == docs_df.collect()
    )
