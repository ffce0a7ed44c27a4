"""Tests for line deduplication against a Python reference, and runs persisted between batches."""

import re
from collections import Counter
from pathlib import Path

import pytest

from stationcast.llm import line_dedup
from stationcast.llm.line_runs import LineRuns
from stationcast.operators import joins
from stationcast.sources.tables import create_typed_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    lower,
    make_edge_case_rows,
    with_conflicting_columns,
)


def brute_force_dedup(rows, min_documents):
    def normalize(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_freq = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) - {""}
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if doc_freq[normalize(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_line_counts_df(spark, letters):
    counts = Counter(letter.encode() for letter in letters).items()
    return create_typed_df(spark, counts, "line_hash binary, documents long")


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_drops_common_lines_from_every_document(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = make_edge_case_rows() + [
        (60, "Menu é\nown\n\n MENU é\t\nÉ\ntwice\ntwice\ntwice\n"),
        (61, "\x0bmenu é\r\né\ntwice\n \n menu é"),
        (None, "menu é"),
        (None, "é\n\nmenu é"),
    ]
    result_df = line_dedup.drop_common_lines(
        with_conflicting_columns(documents(spark, rows)), 3
    )
    cleaned_rows = result_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert_same_rows(cleaned_rows, list(brute_force_dedup(rows, 3)))
    assert (60, "own\n\nÉ\ntwice\ntwice\ntwice\n", 9, 2) in cleaned_rows
    assert_columns_preserved(result_df, "n_lines")


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    result_df = line_dedup.drop_common_lines(documents(spark, []), batches=1)
    result_df.explain(extended=True)
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    assert result_df.collect() == []


def test_full_levels_are_compacted_and_common_lines_are_not_stored_again(
    spark, tmp_path
):
    runs = LineRuns(spark, str(tmp_path), min_documents=2, fanout=2)
    batches = enumerate(["ab", "ac", "ad", "d", "abde"])
    stored = [
        sorted(runs.add(n, make_line_counts_df(spark, letters)).collect())
        for n, letters in batches
    ]
    assert (stored[2], stored[4]) == ([(b"d", 1)], [(b"b", 1), (b"e", 1)])
    assert [(run.first, run.last) for run in runs.runs()] == [(0, 3), (4, 4)]
    assert len(list(tmp_path.iterdir())) == 2
    assert sorted(runs.common().collect()) == [(b"a",), (b"b",), (b"d",)]
    with pytest.raises(ValueError, match="next batch is 5"):
        runs.add(7, make_line_counts_df(spark, "a"))


def test_bucketed_run_is_read_without_shuffle(spark, tmp_path, capsys):
    runs = LineRuns(spark, str(tmp_path), min_documents=1)
    runs.add(0, make_line_counts_df(spark, "abc"))
    runs.common().explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_keeps_first_occurrences_across_restarts_and_batch_retries(spark, tmp_path):
    def add_batch(batch_id, *rows):
        runs = LineRuns(spark, str(tmp_path), min_documents=1, fanout=2)
        cleaned_df = line_dedup.add_and_keep_first_lines(
            documents(spark, list(rows)), runs, batch_id
        )
        return dict(cleaned_df.select("doc_id", "text").collect())

    assert add_batch(0, (2, "a\nb\n\nb"), (1, "A\n\nc")) == {1: "A\n\nc", 2: "b\n"}
    assert add_batch(1, (0, "c\nd")) == add_batch(1, (0, "c\nd")) == {0: "d"}
    next(Path(tmp_path).glob("batches-1-1-*/_SUCCESS")).unlink()
    assert add_batch(1, (0, "c\nd")) == {0: "d"}
    assert add_batch(2, (5, "d\ne\na")) == {5: "e"}


def test_drops_line_starting_with_batch_that_reaches_threshold(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), min_documents=2)
    batches = enumerate(documents(spark, [(n, f"menu\n{n}")]) for n in range(2))
    texts = [
        line_dedup.add_and_drop_common_lines(docs_df, runs, n).first().text
        for n, docs_df in batches
    ]
    assert texts == ["menu\n0", "1"]
