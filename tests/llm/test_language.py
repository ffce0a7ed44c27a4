"""Tests for language identification: profiles against a reference, and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import jobs, language
from stationcast.llm.arrays import as_bytes
from tests.brute_force import to_pandas
from tests.llm.made_up import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.made_up import read_pandas_table


def reference_profile(encoder, text):
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
    padded = f" {' '.join(words)}" + " " * (encoder.letters - 1)
    ngrams = (
        padded[i : i + encoder.letters]
        for i in range(len(padded) - encoder.letters + 1)
    )
    counts = Counter(ngram for ngram in ngrams if ngram.strip())
    profile = np.zeros(encoder.dimensions)
    for ngram, count in counts.items():
        profile += (count / counts.total()) ** 0.5 * encoder.bind(
            np.array([[*map(ord, ngram)]])
        )[0]
    return profile


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n, 60, lang), lang) for lang in SYLLABLES for n in range(8)]
    rows += [
        (None, None, "aa"),
        (1, "12 34", "digits"),
        (2, prose(9, 900, "bb"), None),
        rows[0],
    ]
    return language.train(
        with_conflicting_columns(documents(spark, rows, "lang string"))
    )


@given(
    st.lists(st.text("abÉж 1.\n", max_size=12) | st.text(), min_size=1),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_profiles_are_weighted_sums_of_ngram_vectors(texts, ngram_size):
    encoder = language.HypervectorEncoder(128, ngram_size)
    profiles = encoder.bundle(as_bytes(pa.array(texts)), np.arange(len(texts)))
    expected = np.array([reference_profile(encoder, text) for text in texts])
    assert np.allclose(profiles, expected, atol=1e-4)


def test_binding_is_sensitive_to_character_order():
    abc, cba, abd = language.HypervectorEncoder().bind(
        np.array([[97, 98, 99], [99, 98, 97], [97, 98, 100]])
    )
    assert set(abc) == {-1, 1}
    assert max(abs(abc @ cba), abs(abc @ abd)) < 0.1 * (abc @ abc)


def test_prediction_uses_full_text_and_unknown_script_scores_at_chance_level(
    spark, model
):
    texts = [
        prose(99, 5, "cc"),
        f"{prose(98, 300, 'aa')} {prose(97, 3000, 'bb')}",
        "日本語のテキスト",
    ]
    short, mixed, unknown = language.identify_languages(
        documents(spark, [*enumerate(texts)]), model
    ).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert (short.lang_pred, mixed.lang_pred) == ("cc", "bb")
    assert unknown.score < model.chance_score < short.score


def test_edge_case_rows_without_letters_are_undetermined(spark, model):
    result_df = language.identify_languages(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    rows = result_df.collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0.0)] * 4
    assert all(row.lang_pred in SYLLABLES and 0 <= row.score <= 1 for row in rows[4:])
    assert_columns_preserved(result_df, "score")
    assert language.identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "predicted"), [("", "und"), ("yx", "x")])
def test_empty_model_predicts_undetermined_and_ties_break_alphabetically(
    spark, labels, predicted
):
    model = language.train(
        documents(spark, [(1, "same", lang) for lang in labels], "lang string")
    )
    assert (
        language.identify_languages(documents(spark, [(1, "same")]), model)
        .first()
        .lang_pred
        == predicted
    )


def test_job_is_accurate_on_held_out_documents(spark, medium_tables):
    ground_truth = read_pandas_table(medium_tables, "documents")
    predictions = to_pandas(jobs.identified_languages(spark, medium_tables)).merge(
        ground_truth
    )
    assert len(predictions) == len(ground_truth)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98
