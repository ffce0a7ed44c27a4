"""Tests for the Kneser-Ney model against a textbook recursive implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from stationcast.llm import jobs, kneser_ney
from stationcast.llm.hash_arrays import ShardedHashMap
from tests.brute_force import to_pandas
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.made_up import read_pandas_table

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.frequencies = Counter(
            token for text in texts for token in [*words_of(text), END]
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *kneser_ney.estimate_discounts(
                    [counts_of_counts[n] for n in (1, 2, 3, 4)]
                ),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = cache(self.totals)

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + words_of(text) + [END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def totals(self, context):
        counts = self.followers[context].values()
        discount = self.discounts[len(context) + 1]
        return sum(counts), sum(discount[min(count, 3)] for count in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.frequencies) + 1)
        backoff_prob, (total, discount_mass) = self.probability(ngram[1:]), self.totals(
            ngram[:-1]
        )
        count = self.followers[ngram[:-1]].get(ngram[-1], 0)
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + discount_mass * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.frequencies[token] for token in [*words_of(text), END]]
        smoothed_total = self.frequencies.total() + len(self.frequencies) + 1
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return len(counts), sum(map(bool, counts)), unigram_score, score


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    for degenerate in ([5, 0, 1, 1], [100, 1, 50, 1]):
        assert kneser_ney.estimate_discounts(degenerate) == list(
            kneser_ney.FALLBACK_DISCOUNTS
        )


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceModel([prose(n, 300) for n in range(9)], 3)
    for context in [
        (START, START),
        (START, "ka"),
        ("ka", "lo"),
        ("unseen", "mi"),
        ("no", "no"),
    ]:
        vocab = [*reference.frequencies, "unknown"]
        assert sum(
            reference.probability((*context, token)) for token in vocab
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(1, 10**6), (2, 10**6), (3, 5000), (5, 10**6)]
)
def test_scores_match_reference_model(spark, order, shard_tokens):
    rows = make_edge_case_rows() + [
        (90, prose(90, 200)),
        (91, "wholly unseen words ka lo"),
    ]
    train_df, eval_df = (
        with_conflicting_columns(documents(spark, split))
        for split in (make_edge_case_rows(), rows)
    )
    result_df = kneser_ney.score(
        eval_df, kneser_ney.train(train_df, order, shard_tokens=shard_tokens)
    )
    reference = ReferenceModel([text for _, text in make_edge_case_rows()], order)
    for row, (doc_id, text) in zip(result_df.collect(), rows, strict=True):
        assert row.doc_id == doc_id
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(text)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    assert_columns_preserved(result_df, "score")


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = kneser_ney.train(documents(spark, []))
    assert kneser_ney.score(documents(spark, [(1, "a b")]), model).first()[2:] == (
        3,
        0,
        0,
        0,
        1,
    )
    assert kneser_ney.score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("mounted", [True, False])
def test_saved_model_can_be_loaded_but_not_overwritten(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(ShardedHashMap, "_is_mounted", mounted)
    docs_df = documents(spark, [(1, prose(1, 99))])
    path = str(tmp_path / "model")
    kneser_ney.train(docs_df, path=path)
    scored = kneser_ney.score(docs_df, kneser_ney.load(spark, path)).first()
    assert scored[2:6] == pytest.approx(
        ReferenceModel([scored.text], 3).scores(scored.text)
    )
    with pytest.raises(FileExistsError):
        kneser_ney.train(docs_df, path=path)


def test_job_excludes_held_out_documents_from_training(spark, small_tables):
    docs_pdf = read_pandas_table(small_tables, "documents")
    scored_pdf = to_pandas(jobs.language_model_scores(spark, small_tables)).merge(
        docs_pdf
    )
    is_held_out = scored_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    reference = ReferenceModel(scored_pdf.text[~is_held_out], 3)
    assert len(scored_pdf) == len(docs_pdf) and scored_pdf.held_out.equals(is_held_out)
    assert set(scored_pdf.train_tokens) == {reference.frequencies.total()}
    for row in scored_pdf.itertuples():
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(row.text)
        )
    assert (
        scored_pdf.score[is_held_out].sum() > scored_pdf.base_score[is_held_out].sum()
    )
