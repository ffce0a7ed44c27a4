"""Test the byte-level quality classifier's gradients, chunking and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm import convnet, jobs, quality
from stationcast.llm.arrays import as_bytes
from stationcast.sources.tables import create_typed_df
from tests.brute_force import to_pandas
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.made_up import read_pandas_table

EXAMPLES = [(100 + n, (prose if n % 3 else junk)(n, 20 + 5 * n)) for n in range(60)]
LABELS = [(100 + n, int(n % 3 > 0)) for n in range(60)]


def train(spark, rows, labels, **options):
    labels_df = with_conflicting_columns(
        create_typed_df(spark, labels, "doc_id long, quality int")
    )
    return quality.train(
        with_conflicting_columns(documents(spark, rows)), labels_df, **options
    )


@pytest.fixture(scope="module")
def net(spark):
    edge_case_labels = [
        (None, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (50, 1),
        (50, 1),
        (10, 1),
        (999, 0),
    ]
    return train(
        spark, EXAMPLES + make_edge_case_rows(), LABELS + edge_case_labels, steps=150
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    net = convnet.ConvNet(
        *(rng.normal(0, 0.2, w.shape) for w in convnet.init_convnet(rng))
    )
    chunks = rng.integers(0, 256, (6, convnet.CHUNK_BYTES), dtype=np.uint8)
    labels = np.array([1.0, 0.0, 1.0])
    loss, gradient = net.loss_and_gradient(chunks, labels)
    for name, layer, layer_gradient in zip(net._fields, net, gradient):
        delta = 1e-7 * rng.normal(size=layer.shape)
        perturbed_loss, _ = net._replace(**{name: layer + delta}).loss_and_gradient(
            chunks, labels
        )
        assert perturbed_loss - loss == pytest.approx(
            (layer_gradient * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize("length", [6, 199, 200, 201, 392, 393, 5000])
def test_chunks_cover_every_convolution_window(length):
    def get_windows(data):
        width = convnet.FILTER_BYTES
        return {data[start : start + width] for start in range(len(data) - width + 1)}

    text = np.random.default_rng(length).bytes(length)
    chunks, _ = convnet.split_into_chunks(as_bytes(pa.array([text])))
    assert get_windows(text) <= set().union(
        *(get_windows(chunk.tobytes()) for chunk in chunks)
    )


def test_score_uses_full_text_and_is_independent_of_batch(net):
    texts = [
        prose(500, 2000),
        prose(500, 2000) + junk(500, 8000),
        "Short.",
        junk(501, 50),
    ]
    batch_scores = net.probabilities(as_bytes(pa.array(texts)))
    individual_scores = [
        net.probabilities(as_bytes(pa.array([text])))[0] for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, abs=1e-6)
    assert batch_scores[0] > 0.9 and max(batch_scores[1], batch_scores[3]) < 0.1


def test_scores_all_edge_case_rows(spark, net):
    result_df = quality.score(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), net
    )
    rows = result_df.collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert rows[0].score == rows[1].score
    assert_columns_preserved(result_df, "score", "predicted")
    assert quality.score(documents(spark, []), net).collect() == []


def test_training_sample_is_bounded_and_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(
        convnet, "fit", lambda chunks, counts, *_: (chunks.tobytes(), counts.tolist())
    )
    samples = [
        train(
            spark,
            (EXAMPLES * 2)[::order],
            LABELS[::order],
            max_examples=9,
            max_chunks=2,
        )
        for order in (1, -1)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0][1]) == 9 and max(samples[0][1]) == 2


def test_score_is_one_half_without_training_examples(spark):
    net = train(spark, [], LABELS)
    assert quality.score(documents(spark, [(1, "text")]), net).first()[2:] == (0.5, 0)


def test_job_is_accurate_on_held_out_labels(spark, medium_tables):
    scores = to_pandas(jobs.quality_scores(spark, medium_tables))
    assert sorted(scores.doc_id) == sorted(
        read_pandas_table(medium_tables, "documents").doc_id
    )
    held_out = scores[scores.held_out].merge(read_pandas_table(medium_tables, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
