"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, global max pooling and a dense layer to produce its features. Features are averaged
across chunks to give one probability per text, so a single outlier chunk does not dominate the
score of a long text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stationcast.llm.arrays import (
    byte_view,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

CHUNK_BYTES = 200
FILTER_BYTES = 6
# Larger than the filter width, so every filter-sized window fits entirely within some chunk.
OVERLAP_BYTES = 8
EMBEDDING_SIZE, FILTERS, FEATURES = 8, 32, 32

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_CHUNKS_AT_ONCE = 192


def chunk_counts(lengths: np.ndarray) -> np.ndarray:
    """Return the number of chunks needed to cover a text of each length."""
    return np.maximum(1, -(-(lengths - OVERLAP_BYTES) // (CHUNK_BYTES - OVERLAP_BYTES)))


def split_into_chunks(
    texts: pa.Array, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into chunks spaced evenly from its first byte to its last.

    Returns a matrix with one row per chunk, and the number of chunks per text.
    """
    data, offsets = byte_view(texts)
    lengths = np.diff(offsets)
    counts = chunk_counts(lengths).clip(1, max_chunks)
    text_idx = segment_ids(counts)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    num_strides = np.maximum(counts - 1, 1)
    starts = (
        offsets[text_idx]
        + concat_ranges(0, counts) * last_starts[text_idx] // num_strides[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_idx = np.flatnonzero(lengths[text_idx] < CHUNK_BYTES)
    in_text = np.arange(CHUNK_BYTES) < lengths[text_idx[short_idx], None]
    chunks[short_idx] = np.where(in_text, chunks[short_idx], _PADDING)
    return chunks, counts


class ConvNet(NamedTuple):
    """The network's weights, in layer order."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def is_trained(self) -> bool:
        """Whether the network has been trained on any examples."""
        return bool(self.output.any() or self.output_bias.any())

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = split_into_chunks(texts)
        chunk_logits = np.empty(len(chunks))
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE):
            batch = slice(start, start + _CHUNKS_AT_ONCE)
            windows = self._windows(chunks[batch])
            pooled = windows[0] @ self.filters
            for window in windows[1:]:
                np.maximum(pooled, window @ self.filters, out=pooled)
            chunk_logits[batch] = self._features(pooled) @ self.output
        return _sigmoid(
            np.bincount(segment_ids(counts), chunk_logits) / counts + self.output_bias
        )

    def loss_and_gradient(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ConvNet]:
        """Compute the mean cross-entropy loss and its gradient.

        `chunks` must hold the same number of consecutive rows for each example.
        """
        chunks_per_example = len(chunks) // len(labels)
        windows = self._windows(chunks)
        activations = windows @ self.filters
        pooled = activations.max(axis=0)
        features = self._features(pooled)
        logits = (features @ self.output).reshape(-1, chunks_per_example).mean(
            axis=1
        ) + self.output_bias
        loss = np.mean(np.logaddexp(0, logits) - labels * logits)

        grad_chunk_logits = np.repeat(
            _sigmoid(logits) - labels, chunks_per_example
        ) / len(chunks)
        grad_features = np.outer(grad_chunk_logits, self.output) * (features > 0)
        grad_pooled = grad_features @ self.dense.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        positions = np.arange(_POSITIONS, dtype=np.uint8)[:, None, None]
        argmax_pos = ((activations == pooled) * positions).max(axis=0)
        chunk_idx = np.arange(len(chunks))[:, None]
        argmax_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_idx, argmax_pos
        ]
        taps = np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, FILTER_BYTES)
        grad_taps = np.bincount(
            (taps * 256 + argmax_bytes).ravel(),
            np.repeat(grad_pooled, FILTER_BYTES),
            taps.size * 256,
        )
        return float(loss), ConvNet(
            embedding=grad_taps.reshape(-1, 256).T
            @ self.filters.T.reshape(-1, EMBEDDING_SIZE),
            filters=np.einsum(
                "cfw,cf->wf", windows[argmax_pos, chunk_idx], grad_pooled
            ),
            filter_bias=grad_pooled.sum(axis=0),
            dense=(pooled + self.filter_bias).T @ grad_features,
            dense_bias=grad_features.sum(axis=0),
            output=features.T @ grad_chunk_logits,
            output_bias=grad_chunk_logits.sum(keepdims=True),
        )

    def centred_on(self, chunks: np.ndarray) -> ConvNet:
        """Return a copy whose filter bias zero-centres the pooled activations of `chunks`.

        Max-pooled activations are far above zero, and centring them makes training much faster.
        """
        pooled = (self._windows(chunks) @ self.filters).max(axis=0)
        return self._replace(filter_bias=-pooled.mean(axis=0))

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return a sliding-window view with axes (position, chunk, flattened embeddings)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=1)
        return windows[:, ::EMBEDDING_SIZE].swapaxes(0, 1)

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum((pooled + self.filter_bias) @ self.dense + self.dense_bias, 0)


def init_convnet(rng: np.random.Generator) -> ConvNet:
    """Initialize random weights with a zero output layer, so every prediction starts at 0.5."""
    fan_in = FILTER_BYTES * EMBEDDING_SIZE
    weights = ConvNet(
        embedding=rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
        filters=rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
        filter_bias=np.zeros(FILTERS),
        dense=rng.normal(0, (2 / FILTERS) ** 0.5, (FILTERS, FEATURES)),
        dense_bias=np.zeros(FEATURES),
        output=np.zeros(FEATURES),
        output_bias=np.zeros(1),
    )
    return ConvNet(*(param.astype(np.float32) for param in weights))


def fit(
    chunks: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 32,
    chunks_per_example: int = 3,
    learning_rate: float = 0.01,
) -> ConvNet:
    """Train with Adam. Example `i` has `counts[i]` consecutive `chunks` and a label of 0 or 1."""
    rng = np.random.default_rng(seed)
    model = init_convnet(rng)
    if not len(labels):
        return model
    model = model.centred_on(rng.choice(chunks, _CHUNKS_AT_ONCE))
    chunk_offsets = lengths_to_offsets(counts)[:-1]
    labels = labels.astype(np.float32)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        example_idx = rng.integers(len(labels), size=batch_size)
        repeated_idx = np.repeat(example_idx, chunks_per_example)
        batch = chunks[chunk_offsets[repeated_idx] + rng.integers(counts[repeated_idx])]
        _, grads = model.loss_and_gradient(batch, labels[example_idx])
        lr = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        for param, grad, exp_avg, exp_avg_sq in zip(
            model, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
