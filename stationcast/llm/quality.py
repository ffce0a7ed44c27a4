"""Score text quality with a byte-level convolutional network.

The model is trained on a bounded sample of the labelled documents. It has a few thousand weights,
so it is shipped in the task closure and scores each text in full without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm import convnet
from stationcast.llm.arrays import as_bytes, binary_array, byte_view, lengths_to_offsets
from stationcast.llm.convnet import CHUNK_BYTES, ConvNet, split_into_chunks
from stationcast.llm.frames import map_texts

ACCEPTANCE_THRESHOLD = 0.7


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8192,
    max_chunks: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> ConvNet:
    """Train the model on documents whose `doc_id` has a `label_col` value of 0 or 1 in `labels`.

    Samples up to `max_examples` documents by ID hash, and up to `max_chunks` evenly spaced chunks
    from each. Null IDs and labels are ignored, and a document with multiple labels gets the lowest.
    With no training examples, the model scores every text 0.5.
    """
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = (
        int_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(sample_hash).limit(max_examples)

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, chunk_counts = split_into_chunks(texts, max_chunks)
        return binary_array(chunks, lengths_to_offsets(chunk_counts * CHUNK_BYTES))

    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    chunked_df = labelled_df.withColumn(
        "chunks", map_texts("text", sample_chunks, "binary")
    ).drop("text")
    # Reapply the limit, since duplicate IDs can fan out in the join.
    sample = chunked_df.orderBy(sample_hash, "chunks").limit(max_examples).toArrow()
    data, offsets = byte_view(as_bytes(sample["chunks"].combine_chunks()))
    chunks = data.reshape(-1, CHUNK_BYTES)
    chunk_counts = np.diff(offsets) // CHUNK_BYTES
    return convnet.fit(chunks, chunk_counts, sample["label"].to_numpy(), steps, seed)


def score(
    docs: DataFrame, model: ConvNet, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    Null text is treated as empty. Each row, including duplicates, is scored independently on its
    full text. Other columns pass through, unless an output column of the same name overwrites them.
    """
    probability = map_texts(
        "text", lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    scored_df = docs.withColumn("score", probability)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
