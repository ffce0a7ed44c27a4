"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
but the last preserve their input columns, including any extra ones. Every stage handles empty
tables, nulls in any column and duplicate rows, and processes texts without truncation. If a
classifier has no training data, its stage logs a warning and skips the model-based filter.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import language, line_dedup, quality, tables
from stationcast.llm.frames import (
    pack_passthrough_columns,
    limit_arrow_batches,
    unpack_passthrough_columns,
)
from stationcast.llm.jaccard import JaccardJoin
from stationcast.llm.jobs import CLASSIFIER_FOLDS, packing_layout
from stationcast.session import build_session
from stationcast.sources.storage import new_shared_path

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below chance for every language."""
    limit_arrow_batches(spark)
    model = language.train(docs.filter(~tables.is_held_out(CLASSIFIER_FOLDS)))
    if not model.languages:
        logger.warning(
            "No document has a language to learn from; keeping all that have a letter"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = language.identify_languages(
        pack_passthrough_columns(docs, text=F.col("text")), model
    )
    return unpack_passthrough_columns(
        scored_df.filter(F.col("score") >= model.chance_score)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality classifier rejects. Null texts are scored as empty strings."""
    limit_arrow_batches(spark)
    labels_df = tables.labels(spark, sf_dir).filter(
        ~tables.is_held_out(CLASSIFIER_FOLDS)
    )
    model = quality.train(docs, labels_df)
    if not model.is_trained:
        logger.warning(
            "No document has a quality label to learn from; keeping them all"
        )
        return docs
    scored_df = quality.score(pack_passthrough_columns(docs, text=F.col("text")), model)
    return unpack_passthrough_columns(scored_df.filter(F.col("predicted") == 1))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents. If no lines remain, the text is empty."""
    cleaned_df = line_dedup.drop_common_lines(
        pack_passthrough_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    return unpack_passthrough_columns(
        cleaned_df.withColumn("n_chars", F.length("text").cast("long")),
        "text",
        "n_chars",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per group."""
    limit_arrow_batches(spark)
    return JaccardJoin(docs).keep_one_of_each()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence."""
    limit_arrow_batches(spark)
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written as Parquet to a subdirectory named after the stage, then read
    back by the next one. The base directory is `output_dir`, which must be new, or by default a
    new path in shared storage.
    """
    base_dir = output_dir or new_shared_path(spark, "corpus")
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = tables.read_texts(spark, f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed sequences."
    )
    parser.add_argument(
        "tables_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables_dir, arguments.output_dir)
