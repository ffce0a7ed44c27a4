"""Readers for the corpus tables, and the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.sources.storage import size_in_bytes
from stationcast.sources.tables import table_path

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, repartitioning by `doc_id` if it's too small for one split per core."""
    texts = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = size_in_bytes(spark, path) < num_cores * _MIN_SPLIT_BYTES
    return texts.repartition(num_cores, "doc_id") if is_small else texts


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return read_texts(spark, table_path(tables_dir, "documents"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read human labels for a subset of documents: `doc_id`, and `quality` and `toxic` (0 or 1)."""
    return spark.read.parquet(table_path(tables_dir, "labels"))


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def is_held_out(num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string is 2 mod `num_folds`. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)
