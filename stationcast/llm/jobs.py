"""Jobs that run each operator on the full stored tables, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import (
    bpe,
    impact_search,
    kneser_ney,
    language,
    line_dedup,
    multi_index,
    packing,
    quality,
    sharding,
    tables,
)
from stationcast.llm.chunks import resolve_tokenizer_path
from stationcast.llm.frames import limit_arrow_batches
from stationcast.llm.jaccard import JaccardJoin
from stationcast.llm.tables import is_held_out

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"

CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip each text through byte-level BPE and hash the token ids and the decoded text."""
    limit_arrow_batches(spark)
    ranks = bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    return bpe.round_trip(tables.documents(spark, tables_dir), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the exact top 20 other vectors by integer inner product for every 20th vector."""
    vectors = tables.embeddings(spark, tables_dir)
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return impact_search.top_k(impact_search.build_index(vectors), queries, k=20)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of each text, holding out a quarter of the labels for evaluation."""
    limit_arrow_batches(spark)
    docs = tables.documents(spark, tables_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    model = quality.train(docs, tables.labels(spark, tables_dir).filter(~held_out))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def common_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and return a digest of each cleaned text."""
    cleaned = line_dedup.drop_common_lines(tables.documents(spark, tables_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's position and digest."""
    return packing_layout(tables.documents(spark, tables_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Compute the `packed_sequences` output for the given documents."""
    chunks = packing.tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query the hash index for 5 approximate nearest neighbours (cosine) of every 50th vector."""
    vectors = tables.embeddings(spark, tables_dir)
    k = 5
    index = multi_index.build_index(vectors)
    radius = multi_index.radius_for_recall(index, vectors, k)
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return multi_index.find_nearest(index, queries, k, radius).drop("distance")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each text with a trigram model trained on six sevenths of the documents."""
    docs = tables.documents(spark, tables_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = kneser_ney.train(docs.filter(~held_out))
    return kneser_ney.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to eight shards of near-equal byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    assigned = sharding.assign_shards(
        docs, 8, F.col("size"), F.col("text_hash"), F.col("doc_id")
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def identified_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of each text, holding out a quarter of the documents for evaluation."""
    limit_arrow_batches(spark)
    docs = tables.documents(spark, tables_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on 5-word shingles."""
    return JaccardJoin(tables.documents(spark, tables_dir)).components()
