"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Estimation follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998): three discounts per order, and continuation counts for all but the highest order.
No n-grams are pruned.

Spark counts the words, then the highest-order n-grams, and derives each lower order from the one
above. Each entry holds an n-gram's count and its statistics as a context. These are all sums, so
they are pre-aggregated and frequent words or contexts do not cause task skew. Each task writes its
shard as sorted hash arrays. Scoring memory-maps the arrays and interpolates without a shuffle.

A text is tokenized into its `words` plus an end token, so a null or empty text has one token. Each
row, including duplicates, is counted and scored independently and without truncation.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.execution import register_package_by_value
from stationcast.llm.arrays import (
    argsort_hashes,
    factorize,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    hash_rows,
    runs,
    iter_text_slices,
)
from stationcast.llm.blocks import BLOCK_SCHEMA, reduce_blocks, partition_into_blocks
from stationcast.llm.frames import (
    pack_passthrough_columns,
    map_texts,
    cache_per_worker,
    unpack_passthrough_columns,
)
from stationcast.llm.hash_arrays import ShardedHashMap
from stationcast.llm.words import word_hashes
from stationcast.sources.storage import (
    exists,
    get_file_system,
    make_folder,
    new_shared_path,
)

TOKENS_PER_SHARD = 600_000

# Used when an order's counts are too sparse or irregular to estimate valid discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_END_HASH = 0
_START_ID, _FIRST_WORD_ID = 1, 2

# Each vocabulary shard covers `shard_tokens` times this many bytes of text.
_VOCABULARY_BYTES_PER_TOKEN = 32
_SLICE_BYTES = 5 << 20
_METADATA_FILE = "model.json"
_SCORE_FIELDS = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """Storage location and global statistics of a model. Per-order lists start at order 1."""

    folder: str
    # Executors cache fetched directories by name, so table names must be unique per model.
    tag: str
    word_shards: int
    shards: Sequence[int] = ()
    tokens: int = 0
    words: int = 0
    discounts: Sequence[Sequence[float]] = ()
    # Sum of the unigram counts, followed by the number of unigrams with count 1, 2 and 3+.
    empty_context: Sequence[int] = ()

    @property
    def order(self) -> int:
        return len(self.shards)

    @cached_property
    def vocabulary(self) -> ShardedHashMap:
        """Map from each token's full hash to its id and count."""
        return ShardedHashMap(
            f"{self.folder}/words-{self.tag}", self.word_shards, 2, key_bytes=8
        )

    @cached_property
    def ngrams(self) -> dict[int, ShardedHashMap]:
        """N-gram count tables, keyed by n-gram length.

        All but the highest order also store context statistics, laid out like `empty_context`.
        """
        return {
            length: ShardedHashMap(
                f"{self.folder}/{length}-grams-{self.tag}",
                n_shards,
                width=1 if length == self.order else 5,
                key_bytes=4,
            )
            for length, n_shards in enumerate(self.shards, 1)
        }

    def find_words(self, hashes: np.ndarray) -> np.ndarray:
        """Look up token ids and counts by hash. Both are 0 for out-of-vocabulary tokens."""
        unique_indices, inverse = factorize(hashes)
        entries = self.vocabulary.look_up(
            hashes[unique_indices] % self.word_shards, hashes[unique_indices]
        )
        return entries.take(inverse, axis=1)

    def find_ngrams(self, word_ids: Sequence[np.ndarray]) -> np.ndarray:
        """Look up n-gram entries, given one array of word ids per n-gram position."""
        table = self.ngrams[len(word_ids)]
        shard_ids = (_context_shard_offset(word_ids) + word_ids[-1]) % table.shards
        return table.look_up(shard_ids, hash_rows(*word_ids))


def train(
    docs: DataFrame,
    order: int = 3,
    path: str | None = None,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> NgramModel:
    """Train a model on `text` and save it to a new directory at `path` or in shared storage."""
    spark = docs.sparkSession
    texts = docs.select("text")
    if order < 1:
        raise ValueError("The order must be at least 1")
    if path and exists(spark, f"{path}/{_METADATA_FILE}"):
        raise FileExistsError(f"{path} holds a model already")
    register_package_by_value()

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    word_shards = 1 + total_bytes // (shard_tokens * _VOCABULARY_BYTES_PER_TOKEN)
    model_dir = make_folder(spark, path or new_shared_path(spark, "ngrams"))
    model = NgramModel(model_dir, uuid.uuid4().hex, word_shards)
    word_counts = texts.mapInArrow(partial(_count_words, model), BLOCK_SCHEMA)
    totals = reduce_blocks(
        _pad_shards(word_counts, word_shards, 2),
        partial(_write_vocabulary_shard, model),
        "tokens long, words long",
    )
    n_tokens, vocab_size = totals.groupBy().sum().first()
    model.vocabulary.share(spark)

    shards_per_order = [word_shards] + [1 + n_tokens // shard_tokens] * (order - 1)
    model = replace(model, shards=shards_per_order, tokens=n_tokens, words=vocab_size)
    blocks = texts.mapInArrow(partial(_count_ngrams, model), BLOCK_SCHEMA)
    for length in range(order, 0, -1):
        table = model.ngrams[length]
        blocks = _pad_shards(blocks, table.shards, length + table.width)
        blocks = reduce_blocks(
            blocks, partial(_write_ngram_shard, model, length), BLOCK_SCHEMA
        )
    blocks.write.format("noop").mode("append").save()
    _distribute_ngram_tables(spark, model)

    model = _with_discounts(spark, model)
    file_system, metadata_path = get_file_system(f"{model.folder}/{_METADATA_FILE}")
    with file_system.open_output_stream(metadata_path) as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def load(spark: SparkSession, path: str) -> NgramModel:
    """Load the model that `train` saved at `path`."""
    metadata = json.loads(spark.read.text(f"{path}/{_METADATA_FILE}").first()[0])
    model = NgramModel(**{**metadata, "folder": make_folder(spark, path)})
    model.vocabulary.share(spark)
    _distribute_ngram_tables(spark, model)
    return model


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add `n_tokens`, `n_known` (in-vocabulary tokens), `base_score`, `score` and `perplexity`.

    `score` is the text's log10 probability, with all out-of-vocabulary words mapped to one unknown
    token. `base_score` is the same under a unigram model with add-one smoothing. A model trained
    on no texts scores 0. Other columns pass through; those with an output's name are replaced.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    scores = map_texts(
        "text",
        lambda texts: _score_texts(get_model(), texts),
        _SCORE_FIELDS,
        _SLICE_BYTES,
    )
    scored = pack_passthrough_columns(docs, scores=scores).select("*", "scores.*")
    scored = scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
    return unpack_passthrough_columns(
        scored, "n_tokens", "n_known", "base_score", "score", "perplexity"
    )


def _distribute_ngram_tables(spark: SparkSession, model: NgramModel) -> None:
    for table in model.ngrams.values():
        table.share(spark)


def _pad_shards(blocks: DataFrame, n_shards: int, n_columns: int) -> DataFrame:
    """Add a row of zeros to every shard so that files are written for empty shards too."""
    zeros = np.zeros((n_columns, 1), np.uint64)
    zero_block = partition_into_blocks(zeros[0], 1, zeros)["block"][0].as_py()
    shard_ids = blocks.sparkSession.range(
        n_shards, numPartitions=1 + n_shards // 1_000_000
    )
    return blocks.union(shard_ids.select(F.col("id").cast("int"), F.lit(zero_block)))


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = word_hashes(texts)
    return np.insert(hashes, np.cumsum(counts), _END_HASH), counts + 1


def _pad_with_start_symbols(
    ids: np.ndarray, counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend `order - 1` start symbols to each text. Return the padded ids and token positions."""
    offsets = lengths_to_offsets(counts + order - 1)
    positions = concat_ranges(offsets[:-1] + order - 1, counts)
    padded = np.full(offsets[-1], _START_ID, np.uint64)
    padded[positions] = ids
    return padded, positions


def _sum_by_key(columns: Sequence[np.ndarray], length: int) -> np.ndarray:
    """Group by the first `length` columns and sum the remaining columns."""
    hashes = hash_rows(*columns[:length])
    order = argsort_hashes(hashes)
    starts, _ = runs(hashes[order])
    summed = np.empty((len(columns), len(starts)), np.uint64)
    first_indices = order[starts]
    for i, column in enumerate(columns):
        summed[i] = (
            column[first_indices]
            if i < length
            else np.add.reduceat(column[order], starts)
        )
    return summed


def _sum_blocks(blocks: Iterable[np.ndarray], length: int) -> np.ndarray:
    """Apply `_sum_by_key` to a stream of blocks and drop entries whose sums are all zero.

    Memory use is proportional to the number of distinct keys.
    """
    pending = []
    remaining_capacity = 2 * TOKENS_PER_SHARD
    for block in blocks:
        pending.append(block)
        remaining_capacity -= block.shape[1]
        if remaining_capacity < 0:
            pending = [np.hstack(pending)]
            pending = [_sum_by_key(pending[0], length)]
            remaining_capacity = TOKENS_PER_SHARD
    pending = [np.hstack(pending)]
    summed = _sum_by_key(pending.pop(), length)
    return summed.compress(summed[length:].any(axis=0), axis=1)


def _context_shard_offset(word_ids: Sequence[np.ndarray]) -> np.ndarray | int:
    """Hash each n-gram's context (all ids but the last) to a shard offset.

    An n-gram's shard is its last id plus this offset, modulo the shard count. The last id's
    remainder can therefore be recovered from the shard, so only its quotient is shuffled.
    """
    return hash_rows(*word_ids[:-1]) >> 1 if len(word_ids) > 1 else 0


def _partition_ngrams(
    columns: Sequence[np.ndarray], model: NgramModel, length: int
) -> pa.RecordBatch:
    n_shards = model.shards[length - 1]
    last_ids = columns[length - 1]
    partition_keys = _context_shard_offset(columns[:length]) + last_ids
    columns = [*columns[: length - 1], last_ids // n_shards, *columns[length:]]
    # Entries compress best when sorted by first word, then by second word if it is frequent.
    order = argsort_hashes(
        columns[0] << 40 | np.minimum(columns[1], np.uint64(0xFFFF)) << 24
    )
    return partition_into_blocks(
        partition_keys[order], n_shards, [column[order] for column in columns]
    )


def _count_words(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = [np.zeros((2, 0), np.uint64)]
        for _, texts in iter_text_slices(batch["text"]):
            hashes, counts = np.unique(_token_hashes(texts)[0], return_counts=True)
            partial_counts.append(np.stack([hashes, counts.astype(np.uint64)]))
        word_counts = _sum_blocks(partial_counts, 1)
        word_counts = word_counts[:, argsort_hashes(word_counts[0])]
        yield partition_into_blocks(word_counts[0], model.word_shards, word_counts)


def _write_vocabulary_shard(
    model: NgramModel, shard: int, blocks: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Write a vocabulary shard. Frequent words get small ids to reduce n-gram shuffle size."""
    hashes, counts = _sum_blocks(blocks, 1)
    ids = np.empty_like(hashes)
    ids[np.lexsort((hashes, counts))[::-1]] = (
        np.arange(len(ids)) * model.word_shards + shard
    )
    model.vocabulary.write(shard, hashes, np.stack([ids + _FIRST_WORD_ID, counts]))
    yield pa.record_batch({"tokens": [int(counts.sum())], "words": [len(ids)]})


def _count_ngrams(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            yield _partition_ngrams(
                _count_highest_order_ngrams(model, texts), model, model.order
            )


def _count_highest_order_ngrams(model: NgramModel, texts: pa.Array) -> np.ndarray:
    hashes, counts = _token_hashes(texts)
    padded, positions = _pad_with_start_symbols(
        model.find_words(hashes)[0], counts, model.order
    )
    word_ids = [padded[positions - lag] for lag in reversed(range(model.order))]
    return _sum_by_key([*word_ids, np.ones(len(positions), np.uint64)], model.order)


def _write_ngram_shard(
    model: NgramModel, length: int, shard: int, blocks: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Write a shard and emit continuation counts and context statistics for the order below."""
    columns = _sum_blocks(blocks, length)
    word_ids = columns[:length]
    counts = columns[length]
    n_shards = model.shards[length - 1]
    word_ids[-1] = (
        word_ids[-1] * n_shards
        + (n_shards + shard - _context_shard_offset(word_ids) % n_shards) % n_shards
    )
    model.ngrams[length].write(shard, hash_rows(*word_ids), columns[length:])
    if length == 1:
        return

    flags = (counts > 0, counts == 1, counts == 2, counts > 2)
    is_observed, *count_indicators = (flag.astype(np.uint64) for flag in flags)
    suffixes = _sum_by_key([*word_ids[1:], is_observed], length - 1)
    zeros = np.zeros(suffixes.shape[1], np.uint8)
    yield _partition_ngrams([*suffixes, *[zeros] * 4], model, length - 1)

    contexts = _sum_by_key([*word_ids[:-1], counts, *count_indicators], length - 1)
    zeros = np.zeros(contexts.shape[1], np.uint8)
    yield _partition_ngrams([*contexts[:-4], zeros, *contexts[-4:]], model, length - 1)


def _with_discounts(spark: SparkSession, model: NgramModel) -> NgramModel:
    def compute_count_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for length, table in model.ngrams.items():
                if shard < table.shards:
                    counts = table.first_values(shard).astype(np.int64)
                    counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[
                        1:
                    ].tolist()
                    row = [length, int(counts.sum()), *counts_of_counts]
                    yield pa.record_batch([[value] for value in row], column_names)

    column_names = ["length", "total", "once", "twice", "thrice", "four_times", "more"]
    schema = ", ".join(f"{name} long" for name in column_names)
    histograms = spark.range(max(model.shards)).mapInArrow(
        compute_count_histograms, schema
    )
    by_length = sorted(histograms.groupBy("length").sum(*column_names[1:]).collect())
    _, total, n1, n2, *n3_plus = by_length[0]
    discounts = [estimate_discounts(row[2:6]) for row in by_length]
    return replace(
        model, discounts=discounts, empty_context=[total, n1, n2, sum(n3_plus)]
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if all(counts_of_counts):
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _score_texts(model: NgramModel, texts: pa.Array) -> pa.Array:
    hashes, lengths = _token_hashes(texts)
    ids, frequencies = model.find_words(hashes)
    padded, positions = _pad_with_start_symbols(ids, lengths, model.order)

    probability = np.full(len(positions), 1 / (model.words + 1))
    context_total = model.empty_context[0]
    backoff_mass = np.dot(model.discounts[0], model.empty_context[1:])
    for length, discounts in enumerate(model.discounts, 1):
        entries = model.find_ngrams(
            [np.roll(padded, lag) for lag in reversed(range(length))]
        )
        counts = entries[0][positions]
        mass = (
            counts
            - np.append(0, discounts)[np.minimum(counts, 3)]
            + backoff_mass * probability
        )
        np.divide(
            mass, context_total, out=probability, where=np.greater(context_total, 0)
        )
        if length < model.order:
            context_total = entries[1][positions - 1]
            backoff_mass = sum(map(np.multiply, model.discounts[length], entries[2:]))[
                positions - 1
            ]

    base_probability = (frequencies + 1) / (model.tokens + model.words + 1)
    sum_per_text = partial(np.bincount, segment_ids(lengths))
    fields = [
        lengths,
        *map(
            sum_per_text,
            (frequencies > 0, np.log10(base_probability), np.log10(probability)),
        ),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_tokens", "n_known", "base_score", "score"]
    )
