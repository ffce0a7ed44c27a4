"""Language identification using hyperdimensional computing.

Each letter is assigned a random vector of 1 and -1. An n-gram's vector *binds* its letter vectors
by rotating each by its position and multiplying them element-wise. A text's profile *bundles*
(sums) its n-gram vectors, and a language's prototype bundles the profiles of its texts. The
predicted language is the one whose prototype has the highest cosine similarity with the text's
profile (Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016).

Letters are lowercased and runs of other characters collapse to a single space. Each n-gram is
weighted by the square root of its count so that a repeated word does not dominate the profile.
Each row, including duplicates, is counted and classified independently and without truncation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.execution import register_package_by_value
from stationcast.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    hash_rows,
    iter_text_slices,
)
from stationcast.llm.frames import map_texts, cache_per_worker, with_struct_fields

UNDETERMINED = "und"

# Limits the size of the model, which is collected to the driver and broadcast.
MAX_LANGUAGES = 1000

_SLICE_BYTES = 1 << 20
_NGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class HypervectorEncoder:
    """Encodes texts as profiles of size `dimensions` from character n-grams of length `letters`."""

    dimensions: int = 2048
    letters: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64 or self.letters < 1:
            raise ValueError(
                "dimensions must be a multiple of 64, and letters at least 1"
            )

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the hypervector of each n-gram, given as a row of code points."""
        alphabet, symbols = np.unique(ngrams, return_inverse=True)
        hash_inputs = np.broadcast_arrays(
            self.seed, alphabet[:, None], np.arange(self.dimensions // 64)
        )
        sign_bits = (
            hash_rows(*map(np.ravel, hash_inputs))
            .view(np.uint8)
            .reshape(len(alphabet), -1)
        )
        # Vectors are stored as sign bits, so element-wise multiplication is XOR.
        bound_bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position, column in enumerate(symbols.reshape(ngrams.shape).T):
            bound_bits ^= np.roll(sign_bits, position, axis=1)[column]
        return (1 - 2 * np.unpackbits(bound_bits, axis=1).view(np.int8)).astype(
            np.float32
        )

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum text profiles by zero-based group id, scaling each to roughly the same norm."""
        text_ids, ngram_ids, ngrams = self._find_ngrams(texts)
        pair_keys, counts = np.unique(
            ngram_ids * len(texts) + text_ids, return_counts=True
        )
        ngram_ids, text_ids = np.divmod(pair_keys, len(texts))
        weights = np.sqrt(counts / np.bincount(text_ids, counts)[text_ids]).astype(
            np.float32
        )

        bundles = np.zeros((group_ids.max() + 1, self.dimensions), np.float32)
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            vectors = self.bind(ngrams[start : start + _NGRAM_BATCH_SIZE])
            batch_slice = slice(
                *np.searchsorted(ngram_ids, [start, start + len(vectors)])
            )
            flat_indices = (
                group_ids[text_ids[batch_slice]] * len(vectors)
                + ngram_ids[batch_slice]
                - start
            )
            group_weights = np.zeros(len(bundles) * len(vectors), np.float32)
            np.add.at(group_weights, flat_indices, weights[batch_slice])
            bundles += group_weights.reshape(len(bundles), -1) @ vectors
        return bundles

    def _find_ngrams(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and n-gram id of each occurrence, and each n-gram's code points."""
        padding = " " * (self.letters - 1)
        strings = [
            f" {text.decode(errors='replace')}{padding}" for text in texts.to_pylist()
        ]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        unique_code_points, symbols = _unique_with_inverse(code_points)
        normalized = [
            ord(c.lower()[0] if c.isalpha() else " ")
            for c in map(chr, unique_code_points.tolist())
        ]
        alphabet, symbol_map = np.unique(normalized, return_inverse=True)
        symbols = symbol_map[symbols]

        # Space is symbol 0. Collapse runs of spaces, except for the padding at the end of a text.
        offsets = lengths_to_offsets(np.array([len(string) for string in strings]))
        keep_mask = symbols > 0
        keep_mask[1:] |= symbols[:-1] > 0
        keep_mask[(offsets[:-1, None] - np.arange(self.letters)).ravel()] = True
        keep_indices = np.flatnonzero(keep_mask)
        symbols = symbols[keep_indices]
        text_ids = segment_ids(np.diff(np.searchsorted(keep_indices, offsets)))

        n_windows = len(symbols) - self.letters + 1
        ngram_ids = symbols[:n_windows]
        ngrams = alphabet[:, None]
        for position in range(1, self.letters):
            ngram_keys, ngram_ids = _unique_with_inverse(
                ngram_ids * len(alphabet) + symbols[position : position + n_windows]
            )
            prefix_ids, last_symbols = np.divmod(ngram_keys, len(alphabet))
            ngrams = np.column_stack([ngrams[prefix_ids], alphabet[last_symbols]])
        has_letter = (ngrams != ord(" ")).any(axis=1)
        valid = (text_ids[:n_windows] == text_ids[-n_windows:]) & has_letter[ngram_ids]
        return text_ids[:n_windows][valid], ngram_ids[valid], ngrams


@dataclass(frozen=True)
class LanguageModel:
    """A unit-norm prototype vector for each language in the sorted list `languages`."""

    space: HypervectorEncoder
    languages: list[str]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Two standard deviations of the cosine similarity of a text to an unrelated language."""
        return 2 / self.space.dimensions**0.5

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return `lang_pred` and `score` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = self.space.bundle(texts, np.arange(len(texts)))
            has_letters = profiles.any(axis=1)
            similarities = (_l2_normalize(profiles) @ self.prototypes.T)[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1)
        fields = [pa.array(labels, pa.string()), scores]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def train(
    docs: DataFrame, encoder: HypervectorEncoder = HypervectorEncoder()
) -> LanguageModel:
    """Train a prototype for each `lang` from all its texts. Rows with a null `lang` are ignored."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                labels = batch["lang"][rows].dictionary_encode()
                bundles = encoder.bundle(
                    texts, labels.indices.to_numpy().astype(np.int64)
                )
                for language, bundle in zip(labels.dictionary.to_pylist(), bundles):
                    if bundle.any():
                        totals[language] = totals.get(language, 0) + bundle.astype(
                            np.float64
                        )
                _check_language_count(len(totals))
        for language, total in totals.items():
            lang_values = [language] * len(total)
            dimensions = np.arange(len(total))
            yield pa.record_batch(
                {"lang": lang_values, "dimension": dimensions, "value": total}
            )

    register_package_by_value()
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    partial_sums = labelled.mapInArrow(
        compute_partial_sums, "lang string, dimension long, value double"
    )
    sums = partial_sums.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    table = sums.limit((MAX_LANGUAGES + 1) * encoder.dimensions).toArrow()
    table = table.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    languages = table["lang"].unique().to_pylist()
    _check_language_count(len(languages))
    prototypes = table["value"].to_numpy().reshape(-1, encoder.dimensions)
    return LanguageModel(
        encoder, languages, _l2_normalize(prototypes).astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine similarity to its prototype, clipped to [0, 1].

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages. Ties resolve to the first language by name. Other columns pass through; those
    with an output's name are replaced.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    fields = "lang_pred string, score double"
    prediction = map_texts(
        "text", lambda texts: get_model().predict(texts), fields, _SLICE_BYTES
    )
    return with_struct_fields(docs, prediction)


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return `np.unique` with inverse indices, avoiding the sort when the value range is small."""
    if values.max() > 4 * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[values]
