"""Language identification using kernel ridge regression with a string kernel.

The *blended spectrum presence kernel* counts the character n-grams, up to a maximum length, that
two texts share, and is cosine-normalised. The Nyström method restricts the regression to a few
*landmark* texts, so each task only accumulates a small system of normal equations. One regression
is fitted per language (one-vs-rest).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfproof.llm.batches import RaggedArray, distinct, split_batches
from shelfproof.llm.corpus import select_id_and_text
from shelfproof.llm.sampling import sample_per_label
from shelfproof.operators.reuse import materialize, ensure_min_partitions

UNDETERMINED = "und"

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_BATCH = 64
_COLUMNS_PER_BATCH = 4096
_CHARS_PER_BATCH = 1 << 20
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    Attributes:
        weights: the landmark presence matrix times the dual coefficients, one column per language.
            Multiplying a text's presence vector by it gives the weighted sum of its kernel values.
    """

    languages: list[str]
    longest_ngram: int
    weights: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and the regression `score`, clipped to [0, 1], for each row.

        Predictions use only the text, without truncation. Null texts and texts without letters get
        `und` and 0, as do all texts if there was no training data. Ties are broken alphabetically.
        """
        texts = ensure_min_partitions(select_id_and_text(documents)).withColumn(
            "has_letter", _has_letter()
        )
        return texts.mapInArrow(
            self._predict, "doc_id long, lang_pred string, score double"
        )

    def _predict(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*self.languages, UNDETERMINED])
        for batch in split_batches(batches):
            scores = _project_texts(
                batch["text"], self.longest_ngram, self.weights.__getitem__
            )
            has_letter = np.asarray(batch["has_letter"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(
                        np.where(has_letter, scores.argmax(1), len(labels) - 1)
                    ),
                    "score": np.where(has_letter, scores.max(1).clip(0, 1), 0.0),
                }
            )


def fit_language_identifier(
    documents: DataFrame,
    examples_per_language: int = 2000,
    landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 0.1,
) -> LanguageIdentifier:
    """Fit a model on `text` and `lang`, sampling at most `examples_per_language` per language.

    Rows with no language or no letters are ignored, and duplicate texts count once. Landmarks are
    stratified evenly by language; `landmarks` should allow several per language.
    """
    labelled = select_id_and_text(documents, col("lang").cast("string"))
    examples = materialize(
        sample_per_label(labelled, "lang", examples_per_language).filter(_has_letter())
    )
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    if not languages:
        return LanguageIdentifier(
            [UNDETERMINED], longest_ngram, np.zeros((_NUM_BUCKETS, 1))
        )

    landmark_examples = examples.orderBy("draw", "lang").limit(landmarks)
    spectra = landmark_examples.mapInArrow(
        partial(_hash_ngram_batches, longest_ngram), "buckets array<int>"
    ).toArrow()
    basis = _LandmarkMatrix(
        list(RaggedArray.of_lists(spectra["buckets"].combine_chunks()).rows())
    )
    n_landmarks = len(basis.spectra)
    matrix_entries = (
        ensure_min_partitions(examples)
        .mapInArrow(
            partial(_accumulate_normal_equations, basis, languages, longest_ngram),
            "i long, x double",
        )
        .groupBy("i")
        .agg(F.sum("x").alias("x"))
        .toArrow()
    )
    equations = matrix_entries.sort_by("i")["x"].to_numpy().reshape(n_landmarks, -1)
    penalty = ridge * _multiply_presence_matrix(
        basis.spectra, basis.columns
    ) + 1e-8 * np.eye(n_landmarks)
    coefficients = np.linalg.solve(
        equations[:, :n_landmarks] + penalty, equations[:, n_landmarks:]
    )

    weights = np.zeros((_NUM_BUCKETS, len(languages)))
    for buckets, row in zip(basis.spectra, coefficients):
        weights[buckets] += row / np.sqrt(len(buckets))
    return LanguageIdentifier(languages, longest_ngram, weights)


def hash_ngrams(text: bytes, longest_ngram: int) -> np.ndarray:
    """Return the distinct n-gram hash buckets of lowercased text, with ASCII non-letters as spaces."""
    normalized = (
        f" {text.translate(_LETTERS_ONLY_TABLE).decode(errors='replace').lower()} "
    )
    buckets = np.empty(0, np.uint32)
    for start in range(0, len(normalized), _CHARS_PER_BATCH):
        chunk = normalized[start : start + _CHARS_PER_BATCH + longest_ngram - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, longest_ngram):
            hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER)
        buckets = distinct(
            np.append(buckets, np.concatenate(hashes) >> np.uint32(32 - _BUCKET_BITS))
        )
    return buckets


class _LandmarkMatrix:
    """The normalised, bit-packed presence matrix of the landmarks."""

    def __init__(self, spectra: list[np.ndarray]):
        self.spectra = spectra
        self._scales = np.array([len(buckets) for buckets in spectra]) ** -0.5
        self._bits = np.zeros((_NUM_BUCKETS, -(-len(spectra) // 8)), np.uint8)
        for index, buckets in enumerate(spectra):
            self._bits[buckets, index // 8] |= 128 >> index % 8

    def columns(self, buckets: np.ndarray) -> np.ndarray:
        return (
            np.unpackbits(self._bits[buckets], axis=1, count=len(self.spectra))
            * self._scales
        )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _hash_ngram_batches(
    longest_ngram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        spectra = [
            hash_ngrams(t, longest_ngram)
            for t in batch["text"].cast(pa.binary()).to_pylist()
        ]
        yield pa.record_batch(
            {"buckets": RaggedArray.of_rows(spectra, np.int32).to_lists()}
        )


def _accumulate_normal_equations(
    basis: _LandmarkMatrix,
    languages: list[str],
    longest_ngram: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of [K'K | K'Y] as (flat index, value) rows."""
    partial_sum = np.zeros((len(basis.spectra), len(basis.spectra) + len(languages)))
    for batch in split_batches(batches):
        kernel = _project_texts(batch["text"], longest_ngram, basis.columns)
        targets = np.asarray(batch["lang"])[:, None] == np.array(languages, object)
        partial_sum += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"i": np.arange(partial_sum.size), "x": partial_sum.ravel()})


def _project_texts(
    texts: pa.Array, longest_ngram: int, get_matrix_rows: Callable
) -> np.ndarray:
    spectra = [
        hash_ngrams(text, longest_ngram) for text in texts.cast(pa.binary()).to_pylist()
    ]
    blocks = (
        spectra[i : i + _TEXTS_PER_BATCH]
        for i in range(0, len(spectra), _TEXTS_PER_BATCH)
    )
    return np.vstack(
        [_multiply_presence_matrix(block, get_matrix_rows) for block in blocks]
    )


def _multiply_presence_matrix(
    spectra: list[np.ndarray], get_matrix_rows: Callable
) -> np.ndarray:
    """Multiply the texts' normalised presence matrix by a matrix with one row per bucket.

    Only buckets present in these texts become columns, and they are multiplied in bounded batches.
    """
    buckets = RaggedArray.of_rows(spectra, np.intp)
    bucket_to_column = np.zeros(_NUM_BUCKETS, np.int32)
    bucket_to_column[buckets.values] = 1
    used_buckets = np.flatnonzero(bucket_to_column)
    bucket_to_column[used_buckets] = np.arange(len(used_buckets))
    presence = np.zeros((len(spectra), len(used_buckets)), bool)
    presence[buckets.owners(), bucket_to_column[buckets.values]] = True
    product = sum(
        presence[:, start : start + _COLUMNS_PER_BATCH].astype(float)
        @ get_matrix_rows(used_buckets[start : start + _COLUMNS_PER_BATCH])
        for start in range(0, len(used_buckets), _COLUMNS_PER_BATCH)
    )
    return product / np.sqrt(buckets.sizes)[:, None]
