"""Grade documents using ordinal regression with a cumulative logit link.

A single weight vector over hashed features gives each text a score s. The probability that its
grade exceeds the k-th grade is sigmoid(s - threshold[k]), with increasing thresholds. All grades
therefore share the same weights, and the probabilities always respect the grade order.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from shelfproof.llm.batches import (
    RaggedArray,
    EncodedWords,
    distinct,
    hash_strings,
    split_batches,
)
from shelfproof.llm.corpus import select_id_and_text
from shelfproof.llm.optimize import minimize
from shelfproof.operators.ranking import take_ordered
from shelfproof.operators.reuse import broadcast_or_materialize, ensure_min_partitions

NUM_FEATURES = 1 << 18

# The lowest feature indices are reserved for unhashed text length and lexical diversity buckets.
_LENGTH_BUCKETS = 32
_DIVERSITY_BUCKETS = 16
_NUM_STAT_FEATURES = _LENGTH_BUCKETS * (_DIVERSITY_BUCKETS + 2)
_G_STATISTIC_THRESHOLD = 60.0


@dataclass(frozen=True)
class Grader:
    """A fitted model: ascending `grades`, the `thresholds` between them, and shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def predict(
        self, documents: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Grade each document's full text and flag those likely to reach `min_grade`.

        Returns one row per input row: `doc_id`, `expected_grade`, `tail_probability` (of
        `min_grade` or higher) and `kept` (whether that is at least `min_probability`). Null text is
        treated as empty. A model fitted without ratings predicts nulls and keeps every row.
        """
        schema = "doc_id long, expected_grade double, tail_probability double"
        graded = ensure_min_partitions(select_id_and_text(documents)).mapInArrow(
            partial(self._grade, min_grade), schema
        )
        return graded.withColumn(
            "kept", coalesce(col("tail_probability") >= min_probability, lit(True))
        )

    def probabilities(self, features: RaggedArray) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        cutpoints = np.concatenate(([-np.inf], self.thresholds, [np.inf]))
        return np.diff(
            _sigmoid(cutpoints - _compute_scores(features, self.weights)[:, None]),
            axis=1,
        )

    def _grade(self, min_grade: float, batches: Iterable[pa.RecordBatch]) -> Iterator:
        for batch in split_batches(batches):
            expected_grade = tail_prob = pa.nulls(len(batch), pa.float64())
            if len(self.grades):
                probs = self.probabilities(extract_text_features(batch["text"]))
                expected_grade = probs @ self.grades
                tail_prob = probs @ (self.grades >= min_grade)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_grade": expected_grade,
                    "tail_probability": tail_prob,
                }
            )


def fit_grader(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    ridge: float = 0.0001,
    iterations: int = 60,
) -> Grader:
    """Fit a grader on a sample of at most `max_examples` `ratings` (`doc_id`, numeric `grade`).

    Ratings with a null grade or no matching document are ignored. Duplicate rows count once;
    different ratings of the same document are all used.
    """
    valid_ratings = ratings.select(
        col("doc_id").cast("long"), col("grade").cast("double")
    ).dropna()
    sort_keys = [xxhash64("doc_id", "grade"), "doc_id", "grade"]
    sample = broadcast_or_materialize(
        take_ordered(valid_ratings.distinct(), sort_keys, max_examples), max_examples
    )
    examples = (
        select_id_and_text(documents)
        .join(sample, "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
        .mapInArrow(_featurize, "doc_id long, grade double, features array<int>")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    )
    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return Grader(grades, np.empty(0), np.zeros(NUM_FEATURES))

    features = RaggedArray.of_lists(examples["features"].combine_chunks())
    relevance = _compute_feature_relevance(features, levels)
    loss_fn = partial(ordinal_loss, features, levels, relevance, ridge)
    parameters = minimize(loss_fn, np.zeros(NUM_FEATURES + len(grades) - 1), iterations)
    return Grader(
        grades,
        _decode_thresholds(parameters[NUM_FEATURES:]),
        parameters[:NUM_FEATURES] * relevance,
    )


def extract_text_features(texts: pa.Array) -> RaggedArray:
    """Return each text's feature indices: words, prefixes, suffixes, length and lexical diversity."""
    words = EncodedWords.of(texts)
    stripped = pc.ascii_trim(
        words.vocabulary.view(pa.string()), string.punctuation
    ).view(pa.binary())
    prefixes = pc.binary_slice(stripped, 0, 4)
    suffixes = pc.binary_slice(words.vocabulary, -2)
    hashes = np.stack(
        [
            hash_strings(stripped),
            hash_strings(prefixes) + 1,
            hash_strings(suffixes) + 2,
        ],
        axis=1,
    )
    buckets = (
        _NUM_STAT_FEATURES + hashes % (NUM_FEATURES - _NUM_STAT_FEATURES)
    ).astype(np.int32)
    rows = []
    for codes in words.codes.rows():
        unique_codes = distinct(codes)
        length_feature = len(codes).bit_length() * (_DIVERSITY_BUCKETS + 2)
        diversity_feature = (
            length_feature
            + 1
            + _DIVERSITY_BUCKETS * len(unique_codes) // max(len(codes), 1)
        )
        rows.append(
            np.append(
                distinct(buckets[unique_codes].ravel()),
                [length_feature, diversity_feature],
            )
        )
    return RaggedArray.of_rows(rows, np.int32)


def ordinal_loss(
    features: RaggedArray,
    levels: np.ndarray,
    leeway: np.ndarray,
    ridge: float,
    parameters: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the L2-regularised negative log-likelihood and its gradient.

    `parameters` holds the weights before scaling by `leeway` (the per-feature relevance), then the
    first threshold, then the log gaps between consecutive thresholds.
    """
    weights = parameters[:NUM_FEATURES]
    threshold_params = parameters[NUM_FEATURES:]
    cutpoints = np.concatenate(
        ([-np.inf], _decode_thresholds(threshold_params), [np.inf])
    )
    scores = _compute_scores(features, weights * leeway)
    upper = cutpoints[levels + 1] - scores
    lower = cutpoints[levels] - scores
    gap_factor = -np.expm1(lower - upper)
    nll = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor))

    upper_grad = -_sigmoid(-upper) - (1 - gap_factor) / gap_factor
    lower_grad = _sigmoid(lower) + (1 - gap_factor) / gap_factor
    score_grad = np.repeat(
        -(upper_grad + lower_grad) * _scales(features), features.sizes
    )
    cutpoint_grad = np.bincount(levels + 1, upper_grad, len(cutpoints)) + np.bincount(
        levels, lower_grad, len(cutpoints)
    )
    threshold_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )
    weight_grad = (
        np.bincount(features.values, score_grad, NUM_FEATURES) * leeway
        + ridge * weights
    )
    return nll + ridge * (weights @ weights) / 2, np.concatenate(
        [weight_grad, threshold_grad]
    )


def _compute_feature_relevance(features: RaggedArray, levels: np.ndarray) -> np.ndarray:
    """Compute a scale from 0 to 1 for each weight, by a G-test of its feature against the grades.

    Without it, the model would overfit on the many rare words before learning the informative ones.
    """
    cell_indices = np.repeat(levels, features.sizes) * NUM_FEATURES + features.values
    observed = np.bincount(
        cell_indices, minlength=(levels.max() + 1) * NUM_FEATURES
    ).reshape(-1, NUM_FEATURES)
    expected = np.outer(observed.sum(axis=1) / observed.sum(), observed.sum(axis=0))
    log_ratio = np.log(
        np.divide(observed, expected, out=np.ones(observed.shape), where=observed > 0)
    )
    g_statistic = 2 * (observed * log_ratio).sum(axis=0)
    return (g_statistic / (g_statistic + _G_STATISTIC_THRESHOLD)) ** 2


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        features = extract_text_features(batch["text"]).to_lists()
        yield batch.select(["doc_id", "grade"]).append_column("features", features)


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _compute_scores(features: RaggedArray, weights: np.ndarray) -> np.ndarray:
    return RaggedArray(weights[features.values], features.bounds).sums() * _scales(
        features
    )


def _scales(features: RaggedArray) -> np.ndarray:
    """Return length normalisation factors.

    These are weaker than L2 normalisation, which would dilute a few informative words in a long text.
    """
    return features.sizes**-0.25


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))
