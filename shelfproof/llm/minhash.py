"""Shingling, MinHash signatures, and a sequential test for pruning candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from shelfproof.llm.batches import RaggedArray, EncodedWords, distinct, hash_strings

_Sizes = TypeVar("_Sizes", np.ndarray, Column)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512
# Signatures store one byte per MinHash value, so distinct values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        threshold: Minimum Jaccard similarity for two sets to match, treated as an exact decimal.
        miss_probability: False negative probability for a pair exactly at the threshold, incurred
            once for banding and once per batch. It drops sharply for more similar pairs.
        band_rows: Number of MinHash values per band. The number of bands is derived from it.
        batch_hashes: Number of additional MinHash values compared in each pruning batch.
        batches: Number of pruning batches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_hashes: int = 32
    batches: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.band_rows, self.batch_hashes, self.batches) < 1:
            raise ValueError(
                "the sizes of shingles, bands and batches must be positive"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def fewest_agreements(self, n_compared: int) -> int:
        """Return the minimum number of matching hashes a pair needs to avoid being pruned.

        With fewer, the posterior probability of meeting the threshold is below `miss_probability`.
        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior, whose
        mass above p equals the Binomial(n + 1, p) CDF at m.
        """
        p = self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY
        n = n_compared + 1
        cdf = accumulate(
            math.comb(n, m) * p**m * (1 - p) ** (n - m) for m in range(n_compared)
        )
        return sum(prob < self.miss_probability for prob in cdf)


class MinHasher:
    """Hash functions and pruning thresholds derived from a `SimilarityConfig`."""

    def __init__(self, similarity: SimilarityConfig):
        self.similarity = similarity
        self._banded = similarity.bands * similarity.band_rows
        n_hashes = self._banded + similarity.batch_hashes * similarity.batches
        seeds = np.array(
            [xxhash.xxh3_64_intdigest(b"", seed) for seed in range(n_hashes)], np.uint64
        )
        self._permutations = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        self._band_weights = seeds[: self._banded] | np.uint64(1)
        self._bounds = [
            similarity.fewest_agreements(similarity.batch_hashes * (batch + 1))
            for batch in range(similarity.batches)
        ]
        self._threshold = Fraction(str(similarity.threshold))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words, shingle_sets = EncodedWords.of(texts), []
        for word_hashes in RaggedArray(
            hash_strings(words.vocabulary)[words.codes.values], words.codes.bounds
        ).rows():
            shingles = word_hashes
            for offset in range(
                1, min(self.similarity.shingle_words, len(word_hashes))
            ):
                shingles = shingles[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
            shingle_sets.append(distinct(shingles))
        return shingle_sets

    def sign(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return band keys and signature bytes, one row per set, from separate MinHash values."""
        minhashes = np.full(
            (len(shingle_sets), len(self._permutations)), 2**32 - 1, np.uint32
        )
        for row, shingles in zip(minhashes, shingle_sets):
            high_bits = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
            for start in range(0, len(high_bits), _SHINGLES_PER_BATCH):
                permuted = (
                    high_bits[start : start + _SHINGLES_PER_BATCH] * self._permutations
                )
                np.minimum(row, permuted.min(axis=0), out=row)
        weighted = minhashes[:, : self._banded] * self._band_weights
        band_keys = weighted.reshape(len(shingle_sets), self.similarity.bands, -1).sum(
            axis=2
        )
        return band_keys.view(np.int64), minhashes[:, self._banded :].astype(np.uint8)

    def plausible(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row index pairs that meet the pruning threshold after each signature batch."""
        match_counts = np.zeros(len(pairs), np.int64)
        batches = signatures.reshape(len(signatures), len(self._bounds), -1).swapaxes(
            0, 1
        )
        for batch, min_matches in zip(batches, self._bounds):
            match_counts += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            keep_mask = match_counts >= min_matches
            pairs = pairs[keep_mask]
            match_counts = match_counts[keep_mask]
        return pairs

    def linked(
        self, query_set: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Check which candidates meet the exact Jaccard threshold with a non-empty `query_set`."""
        candidates = RaggedArray.of_rows(candidate_sets, np.uint64)
        in_query = (
            query_set.take(np.searchsorted(query_set, candidates.values), mode="clip")
            == candidates.values
        )
        intersection_sizes = np.add.reduceat(
            in_query, candidates.bounds[:-1], dtype=np.int64
        )
        return self.reaches_threshold(
            intersection_sizes, len(query_set) + candidates.sizes - intersection_sizes
        )

    def reaches_threshold(
        self, intersection_size: _Sizes, union_size: _Sizes
    ) -> _Sizes:
        """Check the Jaccard threshold using integer arithmetic to avoid rounding errors."""
        return (
            intersection_size * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
