"""Document scoring with a subword unigram model, marginalized over all segmentations.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices
and its probability is their product. Each distinct word in the corpus is therefore scored once.
Scores for the most frequent words are sent to every task, and the rest are joined; none of the
joined words is frequent enough to cause skew.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
)

from shelfproof.llm.batches import (
    RaggedArray,
    EncodedWords,
    sizes_to_bounds,
    split_batches,
)
from shelfproof.llm.corpus import select_id_and_text
from shelfproof.llm.lattice import END_MARKER, Vocabulary
from shelfproof.operators.reuse import materialize, ensure_min_partitions

_SUM_COLUMNS = ("n_known", "base_score", "score")
_PARTIAL_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double,"
    " rare array<binary>"
)
_MAX_KEY_LENGTH = 32
_COUNT_BATCH_BYTES = 8 << 20


def score_likelihood(
    documents: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | bool = False,
    adaptations: int = 1,
    prior_weight: float = 10_000.0,
    common_words: int = 200_000,
) -> DataFrame:
    """Compute the log10 probability of each full text, training on rows that are not `held_out`.

    Texts are ASCII-lowercased and split on ASCII whitespace, and an end marker token is appended.

    Args:
        vocabulary: The fixed set of subword pieces and their initial scores.
        adaptations: Number of times the scores are re-estimated from the expected piece counts over
            all training texts, with the existing scores acting as a prior worth `prior_weight`
            pieces. With 0, the initial scores are used unchanged.
        common_words: Maximum number of words sent to every task. Does not affect the result.

    Returns one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (a word unigram baseline with add-one smoothing) and
    `score`. A null or empty text contains only the end marker. Duplicate rows are all counted, and
    ids do not affect scoring. Without training texts, the initial scores are retained. Empty input
    produces an empty result.
    """
    is_held_out = coalesce(lit(held_out), lit(False)).alias("held_out")
    corpus = ensure_min_partitions(select_id_and_text(documents, is_held_out))
    token_counts = materialize(
        corpus.mapInArrow(_count_tokens, "token binary, occurrences long, trained long")
        .groupBy("token")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.sum("trained").alias("trained")
        )
    )
    train_tokens, vocab_size, min_common_count = _compute_token_stats(
        token_counts, common_words
    )
    for _ in range(adaptations):
        vocabulary = vocabulary.reweighted(
            _compute_expected_counts(token_counts, vocabulary), prior_weight
        )

    @arrow_udf("double")
    def score_words(words: pa.Array) -> pa.Array:
        return pa.array(vocabulary.log_marginals(words) / math.log(10))

    token_scores = materialize(
        ensure_min_partitions(token_counts).select(
            _token_key(col("token")).alias("key"),
            "occurrences",
            (col("trained") > 0).cast("long").alias("n_known"),
            log10((col("trained") + 1) / (train_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
            score_words("token").alias("score"),
        )
    )
    common = (
        token_scores.filter(col("occurrences") >= min_common_count)
        .drop("occurrences")
        .toArrow()
    )
    partial_sums = materialize(
        corpus.mapInArrow(
            partial(_score_common_tokens, common), _PARTIAL_SCHEMA
        ).withColumn("row", monotonically_increasing_id())
    )
    rare_sums = (
        partial_sums.select("row", explode("rare").alias("key"))
        .join(token_scores.filter(col("occurrences") < min_common_count), "key")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    return (
        partial_sums.join(rare_sums, "row", "left")
        .withColumns(
            {
                name: col(name) + coalesce(f"rare_{name}", lit(0))
                for name in _SUM_COLUMNS
            }
        )
        .withColumn("train_tokens", lit(train_tokens).cast("long"))
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


def _compute_token_stats(
    token_counts: DataFrame, common_words: int
) -> tuple[int, int, int]:
    """Return the total and distinct training token counts, and the common-word frequency cutoff.

    At most `common_words` words have a frequency at or above the cutoff.
    """
    # Bin the counts by their six most significant bits.
    bin_width = expr("shiftleft(1L, greatest(length(bin(occurrences)) - 6, 0))")
    histogram = (
        token_counts.groupBy(
            (col("occurrences") - col("occurrences") % bin_width).alias("least")
        )
        .agg(count("*"), F.sum("trained"), count_if(col("trained") > 0))
        .collect()
    )
    train_tokens = vocab_size = n_words = 0
    min_common_count = 2**63 - 1
    for lower_bound, bin_size, n_train, n_known in sorted(histogram, reverse=True):
        train_tokens = train_tokens + n_train
        vocab_size = vocab_size + n_known
        n_words = n_words + bin_size
        min_common_count = lower_bound if n_words <= common_words else min_common_count
    return train_tokens, vocab_size, min_common_count


def _compute_expected_counts(
    token_counts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.pieces))
        for batch in batches:
            counts += vocabulary.expected_counts(
                batch["token"], batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = ensure_min_partitions(
        token_counts.filter("trained > 0")
    ).mapInArrow(count_pieces, "piece long, uses double")
    totals = partial_counts.groupBy("piece").sum("uses").toArrow()
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(vocabulary.pieces)
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    (codes, bounds), vocabulary = EncodedWords.of(texts)
    codes_with_end = RaggedArray(
        np.insert(codes, bounds[1:], len(vocabulary)), bounds + np.arange(len(bounds))
    )
    return EncodedWords(
        codes_with_end, pa.concat_arrays([vocabulary, pa.array([END_MARKER])])
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=_COUNT_BATCH_BYTES):
        codes, vocabulary = _tokenize(batch["text"])
        train_mask = np.repeat(~np.asarray(batch["held_out"]), codes.sizes)
        yield pa.record_batch(
            {
                "token": vocabulary,
                "occurrences": np.bincount(codes.values),
                "trained": np.bincount(
                    codes.values[train_mask], minlength=len(vocabulary)
                ),
            }
        )


def _token_key(token: Column) -> Column:
    """Return the token's join key: the token itself, or its SHA-256 if long, to bound key size."""
    return when(length(token) < _MAX_KEY_LENGTH, token).otherwise(
        unhex(sha2(token, 256))
    )


def _score_common_tokens(
    common: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial sums over common tokens and the join keys of its `rare` tokens."""
    metrics = {name: np.append(common[name].to_numpy(), 0) for name in _SUM_COLUMNS}
    for batch in split_batches(batches, limit=_COUNT_BATCH_BYTES):
        codes, vocabulary = _tokenize(batch["text"])
        is_long = pc.greater_equal(pc.binary_length(vocabulary), _MAX_KEY_LENGTH)
        digests = [
            hashlib.sha256(token).digest()
            for token in vocabulary.filter(is_long).to_pylist()
        ]
        keys = pc.replace_with_mask(vocabulary, is_long, pa.array(digests, pa.binary()))
        common_idx = (
            pc.index_in(keys, common["key"]).fill_null(-1).to_numpy()[codes.values]
        )
        rare_counts = RaggedArray(
            (common_idx < 0).astype(np.int64), codes.bounds
        ).sums()
        rare_keys = keys.take(codes.values[common_idx < 0])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": codes.sizes,
            }
            | {
                name: RaggedArray(metrics[name][common_idx], codes.bounds).sums()
                for name in _SUM_COLUMNS
            }
            | {
                "rare": pa.ListArray.from_arrays(
                    sizes_to_bounds(rare_counts), rare_keys
                )
            }
        )
