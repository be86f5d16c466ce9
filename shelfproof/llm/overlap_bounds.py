"""Pruning of oversized LSH buckets without pairwise comparisons.

Documents with the same long boilerplate collide in buckets even when they are not duplicates.
However, a set's overlap with another component is bounded by the number of shingles its own
component shares with the rest of the bucket. That count needs only aggregations, and the bound is
exact, so it introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from shelfproof.llm.batches import RaggedArray, split_batches
from shelfproof.llm.joins import join_skewed_groups, with_texts
from shelfproof.llm.minhash import MinHasher
from shelfproof.operators.reuse import materialize

_COMPONENT_KEY = ["bucket", "component_id"]


def within_reach(members: DataFrame, corpus: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return the `members` with enough overlap to possibly match another component in their bucket.

    `members` must contain the document key, `bucket`, `component_id`, `n_shingles` and `smallest`
    (the smallest set size in the bucket). The union of a member and any candidate is at least the
    member's own size, and at least the sum of both sizes minus their overlap.
    """
    members = materialize(members)
    shared_counts = _count_shared_shingles(with_texts(members, corpus), hasher)
    component_stats = materialize(
        members.groupBy(*_COMPONENT_KEY).count().join(shared_counts, _COMPONENT_KEY)
    )
    max_overlap = least("shared", "n_shingles")
    min_union = col("n_shingles") + greatest(col("smallest") - max_overlap, lit(0))
    return (
        join_skewed_groups(members, component_stats, _COMPONENT_KEY, "count")
        .filter(hasher.reaches_threshold(max_overlap, min_union))
        .select(members.columns)
    )


def _count_shared_shingles(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Count each component's `shared` shingles as its total minus those exclusive to it.

    This avoids the skew of sending every row for a very common shingle to a single task.
    """
    component_shingles = (
        texts.select(*_COMPONENT_KEY, "text")
        .mapInArrow(
            partial(_explode_shingles, hasher),
            "bucket long, component_id long, shingle long",
        )
        .distinct()
    )
    exclusive_shingles = (
        component_shingles.groupBy("bucket", "shingle")
        .agg(F.min("component_id").alias("component_id"), count("*").alias("holders"))
        .filter(col("holders") == 1)
    )
    return (
        component_shingles.select(*_COMPONENT_KEY, lit(1).alias("shared"))
        .union(exclusive_shingles.select(*_COMPONENT_KEY, lit(-1)))
        .groupBy(*_COMPONENT_KEY)
        .agg(F.sum("shared").alias("shared"))
    )


def _explode_shingles(
    hasher: MinHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = RaggedArray.of_rows(hasher.shingle_sets(batch["text"]), np.int64)
        component_keys = batch.select(_COMPONENT_KEY).take(shingle_sets.owners())
        yield component_keys.append_column("shingle", pa.array(shingle_sets.values))
