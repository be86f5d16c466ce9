"""Joins against skewed, corpus-sized tables, where one key may account for a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, struct

from shelfproof.llm.corpus import DOCUMENT_KEY, select_key_and_text
from shelfproof.operators.joins import join_groups
from shelfproof.operators.ranking import take_ordered
from shelfproof.operators.reuse import materialize, broadcast_or_materialize

MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 10_000


def materialize_with_total(
    df: DataFrame, amount: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize `df` and sum `amount` in the same pass. The default sum is the row count."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.sum(lit(amount)).alias("total"))
    )
    return materialized, observation.get["total"] or 0


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a table of narrow, fixed-width rows, adding a broadcast hint if it is small."""
    materialized, row_count = materialize_with_total(df)
    return broadcast(materialized) if row_count <= MAX_BROADCAST_ROWS else materialized


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, key_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Inner-join `df` to the materialized `groups`, whose `size_col` holds each group's row count.

    Hot keys are joined by broadcast, so their rows are not shuffled. No shuffled key accounts for
    more than 1 / `MAX_HOT_KEYS` of the rows. `df` is read twice, so it should be cheap to compute.
    """
    key_cols = list(key_cols)
    hot_groups = broadcast_or_materialize(
        take_ordered(groups, [desc(size_col), *key_cols], MAX_HOT_KEYS), MAX_HOT_KEYS
    )
    cold_rows = df.join(hot_groups, key_cols, "left_anti").join(groups, key_cols)
    return df.join(hot_groups, key_cols).unionByName(cold_rows)


def with_texts(df: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add `text` to the materialized `df`. If it is small, only matching texts are shuffled."""
    key_cols = list(DOCUMENT_KEY)
    return corpus.join(
        materialize_for_join(df.select(key_cols)), key_cols, "left_semi"
    ).join(df, key_cols)


def drop_duplicate_rows(corpus: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate `corpus`. This sorts texts, so check its materialized `keys` for duplicates first."""
    key_cols = list(DOCUMENT_KEY)
    duplicate_keys = keys.groupBy(key_cols).count().filter(col("count") > 1)
    return corpus.dropDuplicates(key_cols) if duplicate_keys.count() else corpus


def anti_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose (`doc_id`, `version`) is not in `keys`, preserving all columns."""
    return _join_on_document_key(documents, keys, "left_anti")


def semi_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose (`doc_id`, `version`) is in `keys`, preserving all columns."""
    return _join_on_document_key(documents, keys, "left_semi")


def _join_on_document_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_documents = select_key_and_text(
        documents, struct("*").alias("document")
    ).drop("text")
    materialized_keys = materialize_for_join(keys.select(*DOCUMENT_KEY))
    return join_groups(keyed_documents, materialized_keys, DOCUMENT_KEY, how).select(
        "document.*"
    )
