"""Corpus loading, document keys and column expressions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract_all,
    transform,
    translate,
    try_divide,
    xxhash64,
)

from shelfproof.storage import Folder

# Join key for per-document results. The text hash distinguishes rows with null or duplicate ids.
DOCUMENT_KEY = ("doc_id", "version")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory `<name>.parquet`."""
    return spark.read.parquet((Folder(spark, folder) / f"{name}.parquet").path)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_id_and_text(documents_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls as empty strings, and `extra_cols`."""
    return documents_df.select(col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def select_key_and_text(
    documents_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Like `select_id_and_text`, but include all `DOCUMENT_KEY` columns."""
    return select_id_and_text(
        documents_df, xxhash64(text_or_empty()).alias("version"), *extra_cols
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds`. False if the id is null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % num_folds == fold, lit(False))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_matches(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a regular expression."""
    return regexp_extract_all(text, lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a nested lambda uses it per element."""
    return transform(array(value), func)[0]


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def format_spans(spans: Column | str, kinds: Sequence[str] | None = None) -> Column:
    """Format a span array as `kind:start:end,kind:start:end`, optionally filtered by `kinds`."""
    if kinds is not None:
        spans = F.filter(spans, lambda span: span.kind.isin(*kinds))
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )
