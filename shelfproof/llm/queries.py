"""Queries that run each operator with production settings on the tables in a data directory.

Texts, spans and token IDs are reduced to counts and digests so that runs are easy to compare.
"""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    when,
)

from shelfproof.llm.corpus import in_fold, format_spans, read_corpus_table
from shelfproof.llm.credentials import DETECTORS, find_credentials
from shelfproof.llm.decontamination import find_contamination
from shelfproof.llm.grading import fit_grader
from shelfproof.llm.language import fit_language_identifier
from shelfproof.llm.lattice import Vocabulary
from shelfproof.llm.likelihood import score_likelihood
from shelfproof.llm.minhash import SimilarityConfig
from shelfproof.llm.near_duplicates import find_near_duplicate_groups
from shelfproof.llm.packing import tokenize_into_pieces, pack_pieces
from shelfproof.llm.personal_data import find_personal_data, fit_tagger
from shelfproof.llm.personal_examples import generate_synthetic_examples
from shelfproof.llm.personal_patterns import PATTERN_KINDS
from shelfproof.llm.quality_rules import evaluate_quality
from shelfproof.llm.repeats import remove_repeats

PACKING_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"

JUNK, TOXIC, SOUND = range(3)

# DuckDB SQL equivalent of `benchmark_overlap`, run against views of the tables.
BENCHMARK_OVERLAP_SQL = (files(__package__) / "sql/benchmark_overlap.sql").read_text(
    "utf-8"
)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all duplicate substrings of at least 200 bytes."""
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams that also occur in the benchmark."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    return (
        fit_language_identifier(documents.filter(~held_out))
        .predict(documents)
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(_read_documents(spark, data_dir), config).drop(
        "version"
    )


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, along with any associated weak credential matches."""
    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]
    return find_credentials(_read_documents(spark, data_dir)).select(
        "doc_id", *_span_report_columns(strong_kinds)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and report each piece's position."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    pii_df = find_personal_data(
        _read_documents(spark, data_dir), fit_tagger(generate_synthetic_examples(spark))
    )
    return pii_df.select("doc_id", *_span_report_columns(PATTERN_KINDS))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the fixed rules and those for its language and source."""
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is selected.

    Grades are 0 (junk), 1 (well-formed but toxic) and 2 (well-formed and non-toxic). The labels of
    one of five folds are held out.
    """
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(quality == 0, JUNK)
        .when(toxic == 1, TOXIC)
        .when(quality - toxic == 1, SOUND)
    )
    ratings = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    grader = fit_grader(documents, ratings.filter(~held_out))
    return grader.predict(documents, min_grade=SOUND).withColumn("held_out", held_out)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log-probability, training on six of seven folds."""
    vocabulary = Vocabulary.from_sentencepiece(get_tokenizer_path(SCORING_VOCABULARY))
    return score_likelihood(
        _read_documents(spark, data_dir), vocabulary, held_out=in_fold(7, 2)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _span_report_columns(base_kinds: list[str]) -> list[Column]:
    """Build columns for span counts per base kind, a digest of those spans, and all spans as text."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans("spans", base_kinds), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    ]
