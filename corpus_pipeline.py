"""From raw documents to training sequences, in five stages: `python corpus_pipeline.py IN OUT`.

Each stage takes the session, the documents that the one before kept, and the folder of the input
tables. All but the last return documents with the columns that they were given, whatever those are
called. No documents give no rows at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from shelfproof import build_session
from shelfproof.llm.corpus import read_corpus_table
from shelfproof.llm.decontamination import drop_contaminated
from shelfproof.llm.near_duplicates import drop_near_duplicates
from shelfproof.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from shelfproof.llm.personal_data import fit_tagger, redact_personal_data
from shelfproof.llm.personal_examples import generate_synthetic_examples
from shelfproof.llm.quality_rules import drop_low_quality
from shelfproof.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from shelfproof.sinks.deliveries import publish
from shelfproof.storage import tidy_up_after, create_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (0.8 similarity on 5-word shingles), keeping each cluster's smallest id.

    Documents with no words are all kept. Identical rows are collapsed into one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop only the documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Keeps all rows, even null texts."""
    redacted_df = redact_personal_data(
        docs, fit_tagger(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and pack them into 2,048-token sequences.

    Returns each piece with its token `ids` and position. A null or empty text takes one token.
    """
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER))
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_folder = create_work_folder(spark, "pipeline")
    for name, stage in STAGES:
        with tidy_up_after():
            stage(spark, docs, sf_dir).write.parquet((work_folder / name).path)
        docs = spark.read.parquet((work_folder / name).path)
    return docs


def main() -> None:
    """Publish the `sequences` table and the `layout` table that maps documents to sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_folder")
    options = parser.parse_args()
    spark = build_session()
    pieces_df = run(spark, options.input_folder)
    tables = {
        "sequences": assemble_sequences(pieces_df),
        "layout": pieces_df.drop("ids"),
    }
    publish(spark, options.output_folder, tables)


if __name__ == "__main__":
    main()
