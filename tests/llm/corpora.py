"""Small test corpora. All text, secrets and personal data in them are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfproof.operators.reuse import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """version words position start end size count score row document group bucket
    component_id kept spans piece length offset held_out grade chance n_words odd.name""".split()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, with optional language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_literal_df(spark, full_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, exclude: str = "") -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name != exclude}
    )


EDGE_CASE_ROWS = [
    (901, None, "en", "web"),
    (902, "", None, None),
    (903, " \t\r\n\x0b\x0c ", "en", None),
    (904, "One", None, "web"),
    (905, "ÉTÉ été 😀 ΟΔΟΣ İ x 数字 \x00 " + random_text(905, 60), "en", "web"),
    (906, random_text(906, 80), "en", "web"),
    (906, random_text(906, 80), "en", "web"),
    (907, random_text(907, 70), "en", "web"),
    (907, random_text(908, 50), "en", "web"),
    (None, random_text(909, 60), "en", "web"),
    (None, None, None, None),
    (-5, "12345 !!!", "en", "web"),
    (910, random_text(910, 60_000), "en", "web"),
    (911, "z" * 20_000, "en", "web"),
]


def make_edge_case_documents_df(
    spark: SparkSession, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Build a documents DataFrame from `rows` and `EDGE_CASE_ROWS`, with conflicting columns added."""
    return with_conflicting_columns(make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]))
