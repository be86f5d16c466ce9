"""Literal substring matching of texts against a weighted keyword dictionary."""

from __future__ import annotations

import json
import math

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    contains,
    from_json,
    length,
    lit,
    lower,
    pmod,
    sort_array,
    xxhash64,
)

from shelfproof.operators.reshape import with_column_evaluated_once
from shelfproof.operators.reuse import materialize

MAX_INLINE_TERMS = 2_000
# An automaton uses about 40 bytes of memory per character of its terms.
BLOCK_CHARACTERS = 2_000_000

_MATCHES_TYPE = "array<struct<term_id: bigint, term: string, weight: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"term_id": pa.int64(), "term": pa.string(), "weight": pa.int32()})
)


class KeywordDictionary:
    """A keyword matcher backed by a table of `term_id`, lowercase `term` and `weight`.

    Up to `inline_terms` terms are inlined in the query plan as a literal. A larger dictionary is
    shipped to executors as Aho-Corasick automata of about `block_characters` characters each, with
    one pass over the texts per automaton. Texts are never shuffled, so frequent texts or terms
    cannot cause skew.
    """

    def __init__(
        self,
        terms_df: DataFrame,
        inline_terms: int = MAX_INLINE_TERMS,
        block_characters: int = BLOCK_CHARACTERS,
    ):
        self._block_characters = block_characters
        self.terms = terms_df.select("term_id", "term", "weight")
        head_rows = self.terms.limit(inline_terms + 1).collect()
        self.is_inline = len(head_rows) <= inline_terms
        self._inline_json = json.dumps([row.asDict() for row in sorted(head_rows)])

    def match(self, df: DataFrame, text: Column) -> DataFrame:
        """Add `matches` (terms in the lowercased text, sorted by `term_id`) and their `score`."""
        texts_df = with_column_evaluated_once(
            df, "_text", lower(coalesce(text, lit("")))
        )
        matched_df = (
            self._match_inline(texts_df)
            if self.is_inline
            else self._match_blocks(texts_df)
        )
        score = aggregate("matches", lit(0), lambda acc, entry: acc + entry["weight"])
        return matched_df.drop("_text").withColumn("score", score)

    def _match_inline(self, texts_df: DataFrame) -> DataFrame:
        terms = from_json(lit(self._inline_json), _MATCHES_TYPE)
        matches = F.filter(terms, lambda entry: contains("_text", entry["term"]))
        return with_column_evaluated_once(texts_df, "matches", matches)

    def _match_blocks(self, texts_df: DataFrame) -> DataFrame:
        total_characters = self.terms.agg(F.sum(length("term") + 1)).first()[0]
        num_blocks = math.ceil(total_characters / self._block_characters)
        matched_df = texts_df.withColumn("matches", array().cast(_MATCHES_TYPE))
        for block in range(num_blocks):
            terms_df = self.terms.filter(
                pmod(xxhash64("term"), lit(num_blocks)) == block
            )
            matches = sort_array(
                concat("matches", _match_terms(terms_df, col("_text")))
            )
            matched_df = (materialize(matched_df) if block else matched_df).withColumn(
                "matches", matches
            )
        return matched_df


def positive_terms(matches: Column) -> Column:
    """Return the `term` of each match with a positive weight."""
    return F.filter(matches, lambda entry: entry["weight"] > 0)["term"]


def _match_terms(terms_df: DataFrame, text: Column) -> Column:
    automaton = ahocorasick.Automaton()
    entries = [tuple(row) for row in terms_df.collect()]
    for entry in entries:
        automaton.add_word(entry[1], entry)
    automaton.make_automaton()
    empty_terms = {entry for entry in entries if entry[1] == ""}

    def search(texts: pa.Array) -> pa.Array:
        hits_per_text = (
            automaton.iter(text) if len(automaton) else () for text in texts.to_pylist()
        )
        return pa.array(
            [[*empty_terms.union(hit for _, hit in hits)] for hits in hits_per_text],
            _MATCHES_ARROW_TYPE,
        )

    # Mark the UDF non-deterministic so Spark does not re-evaluate it for each filter on the result.
    return arrow_udf(search, _MATCHES_TYPE).asNondeterministic()(text)
