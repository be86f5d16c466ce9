"""Select the feed entries to include in a digest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    desc,
    length,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from shelfproof.functions.dates import subtract_days
from shelfproof.functions.text import SUMMARY_LENGTH, excerpt, plain_text
from shelfproof.operators.joins import SaltConfig, join_lookup
from shelfproof.operators.keywords import KeywordDictionary, positive_terms
from shelfproof.operators.ranking import take_ordered
from shelfproof.operators.reshape import (
    first_per_key,
    union_all,
    with_column_evaluated_once,
)
from shelfproof.operators.reuse import materialize, broadcast_or_materialize
from shelfproof.settings import DEFAULT_FEED_POLICY, FeedPolicy
from shelfproof.sources.tables import read_table, read_table_or_empty

UNTITLED = "(sans titre)"
MAX_SEEN_LINKS = 5_000

# Tie-breaker columns for entries within the same source and run.
LISTING_ORDER = ("entry_id",)
PAGE_ORDER = ("document_id", "entry_no")

DIGEST_COLUMNS = (
    "axe",
    "source_name",
    "title",
    "entry_date",
    "summary",
    "score",
    "terms",
)


def with_clean_summary(
    entries: DataFrame, max_length: int = SUMMARY_LENGTH
) -> DataFrame:
    """Replace the HTML `summary` with a plain-text excerpt and add a `truncated` flag."""
    cleaned = with_column_evaluated_once(
        entries, "summary", excerpt(plain_text(col("summary")), max_length)
    )
    return cleaned.withColumn("truncated", length("summary") > max_length)


def with_scores(
    entries: DataFrame,
    dictionary: KeywordDictionary,
    summary_length: int = SUMMARY_LENGTH,
) -> DataFrame:
    """Clean the entries and add their `score` and matched positive `terms`.

    Only the text shown in a digest is scored, so readers can see why an entry was selected.
    """
    cleaned = with_clean_summary(entries, summary_length).fillna(UNTITLED, ["title"])
    matched = dictionary.match(cleaned, concat_ws(" ", "title", "summary"))
    return matched.withColumn("terms", positive_terms(col("matches"))).drop("matches")


def passes_threshold(score: Column, policy: FeedPolicy = DEFAULT_FEED_POLICY) -> Column:
    """Return whether `score` meets the minimum for the row's theme (`axe`)."""
    passes = score >= policy.default_min_score
    for theme, min_score in policy.min_scores.items():
        meets_minimum = lit(True) if min_score is None else score >= min_score
        passes = when(col("axe") == theme, meets_minimum).otherwise(passes)
    return passes


def digest_sort_order(order_cols: Sequence[str] = LISTING_ORDER) -> list[Column | str]:
    """Return the digest sort keys: score descending, then date ascending with nulls first."""
    return [desc("score"), asc_nulls_first("entry_date"), "source_id", *order_cols]


@dataclass(frozen=True)
class FeedMonitor:
    """Selects entries using the feed sources, keyword dictionary and previously reported links."""

    sources: DataFrame
    dictionary: KeywordDictionary
    seen: DataFrame
    policy: FeedPolicy = DEFAULT_FEED_POLICY

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, policy: FeedPolicy = DEFAULT_FEED_POLICY
    ) -> FeedMonitor:
        """Load a monitor from `folder`. A missing `seen_links` table is treated as empty."""
        return cls(
            broadcast_or_materialize(read_table(spark, folder, "feed_sources")),
            KeywordDictionary(read_table(spark, folder, "feed_terms")),
            read_table_or_empty(spark, folder, "seen_links"),
            policy,
        )

    def eligible(self, entries: DataFrame) -> DataFrame:
        """Return scored entries from known sources that have a link and are recent and relevant."""
        candidates = self._placed(entries).filter(_has_link() & self._is_recent())
        return self._scored(candidates).filter(self._is_relevant())

    def first_entries(
        self,
        entries: DataFrame,
        order_cols: Sequence[str] = LISTING_ORDER,
        shown: Sequence[str] = DIGEST_COLUMNS,
    ) -> DataFrame:
        """Return the first eligible entry per link. Rejected entries do not suppress later ones.

        Only the link, the arrival order columns and the `shown` columns are shuffled.
        """
        arrival_cols = ["run_at", "source_id", *order_cols]
        eligible = self.eligible(entries).select("link", *arrival_cols, *shown)
        return first_per_key(eligible, "link", arrival_cols)

    def new_entries(
        self, entries: DataFrame, shown: Sequence[str] = DIGEST_COLUMNS
    ) -> DataFrame:
        """Return the `first_entries` whose link has not been reported yet."""
        return self.first_entries(entries, shown=shown).join(
            self.seen, "link", "left_anti"
        )

    def outcomes(self, entries: DataFrame) -> DataFrame:
        """Return one row per distinct entry, with the first `outcome` that applies to it."""
        evaluated = self._scored(self._placed(entries)).select(
            "run_at",
            "source_id",
            "entry_id",
            "link",
            self._is_recent().alias("recent"),
            self._is_relevant().alias("relevant"),
        )
        evaluated = materialize(evaluated.distinct())
        arrival_key = struct("run_at", "source_id", "entry_id")
        link_occurrences = [
            evaluated.filter(col("recent") & col("relevant")).select(
                "link", arrival_key.alias("by")
            ),
            self.seen.select("link", lit(True).alias("reported")),
        ]
        first_occurrences = (
            union_all(link_occurrences)
            .groupBy("link")
            .agg(F.min("by").alias("kept_for"), F.max("reported").alias("reported"))
        )
        outcome = (
            when(~_has_link(), "no_link")
            .when(col("reported") | (col("kept_for") < arrival_key), "already_seen")
            .when(~col("recent"), "too_old")
            .when(~col("relevant"), "low_score")
            .otherwise("kept")
        )
        salt = SaltConfig.measured(evaluated, "link", by="entry_id")
        return join_lookup(evaluated, first_occurrences, "link", salt=salt).select(
            "entry_id", "source_id", "run_at", outcome.alias("outcome")
        )

    def truncation_effects(self, entries: DataFrame) -> DataFrame:
        """Return entries where summary truncation hides terms, with the effect on selection."""
        max_length = self.policy.summary_length
        known_entries = self._placed(entries).select(
            "entry_id", "axe", "title", "summary"
        )
        candidates = known_entries.filter(octet_length("summary") > max_length).fillna(
            UNTITLED, ["title"]
        )
        cleaned = with_column_evaluated_once(
            candidates, "summary", plain_text(col("summary"))
        )
        scored = cleaned.filter(length("summary") > max_length)
        for variant, summary in {
            "cut": excerpt(col("summary"), max_length),
            "whole": "summary",
        }.items():
            matched = self.dictionary.match(scored, concat_ws(" ", "title", summary))
            scored = matched.withColumnsRenamed(
                {"matches": variant, "score": f"score_{variant}"}
            )
        truncated_passes, full_passes = (
            passes_threshold(col(c), self.policy) for c in ("score_cut", "score_whole")
        )
        audited = scored.select(
            "entry_id",
            "axe",
            array_except("whole.term", "cut.term").alias("hidden_terms"),
            "score_cut",
            "score_whole",
            when(truncated_passes == full_passes, "none")
            .when(full_passes, "lost")
            .otherwise("let_in")
            .alias("effect"),
        )
        return audited.filter(size("hidden_terms") > 0).distinct()

    def remember(
        self, selected_entries: DataFrame, limit: int | None = MAX_SEEN_LINKS
    ) -> DataFrame:
        """Return the union of seen and selected links: the `limit` most recent, or all if None."""
        new_links = selected_entries.select(
            "link", col("run_at").alias("first_seen_at")
        )
        links = self.seen.select(*new_links.columns).withColumn("is_new", lit(False))
        links = links.unionByName(new_links.withColumn("is_new", lit(True)))
        if limit is None:
            return links
        return take_ordered(links, [desc("first_seen_at"), desc("link")], limit)

    def _placed(self, entries: DataFrame) -> DataFrame:
        sources = self.sources.select("source_id", "axe", "source_name")
        dated_entries = entries.withColumn(
            "entry_date", coalesce("published_at", "updated_at")
        )
        return dated_entries.join(sources, "source_id")

    def _scored(self, entries: DataFrame) -> DataFrame:
        return with_scores(entries, self.dictionary, self.policy.summary_length)

    def _is_recent(self) -> Column:
        cutoff = subtract_days(col("run_at"), self.policy.window_days)
        return col("entry_date").isNull() | (col("entry_date") >= cutoff)

    def _is_relevant(self) -> Column:
        return passes_threshold(col("score"), self.policy)


def _has_link() -> Column:
    return col("link").isNotNull() & (col("link") != "")
