"""Named queries for feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfproof.operators.keywords import KeywordDictionary
from shelfproof.operators.ranking import with_rank
from shelfproof.operators.reuse import ensure_min_partitions
from shelfproof.plans.feeds import jobs, selection, tuning
from shelfproof.plans.feeds.health import compute_source_health
from shelfproof.plans.feeds.selection import FeedMonitor
from shelfproof.sources.feeds import parse_pages, salvage_entries
from shelfproof.sources.tables import read_table
from shelfproof.storage import create_work_folder


def feed_parse_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the entries of all readable RSS and Atom pages, with dates in UTC.

    One row per page and entry, numbered in page order. Malformed pages produce no rows, and
    unparseable dates are null.
    """
    return jobs.run_parsing(spark, folder, create_work_folder(spark, "pages")).read(
        "entries"
    )


def feed_salvage_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Recover entries from truncated or malformed pages.

    Returns the columns of `feed_parse_documents` for each entry with an intact link. `complete` is
    false if the entry was truncated and may be missing later fields.
    """
    return salvage_entries(_read_parsed_pages(spark, folder))


def feed_source_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report which monitored feeds are unreachable, unreadable or empty.

    One row per source, including sources that never returned a page, with the last run in which it
    was readable.
    """
    return compute_source_health(
        _read_parsed_pages(spark, folder), read_table(spark, folder, "feed_sources")
    )


def feed_summary_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each entry's HTML summary to the plain-text excerpt shown in a digest.

    One row per entry. Tags and runs of whitespace collapse to single spaces. Text longer than 400
    characters is truncated with an ellipsis and flagged as `truncated`.
    """
    cleaned = selection.with_clean_summary(_read_entries(spark, folder))
    return cleaned.select("entry_id", "summary", "truncated").distinct()


def feed_keyword_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each entry against the weighted keyword dictionary and list its positive matches.

    One row per entry. Each term found in the title or displayed summary adds its weight once.
    Matching is case-insensitive, and negative weights filter out jargon from other domains.
    """
    scored = selection.with_scores(
        _read_entries(spark, folder), _read_dictionary(spark, folder)
    )
    return scored.select("entry_id", "score", "terms").distinct()


def feed_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's new, recent and relevant entries, deduplicated by link and ranked.

    One row per link, taken from its first entry that is undated or at most seven days old and meets
    its theme's threshold. Previously reported links are excluded.
    """
    display_cols = ["axe", "title", "entry_date", "score"]
    selected_entries = FeedMonitor.read(spark, folder).new_entries(
        _read_entries(spark, folder), shown=display_cols
    )
    ranked = with_rank(selected_entries, selection.digest_sort_order(), ["run_at"])
    return ranked.select(
        "link", "entry_id", "run_at", "rang", "source_id", *display_cols
    )


def feed_digest_markdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered Markdown blocks of each run's digest.

    One row per entry in `feed_collect`, grouped by theme. The underlying job also writes one
    document per run date.
    """
    return jobs.run_digests(spark, folder, create_work_folder(spark, "digests"))


def feed_seen_links_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly reported links into the seen links and return the 5,000 most recent.

    `is_new` flags the links added by `feed_collect`. Links that were only rejected are never added.
    """
    return jobs.run_seen_links_merge(
        spark, folder, create_work_folder(spark, "seen")
    ).read("seen_links")


def feed_rejection_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entries selected for a digest and those rejected, by source and outcome.

    Each entry is counted once, under the first outcome that applies: 'no_link', 'already_seen',
    'too_old', 'low_score' or 'kept'.
    """
    outcomes = FeedMonitor.read(spark, folder).outcomes(_read_entries(spark, folder))
    return outcomes.groupBy("source_id", "outcome").agg(count("*").alias("entries"))


def feed_truncation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report terms hidden by summary truncation and the entries dropped or accepted as a result.

    One row per entry from a known source with a term, including a negative one, beyond or spanning
    the truncation point. Scores both the truncated and full summary to help tune the summary length.
    """
    return FeedMonitor.read(spark, folder).truncation_effects(
        _read_entries(spark, folder)
    )


def feed_filter_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision and recall of the keyword filter against reader labels.

    One row per theme, plus an '(all)' row over all labels.
    """
    dictionary = _read_dictionary(spark, folder)
    return tuning.evaluate_filter(_read_scored_labels(spark, folder, dictionary))


def feed_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision-recall trade-off across thresholds for each theme.

    One row per theme and distinct score in the labelled entries, using that score as the threshold.
    """
    dictionary = _read_dictionary(spark, folder)
    return tuning.sweep_thresholds(_read_scored_labels(spark, folder, dictionary))


def feed_term_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each term matches irrelevant entries and the effect of removing it.

    One row per term. If removing a term would fix more predictions than it breaks, the term is
    ambiguous and should be replaced with a phrase.
    """
    dictionary = _read_dictionary(spark, folder)
    return tuning.compute_term_diagnostics(
        _read_scored_labels(spark, folder, dictionary), dictionary
    )


def feed_term_weights_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the keyword weights to reader labels.

    One row per term, with its current weight and its logistic regression coefficient. A term that
    never matches gets a coefficient of 0.
    """
    dictionary = _read_dictionary(spark, folder)
    return tuning.fit_weights(
        _read_scored_labels(spark, folder, dictionary), dictionary
    )


def _read_parsed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return parse_pages(read_table(spark, folder, "feed_documents"))


def _read_entries(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, folder, "feed_entries"))


def _read_dictionary(spark: SparkSession, folder: str) -> KeywordDictionary:
    return KeywordDictionary(read_table(spark, folder, "feed_terms"))


def _read_scored_labels(
    spark: SparkSession, folder: str, dictionary: KeywordDictionary
) -> DataFrame:
    return tuning.scored_labels(
        ensure_min_partitions(read_table(spark, folder, "feed_labels")), dictionary
    )
