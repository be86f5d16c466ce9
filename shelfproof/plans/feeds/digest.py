"""Render selected feed entries as daily Markdown digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    size,
    when,
)

from shelfproof.functions.dates import format_day_first, utc_day
from shelfproof.operators.ranking import with_rank
from shelfproof.operators.reshape import explode_rows, union_all
from shelfproof.plans.feeds.selection import LISTING_ORDER, digest_sort_order
from shelfproof.settings import FeedPolicy
from shelfproof.sinks.documents import publish_documents
from shelfproof.storage import Folder

# Markdown templates for the digest.
HEADER = "# Nouveautés du %s\n\nSur %d jours, **%d** à lire. Score minimal : %s."
NO_ENTRIES_MESSAGE = "*Les flux n'ont rien apporté de pertinent cette fois.*"
AXE_HEADING = "## %s"
ENTRY_HEADING = "### [%s](%s)"
ENTRY_METADATA = "*%s · %s · pertinence %d*"
ENTRY_TERMS = "*Termes déclencheurs : %s*"
UNKNOWN_DATE = "date inconnue"
FOOTER = "---\n\n*Ces liens ne seront plus signalés.*"

PARAGRAPH_ORDER = ("section", "axe_order", "run_at", "block_no")
_OPENING, _BODY, _CLOSING = range(3)


def render_entry_blocks(
    selected_entries: DataFrame,
    sources: DataFrame,
    order_cols: Sequence[str] = LISTING_ORDER,
) -> DataFrame:
    """Render each entry as `markdown`, numbered within its run by theme, then digest sort order."""
    theme_order = sources.groupBy("axe").agg(F.min("source_id").alias("axe_order"))
    blocks = (
        selected_entries.join(theme_order, "axe")
        .withColumn("markdown", _format_entry_markdown())
        .drop("title", "source_name", "summary", "terms")
    )
    ranked = with_rank(
        blocks, ["axe_order", *digest_sort_order(order_cols)], ["run_at"]
    )
    return ranked.select(
        "run_at", col("rang").alias("block_no"), "axe", "axe_order", "link", "markdown"
    )


def render_paragraphs(
    blocks: DataFrame, runs: DataFrame, policy: FeedPolicy
) -> DataFrame:
    """Render the digest `text` for each `day` in `runs`, to be sorted by `PARAGRAPH_ORDER`."""
    day = utc_day(col("run_at")).alias("day")
    entries = blocks.select(
        day, lit(_BODY).alias("section"), "*", col("markdown").alias("text")
    )
    headings = (
        entries.select("day", "section", "axe_order", "axe")
        .distinct()
        .withColumn("text", format_string(AXE_HEADING, "axe"))
    )
    entry_count = col("entries")
    header = format_string(
        HEADER,
        format_day_first(col("day")),
        lit(policy.window_days),
        entry_count,
        _format_thresholds(policy),
    )
    header_footer_rows = [
        (_OPENING, header),
        (_CLOSING, when(entry_count > 0, FOOTER).otherwise(NO_ENTRIES_MESSAGE)),
    ]
    header_footer_df = (
        union_all([entries.select("day", "block_no"), runs.select(day)])
        .groupBy("day")
        .agg(count("block_no").alias("entries"))
        .select("day", explode_rows(["section", "text"], header_footer_rows))
    )
    return union_all([entries, headings, header_footer_df]).select(
        "day", *PARAGRAPH_ORDER, "text"
    )


def write_digests(
    blocks: DataFrame, runs: DataFrame, policy: FeedPolicy, folder: Folder
) -> None:
    """Publish a digest for each day in `runs`, overwriting any existing digest for that day."""
    publish_documents(
        render_paragraphs(blocks, runs, policy), "day", PARAGRAPH_ORDER, folder
    )


def _format_entry_markdown() -> Column:
    date = coalesce(format_day_first(utc_day(col("entry_date"))), lit(UNKNOWN_DATE))
    return concat_ws(
        "\n",
        format_string(ENTRY_HEADING, "title", "link"),
        lit(""),
        format_string(ENTRY_METADATA, "source_name", date, "score"),
        when(size("terms") > 0, format_string(ENTRY_TERMS, array_join("terms", ", "))),
        lit(""),
        "summary",
    )


def _format_thresholds(policy: FeedPolicy) -> Column:
    min_scores = {**policy.min_scores, "autres": policy.default_min_score}
    labels = (
        f"{'aucun' if score is None else score} ({theme})"
        for theme, score in min_scores.items()
    )
    return lit(" / ".join(labels))
