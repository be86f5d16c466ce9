"""Incremental feed monitoring jobs that report each link exactly once across runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shelfproof.functions.dates import utc_day
from shelfproof.operators.joins import prefilter_by_keys
from shelfproof.operators.reshape import union_all
from shelfproof.operators.reuse import materialize, ensure_min_partitions
from shelfproof.plans.feeds import digest
from shelfproof.plans.feeds.selection import PAGE_ORDER, FeedMonitor
from shelfproof.settings import DEFAULT_FEED_POLICY, FeedPolicy
from shelfproof.sinks.batches import BatchTable
from shelfproof.sources.feeds import (
    READABLE,
    explode_page_entries,
    parse_pages,
    salvage_entries,
)
from shelfproof.sources.tables import read_table, stream_table
from shelfproof.storage import Folder, tidy_up_after
from shelfproof.streaming.runner import run_foreach_batch, process_available

logger = logging.getLogger(__name__)


class DigestArchive:
    """Outputs and state stored in the digest job's folder.

    Attributes:
        digests: one Markdown document per run date.
        entries: all reported entries. Their links also serve as the job's deduplication state.
        pages: all parsed pages; unreachable, unreadable and misnamed pages include a reason.
        runs: total and failed page counts per day, appended after that day's digest is written.

    Each batch of `entries` or `runs` uses the id of the last `pages` batch it covers.
    """

    def __init__(self, spark: SparkSession, folder: str | Folder):
        self.folder = Folder(spark, folder)
        self.digests = self.folder / "digests"
        self.entries = BatchTable(self.folder / "entries")
        self.pages = BatchTable(self.folder / "pages")
        self.runs = BatchTable(self.folder / "runs")


def run_new_links(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    policy: FeedPolicy = DEFAULT_FEED_POLICY,
    files_per_batch: int | None = None,
) -> BatchTable:
    """Append each new, relevant link from the `feed_entries` stream to the `links` table."""
    output = Folder(spark, output_folder)
    links = BatchTable(output / "links")
    monitor = FeedMonitor.read(spark, input_folder, policy)

    def select_links(entries: DataFrame) -> DataFrame:
        deduplicated_df = monitor.first_entries(
            ensure_min_partitions(entries), shown=["score"]
        )
        return deduplicated_df.select("link", "entry_id", "run_at", "score")

    def append_new_links(batch_df: DataFrame, batch_id: int) -> None:
        links.append(
            _filter_unreported(batch_df, monitor, links.read_between(0, batch_id - 1)),
            batch_id,
        )

    stream_df = stream_table(spark, input_folder, "feed_entries", files_per_batch)
    process_available(stream_df, output, append_new_links, prepare=select_links)
    return links


@tidy_up_after()
def run_digest(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    policy: FeedPolicy = DEFAULT_FEED_POLICY,
    files_per_batch: int | None = None,
) -> DigestArchive:
    """Build dated digests of new, relevant entries from unprocessed `feed_documents`.

    Micro-batches only parse and store the pages. Entries are selected after all available files are
    read, so the result does not depend on file order or batch boundaries. Late-arriving pages cause
    their day's digest to be rewritten with all of that day's entries.
    """
    archive = DigestArchive(spark, output_folder)
    monitor = FeedMonitor.read(spark, input_folder, policy)
    stream_df = stream_table(spark, input_folder, "feed_documents", files_per_batch)

    def append_pages(documents: DataFrame, batch_id: int) -> None:
        archive.pages.append(parse_pages(documents), batch_id)

    run_foreach_batch(stream_df, archive.folder, append_pages)
    last_batch_id = archive.pages.last_batch_id()
    if pages := archive.pages.read_between(
        archive.entries.last_batch_id() + 1, last_batch_id
    ):
        reported_entries = archive.entries.read_between(0, last_batch_id)
        new_entries = _filter_unreported(
            _deduplicate_page_entries(pages, monitor), monitor, reported_entries
        )
        archive.entries.append(
            new_entries.withColumn("day", utc_day(col("run_at"))), last_batch_id
        )
    if pages := archive.pages.read_between(
        archive.runs.last_batch_id() + 1, last_batch_id
    ):
        archive.runs.append(_rewrite_digests(archive, pages, monitor), last_batch_id)
    return archive


def preview_digest(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    policy: FeedPolicy = DEFAULT_FEED_POLICY,
) -> DataFrame:
    """Dry-run `run_digest`: return the paragraphs for new entries without updating the archive."""
    archive = DigestArchive(spark, output_folder)
    last_batch_id = archive.entries.last_batch_id()
    monitor = FeedMonitor.read(spark, input_folder, policy)
    reported_entries = archive.entries.read_between(0, last_batch_id)

    documents = read_table(spark, input_folder, "feed_documents")
    if processed_pages := archive.pages.read_between(0, last_batch_id):
        documents = materialize(
            documents.join(processed_pages, "document_id", "left_anti")
        )
    pages = materialize(parse_pages(documents))
    new_entries = _filter_unreported(
        _deduplicate_page_entries(pages, monitor), monitor, reported_entries
    )
    blocks = digest.render_entry_blocks(new_entries, monitor.sources, PAGE_ORDER)
    paragraphs = digest.render_paragraphs(
        blocks, pages.select("run_at").dropna(), policy
    )
    return paragraphs.orderBy("day", *digest.PARAGRAPH_ORDER).select("day", "text")


def _rewrite_digests(
    archive: DigestArchive, pages: DataFrame, monitor: FeedMonitor
) -> DataFrame:
    """Write the digest for each day on which `pages` were fetched and return daily page counts."""
    daily_counts = pages.groupBy(utc_day(col("run_at")).alias("day")).agg(
        F.min("run_at").alias("run_at"),
        count("*").alias("pages"),
        count_if(col("status") != READABLE).alias("failed"),
    )
    counts_arrow = daily_counts.toArrow()
    runs = pages.sparkSession.createDataFrame(counts_arrow, daily_counts.schema)
    # Filter on literals so that the scan can skip the files for all other days.
    entries = (
        archive.entries.read()
        .filter(col("day").isin(counts_arrow["day"].to_pylist()))
        .drop("day")
    )
    blocks = digest.render_entry_blocks(entries, monitor.sources, PAGE_ORDER)
    digest.write_digests(
        blocks, runs.select("run_at").dropna(), monitor.policy, archive.digests
    )
    if failed_count := sum(counts_arrow["failed"].to_pylist()):
        logger.warning(
            "%d pages gave no entries; see %s for why",
            failed_count,
            archive.pages.folder,
        )
    return runs.coalesce(1)


def _deduplicate_page_entries(pages: DataFrame, monitor: FeedMonitor) -> DataFrame:
    entries = explode_page_entries(pages)
    if monitor.policy.salvage:
        entries = entries.unionByName(salvage_entries(pages).drop("complete"))
    return materialize(monitor.first_entries(entries, PAGE_ORDER))


def _filter_unreported(
    entries: DataFrame, monitor: FeedMonitor, reported_entries: DataFrame | None
) -> DataFrame:
    """Drop materialized entries whose link was seen before the job began or already reported."""
    seen_links = union_all(
        df.select("link") for df in (monitor.seen, reported_entries) if df is not None
    )
    return entries.join(
        prefilter_by_keys(seen_links, entries, ["link"]), "link", "left_anti"
    )
