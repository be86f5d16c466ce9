"""Batch jobs for feed monitoring. See `shelfproof.streaming.feeds` for the incremental jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfproof.operators.reuse import materialize, ensure_min_partitions
from shelfproof.plans.feeds import digest
from shelfproof.plans.feeds.selection import MAX_SEEN_LINKS, FeedMonitor
from shelfproof.settings import DEFAULT_FEED_POLICY, FeedPolicy
from shelfproof.sinks.deliveries import Delivery, get_current_delivery, publish
from shelfproof.sources.feeds import explode_page_entries, parse_pages, rejected_pages
from shelfproof.sources.tables import read_table
from shelfproof.storage import Folder, tidy_up_after


@tidy_up_after()
def run_parsing(
    spark: SparkSession, input_folder: str, output_folder: str | Folder
) -> Delivery:
    """Parse the raw pages and publish `entries`, plus `rejected_pages` with body and reason."""
    pages = materialize(parse_pages(read_table(spark, input_folder, "feed_documents")))
    tables = {
        "entries": explode_page_entries(pages),
        "rejected_pages": rejected_pages(pages),
    }
    return publish(spark, output_folder, tables)


@tidy_up_after()
def run_digests(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    policy: FeedPolicy = DEFAULT_FEED_POLICY,
) -> DataFrame:
    """Write a Markdown digest for each run date in `feed_entries` and return the entry blocks.

    The blocks are also published as a table in the `tables` subfolder.
    """
    monitor = FeedMonitor.read(spark, input_folder, policy)
    output = Folder(spark, output_folder)
    entries = read_table(spark, input_folder, "feed_entries")
    blocks = digest.render_entry_blocks(
        monitor.new_entries(ensure_min_partitions(entries)), monitor.sources
    )
    digest.write_digests(blocks, entries.select("run_at"), policy, output)
    return publish(spark, output / "tables", {"blocks": blocks.drop("axe_order")}).read(
        "blocks"
    )


@tidy_up_after()
def run_seen_links_merge(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    policy: FeedPolicy = DEFAULT_FEED_POLICY,
    limit: int | None = MAX_SEEN_LINKS,
) -> Delivery:
    """Merge newly selected links into `seen_links` and publish the `limit` most recent.

    Entries are deduplicated against the input `seen_links` and the previous delivery's
    `reported_links`, never against the truncated output. Either table may be missing.
    `reported_links` accumulates every link this job has added, so no link is reported as new twice,
    regardless of the limit.
    """
    monitor = FeedMonitor.read(spark, input_folder, policy)
    reported_links = monitor.seen.limit(0)
    if previous_delivery := get_current_delivery(spark, output_folder):
        reported_links = previous_delivery.read("reported_links")
        first_seen_at = F.min("first_seen_at").alias("first_seen_at")
        monitor = replace(
            monitor,
            seen=monitor.seen.unionByName(reported_links)
            .groupBy("link")
            .agg(first_seen_at),
        )
    entries = ensure_min_partitions(read_table(spark, input_folder, "feed_entries"))
    new_links = materialize(
        monitor.new_entries(entries, shown=()).select("link", "run_at")
    )
    tables = {
        "seen_links": monitor.remember(new_links, limit),
        "reported_links": reported_links.union(new_links),
    }
    return publish(spark, output_folder, tables)
