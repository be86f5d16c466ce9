"""Named streaming queries. Each runs its job over all available files and returns the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfproof.operators.reshape import union_all
from shelfproof.storage import create_work_folder
from shelfproof.streaming import anomalies, feeds, live_catalog, updates


def erp_stream_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log of values corrected while cleaning incoming ERP updates.

    One row per update and corrected column, using the `erp_clean` rules. Each update is counted
    once, even if it arrives late or is redelivered.
    """
    tables = updates.run_corrections(
        spark, folder, create_work_folder(spark, "update-corrections")
    )
    return tables.register.read().select(
        "update_id",
        "champ",
        "product_id",
        "entered_at",
        "avant",
        "apres",
        "statut_avant",
        "statut_apres",
    )


def erp_stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each incoming ERP update was blocked, raised a price alert, or passed.

    One row per update, enriched and validated like a catalog row. Blocked updates are routed to a
    quarantine table and all others to a table of valid updates.
    """
    tables = updates.run_quarantine(
        spark, folder, create_work_folder(spark, "update-quarantine")
    )
    routed_df = union_all(table.read() for table in tables)
    return routed_df.select("update_id", "product_id", "tier", "failed_columns")


def price_alerts_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running daily count of implausible prices entered in the ERP.

    One row per UTC entry date. A late update revises the counts for its entry date, and
    `suspect_products` counts distinct products per day.
    """
    return updates.run_daily_alerts(
        spark, folder, create_work_folder(spark, "alerts")
    ).read("daily")


def catalog_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog after upserting all available ERP updates.

    One row per product. The most recently entered update replaces the whole ERP row, regardless of
    arrival order; `last_update_id` is null for products not updated since the extract.
    """
    return live_catalog.run_upsert(
        spark, folder, create_work_folder(spark, "live-catalog")
    ).read()


def forest_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming ERP updates with an isolation forest trained on the catalog.

    One row per update of a listed product with usable prices. The model is saved once and never
    refitted, so scores stay comparable. Alerts do not block updates.
    """
    return anomalies.run_scoring(
        spark, folder, create_work_folder(spark, "update-scores")
    ).read()


def feed_stream_new_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new, relevant links in the incoming feed entries, deduplicated.

    The links match `feed_collect` regardless of batch boundaries or restarts. When several entries
    share a link, the one reported depends on arrival order.
    """
    return feeds.run_new_links(
        spark, folder, create_work_folder(spark, "new-links")
    ).read()


def feed_digest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return all entries that the weekly digest reports from the ingested RSS and Atom pages.

    One row per link, selected as in `feed_collect`. The underlying job writes a digest for each run
    date, records unreachable feeds and tracks which links it has reported.
    """
    archive = feeds.run_digest(spark, folder, create_work_folder(spark, "watch"))
    return archive.entries.read().select(
        "link",
        "run_at",
        "axe",
        "source_name",
        "title",
        "entry_date",
        "summary",
        "score",
        "terms",
    )
