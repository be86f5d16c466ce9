"""Keep a persisted catalog up to date by upserting ERP updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, struct

from shelfproof.operators.reshape import last_per_key
from shelfproof.plans.catalog.build import read_catalog
from shelfproof.settings import DEFAULT_ASSUMPTIONS, Assumptions
from shelfproof.sinks.batches import BatchTable
from shelfproof.sinks.deliveries import get_current_delivery, publish
from shelfproof.sources.tables import stream_table
from shelfproof.storage import Folder, tidy_up_after
from shelfproof.streaming.runner import process_available
from shelfproof.streaming.updates import Enricher

BATCHES_PER_SNAPSHOT = 20

# These are null for rows from the initial extract. Nulls sort first, so any update supersedes them.
_RECENCY_COLUMNS = ["entered_at", "last_update_id"]


class LiveCatalog:
    """A merge-on-read catalog, stored as a snapshot plus subsequent batches of changes.

    Merging a batch writes only that batch. Changes are periodically compacted into a new
    snapshot, whose version is the number of batches it contains.
    """

    def __init__(self, spark: SparkSession, folder: str | Folder):
        self._spark = spark
        self._snapshots = Folder(spark, folder) / "snapshots"
        self._changes = BatchTable(Folder(spark, folder) / "changes")

    def exists(self) -> bool:
        return get_current_delivery(self._spark, self._snapshots) is not None

    def create(self, catalog: DataFrame) -> None:
        """Write the catalog built from the extracts as the initial snapshot."""
        null_recency_columns = {
            "entered_at": lit(None).cast("timestamp"),
            "last_update_id": lit(None).cast("bigint"),
        }
        publish(
            self._spark,
            self._snapshots,
            {"rows": catalog.withColumns(null_recency_columns)},
            version=0,
        )

    def merge(
        self, changes: DataFrame, batch_id: int, batches_per_snapshot: int
    ) -> None:
        """Append a batch of enriched updates. Replaying the same batch is idempotent."""
        self._changes.append(changes, batch_id)
        if (batch_id + 1) % batches_per_snapshot == 0:
            publish(
                self._spark,
                self._snapshots,
                {"rows": self._rows()},
                version=batch_id + 1,
            )

    def read(self) -> DataFrame:
        """Return one row per product as of the last committed batch, with its `last_update_id`."""
        merged_df = self._rows()
        value_columns = [
            name
            for name in merged_df.columns
            if name not in ("product_id", *_RECENCY_COLUMNS)
        ]
        return merged_df.select("product_id", "last_update_id", *value_columns)

    def _rows(self) -> DataFrame:
        snapshot = get_current_delivery(self._spark, self._snapshots)
        snapshot_df = snapshot.read("rows")
        changes = self._changes.read_between(
            snapshot.version, self._changes.last_batch_id()
        )
        if changes is None:
            return snapshot_df
        value_columns = [
            name
            for name in snapshot_df.columns
            if name not in ("product_id", *_RECENCY_COLUMNS)
        ]
        versioned_row = struct(*_RECENCY_COLUMNS, *value_columns)
        latest_changes = changes.groupBy("product_id").agg(
            F.max(versioned_row).alias("changed")
        )
        return (
            snapshot_df.select("product_id", versioned_row.alias("stored"))
            .join(latest_changes, "product_id", "full")
            .select("product_id", greatest("stored", "changed").alias("current"))
            .select("product_id", "current.*")
        )


@tidy_up_after()
def run_upsert(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    files_per_batch: int | None = None,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
) -> LiveCatalog:
    """Upsert incoming ERP updates into the persisted catalog, creating it on the first run.

    The latest update for each product is kept regardless of arrival order, so late and duplicate
    updates need no additional state.
    """
    catalog = LiveCatalog(spark, output_folder)
    if not catalog.exists():
        catalog.create(read_catalog(spark, input_folder, assumptions))
    enricher = Enricher(spark, input_folder, assumptions)

    def get_latest_updates(updates: DataFrame) -> DataFrame:
        return last_per_key(
            updates.drop("received_at"), "product_id", ["entered_at", "update_id"]
        )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        changes = enricher.enrich(updates).withColumnRenamed(
            "update_id", "last_update_id"
        )
        catalog.merge(changes, batch_id, batches_per_snapshot)

    stream_df = stream_table(spark, input_folder, "erp_updates", files_per_batch)
    process_available(
        stream_df,
        Folder(spark, output_folder),
        upsert_batch,
        prepare=get_latest_updates,
    )
    return catalog
