"""Streaming jobs that clean, validate and aggregate ERP updates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfproof.functions.dates import utc_day
from shelfproof.functions.numeric import sum_or_zero
from shelfproof.operators.joins import SaltConfig, join_lookup, prefilter_by_keys
from shelfproof.operators.reshape import union_all
from shelfproof.operators.reuse import materialize
from shelfproof.operators.validation import BLOCK, Rule
from shelfproof.plans.catalog.build import (
    clean_products,
    build_correction_log,
    read_shop,
    is_suspect_price,
    with_indicators,
)
from shelfproof.plans.catalog.quality import validate_updates
from shelfproof.settings import DEFAULT_ASSUMPTIONS, Assumptions
from shelfproof.sinks.batches import BatchTable
from shelfproof.sinks.deliveries import Delivery, get_current_delivery, publish
from shelfproof.sources.tables import stream_table
from shelfproof.storage import Folder, tidy_up_after, create_work_folder
from shelfproof.streaming.runner import process_available


class CleanedUpdates(NamedTuple):
    cleaned: BatchTable
    register: BatchTable


class RoutedUpdates(NamedTuple):
    sound: BatchTable
    quarantine: BatchTable


class Enricher:
    """Enriches the micro-batches of one run into catalog rows.

    Shop data is joined to the links on first use, and the result is reused for the rest of the run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    ):
        self._folder = folder
        self._assumptions = assumptions
        self._store = create_work_folder(spark, "sales") / "rows"

    def enrich(self, updates_df: DataFrame) -> DataFrame:
        """Clean the updates, join them to product sales and add the catalog indicators.

        For a small materialized batch, the sales table is only scanned, not shuffled in full.
        The join is salted because a single product may account for most of the batch.
        """
        sales_df = prefilter_by_keys(self._sales, updates_df, ["product_id"])
        cleaned_df = clean_products(updates_df).drop("corrections")
        salt = SaltConfig.measured(updates_df, "product_id", by="update_id")
        return with_indicators(
            join_lookup(cleaned_df, sales_df, "product_id", salt=salt),
            self._assumptions,
        )

    @cached_property
    def _sales(self) -> DataFrame:
        shop = read_shop(self._store.spark, self._folder)
        sales_df = shop.follow_codes(shop.links)
        sales_df.write.parquet(self._store.path)
        return self._store.spark.read.schema(sales_df.schema).parquet(self._store.path)


def stream_deduplicated_updates(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataFrame:
    """Stream `erp_updates`, deduplicated by `update_id`.

    There is no watermark, so duplicates are dropped however late they arrive. State holds only ids.
    """
    return stream_table(spark, folder, "erp_updates", files_per_batch).dropDuplicates(
        ["update_id"]
    )


def run_corrections(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    files_per_batch: int | None = None,
) -> CleanedUpdates:
    """Append cleaned updates to the `cleaned` table and log the corrected cells in `register`."""
    output = Folder(spark, output_folder)
    tables = CleanedUpdates(
        BatchTable(output / "cleaned"), BatchTable(output / "register")
    )

    def clean_batch(updates_df: DataFrame, batch_id: int) -> None:
        corrections_df = build_correction_log(
            updates_df, ["update_id", "product_id", "entered_at"]
        )
        tables.register.append(corrections_df, batch_id)
        tables.cleaned.append(clean_products(updates_df), batch_id)

    process_available(
        stream_deduplicated_updates(spark, input_folder, files_per_batch),
        output,
        clean_batch,
    )
    return tables


@tidy_up_after()
def run_quarantine(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    rules: Sequence[Rule] | None = None,
    files_per_batch: int | None = None,
) -> RoutedUpdates:
    """Append valid updates to the `sound` table, and blocked ones with reasons to `quarantine`."""
    output = Folder(spark, output_folder)
    tables = RoutedUpdates(
        BatchTable(output / "sound"), BatchTable(output / "quarantine")
    )
    enricher = Enricher(spark, input_folder, assumptions)

    def route_batch(updates_df: DataFrame, batch_id: int) -> None:
        graded_df = materialize(
            validate_updates(enricher.enrich(updates_df), rules).graded()
        )
        is_blocked = col("tier") == BLOCK
        if batch_id in tables.quarantine.batch_ids():
            # On replay, use the stored quarantine batch so the two tables stay disjoint even if
            # the shop data has changed.
            valid_df = graded_df.join(
                tables.quarantine.read_batch(batch_id), "update_id", "left_anti"
            )
        else:
            tables.quarantine.append(graded_df.filter(is_blocked), batch_id)
            valid_df = graded_df.filter(~is_blocked)
        tables.sound.append(valid_df.select(*graded_df.columns), batch_id)

    process_available(
        stream_deduplicated_updates(spark, input_folder, files_per_batch),
        output,
        route_batch,
    )
    return tables


def run_daily_alerts(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    files_per_batch: int | None = None,
) -> Delivery | None:
    """Maintain per-day counts of updates and suspect prices in the `daily` table.

    Late updates revise the counts for their entry day. The (day, product) pairs already counted
    are persisted, so each suspect product is counted once per day.
    """
    output = Folder(spark, output_folder)
    counted_pairs = BatchTable(output / "suspect_products")
    count_columns = ["updates", "suspects", "suspect_products"]

    def aggregate_batch(updates_df: DataFrame, batch_id: int) -> None:
        flagged_df = clean_products(updates_df).select(
            utc_day(col("entered_at")).alias("entry_day"),
            "product_id",
            lit(1).alias("updates"),
            is_suspect_price(col("price"), assumptions).cast("int").alias("suspects"),
        )
        pairs_df = (
            flagged_df.filter(col("suspects") > 0)
            .select("entry_day", "product_id")
            .distinct()
        )
        if seen_df := counted_pairs.read_between(0, batch_id - 1):
            pairs_df = materialize(pairs_df)
            pairs_df = pairs_df.join(
                prefilter_by_keys(seen_df, pairs_df, pairs_df.columns),
                pairs_df.columns,
                "left_anti",
            )
        counted_pairs.append(pairs_df, batch_id)

        new_pairs_df = counted_pairs.read_batch(batch_id).withColumn(
            "suspect_products", lit(1)
        )
        count_dfs = [flagged_df, new_pairs_df]
        if current_delivery := get_current_delivery(spark, output):
            count_dfs.append(current_delivery.read("daily"))
        daily_df = (
            union_all(count_dfs)
            .groupBy("entry_day")
            .agg(*(sum_or_zero(name).alias(name) for name in count_columns))
            .withColumn("suspect_rate", col("suspects") / col("updates"))
        )
        publish(spark, output, {"daily": daily_df}, version=batch_id + 1)

    process_available(
        stream_deduplicated_updates(spark, input_folder, files_per_batch),
        output,
        aggregate_batch,
    )
    return get_current_delivery(spark, output)
