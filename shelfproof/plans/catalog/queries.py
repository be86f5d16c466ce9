"""Named catalog queries. Those that wrap a job run it in a working folder and read its output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfproof.functions.numeric import sum_or_zero
from shelfproof.operators.reshape import union_all
from shelfproof.operators.reuse import materialize, broadcast_or_materialize
from shelfproof.plans.catalog import legacy, repairs
from shelfproof.plans.catalog.build import (
    clean_products,
    build_correction_log,
    read_catalog,
    read_catalog_for_validation,
    read_extracts,
    read_shop,
)
from shelfproof.sources.tables import create_empty_df, read_table
from shelfproof.storage import create_work_folder

logger = logging.getLogger(__name__)


def erp_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ERP extract with sign errors and stale stock statuses corrected.

    One row per product. Negative prices become positive, negative stock becomes 0, and the status
    is derived from the stock. `corrections` counts the changed values.
    """
    return clean_products(read_table(spark, folder, "erp_products"))


def link_repair_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely SKU for each dangling link.

    One row per link that has no exact match but matches exactly one product once padding, case,
    leading zeros and a trailing '.0' are normalized. Links are not modified.
    """
    return repairs.suggest_link_repairs(read_shop(spark, folder))


def unlinked_shop_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shop products whose sales are not attributed to any ERP product.

    The shop-side counterpart of `unmatched_products`: one row per product SKU that no current ERP
    product links to.
    """
    products = read_table(spark, folder, "erp_products")
    return repairs.find_unlinked_skus(products, read_shop(spark, folder))


def shared_sku_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SKUs linked to multiple products, with the resulting double-counted revenue.

    The catalog attributes a SKU's full sales to each linked product. One row per shared SKU;
    `excess_revenue` is its total revenue minus that of its highest-revenue product.
    """
    return repairs.find_shared_skus(read_catalog(spark, folder))


def family_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return case and padding variants of family names, with the most common spelling.

    One row per less common spelling among the listed products, with the product count and revenue
    that the family reports show under it.
    """
    return repairs.find_family_variants(read_catalog(spark, folder))


def legacy_negative_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows with a negative legacy margin: even the tax-inclusive price is below cost.

    Including tax hides smaller losses; `sold_at_loss` uses the net price instead.
    """
    return (
        legacy.build_legacy_catalog(read_extracts(spark, folder))
        .filter(col("taux_marge") < 0)
        .select(
            "product_id", "sku", "price", "purchase_price", "total_sales", "taux_marge"
        )
    )


def legacy_family_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each family's legacy margins, over all rows and over profitable rows only.

    One row per family in `legacy_catalog_export`. Excluding losses biases the mean upward.
    """
    return legacy.compute_family_margins(
        legacy.build_legacy_catalog(read_extracts(spark, folder))
    )


def legacy_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy Pearson correlations of stock, sales and tax-inclusive price.

    Three pairs, computed over `legacy_catalog_export`; compare with `kpi_correlations`.
    """
    return legacy.correlations(
        legacy.build_legacy_catalog(read_extracts(spark, folder))
    )


def legacy_top_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy '80%' count within the top 20, with those products' true overall share.

    One row for revenue and one for units. The cumulative share within the top 20 always reaches
    100%, whatever their share of the total; `revenue_concentration` gives the correct count.
    """
    return legacy.compute_top_n_concentration(
        legacy.build_legacy_catalog(read_extracts(spark, folder))
    )
