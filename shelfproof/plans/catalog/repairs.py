"""Data quality reports for the link table and shop maintainers. These do not modify the catalog.

The catalog matches codes and family names exactly, because fuzzy matching could attribute the wrong
sales to a product. These reports show the impact of exact matching and how to fix each case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from shelfproof.functions.numeric import sum_or_zero
from shelfproof.operators.joins import SaltConfig, join_lookup
from shelfproof.operators.reuse import materialize
from shelfproof.plans.catalog.build import ShopLookup, filter_listed


def suggest_link_repairs(shop: ShopLookup) -> DataFrame:
    """Return the links that have no exact match but match exactly one SKU after normalization."""
    skus = materialize(shop.records.select("sku"))
    candidates = (
        skus.groupBy(_normalize_sku(col("sku")).alias("tidy_code"))
        .agg(F.min("sku").alias("suggested_sku"), count("*").alias("skus"))
        .filter(col("skus") == 1)
    )
    links = shop.links.dropna().withColumn("tidy_code", _normalize_sku(col("id_web")))
    links = links.filter(col("tidy_code") != "")
    unmatched_links = join_lookup(
        links, skus, ("id_web", "sku"), "left_anti", shop.salt
    )
    salt = SaltConfig.measured(links, "tidy_code", by="product_id")
    return join_lookup(unmatched_links, candidates, "tidy_code", "inner", salt).select(
        "product_id", "id_web", "suggested_sku"
    )


def find_unlinked_skus(products: DataFrame, shop: ShopLookup) -> DataFrame:
    """Return the SKUs that no ERP product links to, whose sales are missing from all totals.

    `stale_links` counts the links to the SKU from products that are no longer in the ERP.
    """
    erp_ids = products.select("product_id", lit(True).alias("in_erp"))
    links = shop.links.dropna().join(erp_ids, "product_id", "left")
    link_counts = links.groupBy(col("id_web").alias("sku")).agg(
        count("in_erp").alias("live_links"), count("*").alias("links")
    )
    is_consistent = ~col("conflicting")
    return (
        shop.records.join(link_counts, "sku", "left")
        .filter(coalesce("live_links", lit(0)) == 0)
        .select(
            "sku",
            when(is_consistent, col("total_sales")).alias("total_sales"),
            when(is_consistent, col("product_type")).alias("product_type"),
            "conflicting",
            coalesce("links", lit(0)).alias("stale_links"),
        )
    )


def find_shared_skus(catalog: DataFrame) -> DataFrame:
    """Return the SKUs linked to multiple products, each of which is credited with the full sales.

    `excess_revenue` is how much the totals would drop if only the highest-revenue product counted.
    """
    revenue = sum_or_zero("ca_ht")
    return (
        filter_listed(catalog)
        .groupBy("sku")
        .agg(
            count("*").alias("products"),
            F.max("total_sales").alias("total_sales"),
            revenue.alias("counted_revenue"),
            (revenue - coalesce(F.max("ca_ht"), lit(0))).alias("excess_revenue"),
        )
        .filter(col("products") > 1)
    )


def find_family_variants(catalog: DataFrame) -> DataFrame:
    """Return the family names that differ from the most common spelling only in case or padding.

    Each variant appears as a separate family in every report. Frequency ties are broken by
    ascending sort order.
    """
    family_name = col("product_type")
    spelling_stats = materialize(
        filter_listed(catalog)
        .filter(family_name.isNotNull())
        .groupBy(family_name)
        .agg(count("*").alias("products"), sum_or_zero("ca_ht").alias("revenue"))
        .withColumn("family", lower(trim(family_name)))
    )
    most_common_spelling = F.min(struct(-col("products"), family_name))["product_type"]
    canonical_spellings = spelling_stats.groupBy("family").agg(
        most_common_spelling.alias("usual_spelling")
    )
    return (
        join_lookup(spelling_stats, canonical_spellings, "family")
        .filter(family_name != col("usual_spelling"))
        .select(family_name, "usual_spelling", "products", "revenue")
    )


def _normalize_sku(sku: Column) -> Column:
    """Normalize spreadsheet artifacts: padding, case, leading zeros and a trailing '.0'."""
    return regexp_replace(lower(trim(sku)), r"\A0*([0-9]+)(?:\.0+)?\z", "$1")
