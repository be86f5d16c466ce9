"""Reproduce the legacy metrics, errors included, as a baseline for auditing the corrected ones.

Join keys are not deduplicated, so duplicate posts fan out products. Revenue and margin use the
tax-inclusive price, monthly sales are treated as annual, and concentration is computed within the
top 20 only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide, when

from shelfproof.functions import indicators
from shelfproof.operators.concentration import leaders
from shelfproof.operators.correlation import pearson_pairs
from shelfproof.operators.joins import SaltConfig, find_hot_keys, join_lookup
from shelfproof.operators.outliers import with_zscores
from shelfproof.operators.reshape import union_all
from shelfproof.operators.reuse import materialize, broadcast_or_materialize
from shelfproof.plans.catalog.build import (
    Extracts,
    clean_products,
    filter_product_posts,
)

_TOP_N = 20
_CORRELATION_COLUMNS = ("stock_quantity", "total_sales", "price")


def build_legacy_catalog(extracts: Extracts) -> DataFrame:
    """Return one row per product and matching post, with indicators from the legacy formulas."""
    price = col("price")
    cost = col("purchase_price")
    stock = col("stock_quantity")
    sales = col("total_sales")
    return _join_all_posts(extracts).select(
        "product_id",
        "sku",
        price,
        stock,
        cost,
        sales,
        "product_type",
        "tax_status",
        (price * sales).alias("ca_par_article"),
        indicators.legacy_months_of_stock(stock, sales, unsold_as_zero=True).alias(
            "mois_stock"
        ),
        indicators.stock_value(stock, cost).alias("valo_stock"),
        indicators.net_price(price).alias("prix_ht"),
        indicators.markup_rate(price, cost).alias("taux_marge"),
    )


def with_price_zscore(df: DataFrame) -> DataFrame:
    """Insert `price_zscore`, computed over the joined rows, before the other indicator columns."""
    output_cols = list(df.columns)
    output_cols.insert(output_cols.index("ca_par_article"), "price_zscore")
    return with_zscores(df, {"price_zscore": col("price")}).select(*output_cols)


def compute_family_margins(df: DataFrame) -> DataFrame:
    """Aggregate legacy margins per family, with means over all rows and over profitable rows."""
    margin = col("taux_marge")
    return (
        df.filter(col("product_type").isNotNull())
        .groupBy("product_type")
        .agg(
            count("*").alias("row_count"),
            count_if(margin < 0).alias("at_loss"),
            F.min(margin).alias("min_margin"),
            F.max(margin).alias("max_margin"),
            avg(margin).alias("mean_margin"),
            avg(when(margin > 0, margin)).alias("mean_positive_margin"),
        )
    )


def correlations(df: DataFrame) -> DataFrame:
    """Compute Pearson correlations of stock, sales and tax-inclusive price.

    Nulls are excluded pairwise.
    """
    return pearson_pairs(df, _CORRELATION_COLUMNS).drop("pair_no")


def compute_top_n_concentration(df: DataFrame) -> DataFrame:
    """Count the rows within 80% of top-N revenue and units, with their true share of the total."""
    materialized_df = materialize(
        df.select("product_id", "ca_par_article", "total_sales")
    )
    within_cutoff = col("share_of_leaders") <= 0.8
    return union_all(
        leaders(materialized_df, column, "product_id", _TOP_N).agg(
            lit(measure).alias("measure"),
            count_if(within_cutoff).alias("articles"),
            try_divide(count_if(within_cutoff), count("*")).alias("share_of_top"),
            F.max(when(within_cutoff, col("share_of_all"))).alias("true_share"),
        )
        for measure, column in {
            "revenue": "ca_par_article",
            "units": "total_sales",
        }.items()
    )


def _join_all_posts(extracts: Extracts) -> DataFrame:
    """Left-join the cleaned products to the product posts without deduplicating.

    Spark cannot split skewed partitions on the right side of a left join. Hot SKUs are therefore
    joined separately, broadcasting their linked products when possible to avoid shuffling the posts.
    """
    products = clean_products(extracts.products)
    links = extracts.links
    posts = filter_product_posts(extracts.posts)
    hot_keys = find_hot_keys(posts, "sku")
    linked_df = products.join(links, "product_id", "left")
    salt = SaltConfig.measured(links, "id_web", by="product_id")
    if not hot_keys:
        return join_lookup(linked_df, posts, ("id_web", "sku"), salt=salt)

    id_web, sku = col("id_web"), col("sku")
    joined_df = join_lookup(
        linked_df, posts.filter(~sku.isin(hot_keys)), ("id_web", "sku"), salt=salt
    )
    hot_key_products = broadcast_or_materialize(
        products.join(links.filter(id_web.isin(hot_keys)), "product_id")
    )
    return joined_df.filter(id_web.isNull() | ~id_web.isin(hot_keys)).unionByName(
        posts.filter(sku.isin(hot_keys)).join(hot_key_products, id_web == sku)
    )
