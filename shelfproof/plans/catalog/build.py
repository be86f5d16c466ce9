"""Clean and join the extracts, then add the catalog indicators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lead, struct, when

from shelfproof.functions import indicators
from shelfproof.functions.numeric import finite_or_null
from shelfproof.operators.corrections import (
    Correction,
    apply_corrections,
    list_corrections,
)
from shelfproof.operators.joins import (
    SaltConfig,
    find_hot_keys,
    join_lookup_preserving_partitioning,
)
from shelfproof.operators.reuse import materialize
from shelfproof.operators.validation import with_key_counts
from shelfproof.settings import DEFAULT_ASSUMPTIONS, Assumptions
from shelfproof.sources.tables import read_table

PRODUCT_POST_TYPE = "product"
ATTACHMENT_POST_TYPE = "attachment"

# Corrections applied to ERP rows, with the descriptions written to the correction log.
ERP_CORRECTIONS = (
    Correction(
        "price",
        lambda: F.abs("price"),
        anomaly="prix négatif",
        treatment="signe retiré, tenu pour une faute de frappe",
    ),
    Correction(
        "stock_quantity",
        lambda: when(col("stock_quantity") < 0, 0).otherwise(col("stock_quantity")),
        anomaly="stock négatif",
        treatment="ramené à zéro, le plus petit stock possible",
    ),
    Correction(
        "stock_status",
        lambda: indicators.stock_status(col("stock_quantity")),
        anomaly="statut incohérent avec la quantité",
        treatment="remplacé par le statut que donne la quantité",
    ),
)

_CORRECTION_LOG_HEADERS = {
    "column_name": "champ",
    "anomaly": "anomalie",
    "old_number": "avant",
    "new_number": "apres",
    "old_text": "statut_avant",
    "new_text": "statut_apres",
    "treatment": "traitement",
}


@dataclass(frozen=True)
class Extracts:
    """The three raw source tables of the catalog."""

    products: DataFrame
    links: DataFrame
    posts: DataFrame


@dataclass(frozen=True)
class ShopLookup:
    """Lookup tables for enriching ERP rows with shop data.

    Attributes:
        records: the shop export with one row per SKU, from `aggregate_posts_by_sku`.
        salt: salting configuration for hot join keys in `links`, such as placeholder codes.
    """

    links: DataFrame
    records: DataFrame
    salt: SaltConfig

    @classmethod
    def of(cls, links: DataFrame, posts: DataFrame) -> ShopLookup:
        """Build the lookup, detecting hot keys once for all of a job's joins."""
        return cls(
            links,
            aggregate_posts_by_sku(posts),
            SaltConfig.measured(links, "id_web", by="product_id"),
        )

    def stored(self) -> ShopLookup:
        """Return a copy with `records` materialized, for jobs that use them more than once."""
        return replace(self, records=materialize(self.records))

    def with_sales(self, df: DataFrame, count_repeats: bool = False) -> DataFrame:
        """Add `id_web`, `sku`, `total_sales` and `product_type` to rows with a `product_id`.

        `count_repeats` flags duplicate IDs for validation while the rows are partitioned by ID.
        """
        linked_df = df.join(self.links, "product_id", "left")
        return self.follow_codes(
            with_key_counts(linked_df, "product_id") if count_repeats else linked_df
        )

    def follow_codes(self, df: DataFrame) -> DataFrame:
        """Join the shop records to rows that have a `product_id` and an `id_web`.

        SKUs with conflicting posts are left unmatched, since picking one post would be arbitrary.
        """
        consistent_records = self.records.filter(~col("conflicting")).drop(
            "conflicting"
        )
        return join_lookup_preserving_partitioning(
            df, consistent_records, ("id_web", "sku"), self.salt
        )

    def conflicting_skus(self) -> DataFrame:
        """Return the SKUs whose posts conflict on sales or product family."""
        return self.records.filter("conflicting").select("sku")


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Read the raw extracts from `folder`."""
    table_names = ("erp_products", "web_links", "web_posts")
    return Extracts(*(read_table(spark, folder, name) for name in table_names))


def read_shop(spark: SparkSession, folder: str) -> ShopLookup:
    """Read the link table and the shop export from `folder` into a `ShopLookup`."""
    return ShopLookup.of(
        read_table(spark, folder, "web_links"), read_table(spark, folder, "web_posts")
    )


def read_catalog(
    spark: SparkSession, folder: str, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Build the catalog from the extracts in `folder`. It is lazy: each action reruns the joins."""
    return build_catalog(read_extracts(spark, folder), assumptions)


def read_catalog_for_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_catalog`, but with a duplicate flag so validation does not rerun the joins."""
    extracts = read_extracts(spark, folder)
    cleaned_df = clean_products(extracts.products).drop("corrections")
    shop = ShopLookup.of(extracts.links, extracts.posts)
    return with_indicators(shop.with_sales(cleaned_df, count_repeats=True))


def build_catalog(
    extracts: Extracts, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return one cleaned row per product, with its shop data and indicators."""
    return enrich(
        extracts.products, ShopLookup.of(extracts.links, extracts.posts), assumptions
    )


def enrich(
    products: DataFrame,
    shop: ShopLookup,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Transform raw ERP rows into catalog rows, preserving the row count."""
    return with_indicators(
        shop.with_sales(clean_products(products).drop("corrections")), assumptions
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Fix sign errors and stale statuses in ERP rows, counting the fixes in `corrections`."""
    return apply_corrections(_nullify_non_finite_prices(products), ERP_CORRECTIONS)


def build_correction_log(
    products: DataFrame, keys: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Return one row per `clean_products` correction, with old and new values and the reason."""
    corrections_df = list_corrections(
        _nullify_non_finite_prices(products), ERP_CORRECTIONS, keys
    )
    return corrections_df.withColumnsRenamed(_CORRECTION_LOG_HEADERS)


def filter_product_posts(posts: DataFrame) -> DataFrame:
    """Return the product posts that have a SKU to join on, with non-finite sales set to null."""
    is_joinable_product = (col("post_type") == PRODUCT_POST_TYPE) & col(
        "sku"
    ).isNotNull()
    return posts.filter(is_joinable_product).withColumn(
        "total_sales", finite_or_null(col("total_sales"))
    )


def aggregate_posts_by_sku(posts: DataFrame) -> DataFrame:
    """Return one row per SKU with its sales and family, flagged `conflicting` if its posts differ.

    Needs one shuffle and one sort by `sku`, which a downstream join on `sku` reuses. To limit skew,
    each hot SKU is first reduced to its minimum and maximum post.
    """
    value_cols = ["total_sales", "product_type"]
    product_posts = filter_product_posts(posts).select("sku", *value_cols)
    if hot_keys := find_hot_keys(product_posts, "sku"):
        is_hot_key = col("sku").isin(hot_keys)
        min_max_rows = inline(
            array(F.min(struct(*value_cols)), F.max(struct(*value_cols)))
        )
        preaggregated_df = (
            product_posts.filter(is_hot_key).groupBy("sku").agg(min_max_rows)
        )
        product_posts = product_posts.filter(~is_hot_key).union(preaggregated_df)
    sku_window = Window.partitionBy("sku").orderBy(*value_cols)
    return (
        product_posts.repartition("sku")
        .distinct()
        .withColumns(
            {
                "earlier": lag("sku").over(sku_window),
                "later": lead("sku").over(sku_window),
            }
        )
        .filter(col("earlier").isNull())
        .select("sku", *value_cols, col("later").isNotNull().alias("conflicting"))
    )


def with_indicators(
    df: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add the seven indicators to cleaned ERP rows that include `total_sales`."""
    price = col("price")
    cost = col("purchase_price")
    stock = col("stock_quantity")
    sales = col("total_sales")
    net_price = indicators.net_price(price, assumptions.vat_rate)
    return df.withColumns(
        {
            "prix_ht": net_price,
            "ca_ht": indicators.net_revenue(price, sales, assumptions.vat_rate),
            "taux_marque": indicators.markup_rate(net_price, cost),
            "taux_marge": indicators.margin_rate(net_price, cost),
            "mois_stock": indicators.months_of_stock(
                stock, sales, assumptions.months_covered
            ),
            "valo_stock": indicators.stock_value(stock, cost),
            "prix_suspect": is_suspect_price(price, assumptions),
        }
    )


def is_suspect_price(
    price: Column, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> Column:
    """Return whether the net price is implausible relative to `purchase_price`."""
    return indicators.is_implausible(
        indicators.net_price(price, assumptions.vat_rate),
        col("purchase_price"),
        assumptions.ratio_min,
        assumptions.ratio_max,
    )


def is_listed() -> Column:
    """Return whether a catalog row matched a shop product."""
    return col("sku").isNotNull()


def filter_listed(catalog: DataFrame) -> DataFrame:
    """Return the products matched in the shop, which all sales metrics are based on."""
    return catalog.filter(is_listed())


def _nullify_non_finite_prices(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {name: finite_or_null(col(name)) for name in ("price", "purchase_price")}
    )
