"""Sensitivity analysis of the headline KPIs to unconfirmed assumptions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    month,
    try_divide,
    when,
    year,
)

from shelfproof.functions.dates import utc_day
from shelfproof.functions.numeric import finite_or_null, sum_or_zero
from shelfproof.operators.quantiles import MEDIAN, exact_quantiles
from shelfproof.operators.reshape import unpivot_measures
from shelfproof.operators.reuse import materialize
from shelfproof.plans.catalog.build import (
    Extracts,
    ShopLookup,
    enrich,
    filter_listed,
    filter_product_posts,
)
from shelfproof.plans.catalog.quality import MAX_MONTHS_OF_STOCK
from shelfproof.plans.reports.stock import OVERSTOCK_MONTHS

EXTRACT_DATE = date(2025, 10, 31)

_METRIC_COLUMNS = (
    "stock_quantity",
    "total_sales",
    "ca_ht",
    "taux_marque",
    "valo_stock",
)


def evaluate_scenarios(
    extracts: Extracts, extract_date: date = EXTRACT_DATE
) -> DataFrame:
    """Compute revenue, markup and stock rotation of the listed products under each scenario.

    A scenario assigns each product a sales period in months, or null to exclude it. Lifetime sales
    cover the calendar months from the SKU's first post through `extract_date`, with a minimum of 1.
    """
    first_posted = utc_day(F.min("post_date"))
    age_months = (
        12 * (extract_date.year - year(first_posted))
        + extract_date.month
        - month(first_posted)
        + 1
    )
    sku_ages = (
        filter_product_posts(extracts.posts)
        .groupBy("sku")
        .agg(greatest(age_months, lit(1)).alias("age"))
    )
    shop = ShopLookup.of(extracts.links, extracts.posts)
    catalog = enrich(
        extracts.products.withColumn("was_negative", finite_or_null(col("price")) < 0),
        replace(shop, records=shop.records.join(sku_ages, "sku")),
    )
    months_by_scenario = {
        "stated": lit(1),
        "negative_prices_excluded": when(~col("was_negative").eqNullSafe(True), 1),
        "lifetime_sales": col("age"),
    }
    products = materialize(
        filter_listed(catalog).select(*_METRIC_COLUMNS, "was_negative", "age")
    )
    months_covered = col("value")
    months_of_stock = col("months")
    scenario_rows = unpivot_measures(
        products, months_by_scenario, "scenario", _METRIC_COLUMNS
    ).withColumn(
        "months", try_divide("stock_quantity", col("total_sales") / months_covered)
    )
    is_overstocked = months_of_stock > OVERSTOCK_MONTHS
    totals = scenario_rows.groupBy("scenario").agg(
        count(months_covered).alias("products"),
        sum_or_zero(col("ca_ht") / months_covered).alias("monthly_revenue"),
        avg(when(months_covered.isNotNull(), col("taux_marque"))).alias("mean_markup"),
        count_if(is_overstocked).alias("overstock_products"),
        sum_or_zero(when(is_overstocked, col("valo_stock"))).alias("overstock_value"),
        count_if(months_of_stock > MAX_MONTHS_OF_STOCK).alias("over_60_months"),
    )
    medians = exact_quantiles(
        scenario_rows.select("scenario", months_of_stock),
        "months",
        MEDIAN,
        ["scenario"],
    )
    return totals.join(medians, "scenario", "left").select(
        "scenario",
        "products",
        "monthly_revenue",
        "mean_markup",
        col("median").alias("median_months"),
        "overstock_products",
        "overstock_value",
        "over_60_months",
    )
