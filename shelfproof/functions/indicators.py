"""Stock, sales and margin metrics. A null operand or a zero divisor returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from shelfproof.settings import DEFAULT_ASSUMPTIONS

IN_STOCK = "instock"
OUT_OF_STOCK = "outofstock"


def net_price(price: Column, vat_rate: float = DEFAULT_ASSUMPTIONS.vat_rate) -> Column:
    """Return the price excluding VAT."""
    return price / (1.0 + vat_rate)


def net_revenue(
    price: Column, units: Column, vat_rate: float = DEFAULT_ASSUMPTIONS.vat_rate
) -> Column:
    """Return revenue excluding VAT, which is only collected on behalf of the government."""
    return net_price(price, vat_rate) * units


def markup_rate(selling_price: Column, purchase_price: Column) -> Column:
    """Return profit as a percentage of the selling price ("taux de marque")."""
    return try_divide(selling_price - purchase_price, selling_price) * 100


def margin_rate(selling_price: Column, purchase_price: Column) -> Column:
    """Return profit as a percentage of the purchase price ("taux de marge")."""
    return try_divide(selling_price - purchase_price, purchase_price) * 100


def months_of_stock(
    stock: Column,
    units: Column,
    months_covered: float = DEFAULT_ASSUMPTIONS.months_covered,
) -> Column:
    """Return months of supply at the observed sales rate; null (not 0) if there are no sales."""
    return try_divide(stock, units / float(months_covered))


def stock_value(stock: Column, purchase_price: Column) -> Column:
    """Return the inventory value at purchase price."""
    return stock * purchase_price


def stock_status(stock: Column) -> Column:
    """Derive the stock status from the quantity. A null quantity is treated as in stock."""
    return when(stock <= 0, OUT_OF_STOCK).otherwise(IN_STOCK)


def is_implausible(
    selling_price: Column,
    purchase_price: Column,
    ratio_min: float = DEFAULT_ASSUMPTIONS.ratio_min,
    ratio_max: float = DEFAULT_ASSUMPTIONS.ratio_max,
) -> Column:
    """Return whether the selling-to-purchase price ratio is outside (`ratio_min`, `ratio_max`].

    Never returns null. A positive selling price with a zero purchase price counts as an infinite
    ratio. The caller chooses the tax basis by passing either the net or the gross price.
    """
    price_ratio = try_divide(selling_price, purchase_price)
    return coalesce(
        (price_ratio <= ratio_min) | (price_ratio > ratio_max),
        (purchase_price == 0) & (selling_price > 0),
        lit(False),
    )


def legacy_months_of_stock(
    stock: Column, units: Column, unsold_as_zero: bool = False
) -> Column:
    """Reproduce the legacy bug that treats one month of sales as a full year. Kept for audits.

    `unsold_as_zero` also reproduces a second bug, which reports stock with no sales as having the
    fastest turnover.
    """
    months = months_of_stock(stock, units, months_covered=12)
    return (
        when((stock > 0) & (units == 0), 0.0).otherwise(months)
        if unsold_as_zero
        else months
    )
