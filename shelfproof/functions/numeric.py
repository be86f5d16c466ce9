"""Arithmetic with defined results for nulls, zero divisors and non-finite numbers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    ln,
    nullif,
    try_divide,
    when,
)

MIN_PRICE = 0.01


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null. Spark sorts NaN above infinity, so one check suffices."""
    return when(F.abs(value) < float("inf"), value)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: return whether the group has more than one distinct value.

    Compares min and max because the computed variance of equal values is not always exactly 0.
    """
    return F.min(value) < F.max(value)


def rate(count: Column, total: Column) -> Column:
    """Return `count / total`, or 0 if `total` is zero."""
    return coalesce(try_divide(count, total), lit(0.0))


def rounded_quotient(count: Column, total: Column, decimals: int) -> Column:
    """Divide two counts with half-even rounding. Returns null if `total` is zero.

    Uses integer arithmetic so that ties are detected exactly.
    """
    scale_factor = 10**decimals
    scaled = count.cast("bigint") * scale_factor
    divisor = nullif(total, lit(0))
    quotient = call_function("div", scaled, divisor)
    should_round_up = 2 * (scaled % divisor) + quotient % 2 > divisor
    return (quotient + should_round_up.cast("int")) / float(scale_factor)


def log_price(price: Column) -> Column:
    """Return the natural log of a price, after clamping the price to a minimum of one cent."""
    return ln(when(price < MIN_PRICE, MIN_PRICE).otherwise(price))


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at `x`. Requires two or more `coefficients`, constant term first."""
    return reduce(
        lambda acc, coefficient: x * acc + coefficient, reversed(coefficients)
    )
