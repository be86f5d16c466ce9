"""Scalable quantiles, either exact or approximate with a bounded rank error."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from shelfproof.operators.bands import find_values_by_running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact per-group quantiles of non-null values, one column per named probability `p`.

    Each quantile is linearly interpolated at zero-based position `(n - 1) * p`. Groups with no
    values are omitted. Spark's built-in `percentile` would collect all of a group's distinct values
    in one task; this instead scans `df` twice and shuffles only counts.
    """
    positions = {name: (col("rows_total") - 1) * p for name, p in quantiles.items()}
    rows_before = col("rows_before")
    rows_through = col("rows_through")
    neighbour_conditions = (
        (rows_before - 1 < position) & (position < rows_through)
        for position in positions.values()
    )
    neighbours_df = find_values_by_running_total(
        df, value_col, reduce(operator.or_, neighbour_conditions), by
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(when(rows_before <= position, col(value_col)))
        upper = F.min(when(position <= rows_through - 1, col(value_col)))
        interpolated = lower + (upper - lower) * F.max(position % 1)
        return when(lower == upper, lower).otherwise(interpolated)

    return neighbours_df.groupBy(*by).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute each group's count `n` and its quantiles to within `rank_error * n` ranks."""
    percentiles = percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
