"""Histogram-based selection of values at given ranks of a column, without a global sort.

The first scan counts values in narrow bands (histogram bins), whose running totals identify the
few bands that contain a target position. The second scan filters to the values in those bands.
Only those values are sorted, and any band too large for one task is subdivided first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    lit,
    ln,
    rint,
    signum,
    try_divide,
)

from shelfproof.operators.joins import join_groups
from shelfproof.operators.ranking import (
    with_window_running_totals,
    with_offset_running_totals,
)
from shelfproof.operators.reuse import materialize, broadcast_or_materialize

BAND_ROWS = 200_000

# Each band spans 0.5% of its value, so the full range of doubles needs fewer than 600,000 bands.
_BAND_WIDTH = math.log(1.005)
_LOG_LOWER_BOUND = -750
_PARTS_PER_BAND = 4_096

_AMOUNT_COLUMNS = ["rows", "amount"]
_BAND_OFFSET_COLUMNS = ["rows_before", "rows_total", "amount_before", "amount_total"]


def logarithmic_band(value: Column) -> Column:
    """Return the log-scale band index of a value, which is non-decreasing in the value."""
    unsigned_index = rint((ln(F.abs(value)) - _LOG_LOWER_BOUND) / _BAND_WIDTH)
    return coalesce(signum(value) * unsigned_index, lit(0.0))


def find_values_by_running_total(
    df: DataFrame,
    value_col: str,
    predicate: Column,
    by: Sequence[str] = (),
    descending: bool = False,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Return each group's distinct non-null values whose running totals satisfy `predicate`.

    The totals are `rows_before`, `rows_through` (including the current value) and `rows_total`,
    and the same three for `amount`, the sum of the values. `predicate` must test whether the
    interval from `*_before` to `*_through` contains some point, so that it holds for a band
    whenever it holds for a value in that band.

    `df` is scanned twice; materialize it first if it is expensive to compute. No task sorts more
    than `band_rows` values from one band.
    """
    value = col(value_col)
    low = col("_low")
    high = col("_high")
    direction = desc if descending else asc

    def aggregate_bands(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        return input_df.groupBy(*by, "_band", *keys).agg(
            *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS),
            F.min(value).alias("_least"),
            F.max(value).alias("_greatest"),
        )

    def select_matching_bands(band_totals_df: DataFrame) -> DataFrame:
        renames = {"_least": "_low", "_greatest": "_high", "rows": "_size"}
        matching_df = band_totals_df.filter(predicate).select(
            *by, "_band", *_BAND_OFFSET_COLUMNS, *renames
        )
        return broadcast_or_materialize(matching_df.withColumnsRenamed(renames))

    values_df = df.filter(value.isNotNull()).select(
        *by,
        value,
        logarithmic_band(value).alias("_band"),
        lit(1).alias("rows"),
        value.cast("double").alias("amount"),
    )
    bands_df = select_matching_bands(
        with_window_running_totals(
            aggregate_bands(values_df), [direction("_band")], _AMOUNT_COLUMNS, by
        )
    )
    while True:
        candidates_df = (
            join_groups(values_df, bands_df, [*by, "_band"])
            .filter(value.between(low, high))
            .groupBy(*bands_df.columns, value)
            .agg(F.sum("rows").alias("rows"))
            .withColumn("amount", value.cast("double") * col("rows"))
        )
        if bands_df.filter((col("_size") > band_rows) & (low < high)).isEmpty():
            totals_df = with_offset_running_totals(
                candidates_df, [direction(value)], _AMOUNT_COLUMNS, [*by, "_low"]
            )
            return totals_df.filter(predicate).drop("_band", "_low", "_high", "_size")

        candidates_df = materialize(candidates_df)
        sub_band = floor(try_divide(value - low, high - low) * _PARTS_PER_BAND)
        sub_bands_df = aggregate_bands(
            candidates_df, *_BAND_OFFSET_COLUMNS, low, sub_band
        )
        bands_df = select_matching_bands(
            with_offset_running_totals(
                sub_bands_df, [direction("_least")], _AMOUNT_COLUMNS, [*by, "_low"]
            )
        )
        values_df = candidates_df.select(*values_df.columns)
