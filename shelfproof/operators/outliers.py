"""Per-group outlier detection using z-scores, Tukey fences and top-fraction thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from shelfproof.functions.numeric import finite_or_null, has_multiple_values
from shelfproof.operators.joins import join_groups, with_group_stats
from shelfproof.operators.quantiles import QUARTILES, exact_quantiles
from shelfproof.operators.reuse import materialize, broadcast_or_materialize
from shelfproof.settings import DEFAULT_LIMITS

Z_LIMIT = DEFAULT_LIMITS.z_limit
FENCE_WIDTH = DEFAULT_LIMITS.fence_width
CONTAMINATION = 0.05

# Prices often lie exactly on a fence; floating-point error must not turn them into outliers.
FENCE_TOLERANCE = 1e-9


def with_zscores(
    df: DataFrame, measures: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each measure's z-score, using the sample standard deviation; null if it is constant."""
    agg_exprs, zscores = {}, {}
    for name, measure in measures.items():
        agg_exprs[f"_mean_{name}"] = avg(measure)
        agg_exprs[f"_std_{name}"] = when(
            has_multiple_values(measure), stddev_samp(measure)
        )
        zscores[name] = try_divide(measure - col(f"_mean_{name}"), col(f"_std_{name}"))
    stats_df = df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return with_group_stats(df, stats_df, by).withColumns(zscores).drop(*agg_exprs)


def is_extreme(zscore: Column, limit: float | Column = Z_LIMIT) -> Column:
    """Return whether the absolute z-score is strictly greater than `limit`; never null."""
    return coalesce(F.abs(zscore) > limit, lit(False))


def fences(width: float | Column = FENCE_WIDTH) -> dict[str, Column]:
    """Return the Tukey fences `fence_low` and `fence_high` from the `q1` and `q3` columns."""
    margin = width * (col("q3") - col("q1"))
    return {"fence_low": col("q1") - margin, "fence_high": col("q3") + margin}


def with_fences(
    df: DataFrame, value_col: str, by: Sequence[str] = (), width: float = FENCE_WIDTH
) -> DataFrame:
    """Add the exact quartiles and Tukey fences of each row's group."""
    quartiles_df = exact_quantiles(df, value_col, QUARTILES, by)
    return with_group_stats(df, quartiles_df.withColumns(fences(width)), by)


def fence_side(value: Column, bounds: Mapping[str, Column] | None = None) -> Column:
    """Return 'low' or 'high' for a value outside `bounds` (default: the row's fences), else null."""
    low, high = (
        bounds[name] if bounds else col(name) for name in ("fence_low", "fence_high")
    )
    return when(low - value > FENCE_TOLERANCE, "low").when(
        value - high > FENCE_TOLERANCE, "high"
    )


def flag_top_fraction(
    df: DataFrame,
    score_col: str,
    by: Sequence[str] = (),
    fraction: float = CONTAMINATION,
) -> DataFrame:
    """Add `threshold`, the exact `1 - fraction` quantile, and `is_outlier` for scores above it."""
    thresholds_df = exact_quantiles(df, score_col, {"threshold": 1 - fraction}, by)
    return with_group_stats(df, thresholds_df, by).withColumn(
        "is_outlier", coalesce(col(score_col) > col("threshold"), lit(False))
    )


def flag_top_fraction_with_sample(
    df: DataFrame,
    sample_df: DataFrame,
    score_col: str,
    by: Sequence[str],
    fraction: float = CONTAMINATION,
) -> DataFrame:
    """Replace an expensive score with `flag_top_fraction`'s `is_outlier`, materializing few scores.

    `sample_df`, a sample of the scores, gives each group a floor with about twice `fraction` of the
    scores above it. Lower scores are clipped to the floor. This affects the threshold only if it
    falls among the clipped scores, in which case `df` is recomputed and fully materialized. The
    flags are therefore always exact.
    """
    floors_df = broadcast_or_materialize(
        exact_quantiles(sample_df, score_col, {"_floor": max(1 - 2 * fraction, 0)}, by)
    )
    is_below_floor = coalesce(col(score_col) < col("_floor"), lit(False))
    masked_columns = {
        "_low": is_below_floor,
        score_col: when(~is_below_floor, col(score_col)),
    }
    masked_df = materialize(
        join_groups(df, floors_df, by, "left")
        .withColumns(masked_columns)
        .drop("_floor")
    )

    below_floor_count = count_if("_low")
    needs_recompute = (below_floor_count + count(score_col) - 1) * (
        1 - fraction
    ) < below_floor_count
    if (
        masked_df.groupBy(*by)
        .agg(needs_recompute.alias("_reached"))
        .filter("_reached")
        .isEmpty()
    ):
        clipped_score = when(col("_low"), col("_floor")).otherwise(col(score_col))
        scores_df = join_groups(masked_df, floors_df, by, "left").withColumn(
            score_col, clipped_score
        )
    else:
        scores_df = materialize(df)
    return flag_top_fraction(
        scores_df.select(*df.columns), score_col, by, fraction
    ).drop(score_col, "threshold")


def fit_scaling(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's `mean_<column>` and population `std_<column>` (0 if constant)."""
    agg_exprs = []
    for name in columns:
        stddev = coalesce(
            when(has_multiple_values(name), finite_or_null(stddev_pop(name))), lit(0.0)
        )
        agg_exprs += [avg(name).alias(f"mean_{name}"), stddev.alias(f"std_{name}")]
    return df.groupBy(*by).agg(*agg_exprs)


def standardise(
    df: DataFrame, columns: Sequence[str], scaling_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Centre and scale columns using the statistics from `fit_scaling`; constant ones become 0."""
    scaled_columns = {
        name: when(col(f"std_{name}") == 0, 0.0).otherwise(
            try_divide(col(name) - col(f"mean_{name}"), col(f"std_{name}"))
        )
        for name in columns
    }
    return (
        with_group_stats(df, scaling_df, by)
        .withColumns(scaled_columns)
        .select(*df.columns)
    )
