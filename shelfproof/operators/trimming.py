"""Sigma clipping: iteratively remove each group's outliers until none remain."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, stddev_samp

from shelfproof.operators.joins import join_lookup
from shelfproof.operators.reshape import union_all
from shelfproof.operators.reuse import materialize, broadcast_or_materialize

MAX_VALUES_PER_TASK = 100_000

_TOLERANCE = 1e-9
_CLIP_STATS_SCHEMA = "n bigint, kept bigint, passes int, mean double, std double"


def sigma_clip_groups(
    df: DataFrame,
    group_col: str,
    value_col: str,
    sigmas: float = 3.0,
    task_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Sigma-clip each group and return one row of statistics per group.

    The result has the value counts before (`n`) and after (`kept`) clipping, the number of `passes`
    that removed values, and the final `mean` and `std`.

    Each pass removes all values more than `sigmas` sample standard deviations from the mean of the
    remaining values. Groups of up to `task_values` values are processed in a single task. Larger
    groups stay distributed and cost one aggregation per pass.
    """
    values_df = materialize(df.select(group_col, value_col).dropna())
    group_sizes = values_df.groupBy(group_col).agg(count("*").alias("n"))
    large_groups = broadcast_or_materialize(group_sizes.filter(col("n") > task_values))

    schema = f"`{group_col}` {dict(values_df.dtypes)[group_col]}, {_CLIP_STATS_SCHEMA}"
    small_group_stats = (
        join_lookup(values_df, large_groups, group_col, "left_anti")
        .groupBy(group_col)
        .applyInArrow(lambda table: _sigma_clip_local(table, sigmas), schema)
    )
    return union_all(
        [
            small_group_stats,
            *_sigma_clip_distributed(
                values_df, large_groups, group_col, value_col, sigmas
            ),
        ]
    )


def _sigma_clip_local(table: pa.Table, sigmas: float) -> pa.Table:
    inliers = np.sort(table.column(1).to_numpy())
    passes = 0
    while len(inliers) > 1:
        in_bounds = (
            np.abs(inliers - inliers.mean())
            <= sigmas * inliers.std(ddof=1) + _TOLERANCE
        )
        if in_bounds.all() or not in_bounds.any():
            break
        inliers, passes = inliers[in_bounds], passes + 1
    return pa.table(
        {
            table.column_names[0]: table.column(0)[:1],
            "n": [table.num_rows],
            "kept": [len(inliers)],
            "passes": pa.array([passes], pa.int32()),
            "mean": [inliers.mean()],
            "std": pa.array(
                [inliers.std(ddof=1) if len(inliers) > 1 else None], pa.float64()
            ),
        }
    )


def _sigma_clip_distributed(
    values_df: DataFrame,
    groups_df: DataFrame,
    group_col: str,
    value_col: str,
    sigmas: float,
) -> list[DataFrame]:
    """Sigma-clip large groups with one aggregation per pass.

    A group's remaining values form an interval, so only its bounds are carried between passes.
    """
    max_deviation = sigmas * col("std") + _TOLERANCE
    lower_bound = greatest("_low", col("mean") - max_deviation)
    upper_bound = least("_high", col("mean") + max_deviation)
    has_converged = (lower_bound <= col("_smallest")) & (col("_largest") <= upper_bound)

    active_df = groups_df.withColumns(
        {"passes": lit(0), "_low": lit(float("-inf")), "_high": lit(float("inf"))}
    )
    state_cols, converged_dfs = active_df.columns, []
    while not active_df.isEmpty():
        stats_df = broadcast_or_materialize(
            values_df.join(active_df, group_col)
            .filter(col(value_col).between(col("_low"), col("_high")))
            .groupBy(*state_cols)
            .agg(
                count("*").alias("kept"),
                # Clamp the mean: rounding error in a long sum could make equal values all outliers.
                least(
                    greatest(avg(value_col), F.min(value_col)), F.max(value_col)
                ).alias("mean"),
                stddev_samp(value_col).alias("std"),
                F.min(value_col).alias("_smallest"),
                F.max(value_col).alias("_largest"),
            )
        )
        converged_dfs.append(
            stats_df.filter(has_converged).select(
                group_col, "n", "kept", "passes", "mean", "std"
            )
        )
        next_state = {
            "passes": col("passes") + 1,
            "_low": lower_bound,
            "_high": upper_bound,
        }
        active_df = (
            stats_df.filter(~has_converged).withColumns(next_state).select(*state_cols)
        )
    return converged_dfs
