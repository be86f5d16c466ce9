"""Ranks and running totals that scale to groups of any size.

A window function sends an entire group to one task. Here, rows are instead range-partitioned into
roughly equal slices, regardless of group size. Each slice is processed independently and offset by
the totals of the preceding slices. The slices are materialized first, because Spark samples the
data to choose range boundaries and a second evaluation could choose different ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    spark_partition_id,
    when,
)

from shelfproof.operators.joins import (
    MAX_BROADCAST_KEYS,
    SaltConfig,
    join_groups,
    join_lookup,
)
from shelfproof.operators.reuse import (
    materialize,
    get_target_parallelism,
    broadcast_or_materialize,
)

SortOrder = Sequence[Column | str]


def with_rank(df: DataFrame, order: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add `rang`, the 1-based rank within each group, and `group_size`, shuffling the rows once.

    `order` should end with a unique tiebreaker column, so that ranks are deterministic and tied
    rows can be split across partitions.
    """
    sorted_df = materialize(
        _partition_by_range(df, order, by)
        .sortWithinPartitions(*by, *order)
        .withColumn("_place", monotonically_increasing_id())
    )
    slice_stats_df = sorted_df.groupBy("_slice", *by).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first_place")
    )
    rank = col("_rows_before") + col("_place") - col("_first_place") + 1
    offsets_df = broadcast_or_materialize(
        with_window_running_totals(slice_stats_df, ["_slice"], ["_rows"], by)
    )
    return join_groups(sorted_df, offsets_df, ["_slice", *by]).select(
        *df.columns, rank.alias("rang"), col("_rows_total").alias("group_size")
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, amounts: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `x_before` (exclusive), `x_through` (inclusive) and `x_total` per non-null amount `x`."""
    partitioned_df = materialize(_partition_by_range(df, order, by))
    slice_sums_df = partitioned_df.groupBy("_slice", *by).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets_df = broadcast_or_materialize(
        with_window_running_totals(slice_sums_df, ["_slice"], amounts, by).drop(
            *amounts
        )
    )
    # Hash partitioning would send several slices to one task and leave other tasks empty.
    repartitioned_df = join_groups(
        partitioned_df, offsets_df, ["_slice", *by]
    ).repartitionById(get_target_parallelism(df.sparkSession), col("_slice"))
    return with_offset_running_totals(
        repartitioned_df, order, amounts, ["_slice", *by]
    ).drop("_slice")


def take_ordered(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order`.

    Each task sends its local top `n` to a single final task. Coalescing bounds the task count by
    cluster size rather than input splits, so the final task's load does not grow with the input.
    """
    return df.coalesce(get_target_parallelism(df.sparkSession)).orderBy(*order).limit(n)


def top_n_with_rank(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order`, with their rank in `rang`."""
    rank = row_number().over(Window.orderBy(*order))
    return take_ordered(df, order, n).withColumn("rang", rank)


def with_mean_ranks(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add `rank_<column>` for numeric columns of a materialized `df`; ties get their mean rank.

    The distinct values of all columns are ranked in one pass. Low-cardinality columns get their
    ranks from a broadcast join. The rest use `join_lookup`, salting hot values by the unique `key`.
    """
    # Adding zero normalizes -0.0 to 0.0.
    values = [col(name).cast("double") + 0.0 for name in columns]
    unpivoted_df = df.select(
        posexplode(array(*values)).alias("position", "_value")
    ).dropna()
    value_counts_df = unpivoted_df.groupBy("position", "_value").agg(
        count("*").alias("ties")
    )
    ranks_df = materialize(
        with_running_totals(value_counts_df, ["_value"], ["ties"], ["position"])
    )
    is_hot_value = 2 * get_target_parallelism(df.sparkSession) * col("ties") > col(
        "ties_total"
    )
    column_stats_df = ranks_df.groupBy("position").agg(
        count("*"), collect_list(when(is_hot_value, col("_value")))
    )
    stats_by_position = {
        position: stats for position, *stats in column_stats_df.collect()
    }

    mean_rank = col("ties_before") + (col("ties") + 1) / 2
    for position, (name, value) in enumerate(zip(columns, values)):
        distinct_count, hot_values = stats_by_position.get(position, (0, []))
        column_ranks_df = ranks_df.filter(col("position") == position)
        column_ranks_df = column_ranks_df.select(
            "_value", mean_rank.alias(f"rank_{name}")
        )
        df = df.withColumn("_value", value)
        if distinct_count <= max_broadcast:
            df = df.join(broadcast(column_ranks_df), "_value", "left")
        else:
            df = join_lookup(
                df, column_ranks_df, "_value", salt=SaltConfig(key, hot_values)
            )
    return df.drop("_value")


def with_window_running_totals(
    df: DataFrame, order: SortOrder, amounts: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the same columns as `with_running_totals` using a window, for groups of bounded size."""
    group_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    zero_offsets = {f"{name}_before": lit(0) for name in amounts}
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in amounts}
    return with_offset_running_totals(
        df.withColumns(zero_offsets | totals), order, amounts, by
    )


def with_offset_running_totals(
    df: DataFrame,
    order: SortOrder,
    amounts: Sequence[str],
    partition_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals within each bounded partition, starting from its `x_before` offset.

    For each amount `x`, all rows of a partition must already hold that offset in `x_before`.
    """
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {}
    for name in amounts:
        total_before = col(f"{name}_before") + coalesce(
            F.sum(name).over(preceding_window), lit(0)
        )
        running_totals |= {
            f"{name}_before": total_before,
            f"{name}_through": total_before + col(name),
        }
    return df.withColumns(running_totals)


def _partition_by_range(
    df: DataFrame, order: SortOrder, by: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
