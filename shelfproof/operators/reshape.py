"""Reshaping and deduplication helpers shared across plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct


def explode_rows(
    column_names: Sequence[str], rows: Iterable[Sequence[object]]
) -> Column:
    """Return a generator that expands each input row into `rows`, given as columns or literals."""
    structs = (
        struct(
            *(
                lit(value).alias(name)
                for name, value in zip(column_names, row, strict=True)
            )
        )
        for row in rows
    )
    return inline(array(*structs))


def unpivot_measures(
    df: DataFrame,
    measures: Mapping[str, Column],
    label_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot measures into `label_col` and `value` columns to process them all in one pass.

    Each measure gets an extra null row, so its group still exists when the input is empty.
    """
    measure_rows = (
        (name, measure.cast("double")) for name, measure in measures.items()
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(measures))).alias(label_col)
    )
    return union_all(
        [
            df.select(*id_cols, explode_rows([label_col, "value"], measure_rows)),
            placeholder_df,
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced.

    Spark inlines an ordinary expression into every filter on it, but not a generator's output.
    """
    return df.withColumn(name, explode(array(expr)))


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key, sorted by `order_by` ascending with nulls first.

    Uses an aggregate instead of a window so hot keys are partially aggregated before the shuffle.
    """
    return _select_row_per_key(df, key, order_by, F.min)


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by `order_by` ascending with nulls first."""
    return _select_row_per_key(df, key, order_by, F.max)


def _select_row_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    selected_df = df.groupBy(key).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return selected_df.select(key, "_row.*").select(*df.columns)
