"""Bounded, deterministic stratified sampling of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from shelfproof.operators.joins import with_group_stats


def sample_per_label(df: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct texts per non-null label, numbered from 1 in `draw`.

    Rows are first downsampled by hash, so even the most frequent label shuffles only about
    2 * `sample_size` rows.
    """
    df = df.filter(col(label_col).isNotNull())
    uniform_hash = pmod(xxhash64("doc_id", "text"), lit(1 << 53)) / (1 << 53)
    return (
        with_group_stats(df, df.groupBy(label_col).count(), [label_col])
        .filter(uniform_hash * col("count") < 2 * sample_size)
        .groupBy(label_col, "text")
        .agg(F.min(uniform_hash).alias("chance"))
        .withColumn(
            "draw", row_number().over(Window.partitionBy(label_col).orderBy("chance"))
        )
        .filter(col("draw") <= sample_size)
        .drop("chance")
    )
