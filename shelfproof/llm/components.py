"""Distributed connected components using the alternating large-star/small-star algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from shelfproof.llm.joins import materialize_with_total
from shelfproof.operators.reuse import get_target_parallelism


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Label each node in an edge list (`left`, `right`) with the smallest node id in its component.

    Returns `doc_id` and `component_id` for every node except the smallest in each component. The
    iteration count is logarithmic in the longest path length, and each iteration is materialized.
    """
    edges_df, unconverged_count = materialize_with_total(
        input_edges_df.filter(col("left") != col("right"))
        .select(
            greatest("left", "right").alias("high"), least("left", "right").alias("low")
        )
        .distinct()
    )
    while unconverged_count:
        edges_df, unconverged_count = materialize_with_total(
            _small_star(_large_star(edges_df)), col("moved").cast("int")
        )
    return edges_df.select(
        col("high").alias("doc_id"), col("low").alias("component_id")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the `low` node of each edge with its smallest neighbour, if that is smaller.

    The centre of a star can have a third of all edges, so the join key is salted to avoid skew.
    """
    salt = pmod(xxhash64("high"), lit(get_target_parallelism(edges_df.sparkSession)))
    salted_edges_df = edges_df.select("high", "low", salt.alias("salt"))
    parents_df = edges_df.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("parent")
    )
    salted_parents_df = (
        salted_edges_df.select("low", "salt").distinct().join(parents_df, "low")
    )
    return salted_edges_df.join(salted_parents_df, ["low", "salt"], "left").select(
        "high",
        coalesce("parent", "low").alias("low"),
        col("parent").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    is_not_smallest = col("low") != col("smallest")
    return (
        edges_df.groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
        .withColumn("smallest", F.min("low").over(Window.partitionBy("high")))
        .select(
            when(is_not_smallest, col("low")).otherwise(col("high")).alias("high"),
            col("smallest").alias("low"),
            (col("moved") | is_not_smallest).alias("moved"),
        )
    )
