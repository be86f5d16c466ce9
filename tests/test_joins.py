"""Tests for join cardinality contracts, skew handling and broadcast thresholds."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when
from shelfproof.operators.joins import (
    CardinalityError,
    JoinContract,
    SaltConfig,
    join_lookup,
    prefilter_by_keys,
    with_group_stats,
)
from shelfproof.operators.reuse import create_literal_df, broadcast_or_materialize
from shelfproof.plans.catalog.build import Extracts, build_catalog, read_catalog
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
)


def make_join_contract(spark, left_keys, right_keys, relation):
    left_df, right_df = (
        create_literal_df(spark, zip(keys), "key string")
        for keys in (left_keys, right_keys)
    )
    return JoinContract("trial", left_df, "key", right_df, "key", relation)


@pytest.mark.parametrize(
    ("relation", "holds"),
    [
        ("one_to_one", False),
        ("many_to_one", True),
        ("one_to_many", False),
        ("many_to_many", True),
    ],
)
def test_contract_requires_unique_keys_only_on_declared_sides(spark, relation, holds):
    contract = make_join_contract(
        spark, ["a", "a", None, None], ["a", None, None], relation
    )
    (result,) = collect_rows(contract.check())
    assert (result["relation"], result["joined_rows"]) == ("many_to_one", 4)
    assert result["holds"] == holds == contract.offending_keys().isEmpty()


def test_cardinality_error_lists_duplicate_keys(spark):
    with pytest.raises(CardinalityError, match=r"'b' \(right\)"):
        make_join_contract(spark, ["a", "a"], ["b", "b"], "many_to_one").enforce()


def test_hot_sku_is_spread_across_partitions(spark, like_a_cluster):
    ids_df = spark.range(0, 60_000, numPartitions=8).withColumnRenamed(
        "id", "product_id"
    )
    sku_col = col("product_id").cast("string")
    extracts = Extracts(
        ids_df.selectExpr(
            "*",
            "2d price",
            "1 stock_quantity",
            "'instock' stock_status",
            "1d purchase_price",
        ),
        ids_df.withColumn(
            "id_web", when(col("product_id") % 3 == 0, "7").otherwise(sku_col)
        ),
        ids_df.select(sku_col.alias("sku")).selectExpr(
            "*", "1d total_sales", "'wine' product_type", "'product' post_type"
        ),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        catalog_df = build_catalog(extracts).withColumn("task", spark_partition_id())
        partition_sizes = [
            row["count"]
            for row in collect_rows(catalog_df.dropna().groupBy("task").count())
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 2 * 60_000 / 16


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, like_a_cluster, how):
    df = create_literal_df(
        spark, enumerate([*"aaaabbbbcd", None]), "id bigint, code string"
    )
    lookup_df = create_literal_df(
        spark, zip([*"aac", None], range(4)), "code string, found int"
    )
    salted_df = join_lookup(
        df, lookup_df, "code", how, SaltConfig("id", frequent=["a", "b"])
    )
    assert_same_rows(salted_df, df.join(lookup_df, "code", how))


def test_aqe_skew_join_handles_unsalted_hot_key(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 7, id) AS key"
    )
    # Lower the size thresholds so this small dataset triggers AQE skew handling.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(df, df.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(joined_df)
        assert joined_df.dropna().count() == 60_000


def test_null_join_keys_are_spread_across_all_partitions(spark, like_a_cluster):
    df = spark.range(400).selectExpr("id", "IF(id = 0, 'a', NULL) AS code")
    lookup_df = create_literal_df(
        spark, [("a", 1), (None, 2)], "code string, found int"
    )
    joined_df = join_lookup(df, lookup_df, "code", salt=SaltConfig("id"))
    rows = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    assert [row["found"] for row in rows if row["found"]] == [1]
    assert len({row["task"] for row in rows if row["code"] is None}) == 4


@pytest.mark.parametrize(("max_rows", "broadcast"), [(50, True), (49, False)])
def test_broadcasts_only_within_row_limit(spark, like_a_cluster, max_rows, broadcast):
    joined_df = spark.range(500).join(
        broadcast_or_materialize(spark.range(50), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    assert joined_df.count() == 50


@pytest.mark.parametrize(("max_keys", "rows_left"), [(2, 2), (1, 500)])
def test_prefilters_only_within_key_limit(spark, like_a_cluster, max_keys, rows_left):
    batch_df = create_literal_df(spark, [(7,), (7,), (9,)], "id bigint")
    filtered_df = prefilter_by_keys(spark.range(500), batch_df, ["id"], max_keys)
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert filtered_df.count() == rows_left


def test_global_aggregates_are_added_without_join(spark):
    df = spark.range(4)
    with_total_df = with_group_stats(df, df.agg(F.sum("id").alias("total")))
    assert "Join" not in get_executed_plan(with_total_df)
    assert [row["total"] for row in collect_rows(with_total_df)] == [6] * 4


@pytest.mark.parametrize("max_rows", [50, 49])
def test_broadcast_or_materialize_evaluates_input_once(spark, max_rows):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    assert (
        broadcast_or_materialize(
            spark.range(50).mapInArrow(count_rows, "id long"), max_rows
        ).count()
        == 50
    )
    assert row_counter.value == 50


def test_web_posts_are_shuffled_and_sorted_once(spark, like_a_cluster, sample_folder):
    plan = get_executed_plan(read_catalog(spark, sample_folder))
    assert "SortAggregate" not in plan
    assert (plan.count("Exchange hashpartitioning(sku"), plan.count("Sort [sku")) == (
        1,
        1,
    )
    assert plan.count("Exchange") == 4
