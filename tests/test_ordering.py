"""Tests for ranks, running totals, quantiles and sigma clipping on groups that span partitions."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, spark_partition_id
from shelfproof.operators.bands import find_values_by_running_total
from shelfproof.operators.quantiles import exact_quantiles
from shelfproof.operators.ranking import with_mean_ranks, with_rank, with_running_totals
from shelfproof.operators.reuse import create_literal_df
from shelfproof.operators.trimming import sigma_clip_groups
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with most rows in one group and a third sharing one value.

    Both the group and value columns contain nulls.
    """
    rng = Random(3)
    groups = ["big"] * 14 + ["a", "b", "z", None]
    rows = [
        (key, rng.choice(groups), rng.choice([5.0, rng.random(), key % 9 or None]))
        for key in range(1500)
    ]
    return create_literal_df(
        spark, [*rows, (-1, "alone", 2.5)], "key bigint, grp string, x double"
    )


def make_sales_df(spark, revenues):
    rows = [
        (product_id, "sku", float(amount), 1.0)
        for product_id, amount in enumerate(revenues)
    ]
    schema = "product_id bigint, sku string, ca_ht double, total_sales double"
    return create_literal_df(spark, rows, schema)


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_rank_matches_window_row_number(skewed, by):
    order_by = [desc("x"), "key"]
    window = Window.partitionBy(*by)
    rank = row_number().over(window.orderBy(*order_by))
    expected_df = skewed.withColumns(
        {"rang": rank, "group_size": count("*").over(window)}
    )
    assert_same_rows(with_rank(skewed, order_by, by), expected_df)


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_running_totals_match_window_sum(skewed, by):
    df = skewed.dropna(subset=["x"])
    window = Window.partitionBy(*by)
    running_total = F.sum("x").over(window.orderBy("x", "key"))
    expected_df = df.withColumns(
        {
            "x_before": running_total - col("x"),
            "x_through": running_total,
            "x_total": F.sum("x").over(window),
        }
    )
    assert_same_rows(with_running_totals(df, ["x", "key"], ["x"], by), expected_df)


def test_large_group_spans_multiple_partitions(skewed):
    totals_df = with_running_totals(skewed.dropna(), ["x", "key"], ["x"], ["grp"])
    partitions_df = (
        totals_df.select("grp", spark_partition_id()).filter("grp = 'big'").distinct()
    )
    assert partitions_df.count() > 1


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_tied_values_get_mean_rank(spark, max_broadcast):
    df = create_literal_df(
        spark, enumerate([1.0, 5.0, 5.0, 9.0, -0.0, 0.0]), "key int, x double"
    )
    ranked_rows = collect_rows(with_mean_ranks(df, ["x", "key"], "key", max_broadcast))
    assert {row["x"]: row["rank_x"] for row in ranked_rows} == {
        0.0: 1.5,
        1.0: 3.0,
        5.0: 4.5,
        9.0: 6.0,
    }
    assert sorted(row["rank_key"] for row in ranked_rows) == [1, 2, 3, 4, 5, 6]


def test_quantiles_match_numpy(skewed):
    probabilities = {
        f"p{percent}": percent / 100 for percent in (0, 1, 25, 50, 75, 95, 100)
    }
    rows = collect_rows(skewed.dropna(subset=["x"]))
    expected = [
        {"grp": group}
        | {
            name: float(
                np.quantile(
                    [row["x"] for row in rows if row["grp"] == group], probability
                )
            )
            for name, probability in probabilities.items()
        }
        for group in {row["grp"] for row in rows}
    ]
    assert_same_rows(exact_quantiles(skewed, "x", probabilities, ["grp"]), expected)


def test_quantiles_handle_signed_zeros_and_extreme_doubles(spark):
    values = [
        -1e300,
        -2.0,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        1e-300,
        1.0,
        1.0 + 2**-52,
        1e300,
    ]
    probabilities = {f"p{position}": position / 9 for position in range(10)}
    actual = exact_quantiles(
        create_literal_df(spark, zip(values), "x double"), "x", probabilities
    ).first()
    assert list(actual) == values


@pytest.mark.parametrize("descending", [False, True])
def test_oversized_band_is_split_until_within_row_limit(spark, descending):
    rng = np.random.default_rng(4)
    # Use increasingly tight clusters around one frequent value; all start in the same band.
    offsets = [rng.uniform(-width, width, 300) for width in (1e-4, 1e-9, 1e-14, 0)]
    values = sorted((7 + np.concatenate(offsets)).tolist(), reverse=descending)
    positions = [0, 200, 400, 600, 1199]
    predicate = expr(
        " OR ".join(
            f"(rows_before <= {pos} AND {pos} < rows_through)" for pos in positions
        )
    )
    df = create_literal_df(spark, zip(values), "x double")
    expected = [
        {
            "x": x,
            "rows_before": values.index(x),
            "rows_through": values.index(x) + values.count(x),
            "rows_total": len(values),
            "amount_before": float(sum(values[: values.index(x)])),
        }
        for x in {values[pos] for pos in positions}
    ]
    actual_df = find_values_by_running_total(
        df, "x", predicate, descending=descending, band_rows=50
    )
    assert_same_rows(actual_df.select(*expected[0]), expected)


@pytest.mark.parametrize(
    "task_values", [0, 100, 10_000], ids=["cluster", "mixed", "in task"]
)
def test_sigma_clipping_matches_reference_implementation(spark, task_values):
    rng = np.random.default_rng(5)
    groups = {
        "tails": rng.standard_t(3, 600).tolist(),
        "one far": [1.0] * 30 + [1.1] * 30 + [50.0],
        "constant": [0.1] * 120,
        "alone": [4.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_literal_df(
        spark, [*rows, ("alone", None), (None, 1.0)], "grp string, x double"
    )
    expected = [
        {"grp": name, **brute_force.sigma_clip_stats(values)}
        for name, values in groups.items()
    ]
    assert_same_rows(
        sigma_clip_groups(df, "grp", "x", task_values=task_values), expected
    )
