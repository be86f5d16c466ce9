"""Tests for the isolation forest against an independent, recursive reference implementation."""

import numpy as np
import pytest
from shelfproof.operators.outliers import flag_top_fraction_with_sample
from shelfproof.operators.reuse import create_literal_df, materialize
from shelfproof.plans.detection import detectors, queries
from tests import brute_force
from tests.support import collect_by_key, disk_traffic, collect_rows, run_sql_to_rows


def make_points_df(spark, rows):
    return create_literal_df(spark, rows, "seed int, key bigint, x double, y double")


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_scores_match_reference_forest(spark, request, tables):
    folder = request.getfixturevalue(tables)
    products = run_sql_to_rows(folder, "examinable_products")
    forest_results = collect_by_key(
        queries.isolation_forest_outliers(spark, folder), "product_id"
    )
    assert len(forest_results) == len(products)
    scores, flags = (
        np.array([forest_results[product["product_id"]][name] for product in products])
        for name in ("score", "is_outlier")
    )
    reference_scores = brute_force.forest_scores(brute_force.features(products), seed=1)
    assert brute_force.rank_correlation(scores, reference_scores) > 0.95
    assert np.abs(scores - reference_scores).mean() < 0.015
    assert (flags == brute_force.flag_top_scores(scores)).all()

    hybrid_results = collect_by_key(
        queries.hybrid_outliers(spark, folder), "product_id"
    )
    for product, forest_flag in zip(products, flags):
        rule_flag = not 1.05 < product["price"] / product["purchase_price"] <= 3
        hybrid_flags = list(hybrid_results[product["product_id"]].values())[1:]
        assert hybrid_flags == [rule_flag, forest_flag, rule_flag or forest_flag]


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert collect_rows(queries.hybrid_outliers(spark, empty_folder)) == []


def test_detector_flags_top_scores_without_materializing_all_scores(spark):
    prices = (
        np.random.default_rng(3).integers(1, 30, (60_000, 3)).astype(float).tolist()
    )
    rows = ((0, product_id, *features) for product_id, features in enumerate(prices))
    schema = "seed int, product_id bigint, price double, purchase_price double, total_sales double"
    price_sets = detectors.PriceSets(
        materialize(create_literal_df(spark, rows, schema))
    )
    price_sets.forests()
    with disk_traffic(spark) as detector_io:
        flagged = collect_by_key(detectors.by_forest(price_sets), "product_id")
    with disk_traffic(spark) as scoring_io:
        expected = collect_by_key(
            price_sets.forest_scores().filter("is_outlier"), "product_id"
        )
    assert len(flagged) > 2_900
    assert flagged.keys() == expected.keys()
    assert detector_io["bytes_written"] < 0.7 * scoring_io["bytes_written"]


@pytest.mark.parametrize("pilot", ["key % 3 = 0", "x >= 195", "x = 190", "seed = 1"])
def test_outlier_flags_are_exact_with_biased_sample(spark, pilot):
    scores = [np.arange(200.0), np.arange(200.0) // 7, np.ones(200)]
    rows = [
        (seed, *entry, 0.0)
        for seed, seed_scores in enumerate(scores)
        for entry in enumerate(seed_scores)
    ]
    df = make_points_df(spark, [*rows, (0, 200, None, 0.0)])
    flagged_df = flag_top_fraction_with_sample(df, df.filter(pilot), "x", ["seed"])
    actual = {
        (row["seed"], row["key"]): row["is_outlier"] for row in collect_rows(flagged_df)
    }
    assert actual.pop((0, 200)) is False
    expected = np.concatenate(
        [brute_force.flag_top_scores(seed_scores) for seed_scores in scores]
    )
    assert [actual[key] for key in sorted(actual)] == expected.tolist()
