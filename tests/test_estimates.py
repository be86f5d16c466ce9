"""Tests for reports with no SQL equivalent: sketches, samples, normality and calibrated bands."""

import math
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest
from shelfproof.operators.profiling import estimate_key_cardinality
from shelfproof.plans.intake.queries import key_cardinality_approx
from tests.support import collect_rows, run_sql_to_rows, table_rows


@pytest.fixture(params=["larger_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_priced_products(folder):
    return [
        row
        for row in run_sql_to_rows(folder, "listed_products")
        if row["price"] is not None
    ]


def group_by_family(folder):
    products_by_type = defaultdict(list)
    for product in load_priced_products(folder):
        if product["product_type"] is not None:
            products_by_type[product["product_type"]].append(product)
    return products_by_type


def test_cardinality_estimates_are_close_to_exact_counts(spark, folder):
    estimates = collect_rows(key_cardinality_approx(spark, folder))
    assert len(estimates) == 4
    for estimate in estimates:
        table, key = estimate["key_name"].split(".")
        values = [row[key] for row in table_rows(folder, table) if row[key] is not None]
        assert estimate["filled_rows"] == len(values)
        assert estimate["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.02
        )


def test_cardinality_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    keys_df = spark.range(0, 400_000, numPartitions=1)
    estimates = {
        estimate_key_cardinality(df, "id").first().distinct_estimate
        for df in (keys_df, keys_df.union(keys_df), keys_df.repartition(16))
    }
    assert list(estimates) == [pytest.approx(400_000, rel=0.02)]
