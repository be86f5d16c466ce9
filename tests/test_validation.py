"""Test validation rules, severity tiers and quarantine."""

import pytest
from pyspark.sql.functions import lit

from shelfproof.operators.reuse import create_literal_df, materialize
from shelfproof.operators.validation import (
    ALERT,
    Rule,
    Validation,
    ValidationError,
    in_range,
    not_null,
    one_of,
    unique,
)
from shelfproof.plans.catalog.build import clean_products, read_catalog
from shelfproof.sources.tables import read_table
from tests.support import assert_same_rows, collect_by_key, collect_rows

RULES = [
    unique("id"),
    not_null("size"),
    in_range("size", "> 0"),
    one_of("unit", ["cl", "l'unité"]),
    Rule("size", "usual", "size <= 150", "unusually large", ALERT),
]


@pytest.fixture
def bottles(spark):
    rows = [(1, 75, "cl"), (2, 600, "l'unité"), (3, -1, "oz"), (4, None, None)]
    return create_literal_df(
        spark, rows + [(5, 75, "cl")] * 2, "id int, size int, unit string"
    )


@pytest.fixture(scope="module")
def catalog(spark, awkward_folder):
    return materialize(read_catalog(spark, awkward_folder))


def collect_failures(validation):
    failures_df = validation.failures(["id"]).select("id", "check_name", "failure_case")
    return sorted(map(tuple, failures_df.collect()))


def test_collects_all_failures(bottles):
    assert collect_failures(Validation(bottles, RULES)) == [
        (3, "allowed", "oz"),
        (3, "range", "-1"),
        (4, "not_null", None),
        (5, "unique", "5"),
        (5, "unique", "5"),
    ]


def test_alert_does_not_fail_validation(bottles):
    validation = Validation(bottles.filter("id < 3"), RULES)
    assert {row["id"]: row["tier"] for row in collect_rows(validation.graded())} == {
        1: "ok",
        2: "alert",
    }
    assert validation.conforms()
    validation.enforce()


def test_quarantined_rows_include_failure_reasons(bottles):
    quarantined = collect_by_key(
        Validation(bottles.filter("id < 5"), RULES).quarantined(), "id"
    )
    assert {key: row["reasons"] for key, row in quarantined.items()} == {
        3: "size = -1 · unit = oz",
        4: "size = null",
    }


def test_missing_column_fails_validation_without_quarantining_rows(bottles):
    validation = Validation(bottles.filter("id = 1").drop("unit"), RULES)
    assert not validation.conforms()
    assert not any(row["conforms"] for row in collect_rows(validation.report()))
    assert validation.quarantined().isEmpty()
    with pytest.raises(ValidationError, match="unit is missing"):
        validation.enforce()


def test_casts_columns_to_declared_types(spark):
    raw_df = create_literal_df(
        spark, [(1, "75.0"), (2, "large"), (3, " ")], "id int, size string"
    )
    validation = Validation(raw_df, [in_range("size", "> 0")], {"size": "int"})
    assert collect_failures(validation) == [(2, "type", "large")]
    assert_same_rows(
        validation.sound(), [{"id": 1, "size": 75}, {"id": 3, "size": None}]
    )


def test_clean_products_is_idempotent(spark, awkward_folder):
    cleaned_df = clean_products(read_table(spark, awkward_folder, "erp_products"))
    assert_same_rows(
        clean_products(cleaned_df), cleaned_df.withColumn("corrections", lit(0))
    )
