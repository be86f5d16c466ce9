"""Tests for column expressions against known expected values."""

import re
from datetime import date
from fractions import Fraction
from math import inf, nan
from random import Random
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from shelfproof.functions import dates, indicators, numeric, text
from shelfproof.functions.coercion import try_cast_text
from tests.support import evaluate, session_settings, utc


@pytest.fixture
def outcomes(spark):
    """Return a helper that maps each input in `cases` to the result of a column function."""

    def evaluate_cases(function, types, cases):
        names = [f"c{position}" for position in range(len(types.split()))]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in zip(names, types.split())
        )
        return dict(
            zip(cases, evaluate(spark, function(*map(col, names)), schema, cases))
        )

    return evaluate_cases


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (indicators.net_revenue, {(120, 10): 1000, (120, None): None, (120, -1): -100}),
        (indicators.markup_rate, {(100, 50): 50, (80, 100): -25, (0, 5): None}),
        (indicators.margin_rate, {(100, 50): 100, (80, 100): -20, (5, 0): None}),
        (
            indicators.months_of_stock,
            {(100, 25): 4, (0, 10): 0, (500, 0): None, (5, None): None},
        ),
        (indicators.legacy_months_of_stock, {(100, 25): 48, (500, 0): None}),
        (indicators.stock_value, {(3, 2.5): 7.5, (None, 2.5): None}),
    ],
)
def test_indicator_returns_expected_values(outcomes, function, cases):
    assert outcomes(function, "double double", cases) == pytest.approx(cases)


def test_tax_rate_and_period_are_configurable(outcomes):
    assert outcomes(indicators.net_price, "double", [120]) == {120: 100}
    assert outcomes(
        lambda price: indicators.net_price(price, 0.25), "double", [50]
    ) == {50: 40}
    quarterly = outcomes(
        lambda stock, sales: indicators.months_of_stock(stock, sales, 3),
        "int double",
        [(10, 6)],
    )
    assert quarterly == {(10, 6): 5}


def test_legacy_formula_reports_zero_months_for_unsold_stock(outcomes):
    cases = {(500, 0): 0, (0, 0): None, (None, 0): None, (5, None): None}
    actual = outcomes(
        lambda stock, sales: indicators.legacy_months_of_stock(stock, sales, True),
        "int int",
        cases,
    )
    assert actual == cases


def test_price_rule_flags_implausible_net_prices(outcomes):
    cases = {(60, 50): True, (600, 50): True, (24, 10): False, (270, 120): False}
    cases |= {
        (5, 0): True,
        (0, 0): False,
        (5, -2): True,
        (None, 5): False,
        (5, None): False,
    }

    def is_net_price_implausible(price, cost):
        return indicators.is_implausible(indicators.net_price(price), cost)

    assert outcomes(is_net_price_implausible, "double double", cases) == cases


def test_plausible_price_range_excludes_only_lower_bound(outcomes):
    cases = {(1.05, 1): True, (1.06, 1): False, (3, 1): False, (3.01, 1): True}
    assert outcomes(indicators.is_implausible, "double double", cases) == cases


def test_non_finite_values_become_null(spark):
    values = evaluate(
        spark,
        numeric.finite_or_null(col("x")),
        "x double",
        [nan, inf, -inf, None, 1e308],
    )
    assert values == [None, None, None, None, 1e308]


def test_rounded_quotient_rounds_half_to_even(outcomes):
    cases = {
        (n, d): float(round(Fraction(n, d), 3))
        for d in (7, 16, 2000)
        for n in range(60)
    }
    cases[3, 0] = None
    assert (
        outcomes(lambda n, d: numeric.rounded_quotient(n, d, 3), "int int", cases)
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            dict.fromkeys(
                ["12", " 12 ", "+12", "0012", "12.0", "1.2e1", "1200e-2"], 12
            ),
        ),
        (
            "int",
            dict.fromkeys(
                ["12.5", "2147483648", "1e99999999999", "12\n", "１２", "", None]
            ),
        ),
        (
            "bigint",
            {"9007199254740993.0": 9007199254740993, "-1e18": -(10**18), "1e19": None},
        ),
        ("double", {".5": 0.5, "5.": 5.0, "-1E3": -1000.0}),
        (
            "double",
            dict.fromkeys(["1,5", "1.5d", "NaN", "inf", "1e400", "1 2", ".", "0x1p3"]),
        ),
        ("string", {" as typed ": " as typed "}),
    ],
)
def test_try_cast_text_casts_valid_values_and_nulls_invalid_ones(
    spark, outcomes, ansi, data_type, cases
):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            outcomes(lambda cell: try_cast_text(cell, data_type), "string", cases)
            == cases
        )


def test_plain_text_strips_tags_and_normalizes_whitespace(outcomes):
    rng = Random(1)
    tokens = [
        "<",
        ">",
        "<>",
        "a",
        "é",
        "🍷",
        " ",
        "\n",
        "\xa0",
        "\N{EM SPACE}",
        "&lt;",
        "<b>",
    ]
    samples = {"".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(2000)}
    cases = {html: " ".join(re.sub("<[^>]+>", " ", html).split()) for html in samples}
    assert outcomes(text.plain_text, "string", cases) == cases


def test_plain_text_handles_long_input_with_unclosed_brackets(spark):
    html = "<p>" * 100_000 + "<" * 1_000_000 + " end"
    cleaned = evaluate(spark, text.plain_text(col("html")), "html string", [html])
    assert cleaned == ["<" * 1_000_000 + " end"]


def test_excerpt_counts_code_points(outcomes):
    cases = {
        "🍷" * 400: "🍷" * 400,
        "🍷" * 401: "🍷" * 400 + "…",
        "a" * 399 + " b": "a" * 399 + " …",
    }
    assert outcomes(text.excerpt, "string", cases) == cases


def test_formats_euro_and_percent_labels(outcomes):
    cases = {
        950: "950 €",
        119_733: "120 k€",
        -1_240_000: "-1.2 M€",
        2e9: "2 000.0 M€",
        None: None,
    }
    assert outcomes(text.euro_label, "double", cases) == cases
    assert outcomes(text.percent_label, "double", [36.8]) == {36.8: "37 %"}


def test_parses_rss_dates(outcomes, like_a_cluster):
    cases = {
        "Mon, 03 Nov 2025 09:30:00 +0100": utc("2025-11-03T08:30"),
        "3 nov 2025 09:30 GMT": utc("2025-11-03T09:30"),
        "Mon,3 Nov 25 09:30:05 EST": utc("2025-11-03T14:30:05"),
        "31 Dec 99 23:45:00 -0030": utc("2000-01-01T00:15"),
        "9 Mar 2025 02:30:00 +0000": utc("2025-03-09T02:30"),
    }
    invalid_dates = [
        "31 Feb 2025 09:30:00 GMT",
        "3 Foo 2025 09:30:00 GMT",
        "3 Nov 2025 09:30 XYZ",
    ]
    cases |= dict.fromkeys([*invalid_dates, "2025-11-03T09:30:00Z", "soon", "", None])
    assert outcomes(dates.parse_rss_date, "string", cases) == cases


def test_parses_atom_dates(outcomes, like_a_cluster):
    cases = {
        "2025-11-03T09:30:00Z": utc("2025-11-03T09:30"),
        "2025-11-03t09:30:00.1234567+05:30": utc("2025-11-03T04:00:00.123456"),
        "2025-11-03T23:30:00-03:30": utc("2025-11-04T03:00"),
    }
    cases |= dict.fromkeys(
        ["2025-11-03", "2025-11-03T09:30:00", "2025-13-03T09:30:00Z", "", None]
    )
    assert outcomes(dates.parse_atom_date, "string", cases) == cases


def test_utc_day_returns_date_in_utc(outcomes, like_a_cluster):
    cases = {
        utc("2025-11-03"): date(2025, 11, 3),
        utc("1969-12-31T23:59"): date(1969, 12, 31),
    }
    assert outcomes(dates.utc_day, "timestamp", cases) == cases
