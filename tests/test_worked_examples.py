"""Test queries on synthetic shop and feed datasets small enough to verify by hand."""

import math

import pandas as pd
import pytest

from shelfproof.registry import get_named_queries
from tests.support import utc, write_tables

MONDAY = utc("2025-11-03")
TUESDAY = utc("2025-11-04")

# id  net price  cost  stock  sales  family  revenue  markup  months  stock value
#  1         20    10     10      5  wine        100      50       2          100  same SKU as id 2
#  2         10     5     65      5  wine         50      50      13          325  same SKU as id 1
#  3         40    10    120      2  gin          80      75      60         1200  at the threshold
#  4         10    20      4      0  Gin           0    -100       -           80  at the threshold
#  5         50    25     61      1  -            50      50      61         1525  quarantined
#  6          -    10      0      8  gin           -       -       0            0  quarantined
#  7         20    10      3      -  -             -      50       -           30  padded join key
#  8         20    10      1      -  -             -      50       -           10  null join key
TABLES = {
    "erp_products": [
        (1, 1, 24.0, 10, "instock", 10.0),
        (2, 1, -12.0, 65, "instock", 5.0),
        (3, 1, 48.0, 120, "instock", 10.0),
        (4, 1, 12.0, 4, "instock", 20.0),
        (5, 1, 60.0, 61, "instock", 25.0),
        (6, 1, None, -2, "instock", 10.0),
        (7, 1, 24.0, 3, "instock", 10.0),
        (8, 0, 24.0, 1, "instock", 10.0),
    ],
    "web_links": list(
        enumerate(["1", "1", "3", "4", "5", "6", " 07.0", None], start=1)
    ),
    "web_posts": [
        ("1", 5.0, "wine", "product", None, None, None, utc("2025-06-30T23:59")),
        ("1", 5.0, "wine", "product", None, None, None, utc("2025-09-01")),
        ("1", 9.0, "wine", "attachment", None, None, None, utc("2020-01-01")),
        ("3", 2.0, "gin", "product", None, None, None, utc("2025-11-01")),
        ("4", 0.0, "Gin", "product"),
        ("5", 1.0, None, "product"),
        ("6", 8.0, "gin", "product"),
        ("7", 4.0, "rum", "product"),
        (None, 1.0, "rum", "product"),
    ],
    "erp_updates": [
        (1, 5, TUESDAY, TUESDAY, 1, 60.0, 70, "instock", 25.0),
        (2, 5, MONDAY, TUESDAY, 1, 60.0, 60, "instock", 25.0),
    ],
    "erp_staging": [
        (1, "012", "1", "9,5", "3.0", "instock", ""),
        (2, "12.0", "1", "9.5", "3.5", "instock", None),
    ],
    "feed_sources": [(1, "recherche", "Papers", "feed:1")],
    "feed_terms": [(1, "ledger", 6), (2, "karaoke", -3), (3, "unused", 1)],
    "feed_labels": [
        (1, "recherche", "Ledger", None, True),
        (2, "recherche", "ledger", "ledger", False),
        (3, "recherche", "ledger", "karaoke", True),
        (4, "recherche", None, None, False),
    ],
    "feed_entries": [
        (1, 1, MONDAY, "ledger", ""),
        (2, 1, MONDAY, "ledger", "a", utc("2025-10-26T23:59")),
        (3, 1, MONDAY, "ledger", "a", None, None, "<p>Karaoke</p>\n  night"),
        (4, 1, MONDAY, "ledger", "a", utc("2025-10-27")),
        (5, 1, TUESDAY, "ledger", "a"),
    ],
}

# Nineteen products priced at 24 and one outlier at 240, all with a purchase price of 10.
TABLES_WITH_PRICE_OUTLIER = {
    "erp_products": [
        (product_id, 1, 24.0 if product_id else 240.0, 1, "instock", 10.0)
        for product_id in range(20)
    ],
    "web_links": [(product_id, "1") for product_id in range(20)],
    "web_posts": [("1", 5.0, "wine", "product")],
}


def test_truncation_audit_reports_terms_extending_past_length_limit(spark, tmp_path):
    cases = [
        ("fits", "x" * 393 + " ledger"),
        ("split", "x" * 394 + " ledger"),
        ("ledger", "x" * 400 + " karaoke"),
        ("harmless", "x" * 400 + " unused"),
    ]
    entries = [
        (i, 1, MONDAY, title, "a", None, None, text)
        for i, (title, text) in enumerate(cases)
    ]
    folder = write_tables(tmp_path, **TABLES | {"feed_entries": entries})
    audit_df = get_named_queries()["feed_truncation_audit"](spark, folder).drop("axe")
    assert sorted(audit_df.collect()) == [
        (1, ["ledger"], 0, 6, "lost"),
        (2, ["karaoke"], 6, 3, "let_in"),
        (3, ["unused"], 0, 1, "none"),
    ]
