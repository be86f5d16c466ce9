"""Small edge-case versions of all input tables, with nulls, ties, duplicates and boundary values.

All values, links and deliberately malformed text are synthetic test data.
"""

from __future__ import annotations

from datetime import timedelta
from math import inf, nan
from random import Random

from shelfproof.sources.schemas import PRODUCT_COLUMNS
from tests.support import utc, make_workbook

_NUM_PRODUCTS = 240
_EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0]
_STAGING_CELL_VALUES = [
    *(
        None,
        "",
        " ",
        "12",
        " 12 ",
        "12.0",
        "+12",
        "0012",
        "1.2e1",
        "120E-1",
        "12.",
        "-3",
        "0",
    ),
    *(
        "12.5",
        ".5",
        ".",
        "1e",
        "e1",
        "1,5",
        "1 2",
        "12 €",
        "1.5d",
        "NaN",
        "inf",
        "１２",
        "0x10",
    ),
    *(
        "12\n",
        "\t12",
        "+-1",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "1e400",
    ),
    *("9223372036854775808", "9007199254740993.0", "0e99999999999", "1e-400", "-0.0"),
    "12." + "0" * 50 + "1",
]
_TERMS = [
    *(
        ("ledger", 3),
        ("stock ledger", 6),
        ("100% match", 4),
        ("lot_code", 3),
        ("v2.0", 3),
    ),
    *(
        ("écart", 5),
        ("sheet++", 2),
        ("never there", 5),
        ("karaoke", -5),
        ("zov", -6),
        ("sans", 0),
    ),
]
_WORDS = [
    *(
        "Ledger",
        "STOCK",
        "100% match",
        "100 match",
        "lot_code",
        "lotxcode",
        "v2.0",
        "v2x0",
    ),
    *(
        "ÉCART",
        "sheet++",
        "karaoke",
        "kazovu",
        "<b>",
        "</p\n>",
        "a < b",
        "<>",
        "&amp;",
        "🍷",
    ),
    *("\xa0", "\N{EM SPACE}\t", "x" * 130, "%s", "$1"),
]


def make_edge_case_tables() -> dict[str, list]:
    rng = Random(7)
    return {
        **_make_shop_tables(rng),
        **_make_intake_tables(rng),
        **_make_feed_tables(rng),
    }


def _make_product_values(rng: Random) -> tuple:
    cost = rng.choice([4.0, 10.0, 0.25, round(rng.uniform(1, 60), 2)])
    markup = rng.choice([1.9, 2.0, 2.2, 2.4] * 4 + [1.0, 1.26, 3.6, 0.2, 22.0, -2.0])
    return (
        rng.choice([1, 1, 0, None]),
        rng.choice([round(cost * markup, 2)] * 50 + _EDGE_CASE_NUMBERS),
        rng.choice([None, -4, 0, 1, 12, 24, 25, 60, 61, 300, 2_000_000_000]),
        rng.choice(["instock"] * 5 + ["outofstock", "InStock", "instock ", "", None]),
        rng.choice([cost] * 50 + [-cost, *_EDGE_CASE_NUMBERS]),
    )


def _make_shop_tables(rng: Random) -> dict[str, list]:
    def make_sku(product_id: int) -> str | None:
        # Skew the join key: a third of the products share one SKU.
        malformed_skus = [None, "", f" {product_id}", f"{product_id}.0"]
        return (
            "7"
            if product_id % 3 == 0
            else rng.choice([str(product_id)] * 20 + malformed_skus)
        )

    posts = [("7", 5.0, "wine", "product", "taxable"), ("", 2.0, "", "product"), (), ()]
    for sku in range(8, _NUM_PRODUCTS + 20):
        sales = rng.choice(
            [1.0, 1.0, 2.0, 5.0, 12.0, 0.5, 140.0] * 3 + [-2.0, *_EDGE_CASE_NUMBERS]
        )
        family = rng.choice(
            ["wine"] * 9 + ["Wine", "wine ", "gin", f"rare {sku}", None]
        )
        post = (str(sku), sales, family, "product", rng.choice(["taxable", None]))
        posts += [post] * rng.choice([1, 1, 2])
        posts.append((*post[:3], rng.choice(["attachment", "Product", None])))
        if sku % 40 == 0:
            posts += [
                (None, *post[1:]),
                (f"x{sku}\n", *post[1:]),
                (str(sku), 9.0, *post[2:]),
            ]

    updates = []
    for update_id in range(300):
        entered_at = utc("2025-11-01T00:00") + timedelta(hours=rng.randrange(0, 96, 6))
        product_id = rng.choice(
            [3, rng.randrange(60), rng.randrange(_NUM_PRODUCTS + 30)]
        )
        update = (
            update_id,
            product_id,
            entered_at,
            entered_at,
            *_make_product_values(rng),
        )
        updates += [update] * rng.choice([1, 1, 1, 3])
    rng.shuffle(updates)
    return {
        "erp_products": [
            (product_id, *_make_product_values(rng))
            for product_id in range(-2, _NUM_PRODUCTS)
        ],
        "web_links": [
            (product_id, make_sku(product_id))
            for product_id in range(_NUM_PRODUCTS + 10)
        ],
        "web_posts": posts,
        "erp_updates": updates,
    }


def _make_intake_tables(rng: Random) -> dict[str, list]:
    staging_rows = [(cell,) * 6 for cell in _STAGING_CELL_VALUES]
    staging_rows += [tuple(rng.choices(_STAGING_CELL_VALUES, k=6)) for _ in range(60)]
    staging_rows += [
        ("77", None, "1.50", "2", None, "x"),
        ("77.0", "", "15e-1", "+2", None, None),
    ]
    workbook = make_workbook([list(PRODUCT_COLUMNS), (1, 1, 9.5, 3, "instock", 4)])
    contents = [workbook, workbook[:-30], b"", None]
    return {
        "erp_staging": [(row_id, *cells) for row_id, cells in enumerate(staging_rows)],
        "erp_workbooks": [
            (i, "a.xlsx", utc("2025-11-01"), c) for i, c in enumerate(contents)
        ],
    }


def _make_feed_tables(rng: Random) -> dict[str, list]:
    def make_text(word_limit: int) -> str | None:
        words = rng.choices(_WORDS, k=rng.randrange(word_limit))
        return rng.choice([" ".join(words)] * 9 + [None])

    # The week before the second run spans the end of US daylight saving time.
    run_times = [
        utc("2025-10-27T02:00"),
        utc("2025-11-03T02:00"),
        utc("2025-11-03T20:00"),
    ]
    links = ["https://news.example/"] * 30 + [
        f"https://news.example/{i}" for i in range(70)
    ]
    entries = []
    for entry_id in range(300):
        run_time = rng.choice(run_times)
        week = timedelta(days=7)
        dates = [
            None,
            run_time,
            run_time - week,
            run_time - week - timedelta(seconds=1),
            run_time + week,
        ]
        link = rng.choice([*links, None, "", "https://news.example/É"])
        entry = (entry_id, rng.randrange(1, 7), run_time, make_text(4), link)
        entries += [(*entry, *rng.choices(dates, k=2), make_text(30))] * rng.choice(
            [1, 1, 2]
        )
    rng.shuffle(entries)

    topics = ["ecosysteme", "dependances", "recherche", "Recherche", "ecosysteme"]
    rss_xml = "<rss><channel><item><link>https://news.example/page</link></item></channel></rss>"
    return {
        "feed_sources": [
            (i, topic, f"feed {i}", f"feed:{i}")
            for i, topic in enumerate(topics, start=1)
        ],
        "feed_terms": [
            (100 - i, term, weight) for i, (term, weight) in enumerate(_TERMS)
        ],
        "feed_entries": entries,
        "feed_documents": [
            (i, 2, run_times[0], b)
            for i, b in enumerate([rss_xml, rss_xml[:-9], "", None])
        ],
        "feed_labels": [
            (i, rng.choice(topics), make_text(3), make_text(6), rng.random() < 0.4)
            for i in range(150)
        ],
        "seen_links": [(link, utc("2025-10-20")) for link in links[-15:]],
    }
