"""Tests for parsing feed pages and salvaging malformed ones. All pages and defects are synthetic."""

from datetime import datetime
from email.utils import parsedate_to_datetime
from xml.etree import ElementTree

import pytest

from shelfproof.plans.feeds import jobs, queries
from tests.support import collect_by_key, collect_rows, table_rows, utc, write_tables

RUN_AT = utc("2025-12-01T08:00")
FIELDS = ("title", "link", "published_at", "updated_at", "summary")

RSS = """<?xml version="1.0" encoding="ISO-8859-1"?>
<rss><channel><title>Cellar news</title><link>https://news.example/</link>
<item><title> Rosé &amp;amp; co\r\nltd </title><title>second</title>
  <link>
    https://news.example/1?a=1&amp;b=2 </link><pubDate>Mon, 1 Dec 2025 09:00:00 +0200</pubDate>
  <description><![CDATA[<p>A & B</item></description></p>]]></description></item>
<item><link>https://news.example/2</link><description/><pubDate>soon</pubDate></item>
</channel></rss>"""

ATOM = """<a:feed xmlns:a="http://www.w3.org/2005/Atom"><a:entry>
<a:link rel="enclosure" href="https://news.example/cover"/><a:link href=" https://news.example/3"/>
<a:updated>2025-11-30T10:00:00-05:00</a:updated>
<a:summary>&lt;b&gt;bold\N{NO-BREAK SPACE} </a:summary>
</a:entry><a:entry/></a:feed>"""


def write_feed_pages(folder, *bodies):
    pages = [(document_id, 1, RUN_AT, body) for document_id, body in enumerate(bodies)]
    sources = [(1, "recherche", "one", "feed:1"), (2, "recherche", "two", "feed:2")]
    return write_tables(
        folder, feed_documents=[*pages, (99, 7, RUN_AT, "")], feed_sources=sources
    )


def collect_entries(df, fields=FIELDS):
    rows = sorted(
        collect_rows(df), key=lambda row: (row["document_id"], row["entry_no"])
    )
    return [tuple(row[name] for name in fields) for row in rows]


def test_parses_rss_and_atom(spark, tmp_path):
    assert collect_entries(
        queries.feed_parse_documents(spark, write_feed_pages(tmp_path, RSS, ATOM))
    ) == [
        (
            "Rosé &amp; co\nltd",
            "https://news.example/1?a=1&b=2",
            utc("2025-12-01T07:00"),
            None,
            "<p>A & B</item></description></p>",
        ),
        (None, "https://news.example/2", None, None, ""),
        (None, "https://news.example/3", None, utc("2025-11-30T15:00"), "<b>bold\xa0"),
        (None,) * 5,
    ]


def test_invalid_pages_are_quarantined_and_counted(spark, tmp_path):
    invalid_bodies = [
        None,
        "",
        "<html><body>busy</body></html>",
        RSS[:-5],
        RSS.replace("Cellar", "A & B"),
    ]
    folder = write_feed_pages(tmp_path / "in", *invalid_bodies, RSS, "<feed/>")
    rejected_df = jobs.run_parsing(spark, folder, tmp_path / "out").read(
        "rejected_pages"
    )
    pages = collect_by_key(rejected_df.filter("source_id = 1"), "document_id")
    assert [pages[key]["body"] for key in sorted(pages)] == invalid_bodies
    assert all(page["reason"] for page in pages.values())
    health = collect_by_key(queries.feed_source_health(spark, folder), "source_id")
    assert {key: tuple(row.values())[2:] for key, row in health.items()} == {
        1: (7, 1, 4, 1, 2, RUN_AT),
        2: (0, 0, 0, 0, 0, None),
    }


def test_generated_pages_match_standard_library_parser(spark, larger_folder):
    def try_parse_date(parse, text):
        try:
            return parse(text)
        except (TypeError, ValueError):
            return None

    def parse_entry(entry):
        texts = {
            e.tag.rpartition("}")[2]: (e.text or "").strip(" \t\n")
            for e in reversed(entry)
        }
        if entry.tag == "item":
            published = try_parse_date(parsedate_to_datetime, texts.get("pubDate"))
            return (
                texts.get("title"),
                texts.get("link"),
                published,
                None,
                texts.get("description"),
            )
        links = [
            e for e in entry.iterfind("{*}link") if e.get("rel") in (None, "alternate")
        ]
        dates = (
            try_parse_date(datetime.fromisoformat, texts.get(n))
            for n in ("published", "updated")
        )
        link = links[0].get("href").strip() if links else None
        return texts.get("title"), link, *dates, texts.get("summary")

    expected = []
    pages = collect_by_key(table_rows(larger_folder, "feed_documents"), "document_id")
    for _, page in sorted(pages.items()):
        try:
            root = ElementTree.fromstring(page["body"] or "")
        except ElementTree.ParseError:
            continue
        expected += map(
            parse_entry, root.findall("channel/item") + root.findall("{*}entry")
        )
    assert (
        collect_entries(queries.feed_parse_documents(spark, larger_folder)) == expected
    )


def test_page_truncated_at_any_offset_yields_only_correct_values(spark, tmp_path):
    expected = collect_by_key(
        queries.feed_parse_documents(spark, write_feed_pages(tmp_path / "whole", RSS)),
        "entry_no",
    )
    truncated_pages = [
        (length, 1, RUN_AT, RSS[:length]) for length in range(len(RSS) + 1)
    ]
    folder = write_tables(tmp_path / "cut", feed_documents=truncated_pages)
    salvaged = collect_rows(queries.feed_salvage_entries(spark, folder))
    for entry in salvaged:
        for name in FIELDS:
            is_truncated = entry[name] is None and not entry["complete"]
            assert is_truncated or entry[name] == expected[entry["entry_no"]][name]
    # An entry is recovered as soon as its link is complete; the untruncated page needs no salvage.
    for entry_no, link_end in enumerate(["b=2 </link>", "/2</link>"], start=1):
        lengths = sorted(
            row["document_id"] for row in salvaged if row["entry_no"] == entry_no
        )
        assert lengths == list(range(RSS.index(link_end) + len(link_end), len(RSS)))


@pytest.mark.parametrize(
    "summary", ["a < b & c", "word <b>&</b> " * 20_000 + "end"], ids=len
)
def test_salvage_repairs_unescaped_characters(spark, tmp_path, summary):
    rss = (
        "<rss><channel><item><title>R&D\x0c &amp; more</title>"
        "<link>https://news.example/?a&b</link>"
        f"<description>{summary}</description></item></channel></rss>"
    )
    atom = '<feed><entry><link href="https://news.example/?c&d"/><title>T</title></entry></feed>'
    salvaged_df = queries.feed_salvage_entries(
        spark, write_feed_pages(tmp_path, rss, atom)
    )
    assert collect_entries(salvaged_df, ("title", "link", "summary", "complete")) == [
        ("R&D & more", "https://news.example/?a&b", summary, True),
        ("T", "https://news.example/?c&d", None, True),
    ]
