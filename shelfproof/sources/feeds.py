"""Parse ingested RSS and Atom pages into a table of entries.

Spark's XML reader silently recovers from malformed input, so it cannot detect invalid pages.
A strict parser extracts the raw fields instead; dates, numbering and repairs are Spark expressions.
"""

from __future__ import annotations

from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfproof.functions.dates import parse_atom_date, parse_rss_date
from shelfproof.operators.reuse import ensure_min_partitions

READABLE = "readable"
UNREADABLE = "unreadable"
UNREACHABLE = "unreachable"
MISNAMED = "misnamed"

# Entry field name to XML tag, for each feed format.
_RSS_FIELDS = {
    "title": "title",
    "link": "link",
    "summary": "description",
    "rss_date": "pubDate",
}
_ATOM_FIELDS = {name: name for name in ("title", "summary", "published", "updated")}
_XML_SPACE = " \t\r\n"

_ENTRY_TYPE = pa.struct(dict.fromkeys([*_RSS_FIELDS, *_ATOM_FIELDS], pa.string()))
_PAGE_TYPE = pa.struct(
    {"status": pa.string(), "reason": pa.string(), "entries": pa.list_(_ENTRY_TYPE)}
)

_CDATA_PATTERN = r"<!\[CDATA\[.*?(?:\]\]>|\z)"
_ENTRY_TAG_PATTERN = r"(?:item|entry)[\s>]"
# Matches an entry up to its end tag (group 1), the next entry or the end of the page.
_ENTRY_FRAGMENT_PATTERN = rf"(?s)<{_ENTRY_TAG_PATTERN}(?:[^<]++|{_CDATA_PATTERN}|<(?!/?{_ENTRY_TAG_PATTERN}))*+(</(?:item|entry)\s*>)?"
_FIELD_NAMES = "title|link|description|pubDate|summary|published|updated"
# Matches a self-closing field or one with an end tag. Groups: start tag, name, content, end tag.
_COMPLETE_FIELD_PATTERN = (
    rf"(?s)<(?:{_FIELD_NAMES})(?:\s[^<>]*)?/>"
    rf"|(<({_FIELD_NAMES})(?:\s[^<>]*)?>)((?:[^<]++|{_CDATA_PATTERN}|<(?!/\2\s*>))*+)(</\2\s*>)"
)
_UNESCAPED_AMPERSAND_PATTERN = r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"
_INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def parse_pages(documents: DataFrame) -> DataFrame:
    """Add each page's `status`, `reason` and raw `entries`; keep `body` only for rejected pages."""
    page = _parse_body_column(col("body"))
    if "misnamed" in documents.columns:
        reason = concat("misnamed", lit(" is not named <run date>/<source id>.xml"))
        rejected = struct(lit(MISNAMED), reason, lit(None)).cast(
            from_arrow_type(_PAGE_TYPE)
        )
        page = when(reason.isNull(), page).otherwise(rejected)
    return (
        ensure_min_partitions(documents)
        .select("*", page.alias("_page"))
        .select(*documents.drop("misnamed").columns, "_page.*")
        .withColumn("body", when(col("status") != READABLE, col("body")))
    )


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per entry, numbered in page order, with dates in UTC."""
    entries = pages.select("*", posexplode("entries").alias("position", "entry"))
    return entries.select(*_entry_columns())


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the rejected pages with their body and rejection reason."""
    return pages.where(col("status") != READABLE).drop("entries")


def salvage_entries(pages: DataFrame) -> DataFrame:
    """Recover entries from the pages that failed to parse.

    Each entry is extracted, repaired and parsed separately, so malformed XML elsewhere on the page
    does not affect it. Unclosed fields are dropped to avoid returning truncated values such as
    partial links. Entries without a link are discarded; `complete` is false if the entry was
    truncated and may lack later fields.
    """
    matches = regexp_extract_all("body", lit(_ENTRY_FRAGMENT_PATTERN), 0)
    fragments = pages.where(col("status") == UNREADABLE).select(
        "document_id",
        "source_id",
        "run_at",
        posexplode(matches).alias("position", "fragment"),
    )
    fragment = col("fragment")
    fields = regexp_extract_all(fragment, lit(_COMPLETE_FIELD_PATTERN), 0)
    escaped_fields = array_join(transform(fields, _escape_field), "")
    single_entry_xml = when(
        fragment.startswith("<item"),
        format_string("<rss><channel><item>%s</item></channel></rss>", escaped_fields),
    ).otherwise(format_string("<feed><entry>%s</entry></feed>", escaped_fields))
    page = _parse_body_column(
        regexp_replace(single_entry_xml, _INVALID_XML_CHAR_PATTERN, "")
    )
    is_complete = regexp_extract(fragment, _ENTRY_FRAGMENT_PATTERN, 1) != ""
    return (
        fragments.withColumn("entry", get(page["entries"], 0))
        .select(*_entry_columns(), is_complete.alias("complete"))
        .where(col("link") != "")
    )


def _escape_field(field: Column) -> Column:
    """Escape any unescaped '&' and '<' in a field, leaving CDATA sections unchanged."""

    def escape_ampersands(text: Column) -> Column:
        return regexp_replace(text, _UNESCAPED_AMPERSAND_PATTERN, "&amp;")

    def escape_segment(segment: Column) -> Column:
        escaped = replace(escape_ampersands(segment), lit("<"), lit("&lt;"))
        return when(segment.startswith("<![CDATA["), segment).otherwise(escaped)

    start, content, end = (
        regexp_extract(field, _COMPLETE_FIELD_PATTERN, group) for group in (1, 3, 4)
    )
    segments = regexp_extract_all(content, lit(rf"(?s){_CDATA_PATTERN}|.[^<]*"), 0)
    rebuilt = concat(
        escape_ampersands(start),
        array_join(transform(segments, escape_segment), ""),
        end,
    )
    return when(start == "", escape_ampersands(field)).otherwise(rebuilt)


def _entry_columns() -> list[Column]:
    entry = col("entry")
    published_at = coalesce(
        parse_rss_date(entry["rss_date"]), parse_atom_date(entry["published"])
    )
    return [
        col("document_id"),
        (col("position") + 1).alias("entry_no"),
        col("source_id"),
        col("run_at"),
        entry["title"].alias("title"),
        entry["link"].alias("link"),
        published_at.alias("published_at"),
        parse_atom_date(entry["updated"]).alias("updated_at"),
        entry["summary"].alias("summary"),
    ]


def _parse_body_column(body: Column) -> Column:
    # Marked non-deterministic so Spark does not re-evaluate the UDF for each filter on the result.
    return arrow_udf(_parse_bodies, from_arrow_type(_PAGE_TYPE)).asNondeterministic()(
        body
    )


def _parse_bodies(bodies: pa.Array) -> pa.Array:
    return pa.array([_parse_body(body) for body in bodies.to_pylist()], _PAGE_TYPE)


def _parse_body(body: str | None) -> dict:
    if body is None:
        return {"status": UNREACHABLE, "reason": "the feed did not answer"}
    # Namespace processing is disabled so that elements are matched by local name only.
    parser = expat.ParserCreate()
    builder = TreeBuilder()
    parser.buffer_text = True
    parser.StartElementHandler = lambda tag, attrs: builder.start(
        tag.rpartition(":")[2], attrs
    )
    parser.EndElementHandler = lambda tag: builder.end(tag.rpartition(":")[2])
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(body, True)
    except expat.ExpatError as error:
        return {"status": UNREADABLE, "reason": f"malformed XML: {error}"}
    root = builder.close()
    if root.tag == "rss":
        entries = [
            _extract_fields(item, _RSS_FIELDS) for item in root.iterfind("channel/item")
        ]
    elif root.tag == "feed":
        entries = [
            {
                **_extract_fields(entry, _ATOM_FIELDS),
                "link": _find_alternate_link(entry),
            }
            for entry in root.iterfind("entry")
        ]
    else:
        return {"status": UNREADABLE, "reason": f"not a feed: the root is <{root.tag}>"}
    return {"status": READABLE, "entries": entries}


def _extract_fields(entry: Element, field_tags: dict[str, str]) -> dict[str, str]:
    elements = ((name, entry.find(tag)) for name, tag in field_tags.items())
    return {
        name: "".join(element.itertext()).strip(_XML_SPACE)
        for name, element in elements
        if element is not None
    }


def _find_alternate_link(entry: Element) -> str | None:
    for link in entry.iterfind("link"):
        if link.get("rel", "alternate") == "alternate":
            href = link.get("href")
            return href and href.strip(_XML_SPACE)
    return None
