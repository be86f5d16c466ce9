"""String expressions for stripping HTML, joining names and formatting amounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_number,
    left,
    lit,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

from shelfproof.settings import DEFAULT_FEED_POLICY

SUMMARY_LENGTH = DEFAULT_FEED_POLICY.summary_length
ELLIPSIS = "…"

_HTML_TAG_PATTERN = r"<[^>]+>"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"


def plain_text(html: Column) -> Column:
    """Strip HTML tags and collapse whitespace. Null is treated as an empty string.

    Text after the last '>' cannot contain a tag, so it bypasses the tag regex, which would
    otherwise rescan to the end of the string for every unmatched '<'.
    """
    source = coalesce(html, lit(""))
    tail = substring_index(source, ">", -1)
    head = left(source, F.length(source) - F.length(tail))
    stripped = concat(regexp_replace(head, _HTML_TAG_PATTERN, " "), tail)
    return trim(regexp_replace(stripped, _WHITESPACE_PATTERN, " "))


def excerpt(text: Column, length: int = SUMMARY_LENGTH) -> Column:
    """Truncate text to `length` code points for a digest, appending an ellipsis if truncated."""
    return regexp_replace(text, rf"(?s)\A(.{{{length}}}).+", f"$1{ELLIPSIS}")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in order, or '' if none is."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def euro_label(amount: Column) -> Column:
    """Format an amount for reports, e.g. '950 €', '120 k€', '1.2 M€'."""
    magnitude = F.abs(amount)
    return (
        when(magnitude < 1e3, _format_with_unit(amount, 0, "€"))
        .when(magnitude < 1e6, _format_with_unit(amount / 1e3, 0, "k€"))
        .otherwise(_format_with_unit(amount / 1e6, 1, "M€"))
    )


def percent_label(percentage: Column) -> Column:
    """Format a percentage for reports, e.g. '37 %'."""
    return _format_with_unit(percentage, 0, "%")


def _format_with_unit(number: Column, decimals: int, unit: str) -> Column:
    return concat(translate(format_number(number, decimals), ",", " "), lit(f" {unit}"))
