"""Feed date parsing and UTC date helpers. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    find_in_set,
    length,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    timestamp_micros,
    translate,
    try_element_at,
    try_make_timestamp,
    unix_micros,
    when,
)

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 24 * 60 * _MICROS_PER_MINUTE

# Month names and time zone abbreviations from RFC 822, section 5.
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_ZONE_OFFSET_HOURS = {
    "ut": 0,
    "utc": 0,
    "gmt": 0,
    "z": 0,
    "est": -5,
    "edt": -4,
    "cst": -6,
    "cdt": -5,
    "mst": -7,
    "mdt": -6,
    "pst": -8,
    "pdt": -7,
}

_RFC_822 = (
    r"(?i)\A(?:(?:mon|tue|wed|thu|fri|sat|sun)\s*,\s*)?(\d\d?)\s+([a-z]{3})\s+(\d{4}|\d\d)"
    r"\s+(\d\d):(\d\d)(?::(\d\d))?\s+([+-]\d\d[0-5]\d|[a-z]{1,3})(?:\s*\([^()]*\))?\z"
)
_RFC_3339 = (
    r"(?i)\A(\d{4})-(\d\d)-(\d\d)[t ](\d\d):(\d\d):(\d\d)(?:(\.\d{1,6})\d*)?"
    r"(z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def parse_rss_date(text: Column) -> Column:
    """An RFC 822 date such as 'Mon, 3 Nov 2025 09:30:00 +0100'; null if unreadable."""
    day, month, year, hour, minute, second, zone = _extract_groups(text, _RFC_822, 7)
    parsed_year = year.try_cast("int")
    century = when(length(year) == 4, 0).when(parsed_year < 50, 2000).otherwise(1900)
    month_number = find_in_set(_ascii_lower(month), lit(_MONTHS))
    seconds = when(second == "", "0").otherwise(second)
    return _build_timestamp(
        [parsed_year + century, month_number, day, hour, minute], seconds, zone
    )


def parse_atom_date(text: Column) -> Column:
    """An RFC 3339 date such as '2025-11-03T09:30:00+01:00'; null if unreadable."""
    *fields, second, fraction, zone = _extract_groups(text, _RFC_3339, 8)
    return _build_timestamp(fields, concat(second, fraction), zone)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def subtract_days(instant: Column, days: int) -> Column:
    """Subtract exactly `days` * 24 hours from a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(instant) - days * _MICROS_PER_DAY)


def format_day_first(day: Column) -> Column:
    """Format a date as dd/MM/yyyy, e.g. 07/03/2025."""
    return date_format(day, "dd/MM/yyyy")


def _extract_groups(text: Column, pattern: str, num_groups: int) -> list[Column]:
    return [regexp_extract(text, pattern, group) for group in range(1, num_groups + 1)]


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _build_timestamp(
    year_to_minute: list[Column], seconds: Column, zone: Column
) -> Column:
    local_time = try_make_timestamp(
        *(part.try_cast("int") for part in year_to_minute),
        seconds.try_cast("decimal(8,6)"),
        lit("UTC"),
    )
    return timestamp_micros(
        unix_micros(local_time) - _utc_offset_minutes(zone) * _MICROS_PER_MINUTE
    )


def _utc_offset_minutes(zone: Column) -> Column:
    zone_offsets = map_from_arrays(
        lit(list(_ZONE_OFFSET_HOURS)), lit(list(_ZONE_OFFSET_HOURS.values()))
    )
    hhmm = translate(zone, ":", "").try_cast("bigint")
    return coalesce(
        call_function("div", hhmm, lit(100)) * 60 + hhmm % 100,
        try_element_at(zone_offsets, _ascii_lower(zone)) * 60,
    )
