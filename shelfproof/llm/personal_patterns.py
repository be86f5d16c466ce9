"""Regex detection and validation of fixed-format PII. Every search is linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_RUN_PATTERN = re.compile(r"[0-9+][0-9+ ().-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Digit sum of 2 * d for each digit d, used in the Luhn checksum.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind that pass validation."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in detectors:
            for match in pattern.finditer(text, *numeric_run.span()):
                if is_valid(match[0]):
                    yield kind, *match.span()


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from `@`; trying every start is quadratic in long words."""
    last_at_sign = last_email_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(last_at_sign, last_email_end)
        last_at_sign = domain.start()
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            last_email_end = domain.end()
            yield "email", start, last_email_end


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
