"""Strict parsing of manually entered numbers.

Spark's casts are both too lenient ('NaN' and '1.5d' become doubles) and too strict ('12.0' is not
an integer) for spreadsheet cells, so values are validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    repeat,
    rtrim,
    trim,
    when,
)

from shelfproof.functions.numeric import finite_or_null

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")

# Groups: sign, integer part, fractional part, exponent. The lookahead requires at least one digit.
_NUMBER_PATTERN = r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_BIGINT_DIGITS = 19


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast text to `data_type`, returning null on failure. Casting to string is a no-op."""
    if data_type == "string":
        return text
    trimmed = trim(text)
    if data_type == "double":
        return when(
            trimmed.rlike(_NUMBER_PATTERN), finite_or_null(trimmed.try_cast("double"))
        )
    if data_type in INTEGRAL_TYPES:
        digits = when(trimmed.rlike(_INTEGER_PATTERN), trimmed).when(
            trimmed.rlike(_NUMBER_PATTERN), _to_integer_string(trimmed)
        )
        return digits.try_cast(data_type)
    return trimmed.try_cast(data_type)


def is_not_blank(text: Column) -> Column:
    """Return whether the text contains a non-space character. Never returns null."""
    return coalesce(trim(text) != "", lit(False))


def _to_integer_string(number: Column) -> Column:
    """Convert decimal or scientific notation to an integer string, or null if not an integer.

    Uses string operations because a double would lose precision on a 19-digit identifier.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PATTERN, i) for i in range(1, 5)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    trailing_zeros = length(integer_part) + shift - length(digits)
    return when(digits == "", "0").when(
        trailing_zeros.between(0, _BIGINT_DIGITS),
        concat(sign, digits, repeat(lit("0"), trailing_zeros.try_cast("int"))),
    )
