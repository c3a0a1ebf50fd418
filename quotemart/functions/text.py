"""Strict string parsers, and title casing for company names.

Spark's built-in casts are too lenient for landed data: they accept ``2024-1-5`` as a date and
``12d`` or ``Infinity`` as numbers. These parsers return null for anything but the standard format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}(?:[eE][+-]?\d++)?\z"
# Casting to decimal rejects 0e99, and expands every zero of 1e-999999999 before rounding.
_CASTABLE_NUMBER_PATTERN = (
    rf"\A(?![+-]?[0.]++[eE]){_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,3}})?\z"
)
_ZERO_OR_UNDERFLOW_PATTERN = rf"(?={_NUMBER_PATTERN})\A(?:[+-]?[0.]++[eE]|.*[eE]-)"
_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0*+)?\z"
_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def title_case(text: Column) -> Column:
    """Capitalize each alphanumeric token: ``CO-OP D'OR`` becomes ``Co-Op D'Or``.

    The built-in ``initcap`` only starts a new word after a space.
    """
    tokens = F.regexp_extract_all(text, F.lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    capitalized = F.transform(
        tokens,
        lambda token: F.concat(
            F.upper(token.substr(1, 1)), F.lower(F.substr(token, F.lit(2)))
        ),
    )
    return F.array_join(capitalized, "")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_double(text: Column) -> Column:
    """Parse a finite number with an optional sign and exponent as a double, without rounding."""
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a number as ``decimal_type``, rounding half away from zero; return null on overflow."""
    castable = F.when(text.rlike(_CASTABLE_NUMBER_PATTERN), text).when(
        text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0"
    )
    return castable.try_cast(decimal_type)


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer, also accepting forms such as ``1200.0`` and ``1.2e3``."""
    integer_part = F.substring_index(text, ".", 1).try_cast("long")
    rounded = parse_decimal(text, DecimalType(19, 0))
    is_scientific_integer = text.rlike("[eE]") & (rounded == text.try_cast("double"))
    return F.when(text.rlike(_INTEGER_PATTERN), integer_part).when(
        is_scientific_integer, rounded.try_cast("long")
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF-terminated lines on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
